"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss and has accurate size statistics.
"""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from siltgate.session import settings
from siltgate.sources.folders import FileSystemClient

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Upstream shuffle files are no longer needed once a table is materialized.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_JOB_FOLDER: ContextVar[str | None] = ContextVar("job_folder", default=None)


def scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="siltgate-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{scratch_root(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory for a loop's intermediate tables and delete it on exit."""
    root = scratch_root(spark)
    with FileSystemClient(spark, root).temporary(root) as temp_dir:
        yield temp_dir


@contextmanager
def leaving_nothing(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all intermediate tables that operators created inside the block.

    Intended for jobs that write their results: DataFrames from the block must not be used after it.
    """
    with workspace(spark) as job_dir:
        token = _JOB_FOLDER.set(job_dir)
        try:
            yield
        finally:
            _JOB_FOLDER.reset(token)


def new_table_path(spark: SparkSession, within: str | None = None) -> str:
    """Return a unique intermediate table path in the given workspace or the current job's."""
    return f"{within or _JOB_FOLDER.get() or scratch_root(spark)}/rows-{uuid4().hex}"


def materialize(
    rows: DataFrame, within: str | None = None, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and return a DataFrame that reads the result."""
    spark = rows.sparkSession
    path = new_table_path(spark, within)
    with settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        rows.write.options(**(options or {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metric(
    rows: DataFrame, metric: Column, within: str | None = None
) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate metric computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, metric.alias("value")), within
    )
    return materialized_df, observation.get["value"]
