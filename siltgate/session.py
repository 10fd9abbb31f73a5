"""Default Spark configuration for the jobs, plus two library-specific config keys."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative and per-delivery jobs reuse more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
}
# Without Hadoop's native library, each checksum file and each checkpoint rename on a local disk
# spawns a subprocess. These settings avoid most of that overhead.
LOCAL_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

SLICE_ROWS = "spark.siltgate.sliceRows"
BATCH_BYTES = "spark.siltgate.batchBytes"


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("siltgate")
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map={**DEFAULT_SETTINGS, **(conf or {})}).getOrCreate()


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def set_conf_if_unset(spark: SparkSession, key: str, value: str) -> None:
    """Set a config value that a lazy DataFrame needs at execution time, unless already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def slice_rows(spark: SparkSession) -> int:
    """Return the minimum average number of rows per slice when splitting a hot key."""
    return int(spark.conf.get(SLICE_ROWS, "20000"))


def batch_bytes(spark: SparkSession) -> int:
    """Return the input bytes a step processes per commit, which limits rework after a failure."""
    return int(spark.conf.get(BATCH_BYTES, str(2**40)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes. A negative value means disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()
