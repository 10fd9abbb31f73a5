"""Traversal utilities shared by the iterative graph algorithms.

Each pass is one Spark query whose result is materialized. This truncates lineage, survives
executor loss, and lets Spark plan with measured sizes.

Joins within a pass use explicit strategy hints. Links and search state compress so well that Spark
would otherwise treat them as small tables, and collect and broadcast them again in every pass.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, expr, lit, struct

from siltgate.functions.columns import union_all
from siltgate.operators.joins import (
    SHARD,
    SHARDS,
    replicate_across_salts,
    salt_rows,
    null_safe_key,
)
from siltgate.session import shuffle_partitions, slice_rows
from siltgate.sources.scratch import (
    materialize,
    materialize_with_metric,
    new_table_path,
)

TraverseFn = Callable[[DataFrame], DataFrame]

# Graphs of up to this many slices skip pre-partitioning, as no node can cause significant skew.
SMALL_GRAPH_SLICES = 25
# Hops traversed per pass. Higher values mean fewer writes but longer query plans.
HOPS_PER_PASS = 3


def store_links(links: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Materialize the links and return them with their row count."""
    return materialize_with_metric(links, F.count("*"), folder)


@contextmanager
def following(
    links: DataFrame, size: int, on: Sequence[str], folder: str
) -> Iterator[TraverseFn]:
    """Yield a function that joins frontier nodes to their outgoing links.

    ``size`` is the row count of the materialized ``links``. A large graph is partitioned and sorted
    once, so each join shuffles only the frontier. The links of a hub (a high-degree node) are
    salted across shards, and its frontier rows are replicated to each shard.
    """
    spark = links.sparkSession
    if size <= SMALL_GRAPH_SLICES * slice_rows(spark):
        yield lambda frontier: links.hint("merge").join(frontier, list(on))
        return

    num_partitions = shuffle_partitions(spark)
    join_keys = [*on, SHARD]
    # A shard holds 1/32 of a partition's links and a hub has over 4 shards, so there are fewer than
    # 8 hubs per partition, regardless of graph size.
    num_shards = ceil(F.count("*") / (size / (32 * num_partitions))).alias(SHARDS)
    hubs = materialize(
        links.groupBy(null_safe_key(on)).agg(num_shards).filter(col(SHARDS) > 4), folder
    )
    salted = salt_rows(links, hubs, on, by=["dst"]).repartition(
        num_partitions, *join_keys
    )
    salted = salted.sortWithinPartitions(*join_keys).persist()
    try:
        yield lambda frontier: salted.hint("merge").join(
            replicate_across_salts(frontier, hubs, on), join_keys
        )
    finally:
        salted.unpersist()


class AppendOnlyTable:
    """An append-only workspace table that lets each pass write only its new rows."""

    def __init__(self, first: DataFrame, folder: str):
        self._folder = new_table_path(first.sparkSession, folder)
        self._schema = first.schema
        self._reader = first.sparkSession.read.option("recursiveFileLookup", "true")
        materialize(first, self._folder)

    def add(self, df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
        """Append ``df`` and return the new rows that match ``condition``, with their count."""
        stored, count = materialize_with_metric(df, count_if(condition), self._folder)
        return stored.filter(condition), count

    def read(self) -> DataFrame:
        return self._reader.schema(self._schema).parquet(self._folder)


def propagate_minimum(
    seeds: DataFrame,
    traverse: TraverseFn,
    message: Column,
    folder: str,
    hops_per_pass: int = HOPS_PER_PASS,
    passes: float = math.inf,
) -> DataFrame | None:
    """Propagate ``message`` along the links until each ``node`` converges to its minimum ``value``.

    A value is stored and propagated only if it is lower than all stored values for its node. Rows
    with different ``search`` values are processed independently within the same passes. Returns
    None if the values do not converge within ``passes``.
    """
    state = AppendOnlyTable(seeds, folder)
    keys = ["search", "node"]
    frontier, pending = state.read(), True
    is_dominated = expr("search = _search AND node = _node AND _value <= value")
    while pending:
        if (passes := passes - 1) < 0:
            return None
        known = state.read().select(*keys, "value").toDF("_search", "_node", "_value")
        updates = []
        for hop in range(1, hops_per_pass + 1):
            messages = (
                traverse(frontier).select("search", "dst", message).toDF(*keys, "value")
            )
            min_values = messages.groupBy(*keys).agg(F.min("value").alias("value"))
            frontier = min_values.join(known.hint("merge"), is_dominated, "anti")
            updates.append(frontier.withColumn("hop", lit(hop)))
        best = (
            union_all(updates)
            .groupBy(*keys)
            .agg(F.min(struct("value", "hop")).alias("best"))
        )
        # Values first seen before the last hop of a pass have already been propagated.
        frontier, pending = state.add(
            best.select(*keys, "best.*"), col("hop") == hops_per_pass
        )
    return state.read().groupBy(*keys).agg(F.min("value").alias("value"))
