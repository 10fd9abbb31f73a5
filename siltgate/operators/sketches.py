"""Approximate distinct counts and frequent items using bounded-size sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

# 8,192 HyperLogLog registers: a standard error near 1.2%, in at most 8 KiB.
REGISTER_BITS = 13
# Pre-merge partition sketches into this many groups so that no single task merges them all.
MERGE_GROUPS = 256


def build_distinct_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ``row_count`` and a HyperLogLog ``sketch`` of the non-null values per group."""
    # Hash the values first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(value_col), REGISTER_BITS)
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols)
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )


def estimate_distinct(
    sketches: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Roll up :func:`build_distinct_sketches` output and estimate the distinct count per group."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.groupBy(*group_cols).agg(
        F.sum("row_count").alias("row_count"),
        least(estimate, F.sum("row_count")).alias(output_col),
    )


def heavy_hitters(df: DataFrame, value_col: str, support: float) -> DataFrame:
    """Return all values with a frequency of at least ``support``, and their ``estimated_rows``.

    ``support`` is a fraction of the non-null rows. Values below ``support / 2`` are never
    returned, and the estimation error is at most ``support / 4`` of those rows. Only frequent-item
    sketches are shuffled, regardless of cardinality.
    """
    # A sketch with m counters has an error of at most 3.5 / m of the row count.
    num_counters = ceil(14 / support)
    top_k = ceil(2 / support)
    merge_aggs = [
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("rows").alias("rows"),
    ]
    return (
        df.filter(col(value_col).isNotNull())
        .select(col(value_col).alias("item"), spark_partition_id().alias("task"))
        .groupBy(pmod("task", MERGE_GROUPS))
        .agg(
            expr(f"approx_top_k_accumulate(item, {num_counters})").alias("sketch"),
            count("*").alias("rows"),
        )
        .groupBy(lit("all"))
        .agg(*merge_aggs)
        .select("rows", inline(expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .filter(col("count") >= 0.75 * support * col("rows"))
        .select(col("item").alias(value_col), col("count").alias("estimated_rows"))
    )
