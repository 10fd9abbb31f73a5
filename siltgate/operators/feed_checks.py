"""Data quality checks and late-arrival metrics for change feeds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, xxhash64

from siltgate.functions.columns import is_true, total, union_all
from siltgate.operators.changes import SEQUENCE, ChangeFeed
from siltgate.operators.joins import join_lookup
from siltgate.sources.files import DELIVERY
from siltgate.sources.scratch import materialize

PROBLEM_TYPES = (
    "null_sequence",
    "null_key",
    "unknown_operation",
    "repeated",
    "conflict",
)


def find_feed_problems(
    df: DataFrame, feed: ChangeFeed, columns: Sequence[str], is_known_op: Column
) -> DataFrame:
    """Return one row per distinct offending change and ``problem``, with its ``row_count``.

    Rows that match on ``columns``, which include the key and sequence, are duplicates of one
    change. Duplicates after the first are ``repeated``. Different changes with the same key and
    sequence are in ``conflict``. ``first_delivery`` and ``last_delivery`` locate the source rows.
    """
    change_key = [*feed.keys, SEQUENCE]
    is_unknown_op = ~is_true(is_known_op)
    # Most rows are valid and unique by key and sequence. Filter them out by shuffling only hashes.
    hashed = df.withColumn("_slot", xxhash64(*feed.keys, feed.sequence()))
    duplicates = (
        hashed.groupBy("_slot")
        .agg((F.count("*") > 1).alias("_crowded"))
        .filter("_crowded")
    )
    is_candidate = col("_crowded") | feed.defect().isNotNull() | is_unknown_op
    candidates = join_lookup(hashed, duplicates, ["_slot"], "left").filter(is_candidate)

    bounds = {"first_delivery": F.min(DELIVERY), "last_delivery": F.max(DELIVERY)}
    changes = candidates.groupBy(*columns).agg(
        F.count("*").alias("copies"),
        *(value.alias(name) for name, value in bounds.items()),
    )
    changes = materialize(changes.withColumn(SEQUENCE, feed.sequence()))
    conflicts = (
        changes.filter(feed.has_key() & feed.has_sequence())
        .groupBy(*change_key)
        .agg((F.count("*") > 1).alias("contested"))
        .filter("contested")
    )
    row_count = col("copies")
    counts = (
        when(~feed.has_sequence(), row_count),
        when(~feed.has_key() & ~feed.is_truncate(), row_count),
        when(is_unknown_op, row_count),
        row_count - 1,
        when(col("contested"), row_count),
    )
    return (
        join_lookup(changes, conflicts, change_key, "left")
        .select(
            *columns,
            *bounds,
            *(count.alias(name) for name, count in zip(PROBLEM_TYPES, counts)),
        )
        .unpivot([*columns, *bounds], list(PROBLEM_TYPES), "problem", "row_count")
        .filter("row_count > 0")
    )


def summarize_late_changes(df: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Summarize, per delivery, changes whose key had a higher sequence in an earlier delivery.

    The window runs over one row per key and delivery, so it stays small even for hot keys.
    """
    group_keys = [*feed.keys, DELIVERY]
    changes = df.filter(feed.has_key() & feed.has_sequence()).select(
        *group_keys, feed.sequence().alias(SEQUENCE)
    )
    window = (
        Window.partitionBy(*feed.keys)
        .orderBy(DELIVERY)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stats = changes.groupBy(*group_keys).agg(
        F.count("*").alias("rows"),
        F.min(SEQUENCE).alias("low"),
        F.max(SEQUENCE).alias("high"),
    )
    stats = materialize(
        stats.withColumn("overtaken_by", F.max("high").over(window)).drop("high")
    )
    is_late = col("low") < col("overtaken_by")
    late_keys = stats.filter(is_late).select(*group_keys, "overtaken_by")
    late = join_lookup(changes, late_keys, group_keys, "inner").filter(
        f"{SEQUENCE} < overtaken_by"
    )
    return (
        union_all([stats, late.select(DELIVERY, SEQUENCE)])
        .groupBy(DELIVERY)
        .agg(
            total("rows").alias("changes"),
            F.count(SEQUENCE).alias("late_changes"),
            count_if(is_late).alias("late_keys"),
            F.max(when(is_late, col("overtaken_by") - col("low"))).alias("max_lag"),
        )
    )
