"""Joins that handle skewed join keys."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from siltgate.functions.columns import all_of, is_orderable, quoted, union_all
from siltgate.session import broadcast_bytes, shuffle_partitions, slice_rows
from siltgate.sources.folders import FileSystemClient
from siltgate.sources.scratch import materialize_with_metric, new_table_path

# Temporary columns for salting, uniquely named to avoid collisions with input columns.
KEY, SHARD, SHARDS = (f"_{name}_{uuid4().hex}" for name in ("key", "shard", "shards"))
# Limits the salted keys to bound their broadcast. Any other key accounts for under 0.1% of rows.
MAX_HOT_KEYS = 1000
# Minimum in-memory size of a row, however well it compresses on disk.
MIN_ROW_BYTES = 16


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    workspace_folder: str | None = None,
    broadcast: bool = True,
) -> DataFrame:
    """Run an inner, left, semi or anti join against a ``lookup`` that has few rows per key.

    The lookup is first materialized to measure its size, in ``workspace_folder`` if given. If it
    fits the session's broadcast threshold, ``df`` is never shuffled. Otherwise, rows with a null
    join key bypass the join, and keys that are frequent in a sample of ``df`` are salted: their
    rows are spread across shards, and their lookup rows are replicated to each. ``broadcast=False``
    takes this path at any size, for loops in which broadcasts would accumulate.
    """
    spark, on = df.sparkSession, list(on)
    folder = new_table_path(spark, workspace_folder)
    lookup, row_count = materialize_with_metric(lookup, count("*"), folder)
    size_bytes = max(
        FileSystemClient(spark, folder).size(folder), row_count * MIN_ROW_BYTES
    )
    if not broadcast:
        lookup = lookup.hint("merge")
    elif size_bytes <= broadcast_bytes(spark):
        return df.join(F.broadcast(lookup), on, how)

    has_key = all_of(col(quoted(name)).isNotNull() for name in on)
    joined = _salted_join(df.filter(has_key), lookup, on, how, folder)
    keeps_unmatched = how.endswith(("left", "outer", "anti"))
    return union_all([joined, df.filter(~has_key)]) if keeps_unmatched else joined


def _salted_join(
    df: DataFrame, lookup: DataFrame, on: list[str], how: str, folder: str
) -> DataFrame:
    spark = df.sparkSession
    sample = df.sample(fraction=1 / slice_rows(spark), seed=0).select(null_safe_key(on))
    frequent_keys = sample.groupBy(KEY).count().filter("count > 1")
    num_shards = least("count", lit(8 * shuffle_partitions(spark))).alias(SHARDS)
    top_keys = (
        frequent_keys.orderBy(desc("count")).limit(MAX_HOT_KEYS).select(KEY, num_shards)
    )
    hot_keys, num_hot_keys = materialize_with_metric(top_keys, count("*"), folder)
    if not num_hot_keys:
        return df.join(lookup, on, how)
    hash_columns = [
        quoted(field.name) for field in df.schema if is_orderable(field.dataType)
    ]
    # The partition ID spreads out identical rows and, unlike a random salt, is stable on retries.
    salted = salt_rows(df, hot_keys, on, by=[*hash_columns, spark_partition_id()])
    return salted.join(
        replicate_across_salts(lookup, hot_keys, on), [*on, SHARD], how
    ).drop(SHARD)


def null_safe_key(on: Sequence[str]) -> Column:
    """Wrap the join key in a struct for null-safe equality, as keys with nulls can be hot too."""
    return struct(*on).alias(KEY)


def salt_rows(
    df: DataFrame, hot_keys: DataFrame, on: Sequence[str], by: Sequence[str | Column]
) -> DataFrame:
    """Assign each row to a shard of its key. ``hot_keys`` is a bounded set of ``KEY, SHARDS``."""
    salt = when(col(SHARDS) > 1, pmod(F.hash(*by), SHARDS)).otherwise(0)
    return _with_salt(df, hot_keys, on, salt)


def replicate_across_salts(
    df: DataFrame, hot_keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Replicate each row to every shard of its key."""
    return _with_salt(df, hot_keys, on, explode(sequence(lit(0), col(SHARDS) - 1)))


def _with_salt(
    df: DataFrame, hot_keys: DataFrame, on: Sequence[str], salt: Column
) -> DataFrame:
    joined = df.select("*", null_safe_key(on)).join(F.broadcast(hot_keys), KEY, "left")
    return joined.fillna(1, [SHARDS]).withColumn(SHARD, salt).drop(KEY, SHARDS)
