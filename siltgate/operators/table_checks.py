"""Table-level checks: completeness, key uniqueness and reconciliation with another table.

Both sides may contain duplicate keys, and a placeholder key may cause heavy skew. To avoid a
row-level join, both sides are aggregated by key in a single shared shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from siltgate.functions.columns import all_of, total, union_all
from siltgate.operators.joins import join_lookup


def match_counts(
    expected: DataFrame, reported: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count rows per key in the left join of ``expected`` to ``reported``, without running it.

    ``matched`` is true if the key exists in ``reported``; null keys never match. ``records`` is
    the number of rows the join would produce for the key.
    """
    keys_not_null = all_of(col(key).isNotNull() for key in keys)
    sides = [
        expected.select(*keys, lit(1).alias("expected")),
        reported.filter(keys_not_null).select(*keys, lit(1).alias("reported")),
    ]
    expected_count = count("expected")
    reported_count = count("reported")
    return (
        union_all(sides)
        .groupBy(*keys)
        .agg(
            (reported_count > 0).alias("matched"),
            (expected_count * greatest(reported_count, lit(1))).alias("records"),
        )
        .filter("records > 0")
    )


def find_missing_records(
    expected: DataFrame, reported: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``expected`` whose key is null or absent from ``reported``."""
    reported_keys = reported.select(*keys).dropna().distinct()
    return join_lookup(expected, reported_keys, keys, "anti").select(*expected.columns)


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per key as ``num_entries``, treating null as a single value."""
    return df.groupBy(*keys).agg(count("*").alias("num_entries"))


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return duplicate keys. ``variants`` counts the distinct ``value_cols`` tuples per key."""
    return (
        key_counts(df, [*keys, *value_cols])
        .groupBy(*keys)
        .agg(F.sum("num_entries").alias("num_entries"), count("*").alias("variants"))
        .filter("num_entries > 1")
    )


def reconcile(
    expected: DataFrame, reported: DataFrame, keys: Sequence[str], amount_col: str
) -> DataFrame:
    """Return non-null keys whose row counts or ``amount_col`` sums differ between the tables.

    ``finding`` names the first check that failed.
    """
    sides = {"expected": expected, "reported": reported}
    combined_df = union_all(
        df.select(
            *keys, lit(1).alias(f"{side}_rows"), col(amount_col).alias(f"{side}_amount")
        )
        for side, df in sides.items()
    )
    measures = ["expected_rows", "reported_rows", "expected_amount", "reported_amount"]
    finding = (
        when(col("reported_rows") == 0, "missing")
        .when(col("expected_rows") == 0, "unexpected")
        .when(col("expected_rows") != col("reported_rows"), "row_count")
        .when(col("expected_amount") != col("reported_amount"), "amount")
    )
    return (
        combined_df.filter(all_of(col(key).isNotNull() for key in keys))
        .groupBy(*keys)
        .agg(*(total(measure).alias(measure) for measure in measures))
        .select(*keys, finding.alias("finding"), *measures)
        .filter(col("finding").isNotNull())
    )
