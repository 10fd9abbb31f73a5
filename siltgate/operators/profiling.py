"""Data profiling for exploring a table before defining its quality rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, sqrt, trim, try_divide, when
from pyspark.sql.types import StringType

from siltgate.functions.columns import is_true, quoted, total, union_all
from siltgate.operators.rules import RuleSet
from siltgate.sources.files import DELIVERY
from siltgate.sources.literals import create_literal_df


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def value_counts(df: DataFrame) -> DataFrame:
    """Count ``rows`` per ``column_name`` and ``value`` across all string columns in one scan."""
    unpivoted_df = df.unpivot(
        [], [*map(quoted, text_columns(df))], "column_name", "value"
    )
    return unpivoted_df.groupBy("column_name", "value").agg(F.count("*").alias("rows"))


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return exact row, null, blank and distinct counts and the max length per string column."""
    column_names = [(name,) for name in text_columns(df)]
    columns_df = create_literal_df(df.sparkSession, column_names, "column_name string")
    value, count = col("value"), col("rows")
    return (
        union_all([value_counts(df), columns_df])
        .groupBy("column_name")
        .agg(
            total(count).alias("row_count"),
            total(when(value.isNull(), count)).alias("null_rows"),
            total(when(trim(value) == "", count)).alias("blank_rows"),
            F.count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
        )
    )


def sampled_failure_rates(
    df: DataFrame, rules: RuleSet, fraction: float, seed: int
) -> DataFrame:
    """Estimate each rule's ``failure_rate``, evaluating only the rows of one Bernoulli sample."""
    sample_size = col("passed_records") + col("failed_records")
    return rules.score(df.sample(fraction=fraction, seed=seed)).select(
        "expectation",
        df.agg(F.count("*")).scalar().alias("input_rows"),
        sample_size.alias("sample_rows"),
        try_divide("failed_records", sample_size).alias("failure_rate"),
    )


def null_rate_drift(df: DataFrame, z_threshold: float = 4) -> DataFrame:
    """Compare each column's ``null_rate`` per delivery with the ``earlier_rate`` of all prior rows.

    A column is marked ``drifted`` if the rates differ by more than ``z_threshold`` standard errors
    in a two-proportion z-test. The table is scanned once and aggregated to one row per delivery.
    """
    columns = [quoted(name) for name in df.columns if name != DELIVERY]
    null_count_exprs = (expr(f"count_if({name} IS NULL) AS {name}") for name in columns)
    counts = df.groupBy(DELIVERY).agg(F.count("*").alias("_rows"), *null_count_exprs)
    baseline_window = (
        Window.partitionBy("column_name")
        .orderBy(DELIVERY)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_count = col("_rows")
    null_count = col("_nulls")
    baseline_rows = F.sum(row_count).over(baseline_window)
    baseline_nulls = F.sum(null_count).over(baseline_window)
    null_rate = null_count / row_count
    baseline_rate = baseline_nulls / baseline_rows
    pooled_rate = (null_count + baseline_nulls) / (row_count + baseline_rows)
    std_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / row_count + 1 / baseline_rows)
    )
    return counts.unpivot([DELIVERY, "_rows"], columns, "column_name", "_nulls").select(
        DELIVERY,
        "column_name",
        null_rate.alias("null_rate"),
        baseline_rate.alias("earlier_rate"),
        is_true(F.abs(null_rate - baseline_rate) > z_threshold * std_error).alias(
            "drifted"
        ),
    )
