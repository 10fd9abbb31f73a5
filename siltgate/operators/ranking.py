"""Top-N and rank per group, without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, row_number

from siltgate.operators.joins import join_lookup


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their 1-based ``position``.

    Spark rewrites the row number filter as a limit that each task applies before the shuffle, so
    even the largest group shuffles at most ``n`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("position", position).filter(col("position") <= n)


def with_rank_in_group(
    df: DataFrame,
    population_df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    output_col: str,
) -> DataFrame:
    """Add the rank of each row's ``order_col`` value within its group in ``population_df``.

    The rank is the number of population rows with an equal or lower value, or null if there are
    none. It is computed by counting instead of sorting: each population row is compared only with
    the ``df`` rows in its group, so ``df`` should have few rows per group.
    """
    population_values = population_df.select(
        *group_cols, col(order_col).alias("_rival")
    )
    ranks = (
        join_lookup(
            population_values,
            df.select(*group_cols, order_col).distinct(),
            group_cols,
            "inner",
        )
        .filter(col("_rival") <= col(order_col))
        .groupBy(*group_cols, order_col)
        .agg(count("*").cast("int").alias(output_col))
    )
    return df.join(ranks, [*group_cols, order_col], "left")
