import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from siltgate.operators.joins import join_lookup
from siltgate.session import SLICE_ROWS, settings
from tests.comparing import to_multiset
from tests.support import get_physical_plan


@pytest.fixture
def rows(spark):
    key_expr = "CASE WHEN id < 3000 THEN 0 WHEN id < 5000 THEN NULL WHEN id < 7000 THEN 1 ELSE id END"
    return spark.range(8000).selectExpr(f"{key_expr} AS key", "id")


@pytest.fixture
def lookup(spark):
    """Lookup table whose int join key hashes differently from the bigint key in ``rows``."""
    return spark.range(0, 8000, 2).selectExpr("int(id) AS key", "-id AS value")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salting_preserves_results_and_balances_partitions(spark, rows, lookup, how):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_lookup(rows, lookup, ["key"], how)
        assert to_multiset(joined_df) == to_multiset(rows.join(lookup, "key", how))
        partition_sizes = dict(
            joined_df.groupBy(spark_partition_id()).count().collect()
        ).values()
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("hot_key", ["NULL", "-1"])
def test_duplicate_hot_key_rows_are_distributed_without_aqe(spark, lookup, hot_key):
    df = spark.range(0, 64_000, 1, 32).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    overrides = {"spark.sql.autoBroadcastJoinThreshold": "-1", SLICE_ROWS: "100"}
    with settings(spark, overrides | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_lookup(df, lookup, ["key"], "anti")
        partition_sizes = dict(
            joined_df.groupBy(spark_partition_id()).count().collect()
        ).values()
    assert sum(partition_sizes) == 64_000 and max(partition_sizes) < 16_000


def test_lookup_is_broadcast_only_within_threshold(spark, rows, lookup):
    assert "SortMergeJoin" not in get_physical_plan(
        join_lookup(rows, lookup, ["key"], "left")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
        assert "SortMergeJoin" in get_physical_plan(
            join_lookup(rows, lookup, ["key"], "left")
        )


@pytest.mark.usefixtures("as_if_large")
def test_salting_avoids_column_name_collisions(spark):
    user_columns = {name: lit("own") for name in ("_key", "_shard", "_shards", "count")}
    df = spark.range(300).select((col("id") % 2).alias("key")).withColumns(user_columns)
    lookup_df = spark.range(1).select(
        col("id").alias("key"), lit("found").alias("value")
    )
    joined_df = join_lookup(df, lookup_df, ["key"], "left")
    assert joined_df.columns == ["key", *user_columns, "value"]
    expected = [(key, *["own"] * 4, value) for key, value in [(0, "found"), (1, None)]]
    assert sorted(map(tuple, joined_df.collect())) == sorted(expected * 150)
