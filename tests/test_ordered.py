import random
from itertools import groupby
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, count, lag, lead, lit, spark_partition_id

from siltgate.operators import ordered
from siltgate.operators.ordered import (
    MAX_CUTS,
    as_of_join,
    runs,
    with_next,
    with_previous,
)
from siltgate.plans import visitors
from siltgate.session import SLICE_ROWS, settings
from siltgate.sources.literals import create_literal_df
from tests.comparing import to_multiset
from tests.support import get_physical_plan

COLUMNS = "key int, time int, value string"


@pytest.fixture(
    params=[1, 7, 10**9], ids=["every_row_a_cut", "short_slices", "one_slice"]
)
def any_slicing(spark, request):
    with settings(spark, {SLICE_ROWS: str(request.param)}):
        yield


def generate_time_series(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (key, time, rng.choice(["a", "a", "a", "a", "b", None]))
        for key, size in ((1, 300), (None, 30), (2, 5), (3, 1))
        for time in sorted(rng.sample(range(-500, 500), size))
    ]


@pytest.mark.usefixtures("any_slicing")
@pytest.mark.parametrize(("sliced", "plain"), [(with_next, lead), (with_previous, lag)])
def test_sliced_lead_and_lag_match_native_window(spark, sliced, plain):
    df = create_literal_df(spark, generate_time_series(1), COLUMNS)
    expected_df = df.select(
        "*", plain("value").over(Window.partitionBy("key").orderBy("time"))
    )
    assert to_multiset(
        sliced(df, ["key"], ["time"], col("value"), "other")
    ) == to_multiset(expected_df)


@pytest.mark.usefixtures("any_slicing")
def test_runs_are_merged_across_slices(spark):
    rows = generate_time_series(2) + [(4, time, "same") for time in range(100)]
    groups = [list(group) for _, group in groupby(rows, lambda row: (row[0], row[2]))]
    expected = []
    for group, next_group in zip(groups, [*groups[1:], None]):
        key, start, value = group[0]
        end = next_group[0][1] if next_group and next_group[0][0] == key else None
        expected.append((key, value, start, end, len(group)))
    actual_df = runs(
        create_literal_df(spark, rows, COLUMNS), ["key"], "time", ["value"]
    )
    assert to_multiset(actual_df) == to_multiset(expected)


@pytest.mark.usefixtures("any_slicing")
def test_as_of_join_forward_fills_sparse_history_across_slices(spark):
    history = generate_time_series(3)[10::25]
    probes = [row[:2] for row in generate_time_series(4) + history + history]

    def get_value_as_of(key, time):
        prior_rows = [
            row
            for row in history
            if key is not None and row[0] == key and row[1] <= time
        ]
        return prior_rows[-1][2] if prior_rows else None

    input_dfs = create_literal_df(
        spark, probes, "key int, time int"
    ), create_literal_df(spark, history, COLUMNS)
    expected = [(*probe, get_value_as_of(*probe)) for probe in probes]
    assert to_multiset(as_of_join(*input_dfs, ["key"], "time", "value")) == to_multiset(
        expected
    )


def test_no_rows_are_lost_when_boundary_candidates_exceed_limit(spark):
    df = spark.range(3 * MAX_CUTS).withColumn("key", lit(1))
    with settings(spark, {SLICE_ROWS: "1"}):
        lead_df = with_next(df, ["key"], ["id"], col("id"), "next")
        gaps_df = lead_df.groupBy(col("next") - col("id")).count()
        assert dict(gaps_df.collect()) == {1: 3 * MAX_CUTS - 1, None: 1}


def test_skewed_key_is_distributed_across_partitions(spark):
    df = spark.range(100_000).withColumn("key", (col("id") < 0).cast("int"))
    overrides = {
        SLICE_ROWS: "500",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        lead_df = with_next(df, ["key"], ["id"], col("id"), "next")
        partition_sizes = (
            lead_df.groupBy(spark_partition_id()).agg(count("next")).collect()
        )
    assert max(size for _, size in partition_sizes) < 25_000


def test_as_of_join_scans_each_table_once(spark, sample_dir):
    with patch.object(
        ordered, "materialize", wraps=ordered.materialize
    ) as materialize_spy:
        result_df = visitors.hits_by_city_as_of(spark, sample_dir)
    (timeline_df,) = (call.args[0] for call in materialize_spy.call_args_list)
    assert get_physical_plan(timeline_df).count("FileScan") == 2
    assert not any(sample_dir in path for path in result_df.inputFiles())
