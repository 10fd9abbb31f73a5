"""Check that incremental jobs match a single batch run, even with a crash at every step."""

import pyarrow.parquet as pq
import pytest

from siltgate.plans import (
    hits,
    hits_duckdb,
    monitoring,
    monitoring_duckdb,
    report_checks,
)
from siltgate.sources.datasets import read_dataset
from siltgate.streaming.audit import AUDIT_TABLE, read_rule_counts
from tests.awkward_tables import DELIVERY_IDS
from tests.comparing import assert_same_as_sql, to_multiset
from tests.support import ParquetFeed, run_with_crashes

JOBS = {
    "distinct_hits": (
        hits.keep_distinct_hits,
        "page_hits",
        hits_duckdb.STREAM_DEDUPE_HITS,
    ),
    "clean_hits_quarantine": (
        hits.split_hits,
        "page_hits",
        hits_duckdb.QUARANTINE_HITS,
    ),
    "hourly_rule_metrics": (
        hits.keep_hourly_rule_metrics,
        "page_hits",
        hits_duckdb.STREAM_HOURLY_RULE_METRICS,
    ),
    "quality_board": (
        monitoring.keep_quality_board,
        "run_events",
        monitoring_duckdb.STREAM_LATEST_QUALITY,
    ),
    "utilization_windows": (
        monitoring.keep_utilization_windows,
        "run_events",
        monitoring_duckdb.STREAM_UTILIZATION_WINDOWS,
    ),
}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("target", JOBS)
def test_incremental_results_match_batch_sql_despite_crashes(
    spark, store, tmp_path, awkward_dir, target
):
    job, source, sql = JOBS[target]
    feed = ParquetFeed(
        tmp_path / source, read_dataset(spark, awkward_dir, source).schema.toDDL()
    )
    rows = (
        pq.read_table(f"{awkward_dir}/{source}.parquet").sort_by("delivery").to_pylist()
    )
    batch_size = len(rows) // len(DELIVERY_IDS) + 1
    for start in range(0, len(rows), batch_size):
        feed.add(rows[start : start + batch_size])
        run_with_crashes(lambda: job(store, feed.files), first_attempt_publishes=False)
    assert_same_as_sql(store.table(target), sql, awkward_dir)


def test_completeness_is_updated_regardless_of_arrival_order(store, tmp_path):
    schema = "record_key bigint, delivery int"
    expected_feed, report_feed = (
        ParquetFeed(tmp_path / name, schema) for name in ("expected", "report")
    )

    def refresh_statuses():
        status_df = report_checks.track_completeness(
            store, expected_feed.files, report_feed.files
        )
        return {row.record_key: row.status for row in status_df.collect()}

    expected_feed.add([(1, 1), (2, 1), (2, 1), (None, 1)])
    report_feed.add([(1, 1), (3, 1), (None, 1)])
    assert refresh_statuses() == {1: "on_time", 2: "missing"}
    expected_feed.add([(3, 9), (4, 9)])
    report_feed.add([(1, 9), (2, 9), (5, 9)])
    assert refresh_statuses() == {1: "on_time", 2: "late", 3: "on_time", 4: "missing"}


def test_retried_update_is_audited_once(spark, store, awkward_dir):
    hits_df = read_dataset(spark, awkward_dir, "page_hits").filter("delivery < 10")
    assert run_with_crashes(lambda: hits.audit_hit_updates(store, hits_df)) == 3
    create_events_df = store.table(AUDIT_TABLE).filter("event_type = 'create_update'")
    assert to_multiset(create_events_df.select("origin.update_id")) == to_multiset(
        [("u-1",), ("u2",)]
    )
    input_counts_df = read_rule_counts(store).groupBy("dataset").sum("input_rows")
    expected_counts = {
        "hits_checked": hits_df.count(),
        "hits_counted": store.table("hits_checked").count(),
    }
    assert dict(input_counts_df.collect()) == expected_counts

    events_before = to_multiset(store.table(AUDIT_TABLE))
    hits.audit_hit_updates(store, hits_df)
    assert to_multiset(store.table(AUDIT_TABLE)) == events_before


def test_audit_table_has_one_file_per_publish(spark, store, sample_dir):
    hits.audit_hit_updates(store, read_dataset(spark, sample_dir, "page_hits"))
    assert len(store.table(AUDIT_TABLE).inputFiles()) == 3
