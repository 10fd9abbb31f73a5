"""Check reports on small histories against results calculated by hand, independently of any SQL."""

import json
from datetime import date, datetime, timedelta

from siltgate.operators import feed_checks, reports, run_history, run_models
from siltgate.operators.profiling import null_rate_drift
from siltgate.plans import lineage, users, visitors
from siltgate.sources.literals import create_literal_df
from siltgate.streaming.audit import EVENT_COLUMNS
from tests.comparing import assert_same_rows

DAY = date(2026, 1, 1)


def at(minute: int) -> datetime:
    return datetime(2026, 1, 1) + timedelta(minutes=minute)


def log(spark, *events):
    """Build an event log for workflow ``w`` from (minute, update ID, type, dict or JSON payload) tuples."""
    rows = []
    for index, (minute, update_id, event_type, payload) in enumerate(events):
        payload_json = payload if isinstance(payload, str) else json.dumps(payload)
        origin = ("w", update_id, None)
        details = f'{{"{event_type}": {payload_json}}}'
        rows.append((f"e{index}", at(minute), event_type, origin, details, 1))
    return create_literal_df(spark, rows, EVENT_COLUMNS)


def make_flow_progress_event(passed, failed):
    expectation = {
        "name": "r",
        "dataset": "d",
        "passed_records": passed,
        "failed_records": failed,
    }
    return "flow_progress", {"data_quality": {"expectations": [expectation]}}


def make_flow_definition_event(output, *inputs):
    return "flow_definition", {"output_dataset": output, "input_datasets": inputs}


def make_cluster_resources_event(num_executors, utilization):
    sample = {"num_executors": num_executors, "avg_task_slot_utilization": utilization}
    return "cluster_resources", sample


def changes(spark, *rows):
    """Build a user change feed from (user ID, operation, sequence, delivery) tuples."""
    records = [
        (user_id, "n", "c", op, sequence, None, delivery)
        for user_id, op, sequence, delivery in rows
    ]
    return create_literal_df(spark, records, f"{users.FILE_COLUMNS}, delivery int")


def test_update_summaries_and_daily_quality(spark):
    events_df = log(
        spark,
        (0, "u", "user_action", {"action": "START", "user_name": "kim"}),
        (1, "u", "create_update", {}),
        (9, "u", "update_progress", {"state": "FAILED"}),
        (2, "u", "update_progress", {"state": "RUNNING"}),
        (3, "u", *make_cluster_resources_event(8, 0.5)),
        (4, "u", *make_cluster_resources_event(2, 0.5)),
        (5, "u", *make_flow_progress_event(7, 3)),
        (6, "u", *make_flow_progress_event(8, 2)),
        (7, None, *make_flow_progress_event(5, 0)),
    )
    expected_summary = ("w", "u", at(1), at(9), 8, "FAILED", "kim", 8.0, 5)
    assert_same_rows(run_history.summarize_updates(events_df), [expected_summary])
    assert_same_rows(
        run_history.daily_quality(events_df), [(DAY, "d", "r", 20, 5, 0.2)]
    )


def test_executor_hours_use_interval_to_next_sample_in_same_update(spark):
    samples = [
        (0, "u", 4, 0.25),
        (30, "u", 2, 1.0),
        (90, "u", 9, 0.0),
        (10, "v", 5, 0.0),
    ]
    events_df = log(
        spark,
        *(
            (minute, update_id, *make_cluster_resources_event(*rest))
            for minute, update_id, *rest in samples
        ),
    )
    assert_same_rows(
        run_history.executor_hours(events_df), [("w", DAY, 4, 2.0 + 2.0, 1.5)]
    )


def test_resize_request_is_matched_only_to_next_event(spark):
    steps = [
        (0, "RESIZING", 3),
        (1, "RESIZING", 5),
        (3, "SUCCEEDED", 5),
        (4, "RESIZING", 1),
    ]
    payloads = [
        (minute, {"status": s, "requested_num_executors": n}) for minute, s, n in steps
    ]
    events_df = log(
        spark, *((minute, "u", "autoscale", payload) for minute, payload in payloads)
    )
    expected = [
        ("e0", 3.0, None, None),
        ("e1", 5.0, "SUCCEEDED", 120.0),
        ("e3", 1.0, None, None),
    ]
    assert_same_rows(
        run_history.resize_times(events_df).drop("workflow_id", "update_id"), expected
    )


def test_lineage_changes_and_stale_datasets(spark, tmp_path):
    completed_event = "update_progress", {"state": "COMPLETED"}
    events_df = log(
        spark,
        (0, "u1", "create_update", {}),
        (1, "u1", *make_flow_definition_event("silver", "bronze", "old")),
        (2, "u1", *make_flow_definition_event("gold", "silver")),
        (30, "u1", *completed_event),
        (60, "u2", "create_update", {}),
        (61, "u2", *make_flow_definition_event("silver", "bronze", "new")),
        (120, "u2", *completed_event),
    )
    edge_changes = [("silver", "new", "added"), ("silver", "old", "removed")]
    edge_changes += [("gold", "silver", "removed")]
    assert_same_rows(
        run_history.lineage_changes(events_df),
        [("w", "u2", *change) for change in edge_changes],
    )
    events_df.write.parquet(str(tmp_path / "run_events.parquet"))
    assert_same_rows(
        lineage.stale_datasets(spark, str(tmp_path)), [("gold", at(30), 1, 1.5)]
    )


def test_anomaly_threshold_is_three_stddevs_above_baseline_mean(spark):
    baseline = [
        (failed, f"u{failed}", *make_flow_progress_event(10 - failed, failed))
        for failed in (1, 2, 3)
    ]
    recent = [
        (2000, f"u{failed}", *make_flow_progress_event(10 - failed, failed))
        for failed in (5, 6)
    ]
    actual_df = run_models.quality_anomalies(
        log(spark, *baseline, *recent), date(2026, 1, 2)
    )
    expected = [
        ("w", "u5", "d", "r", 0.5, 0.5, False),
        ("w", "u6", "d", "r", 0.6, 0.5, True),
    ]
    assert_same_rows(actual_df, expected)


def test_runtime_versions_are_read_verbatim_using_last_duplicate_json_key(spark):
    versions = ["14.1", "14.10", '"13", "dbr_version": "14.10"', '"15"']
    payloads = [
        f'{{"runtime_version": {{"dbr_version": {version}}}}}' for version in versions
    ]
    events_df = log(
        spark,
        *((n, f"u{n}", "create_update", payload) for n, payload in enumerate(payloads)),
    )
    expected_versions = [
        ("w", f"u{n}", version)
        for n, version in enumerate(["14.1", "14.10", "14.10", "15"])
    ]
    assert_same_rows(reports.runtime_versions(events_df), expected_versions)
    expected_upgrades = [
        ("e1", "w", at(1), "14.1", "14.10"),
        ("e3", "w", at(3), "14.10", "15"),
    ]
    assert_same_rows(run_history.runtime_upgrades(events_df), expected_upgrades)


def test_change_is_late_if_earlier_delivery_has_higher_sequence(spark):
    arrivals = [
        (1, 10, 1),
        (2, 5, 1),
        (1, 3, 2),
        (1, 8, 2),
        (1, 10, 2),
        (2, 6, 2),
        (None, 1, 2),
    ]
    changes_df = changes(
        spark, *((user_id, "UPDATE", *rest) for user_id, *rest in arrivals)
    )
    assert_same_rows(
        feed_checks.summarize_late_changes(changes_df, users.FEED),
        [(1, 2, 0, 0, None), (2, 4, 2, 1, 7)],
    )


def test_null_rate_drift_flags_only_significant_changes(spark):
    null_counts = {1: 10, 2: 14, 3: 60}
    rows = [
        (None if n < null_counts[delivery] else n, delivery)
        for delivery in null_counts
        for n in range(100)
    ]
    drift_df = null_rate_drift(create_literal_df(spark, rows, "x int, delivery int"))
    expected = [(1, 0.1, None, False), (2, 0.14, 0.1, False), (3, 0.6, 0.12, True)]
    assert_same_rows(drift_df.drop("column_name"), expected)


def test_hits_by_user_status(spark, tmp_path):
    feed = [(1, "INSERT", 9), (2, "INSERT", 6), (2, "DELETE", 7), (3, "INSERT", 5)]
    feed = changes(spark, *((*change, 1) for change in [*feed, (None, "TRUNCATE", 5)]))
    feed.write.parquet(str(tmp_path / "user_changes.parquet"))
    hits = [(user_id, 1) for user_id in (1, 1, 2, 3, 4, None, None)]
    hits = create_literal_df(spark, hits, "user_id bigint, delivery int")
    hits.write.parquet(str(tmp_path / "page_hits.parquet"))
    expected = [
        ("current", 2, 1),
        ("removed", 2, 2),
        ("unknown", 1, 1),
        ("anonymous", 2, 0),
    ]
    assert_same_rows(
        visitors.hits_by_user_status(spark, str(tmp_path)).drop("delivery"), expected
    )
