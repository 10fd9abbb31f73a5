from pathlib import Path

import pytest

from siltgate.operators import reports
from siltgate.operators.ranking import top_per_group
from siltgate.plans import hits, monitoring, names, users
from siltgate.sources.datasets import read_dataset
from siltgate.sources.scratch import scratch_root
from tests.comparing import to_multiset
from tests.support import get_physical_plan


def test_stored_reports_match_standalone_reports_and_are_overwritten_on_rerun(
    spark, store, sample_dir
):
    events_df = read_dataset(spark, sample_dir, "run_events")
    monitoring.store_reports(store, events_df, workflow_id="wf-main")
    quality_df = monitoring.quality_report(spark, sample_dir).filter(
        "workflow_id = 'wf-main'"
    )
    assert (
        to_multiset(store.table("quality"))
        == to_multiset(quality_df.drop("workflow_id"))
        != to_multiset([])
    )
    latest_events_sql = "SELECT * FROM selected_events JOIN latest_update ON origin.update_id = update_id"
    definitions_df = spark.sql(
        f"{latest_events_sql} WHERE event_type = 'flow_definition'"
    )
    assert definitions_df.count() == store.table("lineage").count()

    counts_df = monitoring.store_reports(store, events_df, workflow_id="nobody")
    assert dict(counts_df.collect()) == dict.fromkeys(monitoring.REPORTS, 0)
    with pytest.raises(ValueError, match="either"):
        monitoring.store_reports(store, events_df)


@pytest.mark.parametrize(
    "job",
    [
        monitoring.monitoring_reports,
        users.change_feed_audit,
        names.top_names_per_year,
        hits.quarantine_replay,
    ],
)
def test_job_leaves_only_result_store_in_scratch_dir(spark, sample_dir, job):
    scratch_dir = Path(scratch_root(spark))
    existing_paths = set(scratch_dir.glob("*"))
    assert job(spark, sample_dir).count()
    (store_dir,) = set(scratch_dir.glob("*")) - existing_paths
    assert (store_dir / "_database").exists()


def test_report_parses_payload_once_and_pushes_down_filter(spark, sample_dir):
    events_df = read_dataset(spark, sample_dir, "run_events")
    plan = get_physical_plan(
        reports.executors(events_df).filter("current_executors > 1")
    )
    assert plan.count("parseJson") == 1
    assert "EqualTo(event_type,cluster_resources)" in plan


def test_event_log_is_not_shuffled_when_latest_update_set_is_small(spark, sample_dir):
    plan = get_physical_plan(monitoring.slot_utilization(spark, sample_dir))
    assert "Exchange hashpartitioning" not in plan


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id < 90 AS hot")
    plan = get_physical_plan(top_per_group(df, ["hot"], ["id"], 3))
    assert "Partial" in plan.partition("Exchange")[2].partition("WindowGroupLimit")[2]
