"""Workflow monitoring reports and streaming dashboard tables built from the shared event log."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, percentile_approx, struct

from siltgate.functions.columns import union_all
from siltgate.operators import event_log, reports
from siltgate.operators.event_log import EVENT_ORDER, UPDATE
from siltgate.sources.datasets import dataset_files, read_dataset
from siltgate.sources.files import Files
from siltgate.sources.scratch import leaving_nothing, materialize
from siltgate.sources.store import Store
from siltgate.sources.tables import replace_table
from siltgate.streaming.drain import drain
from siltgate.streaming.steps import Source, SummaryTable
from siltgate.streaming.summaries import Summary, SummaryTarget
from siltgate.streaming.workflow import Workflow

MAIN_WORKFLOW = "wf-main"
MAIN_TABLE = "traffic.gold_summary"


class Report(NamedTuple):
    compute: Callable[[DataFrame], DataFrame]
    latest_update_only: bool
    comment: str


REPORTS = {
    "lineage": Report(reports.lineage, True, "Each dataset and its inputs."),
    "quality": Report(
        reports.quality, True, "Passing and failing records per dataset and rule."
    ),
    "autoscale": Report(
        reports.autoscale, True, "Requested executors by status over time."
    ),
    "utilization": Report(
        reports.utilization, True, "Task-slot utilization over time."
    ),
    "executors": Report(reports.executors, True, "Executor counts over time."),
    "user_actions": Report(reports.user_actions, False, "Who did what, and when."),
    "runtime_versions": Report(
        reports.runtime_versions, False, "The runtime of each update."
    ),
}
# Keep the latest update per workflow, using its totals from the most recent batch.
_LATEST_QUALITY_SUMMARY = Summary(
    ["workflow_id"],
    maximums={
        "latest": "struct(created, batch, update_id, passing_records, failing_records)"
    },
    shown=[
        "workflow_id",
        "latest.update_id",
        "latest.created.event_time AS started_at",
        "coalesce(latest.passing_records, 0) AS passing_records",
        "coalesce(latest.failing_records, 0) AS failing_records",
    ],
)


def store_reports(
    store: Store,
    events: DataFrame,
    *,
    table: str | None = None,
    workflow_id: str | None = None
) -> DataFrame:
    """Overwrite all reports for the producers of ``table`` or one workflow; return row counts.

    The selected events are materialized once. They and their single latest update are registered
    as the temporary views ``selected_events`` and ``latest_update``.
    """
    if (table is None) == (workflow_id is None):
        raise ValueError("give either a table or a workflow id")
    if table is None:
        view_df = event_log.filter_by_workflow(events, workflow_id)
    else:
        producers = event_log.find_producers(events, table)
        view_df = events.join(
            producers, expr("origin.workflow_id = workflow_id"), "semi"
        )
    view_df.createOrReplaceTempView("selected_events")
    _get_latest_update(view_df).createOrReplaceTempView("latest_update")
    with leaving_nothing(store.spark):
        selected_df = (
            view_df if table is None else event_log.filter_by_producers(events, table)
        )
        return _store_reports(store, materialize(selected_df))


def _get_latest_update(events: DataFrame) -> DataFrame:
    updates = event_log.filter_by_event_type(events, "create_update").select(
        *UPDATE, *EVENT_ORDER
    )
    return updates.orderBy(*map(desc, EVENT_ORDER)).limit(1)


def _store_reports(store: Store, selected_df: DataFrame) -> DataFrame:
    update_ids = [row.update_id for row in _get_latest_update(selected_df).collect()]
    latest_events = selected_df.filter(col("origin.update_id").isin(update_ids))

    def store_report(name: str, report: Report) -> DataFrame:
        report_df = report.compute(
            latest_events if report.latest_update_only else selected_df
        )
        stored_df = replace_table(store, name, report_df, report.comment)
        return stored_df.agg(lit(name).alias("report"), count("*").alias("row_count"))

    # Submit the reports concurrently because each is too small to saturate the cluster.
    with ThreadPoolExecutor(len(REPORTS)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(store.spark)(store_report), name, report
            )
            for name, report in REPORTS.items()
        ]
    return union_all(future.result() for future in futures)


def keep_quality_board(store: Store, events: Files) -> DataFrame:
    """Incrementally maintain each workflow's latest update and its data quality totals.

    Totals are stored for every update because progress events may arrive before the start event.
    Only the updates affected by a batch are merged into the dashboard table.
    """
    summary = Summary(
        UPDATE,
        sums={"passing_records": "passed_records", "failing_records": "failed_records"},
        maximums={"created": "created"},
    )
    new_events = events.arrivals(store, "update_totals")
    facts = _extract_quality_facts(new_events.like)
    totals = SummaryTarget(
        store, "update_totals", facts, summary, "Rule totals of every update."
    )
    schema_df = _get_started_update_totals(totals.table.read(), "0")
    comment = "Rule totals of each latest update."
    dashboard = SummaryTarget(
        store,
        "quality_board",
        schema_df,
        _LATEST_QUALITY_SUMMARY,
        comment,
        owner=totals.table,
    )

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        totals.merge(_extract_quality_facts(batch_df), batch_id)
        _, changed_df = totals.table.before_and_after(batch_id)
        dashboard.merge(_get_started_update_totals(changed_df, batch_id), batch_id)

    drain(new_events, totals.table, merge_batch)
    return dashboard.table.read()


def keep_utilization_windows(store: Store, events: Source) -> DataFrame:
    """Aggregate new samples, however late, into 10-minute windows that slide every 5 minutes."""

    def assign_windows(new_events: DataFrame) -> DataFrame:
        window = F.window("event_time", "10 minutes", "5 minutes")
        return _utilization_samples(new_events).withColumn(
            "window_start", window["start"]
        )

    keys = ["workflow_id", "window_start"]
    table = SummaryTable(
        "utilization_windows",
        reads=events,
        query=assign_windows,
        summary=Summary(
            keys,
            sums={"samples": lit(1), "total": "utilization"},
            maximums={"max_utilization": "utilization"},
            shown=[
                *keys,
                "samples",
                "total / samples AS avg_utilization",
                "max_utilization",
            ],
        ),
        comment="Task-slot utilization of each workflow over sliding periods.",
    )
    return Workflow("monitoring", [table]).run(store).table(table.name)


def monitoring_reports(
    spark: SparkSession, data_dir: str, table: str = MAIN_TABLE
) -> DataFrame:
    """Write all seven reports for the workflows that produce ``table`` and return row counts."""
    return store_reports(
        Store.scratch(spark, "monitoring"), _read_events(spark, data_dir), table=table
    )


def event_log_by_workflow(
    spark: SparkSession, data_dir: str, workflow_id: str = MAIN_WORKFLOW
) -> DataFrame:
    """Return the flattened events for one workflow."""
    return event_log.flatten(
        event_log.filter_by_workflow(_read_events(spark, data_dir), workflow_id)
    )


def event_log_by_table(
    spark: SparkSession, data_dir: str, table: str = MAIN_TABLE
) -> DataFrame:
    """Return the flattened events for the workflows that produce ``table``."""
    return event_log.flatten(
        event_log.filter_by_producers(_read_events(spark, data_dir), table)
    )


def latest_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently started update for each workflow."""
    return event_log.get_latest_updates(_read_events(spark, data_dir))


def update_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset and its inputs, as defined by each workflow's latest update."""
    return reports.lineage(_read_latest_events(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passing and failing records per dataset and rule in each workflow's latest update."""
    return reports.quality(_read_latest_events(spark, data_dir), per=["workflow_id"])


def autoscale_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested executor counts by resize status for each workflow's latest update."""
    return reports.autoscale(_read_latest_events(spark, data_dir))


def slot_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task-slot utilization over time for each workflow's latest update."""
    return reports.utilization(_read_latest_events(spark, data_dir))


def executor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current, requested and optimal executor counts for each workflow's latest update."""
    return reports.executors(_read_latest_events(spark, data_dir))


def user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of user actions from the full event log."""
    return reports.user_actions(_read_events(spark, data_dir))


def runtime_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runtime version each update started with, from the full event log."""
    return reports.runtime_versions(_read_events(spark, data_dir))


def approx_utilization_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and 95th percentile utilization per workflow, within 0.1% rank error."""
    quantiles = percentile_approx("utilization", [0.5, 0.95], accuracy=1000)
    return (
        _utilization_samples(_read_events(spark, data_dir))
        .groupBy("workflow_id")
        .agg(
            count("*").alias("samples"),
            quantiles[0].alias("p50"),
            quantiles[1].alias("p95"),
        )
    )


def stream_latest_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log into data quality totals for each workflow's latest update."""
    events = dataset_files(data_dir, "run_events")
    return keep_quality_board(Store.scratch(spark, "monitoring"), events)


def stream_utilization_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log into per-workflow utilization over 10-minute sliding windows."""
    events = dataset_files(data_dir, "run_events")
    return keep_utilization_windows(Store.scratch(spark, "monitoring"), events)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "run_events")


def _read_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_log.of_latest_updates(_read_events(spark, data_dir))


def _utilization_samples(events: DataFrame) -> DataFrame:
    return reports.utilization(events).filter(
        "workflow_id IS NOT NULL AND utilization IS NOT NULL"
    )


def _extract_quality_facts(events: DataFrame) -> DataFrame:
    starts = event_log.filter_by_event_type(events, "create_update").filter(
        "workflow_id IS NOT NULL"
    )
    results = event_log.extract_rule_results(
        event_log.get_update_payloads(events, "flow_progress")
    )
    return union_all(
        [
            starts.select(*UPDATE, struct(*EVENT_ORDER).alias("created")),
            results.select(*UPDATE, "passed_records", "failed_records"),
        ]
    )


def _get_started_update_totals(totals: DataFrame, batch_id: str) -> DataFrame:
    return totals.filter("created IS NOT NULL").withColumn(
        "batch", lit(batch_id).cast("bigint")
    )
