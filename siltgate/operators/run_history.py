"""Reports on trends, costs and changes across workflow updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    lit,
    struct,
    to_date,
    try_divide,
    when,
)

from siltgate.functions.columns import total
from siltgate.functions.json_values import json_integer, json_number, json_text
from siltgate.functions.times import seconds_between
from siltgate.operators import event_log
from siltgate.operators.event_log import EVENT_ORDER, PAYLOAD, UPDATE
from siltgate.operators.joins import join_lookup
from siltgate.operators.ordered import with_next, with_previous

RESIZE_OUTCOMES = ("SUCCEEDED", "PARTIALLY_SUCCEEDED", "FAILED")


def daily_quality(events: DataFrame) -> DataFrame:
    """Return daily pass/fail counts and the failure rate for each dataset and rule."""
    passing = total("passed_records")
    failing = total("failed_records")
    return (
        event_log.extract_rule_results(event_log.get_payloads(events, "flow_progress"))
        .groupBy(to_date("event_time").alias("event_date"), "dataset", "expectation")
        .agg(
            passing.alias("passing_records"),
            failing.alias("failing_records"),
            try_divide(failing, passing + failing).alias("failure_rate"),
        )
    )


def summarize_updates(events: DataFrame) -> DataFrame:
    """Return one summary row per update, using a single scan and aggregation of its events."""
    event_type = col("event_type")
    payload_types = (
        "update_progress",
        "user_action",
        "cluster_resources",
        "flow_progress",
    )
    update_events = event_log.filter_update_events(event_log.flatten(events))

    def get_latest_value(condition: Column, value: Column) -> Column:
        return F.max(when(condition, struct(*EVENT_ORDER, value.alias("value"))))[
            "value"
        ]

    def add_failures(acc: Column, entry: Column) -> Column:
        return acc + coalesce(json_integer(entry, "failed_records"), lit(0))

    rule_entries = event_log.rule_entries("flow_progress")
    parsed_events = event_log.with_payload_per_type(
        update_events, *payload_types
    ).select(
        *UPDATE,
        *EVENT_ORDER,
        event_type,
        json_text("update_progress", "state").alias("state"),
        json_text("user_action", "action").alias("action"),
        json_text("user_action", "user_name").alias("user_name"),
        json_number("cluster_resources", "num_executors").alias("executors"),
        aggregate(rule_entries, lit(0).cast("bigint"), add_failures).alias("failures"),
    )
    return parsed_events.groupBy(*UPDATE).agg(
        F.min(when(event_type == "create_update", col("event_time"))).alias(
            "started_at"
        ),
        F.max("event_time").alias("last_event_at"),
        count("*").alias("event_count"),
        get_latest_value(event_type == "update_progress", col("state")).alias(
            "final_state"
        ),
        get_latest_value(col("action") == "START", col("user_name")).alias(
            "started_by"
        ),
        F.max("executors").alias("peak_executors"),
        total("failures").alias("failing_records"),
    )


def resize_times(events: DataFrame) -> DataFrame:
    """Return each resize request with its outcome and duration.

    Both are null unless the update's next autoscale event reports an outcome.
    """
    autoscale_events = event_log.get_update_payloads(events, "autoscale").select(
        *UPDATE,
        *EVENT_ORDER,
        json_text(PAYLOAD, "status").alias("status"),
        json_number(PAYLOAD, "requested_num_executors").alias("requested_executors"),
    )
    has_outcome = col("next.status").isin(*RESIZE_OUTCOMES)
    resize_seconds = seconds_between(col("event_time"), col("next.event_time"))
    return (
        with_next(
            autoscale_events,
            UPDATE,
            EVENT_ORDER,
            struct("status", "event_time"),
            "next",
        )
        .filter(col("status") == "RESIZING")
        .select(
            "event_id",
            *UPDATE,
            "requested_executors",
            when(has_outcome, col("next.status")).alias("outcome"),
            when(has_outcome, resize_seconds).alias("resize_seconds"),
        )
    )


def executor_hours(events: DataFrame) -> DataFrame:
    """Return total and idle executor hours per workflow and day.

    Each sample covers the interval until the next sample in the same update.
    """
    samples = (
        event_log.get_update_payloads(events, "cluster_resources")
        .select(
            *UPDATE,
            *EVENT_ORDER,
            json_number(PAYLOAD, "num_executors").alias("executors"),
            json_number(PAYLOAD, "avg_task_slot_utilization").alias("utilization"),
        )
        .dropna(subset=["executors", "utilization"])
    )
    hours = col("executors") * seconds_between(col("event_time"), col("until")) / 3600
    return (
        with_next(samples, UPDATE, EVENT_ORDER, col("event_time"), "until")
        .groupBy("workflow_id", to_date("event_time").alias("event_date"))
        .agg(
            count("*").alias("samples"),
            total(hours).alias("executor_hours"),
            total(hours * (1 - col("utilization"))).alias("idle_executor_hours"),
        )
    )


def lineage_changes(events: DataFrame) -> DataFrame:
    """Return the dependencies each update ``added`` or ``removed`` since the previous update.

    Each edge contributes +1 to its own update and -1 to the next one, so it matches at most two
    rows in the join, and unchanged edges net to zero.
    """
    start_times = event_log.get_update_start_times(events)
    order_cols = ["started_at", "update_id"]
    signed_updates = (
        with_previous(
            start_times, ["workflow_id"], order_cols, col("update_id"), "previous"
        )
        .filter(col("previous").isNotNull())
        .selectExpr(
            "workflow_id",
            "update_id AS judged",
            "stack(2, update_id, 1, previous, -1) AS (defined_in, vote)",
        )
        .withColumnRenamed("defined_in", "update_id")
    )
    edges = event_log.extract_dependencies(
        event_log.get_update_payloads(events, "flow_definition")
    )
    return (
        join_lookup(edges, signed_updates, UPDATE, "inner")
        .withColumn("update_id", col("judged"))
        .groupBy(*UPDATE, "output_dataset", "input_dataset")
        .agg((F.min("vote") + F.max("vote")).alias("balance"))
        .filter("balance != 0")
        .withColumn(
            "change_type", when(col("balance") > 0, "added").otherwise("removed")
        )
        .drop("balance")
    )


def runtime_upgrades(events: DataFrame) -> DataFrame:
    """Return the ``create_update`` events where the workflow's runtime version changed."""
    create_events = event_log.runtime_versions(events)
    known_versions = create_events.select(
        "event_id", "workflow_id", "event_time", "runtime_version"
    ).dropna()
    current_version = col("runtime_version")
    return (
        with_previous(
            known_versions,
            ["workflow_id"],
            EVENT_ORDER,
            current_version,
            "previous_version",
        )
        .filter(col("previous_version") != current_version)
        .select(
            "event_id",
            "workflow_id",
            "event_time",
            "previous_version",
            "runtime_version",
        )
    )
