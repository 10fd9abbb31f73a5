"""Standard monitoring reports over any subset of the event log.

Events with a missing or malformed payload are kept, with nulls in the affected fields.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from siltgate.functions.json_values import json_number, json_text
from siltgate.operators import event_log
from siltgate.operators.event_log import (
    PAYLOAD,
    UPDATE,
    get_payloads,
    extract_rule_results,
)

# Maps each resize status to the output column for its requested executor count.
AUTOSCALE_COLUMNS = {
    "RESIZING": "starting_num_executors",
    "SUCCEEDED": "succeeded_num_executors",
    "PARTIALLY_SUCCEEDED": "partially_succeeded_num_executors",
    "FAILED": "failed_num_executors",
}


def lineage(events: DataFrame) -> DataFrame:
    """Return the output and the inputs (as a JSON array) of each dataset definition."""
    return get_payloads(events, "flow_definition").select(
        "workflow_id",
        json_text(PAYLOAD, "output_dataset").alias("output_dataset"),
        json_text(PAYLOAD, "input_datasets").alias("input_dataset"),
    )


def quality(events: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Sum passing and failing records by dataset, rule and any event columns listed in ``per``."""
    return (
        extract_rule_results(get_payloads(events, "flow_progress"))
        .groupBy(*per, "dataset", "expectation")
        .agg(
            F.sum("passed_records").alias("passing_records"),
            F.sum("failed_records").alias("failing_records"),
        )
    )


def autoscale(events: DataFrame) -> DataFrame:
    """Return requested executor counts over time, with one column per resize status."""
    resize_events = get_payloads(events, "autoscale").select(
        "workflow_id",
        "event_time",
        json_text(PAYLOAD, "status").alias("status"),
        json_number(PAYLOAD, "requested_num_executors").alias("requested"),
    )
    status_cols = (
        when(col("status") == status, col("requested")).alias(column)
        for status, column in AUTOSCALE_COLUMNS.items()
    )
    return resize_events.select("workflow_id", "event_time", *status_cols)


def utilization(events: DataFrame) -> DataFrame:
    """Return task slot utilization over time."""
    return get_payloads(events, "cluster_resources").select(
        "workflow_id",
        "event_time",
        json_number(PAYLOAD, "avg_task_slot_utilization").alias("utilization"),
    )


def executors(events: DataFrame) -> DataFrame:
    """Return current, requested and optimal executor counts over time."""
    target_fields = ("latest_requested_num_executors", "optimal_num_executors")
    return get_payloads(events, "cluster_resources").select(
        "workflow_id",
        "event_time",
        json_number(PAYLOAD, "num_executors").alias("current_executors"),
        *(json_number(PAYLOAD, field).alias(field) for field in target_fields),
        json_text(PAYLOAD, "state").alias("autoscaling_state"),
    )


def user_actions(events: DataFrame) -> DataFrame:
    """Return an audit log of actions with their user and timestamp."""
    fields = (
        json_text(PAYLOAD, field).alias(field) for field in ("action", "user_name")
    )
    return get_payloads(events, "user_action").select(
        "workflow_id", "event_time", *fields
    )


def runtime_versions(events: DataFrame) -> DataFrame:
    """Return the runtime version that each update started with."""
    return event_log.runtime_versions(events).select(*UPDATE, "runtime_version")
