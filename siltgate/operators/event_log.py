"""Helpers for querying the workflow event log.

An event has ``event_id``, ``event_time``, ``event_type``, an ``origin`` struct, and ``details``:
JSON whose only top-level key is the event type. An *update* is one run of a workflow.

Payloads are parsed once, after any filters and joins that do not need them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, struct, try_variant_get, when

from siltgate.functions.json_values import (
    quote_json_floats,
    json_array,
    json_integer,
    json_text,
    with_json_value,
)
from siltgate.operators.joins import join_lookup

UPDATE = ["workflow_id", "update_id"]
EVENT_ORDER = ["event_time", "event_id"]
PAYLOAD = "payload"
# JSON path of the runtime version in a create_update payload.
RUNTIME_VERSION = "runtime_version.dbr_version"


def flatten(events: DataFrame) -> DataFrame:
    """Flatten the fields of ``origin`` into top-level columns."""
    origin_columns = ["origin.workflow_id", "origin.update_id", "origin.flow_name"]
    return events.select(
        "event_id", "event_time", "event_type", *origin_columns, "details"
    )


def filter_by_event_type(events: DataFrame, *event_types: str) -> DataFrame:
    """Return the flattened events of the given types."""
    return flatten(events).filter(col("event_type").isin(*event_types))


def with_payload(flat_events: DataFrame, event_type: str) -> DataFrame:
    """Add ``payload``: the ``event_type`` entry of ``details``, or null if the JSON is invalid."""
    return with_json_value(flat_events, "details", PAYLOAD, f".{event_type}")


def with_payload_per_type(flat_events: DataFrame, *event_types: str) -> DataFrame:
    """Add a payload column named after each event type, populated only for events of that type."""
    type_col = col("event_type")
    masked = flat_events.withColumn(
        "details", when(type_col.isin(*event_types), col("details"))
    )
    columns = {
        name: when(type_col == name, try_variant_get(PAYLOAD, f"$.{name}", "variant"))
        for name in event_types
    }
    return (
        with_json_value(masked, "details", PAYLOAD)
        .withColumns(columns)
        .drop("details", PAYLOAD)
    )


def get_payloads(events: DataFrame, event_type: str) -> DataFrame:
    """Return all events of the given type with their parsed payload."""
    return with_payload(filter_by_event_type(events, event_type), event_type)


def runtime_versions(events: DataFrame) -> DataFrame:
    """Return ``create_update`` events with their verbatim ``runtime_version``, quoted or not."""
    created = filter_by_event_type(events, "create_update").withColumn(
        "details", quote_json_floats("details")
    )
    version = json_text(PAYLOAD, RUNTIME_VERSION)
    return with_payload(created, "create_update").withColumn("runtime_version", version)


def get_update_payloads(events: DataFrame, event_type: str) -> DataFrame:
    """Return the events from :func:`get_payloads` that belong to an update."""
    return filter_update_events(get_payloads(events, event_type))


def filter_update_events(flat_events: DataFrame) -> DataFrame:
    return flat_events.filter(
        col("workflow_id").isNotNull() & col("update_id").isNotNull()
    )


def get_latest_updates(events: DataFrame) -> DataFrame:
    """Return each workflow's latest ``create_update`` event; ties go to the max ``event_id``."""
    return (
        filter_by_event_type(events, "create_update")
        .filter(col("workflow_id").isNotNull())
        .groupBy("workflow_id")
        .agg(F.max(struct(*EVENT_ORDER, "update_id")).alias("newest"))
        .select(
            "workflow_id", "newest.update_id", "newest.event_id", "newest.event_time"
        )
    )


def get_update_start_times(events: DataFrame) -> DataFrame:
    """Return the earliest ``create_update`` time as ``started_at`` for each update that has one."""
    created = filter_update_events(filter_by_event_type(events, "create_update"))
    return created.groupBy(*UPDATE).agg(F.min("event_time").alias("started_at"))


def filter_by_workflow(events: DataFrame, workflow_id: str) -> DataFrame:
    return events.filter(col("origin.workflow_id") == workflow_id)


def find_producers(events: DataFrame, table: str) -> DataFrame:
    """Return the ``workflow_id`` of each workflow that has ever defined ``table`` as an output."""
    definitions = get_payloads(events, "flow_definition")
    matching = definitions.filter(json_text(PAYLOAD, "output_dataset") == table)
    return matching.select("workflow_id").distinct()


def filter_by_producers(events: DataFrame, table: str) -> DataFrame:
    """Return all events of the workflows that produce ``table`` (see :func:`find_producers`)."""
    return _filter_by_origin(events, find_producers(events, table))


def of_latest_updates(events: DataFrame) -> DataFrame:
    """Return all events of each workflow's latest update, regardless of event time.

    Null IDs never match.
    """
    return _filter_by_origin(events, get_latest_updates(events).select(*UPDATE))


def _filter_by_origin(events: DataFrame, origins: DataFrame) -> DataFrame:
    keyed = events.withColumns({name: col("origin")[name] for name in origins.columns})
    return join_lookup(keyed, origins, origins.columns, "semi").select(*events.columns)


def rule_entries(payload: Column | str = PAYLOAD) -> Column:
    """Return the per-rule entries in the payload of a ``flow_progress`` event."""
    return json_array(payload, "data_quality.expectations")


def extract_rule_results(progress_events: DataFrame) -> DataFrame:
    """Explode each event into one row per rule ``entry``. Non-integer counters become null."""
    return progress_events.withColumn("entry", explode(rule_entries())).withColumns(
        {
            "dataset": json_text("entry", "dataset"),
            "expectation": json_text("entry", "name"),
            "passed_records": json_integer("entry", "passed_records"),
            "failed_records": json_integer("entry", "failed_records"),
        }
    )


def extract_dependencies(definitions: DataFrame) -> DataFrame:
    """Return one row per update, ``output_dataset`` and ``input_dataset`` in each event."""
    return definitions.select(
        *UPDATE,
        json_text(PAYLOAD, "output_dataset").alias("output_dataset"),
        explode(json_array(PAYLOAD, "input_datasets", "string")).alias("input_dataset"),
    ).dropna(subset=["output_dataset", "input_dataset"])
