"""DuckDB SQL fragments shared by the reference queries."""


def int32(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*')
        THEN try_cast(regexp_extract({expr}, '[+-]?[0-9]+') AS INTEGER) END"""


def json_number(json_expr: str, field: str) -> str:
    text = f"({json_expr} ->> '$.{field}')"
    return rf"""CASE WHEN regexp_full_match({text}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        THEN {text}::DOUBLE END"""


def json_integer(json_expr: str, field: str) -> str:
    return f"""CASE WHEN json_type({json_expr}, '$.{field}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast({json_expr} ->> '$.{field}' AS BIGINT) END"""


# CTEs over the event log, for use in a WITH clause.
EVENT_CTES = f"""
log AS (
    SELECT event_id, event_time, event_type, origin.workflow_id, origin.update_id,
           origin.flow_name, details,
           json_extract(if(json_valid(details), details, NULL), '/' || event_type) AS payload
    FROM run_events
), latest AS (
    SELECT workflow_id, update_id, event_id, event_time FROM log
    WHERE event_type = 'create_update' AND workflow_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY workflow_id ORDER BY event_time DESC, event_id DESC) = 1
), latest_log AS (
    SELECT * FROM log SEMI JOIN latest USING (workflow_id, update_id)
), update_log AS (
    SELECT * FROM log WHERE workflow_id IS NOT NULL AND update_id IS NOT NULL
), results AS (
    SELECT workflow_id, update_id, event_time,
           entry ->> '$.dataset' AS dataset, entry ->> '$.name' AS expectation,
           {json_integer("entry", "passed_records")} AS passed,
           {json_integer("entry", "failed_records")} AS failed
    FROM (SELECT *, unnest(payload -> '$.data_quality.expectations[*]') AS entry
          FROM log WHERE event_type = 'flow_progress')
), dependencies AS (
    SELECT DISTINCT * FROM (
        SELECT workflow_id, update_id, payload ->> '$.output_dataset' AS output_dataset,
               unnest(payload ->> '$.input_datasets[*]') AS input_dataset
        FROM log WHERE event_type = 'flow_definition')
    WHERE output_dataset IS NOT NULL AND input_dataset IS NOT NULL
), samples AS (
    SELECT workflow_id, update_id, event_id, event_time,
           {json_number("payload", "avg_task_slot_utilization")} AS utilization,
           {json_number("payload", "num_executors")} AS executors
    FROM log WHERE event_type = 'cluster_resources'
)"""
