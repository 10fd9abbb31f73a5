"""DuckDB reference queries for :mod:`siltgate.plans.monitoring`."""

from siltgate.plans.common_duckdb import EVENT_CTES, json_number

_PRODUCER_EVENTS = f"""{EVENT_CTES}, produced AS (
    SELECT * FROM log WHERE workflow_id IN (
        SELECT workflow_id FROM log WHERE event_type = 'flow_definition'
           AND (payload ->> '$.output_dataset') = 'traffic.gold_summary')
)"""

MONITORING_REPORTS = f"""
WITH {_PRODUCER_EVENTS}, newest AS (
    SELECT update_id FROM produced WHERE event_type = 'create_update'
    ORDER BY event_time DESC, event_id DESC LIMIT 1
), reports(report, source_type, whole_log) AS (
    VALUES ('lineage', 'flow_definition', false), ('autoscale', 'autoscale', false),
           ('utilization', 'cluster_resources', false), ('executors', 'cluster_resources', false),
           ('user_actions', 'user_action', true), ('runtime_versions', 'create_update', true)
)
SELECT report, count(event_id) FILTER (whole_log OR update_id = (FROM newest)) AS row_count
FROM reports LEFT JOIN produced ON event_type = source_type GROUP BY report
UNION ALL
SELECT 'quality', count(DISTINCT [dataset, expectation]) FROM results
WHERE workflow_id IN (SELECT workflow_id FROM produced) AND update_id = (FROM newest)
"""

EVENT_LOG_BY_WORKFLOW = f"""
WITH {EVENT_CTES} SELECT * EXCLUDE (payload) FROM log WHERE workflow_id = 'wf-main'
"""

EVENT_LOG_BY_TABLE = f"WITH {_PRODUCER_EVENTS} SELECT * EXCLUDE (payload) FROM produced"

LATEST_UPDATE = f"WITH {EVENT_CTES} SELECT * FROM latest"

UPDATE_LINEAGE = f"""
WITH {EVENT_CTES}
SELECT workflow_id, payload ->> '$.output_dataset' AS output_dataset,
       payload ->> '$.input_datasets' AS input_dataset
FROM latest_log WHERE event_type = 'flow_definition'
"""

QUALITY_REPORT = f"""
WITH {EVENT_CTES}
SELECT workflow_id, dataset, expectation, sum(passed)::BIGINT AS passing_records,
       sum(failed)::BIGINT AS failing_records
FROM results SEMI JOIN latest USING (workflow_id, update_id) GROUP BY ALL
"""

AUTOSCALE_REPORT = f"""
WITH {EVENT_CTES}
SELECT workflow_id, event_time,
       CASE status WHEN 'RESIZING' THEN n END AS starting_num_executors,
       CASE status WHEN 'SUCCEEDED' THEN n END AS succeeded_num_executors,
       CASE status WHEN 'PARTIALLY_SUCCEEDED' THEN n END AS partially_succeeded_num_executors,
       CASE status WHEN 'FAILED' THEN n END AS failed_num_executors
FROM (SELECT *, payload ->> '$.status' AS status,
             {json_number("payload", "requested_num_executors")} AS n
      FROM latest_log WHERE event_type = 'autoscale')
"""

SLOT_UTILIZATION = f"""
WITH {EVENT_CTES}
SELECT workflow_id, event_time, utilization
FROM samples SEMI JOIN latest USING (workflow_id, update_id)
"""

EXECUTOR_REPORT = f"""
WITH {EVENT_CTES}
SELECT workflow_id, event_time, {json_number("payload", "num_executors")} AS current_executors,
       {json_number("payload", "latest_requested_num_executors")} AS latest_requested_num_executors,
       {json_number("payload", "optimal_num_executors")} AS optimal_num_executors,
       payload ->> '$.state' AS autoscaling_state
FROM latest_log WHERE event_type = 'cluster_resources'
"""

USER_ACTIONS = f"""
WITH {EVENT_CTES}
SELECT workflow_id, event_time, payload ->> '$.action' AS action,
       payload ->> '$.user_name' AS user_name
FROM log WHERE event_type = 'user_action'
"""

RUNTIME_VERSIONS = f"""
WITH {EVENT_CTES}
SELECT workflow_id, update_id, payload ->> '$.runtime_version.dbr_version' AS runtime_version
FROM log WHERE event_type = 'create_update'
"""

STREAM_LATEST_QUALITY = f"""
WITH {EVENT_CTES}
SELECT workflow_id, update_id, latest.event_time AS started_at,
       coalesce(sum(passed), 0)::BIGINT AS passing_records,
       coalesce(sum(failed), 0)::BIGINT AS failing_records
FROM latest LEFT JOIN results USING (workflow_id, update_id) GROUP BY ALL
"""

STREAM_UTILIZATION_WINDOWS = f"""
WITH {EVENT_CTES}
SELECT workflow_id, window_start, count(*) AS samples, avg(utilization) AS avg_utilization,
       max(utilization) AS max_utilization
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time)
                - to_minutes(unnest([0, 5])) AS window_start
      FROM samples WHERE workflow_id IS NOT NULL AND utilization IS NOT NULL)
GROUP BY ALL
"""
