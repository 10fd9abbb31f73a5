"""DuckDB reference queries for :mod:`siltgate.plans.trends`."""

from siltgate.plans.common_duckdb import EVENT_CTES, json_number

_UPDATE_WINDOW = "(PARTITION BY workflow_id, update_id ORDER BY event_time, event_id)"

QUALITY_DAILY_TREND = f"""
WITH {EVENT_CTES}
SELECT event_time::DATE AS event_date, dataset, expectation,
       coalesce(sum(passed), 0)::BIGINT AS passing_records,
       coalesce(sum(failed), 0)::BIGINT AS failing_records,
       failing_records / nullif(passing_records + failing_records, 0) AS failure_rate
FROM results GROUP BY 1, 2, 3
"""

UPDATE_SUMMARIES = f"""
WITH {EVENT_CTES}, failures AS (
    SELECT workflow_id, update_id, sum(failed) AS failed FROM results GROUP BY ALL
)
SELECT workflow_id, update_id, min(event_time) FILTER (event_type = 'create_update') AS started_at,
       max(event_time) AS last_event_at, count(*) AS event_count,
       last(payload ->> '$.state' ORDER BY event_time, event_id)
           FILTER (event_type = 'update_progress') AS final_state,
       last(payload ->> '$.user_name' ORDER BY event_time, event_id)
           FILTER (event_type = 'user_action' AND (payload ->> '$.action') = 'START') AS started_by,
       max({json_number("payload", "num_executors")})
           FILTER (event_type = 'cluster_resources') AS peak_executors,
       coalesce(max(failed), 0)::BIGINT AS failing_records
FROM update_log LEFT JOIN failures USING (workflow_id, update_id) GROUP BY 1, 2
"""

AUTOSCALE_RESIZE_TIMES = f"""
WITH {EVENT_CTES}, paired AS (
    SELECT *, lead(payload ->> '$.status') OVER {_UPDATE_WINDOW} AS next_status,
           epoch_us(lead(event_time) OVER {_UPDATE_WINDOW}) - epoch_us(event_time) AS micros
    FROM update_log WHERE event_type = 'autoscale'
)
SELECT event_id, workflow_id, update_id,
       {json_number("payload", "requested_num_executors")} AS requested_executors,
       CASE WHEN next_status IN ('SUCCEEDED', 'PARTIALLY_SUCCEEDED', 'FAILED')
            THEN next_status END AS outcome,
       if(outcome IS NULL, NULL, micros / 1e6) AS resize_seconds
FROM paired WHERE (payload ->> '$.status') = 'RESIZING'
"""

EXECUTOR_HOURS = f"""
WITH {EVENT_CTES}, timed AS (
    SELECT *, coalesce(epoch_us(lead(event_time) OVER {_UPDATE_WINDOW}) - epoch_us(event_time), 0)
              / 3.6e9 AS hours
    FROM samples WHERE workflow_id || update_id IS NOT NULL AND executors + utilization IS NOT NULL
)
SELECT workflow_id, event_time::DATE AS event_date, count(*) AS samples,
       sum(executors * hours) AS executor_hours,
       sum(executors * hours * (1 - utilization)) AS idle_executor_hours
FROM timed GROUP BY ALL
"""

LINEAGE_CHANGES = f"""
WITH {EVENT_CTES}, successions AS (
    SELECT workflow_id, update_id, lag(update_id) OVER (
               PARTITION BY workflow_id ORDER BY min(event_time), update_id) AS previous
    FROM update_log WHERE event_type = 'create_update' GROUP BY 1, 2 QUALIFY previous IS NOT NULL
), own AS (
    SELECT * FROM dependencies SEMI JOIN successions USING (workflow_id, update_id)
), inherited AS (
    SELECT s.workflow_id, s.update_id, output_dataset, input_dataset
    FROM successions s JOIN dependencies d
        ON s.workflow_id = d.workflow_id AND previous = d.update_id
)
SELECT *, 'added' AS change_type FROM (FROM own EXCEPT FROM inherited)
UNION ALL
SELECT *, 'removed' FROM (FROM inherited EXCEPT FROM own)
"""

RUNTIME_UPGRADES = f"""
WITH {EVENT_CTES}
SELECT event_id, workflow_id, event_time, lag(runtime_version) OVER (
           PARTITION BY workflow_id ORDER BY event_time, event_id) AS previous_version,
       runtime_version
FROM (SELECT *, payload ->> '$.runtime_version.dbr_version' AS runtime_version FROM log)
WHERE event_type = 'create_update' AND workflow_id IS NOT NULL AND runtime_version IS NOT NULL
QUALIFY previous_version <> runtime_version
"""

QUALITY_ANOMALIES = f"""
WITH {EVENT_CTES}, observations AS (
    SELECT workflow_id, update_id, dataset, expectation,
           sum(failed) / sum(passed + failed) AS failure_rate,
           min(event_time) < TIMESTAMP '2026-03-01' AS training
    FROM results
    WHERE workflow_id || update_id || dataset || expectation IS NOT NULL
      AND passed + failed IS NOT NULL
    GROUP BY ALL HAVING sum(passed + failed) > 0
), thresholds AS (
    SELECT workflow_id, dataset, expectation,
           avg(failure_rate) + 3 * stddev_samp(failure_rate) AS threshold
    FROM observations WHERE training GROUP BY ALL HAVING count(*) >= 3
)
SELECT * EXCLUDE (training), failure_rate - threshold > 1e-6 AS is_anomaly
FROM observations JOIN thresholds USING (workflow_id, dataset, expectation) WHERE NOT training
"""
