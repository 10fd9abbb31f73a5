"""DuckDB reference queries for :mod:`siltgate.plans.retention`."""

from siltgate.plans.common_duckdb import EVENT_CTES

ERASE_DELETED_USERS = """
SELECT DISTINCT user_id, sequence_num AS deleted_sequence,
       (SELECT count(*) FROM user_changes WHERE user_id = last.user_id) AS changes_removed,
       (SELECT count(*) FROM page_hits WHERE user_id = last.user_id) AS hits_removed
FROM (
    FROM user_changes
    WHERE user_id IS NOT NULL AND operation IS DISTINCT FROM 'TRUNCATE'
    QUALIFY sequence_num = max(sequence_num) OVER (PARTITION BY user_id)
) AS last
WHERE operation = 'DELETE'
"""

EVENT_LOG_RETENTION = f"""
WITH {EVENT_CTES}, judged AS (
    SELECT *, workflow_id IS NOT NULL AND update_id IS NOT NULL AS in_update,
           event_time < '2026-03-01' AND event_id NOT IN (SELECT event_id FROM latest) AS free
    FROM log
), placed AS (
    SELECT *,
           if(in_update, bool_and(free) OVER (PARTITION BY workflow_id, update_id), free) AS moved
    FROM judged
)
SELECT workflow_id, count(*) FILTER (NOT moved) AS live_events,
       count(*) FILTER (moved) AS archived_events,
       count(DISTINCT update_id) FILTER (moved AND in_update) AS archived_updates,
       min(event_time) FILTER (NOT moved) AS oldest_live_time
FROM placed GROUP BY workflow_id
"""
