"""DuckDB reference queries for :mod:`siltgate.plans.visitors`."""

from siltgate.plans.users_duckdb import user_tables

HITS_BY_CITY_AS_OF = """
WITH moves AS (
    SELECT user_id, changed_at, if(operation = 'DELETE', NULL, city) AS new_city FROM user_changes
    WHERE user_id IS NOT NULL AND sequence_num IS NOT NULL AND changed_at IS NOT NULL
      AND operation IS DISTINCT FROM 'TRUNCATE'
    QUALIFY row_number() OVER (PARTITION BY user_id, changed_at
        ORDER BY sequence_num DESC, (operation = 'DELETE') IS TRUE DESC, city DESC NULLS LAST) = 1
), used AS (SELECT * FROM page_hits WHERE hit_time IS NOT NULL AND hit_count > 0)
SELECT hit_time::DATE AS hit_date, new_city AS city, count(*) AS hits,
       sum(hit_count)::BIGINT AS views
FROM used ASOF LEFT JOIN moves ON used.user_id = moves.user_id AND hit_time >= changed_at
GROUP BY ALL
"""

HITS_BY_USER_STATUS = f"""
WITH {user_tables()}
SELECT delivery,
       CASE WHEN user_id IS NULL THEN 'anonymous'
            WHEN user_id IN (SELECT user_id FROM live) THEN 'current'
            WHEN user_id IN (SELECT user_id FROM steps) THEN 'removed'
            ELSE 'unknown' END AS user_status,
       count(*) AS hits, count(DISTINCT user_id) AS users
FROM page_hits GROUP BY 1, 2
"""
