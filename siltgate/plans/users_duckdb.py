"""DuckDB reference queries for :mod:`siltgate.plans.users`."""

_VALID_CHANGE_FILTER = """user_id IS NOT NULL AND sequence_num IS NOT NULL
    AND operation IS DISTINCT FROM 'TRUNCATE'"""
_TIEBREAK_ORDER = "(operation = 'DELETE') IS TRUE DESC, user_name DESC NULLS LAST, city DESC NULLS LAST"


def user_tables(feed: str = "user_changes") -> str:
    """Return CTE definitions over a change feed, for use in a WITH clause."""
    return f"""steps AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to FROM (
        SELECT user_id, user_name, city, (operation = 'DELETE') IS TRUE AS deleted,
               sequence_num AS valid_from
        FROM {feed} WHERE {_VALID_CHANGE_FILTER}
        QUALIFY row_number() OVER (PARTITION BY user_id, sequence_num ORDER BY {_TIEBREAK_ORDER}) = 1)
), truncates AS (
    SELECT sequence_num FROM {feed} WHERE operation = 'TRUNCATE' AND sequence_num IS NOT NULL
), winners AS (
    SELECT * FROM steps WHERE valid_to IS NULL AND valid_from > ALL (FROM truncates)
), live AS (SELECT user_id, user_name, city FROM winners WHERE NOT deleted),
versions AS (SELECT * EXCLUDE (deleted) FROM steps WHERE NOT deleted)"""


CURRENT_USERS = f"WITH {user_tables()} SELECT * FROM live"

USER_HISTORY = f"WITH {user_tables()} SELECT * FROM versions"

SCD1_VALIDATED_FEED = f"""
WITH checked AS (
    SELECT * FROM user_changes
    WHERE operation IN ('DELETE', 'TRUNCATE') OR (user_name IS NOT NULL AND city IS NOT NULL)
), {user_tables("checked")}
SELECT * FROM live
"""

SCD1_NET_CHANGES = f"""
WITH deliveries AS (
    SELECT delivery AS upto, row_number() OVER (ORDER BY delivery) AS place,
           max(max(sequence_num) FILTER (operation = 'TRUNCATE')) OVER (ORDER BY delivery) AS cutoff
    FROM user_changes GROUP BY delivery
), states AS (
    SELECT place, user_id, user_name, city FROM deliveries JOIN user_changes ON delivery <= upto
    WHERE {_VALID_CHANGE_FILTER}
    QUALIFY row_number() OVER (PARTITION BY place, user_id ORDER BY sequence_num DESC, {_TIEBREAK_ORDER}) = 1
        AND operation IS DISTINCT FROM 'DELETE' AND (sequence_num <= cutoff) IS NOT TRUE
), earlier AS (SELECT * REPLACE (place + 1 AS place) FROM states)
SELECT upto AS delivery, user_id,
       CASE WHEN earlier.user_id IS NULL THEN 'insert' WHEN states.user_id IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       states.user_name, states.city
FROM states FULL JOIN earlier USING (place, user_id) JOIN deliveries USING (place)
WHERE change_type <> 'update' OR states.user_name IS DISTINCT FROM earlier.user_name
   OR states.city IS DISTINCT FROM earlier.city
"""

SCD2_AS_OF_SNAPSHOT = f"""
WITH {user_tables()}
SELECT * FROM versions WHERE valid_from <= 40000000000 AND (valid_to <= 40000000000) IS NOT TRUE
"""

SCD2_CITY_HISTORY = f"""
WITH {user_tables()}, islands AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY valid_from)
            - row_number() OVER (PARTITION BY user_id, deleted, city ORDER BY valid_from) AS island
    FROM steps
)
SELECT user_id, city, min(valid_from) AS valid_from,
       last(valid_to ORDER BY islands.valid_from) AS valid_to, count(*) AS changes
FROM islands WHERE NOT deleted GROUP BY user_id, city, island
"""

SCD_BOTH_TARGETS = f"""
WITH {user_tables()}
SELECT user_id, count(*) AS versions, bool_or(valid_to IS NULL) AS open_in_history,
       user_id IN (SELECT user_id FROM live) AS in_current
FROM versions GROUP BY user_id
"""

STREAM_USERS_PER_CITY = f"""
WITH {user_tables()} SELECT city, count(*) AS live_users FROM live GROUP BY city
"""

CHANGE_FEED_AUDIT = """
WITH marked AS (
    SELECT *, row_number() OVER (
               PARTITION BY user_id, sequence_num, operation, user_name, city) AS copy,
           count(DISTINCT [operation, user_name, city]) OVER (
               PARTITION BY user_id, sequence_num) AS variants
    FROM user_changes
)
SELECT unnest(['null_sequence', 'null_key', 'unknown_operation', 'repeated', 'conflict'])
           AS problem,
       unnest([
           count(*) FILTER (sequence_num IS NULL),
           count(*) FILTER (user_id IS NULL AND operation IS DISTINCT FROM 'TRUNCATE'),
           count(*) FILTER ((operation IN ('INSERT', 'UPDATE', 'DELETE', 'TRUNCATE')) IS NOT TRUE),
           count(*) FILTER (copy > 1),
           count(*) FILTER (variants > 1 AND user_id IS NOT NULL AND sequence_num IS NOT NULL)
       ]) AS row_count
FROM marked
"""

CHANGE_FEED_LATENESS = """
WITH highs AS (
    SELECT user_id, delivery, max(sequence_num) AS high FROM user_changes GROUP BY ALL
), behind AS (
    SELECT delivery, user_id,
           (SELECT max(high) FROM highs
            WHERE highs.user_id = own.user_id AND highs.delivery < own.delivery)
           - sequence_num AS gap
    FROM user_changes own WHERE user_id IS NOT NULL AND sequence_num IS NOT NULL
)
SELECT delivery, count(*) AS changes, count(*) FILTER (gap > 0) AS late_changes,
       count(DISTINCT user_id) FILTER (gap > 0) AS late_users, max(gap) FILTER (gap > 0) AS max_lag
FROM behind GROUP BY delivery
"""

CHANGE_FEED_COMPACTION = f"""
WITH {user_tables()}
SELECT user_id, if(deleted, NULL, user_name) AS user_name, if(deleted, NULL, city) AS city,
       if(deleted, 'DELETE', 'UPSERT') AS operation, valid_from AS sequence_num
FROM winners
UNION ALL
SELECT NULL, NULL, NULL, 'TRUNCATE', max(sequence_num) FROM truncates HAVING count(*) > 0
"""
