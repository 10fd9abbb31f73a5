"""DuckDB SQL reference queries for :mod:`siltgate.plans.hits`."""

_RULE_CHECK_CTES = """judged AS (
    SELECT *, (hit_time > TIMESTAMP '2012-01-01') IS TRUE AS time_ok,
           (hit_count > 0) IS TRUE AS count_ok,
           current_page_id IS NOT NULL AND current_page_title IS NOT NULL AS page_ok
    FROM page_hits
), by_rule AS (
    SELECT *, unnest(['valid timestamp', 'valid_current_page', 'valid_count']) AS expectation,
           unnest(['warn', 'drop', 'fail']) AS action, unnest([time_ok, page_ok, count_ok]) AS ok
    FROM judged
)"""
_HIT_COLUMNS = "* EXCLUDE (time_ok, count_ok, page_ok)"
_PASS_FAIL_COUNTS = (
    "count(*) FILTER (ok) AS passed_records, count(*) FILTER (NOT ok) AS failed_records"
)

EXPECT_WARN = f"""
WITH {_RULE_CHECK_CTES}
SELECT delivery, expectation, {_PASS_FAIL_COUNTS}, count(*) AS published_rows
FROM by_rule WHERE expectation = 'valid timestamp' GROUP BY ALL
"""

EXPECT_DROP = f"WITH {_RULE_CHECK_CTES} SELECT {_HIT_COLUMNS} FROM judged WHERE page_ok"

EXPECT_FAIL = f"""
WITH {_RULE_CHECK_CTES}
SELECT delivery, count(*) AS input_rows, count(*) FILTER (NOT count_ok) AS failed_records,
       if(failed_records > 0, 'failed', 'committed') AS status,
       if(failed_records > 0, 0, input_rows) AS published_rows
FROM judged GROUP BY delivery
"""

EXPECT_ALL_WARN = f"""
WITH {_RULE_CHECK_CTES}
SELECT 'page_hits' AS dataset, expectation, {_PASS_FAIL_COUNTS}
FROM (VALUES ('valid_count'), ('valid_current_page')) rules(expectation)
LEFT JOIN by_rule USING (expectation) GROUP BY expectation
"""

EXPECT_ALL_DROP = f"WITH {_RULE_CHECK_CTES} SELECT {_HIT_COLUMNS} FROM judged WHERE page_ok AND count_ok"

EXPECT_ALL_FAIL = f"""
WITH {_RULE_CHECK_CTES}
SELECT delivery, count(*) AS input_rows,
       count(*) FILTER (NOT (count_ok AND page_ok)) AS failed_rows,
       concat_ws(',', if(bool_and(count_ok), NULL, 'valid_count'),
                 if(bool_and(page_ok), NULL, 'valid_current_page')) AS broken_rules,
       if(failed_rows > 0, 0, input_rows) AS published_rows
FROM judged GROUP BY delivery
"""

EXPECT_MIXED_ACTIONS = f"""
WITH {_RULE_CHECK_CTES}
SELECT delivery, expectation, action, {_PASS_FAIL_COUNTS},
       if(bool_and(count_ok), count(*) FILTER (page_ok), 0) AS published_rows
FROM by_rule GROUP BY delivery, expectation, action
"""

QUARANTINE_HITS = f"""
WITH {_RULE_CHECK_CTES}
SELECT {_HIT_COLUMNS}, concat_ws(',', if(time_ok, NULL, 'valid timestamp'),
                         if(count_ok, NULL, 'valid_count'),
                         if(page_ok, NULL, 'valid_current_page')) AS failed_rules
FROM judged WHERE failed_rules <> ''
"""

QUARANTINE_REPLAY = f"""
WITH {_RULE_CHECK_CTES}, titles AS (
    SELECT current_page_id, current_page_title FROM judged WHERE count_ok AND page_ok GROUP BY 1, 2
    QUALIFY row_number() OVER (
        PARTITION BY current_page_id ORDER BY count(*) DESC, current_page_title) = 1
)
SELECT hit_id, hit_time, user_id, current_page_id, titles.current_page_title, hit_count, delivery
FROM judged JOIN titles USING (current_page_id)
WHERE count_ok AND judged.current_page_title IS NULL
"""

RECORD_RUN_AUDIT = f"""
WITH {_RULE_CHECK_CTES}
SELECT 'u' || delivery AS update_id, 'hits_checked' AS dataset, 'page_hits' AS input_dataset,
       'valid_current_page' AS expectation, count(*) FILTER (page_ok) AS passing_records,
       count(*) FILTER (NOT page_ok) AS failing_records
FROM judged GROUP BY delivery
UNION ALL
SELECT 'u' || delivery, 'hits_counted', 'hits_checked', 'valid_count',
       count(*) FILTER (page_ok AND count_ok), count(*) FILTER (page_ok AND NOT count_ok)
FROM judged GROUP BY delivery
"""

STREAM_DEDUPE_HITS = """
SELECT * EXCLUDE (delivery), min(delivery) AS delivery FROM page_hits GROUP BY ALL
"""

STREAM_HOURLY_RULE_METRICS = f"""
WITH {_RULE_CHECK_CTES}
SELECT date_trunc('hour', hit_time) AS hour_start, count(*) AS input_rows,
       count(*) FILTER (NOT count_ok) AS failed_count, count(*) FILTER (NOT page_ok) AS failed_page,
       count(*) FILTER (count_ok AND page_ok) AS clean_rows
FROM judged GROUP BY hour_start
"""

DELIVERY_NULL_DRIFT = """
WITH counts AS (
    SELECT delivery, column_name, count(*) AS n, sum(missing) AS k,
           sum(n) OVER so_far AS all_n, sum(k) OVER so_far AS all_k
    FROM (UNPIVOT (SELECT delivery, (COLUMNS(* EXCLUDE delivery) IS NULL)::INT FROM page_hits)
          ON COLUMNS(* EXCLUDE delivery) INTO NAME column_name VALUE missing)
    GROUP BY 1, 2 WINDOW so_far AS (PARTITION BY column_name ORDER BY delivery)
)
SELECT delivery, column_name, k / n AS null_rate,
       (all_k - k) / nullif(all_n - n, 0) AS earlier_rate,
       (abs(null_rate - earlier_rate) > 4 * sqrt(all_k / all_n * (1 - all_k / all_n)
           * (1 / n + 1 / nullif(all_n - n, 0)))) IS TRUE AS drifted
FROM counts
"""
