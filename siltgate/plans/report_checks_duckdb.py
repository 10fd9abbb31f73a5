"""DuckDB reference queries for :mod:`siltgate.plans.report_checks`."""

REPORT_TABLE_CHECKS = """
SELECT 'report_compare_tests' AS dataset, 'no_missing_records' AS expectation,
       coalesce(sum(partners), 0)::BIGINT AS passed_records,
       count(*) - count(partners) AS failed_records
FROM validation_copy
LEFT JOIN (SELECT record_key, count(*) AS partners FROM report_rows GROUP BY 1) USING (record_key)
UNION ALL
SELECT 'report_pk_tests', 'unique_pk', count(*) FILTER (holders = 1), count(*) FILTER (holders > 1)
FROM (SELECT count(*) AS holders FROM report_rows GROUP BY pk)
"""

REPORT_MISSING_RECORDS = (
    "SELECT * FROM validation_copy ANTI JOIN report_rows USING (record_key)"
)

REPORT_DUPLICATE_KEYS = """
SELECT pk, count(*) AS num_entries, count(DISTINCT [record_key, amount_cents]) AS variants
FROM report_rows GROUP BY pk HAVING count(*) > 1
"""

REPORT_RECONCILIATION = """
WITH expected AS (SELECT record_key, count(*) AS n, sum(amount_cents)::BIGINT AS cents
                  FROM validation_copy GROUP BY 1),
     reported AS (SELECT record_key, count(*) AS n, sum(amount_cents)::BIGINT AS cents
                  FROM report_rows GROUP BY 1)
SELECT record_key,
       CASE WHEN reported.n IS NULL THEN 'missing' WHEN expected.n IS NULL THEN 'unexpected'
            WHEN expected.n <> reported.n THEN 'row_count' ELSE 'amount' END AS finding,
       coalesce(expected.n, 0) AS expected_rows, coalesce(reported.n, 0) AS reported_rows,
       coalesce(expected.cents, 0) AS expected_cents, coalesce(reported.cents, 0) AS reported_cents
FROM expected FULL JOIN reported USING (record_key)
WHERE record_key IS NOT NULL
  AND (expected_rows <> reported_rows OR expected_cents <> reported_cents)
"""
