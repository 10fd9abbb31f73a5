"""DuckDB reference queries for :mod:`siltgate.plans.names`."""

from siltgate.plans.common_duckdb import int32

TYPED_NAMES = f"""typed AS (
    SELECT {int32("birth_year")} AS year, first_name, county, sex,
           {int32("name_count")} AS count, delivery
    FROM baby_names
)"""
_TOTALS = f"""{TYPED_NAMES}, totals AS (
    SELECT year, first_name, sum(count)::BIGINT AS total_count, count(*) AS source_rows
    FROM typed WHERE year IS NOT NULL AND count > 0 GROUP BY ALL
)"""


def silver_until_failure_sql(max_year: str) -> str:
    return f"""
WITH {TYPED_NAMES}
SELECT * EXCLUDE (delivery) FROM typed WHERE delivery < ALL (
    SELECT DISTINCT delivery FROM typed WHERE (count > 0 AND year <= {max_year}) IS NOT TRUE)
"""


BABY_NAMES_SILVER = silver_until_failure_sql("year(current_date)")

NAME_TOTALS_REFRESH = f"WITH {_TOTALS} SELECT * FROM totals"

BABY_NAMES_FULL_REFRESH = f"""
WITH {TYPED_NAMES}
SELECT year, count(*) FILTER (year <= 2024) AS rows_before, count(*) AS rows_after,
       sum(count)::BIGINT AS total_count
FROM typed WHERE count > 0 AND year <= 2026 GROUP BY year
"""

SCD1_COMPOSITE_KEY = f"""
WITH {TYPED_NAMES}
SELECT * FROM typed
WHERE count > 0 AND year IS NOT NULL AND first_name || county || sex IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY year, first_name, county, sex ORDER BY delivery DESC, count DESC) = 1
"""

TOP_NAMES_PER_YEAR = f"""
WITH {_TOTALS}, ranked AS (
    SELECT year, row_number() OVER (
               PARTITION BY year ORDER BY total_count DESC, first_name)::INT AS position,
           first_name, total_count
    FROM totals WHERE first_name IS NOT NULL
)
SELECT this.*, earlier.position AS previous_position
FROM ranked this LEFT JOIN ranked earlier
    ON earlier.year = this.year::BIGINT - 1 AND earlier.first_name = this.first_name
WHERE this.position <= 10
"""

NAME_COUNT_FORECAST = f"""
WITH {_TOTALS}, points AS (
    SELECT first_name, year::HUGEINT - 2025 AS x, total_count AS y FROM totals
    WHERE first_name IS NOT NULL AND year <= 2024
), fits AS (
    SELECT first_name, count(*) AS n, n * sum(x * x) - sum(x) * sum(x) AS run,
           n * sum(x * y) - sum(x) * sum(y) AS rise,
           (sum(y) * run - sum(x) * rise) / (n * run) AS next_count
    FROM points GROUP BY first_name HAVING n >= 3
)
SELECT first_name, n::INT AS years_seen, if(abs(rise / run) <= 1e-6, 0, rise / run) AS slope,
       if(abs(next_count) <= 1e-6, 0, next_count) AS forecast
FROM fits
"""
