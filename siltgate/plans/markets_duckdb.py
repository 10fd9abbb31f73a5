"""DuckDB SQL reference queries for :mod:`siltgate.plans.markets`.

Results that depend on the rule catalog have no static query, since its rules are loaded as data.
"""

_PARSED_LISTINGS = r"""dated AS (
    SELECT *, CASE WHEN regexp_full_match(
                  update_time, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d? [AaPp][Mm]')
                  AND update_time NOT LIKE '%/0000 %'
              THEN try_strptime(upper(update_time), '%m/%d/%Y %I:%M:%S %p') END AS updated_at,
           coalesce(facebook, twitter, youtube) IS NOT NULL AS social,
           (updated_at::DATE > DATE '2010-01-01') IS TRUE AS fresh_data
    FROM markets
)"""

RULE_REQUIRED_COLUMNS = """
SELECT unnest(['website_not_null', 'location_not_null', 'state_not_null']) AS expectation,
       unnest(filled) AS passed_records, listings - unnest(filled) AS failed_records
FROM (SELECT [count(website), count(location_name), count(state_name)] AS filled,
             count(*) AS listings
      FROM markets)
"""

RULE_FRESHNESS = f"""
WITH {_PARSED_LISTINGS} SELECT market_id, update_time, updated_at::DATE AS update_date, fresh_data FROM dated
"""

RULE_ANY_PRESENT = f"""
WITH {_PARSED_LISTINGS}
SELECT state_name, count(*) FILTER (social) AS passed_records,
       count(*) FILTER (NOT social) AS failed_records
FROM dated GROUP BY state_name
"""

MARKETS_CURRENT_VALIDATED = f"""
WITH {_PARSED_LISTINGS}
SELECT market_id, updated_at, website || location_name || state_name IS NOT NULL AS is_valid,
       fresh_data AND social AS is_maintained, count(*) OVER (PARTITION BY market_id) AS listings
FROM dated
QUALIFY row_number() OVER (PARTITION BY market_id
    ORDER BY updated_at DESC NULLS LAST, is_valid DESC, is_maintained DESC) = 1
"""

_TEXT_COLUMNS = (
    "market_name website location_name state_name facebook twitter youtube update_time"
)
COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_rows,
           count(*) FILTER (replace({name}, ' ', '') = '') AS blank_rows,
           count(DISTINCT {name}) AS distinct_values, max(length({name}))::INT AS max_length
    FROM markets""" for name in _TEXT_COLUMNS.split())
