"""DuckDB reference queries for :mod:`siltgate.plans.overview`."""

from siltgate.plans.common_duckdb import int32
from siltgate.plans.users_duckdb import user_tables

_RULES = {
    ("clickstream_prepared", "clickstream"): {
        "valid_current_page_title": "curr_title IS NOT NULL",
        "valid_count": f"{int32('n')} > 0",
    },
    ("baby_names_silver", "baby_names"): {
        "valid_first_name": "first_name IS NOT NULL",
        "valid_count": f"{int32('name_count')} > 0",
        "valid_year": f"{int32('birth_year')} <= year(current_date)",
    },
    ("page_hits", "page_hits"): {
        "valid timestamp": "hit_time > TIMESTAMP '2012-01-01'",
        "valid_count": "hit_count > 0",
        "valid_current_page": "current_page_id IS NOT NULL AND current_page_title IS NOT NULL",
    },
    ("markets", "markets"): {
        "website_not_null": "website IS NOT NULL",
        "location_not_null": "location_name IS NOT NULL",
        "state_not_null": "state_name IS NOT NULL",
    },
}
RULE_OVERVIEW = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, '{name}' AS expectation,
           count(*) FILTER ({condition}) AS passed_records,
           count(*) - passed_records AS failed_records
    FROM {table}"""
    for (dataset, table), rules in _RULES.items()
    for name, condition in rules.items()
)

USER_TABLE_INVENTORY = f"""
WITH {user_tables()}
SELECT 'users_cdc' AS table_name, 'Every change to a user, as it came.' AS comment,
       'user_id,user_name,city,operation,sequence_num,changed_at,delivery' AS column_names,
       count(*) AS row_count
FROM user_changes
UNION ALL
SELECT 'target_scd1', 'The current users.', 'user_id,user_name,city', count(*) FROM live
UNION ALL
SELECT 'target_scd2', 'All versions of all users.', 'user_id,user_name,city,valid_from,valid_to',
       count(*)
FROM versions
"""
