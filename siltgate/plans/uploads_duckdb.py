"""DuckDB reference queries for :mod:`siltgate.plans.uploads`."""

JSON_FIELDS = """json_lines AS (
    SELECT *, CASE WHEN json_type(CASE WHEN json_valid(raw_line) THEN raw_line END) = 'OBJECT'
                   THEN raw_line END AS record
    FROM landing_lines WHERE ends_with(source_file, '.json') AND raw_line <> ''
), fields AS (
    SELECT * FROM (
        SELECT source_file, line_no, delivery, unnest(json_keys(record)) AS name,
               unnest(record ->> '$.*') AS value, unnest(json_type(record, '$.*')) AS type,
               generate_subscripts(json_keys(record), 1) AS place
        FROM json_lines)
    QUALIFY place = max(place) OVER (PARTITION BY source_file, line_no, name)
)"""

JSON_INFERRED_SCHEMA = f"""
WITH {JSON_FIELDS}
SELECT name AS column_name,
       CASE list(DISTINCT type) FILTER (type <> 'NULL')
           WHEN ['OBJECT'] THEN 'struct' WHEN ['ARRAY'] THEN 'array' ELSE 'string'
       END AS column_kind,
       count(*) FILTER (type <> 'NULL') AS filled_rows, min(delivery) AS first_delivery
FROM fields GROUP BY name
"""

JSON_INGEST_WITH_DRIFT = f"""
WITH {JSON_FIELDS}
SELECT source_file, line_no, record IS NOT NULL AS well_formed,
       max(value) FILTER (name = 'curr_title') AS curr_title,
       max(value) FILTER (name = 'prev_title') AS prev_title,
       max(value) FILTER (name = 'n') AS n,
       CASE WHEN well_formed THEN coalesce(string_agg(name, ',' ORDER BY name) FILTER (
           name NOT IN ('curr_title', 'prev_title', 'n', 'curr_id', 'prev_id', 'link_type')), '')
       END AS new_fields
FROM json_lines LEFT JOIN fields USING (source_file, line_no)
GROUP BY source_file, line_no, well_formed
"""

_CSV_FIELD = '("([^"]|"")*"|[^",]*)'
_CSV_COLUMNS = ", ".join(
    f"if(well_formed, nullif(cells[list_position(names, '{name}')], ''), NULL) AS {name}"
    for name in ("year", "first_name", "county", "sex", "count")
)
CSV_CELLS = f"""split AS (
    SELECT source_file, line_no, raw_line,
           CASE WHEN regexp_full_match(raw_line, '{_CSV_FIELD}(,{_CSV_FIELD})*') THEN [
               if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
               FOR cell IN regexp_extract_all(raw_line || ',', '{_CSV_FIELD},', 1)] END AS cells
    FROM landing_lines WHERE ends_with(source_file, '.csv')
), headers AS (
    SELECT source_file,
           [trim(regexp_replace(lower(cell), '[^a-z0-9]+', '_', 'g'), '_')
            FOR cell IN cells] AS names
    FROM split WHERE line_no = 1
)"""

CSV_INGEST_BY_HEADER = f"""
WITH {CSV_CELLS}
SELECT source_file, line_no,
       coalesce(len(cells) = len(names) AND list_unique(names) = len(names), false) AS well_formed,
       {_CSV_COLUMNS}
FROM split LEFT JOIN headers USING (source_file)
WHERE line_no <> 1 AND raw_line <> ''
"""
