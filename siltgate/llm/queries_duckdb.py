"""DuckDB reference SQL for the corpus queries that can be expressed in SQL."""

_LOWERED = """
translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

EXACT_COPY_GROUPS = f"""
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM (SELECT doc_id, {_LOWERED} AS content FROM documents)
WINDOW same AS (PARTITION BY content)
"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, {_WORDS} AS words FROM documents
),
windows AS (
    SELECT item_id, size, unnest(
        [array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]
    ) AS phrase
    FROM (
        SELECT coalesce(item_id::VARCHAR, '') AS item_id, {_WORDS} AS words,
               least(13, len(words)) AS size
        FROM benchmark
    )
    WHERE size > 0
),
placed AS (SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
ahead AS (
    SELECT number, place, list(word) OVER (
        PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS words
    FROM placed
),
hits AS (
    SELECT number, item_id, unnest(range(place, place + size)) AS hit
    FROM (
        SELECT number, place, array_to_string(words[1 : size], ' ') AS phrase, size
        FROM ahead, (SELECT DISTINCT size FROM windows)
    ) JOIN windows USING (phrase, size)
),
totals AS (
    SELECT number, count(DISTINCT hit) AS hit, list_sort(list(DISTINCT item_id)) AS items
    FROM hits GROUP BY number
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN totals USING (number)
"""
