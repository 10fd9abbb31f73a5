"""DuckDB reference queries for :mod:`siltgate.plans.referrals`."""

from siltgate.plans.common_duckdb import int32

TYPED_CLICKS = f"typed AS (SELECT *, {int32('n')} AS click_count FROM clickstream)"
_LINKS = f"""{TYPED_CLICKS}, links AS (
    SELECT prev_title AS src, curr_title AS dst, sum(click_count)::BIGINT AS clicks FROM typed
    WHERE prev_title IS NOT NULL AND curr_title IS NOT NULL AND click_count > 0 GROUP BY ALL
)"""

CLICKSTREAM_PREPARED = f"""
WITH {TYPED_CLICKS}
SELECT curr_title AS current_page_title, click_count, prev_title AS previous_page_title FROM typed
WHERE delivery < ALL (SELECT DISTINCT delivery FROM typed WHERE (click_count > 0) IS NOT TRUE)
"""

TOP_REFERRERS_PER_PAGE = f"""
WITH {_LINKS}
SELECT dst AS page, row_number() OVER (PARTITION BY dst ORDER BY clicks DESC, src)::INT AS position,
       src AS referrer, clicks AS click_count,
       clicks / sum(clicks) OVER (PARTITION BY dst) AS click_share
FROM links QUALIFY position <= 10
"""

_RANK_STEP = """, scores_{step} AS MATERIALIZED (
    SELECT page, 0.15 / n + 0.85 * (coalesce(received, 0) + (
        SELECT coalesce(sum(score), 0) FROM scores_{before} ANTI JOIN links ON page = src
    ) / n) AS score
    FROM pages LEFT JOIN (
        SELECT dst AS page, sum(score * share) AS received
        FROM shares JOIN scores_{before} ON page = src GROUP BY dst) USING (page)
)"""
PAGE_IMPORTANCE = f"""
WITH {_LINKS},
pages AS (SELECT page, count(*) OVER () AS n
          FROM (SELECT src AS page FROM links UNION SELECT dst FROM links)),
shares AS (SELECT src, dst, clicks / sum(clicks) OVER (PARTITION BY src) AS share FROM links),
scores_0 AS (SELECT page, 1 / n AS score FROM pages)
{"".join(_RANK_STEP.format(step=step + 1, before=step) for step in range(10))}
SELECT * FROM scores_10
"""

REFERRAL_DISTANCE = f"""
WITH RECURSIVE {_LINKS},
reached(page, hops, next_page) USING KEY (page) AS (
    SELECT 'Apache_Spark', 0, NULL::VARCHAR
    UNION ALL
    SELECT src, min(hops) + 1, min(dst) FROM reached JOIN links ON dst = page
    WHERE src NOT IN (SELECT page FROM recurring.reached) GROUP BY src
)
SELECT * FROM reached WHERE hops > 0
"""
