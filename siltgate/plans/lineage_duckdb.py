"""DuckDB SQL reference queries for :mod:`siltgate.plans.lineage`."""

from siltgate.plans.common_duckdb import EVENT_CTES

_PATHS = f"""RECURSIVE {EVENT_CTES},
edges AS (SELECT DISTINCT input_dataset AS src, output_dataset AS dst FROM dependencies),
paths(dataset, upstream, hops) USING KEY (dataset, upstream) AS (
    SELECT dst, src, 1 FROM edges
    UNION ALL
    SELECT DISTINCT dst, upstream, hops + 1 FROM paths JOIN edges ON src = dataset
    WHERE NOT EXISTS (
        FROM recurring.paths known WHERE known.dataset = dst AND known.upstream = paths.upstream)
)"""

LINEAGE_CLOSURE = f"WITH {_PATHS} SELECT * FROM paths WHERE dataset <> upstream"

LINEAGE_DEPTH = f"""
WITH {_PATHS},
datasets AS (SELECT src AS dataset FROM edges UNION SELECT dst FROM edges),
cyclic AS (SELECT dataset FROM paths WHERE dataset = upstream),
unbounded AS (SELECT dataset FROM paths WHERE upstream IN (FROM cyclic)),
walks(dataset, length) AS (
    SELECT dataset, 0 FROM datasets WHERE dataset NOT IN (FROM unbounded)
    UNION
    SELECT dst, length + 1 FROM walks JOIN edges ON src = dataset WHERE dst NOT IN (FROM unbounded)
)
SELECT dataset, max(length) AS depth, dataset IN (FROM cyclic) AS on_cycle
FROM datasets LEFT JOIN walks USING (dataset) GROUP BY dataset
"""

QUALITY_DOWNSTREAM_IMPACT = f"""
WITH {_PATHS}
SELECT dataset, count(*) AS failing_upstreams, min(hops) AS nearest_hops FROM paths
WHERE dataset <> upstream AND upstream IN (
    SELECT dataset FROM results SEMI JOIN latest USING (workflow_id, update_id) WHERE failed > 0)
GROUP BY dataset
"""

STALE_DATASETS = f"""
WITH {EVENT_CTES}, completions AS (
    SELECT workflow_id, update_id, max(event_time) AS refreshed_at FROM log
    WHERE event_type = 'update_progress' AND (payload ->> '$.state') = 'COMPLETED' GROUP BY ALL
), refreshes AS (
    SELECT payload ->> '$.output_dataset' AS dataset, refreshed_at,
           payload ->> '$.input_datasets[*]' AS inputs
    FROM log JOIN completions USING (workflow_id, update_id)
    WHERE event_type = 'flow_definition' AND dataset IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dataset ORDER BY refreshed_at DESC, event_time DESC, event_id DESC) = 1
)
SELECT own.dataset, own.refreshed_at, count(*) AS newer_inputs,
       (epoch_us(max(other.refreshed_at)) - epoch_us(own.refreshed_at)) / 3.6e9 AS hours_behind
FROM (SELECT DISTINCT dataset, refreshed_at, unnest(inputs) AS input FROM refreshes) own
JOIN refreshes other ON other.dataset = own.input AND other.refreshed_at > own.refreshed_at
GROUP BY 1, 2
"""
