"""Path compression for deep graphs.

Every path to a node with a single predecessor runs through the head of its chain, so that node and
its successors can be linked directly to the head.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, struct, when

from siltgate.functions.columns import is_true, union_all
from siltgate.operators.joins import join_lookup
from siltgate.operators.links import store_links
from siltgate.sources.scratch import materialize_with_metric

# Most graphs are shallow enough to be fully traversed within this many passes.
SHALLOW_PASSES = 8

SearchFn = Callable[[DataFrame, int, float], DataFrame | None]


def search_any_depth(
    edges: DataFrame, search_fn: SearchFn, folder: str, pinned: DataFrame | None = None
) -> DataFrame:
    """Run ``search_fn`` over materialized ``src`` to ``dst`` edges, compressing chains if needed.

    ``search_fn(links, size, passes)`` receives materialized links from ``node`` to ``dst``. Each
    has the ``length`` of the path it represents and that path's penultimate node as ``via``. It
    returns its result, or None if it hits the pass limit. Links from ``pinned`` nodes are never
    moved to a chain head.
    """
    direct_links = edges.selectExpr("src AS node", "dst", "1 AS length", "src AS via")
    if (result := search_fn(direct_links, edges.count(), SHALLOW_PASSES)) is not None:
        return result
    chains = _find_chain_heads(edges, folder, pinned)
    chain_nodes = chains.selectExpr("node AS dst")
    remaining = join_lookup(
        edges, chain_nodes, ["dst"], "anti", folder, broadcast=False
    )
    heads = chains.selectExpr("node AS src", "head", "length")
    links = join_lookup(
        remaining, heads, ["src"], "left", folder, broadcast=False
    ).selectExpr(
        "coalesce(head, src) AS node",
        "dst",
        "coalesce(length, 0) + 1 AS length",
        "src AS via",
    )
    chain_links = chains.selectExpr("head", "node", "length", "via")
    return search_fn(*store_links(links.union(chain_links), folder), math.inf)


def _find_chain_heads(
    edges: DataFrame, folder: str, pinned: DataFrame | None
) -> DataFrame:
    """Return each ``node`` that has a single predecessor (``via``), with the ``head`` of its chain.

    Uses pointer jumping, so a chain of ``length`` n takes log n passes.
    """
    sole_predecessor = when(F.min("src") == F.max("src"), F.min("src")).alias("head")
    nodes = edges.groupBy(col("dst").alias("node")).agg(sole_predecessor).dropna()
    nodes = (
        nodes if pinned is None else nodes.join(pinned.hint("merge"), "node", "anti")
    )
    initial = nodes.selectExpr(
        "node", "head", "1 AS length", "head AS via", "true AS open"
    )
    active, count = materialize_with_metric(initial, F.count("*"), folder)
    resolved, prev_count = [active.limit(0)], None
    # Nodes that never resolve are on or downstream of a cycle with no incoming edges. They stay in
    # the graph uncompressed.
    while 0 < count != prev_count:
        pointer = struct("head", "length", "open").alias("next")
        pointers = union_all([*resolved, active]).select(
            col("node").alias("head"), pointer
        )
        jumped = join_lookup(
            active, pointers, ["head"], "left", folder, broadcast=False
        ).select(
            "node",
            coalesce("next.head", "head").alias("head"),
            expr("length + coalesce(next.length, 0)").alias("length"),
            "via",
            is_true("next.open").alias("open"),
        )
        prev_count, (stored, count) = count, materialize_with_metric(
            jumped, count_if("open"), folder
        )
        resolved.append(stored.filter("NOT open"))
        active = stored.filter("open")
    return union_all(resolved).drop("open")
