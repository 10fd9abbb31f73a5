"""Node depths and cycle detection for a graph given as distinct edges from ``src`` to ``dst``."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from siltgate.functions.columns import union_all
from siltgate.operators.chains import search_any_depth
from siltgate.operators.links import (
    HOPS_PER_PASS,
    AppendOnlyTable,
    following,
    propagate_minimum,
    store_links,
)
from siltgate.sources.scratch import materialize, materialize_with_metric, workspace


def depths_and_cycles(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``depth`` and an ``on_cycle`` flag.

    The depth is the length of the longest path ending at the node, or null for nodes on or
    downstream of a cycle. Each pass is linear in the graph size; node pairs are never enumerated.
    """
    with workspace(edges.sparkSession) as folder:
        edges = materialize(edges, folder)
        depths = _compute_depths(edges, folder)
        # A node can be on a cycle only if it is both downstream and upstream of one.
        transposed = _unresolved_edges(edges, depths).selectExpr(
            "dst AS src", "src AS dst"
        )
        transposed, size = store_links(transposed, folder)
        core = (
            _unresolved_edges(transposed, _compute_depths(transposed, folder))
            if size
            else transposed
        )
        cycle_nodes = _nodes_on_cycles(core, folder).withColumn("on_cycle", lit(True))
        aggregates = [
            F.max("depth").alias("depth"),
            (count("on_cycle") > 0).alias("on_cycle"),
        ]
        return materialize(
            union_all([depths, cycle_nodes]).groupBy("node").agg(*aggregates)
        )


def _bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge twice, with ``search`` set to ``down`` (forward) or ``up`` (reversed)."""
    return edges.selectExpr(
        "stack(2, 'down', src, dst, 'up', dst, src) AS (search, node, dst)"
    )


def _nodes(links: DataFrame) -> DataFrame:
    return links.select(
        "search", explode(array("node", "dst")).alias("node")
    ).distinct()


def _compute_depths(edges: DataFrame, folder: str) -> DataFrame:
    return search_any_depth(edges, partial(_topological_depths, folder=folder), folder)


def _topological_depths(
    links: DataFrame, size: int, passes: float, folder: str
) -> DataFrame | None:
    """Compute depths with Kahn's algorithm. Nodes that are never visited get a null ``depth``.

    An append-only table starts with each node's in-degree (``waiting``) and records decrements at
    each ``step`` as its predecessors are visited, so every link is traversed only once.
    """
    endpoints = links.select(posexplode(array("node", "dst")).alias("waiting", "node"))
    endpoints = endpoints.selectExpr("*", "0 AS depth", "0 AS step")

    def merge_deltas(*deltas: DataFrame) -> DataFrame:
        latest = (F.max(name).alias(name) for name in ("depth", "step"))
        return (
            union_all(deltas)
            .groupBy("node")
            .agg(F.sum("waiting").alias("waiting"), *latest)
        )

    state = AppendOnlyTable(merge_deltas(endpoints), folder)
    step = 0
    pending = size
    with following(links, size, ["node"], folder) as traverse:
        while pending:
            if (passes := passes - 1) < 0:
                return None
            stored, deltas = state.read(), []
            for _ in range(HOPS_PER_PASS):
                frontier = merge_deltas(stored, *deltas).filter(
                    f"waiting = 0 AND step = {step}"
                )
                step += 1
                delta_exprs = [
                    "dst AS node",
                    "-1L AS waiting",
                    "depth + length AS depth",
                ]
                deltas.append(
                    traverse(frontier).selectExpr(*delta_exprs, f"{step} AS step")
                )
            _, pending = state.add(merge_deltas(*deltas), col("step") == step)

    depth = when(col("waiting") == 0, col("depth")).alias("depth")
    return merge_deltas(state.read()).select("node", depth)


def _unresolved_edges(edges: DataFrame, depths: DataFrame) -> DataFrame:
    """Return the edges whose source, and therefore also destination, has a null depth."""
    return edges.join(
        depths.filter("depth IS NULL").selectExpr("node AS src"), "src", "semi"
    )


def _nodes_on_cycles(edges: DataFrame, folder: str) -> DataFrame:
    """Find strongly connected components by propagating the minimum label in both directions.

    Nodes in a component share both labels, so an edge whose endpoints' labels differ is not on a
    cycle. If both labels are the same node, that node reaches the edge and is reachable from it, so
    the edge is on a cycle. This repeats on the remaining edges. Hashing the labels keeps the number
    of iterations low.
    """
    cycle_edges = []
    edges, pending = store_links(edges, folder)
    while pending:
        labels = _propagate_min_labels(_bidirectional_edges(edges), 2 * pending, folder)
        matched = (
            edges.join(labels.withColumnRenamed("node", "src"), "src")
            .join(labels.withColumnRenamed("node", "dst"), ["dst", "down", "up"])
            .select("src", "dst", (col("down") == col("up")).alias("cyclic"))
        )
        matched, pending = materialize_with_metric(
            matched, count_if(~col("cyclic")), folder
        )
        cycle_edges.append(matched.filter("cyclic"))
        edges = matched.filter("NOT cyclic").drop("cyclic")
    return union_all([edges, *cycle_edges]).select(col("src").alias("node"))


def _propagate_min_labels(links: DataFrame, size: int, folder: str) -> DataFrame:
    """Label each node with the lowest-hash node reaching it (``down``) and reachable (``up``)."""
    seeds = _nodes(links).withColumn(
        "value", struct(xxhash64("node").alias("rank"), "node")
    )
    with following(links, size, ["search", "node"], folder) as traverse:
        min_labels = propagate_minimum(seeds, traverse, col("value"), folder)
    label = col("value.node")
    aggs = (
        F.min(when(col("search") == name, label)).alias(name) for name in ("down", "up")
    )
    return min_labels.groupBy("node").agg(*aggs)
