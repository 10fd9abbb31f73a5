"""Weighted PageRank (Page, Brin, Motwani and Winograd, 1999) by power iteration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from siltgate.functions.columns import total, union_all
from siltgate.operators.links import TraverseFn, following, store_links
from siltgate.sources.scratch import materialize, materialize_with_metric, workspace


def page_rank(
    edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute a ``score`` per ``node`` from distinct ``src``/``dst`` edges of positive ``weight``.

    A score is the inflow from incoming edges plus a uniform share of the remaining rank mass: the
    teleport portion of every score and the rest of the dangling nodes' scores. Scores therefore
    sum to 1, and that share is the only value the driver needs after each iteration.
    """
    with workspace(edges.sparkSession) as scratch_dir:
        edges, size = store_links(edges.withColumnRenamed("src", "node"), scratch_dir)
        state, node_count = materialize_with_metric(
            _init_nodes(edges), count("*"), scratch_dir
        )
        score = col("inflow") + 1 / max(node_count, 1)
        with following(edges, size, ["node"], scratch_dir) as traverse:
            for _ in range(iterations):
                state = _propagate_scores(state, damping * score, traverse)
                state, total_inflow = materialize_with_metric(
                    state, total("inflow"), scratch_dir
                )
                score = col("inflow") + (1 - total_inflow) / max(node_count, 1)
        return materialize(state.select("node", score.alias("score")))


def _init_nodes(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr("stack(2, node, weight, dst, NULL) AS (node, weight)")
    return endpoints.groupBy("node").agg(
        F.sum("weight").alias("out_weight"), lit(0.0).alias("inflow")
    )


def _propagate_scores(
    state: DataFrame, damped_score: Column, traverse: TraverseFn
) -> DataFrame:
    """Sum each node's new inflow. Nodes are unioned into the same shuffle to avoid a join."""
    source_nodes = state.filter("out_weight > 0").withColumn(
        "rate", damped_score / col("out_weight")
    )
    contributions = traverse(source_nodes).selectExpr(
        "dst AS node", "weight * rate AS inflow"
    )
    return (
        union_all([state.drop("inflow"), contributions])
        .groupBy("node")
        .agg(F.max("out_weight").alias("out_weight"), total("inflow").alias("inflow"))
    )
