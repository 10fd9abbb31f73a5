"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from siltgate.operators.joins import join_lookup
from siltgate.sources.scratch import materialize


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Each input edge must point from a ``node`` to a smaller ``root``. The smallest node of a
    component has no output row. The number of iterations is logarithmic in the component size,
    high-degree nodes are salted, and every iteration is materialized in the workspace ``folder``.
    """
    node = col("node")
    root = col("root")
    min_neighbour = col("least")
    edges = materialize(edges.select(node, root).distinct(), folder)
    while not _is_star_forest(edges):
        # Large star: redirect each edge from its root to that root's smallest neighbour.
        root_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
        joined_on_root = join_lookup(edges, root_neighbours, ["root"], "left", folder)
        edges = materialize(
            joined_on_root.select(node, coalesce(min_neighbour, root).alias("root")),
            folder,
        )
        # Small star: connect each node and its other roots to the node's smallest root.
        joined_on_node = join_lookup(
            edges, _min_neighbours(edges), ["node"], "inner", folder
        )
        redirected = joined_on_node.select(
            when(root == min_neighbour, node).otherwise(root), min_neighbour
        )
        edges = materialize(redirected.toDF("node", "root").distinct(), folder)
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge appears in no other edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("outgoing", "end"))
    agg_exprs = [F.max("outgoing").alias("outgoing"), count("*").alias("all")]
    degrees = endpoints.groupBy("end").agg(*agg_exprs)
    return not degrees.filter("outgoing = 1 AND all > 1").count()
