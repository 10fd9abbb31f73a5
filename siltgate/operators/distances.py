"""Shortest paths, without a depth limit, in a graph given as edges from ``src`` to ``dst``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit

from siltgate.operators.chains import search_any_depth
from siltgate.operators.links import HOPS_PER_PASS, following, propagate_minimum
from siltgate.sources.scratch import materialize, materialize_with_metric, workspace


def all_pairs_distances(edges: DataFrame) -> DataFrame:
    """Return ``src``, ``dst`` and the minimum ``hops`` for every connected pair of distinct nodes.

    Each pass doubles the distance covered. Only paths of exactly the current maximum length are
    extended, so a shortest path is found once rather than once per split point.
    """
    with workspace(edges.sparkSession) as folder:
        hop_limit = 1
        paths, (size, max_hops) = _store_shortest_paths(
            edges.withColumn("hops", lit(hop_limit)), folder
        )
        while max_hops == hop_limit:
            frontier = paths.filter(col("hops") == hop_limit).selectExpr(
                "src", "dst AS via"
            )
            with following(
                paths.withColumnRenamed("src", "via"), size, ["via"], folder
            ) as traverse:
                extended = traverse(frontier).select(
                    "src", "dst", col("hops") + hop_limit
                )
                paths, (size, max_hops) = _store_shortest_paths(
                    paths.union(extended), folder
                )
            hop_limit *= 2
        return materialize(paths)


def distances_from(
    origins: DataFrame, edges: DataFrame, hops_per_pass: int = HOPS_PER_PASS
) -> DataFrame:
    """Run a breadth-first search from each distinct ``origin`` to every other reachable ``node``.

    ``hops`` is the distance and ``via`` is the smallest predecessor on a shortest path. Denser
    graphs perform better with fewer hops per pass.
    """
    initial = "named_struct('hops', 0, 'via', origin) AS value"
    message = expr("named_struct('hops', value.hops + length, 'via', via)")
    with workspace(edges.sparkSession) as folder:
        seeds = materialize(
            origins.selectExpr("origin AS search", "origin AS node", initial), folder
        )

        def search(links: DataFrame, size: int, passes: float) -> DataFrame | None:
            with following(links, size, ["node"], folder) as traverse:
                return propagate_minimum(
                    seeds, traverse, message, folder, hops_per_pass, passes
                )

        reached = search_any_depth(
            materialize(edges, folder), search, folder, pinned=seeds
        )
        distances = reached.selectExpr("search AS origin", "node", "value.*")
        return materialize(distances.filter("hops > 0"))


def _store_shortest_paths(
    paths: DataFrame, folder: str
) -> tuple[DataFrame, list[int | None]]:
    """Materialize the shortest path per pair of distinct nodes; also return count and max hops."""
    shortest = (
        paths.filter("src != dst")
        .groupBy("src", "dst")
        .agg(F.min("hops").alias("hops"))
    )
    return materialize_with_metric(shortest, array(count("*"), F.max("hops")), folder)
