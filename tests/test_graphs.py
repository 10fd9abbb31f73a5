import random
from functools import cache

import pytest
from pyspark.sql.functions import spark_partition_id

from siltgate.operators import chains
from siltgate.operators.cycles import depths_and_cycles
from siltgate.operators.distances import all_pairs_distances, distances_from
from siltgate.operators.links import AppendOnlyTable, following, store_links
from siltgate.operators.page_rank import page_rank
from siltgate.session import SLICE_ROWS, settings
from siltgate.sources.literals import create_literal_df
from siltgate.sources.scratch import workspace
from tests.comparing import assert_same_rows, to_multiset
from tests.support import get_physical_plan


def make_path_edges(*nodes) -> list[tuple]:
    return list(zip(nodes, nodes[1:]))


EDGES = [
    *make_path_edges(*range(100, 113)),
    (100, 106),
    # A long cycle connected to a short one by a path that is not part of any cycle.
    *make_path_edges(1, 2, 3, 4, 5, 6, 7, 8, 2),
    *make_path_edges(8, 9, 10, 11, 12, 11),
    *make_path_edges(12, 13, 14),
    *make_path_edges(20, 20, 21),
    *((30, spoke) for spoke in range(31, 99)),
]


def search(origin) -> dict:
    """Run BFS and map each node reachable in one or more hops to (hops, smallest predecessor)."""
    visited, frontier, hops = {}, {origin}, 1
    while frontier:
        candidates = [
            (dst, src) for src, dst in EDGES if src in frontier and dst not in visited
        ]
        visited |= {dst: (hops, src) for dst, src in sorted(candidates, reverse=True)}
        frontier, hops = {dst for dst, _ in candidates}, hops + 1
    return visited


REACHABLE_NODES = {node: search(node) for edge in EDGES for node in edge}


@pytest.fixture
def edges(spark):
    return create_literal_df(spark, EDGES + EDGES[:3], "src int, dst int")


@pytest.fixture(params=[0, chains.SHALLOW_PASSES], ids=["with_shortcuts", "plain"])
def either_way(request, monkeypatch):
    monkeypatch.setattr(chains, "SHALLOW_PASSES", request.param)


def test_all_pairs_distances(edges):
    expected = [
        (a, b, hops)
        for a in REACHABLE_NODES
        for b, (hops, _) in REACHABLE_NODES[a].items()
        if a != b
    ]
    assert to_multiset(all_pairs_distances(edges)) == to_multiset(expected)


@pytest.mark.usefixtures("either_way")
@pytest.mark.parametrize("hops_per_pass", [1, 4])
def test_distances_from_multiple_origins(spark, edges, hops_per_pass):
    origins = [7, 20, 30, 100, 999]
    distances_df = distances_from(
        create_literal_df(spark, zip(origins), "origin int"), edges, hops_per_pass
    )
    expected = [
        (a, b, *path_info)
        for a in origins
        for b, path_info in search(a).items()
        if a != b
    ]
    assert to_multiset(distances_df) == to_multiset(expected)


@pytest.mark.usefixtures("either_way")
def test_search_does_not_broadcast_edges_or_visited_nodes(spark):
    edges = create_literal_df(spark, make_path_edges(*range(5)), "src int, dst int")
    # Spark still plans broadcasts as usual, but any non-empty broadcast fails.
    with settings(spark, {"spark.sql.maxBroadcastTableSize": "1"}):
        distances_df = distances_from(
            create_literal_df(spark, zip([0, 2]), "origin int"), edges
        )
    assert to_multiset(distances_df) == to_multiset(
        (a, b, b - a, b - 1) for a in (0, 2) for b in range(a + 1, 5)
    )


def test_source_nodes_are_not_broadcast_for_large_graph(spark):
    ring_df = spark.range(100).selectExpr("id AS node", "(id + 1) % 100 AS dst")
    with settings(spark, {SLICE_ROWS: "3"}), workspace(spark) as scratch_dir:
        links, size = store_links(ring_df, scratch_dir)
        with following(links, size, ["node"], scratch_dir) as join_edges:
            joined_df = join_edges(spark.range(2).toDF("node")).select("node", "dst")
            assert to_multiset(joined_df.collect()) == to_multiset([(0, 1), (1, 2)])
            joins = [
                line
                for line in get_physical_plan(joined_df).splitlines()
                if "Inner" in line
            ]
    assert joins and not any("Broadcast" in join for join in joins)


@pytest.mark.usefixtures("either_way")
def test_depths_and_cycles(edges):
    cycle_nodes = {node for node in REACHABLE_NODES if node in REACHABLE_NODES[node]}

    @cache
    def get_depth(node):
        if any(node in REACHABLE_NODES[cycle_node] for cycle_node in cycle_nodes):
            return None
        return max((get_depth(src) + 1 for src, dst in EDGES if dst == node), default=0)

    assert to_multiset(depths_and_cycles(edges)) == to_multiset(
        (n, get_depth(n), n in cycle_nodes) for n in REACHABLE_NODES
    )


def test_depths_and_distances_on_thousand_edge_chain(spark):
    edges = create_literal_df(spark, make_path_edges(*range(1001)), "src int, dst int")
    assert to_multiset(depths_and_cycles(edges)) == to_multiset(
        (node, node, False) for node in range(1001)
    )
    distances_df = distances_from(
        create_literal_df(spark, zip([0, 400]), "origin int"), edges
    )
    expected = [(a, b, b - a, b - 1) for a in (0, 400) for b in range(a + 1, 1001)]
    assert to_multiset(distances_df) == to_multiset(expected)


def test_iterations_on_deep_layered_graph_store_only_new_rows(spark, monkeypatch):
    row_counts = {}
    original_read = AppendOnlyTable.read

    def read_and_count(table):
        row_counts[table] = original_read(table).count()
        return original_read(table)

    monkeypatch.setattr(AppendOnlyTable, "read", read_and_count)
    layer_edges = [
        (src, dst) for src in range(20) for dst in range(20) if dst // 2 == src // 2 + 1
    ]
    edges = create_literal_df(spark, layer_edges, "src int, dst int")
    assert to_multiset(depths_and_cycles(edges)) == to_multiset(
        (node, node // 2, False) for node in range(20)
    )
    distances_df = distances_from(create_literal_df(spark, [(0,)], "origin int"), edges)
    assert to_multiset(distances_df) == to_multiset(
        (0, node, node // 2, node // 2 * 2 - 2) for node in range(2, 20)
    )
    assert list(row_counts.values()) == [20 + 18, 1 + 18]


@pytest.mark.usefixtures("as_if_large")
def test_page_rank_with_sharded_hub_and_dangling_nodes(spark):
    rng = random.Random(5)
    weighted_edges = [(src, dst, rng.randint(1, 9)) for src, dst in EDGES]
    out_weight = {
        node: sum(w for src, _, w in weighted_edges if src == node)
        for node in REACHABLE_NODES
    }
    scores = dict.fromkeys(REACHABLE_NODES, 1 / len(REACHABLE_NODES))
    for _ in range(3):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weight[node]
        )
        contributions = dict.fromkeys(scores, dangling_mass / len(scores))
        for src, dst, weight in weighted_edges:
            contributions[dst] += scores[src] * weight / out_weight[src]
        scores = {
            node: 0.15 / len(scores) + 0.85 * total
            for node, total in contributions.items()
        }

    ranks_df = page_rank(
        create_literal_df(spark, weighted_edges, "src int, dst int, weight int"),
        iterations=3,
    )
    assert_same_rows(ranks_df, scores.items())


@pytest.mark.usefixtures("as_if_large")
def test_hub_edges_are_distributed_across_partitions(spark):
    star_df = spark.range(40_000).selectExpr("0L AS node", "id AS dst")
    with workspace(spark) as scratch_dir:
        links, size = store_links(star_df, scratch_dir)
        with following(links, size, ["node"], scratch_dir) as join_edges:
            joined_df = join_edges(spark.range(1).toDF("node"))
            partition_sizes = dict(
                joined_df.groupBy(spark_partition_id()).count().collect()
            )
    assert sum(partition_sizes.values()) == 40_000
    assert max(partition_sizes.values()) < 10_000
