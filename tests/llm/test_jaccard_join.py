import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import DEFAULT, patch

import pytest

from siltgate.llm import jaccard_join
from siltgate.llm.components import connected_components
from siltgate.llm.jaccard_join import find_near_duplicate_groups
from siltgate.llm.key_counts import MODEL_BROADCAST_BYTES, SHARD_TEXT_BYTES
from siltgate.session import settings
from siltgate.sources.literals import create_literal_df
from tests.comparing import to_multiset
from tests.llm.corpora import documents, edge_case_rows, random_text, split_words


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randrange(3)] = [f"e{rng.randrange(4)}"][
            : rng.randrange(2)
        ]
    return " ".join(words)


def corpus():
    """Build a corpus with a large mixed-similarity cluster, a chain, duplicates and pairs at the threshold."""
    cluster = [
        apply_random_edits(random_text(1, 90), seed, seed % 4) for seed in range(90)
    ]
    chain = [
        " ".join(random_text(2, 200).split()[i : i + 100]) for i in range(0, 80, 6)
    ]
    unique_words = [f"n{i}" for i in range(104)]
    near_threshold = [
        " ".join(unique_words[:length]) for length in (103, 88, 74, 104, 84)
    ]
    small_vocab_texts = [random_text(seed, 25, 2) for seed in range(40)]
    texts = (
        cluster
        + chain
        + near_threshold
        + small_vocab_texts
        + ["a b", "A  B", "a b c", "a b c d", "b a"]
    )
    random.Random(0).shuffle(texts)
    return list(enumerate(texts)) + edge_case_rows() + [(None, chain[3])]


def reference_jaccard_join(rows, shingle_size, threshold):
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
            if words
        }
        for words in (split_words(text) for _, text in rows)
    ]
    components = [{node} for node in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= Fraction(threshold) * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    for node, (doc_id, _) in enumerate(rows):
        ids = (
            rows[member][0]
            for member in components[node]
            if rows[member][0] is not None
        )
        min_id = min(ids, default=None)
        yield doc_id, len(shingles[node]), min_id, doc_id == min_id, degrees[node]


def test_groups_and_link_counts_match_all_pairs_reference(spark):
    groups_df = find_near_duplicate_groups(
        documents(spark, corpus()), 4, 0.85, slice_shingles=4000
    )
    assert to_multiset(groups_df.drop("row_key")) == to_multiset(
        reference_jaccard_join(corpus(), 4, "0.85")
    )


@pytest.mark.usefixtures("as_if_large")
def test_skipping_connected_pairs_preserves_groups_on_large_input_path(spark):
    with settings(spark, {MODEL_BROADCAST_BYTES: "0", SHARD_TEXT_BYTES: "50000"}):
        groups_df = find_near_duplicate_groups(
            documents(spark, corpus()), count_links=False, slice_shingles=4000
        )
    assert to_multiset(groups_df.drop("row_key")) == to_multiset(
        row[:4] for row in reference_jaccard_join(corpus(), 5, "0.8")
    )


def test_groups_near_duplicates_without_comparing_all_slices(spark):
    rows = [
        (seed, f"{apply_random_edits(random_text(1, 200), seed, 1)} own{seed}")
        for seed in range(600)
    ]
    with patch.object(
        jaccard_join, "_verify", wraps=jaccard_join._verify
    ) as verify_spy:
        tile_counts = []
        verify_spy.side_effect = (
            lambda tiles, *_: tile_counts.append(tiles.count()) or DEFAULT
        )
        groups_df = find_near_duplicate_groups(
            documents(spark, rows), count_links=False, slice_shingles=3000
        )
    assert to_multiset(groups_df.select("component_id")) == to_multiset([(0,)] * 600)
    first_pass_count, second_pass_count = tile_counts
    assert second_pass_count < 2 * first_pass_count


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_connected_components_on_shuffled_chain_and_star(spark, tmp_path):
    chain = random.Random(0).sample(range(24), 24)
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:])]
    edges += [(200, leaf) for leaf in range(100, 150)]
    components_df = connected_components(
        create_literal_df(spark, edges, "node long, root long"), str(tmp_path)
    )
    expected = {node: 0 for node in range(1, 24)} | dict.fromkeys(
        [*range(101, 150), 200], 100
    )
    assert to_multiset(components_df) == to_multiset(expected.items())
