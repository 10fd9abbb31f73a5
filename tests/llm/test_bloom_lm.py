import math
import random
from collections import Counter

import numpy as np
import pytest

from siltgate.llm.bloom_lm import fit_bloom_model, score_texts
from siltgate.llm.key_counts import MODEL_BROADCAST_BYTES, SHARD_TEXT_BYTES
from siltgate.llm.log_bloom import build_filter, read_levels
from siltgate.session import settings
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, random_text, split_words

TRAINING_ROWS = [(i, random_text(i, 60, 12)) for i in range(40)] + edge_case_rows()
SCORING_ROWS = TRAINING_ROWS + [
    (100, random_text(100, 50, 20)),
    (101, "W1 w2 NEVER seen " + "y" * 70),
]


def reference_scores(training_rows, scoring_rows, order, prior):
    """Yield scores from a dict-based reference model that quantizes counts like the Bloom filter."""
    counts = Counter()
    for _, text in training_rows:
        tokens = [None, *split_words(text), None]
        for end in range(2, len(tokens) + 1):
            counts.update(
                tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)
            )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts)

    def estimate_count(ngram):
        if len(ngram) == 1 or not counts[ngram]:
            return counts[ngram]
        lower_bound = 2 ** (counts[ngram].bit_length() - 1)
        return min(
            (3 * lower_bound - 1) / 2,
            estimate_count(ngram[1:]),
            estimate_count(ngram[:-1]),
        )

    for doc_id, text in scoring_rows:
        tokens, base_score, score = [None, *split_words(text), None], 0.0, 0.0
        for end in range(2, len(tokens) + 1):
            prob = (counts[tokens[end - 1],] + 0.1) / (
                total + 0.1 * (len(unigram_counts) + 1)
            )
            base_score += math.log10(prob)
            for ngram in (
                tuple(tokens[end - n : end]) for n in range(2, min(order, end) + 1)
            ):
                prob = (estimate_count(ngram) + prior * prob) / (
                    estimate_count(ngram[:-1]) + prior
                )
            score += math.log10(prob)
        in_vocab_count = sum(counts[token,] > 0 for token in tokens[1:])
        yield doc_id, len(tokens) - 1, in_vocab_count, total, base_score, score


@pytest.fixture(scope="module")
def model(spark):
    with settings(spark, {SHARD_TEXT_BYTES: "20000"}):
        return fit_bloom_model(
            documents(spark, TRAINING_ROWS), order=3, bits_per_entry=60
        )


@pytest.mark.parametrize("broadcast_bytes", ["0", "100000000"])
def test_scores_match_reference_with_and_without_broadcast(
    spark, model, broadcast_bytes
):
    assert model.table.shards > 5
    with settings(spark, {MODEL_BROADCAST_BYTES: broadcast_bytes}):
        scores_df = score_texts(documents(spark, SCORING_ROWS), model, prior=5.0)
    assert_same_rows(scores_df, reference_scores(TRAINING_ROWS, SCORING_ROWS, 3, 5.0))


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    def make_sequence(seed):
        start = random.Random(seed).randrange(50)
        return [f"w{(start + offset) % 50}" for offset in range(40)]

    shuffled_tokens = random.Random(0).sample(make_sequence(999), 40)
    train_df = documents(
        spark, [(seed, " ".join(make_sequence(seed))) for seed in range(200)]
    )
    test_df = documents(
        spark, [(0, " ".join(make_sequence(999))), (1, " ".join(shuffled_tokens))]
    )
    ordered, shuffled = sorted(
        score_texts(test_df, fit_bloom_model(train_df), prior=10.0).collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < shuffled.base_score < ordered.score / 3


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(0)
    keys = rng.integers(2**64, size=40_000, dtype=np.uint64)
    counts = np.append(rng.zipf(2.0, 20_000), np.zeros(20_000, int))
    bits = build_filter(keys[:20_000], counts[:20_000], 10)
    level_errors = read_levels(keys, bits) - np.frexp(counts)[1]
    assert level_errors.min() == 0 and np.mean(level_errors > 0) < 0.015


@pytest.mark.parametrize("broadcast_bytes", ["-1", "100000000"])
def test_empty_tables(spark, broadcast_bytes):
    empty_df = documents(spark, [])
    model = fit_bloom_model(empty_df)
    with settings(spark, {MODEL_BROADCAST_BYTES: broadcast_bytes}):
        assert score_texts(empty_df, model).count() == 0
        scores_df = score_texts(documents(spark, [(1, "a b")]), model)
    assert_same_rows(scores_df, [(1, 3, 0, 0, 0.0, 0.0)])
