"""Language model scoring with a log-frequency Bloom filter of n-gram counts.

The filter is built from the whole corpus and broadcast. Quantized n-gram counts are read with
repeated membership probes and interpolated across n-gram orders. Unigram counts are exact.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from siltgate.functions.columns import total
from siltgate.llm.blocks import offsets_of, offsets_to_row_indices
from siltgate.llm.key_counts import (
    FinalizeFn,
    KeyTable,
    count_keys,
    lookup_sorted,
    map_with_lookups,
)
from siltgate.llm.log_bloom import build_filter, read_levels, estimate_count
from siltgate.llm.words import extend_hashes, split_words, word_hashes

# Hash of the end token, which also serves as the start token. Unigram keys are odd and
# higher-order n-gram keys are even.
END_TOKEN_HASH = 0x5851F42D4C957F2D
# Additive smoothing constant, applied to both seen and unseen words.
PSEUDO_COUNT = 0.1
SCORES_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


class BloomModel(NamedTuple):
    """Stored Bloom filter shards, with the total and distinct training token counts."""

    table: KeyTable
    order: int
    tokens: int
    vocabulary: int


def fit_bloom_model(
    docs: DataFrame, order: int = 2, bits_per_entry: int = 10
) -> BloomModel:
    """Fit a model by counting all n-grams of up to ``order`` tokens in ``docs``.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The
    filter scales with the corpus to keep the false positive rate constant. Null text is treated as
    empty, duplicate rows are each counted, and empty input produces an empty model.
    """
    if order < 1 or bits_per_entry < 1:
        raise ValueError("order and bits_per_entry must be positive")

    def extract_keys(texts: pa.Array) -> np.ndarray:
        keys, _, _ = _hash_ngrams(texts, order)
        return np.concatenate(keys)

    def build_shard(keys: np.ndarray, counts: np.ndarray) -> dict:
        is_unigram = (keys & 1) == 1
        return {
            "words": keys[is_unigram].tobytes(),
            "counts": counts[is_unigram].tobytes(),
            "bits": build_filter(
                keys[~is_unigram], counts[~is_unigram], bits_per_entry
            ),
            "tokens": int(counts[is_unigram].sum()),
            "vocabulary": int(is_unigram.sum()),
        }

    def lookup_keys(shard: dict, keys: np.ndarray) -> np.ndarray:
        is_unigram = (keys & 1) == 1
        results = np.zeros(len(keys), np.int64)
        results[is_unigram] = lookup_sorted(
            keys[is_unigram], shard["words"], np.frombuffer(shard["counts"], "i8")
        )
        results[~is_unigram] = read_levels(keys[~is_unigram], shard["bits"])
        return results

    shard_schema = (
        "words binary, counts binary, bits binary, tokens long, vocabulary long"
    )
    table = count_keys(docs, extract_keys, build_shard, shard_schema, lookup_keys)
    return BloomModel(
        table, order, *table.rows.agg(total("tokens"), total("vocabulary")).first()
    )


def score_texts(docs: DataFrame, model: BloomModel, prior: float = 500.0) -> DataFrame:
    """Compute the log10 probability of each text, with one output row per row of ``docs``.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (unigrams only, smoothed by ``PSEUDO_COUNT``) and ``score``. Each order is
    smoothed toward the next lower order, which is weighted as ``prior`` occurrences of the context.

    Null or empty text is scored as a single end token. Long texts are not truncated, null and
    duplicate ids pass through, other columns are ignored, and empty input produces empty output.
    """
    table, order, train_tokens, vocab_size = model

    def prepare_lookups(block: pa.RecordBatch) -> tuple[np.ndarray, FinalizeFn]:
        keys, positions, offsets = _hash_ngrams(block["text"], order)

        def compute_scores(results: np.ndarray) -> pa.RecordBatch:
            results_by_order = np.split(
                results, offsets_of([len(order_keys) for order_keys in keys])[1:-1]
            )
            counts = np.zeros(len(positions))
            counts[positions > 0] = results_by_order[0]
            counts[offsets[:-1]] = counts[offsets[1:] - 1]
            is_known = counts > 0
            unigram_probs = (counts + PSEUDO_COUNT) / (
                train_tokens + PSEUDO_COUNT * (vocab_size + 1)
            )
            probs = unigram_probs.copy()
            for context_length, levels in enumerate(results_by_order[1:], start=1):
                idx = np.flatnonzero(positions >= context_length)
                context_counts = counts[idx - 1]
                # An n-gram cannot outnumber its prefix or suffix; the cap fixes many false positives.
                counts[idx] = np.minimum(
                    estimate_count(levels), np.minimum(context_counts, counts[idx])
                )
                probs[idx] = (counts[idx] + prior * probs[idx]) / (
                    context_counts + prior
                )

            def sum_per_text(values: np.ndarray) -> np.ndarray:
                return np.add.reduceat(np.where(positions > 0, values, 0), offsets[:-1])

            scores = {
                "doc_id": block["doc_id"],
                "n_tokens": np.diff(offsets) - 1,
                "n_known": sum_per_text(is_known),
                "train_tokens": np.full(len(block), train_tokens),
                "base_score": sum_per_text(np.log10(unigram_probs)),
                "score": sum_per_text(np.log10(probs)),
            }
            return pa.record_batch(scores)

        return np.concatenate(keys), compute_scores

    texts_df = docs.select("doc_id", "text")
    schema = StructType([texts_df.schema[0], *StructType.fromDDL(SCORES_SCHEMA)])
    return map_with_lookups(texts_df, table, prepare_lookups, schema)


def _hash_ngrams(
    texts: pa.Array, order: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Pad both sides of each text with an end token and hash the n-grams ending after position 0.

    Returns the keys by n-gram order, each token's position in its text, and the text offsets.
    """
    words = split_words(texts)
    offsets = offsets_of(np.diff(words.offsets) + 2)
    token_hashes = np.full(offsets[-1], END_TOKEN_HASH, np.uint64)
    token_hashes[
        np.arange(len(words.starts)) + 2 * offsets_to_row_indices(words.offsets) + 1
    ] = (word_hashes(words) | 1)
    positions = np.arange(len(token_hashes)) - np.repeat(offsets[:-1], np.diff(offsets))
    keys = [token_hashes[positions > 0]]
    ngram_hashes = token_hashes
    for context_length in range(1, order):
        ngram_hashes = extend_hashes(np.roll(ngram_hashes, 1), token_hashes) << 1
        keys.append(ngram_hashes[positions >= context_length])
    return keys, positions, offsets
