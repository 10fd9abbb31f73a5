"""Language identification by kernel ridge regression with a string kernel.

The kernel is the blended-spectrum presence kernel: the number of distinct byte n-grams, up to a
maximum length, that two texts share, normalised so that self-similarity is 1. The regression is
one-versus-rest and uses the Nystroem approximation, so each text is compared with landmarks only.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, make_valid_utf8, struct, xxhash64

from siltgate.llm.blocks import Batches, make_block_udf, prefer_small_batches
from siltgate.llm.documents import expand_struct
from siltgate.operators.joins import join_lookup
from siltgate.sources.scratch import materialize, workspace

UNDETERMINED = "und"
# N-grams are hashed into 2 ** FEATURE_BITS binary features.
FEATURE_BITS = 16
# Number of texts per matrix multiplication and per training task.
_MATRIX_ROWS, _TASK_ROWS = 32, 500
# Translation table that maps every non-letter ASCII byte to a space.
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)
# Multiplier for 32-bit Fibonacci hashing.
_FIBONACCI_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """Fitted classifier. Multiplying features by ``factors`` in order scores each language."""

    languages: list[str]
    factors: list[np.ndarray]
    longest_gram: int


def fit_language_model(
    docs: DataFrame,
    sample_size: int = 4000,
    landmarks: int = 256,
    max_ngram: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` of at most ``sample_size`` distinct, untruncated texts.

    The sample is drawn by hash from all rows and is roughly balanced across languages; its first
    ``landmarks`` rows serve as landmarks. Rows with no language or no letters are ignored, and
    duplicates count once. If no rows remain, the model has no languages.
    """
    spark = docs.sparkSession
    prefer_small_batches(spark)
    with workspace(spark) as folder:
        sample = materialize(_balanced_sample(docs, sample_size, folder), folder)
        lang_counts = dict(sample.groupBy("lang").count().collect())
        languages = sorted(lang_counts)
        if not languages:
            return LanguageModel([], [], max_ngram)

        def pack_features(texts: pa.Array) -> pa.Array:
            rows = (
                row
                for matrix in _ngram_presence_matrices(texts, max_ngram)
                for row in matrix
            )
            return pa.array([np.packbits(row > 0).tobytes() for row in rows])

        features_df = sample.select(
            "turn", make_block_udf(spark, pack_features, "binary")(col("text"))
        )
        packed_landmarks = b"".join(
            row[1] for row in features_df.orderBy("turn").limit(landmarks).collect()
        )
        broadcast_landmarks = spark.sparkContext.broadcast(packed_landmarks)

        def compute_partial_sums(batches: Batches) -> Batches:
            """Yield a task's partial sums of K'K and K'Y, where K is the text-landmark kernel."""
            landmark_matrix = _landmark_matrix(broadcast_landmarks.value)
            sums = 0.0
            for batch in batches:
                matrices = _ngram_presence_matrices(batch["text"], max_ngram)
                kernel = np.vstack(
                    [features @ landmark_matrix for features in matrices]
                )
                labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
                targets = labels[:, None] == np.arange(len(languages))
                sums = sums + kernel.T.astype(float) @ np.hstack((kernel, targets))
            if np.ndim(sums):
                yield pa.record_batch({"sums": [sums.tobytes()]})

        partitioned = sample.repartition(1 + sum(lang_counts.values()) // _TASK_ROWS)
        partials = (
            partitioned.sortWithinPartitions("turn")
            .mapInArrow(compute_partial_sums, "sums binary")
            .collect()
        )
        broadcast_landmarks.destroy()

    landmark_matrix = _landmark_matrix(packed_landmarks)
    num_landmarks = landmark_matrix.shape[1]
    sums = sum(np.frombuffer(partial.sums) for partial in partials).reshape(
        num_landmarks, -1
    )
    lhs = (
        sums[:, :num_landmarks]
        + ridge * (landmark_matrix.T @ landmark_matrix)
        + 1e-6 * np.eye(num_landmarks)
    )
    weights = np.linalg.solve(lhs, sums[:, num_landmarks:]).astype(np.float32)
    # (X L) W = X (L W): with few languages, precompute the product of landmarks and weights.
    factors = (
        [landmark_matrix @ weights]
        if len(languages) <= num_landmarks
        else [landmark_matrix, weights]
    )
    return LanguageModel(languages, factors, max_ngram)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, predicted only from the full ``text``.

    Existing columns with these names are replaced. Texts that are null, empty or have no letters
    get ``und`` with score 0, as do all texts if the model has no languages. Ties are broken
    alphabetically. Invalid UTF-8 bytes are treated as U+FFFD. All rows are preserved, including
    duplicates, and empty input produces empty output.
    """
    labels = [*model.languages, UNDETERMINED]
    max_ngram = model.longest_gram
    factors = docs.sparkSession.sparkContext.broadcast(model.factors)

    def predict(texts: pa.Array) -> pa.Array:
        label_ids = np.full(len(texts), len(labels) - 1)
        top_scores = np.zeros(len(texts))
        valid_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, r"\pL")
        ).to_numpy()
        if len(valid_rows) and factors.value:
            matrices = _ngram_presence_matrices(texts.take(valid_rows), max_ngram)
            scores = np.vstack(
                [reduce(np.matmul, factors.value, features) for features in matrices]
            )
            label_ids[valid_rows], top_scores[valid_rows] = scores.argmax(
                axis=1
            ), scores.max(axis=1).clip(0, 1)
        columns = [pa.array(labels).take(label_ids), top_scores]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    predict_udf = make_block_udf(
        docs.sparkSession, predict, "lang_pred string, score double"
    )
    return expand_struct(docs, predict_udf(make_valid_utf8("text")))


def _balanced_sample(docs: DataFrame, sample_size: int, folder: str) -> DataFrame:
    """Sample ``text`` and ``lang`` evenly across languages, taking the lowest ``turn`` values."""
    valid_docs = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    valid_docs = valid_docs.select(
        make_valid_utf8("text").alias("text"), col("lang").cast("string")
    )
    examples = valid_docs.withColumn("example", xxhash64("text", "lang"))
    example_keys = materialize(examples.select("example", "lang").distinct(), folder)
    with_counts = join_lookup(
        example_keys, example_keys.groupBy("lang").count(), ["lang"], "inner", folder
    )
    # The normalised hash times the language's example count approximates the per-language rank.
    rank = (col("example") / 2.0**64 + 0.5) * col("count")
    sort_key = struct(rank.alias("rank"), "example").alias("turn")
    sampled_keys = (
        with_counts.select("example", sort_key).orderBy("turn").limit(sample_size)
    )
    return examples.join(broadcast(sampled_keys), "example").dropDuplicates(["example"])


def _ngram_presence_matrices(texts: pa.Array, max_ngram: int) -> Iterator[np.ndarray]:
    """Yield matrices of hashed n-gram presence features, with one L2-normalised row per text."""
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary())
    for start in range(0, len(texts), _MATRIX_ROWS):
        batch = lowercased[start : start + _MATRIX_ROWS].to_pylist()
        presence = np.zeros((len(batch), 2**FEATURE_BITS), bool)
        for row, text in zip(presence, batch):
            codes = np.frombuffer(b" %b " % text.translate(_LETTERS_ONLY), np.uint8)
            hashes = np.ones(len(codes) + 1, np.uint32)
            for offset in range(max_ngram):
                hashes = (hashes[:-1] + codes[offset:]) * _FIBONACCI_HASH_MULTIPLIER
                row[(hashes >> 32 - FEATURE_BITS).astype(np.intp)] = True
        yield _l2_normalise(presence)


def _landmark_matrix(packed_landmarks: bytes) -> np.ndarray:
    presence = np.unpackbits(np.frombuffer(packed_landmarks, np.uint8)).view(bool)
    return _l2_normalise(presence.reshape(-1, 2**FEATURE_BITS)).T


def _l2_normalise(presence: np.ndarray) -> np.ndarray:
    counts = np.array([np.count_nonzero(row) for row in presence], np.float32)
    return presence.view(np.uint8) * counts[:, None] ** -0.5
