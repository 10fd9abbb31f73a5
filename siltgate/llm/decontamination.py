"""Detect benchmark contamination in training text, using one FM-index per shard of documents.

The corpus is never shuffled. Each task builds a word-level index of its shards, runs a backward
search for all benchmark windows, and locates the matches. Spark merges them into removal spans.

Adjacent windows of an item share a shorter n-gram, their *core*. Cores are searched first, so that
all windows whose core is missing from a shard can be pruned at once.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    collect_list,
    concat,
    flatten,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from siltgate.functions.columns import union_all
from siltgate.llm import spans
from siltgate.llm.blocks import (
    make_block_udf,
    flatten_bytes,
    to_list_array,
    offsets_of,
    offsets_to_row_indices,
    run_offsets,
    spread,
)
from siltgate.llm.documents import unique_column_name, row_key, expand_struct
from siltgate.llm.fm_index import FmIndex
from siltgate.llm.suffix_sort import bucket_pointers
from siltgate.llm.words import spellings, split_words
from siltgate.operators.joins import join_lookup
from siltgate.sources.scratch import materialize, workspace

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
# Marks the end of a document and any word outside the benchmark vocabulary.
UNKNOWN_SYMBOL = 1
HIT_COLUMN_TYPES = {
    "word_spans": spans.SPANS_TYPE,
    "byte_spans": spans.SPANS_TYPE,
    "item_ids": "array<string>",
}


class BenchmarkWindows(NamedTuple):
    """The distinct windows of a benchmark, with a ragged array of the items containing each.

    Window ``i`` is the ``width`` symbols starting at ``starts[i]``, and contains
    ``cores[core_of[i]]``.
    """

    vocabulary: pa.Array
    symbols: np.ndarray
    width: int
    starts: np.ndarray
    cores: np.ndarray
    core_of: np.ndarray
    items: np.ndarray
    item_offsets: np.ndarray
    item_ids: pa.Array


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    benchmark_bytes: int = 2**23,
) -> DataFrame:
    """Annotate each document with the spans of words that match a benchmark window.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window`` consecutive words of an item (``item_id``, ``text``), or the whole item if it is
    shorter. Adds or replaces the columns ``n_words``, ``n_hit``, ``word_spans``, ``byte_spans``
    (each extending to the next word), ``item_ids`` (sorted strings) and ``contaminated`` (at least
    one word, and at least ``min_percent`` percent of all words, matched). The benchmark is
    broadcast in blocks of ``benchmark_bytes``, with one pass over the documents per block.

    Null and empty texts have no words and no hits, and long texts are indexed in full. All rows are
    preserved, including duplicates. Item ids are deduplicated, and a null item id is reported as
    the empty string. An empty benchmark matches nothing, and empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    spark = docs.sparkSession
    hits_col = unique_column_name()
    key_col = unique_column_name()
    extra_col = unique_column_name()
    blocks = _benchmark_blocks(benchmark, window, benchmark_bytes)
    broadcasts = (
        spark.sparkContext.broadcast(tuple(_build_windows(items, window)))
        for items in blocks
    )
    annotated = docs.withColumn(hits_col, _search(spark, next(broadcasts)))
    hits = {name: F.col(hits_col)[name] for name in HIT_COLUMN_TYPES}

    # For the remaining blocks, materialize only the hits and join them to those of the first block.
    with workspace(spark) as folder:
        block_hits = [
            _materialize_hits(docs, windows, key_col, folder) for windows in broadcasts
        ]
        if block_hits:
            collected = struct(
                *(flatten(collect_list(name)).alias(name) for name in HIT_COLUMN_TYPES)
            )
            extra_hits = (
                union_all(block_hits).groupBy(key_col).agg(collected.alias(extra_col))
            )
            annotated = join_lookup(
                annotated.withColumn(key_col, row_key()), extra_hits, [key_col], "left"
            )
            hits = {
                name: coalesce(concat(col, F.col(extra_col)[name]), col)
                for name, col in hits.items()
            }

    merged = struct(
        F.col(hits_col)["n_words"].alias("n_words"),
        spans.merged(hits["word_spans"]).alias("word_spans"),
        spans.merged(hits["byte_spans"]).alias("byte_spans"),
        sort_array(array_distinct(hits["item_ids"])).alias("item_ids"),
    )
    annotated = expand_struct(annotated, merged).drop(hits_col, key_col, extra_col)
    with_counts = annotated.withColumn(
        "n_hit", spans.total_span_length(F.col("word_spans"))
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )
    return with_counts.withColumn("contaminated", is_contaminated)


def decontaminated_text() -> Column:
    """Return the text without its matched spans. Use on the output of :func:`find_contamination`."""
    cleaned = spans.without(F.col("text").cast("binary"), F.col("byte_spans"))
    return when(F.col("text").isNotNull(), cleaned)


def _benchmark_blocks(
    benchmark: DataFrame, window: int, max_bytes: int
) -> Iterator[list[Row]]:
    """Yield the distinct items in blocks of at most ``max_bytes``.

    An oversized item gets its own block. At least one block is yielded, even if it is empty.
    """
    item_id = coalesce(F.col("item_id").cast("string"), lit("")).alias("item_id")
    items = (
        benchmark.select(item_id, "text").filter(F.col("text").isNotNull()).distinct()
    )
    # An item occupies at least one window, and a word plus its separator at least two bytes.
    size = greatest(octet_length("text"), lit(2 * window)) + octet_length("item_id")
    block, block_bytes = [], 0
    for item in items.withColumn("size", size).toLocalIterator(prefetchPartitions=True):
        if block and block_bytes + item.size > max_bytes:
            yield block
            block, block_bytes = [], 0
        block.append(item)
        block_bytes += item.size
    yield block


def _build_windows(items: list[Row], width: int) -> BenchmarkWindows:
    vocabulary, symbols, symbol_offsets = _encode_words(
        [item.text for item in items], width
    )
    counts = np.maximum(np.diff(symbol_offsets) - width + 1, 0)
    window_ids = bucket_pointers(symbols, width)
    starts = spread(symbol_offsets[:-1], counts)
    item_indices = offsets_to_row_indices(offsets_of(counts))
    distinct = np.unique(
        window_ids[starts] * len(items) + item_indices, return_index=True
    )[1]
    starts = starts[distinct].astype(np.int32)
    item_indices = item_indices[distinct].astype(np.int32)
    offsets = run_offsets(window_ids[starts]).astype(np.int32)
    starts = starts[offsets[:-1]]
    item_starts = symbol_offsets[item_indices[offsets[:-1]]]
    cores, core_indices = _extract_cores(symbols, starts, item_starts, width)
    item_ids = pa.array([item.item_id for item in items], pa.string())
    return BenchmarkWindows(
        vocabulary,
        symbols,
        width,
        starts,
        cores,
        core_indices,
        item_indices,
        offsets,
        item_ids,
    )


def _encode_words(
    texts: list[str], width: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode texts as (vocabulary, symbols, offsets), zero-padding short ones to ``width``."""
    words = split_words(pa.array(texts, pa.string()), SEPARATORS)
    encoded = spellings(words).dictionary_encode()
    lengths = np.diff(words.offsets)
    offsets = offsets_of(np.where(lengths > 0, np.maximum(lengths, width), 0))
    symbols = np.zeros(offsets[-1], np.int32)
    symbols[spread(offsets[:-1], lengths)] = (
        encoded.indices.to_numpy() + UNKNOWN_SYMBOL + 1
    )
    return encoded.dictionary, symbols, offsets


def _extract_cores(
    symbols: np.ndarray, starts: np.ndarray, item_starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cores and the index of each window's core.

    ``item_starts`` holds the start offset of each window's item.
    """
    length = 1 + width // 3
    positions = starts + (item_starts - starts) % (width - length + 1)
    positions, position_indices = np.unique(positions, return_inverse=True)
    cores, core_indices = np.unique(
        _gather_ngrams(symbols, positions, length), axis=0, return_inverse=True
    )
    return cores, core_indices.ravel().astype(np.int32)[position_indices]


def _gather_ngrams(symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return symbols[starts[:, None] + np.arange(length, dtype=np.int32)]


def _materialize_hits(
    docs: DataFrame, windows: Broadcast, key_col: str, folder: str
) -> DataFrame:
    results = docs.select(
        row_key().alias(key_col), _search(docs.sparkSession, windows).alias("found")
    )
    hits = (
        results.select(key_col, "found.*")
        .filter(F.size("item_ids") > 0)
        .dropDuplicates([key_col])
    )
    materialized = materialize(hits, folder)
    windows.destroy()
    return materialized


def _search(spark: SparkSession, windows: Broadcast) -> Column:
    fields = ", ".join(
        f"{name} {data_type}" for name, data_type in HIT_COLUMN_TYPES.items()
    )

    def search(texts: pa.Array) -> pa.Array:
        return _search_shard(texts, BenchmarkWindows(*windows.value))

    return make_block_udf(spark, search, f"n_words long, {fields}")(F.col("text"))


def _search_shard(texts: pa.Array, windows: BenchmarkWindows) -> pa.Array:
    words = split_words(texts, SEPARATORS)
    symbols = (
        pc.index_in(spellings(words), windows.vocabulary).fill_null(-1).to_numpy()
        + UNKNOWN_SYMBOL
        + 1
    )
    symbols = np.insert(symbols, words.offsets[1:], UNKNOWN_SYMBOL)
    word_indices = np.insert(np.arange(len(words.starts)), words.offsets[1:], -1)
    # No window contains UNKNOWN_SYMBOL, so each run of them can be collapsed into one.
    is_indexed = (symbols != UNKNOWN_SYMBOL) | (np.roll(symbols, 1) != UNKNOWN_SYMBOL)
    index = FmIndex(symbols[is_indexed], len(windows.vocabulary) + UNKNOWN_SYMBOL)

    _, core_counts = index.search(windows.cores)
    candidates = np.flatnonzero(core_counts[windows.core_of])
    patterns = _gather_ngrams(
        windows.symbols, windows.starts[candidates], windows.width
    )
    first_rows, counts = index.search(patterns)
    starts = word_indices[is_indexed][index.locate(spread(first_rows, counts))]
    order = np.argsort(starts)
    starts = starts[order]
    pattern_indices = offsets_to_row_indices(offsets_of(counts))[order]
    ends = np.maximum.accumulate(
        starts + np.count_nonzero(patterns, axis=1)[pattern_indices]
    )
    text_indices = offsets_to_row_indices(words.offsets)[starts]

    def group_by_text(values: pa.Array, rows: np.ndarray) -> pa.Array:
        return to_list_array(values, np.searchsorted(rows, np.arange(len(texts) + 1)))

    def build_span_lists(
        span_starts: np.ndarray, span_ends: np.ndarray, text_offsets: np.ndarray
    ) -> pa.Array:
        relative_bounds = [
            span_starts - text_offsets[text_indices],
            span_ends - text_offsets[text_indices],
        ]
        return group_by_text(
            pa.StructArray.from_arrays(relative_bounds, ["start", "end"]), text_indices
        )

    rows, matched_windows = np.unique(
        [text_indices, candidates[pattern_indices]], axis=1
    )
    item_counts = (
        windows.item_offsets[matched_windows + 1]
        - windows.item_offsets[matched_windows]
    )
    items = windows.items[spread(windows.item_offsets[matched_windows], item_counts)]
    rows, items = np.unique([np.repeat(rows, item_counts), items], axis=1)
    byte_offsets = flatten_bytes(texts)[1]
    byte_ends = np.minimum(
        np.append(words.starts, byte_offsets[-1])[ends], byte_offsets[text_indices + 1]
    )
    columns = [
        np.diff(words.offsets),
        build_span_lists(starts, ends, words.offsets),
        build_span_lists(words.starts[starts], byte_ends, byte_offsets),
        group_by_text(windows.item_ids.take(items), rows),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", *HIT_COLUMN_TYPES])
