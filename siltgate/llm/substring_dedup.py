"""Exact substring deduplication using per-bucket suffix arrays.

A *window* is the first ``min_length`` bytes of a suffix. Identical windows must be co-located, but
one row per suffix would be hundreds of times the corpus size. Windows are therefore first bucketed
by their *anchor* (minimizer), the q-gram with the smallest hash. Adjacent windows usually share an
anchor and are shuffled as one text *segment*. Suffixes within a bucket are sorted by bucket-pointer
refinement.

Text is fetched only for buckets with multiple windows, and identical segments are sorted once. A
bucket too large for one task is sorted in slices. Each slice forwards its distinct windows to the
next round, which rebuckets them by longer q-grams, and finally by the whole window.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    floor,
    inline_outer,
    length,
    lit,
    pmod,
    sha2,
    struct,
    transform,
    unhex,
    xxhash64,
)

from siltgate.functions.columns import bind_once, union_all
from siltgate.llm import spans
from siltgate.llm.blocks import (
    Batches,
    to_binary_array,
    flatten_bytes,
    map_blocks,
    offsets_of,
    split_ranges_by_size,
    run_offsets,
    spread,
    rebatch_by_group,
)
from siltgate.llm.documents import ROW_KEY, row_key, text_or_empty
from siltgate.llm.suffix_sort import bucket_pointers
from siltgate.llm.words import sliding_uint64_view, extend_hashes, low_byte_mask
from siltgate.operators.joins import join_lookup
from siltgate.sources.scratch import materialize, materialize_with_metric, workspace

# A text fragment is identified by its document's row key and its starting byte offset.
POSITION_COLUMNS = [ROW_KEY, "start"]
# Maximum windows per segment, needed because the anchor never changes in periodic text.
_SEGMENT_WINDOWS = 4096
# Windows hashed per batch, sized so that the hashes fit in the CPU cache.
_HASH_BATCH_SIZE = 2**15


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 400, bucket_bytes: int = 2**19
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones within a document. Matches never cross
    document boundaries. Returns one row per input row with ``doc_id``, ``n_bytes``, ``removed``
    (merged byte spans) and ``kept`` (the remaining bytes, as binary because a span may end
    mid-character). ``bucket_bytes`` limits the text sorted at once and does not affect the result.

    Null text is treated as empty, and long texts are not truncated. Repeated rows are duplicates of
    each other, ids may be null or non-unique, and other columns are ignored. Empty input returns an
    empty result.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    content = text_or_empty().cast("binary").alias("text")
    texts = docs.select("doc_id", row_key().alias(ROW_KEY), content)
    initial_columns = {"start": lit(0).cast("long"), "copies": lit(1).cast("long")}
    fragments = texts.drop("doc_id").withColumns(initial_columns)
    span_dfs = []
    with workspace(docs.sparkSession) as folder:
        for gram_size in sorted(
            {1 + min_length // 6, min_length - min_length // 10, min_length}
        ):
            segments = materialize(
                _shared_segments(fragments, gram_size, min_length, folder), folder
            )
            slice_bytes = bucket_bytes if gram_size < min_length else float("inf")
            duplicate_spans, unresolved = _deduplicate_segments(
                segments, slice_bytes, folder
            )
            result = _sort_buckets(unresolved, min_length, bucket_bytes)
            result, num_forwarded = materialize_with_metric(
                result, count("text"), folder
            )
            span_dfs += [
                duplicate_spans,
                result.filter("copies IS NULL").select(*POSITION_COLUMNS, "end"),
            ]
            if not num_forwarded:
                break
            fragments = result.filter("copies IS NOT NULL").drop("end")
        doc_spans = collect_set(struct("start", "end"))
        removed = (
            union_all(span_dfs)
            .groupBy(ROW_KEY)
            .agg(spans.merged(doc_spans).alias("removed"))
        )
        texts_with_spans = join_lookup(texts, removed, [ROW_KEY], "left")
    removed = coalesce("removed", spans.empty_spans())
    return texts_with_spans.select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        removed.alias("removed"),
        spans.without(col("text"), removed).cast("binary").alias("kept"),
    )


def _shared_segments(
    fragments: DataFrame, gram_size: int, window_size: int, folder: str
) -> DataFrame:
    """Extract segments whose anchor occurs more than once. Anchors are counted without the text."""
    schema = f"{ROW_KEY} binary, start long, offset int, size int, anchor long, occurrences long"
    anchors = map_blocks(
        fragments, lambda block: _anchor_rows(block, gram_size, window_size), schema
    )
    anchors = materialize(anchors, folder)
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(F.sum("occurrences").alias("all"))
        .filter("all > 1")
    )
    candidates = join_lookup(
        anchors, shared_anchors.select("anchor"), ["anchor"], "left_semi", folder
    )
    segment_specs = collect_set(struct("offset", "size", "anchor")).alias("cuts")
    joined = join_lookup(
        fragments,
        candidates.groupBy(POSITION_COLUMNS).agg(segment_specs),
        POSITION_COLUMNS,
        "inner",
        folder,
    )

    def extract_segment(text: Column, spec: Column) -> Column:
        content = spans.part(text, spec.offset, spec.offset + spec["size"])
        start = col("start") + spec.offset
        fields = {
            "start": start,
            "size": spec["size"],
            "anchor": spec.anchor,
            "text": content,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    segment_array = bind_once(
        col("text"),
        lambda text: transform("cuts", lambda spec: extract_segment(text, spec)),
    )
    segments = joined.select(ROW_KEY, "copies", inline_outer(segment_array))
    return segments.withColumn("digest", unhex(sha2("text", 256)))


def _deduplicate_segments(
    segments: DataFrame, slice_bytes: float, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate identical segments and select the buckets that still need sorting.

    Returns the spans of duplicated segments, and the distinct segments of each bucket that contains
    a non-duplicated segment. Each of the latter is assigned to one of its bucket's ``slices``, which
    hold about ``slice_bytes`` bytes each.
    """
    agg_exprs = [
        F.sum("copies").alias("copies"),
        F.min(struct(*POSITION_COLUMNS)).alias("first"),
    ]
    distinct_segments = materialize(
        segments.groupBy("anchor", "digest", "size").agg(*agg_exprs), folder
    )
    duplicate_digests = distinct_segments.filter("copies > 1").select("digest")
    duplicate_spans = join_lookup(
        segments, duplicate_digests, ["digest"], "left_semi", folder
    )
    duplicate_spans = duplicate_spans.select(
        *POSITION_COLUMNS, (col("start") + col("size")).alias("end")
    )

    num_slices = (1 + floor(F.sum("size") / slice_bytes)).alias("slices")
    min_copies = F.min("copies").alias("fewest")
    buckets = (
        distinct_segments.groupBy("anchor")
        .agg(num_slices, min_copies)
        .filter("fewest = 1")
    )
    representatives = join_lookup(
        distinct_segments, buckets.drop("fewest"), ["anchor"], "inner", folder
    ).select(
        "first.*", "copies", "slices", pmod(xxhash64("digest"), "slices").alias("slice")
    )
    unresolved = join_lookup(
        segments.select(*POSITION_COLUMNS, "anchor", "text"),
        representatives,
        POSITION_COLUMNS,
        "inner",
        folder,
    )
    return duplicate_spans, unresolved.dropDuplicates(POSITION_COLUMNS)


def _sort_buckets(
    segments: DataFrame, window_size: int, bucket_bytes: int
) -> DataFrame:
    """Return the spans covered by duplicate windows, plus fragments to forward to the next round.

    Only forwarded rows have non-null ``copies`` and ``text``. Small buckets share one suffix array.
    """

    def find_duplicates(batches: Batches) -> Batches:
        for batch, bucket_offsets in rebatch_by_group(batches, ["anchor", "slice"]):
            for start, end in split_ranges_by_size(
                flatten_bytes(batch["text"])[1][bucket_offsets], bucket_bytes
            ):
                yield from _sort_suffixes(
                    batch[bucket_offsets[start] : bucket_offsets[end]], window_size
                )

    partitioned = segments.repartition("anchor", "slice").sortWithinPartitions(
        "anchor", "slice"
    )
    schema = f"{ROW_KEY} binary, start long, end long, copies long, text binary"
    return partitioned.mapInArrow(find_duplicates, schema)


def _sort_suffixes(segments: pa.RecordBatch, window_size: int) -> Batches:
    data, text_offsets = flatten_bytes(segments["text"])
    window_counts = np.diff(text_offsets) - window_size + 1
    window_starts = spread(text_offsets[:-1], window_counts)
    rows = np.repeat(np.arange(len(segments)), window_counts)
    buckets = bucket_pointers(data, window_size)[window_starts]
    is_duplicate = (
        np.bincount(buckets, segments["copies"].to_numpy()[rows])[buckets] > 1
    )

    def merge_windows(indices: np.ndarray, with_text: bool) -> pa.RecordBatch:
        offsets = run_offsets(
            rows[indices], is_duplicate[indices], indices - np.arange(len(indices))
        )
        run_starts = indices[offsets[:-1]]
        sizes = np.diff(offsets) + window_size - 1
        starts = (
            segments["start"].to_numpy()[rows[run_starts]]
            + window_starts[run_starts]
            - text_offsets[rows[run_starts]]
        )
        copies = pa.nulls(len(run_starts), pa.int64())
        texts = pa.nulls(len(run_starts), pa.binary())
        if with_text:
            copies = 1 + is_duplicate[run_starts]
            texts = to_binary_array(
                data[spread(window_starts[run_starts], sizes)], offsets_of(sizes)
            )
        columns = [
            segments[ROW_KEY].take(rows[run_starts]),
            starts,
            starts + sizes,
            copies,
            texts,
        ]
        return pa.record_batch(columns, [*POSITION_COLUMNS, "end", "copies", "text"])

    yield merge_windows(np.flatnonzero(is_duplicate), with_text=False)
    sliced_windows = np.flatnonzero(segments["slices"].to_numpy()[rows] > 1)
    if len(sliced_windows):
        distinct_indices = np.unique(buckets[sliced_windows], return_index=True)[1]
        yield merge_windows(sliced_windows[np.sort(distinct_indices)], with_text=True)


def _anchor_rows(
    fragments: pa.RecordBatch, gram_size: int, window_size: int
) -> pa.RecordBatch:
    """Return one row of metadata per segment of each fragment, without the text."""
    data, text_offsets = flatten_bytes(fragments["text"])
    run_starts, anchors, recurrences = _anchor_runs(data, gram_size, window_size)
    # Split runs of windows that share an anchor where each fragment's windows begin and end.
    window_limits = np.maximum(text_offsets[:-1], text_offsets[1:] - window_size + 1)
    splits = np.unique(np.concatenate((run_starts, text_offsets, window_limits)))
    segment_counts = -(-np.diff(splits) // _SEGMENT_WINDOWS)
    starts = np.repeat(splits[:-1], segment_counts) + _SEGMENT_WINDOWS * spread(
        0 * segment_counts, segment_counts
    )
    ends = np.append(starts, len(data))[1:]
    rows = np.searchsorted(text_offsets, starts, "right") - 1
    in_bounds = starts < window_limits[rows]
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    rows = rows[in_bounds]
    has_recurrence = np.searchsorted(recurrences, ends) > np.searchsorted(
        recurrences, starts
    )
    columns = {
        ROW_KEY: fragments[ROW_KEY].take(rows),
        "start": fragments["start"].take(rows),
        "offset": (starts - text_offsets[rows]).astype(np.int32),
        "size": (ends - starts + window_size - 1).astype(np.int32),
        "anchor": anchors[np.searchsorted(run_starts, starts, "right") - 1],
        "occurrences": fragments["copies"].to_numpy()[rows] + has_recurrence,
    }
    return pa.record_batch(columns)


def _anchor_runs(
    data: np.ndarray, gram_size: int, window_size: int
) -> tuple[np.ndarray, ...]:
    """Return the window offsets where the anchor changes, the new anchors, and recurrence offsets.

    A recurrence is a window that starts with its anchor and contains it again later. Duplicate
    windows within one segment can only occur after a recurrence.
    """
    empty = np.zeros(0, np.int64)
    results = [(empty, empty, empty)]
    for start in range(0, len(data) - window_size + 1, _HASH_BATCH_SIZE):
        # Consecutive batches overlap by one window.
        hashes = _gram_hashes(
            data[start : start + _HASH_BATCH_SIZE + window_size], gram_size
        )
        min_hashes = _combine_by_doubling(
            hashes, 1, window_size - gram_size + 1, np.minimum
        )
        is_unchanged = min_hashes[1:] == min_hashes[:-1]
        run_starts = np.flatnonzero(np.append(start == 0, ~is_unchanged))
        recurrences = np.flatnonzero(
            is_unchanged & (hashes[: len(is_unchanged)] == min_hashes[:-1])
        )
        results.append(
            (start + run_starts, min_hashes[run_starts], start + recurrences)
        )
    return tuple(map(np.concatenate, zip(*results)))


def _gram_hashes(data: np.ndarray, gram_size: int) -> np.ndarray:
    base_width = min(gram_size, 8)
    hashes = extend_hashes(
        sliding_uint64_view(data)[: len(data) - base_width + 1]
        & low_byte_mask(base_width),
        1,
    )

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left ^ left >> 29) + (left << 17) + right

    return _combine_by_doubling(hashes, base_width, gram_size, combine_hashes).view(
        np.int64
    )


def _combine_by_doubling(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Widen sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
