"""Partition a corpus into shards, minimizing the size of the largest shard.

Groups of rows that must stay together are sorted by digest, and each shard is a contiguous range of
groups. The smallest feasible capacity is found by binary search with a greedy feasibility check.

The sorted groups are divided into pages, and only pages containing a split point need per-group
sizes. The search starts from page totals, fetches the pages it splits, and repeats until all splits
fall on group boundaries. It keeps about ``sqrt(shards * groups)`` sizes in memory and is exact.
"""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    conv,
    count,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    shiftright,
    substring,
    unhex,
    xxhash64,
)

from siltgate.functions.columns import Expression, as_column
from siltgate.llm.blocks import offsets_of
from siltgate.llm.documents import bisect, unique_column_name, text_or_empty
from siltgate.sources.literals import create_literal_df
from siltgate.sources.scratch import materialize, materialize_with_metric, workspace

# Storage overhead per document, in addition to its text.
FRAMING_BYTES = 8


def framed_size() -> Column:
    return octet_length(text_or_empty()).cast("long") + FRAMING_BYTES


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    size: Expression | None = None,
    group: Expression | None = None,
    slices: int = 256,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the row's consecutive index within its shard), both zero-based.

    Rows with the same ``group`` (default: the text) share a shard. Shards are contiguous ranges in
    digest order that minimize the largest total ``size`` (default: :func:`framed_size`), and are
    balanced within that capacity. Each group is salted into up to ``slices`` parts so that its rows
    can be numbered in parallel.

    A null text or group is treated as empty, and a size that is null or below 1 counts as 1. An
    oversized text or group produces an oversized shard; with few groups, some shards stay empty.
    Duplicate rows and null ids get their own slots. Existing ``shard`` and ``slot`` columns are
    overwritten. Empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    spark = docs.sparkSession
    size = greatest(
        framed_size() if size is None else as_column(size).cast("long"), lit(1)
    )
    group = coalesce(
        as_column("text" if group is None else group).cast("string"), lit("")
    )
    digest = unhex(sha2(group, 256))
    salt = pmod(xxhash64("doc_id"), lit(slices))

    parts = docs.select(digest.alias("digest"), salt.alias("part"), size.alias("size"))
    agg_exprs = [F.sum("size").alias("size"), count("*").alias("count")]
    with workspace(spark) as folder:
        parts = parts.groupBy("digest", "part").agg(*agg_exprs)
        parts, num_parts = materialize_with_metric(parts, count("*"), folder)
        assignments = materialize(
            _assign_parts_to_shards(
                parts, num_shards, pages=1 + math.isqrt(num_shards * num_parts)
            )
        )

    shard_starts = assignments.groupBy("shard").agg(F.min("rows_before").alias("first"))
    assignments = assignments.join(broadcast(shard_starts), "shard")
    join_keys = [unique_column_name(), unique_column_name()]
    shard_col = unique_column_name()
    offset_col = unique_column_name()
    assignments = assignments.select(
        "digest", "part", "shard", col("rows_before") - col("first")
    )
    keyed_docs = docs.withColumns(dict(zip(join_keys, (digest, salt))))
    joined = keyed_docs.join(
        assignments.toDF(*join_keys, shard_col, offset_col), join_keys, "left"
    )
    row_number = F.row_number().over(Window.partitionBy(join_keys).orderBy("doc_id"))
    sharded_docs = joined.withColumns(
        {"shard": col(shard_col), "slot": col(offset_col) + row_number - 1}
    )
    return sharded_docs.drop(*join_keys, shard_col, offset_col)


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` as a new Parquet dataset partitioned by shard.

    A large shard is written by multiple tasks. Reading its files in name order gives slot order.
    """
    with workspace(sharded_docs.sparkSession) as folder:
        sorted_docs = materialize(sharded_docs, folder).orderBy("shard", "slot")
        sorted_docs.write.parquet(path, partitionBy="shard")


def _assign_parts_to_shards(parts: DataFrame, num_shards: int, pages: int) -> DataFrame:
    """Assign each part of a group its ``shard`` and global row offset, ``rows_before``."""
    digest_prefix = conv(F.hex(substring("digest", 1, 4)), 16, 10).cast("long")
    parts = parts.withColumn("page", shiftright(digest_prefix * pages, 32))
    page_totals = np.zeros((2, pages), np.int64)
    for page, *sums in parts.groupBy("page").sum("size", "count").collect():
        page_totals[:, page] = sums
    byte_offsets, row_offsets = map(offsets_of, page_totals)

    def fetch_boundaries(page_ids: np.ndarray) -> np.ndarray:
        groups = parts.filter(col("page").isin(page_ids.tolist())).groupBy(
            "page", "digest"
        )
        cumulative_size = F.sum("size").over(
            Window.partitionBy("page").orderBy("digest")
        )
        ends = (
            groups.agg(F.sum("size").alias("size"))
            .select("page", cumulative_size)
            .toArrow()
        )
        return byte_offsets[ends[0].to_numpy()] + ends[1].to_numpy()

    splits = minimax_cuts(byte_offsets, num_shards, fetch_boundaries)
    page_starts = zip(range(pages), byte_offsets.tolist(), row_offsets.tolist())
    page_starts = create_literal_df(
        parts.sparkSession, page_starts, "page long, page_bytes long, page_rows long"
    )
    page_window = Window.partitionBy("page")
    group_end = col("page_bytes") + F.sum("size").over(page_window.orderBy("digest"))
    row_end = col("page_rows") + F.sum("count").over(
        page_window.orderBy("digest", "part")
    )
    part_offsets = parts.join(broadcast(page_starts), "page").select(
        "digest",
        "part",
        group_end.alias("end"),
        (row_end - col("count")).alias("rows_before"),
    )
    shard = bisect(
        len(splits), lambda index: get(lit(np.array(splits)), index) < col("end")
    )
    return part_offsets.withColumn("shard", shard).drop("end")


def minimax_cuts(
    page_starts: np.ndarray,
    num_shards: int,
    fetch_boundaries: Callable[[np.ndarray], np.ndarray],
) -> list[int]:
    """Return the byte offset at which each shard ends.

    ``fetch_boundaries(pages)`` returns the end offsets of the groups in those pages. An unfetched
    page may be split at any offset. This relaxation can only lower the capacity, so a solution
    whose splits all fall on real group boundaries is optimal.
    """
    boundaries, is_fetched = np.unique(page_starts), np.zeros(len(page_starts), bool)

    def find_page(offset):
        return np.searchsorted(page_starts, offset, "right") - 1

    def find_nearest_splits(offset: int) -> tuple[int, int]:
        offset = min(max(offset, 0), int(boundaries[-1]))
        if not is_fetched[find_page(offset)]:
            return offset, offset
        before = np.searchsorted(boundaries, offset, "right") - 1
        after = boundaries.searchsorted(offset)
        return int(boundaries[before]), int(boundaries[after])

    while True:
        splits = _even_cuts(int(boundaries[-1]), num_shards, find_nearest_splits)
        unresolved_pages = find_page(np.setdiff1d(splits, boundaries))
        if not len(unresolved_pages):
            return splits
        # Splits shift slightly as group boundaries are fetched, so prefetch adjacent pages too.
        page_ids = np.unique(
            np.clip(
                unresolved_pages[:, None] + np.arange(-1, 2), 0, len(page_starts) - 2
            )
        )
        boundaries = np.union1d(
            boundaries, fetch_boundaries(page_ids[~is_fetched[page_ids]])
        )
        is_fetched[page_ids] = True


def _even_cuts(
    total_size: int,
    num_shards: int,
    find_nearest_splits: Callable[[int], tuple[int, int]],
) -> list[int]:
    """Return balanced split points under the smallest feasible capacity.

    ``find_nearest_splits`` returns the closest valid split point on each side of an offset.
    """

    def is_feasible(capacity: int) -> bool:
        end = 0
        for _ in range(num_shards):
            end = find_nearest_splits(end + capacity)[0]
        return end == total_size

    low, capacity = 0, total_size
    while low < capacity:
        mid = (low + capacity) // 2
        low, capacity = (low, mid) if is_feasible(mid) else (mid + 1, capacity)

    # A backward greedy pass gives the earliest offset at which each shard can end.
    min_ends = [total_size]
    for _ in range(num_shards - 1):
        min_ends.append(find_nearest_splits(min_ends[-1] - capacity)[1])
    splits = [0]
    for remaining in range(num_shards, 0, -1):
        start = splits[-1]
        target = start + -((start - total_size) // remaining)
        before, after = find_nearest_splits(target)
        nearest = (
            before if start < before and target - before <= after - target else after
        )
        splits.append(
            min(
                max(nearest, min_ends[remaining - 1]),
                find_nearest_splits(start + capacity)[0],
            )
        )
    return splits[1:]
