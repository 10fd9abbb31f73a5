"""Corpus-wide counting and lookup of 64-bit keys, such as n-gram hashes.

A corpus has several keys per word, too many to shuffle as one row each. Each block of texts
therefore pre-aggregates its keys and emits one packed row per shard of the hash range. This limits
skew, as a hot key costs its shard only one entry per block. The number of shards grows with the
corpus while their size stays constant.
"""

from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, octet_length, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siltgate.functions.columns import total, union_all
from siltgate.llm.blocks import (
    Batches,
    to_binary_array,
    flatten_bytes,
    map_blocks,
    is_run_start,
    run_offsets,
    runs,
)
from siltgate.llm.documents import total_text_bytes
from siltgate.session import shuffle_partitions
from siltgate.sources.scratch import materialize

# Config keys for the bytes of input text per shard and the maximum table size to broadcast.
SHARD_TEXT_BYTES = "spark.siltgate.shardTextBytes"
MODEL_BROADCAST_BYTES = "spark.siltgate.modelBroadcastBytes"
_SHARDS_PER_BROADCAST = 8
# A shard merges its partial counts whenever more than this many new entries are buffered.
_MAX_BUFFERED_KEYS = 2**21
# Megabyte-sized rows need small row groups, since Spark reads thousands of rows at once.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

LookupFn = Callable[[dict, np.ndarray], np.ndarray]
FinalizeFn = Callable[[np.ndarray], pa.RecordBatch]


class KeyTable(NamedTuple):
    """Lookup table with one row per shard; ``answer(row, keys)`` returns an integer per key."""

    rows: DataFrame
    shards: int
    answer: LookupFn


def count_keys(
    docs: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray],
    summarize: Callable[[np.ndarray, np.ndarray], dict],
    summary_ddl: str,
    lookup: LookupFn,
    folder: str | None = None,
) -> KeyTable:
    """Count ``extract_keys(texts)`` over all documents and materialize a summary of each shard.

    ``summarize(keys, counts)`` takes a shard's sorted keys and returns the ``summary_ddl`` columns.
    """
    bytes_per_shard = int(docs.sparkSession.conf.get(SHARD_TEXT_BYTES, str(8 * 2**20)))
    num_shards = 1 + total_text_bytes(docs) // bytes_per_shard
    schema = StructType.fromDDL(f"shard int, {summary_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def count_block(block: pa.RecordBatch) -> pa.RecordBatch:
        keys = np.sort(extract_keys(block["text"]))
        offsets = run_offsets(keys)
        return _batch_by_shard(
            num_shards, keys[offsets[:-1]], counts=np.diff(offsets).astype(np.uint32)
        )

    def count_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = []
        for batch in batches:
            keys, counts = (
                flatten_bytes(batch["keys"], "u8")[0],
                flatten_bytes(batch["counts"], "u4")[0],
            )
            shard, partials = batch["shard"][0].as_py(), [*partials, (keys, counts)]
            if sum(len(keys) for keys, _ in partials[1:]) > _MAX_BUFFERED_KEYS:
                partials = [_merge_counts(partials)]
        row = {"shard": shard, **summarize(*_merge_counts(partials))}
        yield pa.RecordBatch.from_pylist([row], arrow_schema)

    block_counts = map_blocks(
        docs.select("text"), count_block, "shard int, keys binary, counts binary"
    )
    shard_rows = (
        _partition_round_robin(block_counts, num_shards)
        .groupBy("shard")
        .applyInArrow(count_shard, schema)
    )
    return KeyTable(
        materialize(shard_rows, folder, _LARGE_ROW_WRITE_OPTIONS), num_shards, lookup
    )


def map_with_lookups(
    docs: DataFrame,
    table: KeyTable,
    prepare: Callable[[pa.RecordBatch], tuple[np.ndarray, FinalizeFn]],
    schema: StructType,
    folder: str | None = None,
) -> DataFrame:
    """Map blocks of documents to output rows using values looked up in ``table``.

    ``prepare(block)`` returns the lookup keys and a function that builds rows from their values.
    The table is broadcast if its measured size is within ``spark.siltgate.modelBroadcastBytes``.
    Otherwise keys are shuffled to their shards and values are shuffled back, with the same result.
    """
    spark, (shard_rows, num_shards, lookup) = docs.sparkSession, table
    sizes = [
        total(octet_length(name))
        for name, dtype in shard_rows.dtypes
        if dtype == "binary"
    ]
    if sum(shard_rows.agg(*sizes).first()) > int(
        spark.conf.get(MODEL_BROADCAST_BYTES, str(2**27))
    ):
        return _map_by_shuffle(docs, table, prepare, schema, folder)
    broadcasts = _broadcast_shards(shard_rows)

    def process_block(block: pa.RecordBatch) -> pa.RecordBatch:
        keys, finalize = prepare(block)
        keys, inverse = _deduplicate_keys(keys)
        shard_ids = _shard_ids(keys, num_shards)
        values = np.zeros(len(keys), np.int64)
        for start, end in runs(shard_ids):
            if (shard := int(shard_ids[start])) in broadcasts:
                values[start:end] = lookup(
                    broadcasts[shard].value[shard], keys[start:end]
                )
        return finalize(values[inverse])

    return map_blocks(docs, process_block, schema)


def lookup_sorted(
    keys: np.ndarray, sorted_keys: bytes, values: np.ndarray
) -> np.ndarray:
    """Binary-search ``sorted_keys`` for each key and return its value, or 0 if it is missing."""
    sorted_keys = np.frombuffer(sorted_keys, np.uint64)
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, values[indices], 0)


def _broadcast_shards(shard_rows: DataFrame) -> dict[int, Broadcast]:
    """Map each shard id to its broadcast, loading only a few shards on the driver at a time."""
    row_iter = shard_rows.toLocalIterator(prefetchPartitions=True)
    broadcasts = {}
    while shard_group := {
        row.shard: row.asDict() for row in islice(row_iter, _SHARDS_PER_BROADCAST)
    }:
        broadcasts |= dict.fromkeys(
            shard_group, shard_rows.sparkSession.sparkContext.broadcast(shard_group)
        )
    return broadcasts


def _map_by_shuffle(
    docs: DataFrame,
    table: KeyTable,
    prepare: Callable[[pa.RecordBatch], tuple[np.ndarray, FinalizeFn]],
    schema: StructType,
    folder: str | None,
) -> DataFrame:
    shard_rows, num_shards, lookup = table

    def build_requests(batches: Batches) -> Batches:
        for batch in batches:
            for block_id, block in zip(batch["block"], batch["rows"]):
                keys, _ = prepare(_deserialize_batch(block))
                shard_keys = _batch_by_shard(num_shards, _deduplicate_keys(keys)[0])
                yield shard_keys.append_column(
                    "block", pa.repeat(block_id, len(shard_keys))
                )

    def serve_requests(batches: Batches) -> Batches:
        shard_row = {"shard": None}
        for batch in batches:
            for start, end in runs(batch["shard"].to_numpy()):
                if not batch["block"][start].is_valid:
                    shard_row = batch["content"][start].as_py()
                    start = start + 1
                request_batch = batch[start:end]
                keys, offsets = flatten_bytes(request_batch["keys"], np.uint64)
                values = np.zeros(len(keys), np.int64)
                if (
                    len(request_batch)
                    and request_batch["shard"][0].as_py() == shard_row["shard"]
                ):
                    values[:] = lookup(shard_row, keys)
                responses = request_batch.select(["block", "shard"])
                yield responses.append_column(
                    "answers", to_binary_array(values, offsets)
                )

    def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        keys, finalize = prepare(_deserialize_batch(block["rows"][0]))
        values = flatten_bytes(responses.sort_by("shard")["answers"], np.int64)[0]
        return pa.table(finalize(values[_deduplicate_keys(keys)[1]]))

    # Materialize blocks with their ids so that a retry cannot change block boundaries or ids.
    blocks = map_blocks(docs, _serialize_batch, "rows binary")
    blocks_with_ids = blocks.withColumn("block", monotonically_increasing_id())
    blocks = materialize(blocks_with_ids, folder, _LARGE_ROW_WRITE_OPTIONS)
    requests = blocks.mapInArrow(build_requests, "shard int, keys binary, block long")
    combined = union_all(
        [shard_rows.select("shard", struct("*").alias("content")), requests]
    )
    # A shard's data row has a null block id and sorts first, so its requests can be streamed.
    combined = _partition_round_robin(combined, num_shards).sortWithinPartitions(
        "shard", "block"
    )
    responses = combined.mapInArrow(
        serve_requests, "block long, shard int, answers binary"
    )
    responses = materialize(
        responses, folder, _LARGE_ROW_WRITE_OPTIONS | {"compression": "zstd"}
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(finalize_block, schema)
    )


def _partition_round_robin(df: DataFrame, num_shards: int) -> DataFrame:
    """Partition shards round-robin, which balances equal-sized shards better than hashing."""
    return df.repartitionById(
        min(num_shards, 4 * shuffle_partitions(df.sparkSession)), "shard"
    )


def _deduplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return deduplicated keys in shard order, and the inverse indices that restore the input.

    Sorting plain integers is much faster than an argsort, so each key's index is packed into its
    lowest bits for the sort. As a result, a few duplicates may remain.
    """
    mask = np.uint64(2 ** len(keys).bit_length() - 1)
    order = (np.sort(keys & ~mask | np.arange(len(keys), dtype=np.uint64)) & mask).view(
        np.int64
    )
    keys, inverse = keys[order], np.empty(len(keys), np.int64)
    is_first = is_run_start(keys)
    inverse[order] = np.cumsum(is_first) - 1
    return keys[is_first], inverse


def _shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    return (((keys >> 32) * np.uint64(num_shards)) >> 32).astype(np.int32)


def _batch_by_shard(
    num_shards: int, keys: np.ndarray, **extra_columns: np.ndarray
) -> pa.RecordBatch:
    """Pack sorted keys and any aligned value arrays into one row per non-empty shard."""
    shard_ids = _shard_ids(keys, num_shards)
    offsets = run_offsets(shard_ids)
    packed = {
        name: to_binary_array(values, offsets)
        for name, values in {"keys": keys, **extra_columns}.items()
    }
    return pa.record_batch({"shard": shard_ids[offsets[:-1]], **packed})


def _merge_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partials))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = run_offsets(keys)[:-1]
    return keys[starts], np.add.reduceat(counts, starts, dtype=np.int64)


def _serialize_batch(block: pa.RecordBatch) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
        writer.write_batch(block)
    return pa.record_batch({"rows": [sink.getvalue().to_pybytes()]})


def _deserialize_batch(serialized: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(serialized.as_py()).read_next_batch()
