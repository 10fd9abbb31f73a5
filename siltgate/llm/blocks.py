"""Helpers for processing text with NumPy in size-limited blocks to bound task memory.

Ragged arrays are stored as a flat array and ``offsets``: row ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from siltgate.session import set_conf_if_unset

# Maximum bytes of text per block. A text that exceeds the limit gets its own block.
BLOCK_BYTES = 2 * 2**20
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def map_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema
) -> DataFrame:
    """Apply ``func`` to each block of rows, sizing blocks by the bytes in the ``text`` column."""

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start, end in _block_ranges(batch["text"], BLOCK_BYTES):
                yield func(batch[start:end])

    prefer_small_batches(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def make_block_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to blocks of texts, returning one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        ranges = _block_ranges(texts, block_bytes)
        values = pa.concat_arrays([func(texts[start:end]) for start, end in ranges])
        # Python workers are reused and would otherwise retain their peak memory in later jobs.
        pa.default_memory_pool().release_unused()
        return values

    prefer_small_batches(spark)
    # Mark as nondeterministic so that Spark does not evaluate it again for a filter on its result.
    return arrow_udf(process_batch, return_type).asNondeterministic()


def prefer_small_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size from 64 MB to 8 MB, unless the session already configures it."""
    set_conf_if_unset(spark, ARROW_BATCH_BYTES, "8m")


def _block_ranges(texts: pa.Array, block_bytes: int) -> Iterator[tuple[int, int]]:
    return split_ranges_by_size(flatten_bytes(texts)[1], block_bytes)


def split_ranges_by_size(
    offsets: np.ndarray, max_size: int
) -> Iterator[tuple[int, int]]:
    """Yield row ranges of at most ``max_size`` elements; an oversized row gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Rebatch input sorted by integer ``keys`` so that no group spans two batches.

    Yields each batch with its group offsets. The caller must ensure that group sizes are bounded.
    """
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        starts = np.flatnonzero(
            is_run_start(*(combined[key].to_numpy() for key in keys))
        ).tolist()
        if len(starts) > 1:
            yield combined[: starts[-1]], starts
        pending = combined[starts[-1] :] if starts else None
    if pending is not None:
        yield pending, [0, len(pending)]


def runs(keys: np.ndarray) -> Iterable[tuple[int, int]]:
    """Return the ``(start, end)`` range of each run of equal ``keys``."""
    return pairwise(run_offsets(keys).tolist())


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(is_run_start(*keys)), len(keys[0]))


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and each position where any of ``keys`` changes."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def flatten_bytes(values: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary array into ``(data, offsets)``, treating null as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary())
    values = values.fill_null(b"") if values.null_count else values
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return data, (offsets - offsets[0]) // data.itemsize


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a ragged array; the inverse of :func:`flatten_bytes`."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of indices."""
    offsets = offsets_of(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
