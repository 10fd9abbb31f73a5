"""Stream files of any size through Spark tasks, a few megabytes at a time.

Spark's binary file reader loads a whole file as one value, whereas its text reader streams and
preserves arbitrary bytes. Files are therefore read as "lines" delimited by a frequent byte
sequence, then reassembled within the task.
"""

import io
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from siltgate.llm.blocks import Batches, flatten_bytes, runs

# The magic number of a gzip member, and the zlib ``wbits`` value for reading and writing one.
GZIP_MAGIC = b"\x1f\x8b"
GZIP = 16 + zlib.MAX_WBITS
# Compressed bytes to decompress per call, which limits the output to 4 MB.
_DECOMPRESS_CHUNK_BYTES = 2**12

Chunks = Iterable[bytes | memoryview]


def read_file_chunks(
    spark: SparkSession, path: str, suffix: str, delimiter: bytes
) -> DataFrame:
    """Read the raw bytes of files with the given ``suffix``, in chunks ending with ``delimiter``.

    All chunks of a file are in one partition and in order, as :func:`iter_files` requires.
    """
    # The passthrough codec leaves bytes unchanged but stops Spark from decompressing or splitting
    # the files. Its config key has a second name in Spark's shaded Hadoop client.
    options = {
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        "io.compress.passthrough.extension": suffix,
        "org.apache.hadoop.shaded.io.compress.passthrough.extension": suffix,
        "encoding": "ISO-8859-1",
        "lineSep": delimiter.decode("ISO-8859-1"),
        "pathGlobFilter": f"*{suffix}",
    }
    return spark.read.load(path, "text", **options).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_size").alias("size"),
        concat(col("value").cast("binary"), lit(delimiter)).alias("piece"),
    )


def iter_files(batches: Batches) -> Iterator[tuple[str, Chunks]]:
    """Yield the path and byte chunks of each file in a partition. Unconsumed chunks are skipped."""

    def iter_segments() -> Iterator[tuple[str, int, memoryview]]:
        for batch in batches:
            paths, sizes, (data, offsets) = (
                batch["path"],
                batch["size"],
                flatten_bytes(batch["piece"]),
            )
            for start, end in runs(paths.dictionary_encode().indices.to_numpy()):
                yield paths[start].as_py(), sizes[start].as_py(), data[
                    offsets[start] : offsets[end]
                ].data

    def truncate(size: int, chunks: Chunks) -> Chunks:
        """Truncate to ``size`` bytes, as the last chunk gets a delimiter even if the file lacks it."""
        for chunk in chunks:
            yield chunk[:size]
            size -= len(chunk)

    for (path, size), segments in groupby(iter_segments(), itemgetter(0, 1)):
        yield unquote(path), truncate(size, map(itemgetter(2), segments))


def open_content(chunks: Chunks) -> BinaryIO:
    """Open a file's chunks as a binary stream, decompressing them if they are gzipped."""
    chunks = iter(chunks)
    first = next(chunks, b"")
    stream = chain([first], chunks)
    return io.BufferedReader(
        _ChunkReader(_decompress_chunks(stream) if first[:2] == GZIP_MAGIC else stream),
        2**18,
    )


def _decompress_chunks(chunks: Chunks) -> Chunks:
    """Decompress concatenated gzip members, skipping any zero padding.

    Avoids ``gzip.GzipFile``, which would copy a large buffer for each member.
    """
    decompressor = None
    for chunk in chunks:
        for start in range(0, len(chunk), _DECOMPRESS_CHUNK_BYTES):
            remaining = bytes(chunk[start : start + _DECOMPRESS_CHUNK_BYTES])
            while remaining := remaining if decompressor else remaining.lstrip(b"\0"):
                decompressor = decompressor or zlib.decompressobj(GZIP)
                yield decompressor.decompress(remaining)
                remaining = decompressor.unused_data
                decompressor = None if decompressor.eof else decompressor
    if decompressor:
        raise EOFError("the last member is cut off")


class _ChunkReader(io.RawIOBase):
    def __init__(self, chunks: Chunks):
        self._chunks = filter(len, chunks)
        self._rest = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._chunks, b""))
        size = min(len(remaining), len(buffer))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size
