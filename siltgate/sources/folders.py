"""File and directory operations on any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


def literal_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class FileSystemClient:
    """Client for the file system at ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = self._hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(self._settings)

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return a directory's sorted entry names, excluding those Spark treats as hidden."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(
            name for name in names if "=" in name or not name.startswith(("_", "."))
        )

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return the paths of directory entries whose names match a glob ``pattern``."""
        statuses = self._fs.globStatus(self._path(f"{literal_glob(folder)}/{pattern}"))
        return [status.getPath().toString() for status in statuses or ()]

    def size(self, folder: str) -> int:
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def make(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def move(self, source: str, destination: str) -> None:
        """Move a path with a single rename, failing if ``destination`` already exists."""
        if self.exists(destination):
            raise FileExistsError(destination)
        if not self._fs.rename(self._path(source), self._path(destination)):
            raise OSError(f"cannot move {source} to {destination}")

    def read(self, path: str) -> bytes:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def read_start(self, path: str, num_bytes: int) -> bytes:
        """Read a file's first ``num_bytes`` bytes, after any decompression its extension implies."""
        codec = self._codecs.getCodec(self._path(path))
        raw_stream = self._fs.open(self._path(path))
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            return bytes(stream.readNBytes(num_bytes))

    @cached_property
    def _codecs(self):
        return self._hadoop.io.compress.CompressionCodecFactory(self._settings)

    def write(self, path: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    @contextmanager
    def temporary(self, parent: str) -> Iterator[str]:
        """Yield a unique temporary path under ``parent`` and delete it on exit."""
        temp_path = f"{parent}/{uuid4().hex}"
        try:
            yield temp_path
        finally:
            self.remove_own(temp_path)

    def remove_own(self, folder: str) -> None:
        """Delete a directory recursively. Only use at or below a unique path this run created."""
        self._fs.delete(self._path(folder), True)
