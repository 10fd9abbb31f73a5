"""Plain Parquet tables with idempotent writes that are safe to retry after a crash.

Spark writes each batch to a staging directory, and a single rename publishes it. The directory name
contains the batch's *label*, so a retry finds the label and skips the write. Published files are
never modified or deleted.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from siltgate.functions.columns import null_safe_isin, quoted
from siltgate.sources.folders import FileSystemClient
from siltgate.sources.literals import to_parquet_bytes, read_parquet_column
from siltgate.sources.store import Store

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class StoredTable(ABC):
    """A named table stored in ``<store>/<name>/<generation>``.

    A side table is nested under its ``owner``'s generation, so a full refresh resets both.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType,
        comment: str,
        *,
        owner: "StoredTable | None" = None,
    ):
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
            raise ValueError(
                f"a table name holds letters, digits and underscores: {name!r}"
            )
        self.store = store
        self.name = name
        self.comment = comment
        self.schema = schema.toNullable()
        self._folders = store.folders
        self._root = (
            f"{owner.home}/side/{name}" if owner else f"{store.location}/{name}"
        )
        self.generation = max(store.generations(self._root), default=0)
        self._folders.make(self._data)
        self._declare()
        store.tables[name] = self

    @property
    def home(self) -> str:
        return f"{self._root}/{self.generation}"

    @property
    def checkpoint(self) -> str:
        """The checkpoint location of the stream that writes to this generation."""
        return f"{self.home}/checkpoint"

    @property
    def _data(self) -> str:
        return f"{self.home}/data"

    def read(self) -> DataFrame:
        return self.store.table(self.name)

    @abstractmethod
    def holds(self, label: str) -> bool:
        """Return whether the batch with this label has been published."""

    def superseded_folders(self) -> list[str]:
        """Return the directories the table no longer reads, for a retention job to expire."""
        old_gens = (
            gen for gen in self.store.generations(self._root) if gen < self.generation
        )
        return [f"{self._root}/{gen}" for gen in old_gens]

    def _refuse_retyped_columns(self) -> None:
        """Reject column type changes, since files with conflicting types cannot be read together.

        Adding and dropping columns is allowed.
        """
        stored_schema = self.store.remembered_schema(
            self.home, "table", lambda: self.schema
        )
        types = {
            field.name.lower(): field.dataType.simpleString() for field in stored_schema
        }
        for field in self.schema:
            new_type = field.dataType.simpleString()
            if (old_type := types.get(field.name.lower(), new_type)) != new_type:
                raise ValueError(
                    f"{self.name}.{field.name} is stored as {old_type}; {new_type} needs a full refresh"
                )

    @abstractmethod
    def _declare(self) -> None:
        """Register the table in the catalog based on the current contents of its directory."""


class WritableTable(StoredTable):
    """A table that writes each batch as is, without merging."""

    @contextmanager
    def writing(self, df: DataFrame, label: str) -> Iterator[None]:
        """Stage ``df``, run the block, and publish the batch unless the block raises."""
        with self.store.staging() as staging_path:
            df.to(self.schema).write.parquet(staging_path)
            yield
            if not self.holds(label):
                self._publish(staging_path, label)

    def write(self, df: DataFrame, label: str | None = None) -> None:
        """Publish ``df``, unless a batch with this label has already been published."""
        label = label or uuid4().hex
        if not self.holds(label):
            with self.writing(df, label):
                pass

    @abstractmethod
    def _publish(self, staging_path: str, label: str) -> None:
        """Move a staged batch to its final location, making it visible to readers."""


class AppendTable(WritableTable):
    """An append-only table with one directory per batch, which can be read as a stream."""

    def holds(self, label: str) -> bool:
        return self._folders.exists(self._folder(label))

    def labels(self) -> list[str]:
        return [name.removeprefix("batch-") for name in self._folders.names(self._data)]

    def read_batches(self, labels: Sequence[str]) -> DataFrame:
        return self.store.read_folders(self.schema, map(self._folder, labels))

    def write_each(
        self, df: DataFrame, key_col: str, labels: Mapping[int | None, str]
    ) -> None:
        """Publish one batch per value of ``key_col``, in the order of ``labels``, in one pass.

        Rows whose key has no label, or an already published one, are filtered out at the scan.
        """
        pending = {key: label for key, label in labels.items() if not self.holds(label)}
        if not pending:
            return
        columns = [*map(quoted, self.schema.names), col(key_col).alias("_part")]
        with self.store.staging() as staging_path:
            pending_df = df.filter(null_safe_isin(col(key_col), pending)).select(
                *columns
            )
            pending_df.write.parquet(staging_path, partitionBy="_part")
            for key, label in pending.items():
                partition_path = (
                    f"{staging_path}/_part={_NULL_PARTITION if key is None else key}"
                )
                self._folders.make(partition_path)
                self._folders.move(partition_path, self._folder(label))
        self._refresh()

    def write_records(self, records: Sequence[Mapping], label: str) -> None:
        """Publish a few driver-side records as a single file, without running a Spark job."""
        with self.store.staging() as staging_path:
            self._folders.write(staging_path, to_parquet_bytes(records, self.schema))
            self._publish(staging_path, label)

    def written_values(self, column: str, pattern: str) -> set:
        """Return a column's distinct values in :meth:`write_records` files with matching labels."""
        files = map(
            self._folders.read, self._folders.matching(self._data, f"batch-{pattern}")
        )
        return {
            value for content in files for value in read_parquet_column(content, column)
        }

    def rewrite(self, df: DataFrame) -> None:
        """Start a new generation that contains only ``df`` but retains the published labels.

        Intended for side tables: a stream reading the table would reprocess every row as new.
        """
        with self.store.staging() as staging_path:
            df.write.parquet(f"{staging_path}/data/batch-{uuid4().hex}")
            for label in self.labels():
                self._folders.make(f"{staging_path}/data/batch-{label}")
            self._folders.move(staging_path, f"{self._root}/{self.generation + 1}")
        self.generation += 1
        self._declare()

    def _folder(self, label: str) -> str:
        return f"{self._data}/batch-{_validate_label(label)}"

    def _declare(self) -> None:
        self._refuse_retyped_columns()
        options = "OPTIONS (recursiveFileLookup 'true')"
        self.store.declare_table(
            self.name, self.schema, self._data, self.comment, options
        )

    def _publish(self, staging_path: str, label: str) -> None:
        self._folders.move(staging_path, self._folder(label))
        self._refresh()

    def _refresh(self) -> None:
        self.store.spark.catalog.refreshTable(self.store.identifier(self.name))


class TableVersions:
    """The numbered, labelled version directories of a table, oldest first."""

    def __init__(self, fs: FileSystemClient, parent_dir: str):
        self._folders, self._parent = fs, parent_dir
        self.names = [name.removeprefix("_version=") for name in fs.names(parent_dir)]

    def labels(self) -> list[str]:
        return [name.partition("-")[2] for name in self.names]

    def position(self, label: str) -> int | None:
        labels = self.labels()
        return labels.index(label) if label in labels else None

    def folder(self, name: str) -> str:
        return f"{self._parent}/_version={name}"

    def next_number(self) -> int:
        return int(self.names[-1].partition("-")[0]) + 1 if self.names else 0

    def next_name(self, label: str) -> str:
        return f"{self.next_number():09d}-{_validate_label(label)}"

    def publish(self, staging_path: str, name: str) -> None:
        self._folders.move(staging_path, self.folder(name))
        self.names.append(name)


class SnapshotTable(WritableTable):
    """A table that every write overwrites. A failed write leaves the previous version in place."""

    def holds(self, label: str) -> bool:
        return self._versions.position(label) is not None

    @property
    def version(self) -> str:
        """An identifier for the current snapshot, which changes with every write."""
        return f"{self.generation}.{self._versions.next_number()}"

    def latest_label(self) -> str | None:
        return next(reversed(self._versions.labels()), None)

    def superseded_folders(self) -> list[str]:
        old_version_dirs = map(self._versions.folder, self._versions.names[:-1])
        return [
            *super().superseded_folders(),
            *filter(self._folders.exists, old_version_dirs),
        ]

    def _latest_folder(self) -> str:
        names = self._versions.names
        return self._versions.folder(names[-1]) if names else self._data

    def _declare(self) -> None:
        self._versions = TableVersions(self._folders, self._data)
        self.store.declare_table(
            self.name, self.schema, self._latest_folder(), self.comment
        )

    def _publish(self, staging_path: str, label: str) -> None:
        self._versions.publish(staging_path, self._versions.next_name(label))
        self.store.move_table(self.name, self._latest_folder())


def replace_table(store: Store, name: str, df: DataFrame, comment: str) -> DataFrame:
    """Overwrite a table with ``df``, creating the table if needed, and read it back."""
    table = SnapshotTable(store, name, df.schema, comment)
    table.write(df)
    return table.read()


def _validate_label(label: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
        raise ValueError(f"a label must be fit for a folder name: {label!r}")
    return label
