"""Merge-on-read upserts for plain Parquet, which does not support ``MERGE INTO``.

A merge reduces its batch to one row per key and appends it without reading the table. Readers query
a view that merges the *base* version with all later batches. Occasional compaction materializes
that result as the next base.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from siltgate.functions.columns import quoted, sql_string
from siltgate.sources.store import Store
from siltgate.sources.tables import StoredTable, TableVersions

# Broadcast the key hashes of up to this many new rows to avoid shuffling unaffected keys.
MAX_BROADCAST_KEYS = 2_000_000
# Label for versions written by compaction. The first batch also counts as a base.
_BASE = "compacted"

Combine = Callable[[str], str]


class KeyedTable(StoredTable):
    """A merge-on-read table whose upsert cost is proportional to the batch size.

    ``combine(name)`` returns SQL that reduces the named relation by ``keys``, keeping the same
    columns. It must be associative: applying it in stages must give the same result. Readers see
    the ``shown`` columns of rows matching ``shown_when``, and compaction retains rows matching
    ``needed_when``. Both predicates may query ``stored``, which holds the unmerged rows.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType,
        comment: str,
        keys: Sequence[str],
        combine: Combine,
        *,
        shown: Sequence[str] | None = None,
        shown_when: str = "true",
        needed_when: str = "true",
        owner: StoredTable | None = None,
    ):
        self._key_hash = f"xxhash64({', '.join(map(quoted, keys)) or 0})"
        self._columns = ", ".join(map(quoted, schema.names))
        self._combine = combine
        self._shown = ", ".join(shown) if shown else self._columns
        self._shown_when = shown_when
        self._needed_when = needed_when
        super().__init__(store, name, schema, comment, owner=owner)

    def holds(self, label: str) -> bool:
        return self._versions.position(label) is not None

    def merge(self, batch_df: DataFrame, label: str) -> None:
        """Reduce the batch by key and append it. Idempotent for a given ``label``."""
        if label == _BASE:
            raise ValueError(f"the label {_BASE!r} is reserved")
        if not self.holds(label):
            reduce_sql = self._combine("batch").replace("{", "{{").replace("}", "}}")
            query = (
                f"WITH batch AS (SELECT * FROM {{rows}}) SELECT * FROM ({reduce_sql})"
            )
            self._publish(
                batch_df.sparkSession.sql(query, rows=batch_df.to(self.schema)), label
            )

    def compact(self) -> None:
        """Compact the batches into a new base, speeding up reads without changing results."""
        if len(active_versions := self._state(len(self._versions.names))) > 1:
            query = self._query(active_versions, self._columns, self._needed_when)
            self._publish(self.store.spark.sql(query), _BASE)

    def batch_and_earlier(self, label: str) -> tuple[DataFrame, DataFrame]:
        """Return the stored rows of a batch and of the versions it was merged into."""
        version = self._position(label)
        path_groups = (
            map(self._folder, versions)
            for versions in ([version], self._state(version))
        )
        batch_df, previous_df = (
            self.store.read_folders(self.schema, paths) for paths in path_groups
        )
        return batch_df, previous_df

    def before_and_after(
        self, label: str, everywhere: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Return snapshots before and after a batch, limited to its keys unless ``everywhere``."""
        version = self._position(label)
        self._register([*self._state(version), version])
        key_versions = None if everywhere or not version else [version]
        snapshots = self._state(version), self._state(version + 1)
        queries = (
            self._query(snapshot, self._shown, self._shown_when, key_versions)
            for snapshot in snapshots
        )
        before_df, after_df = map(self.store.spark.sql, queries)
        return before_df, after_df

    def superseded_folders(self) -> list[str]:
        """List data directories not needed for reads or to retry the last merge. Labels remain."""
        labels = self._versions.labels()
        last_merge = max(
            (version for version, label in enumerate(labels) if label != _BASE),
            default=0,
        )
        unused_paths = map(self._folder, range(self._state(last_merge).start))
        return [
            *super().superseded_folders(),
            *filter(self._folders.exists, unused_paths),
        ]

    def _position(self, label: str) -> int:
        if not self.holds(label):
            raise KeyError(f"{self.name} has no batch labelled {label!r}")
        return self._versions.position(label)

    def _state(self, end: int) -> range:
        """Return the versions in the snapshot before version ``end``: a base, then its batches."""
        bases = (
            version
            for version, label in enumerate(self._versions.labels()[:end])
            if label == _BASE
        )
        return range(max(bases, default=0), end)

    def _query(
        self,
        versions: range,
        columns: str,
        condition: str,
        among: Sequence[int] | None = None,
    ) -> str:
        """Build SQL that merges ``versions``, optionally only for keys in the ``among`` versions."""
        base, batches = versions[:1], versions[1:]
        merge_input_sql = self._select(versions)
        unchanged_sql = ""
        if among:
            merge_input_sql = self._matching(versions, "SEMI", among)
        elif batches and self._size(batches) <= min(
            MAX_BROADCAST_KEYS, self._size(base) // 2
        ):
            merge_input_sql = f"{self._matching(base, 'SEMI', batches)} UNION ALL {self._select(batches)}"
            unchanged_sql = f"UNION ALL {self._matching(base, 'ANTI', batches)}"
        merged_sql = f"({self._combine('meeting')})" if batches else "meeting"
        return (
            f"WITH stored AS ({self._select(versions)}), meeting AS ({merge_input_sql}) SELECT {columns} "
            f"FROM (SELECT {self._columns} FROM {merged_sql} {unchanged_sql}) WHERE {condition}"
        )

    def _select(self, versions: Sequence[int]) -> str:
        partitions = ", ".join(map(self._partition, versions)) or "NULL"
        return f"SELECT {self._columns} FROM {self._backing} WHERE _partition IN ({partitions})"

    def _matching(
        self, versions: Sequence[int], join_type: str, key_versions: Sequence[int]
    ) -> str:
        hint = (
            "/*+ BROADCAST(named) */"
            if self._size(key_versions) <= MAX_BROADCAST_KEYS
            else ""
        )
        key_hashes_sql = (
            f"SELECT {self._key_hash} AS _hash FROM ({self._select(key_versions)})"
        )
        return (
            f"SELECT {hint} * FROM ({self._select(versions)}) "
            f"LEFT {join_type} JOIN ({key_hashes_sql}) AS named ON {self._key_hash} = _hash"
        )

    def _size(self, versions: Sequence[int]) -> int:
        for version in set(versions) - self._sizes.keys():
            self._sizes[version] = int(
                self._folders.read(f"{self._folder(version)}/_rows")
            )
        return sum(self._sizes[version] for version in versions)

    def _folder(self, version: int) -> str:
        return f"{self._versions.folder(self._versions.names[version])}/rows"

    def _partition(self, version: int) -> str:
        return f"'{self.generation}.{self._versions.names[version]}'"

    def _publish(self, rows: DataFrame, label: str) -> None:
        version = len(self._versions.names)
        observation = Observation()
        with self.store.staging() as staging_dir:
            observed_df = rows.to(self.schema).observe(
                observation, count("*").alias("rows")
            )
            observed_df.write.parquet(f"{staging_dir}/rows")
            self._folders.write(
                f"{staging_dir}/rows/_rows", b"%d" % observation.get["rows"]
            )
            self._versions.publish(staging_dir, self._versions.next_name(label))
        self._register([version])
        self._show()

    def _declare(self) -> None:
        self._refuse_retyped_columns()
        self._versions, self._sizes = TableVersions(self._folders, self._data), {}
        self._backing = self.store.identifier(f"{self.name}__partitions")
        self.store.declare_table(
            f"{self.name}__partitions",
            StructType([*self.schema]).add("_partition", "string"),
            self._data,
            f"The bases and batches behind {self.name}, current and superseded.",
            "PARTITIONED BY (_partition)",
        )
        self._register(self._state(len(self._versions.names)))
        self._show()

    def _register(self, versions: Sequence[int]) -> None:
        partition_specs = " ".join(
            f"PARTITION (_partition = {self._partition(version)}) "
            f"LOCATION {sql_string(self._folder(version))}"
            for version in versions
        )
        if partition_specs:
            self.store.spark.sql(
                f"ALTER TABLE {self._backing} ADD IF NOT EXISTS {partition_specs}"
            )

    def _show(self) -> None:
        """Replace the view so that all readers switch to the latest snapshot at once."""
        query = self._query(
            self._state(len(self._versions.names)), self._shown, self._shown_when
        )
        self.store.spark.sql(
            f"CREATE OR REPLACE VIEW {self.store.identifier(self.name)} "
            f"COMMENT {sql_string(self.comment)} AS {query}"
        )
