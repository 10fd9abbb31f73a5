"""Manage the storage location and catalog database for a job's tables."""

import hashlib
import json
from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from siltgate.functions.columns import quoted, sql_string, union_all
from siltgate.sources.folders import FileSystemClient
from siltgate.sources.literals import create_literal_df
from siltgate.sources.scratch import new_scratch_path


class Store:
    """Tables, streaming checkpoints and persisted schemas under one root directory.

    The directory is the source of truth. Catalog entries only point to it and are re-registered on
    every run, so no persistent metastore is required. Only one run may write to it at a time.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.folders = FileSystemClient(spark, location)
        self.location = self.folders.absolute(location)
        digest = hashlib.sha256(self.location.encode()).hexdigest()[:12]
        self.database = database or f"siltgate_{digest}"
        # Stored tables registered through this instance, keyed by name.
        self.tables = {}
        # Give the database its own empty directory so that dropping it cannot delete table data.
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} "
            f"LOCATION {sql_string(self.location + '/_database')}"
        )

    @staticmethod
    def scratch(spark: SparkSession, prefix: str) -> "ScratchStore":
        """Create an empty store in the cluster's checkpoint directory for a one-off run."""
        return ScratchStore(spark, prefix)

    def identifier(self, name: str) -> str:
        """Return a table's quoted, database-qualified Spark SQL identifier."""
        return f"{quoted(self.database)}.{quoted(name)}"

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.identifier(name))

    def read_folders(self, schema: StructType, directories: Iterable[str]) -> DataFrame:
        """Read Parquet data from ``directories``, or return an empty DataFrame if none are given."""
        if paths := list(directories):
            return self.spark.read.schema(schema).parquet(*paths)
        return create_literal_df(self.spark, [], schema)

    def inventory(self, names: Iterable[str]) -> DataFrame:
        """Return ``table_name``, ``comment``, ``column_names`` and ``row_count`` for each table."""
        catalog = self.spark.catalog
        return union_all(
            self.table(name).agg(
                lit(name).alias("table_name"),
                lit(catalog.getTable(self.identifier(name)).description).alias(
                    "comment"
                ),
                lit(",".join(self.table(name).columns)).alias("column_names"),
                count("*").alias("row_count"),
            )
            for name in names
        )

    def staging(self) -> AbstractContextManager[str]:
        """Provide a staging path hidden from readers. Anything left there is deleted on exit."""
        return self.folders.temporary(f"{self.location}/_staging")

    def home(self, name: str) -> str:
        """Return the directory holding the data and checkpoints of a table's current generation."""
        table_root = f"{self.location}/{name}"
        return f"{table_root}/{max(self.generations(table_root), default=0)}"

    def commits(self, name: str) -> list[str]:
        """Return the paths of the batches or versions committed in a table's current generation."""
        data_dir = f"{self.home(name)}/data"
        return [f"{data_dir}/{commit}" for commit in self.folders.names(data_dir)]

    def start_over(self, name: str) -> None:
        """Reset a table to a new generation with no data, checkpoints, schema or side tables."""
        table_root = f"{self.location}/{name}"
        if generations := self.generations(table_root):
            self.folders.make(f"{table_root}/{max(generations) + 1}")

    def generations(self, table_root: str) -> list[int]:
        return [int(name) for name in self.folders.names(table_root)]

    def remembered_schema(
        self, folder: str, name: str, infer_schema: Callable[[], StructType]
    ) -> StructType:
        """Load the schema for ``name`` from ``folder``, inferring and saving it on first use."""
        path = f"{folder}/{name}.schema.json"
        if not self.folders.exists(path):
            with self.staging() as staging_path:
                self.folders.write(staging_path, infer_schema().json().encode())
                self.folders.make(folder)
                self.folders.move(staging_path, path)
        return StructType.fromJson(json.loads(self.folders.read(path)))

    def declare_table(
        self,
        name: str,
        schema: StructType,
        folder: str,
        comment: str,
        clauses: str = "",
    ) -> None:
        """Register an external Parquet table in the catalog without modifying any data files."""
        identifier = self.identifier(name)
        catalog = self.spark.catalog
        if catalog.tableExists(identifier):
            existing_table = catalog.getTable(identifier)
            if existing_table.tableType != "EXTERNAL":
                raise ValueError(
                    f"{identifier} exists and does not belong to this store"
                )
            schema_matches = (
                self.table(name).schema.simpleString() == schema.simpleString()
            )
            if schema_matches and existing_table.description == comment:
                self.move_table(name, folder)
                return
            self.spark.sql(f"DROP TABLE {identifier}")
        self.spark.sql(
            f"CREATE TABLE {identifier} ({schema.toNullable().toDDL()}) USING parquet {clauses} "
            f"COMMENT {sql_string(comment)} LOCATION {sql_string(folder)}"
        )

    def move_table(self, name: str, folder: str) -> None:
        """Update a registered table's location. The switch is atomic for readers."""
        self.spark.sql(
            f"ALTER TABLE {self.identifier(name)} SET LOCATION {sql_string(folder)}"
        )


class ScratchStore(Store):
    """A temporary store at a unique path owned by this run, so its data is safe to delete."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, new_scratch_path(spark, prefix))

    def discard_superseded(self) -> None:
        """Delete data directories that the store's tables no longer read."""
        for table in self.tables.values():
            for folder in table.superseded_folders():
                self.folders.remove_own(folder)
