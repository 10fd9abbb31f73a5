"""Incremental and batch ingestion of JSON, CSV or Parquet files from landing directories."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from siltgate.sources.folders import FileSystemClient
from siltgate.sources.records import (
    RESCUED,
    infer_csv_schema,
    parse_json_records,
    read_csv_files,
)
from siltgate.sources.store import Store

DELIVERY = "delivery"
# By default, Spark skips files more than a week older than the newest one it has seen.
ANY_FILE_AGE = {"maxFileAge": "36500d"}
_LISTING = "path string, modificationTime timestamp, length bigint, content binary"


class IncrementalSource(NamedTuple):
    """A ``stream`` whose micro-batches resolve to new rows with the same schema as ``like``.

    ``rows_of`` loads the rows for a micro-batch. If it is unset, micro-batches are used as is.
    """

    stream: DataFrame
    like: DataFrame
    rows_of: Callable[[DataFrame], DataFrame] | None = None

    def rows(self, batch_df: DataFrame) -> DataFrame:
        return self.rows_of(batch_df) if self.rows_of else batch_df


def stream_table(
    store: Store, name: str, rate_limits: Mapping[str, str] | None = None
) -> IncrementalSource:
    """Stream new rows from one of the store's append-only tables."""
    reader = store.spark.readStream.options(**ANY_FILE_AGE, **(rate_limits or {}))
    stream_df = reader.table(store.identifier(name))
    return IncrementalSource(stream_df, stream_df)


@dataclass(frozen=True)
class Files:
    """A file source backed by a landing directory. ``name`` identifies it in SQL and lineage.

    Without a ``schema``, columns are inferred as strings from the files present on the first run
    and stay fixed until a full refresh. Each CSV file is parsed with its own header and line
    ending. Bad JSON or CSV data never fails the load and is never dropped: malformed records,
    unknown fields and type mismatches are preserved in the ``rescued_data`` column.

    If ``numbered`` is set, rows get a ``delivery`` column from the ``delivery=<n>`` subdirectory,
    falling back to the source column of that name, then to null. ``options`` are passed to Spark's
    reader. Each CSV file is read by a single task unless ``multiLine`` is false, which is only safe
    for files without quoted line breaks.
    """

    name: str
    path: str
    format: str
    schema: str | None = None
    numbered: bool = False
    options: Mapping[str, str] = field(default_factory=dict)

    def arrivals(
        self,
        store: Store,
        table_name: str,
        rate_limits: Mapping[str, str] | None = None,
    ) -> IncrementalSource:
        """Stream new files for ``table_name``, persisting any inferred schema with that table."""
        spark, path = store.spark, self.path
        if self.schema:
            schema = StructType.fromDDL(self.schema)
        else:
            table_dir = store.home(table_name)
            schema = store.remembered_schema(
                table_dir, self.name, lambda: self._infer(spark)
            )
        fs = FileSystemClient(spark, path)
        if fs.is_file(path):
            # A file stream accepts a directory or a glob pattern, but not a single file.
            parent, _, file_name = fs.absolute(path).rpartition("/")
            path = f"{parent}/{{{file_name}}}"
        reader = spark.readStream.options(**ANY_FILE_AGE)
        if not any(option.lower().endswith("pertrigger") for option in self.options):
            reader = reader.options(**(rate_limits or {}))
        if self.format != "csv":
            stream_df = self._load(reader, path, schema)
            return IncrementalSource(stream_df, stream_df)

        def load_batch(listing_df: DataFrame) -> DataFrame:
            return self._load_csv(spark, _collect_paths(listing_df), schema)

        return IncrementalSource(
            self._list(reader, path), self._load_csv(spark, [], schema), load_batch
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available files as a batch."""
        schema = StructType.fromDDL(self.schema) if self.schema else self._infer(spark)
        if self.format == "csv":
            return self._load_csv(
                spark, _collect_paths(self._list(spark.read, self.path)), schema
            )
        return self._load(spark.read, self.path, schema)

    def _infer(self, spark: SparkSession) -> StructType:
        if self.format == "csv":
            schema = infer_csv_schema(
                spark, _collect_paths(self._list(spark.read, self.path)), self.options
            )
        else:
            options = {
                "primitivesAsString": "true",
                "mode": "DROPMALFORMED",
                **self.options,
            }
            schema = spark.read.load(self.path, self.format, **options).schema
        if not set(schema.names) - {DELIVERY}:
            raise ValueError(
                f"{self.name} needs a schema as long as its files show no columns"
            )
        return StructType(
            [column for column in schema if column.name.lower() != RESCUED]
        )

    def _list(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        options = {**self.options, "recursiveFileLookup": "true"}
        return reader.load(path, "binaryFile", _LISTING, **options).select("path")

    def _load(
        self, reader: DataFrameReader | DataStreamReader, path: str, schema: StructType
    ) -> DataFrame:
        if self.format == "json" and "multiline" not in map(str.lower, self.options):
            lines_df = reader.load(path, "text", "_line string", **self.options)
            return self._number(
                parse_json_records(lines_df, "_line", schema, self.options)
            )
        return self._number(reader.load(path, self.format, schema, **self.options))

    def _load_csv(
        self, spark: SparkSession, paths: list[str], schema: StructType
    ) -> DataFrame:
        if self.numbered and DELIVERY not in schema.names:
            schema = StructType([*schema]).add(DELIVERY, "string")
        return self._number(read_csv_files(spark, paths, schema, self.options))

    def _number(self, df: DataFrame) -> DataFrame:
        if not self.numbered:
            return df
        delivery_col = col(DELIVERY) if DELIVERY in df.columns else lit(None)
        return df.withColumn(DELIVERY, delivery_col.try_cast("int"))


def _collect_paths(listing_df: DataFrame) -> list[str]:
    return sorted(path for (path,) in listing_df.collect())
