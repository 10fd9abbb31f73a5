"""Stream a landing folder of mixed JSON and CSV files into raw tables with schema evolution.

Files are read as text lines, so large files are split across tasks and malformed lines cannot fail
the job. Each format has a ``<format>_raw`` table and a ``<format>_columns`` table that maps field
names to columns. Lines that are neither a record nor a valid header go to ``rejected_lines``.
"""

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    parse_url,
    posexplode,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from siltgate.functions.columns import is_true, quoted, union_all
from siltgate.functions.json_values import get_json_field, with_json_fields
from siltgate.functions.text import (
    is_well_formed_csv,
    tokenize_csv_line,
    csv_unquote,
    snake_case,
)
from siltgate.operators.joins import join_lookup
from siltgate.operators.json_schema import unique_field_name
from siltgate.operators.raw_lines import filter_by_file_type
from siltgate.session import batch_bytes
from siltgate.sources.files import ANY_FILE_AGE, IncrementalSource
from siltgate.sources.folders import FileSystemClient
from siltgate.sources.literals import create_literal_df
from siltgate.sources.scratch import leaving_nothing, materialize
from siltgate.sources.store import Store
from siltgate.sources.tables import AppendTable
from siltgate.streaming.drain import drain

FORMATS = ("json", "csv")
SOURCE_FILE = "source_file"


class SchemaEvolvingTable:
    """A raw table with a string column for every field name seen so far.

    JSON keys are case-sensitive but Spark columns are not, so ``columns`` maps fields to columns.
    """

    def __init__(self, store: Store, file_format: str):
        self._store, self._format = store, file_format
        schema = StructType.fromDDL("place int, field string, column string")
        comment = f"The column of {file_format}_raw that holds each field."
        self._listing = AppendTable(store, f"{file_format}_columns", schema, comment)
        self.columns = {
            row.field: row.column for row in sorted(self._listing.read().collect())
        }
        self.table = self._declare()

    def append(self, lines_df: DataFrame, label: str) -> None:
        """Add a column for each new field name, then append the lines with non-null ``fields``."""
        name_rows = lines_df.select(explode("names")).distinct().collect()
        new_mappings = []
        for field in sorted({name for (name,) in name_rows} - self.columns.keys()):
            self.columns[field] = unique_field_name(
                field, {SOURCE_FILE, *self.columns.values()}
            )
            new_mappings.append((len(self.columns), field, self.columns[field]))
        if new_mappings:
            self._listing.write_records(new_mappings, label)
            self.table = self._declare()
        fields = F.col("fields")
        values = (
            get_json_field(fields, lit(name)).alias(col)
            for name, col in self.columns.items()
        )
        self.table.write(
            lines_df.filter(fields.isNotNull()).select(SOURCE_FILE, *values), label
        )

    def values(self) -> DataFrame:
        """Unpivot non-null cells to ``source_file``, ``column_name`` (field name) and ``value``."""
        indexed_names = enumerate(self.columns)
        names_df = create_literal_df(
            self._store.spark, indexed_names, "at int, column_name string"
        )
        cells = array(*map(quoted, self.columns.values())).cast("array<string>")
        values_df = self.table.read().select(
            SOURCE_FILE, posexplode(cells).alias("at", "value")
        )
        return values_df.dropna(subset="value").join(names_df, "at").drop("at")

    def _declare(self) -> AppendTable:
        names = [SOURCE_FILE, *self.columns.values()]
        schema = ", ".join(f"{quoted(name)} string" for name in names)
        comment = f"The records of all {self._format} uploads, as text."
        return AppendTable(
            self._store, f"{self._format}_raw", StructType.fromDDL(schema), comment
        )


def ingest_landing_folder(
    store: Store, source_dir: str
) -> dict[str, SchemaEvolvingTable]:
    """Ingest new ``.json`` and ``.csv`` files under ``source_dir`` and return the tables by format.

    A JSON record is a line with exactly one object. A CSV record is a validly quoted line with as
    many fields as its file's header (the first line), whose names must be unique and non-empty
    after conversion to snake_case.
    """
    tables = {
        file_format: SchemaEvolvingTable(store, file_format) for file_format in FORMATS
    }
    schema = StructType.fromDDL(f"{SOURCE_FILE} string, raw_line string")
    rejects_table = AppendTable(
        store, "rejected_lines", schema, "Lines that could not be loaded."
    )

    def load_batch(batch_df: DataFrame, label: str) -> None:
        with leaving_nothing(store.spark):
            line_position = struct(
                "split_start", monotonically_increasing_id().alias("number")
            )
            lines_df = materialize(batch_df.withColumn("place", line_position))
            parsed_dfs = {
                "json": _parse_json_lines(lines_df),
                "csv": _parse_csv_lines(lines_df),
            }
            parsed_dfs = {
                file_format: materialize(df) for file_format, df in parsed_dfs.items()
            }
            for file_format, df in parsed_dfs.items():
                tables[file_format].append(df, label)
            rejects_table.write(
                union_all(parsed_dfs.values()).filter("raw_line != ''"), label
            )

    stream_df = _read_line_stream(store, source_dir)
    drain(IncrementalSource(stream_df, stream_df), rejects_table, load_batch)
    return tables


def build_ingest_report(tables: dict[str, SchemaEvolvingTable]) -> DataFrame:
    """Return the non-null count, distinct count and maximum value per file and populated column."""
    df = union_all(table.values() for table in tables.values())
    df = df.groupBy(SOURCE_FILE, "column_name", "value").count()
    return df.groupBy(SOURCE_FILE, "column_name").agg(
        F.sum("count").alias("filled_rows"),
        count("*").alias("distinct_values"),
        F.max("value").alias("max_value"),
    )


def _read_line_stream(store: Store, source_dir: str) -> DataFrame:
    """Stream each line with its file path relative to ``source_dir`` and its file split offset."""
    options = {
        "pathGlobFilter": "*.{json,csv}",
        "maxBytesPerTrigger": batch_bytes(store.spark),
    }
    reader = store.spark.readStream.options(**ANY_FILE_AGE, **options)
    lines_df = reader.text(source_dir, lineSep="\n", recursiveFileLookup=True)
    path = parse_url("_metadata.file_path", lit("PATH"))
    path = url_decode(replace(path, lit("+"), lit("%2B")))
    root = urlsplit(
        FileSystemClient(store.spark, source_dir).absolute(source_dir),
        allow_fragments=False,
    ).path
    return lines_df.select(
        substr(path, lit(len(root.rstrip("/")) + 2)).alias(SOURCE_FILE),
        F.col("_metadata.file_block_start").alias("split_start"),
        regexp_replace("value", r"\r\z", "").alias("raw_line"),
    )


def _parse_json_lines(df: DataFrame) -> DataFrame:
    parsed_df = with_json_fields(filter_by_file_type(df, ".json"), "raw_line", "fields")
    return _build_parse_result(parsed_df, F.col("fields"), F.col("fields.names"))


def _parse_csv_lines(df: DataFrame) -> DataFrame:
    df = filter_by_file_type(df, ".csv")
    line = F.col("raw_line")
    header = F.col("header")
    first_lines_df = df.groupBy(SOURCE_FILE).agg(
        F.min(struct("place", "raw_line")).alias("first")
    )
    names_df = first_lines_df.select(SOURCE_FILE, "first.*").withColumn(
        "tokens", tokenize_csv_line(line)
    )
    names_df = names_df.withColumn("header", transform("tokens", snake_case))
    is_well_formed = is_well_formed_csv(line, F.col("tokens"))
    is_valid_header = is_well_formed & (
        array_remove(array_distinct(header), "") == header
    )
    headers_df = names_df.select(SOURCE_FILE, "place", when(is_valid_header, header))

    joined_df = join_lookup(
        df, headers_df.toDF(SOURCE_FILE, "first", "header"), [SOURCE_FILE], "left"
    )
    is_header = F.col("place") == F.col("first")
    is_record = (
        ~is_header
        & (line != "")
        & is_well_formed
        & (size("tokens") == array_size(header))
    )
    fields = struct(
        header.alias("names"), transform("tokens", csv_unquote).alias("values")
    )
    tokenized_df = joined_df.withColumn("tokens", tokenize_csv_line(line))
    return _build_parse_result(
        tokenized_df, when(is_true(is_record), fields), when(is_header, header)
    )


def _build_parse_result(df: DataFrame, fields: Column, names: Column) -> DataFrame:
    """Select each line's ``fields`` and ``names``, keeping ``raw_line`` only if both are null."""
    parsed_df = df.select(
        SOURCE_FILE, "raw_line", fields.alias("fields"), names.alias("names")
    )
    is_unparsed = F.col("fields").isNull() & F.col("names").isNull()
    return parsed_df.withColumn("raw_line", when(is_unparsed, F.col("raw_line")))
