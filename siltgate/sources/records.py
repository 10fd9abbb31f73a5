"""Parse JSON and CSV records into a fixed schema, rescuing any data that does not conform."""

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    ltrim,
    nullif,
    regexp_count,
    regexp_extract,
    struct,
    to_json,
    url_decode,
    when,
)
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from siltgate.functions.columns import any_of, count_true, quoted, union_all
from siltgate.functions.json_values import quote_json_floats
from siltgate.sources.folders import FileSystemClient, literal_glob
from siltgate.sources.literals import create_literal_df

RESCUED = "rescued_data"
# Reader options for RFC 4180 CSV.
_CSV_OPTIONS = {"multiline": "true", "escape": '"', "chartoescapequoteescaping": '"'}
# Matches the end of a JSON key whose value is not null.
_NON_NULL_FIELD_PATTERN = r'"\s*+:\s*+(?!null)'
_UNQUOTED_FLOAT_PATTERN = r"[:,\[]\s*+-?[0-9]++[.eE]"


class CsvLayout(NamedTuple):
    """The header and line ending detected from a CSV file's first line."""

    header: tuple[str, ...]
    line_end: str


def parse_json_records(
    df: DataFrame, json_col: str, schema: StructType, options: Mapping[str, str]
) -> DataFrame:
    """Parse non-blank JSON lines into ``schema``. Other input columns override parsed fields.

    The raw line is kept in ``rescued_data`` if it is malformed or has values that were not parsed.
    """
    other_cols = [name for name in df.columns if name != json_col]
    json_schema = StructType(
        [field for field in schema if field.name not in other_cols]
    )
    parse_options = {
        **options,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": RESCUED,
    }
    parse_schema = StructType([*json_schema]).add(RESCUED, "string")
    # Quote fractional numbers to preserve their precision, unless the schema has a float or double.
    has_floats = re.search(r'"(float|double)"', json_schema.json())
    quoted_json = when(
        col(json_col).rlike(_UNQUOTED_FLOAT_PATTERN), quote_json_floats(json_col)
    ).otherwise(col(json_col))
    parsed = from_json(
        json_col if has_floats else quoted_json, parse_schema, parse_options
    )
    record = col("_record")
    if all(isinstance(field.dataType, AtomicType) for field in json_schema):
        parsed_count = count_true(
            record[name].isNotNull() for name in json_schema.names
        )
    else:
        parsed_count = regexp_count(to_json(record), lit(_NON_NULL_FIELD_PATTERN))
    is_fully_parsed = record[RESCUED].isNull() & (
        regexp_count(json_col, lit(_NON_NULL_FIELD_PATTERN)) == parsed_count
    )
    columns = {name: record[name] for name in schema.names} | {
        n: col(quoted(n)) for n in other_cols
    }
    columns[RESCUED] = when(is_fully_parsed, None).otherwise(col(json_col))
    # A file may start with a byte order mark (BOM).
    df = df.withColumn(json_col, ltrim(json_col, lit("\ufeff"))).filter(
        col(json_col).rlike(r"\S")
    )
    return _select_aliased(df.withColumn("_record", parsed), columns)


def infer_csv_schema(
    spark: SparkSession, paths: Sequence[str], options: Mapping[str, str]
) -> StructType:
    """Infer an all-string schema from the case-insensitive union of the files' headers."""
    fields_by_name = {}
    for layout in _group_paths_by_layout(spark, paths, _lowercase_keys(options)):
        for name in filter(None, layout.header):
            fields_by_name.setdefault(name.lower(), StructField(name, StringType()))
    return StructType(list(fields_by_name.values()))


def read_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    options: Mapping[str, str],
) -> DataFrame:
    """Read CSV files into ``schema``, matching each file's header regardless of case and order.

    Missing columns are null. Unknown columns and values that fail to cast are stored as JSON in
    ``rescued_data``. A record with the wrong number of fields is stored there verbatim, and none
    of its values are parsed. A ``<column>=<value>`` partition directory sets that column for all
    rows under it.
    """
    options = _CSV_OPTIONS | _lowercase_keys(options)
    dfs = [
        _read_csv_with_layout(spark, layout_paths, layout, schema, options)
        for layout, layout_paths in _group_paths_by_layout(
            spark, paths, options
        ).items()
    ]
    if not dfs:
        return create_literal_df(
            spark, [], StructType([*schema]).add(RESCUED, "string")
        )
    return union_all(dfs)


def _read_csv_with_layout(
    spark: SparkSession,
    paths: list[str],
    layout: CsvLayout,
    schema: StructType,
    options: Mapping[str, str],
) -> DataFrame:
    raw_cols = [f"_{index}" for index in range(len(layout.header))]
    required_options = {
        "header": "true",
        "mode": "PERMISSIVE",
        "columnnameofcorruptrecord": "_broken",
    }
    reader = spark.read.options(
        **{"linesep": layout.line_end, **options, **required_options}
    )
    raw_schema = ", ".join(f"{raw_col} string" for raw_col in [*raw_cols, "_broken"])
    raw_df = reader.csv([literal_glob(path) for path in paths], raw_schema)

    header_names = [name.lower() for name in layout.header]
    columns = {}
    rescued_cols = {index: col(raw_col) for index, raw_col in enumerate(raw_cols)}
    for field in schema:
        value = lit(None).cast("string")
        if field.name.lower() in header_names:
            index = header_names.index(field.name.lower())
            value = when(col("_broken").isNull(), rescued_cols.pop(index))
            if field.dataType != StringType():
                rescued_cols[index] = when(
                    value.try_cast(field.dataType).isNull(), value
                )
        if any(f"/{field.name}=" in path for path in paths):
            pattern = f"/{re.escape(field.name)}=([^/]+)/"
            partition_value = url_decode(
                regexp_extract("_metadata.file_path", pattern, 1)
            )
            value = coalesce(nullif(partition_value, lit("")), value)
        columns[field.name] = value.try_cast(field.dataType)

    columns[RESCUED] = col("_broken")
    if rescued_cols:
        aliased_cols = (
            value.alias(layout.header[index]) for index, value in rescued_cols.items()
        )
        rescued_json = to_json(struct(*aliased_cols))
        has_rescued_data = any_of(value.isNotNull() for value in rescued_cols.values())
        columns[RESCUED] = coalesce("_broken", when(has_rescued_data, rescued_json))
    return _select_aliased(raw_df, columns)


def _group_paths_by_layout(
    spark: SparkSession, paths: Sequence[str], options: Mapping[str, str]
) -> dict[CsvLayout, list[str]]:
    """Group files by CSV layout, skipping those with no header. Only the first line is parsed."""
    groups = defaultdict(list)
    if paths:
        fs = FileSystemClient(spark, paths[0])
        with ThreadPoolExecutor(min(32, 1 + len(paths) // 16)) as pool:
            layouts = pool.map(lambda path: _detect_layout(fs, path, options), paths)
        for path, layout in zip(paths, layouts):
            groups[layout].append(path)
    return {
        layout: layout_paths for layout, layout_paths in groups.items() if layout.header
    }


def _detect_layout(
    fs: FileSystemClient, path: str, options: Mapping[str, str]
) -> CsvLayout:
    quote = options.get("quote") or '"'
    sample_size = 2**12
    quote_re = re.escape(quote)
    header_re = re.compile(
        rf"\ufeff?[\r\n]*((?:{quote_re}[^{quote_re}]*{quote_re}?|[^\r\n])*+)(\r\n|\r|\n|)"
    )
    while True:
        sample = fs.read_start(path, sample_size)
        text = sample.decode(options.get("encoding", "utf-8"), errors="replace")
        match = header_re.match(text)
        if len(sample) < sample_size or match.end() < len(text):
            separator = options.get("sep") or options.get("delimiter") or ","
            (names,) = csv.reader([match[1]], delimiter=separator, quotechar=quote)
            return CsvLayout(tuple(name.strip() for name in names), match[2] or "\n")
        sample_size *= 16


def _select_aliased(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    return df.select(*(expr.alias(name) for name, expr in columns.items()))


def _lowercase_keys(options: Mapping[str, str]) -> dict[str, str]:
    return {name.lower(): value for name, value in options.items()}
