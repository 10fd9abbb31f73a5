"""Parsers for uploaded lines that have no schema and may be malformed.

Input rows have a ``raw_line`` and, for CSV, a ``source_file`` and 1-based ``line_no``. Lines are
parsed in parallel: a file is never collected into one task, and malformed lines never fail the job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    col,
    get,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from siltgate.functions.columns import is_true, quoted
from siltgate.functions.json_values import get_json_field, with_json_fields
from siltgate.functions.text import (
    is_well_formed_csv,
    tokenize_csv_line,
    csv_unquote,
    snake_case,
)
from siltgate.operators.joins import join_lookup

LINE_ID_COLUMNS = ["source_file", "line_no"]


def filter_by_file_type(lines: DataFrame, suffix: str) -> DataFrame:
    return lines.filter(col("source_file").endswith(suffix))


def parse_json_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the expected ``columns`` as strings from non-empty lines, keeping other input columns.

    ``new_fields`` lists any unexpected top-level fields. ``raw_line`` is kept only where parsing
    would lose data: on lines that have new fields or are not ``well_formed``.
    """
    fields = col("fields")
    new_fields = sort_array(array_except(fields["names"], lit(list(columns))))
    non_empty_lines = lines.filter(col("raw_line") != "")
    return with_json_fields(non_empty_lines, "raw_line", "fields", columns).select(
        *(quoted(name) for name in lines.columns if name != "raw_line"),
        fields.isNotNull().alias("well_formed"),
        *(get_json_field(fields, name).alias(name) for name in columns),
        array_join(new_fields, ",").alias("new_fields"),
        when(~is_true(array_size(new_fields) == 0), col("raw_line")).alias("raw_line"),
    )


def parse_csv_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``columns`` from data lines, matching them to each file's snake_cased header names.

    A line is ``well_formed`` if its field count matches a valid header and its quoting is valid.
    Otherwise its columns are null and its ``raw_line`` is kept. Empty lines are skipped.
    """
    line, tokens = col("raw_line"), col("tokens")
    data_lines = lines.filter((col("line_no") != 1) & (line != ""))
    well_formed = is_true(
        is_well_formed_csv(line, tokens) & (size(tokens) == col("width"))
    )
    values = transform(
        transform("positions", lambda index: get(tokens, index)), csv_unquote
    )
    return (
        join_lookup(
            data_lines, _parse_csv_headers(lines, columns), ["source_file"], "left"
        )
        .withColumn("tokens", tokenize_csv_line(line))
        .withColumn("well_formed", well_formed)
        .withColumn("values", when(col("well_formed"), values))
        .select(
            *LINE_ID_COLUMNS,
            "well_formed",
            *(col("values")[index].alias(name) for index, name in enumerate(columns)),
            when(~col("well_formed"), line).alias("raw_line"),
        )
    )


def _parse_csv_headers(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each header's ``width`` (null if invalid) and column ``positions`` (-1 if missing)."""
    line = col("raw_line")
    tokens = col("tokens")
    names = col("names")
    width = when(
        is_well_formed_csv(line, tokens) & (array_distinct(names) == names), size(names)
    )
    positions = array(
        *((array_position(names, name) - 1).cast("int") for name in columns)
    )
    return (
        lines.filter(col("line_no") == 1)
        .withColumn("tokens", tokenize_csv_line(line))
        .withColumn("names", transform(tokens, snake_case))
        .select("source_file", width.alias("width"), positions.alias("positions"))
    )
