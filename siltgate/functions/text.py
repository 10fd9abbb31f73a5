"""Strict parsers for numbers, names and CSV fields in string columns.

Malformed input returns null instead of raising, so that quality rules can handle the row.
"""

import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    expr,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

from siltgate.functions.columns import quoted

_INTEGER = r"\A\s*+[+-]?[0-9]++\s*+\z"
_DECIMAL = r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
_NAME_SEPARATOR = "[^a-z0-9]+"
# Matches one field and its comma. Possessive quantifiers avoid a stack overflow on long fields.
_CSV_FIELD = r'\G("(?:[^"]++|"")*+"|[^",]*+),'


def to_int32(column: str) -> Column:
    """Parse an optional sign and ASCII digits as an int32, ignoring surrounding whitespace."""
    return expr(_int32_sql(quoted(column)))


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``to_int32`` for use in SQL table definitions."""
    if not spark.catalog.functionExists("to_int32"):
        signature = "to_int32(text STRING) RETURNS INT"
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {_int32_sql('text')}"
        )


def _int32_sql(text: str) -> str:
    return f"CASE WHEN {text} RLIKE r'{_INTEGER}' THEN try_cast({text} AS INT) END"


def to_double(text: Column) -> Column:
    """Parse decimal notation as a double. Unlike a cast, reject ``NaN``, ``inf`` and ``1f``."""
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def snake_case(text: Column) -> Column:
    """Lowercase a name and join its runs of ASCII letters and digits with underscores."""
    return btrim(regexp_replace(lower(text), _NAME_SEPARATOR, "_"), lit("_"))


def snake_case_name(name: str) -> str:
    """Normalize a column name using the same rules as :func:`snake_case`."""
    return re.sub(_NAME_SEPARATOR, "_", name.lower()).strip("_")


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename all columns to snake_case, raising if any name would be duplicated or empty."""
    new_names = [snake_case_name(name) for name in df.columns]
    name_counts = Counter(new_names)
    invalid_cols = [
        old
        for old, new in zip(df.columns, new_names)
        if not new or name_counts[new] > 1
    ]
    if invalid_cols:
        raise ValueError(f"columns have no distinct snake_case name: {invalid_cols}")
    return df.toDF(*new_names)


def tokenize_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, keeping quotes and stopping at a stray or unclosed quote."""
    return regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD), 1)


def is_well_formed_csv(line: Column, tokens: Column) -> Column:
    """Return whether :func:`tokenize_csv_line` consumed the entire line."""
    return array_join(tokens, ",") == line


def csv_unquote(token: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unquoted = replace(token.substr(lit(2), length(token) - 2), lit('""'), lit('"'))
    return nullif(when(token.startswith('"'), unquoted).otherwise(token), lit(""))
