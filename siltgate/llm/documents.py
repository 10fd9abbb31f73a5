"""Column expressions and row key helpers shared by the corpus operators."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    lpad,
    octet_length,
    unhex,
    when,
    xxhash64,
)

from siltgate.functions.columns import quoted, total

ROW_KEY = "row_key"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs.agg(total(octet_length("text"))).first()[0]


def row_key() -> Column:
    """Return a 16-byte key that distinguishes rows even if ids are null or reused.

    The key depends only on id and text, so it is stable across reads and equal for duplicate rows.
    """
    return concat(long_to_binary(xxhash64("doc_id")), long_to_binary(xxhash64("text")))


def long_to_binary(value: Column) -> Column:
    return coalesce(unhex(lpad(F.hex(value), 16, "0")), lit(b""))


def filter_by_row_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``row_key`` in ``keys``."""
    key_col = unique_column_name()
    deduplicated = docs.withColumn(key_col, row_key()).dropDuplicates([key_col])
    distinct_keys = keys.select(col(ROW_KEY).alias(key_col)).distinct()
    return deduplicated.join(distinct_keys, key_col, "left_semi").drop(key_col)


def fold(num_folds: int) -> Column:
    """Assign each document to a train/test fold by hashing its id. Null ids go to fold 0."""
    return (
        crc32(coalesce(col("doc_id").cast("string"), lit("")).cast("binary"))
        % num_folds
    )


def unique_column_name() -> str:
    """Generate a column name that does not collide with any input column."""
    return f"_{uuid4().hex}"


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing any with the same names."""
    temp_col = unique_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns(
        {field: col(f"{temp_col}.{quoted(field)}") for field in fields}
    ).drop(temp_col)


def bisect(count: int, is_before: Callable[[Column], Column]) -> Column:
    """Count the indices below ``count`` that satisfy ``is_before``, using binary search."""
    steps = array(*[lit(1 << bit) for bit in range(count.bit_length(), -1, -1)])

    def advance(position: Column, step: Column) -> Column:
        bounds_check = when(position + step > count, position)
        return bounds_check.when(
            is_before(position + step - 1), position + step
        ).otherwise(position)

    return aggregate(steps, lit(0), advance)
