"""Small helpers for naming and combining columns."""

import operator
from collections.abc import Callable, Collection, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, lit, transform
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

Expression = str | Column


def as_column(expression: Expression) -> Column:
    """Convert a SQL expression string to a ``Column``; return a ``Column`` unchanged."""
    return expr(expression) if isinstance(expression, str) else expression


def is_true(condition: Expression | None) -> Column:
    """Return the condition as a non-null boolean, treating null or ``None`` as false."""
    if condition is None:
        return lit(False)
    return coalesce(as_column(condition), lit(False))


def null_safe_isin(column: Column, values: Collection) -> Column:
    """Like ``isin``, but never returns null, and ``None`` in ``values`` matches null."""
    is_in_values = column.isin([value for value in values if value is not None])
    return (
        column.isNull() | is_in_values
        if None in values
        else column.isNotNull() & is_in_values
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return _tree_reduce(list(conditions) or [lit(True)], operator.and_)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return _tree_reduce(list(conditions) or [lit(False)], operator.or_)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return _tree_reduce(
        [cond.cast("int") for cond in conditions] or [lit(0)], operator.add
    )


def _tree_reduce(
    columns: list[Column], combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce as a balanced tree, since a chain of hundreds of terms overflows Spark's stack."""
    if len(columns) == 1:
        return columns[0]
    mid = len(columns) // 2
    return combine(
        _tree_reduce(columns[:mid], combine), _tree_reduce(columns[mid:], combine)
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of per element in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def is_orderable(data_type: DataType) -> bool:
    """Return whether Spark can sort, compare and hash values of this type."""
    if isinstance(data_type, StructType):
        return all(is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return is_orderable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)


def quoted(name: str) -> str:
    """Quote an identifier so that Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
