"""Schema inference and loading for JSON records that have no declared schema."""

from collections.abc import Container
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    count_if,
    desc,
    exists,
    from_json,
    get,
    lit,
    map_from_arrays,
    map_values,
    posexplode,
    reverse,
    size,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from siltgate.functions.columns import any_of
from siltgate.functions.json_values import get_json_field, with_json_fields
from siltgate.functions.text import snake_case_name
from siltgate.operators.raw_lines import LINE_ID_COLUMNS
from siltgate.sources.files import DELIVERY

RESCUED_COLUMN = "rescued_line"

# Scalars load as strings and objects as maps, so new nested fields need no schema change.
_TYPE_OF_KIND = {
    "string": StringType(),
    "struct": MapType(StringType(), StringType()),
    "array": ArrayType(StringType()),
}


def count_fields(lines: DataFrame) -> DataFrame:
    """Count the non-null values, objects and arrays per delivery and top-level field.

    Lines that are not exactly one JSON object are skipped.
    """
    names = col("fields.names")
    pos = col("at")
    value = col("value")

    def starts_with_bracket(text: Column) -> Column:
        return text.startswith("{") | text.startswith("[")

    # A string can also start with a bracket, so reparse such records as variants to get the type.
    variants = map_values(from_json("raw_line", "map<string,variant>"))
    as_json = when(
        starts_with_bracket(value), coalesce(to_json(get("typed", pos)), value)
    )
    is_last = array_position(reverse(names), col("column_name")) == size(names) - pos
    return (
        _records(lines)
        .withColumn(
            "typed", when(exists("fields.values", starts_with_bracket), variants)
        )
        .withColumn("no_repeats", size(array_distinct(names)) == size(names))
        .select("*", posexplode(names).alias("at", "column_name"))
        .filter(col("no_repeats") | is_last)
        .withColumn("value", get("fields.values", pos))
        .withColumn("as_json", as_json)
        .groupBy(DELIVERY, "column_name")
        .agg(
            F.count(value).alias("values"),
            count_if(col("as_json").startswith("{")).alias("objects"),
            count_if(col("as_json").startswith("[")).alias("arrays"),
        )
    )


def describe_fields(field_counts: DataFrame) -> DataFrame:
    """Return each field's ``column_name``, ``column_kind``, ``filled_rows`` and ``first_delivery``.

    The kind is ``struct`` if all values are objects, ``array`` if all are arrays, else ``string``.
    """
    non_null_count = F.sum("values")
    kind = (
        when(non_null_count == 0, "string")
        .when(F.sum("objects") == non_null_count, "struct")
        .when(F.sum("arrays") == non_null_count, "array")
        .otherwise("string")
    )
    return field_counts.groupBy("column_name").agg(
        kind.alias("column_kind"),
        non_null_count.alias("filled_rows"),
        F.min(DELIVERY).alias("first_delivery"),
    )


def settle_schema(fields: DataFrame) -> StructType:
    """Build a schema from :func:`describe_fields` output, keeping original names in the metadata.

    Names are converted to snake_case and made unique, since JSON distinguishes ``Id`` from ``id``
    and Spark does not.
    """
    sorted_fields = fields.orderBy(desc("filled_rows"), "column_name")
    schema = StructType()
    used_names = {*LINE_ID_COLUMNS, DELIVERY, RESCUED_COLUMN}
    for field in sorted_fields.collect():
        name = unique_field_name(field.column_name, used_names)
        used_names.add(name)
        schema.add(
            name,
            _TYPE_OF_KIND[field.column_kind],
            metadata={"field": field.column_name},
        )
    return schema


def unique_field_name(field_name: str, used_names: Container[str]) -> str:
    """Return the name in snake_case, with a numeric suffix if it is already in ``used_names``."""
    base_name = snake_case_name(field_name) or "field"
    candidates = (
        base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
    )
    return next(candidate for candidate in candidates if candidate not in used_names)


def load_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse records into the columns of a schema built by :func:`settle_schema`.

    ``rescued_line`` keeps the raw text of any record with an unknown field or a type mismatch.
    """
    fields = col("fields")

    def get_raw(column: StructField) -> Column:
        return get_json_field(fields, lit(column.metadata["field"]))

    def parse_value(column: StructField) -> Column:
        is_nested = column.dataType != StringType()
        return (
            from_json(get_raw(column), column.dataType)
            if is_nested
            else get_raw(column)
        )

    known_fields = lit([column.metadata["field"] for column in schema]).cast(
        "array<string>"
    )
    has_unknown_field = size(array_except(fields["names"], known_fields)) > 0
    mismatches = (
        get_raw(column).isNotNull() & parse_value(column).isNull()
        for column in schema
        if column.dataType != StringType()
    )
    return _records(lines).select(
        *LINE_ID_COLUMNS,
        DELIVERY,
        *(parse_value(column).alias(column.name) for column in schema),
        when(any_of([has_unknown_field, *mismatches]), col("raw_line")).alias(
            RESCUED_COLUMN
        ),
    )


def load_maps(lines: DataFrame) -> DataFrame:
    """Parse each record into a single ``fields`` map, for feeds that use IDs as field names."""
    names = array_distinct("fields.names")
    values = transform(names, lambda name: get_json_field(col("fields"), name))
    fields = map_from_arrays(names, values).alias("fields")
    return _records(lines).select(*LINE_ID_COLUMNS, DELIVERY, fields)


def _records(lines: DataFrame) -> DataFrame:
    return with_json_fields(lines, "raw_line", "fields").filter(
        col("fields").isNotNull()
    )
