"""Strict JSON parsing.

Spark's JSON functions stop after the first value and ignore trailing content. To accept only text
that is exactly one value, the text is wrapped in an array with a sentinel as the second element.
The sentinel is the text's own hash, so the input cannot forge it. It is parsed as the second
element only if the value has no trailing content.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    regexp_extract_all,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)

from siltgate.functions.columns import bind_once
from siltgate.functions.text import to_double
from siltgate.session import set_conf_if_unset

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{},:]|[^\s"\[\]{},:]++'
# Matches a float, negative zero or nested value, all of which Spark's parser would reserialize.
_REWRITTEN_VALUE = r'"\s*+:\s*+(?:-?[0-9]++[.eE]|-0|[\[{])'
# From the end of the previous match, consume strings, integers and punctuation, then one float.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[ \t\r\n]*+[,\]}])"
)


def _evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so that Spark does not inline it into filters."""
    return explode(array(value))


def quote_json_floats(json_col: Column | str) -> Column:
    """Quote non-integer JSON numbers so that parsers cannot round or truncate them."""
    return regexp_replace(json_col, _NEXT_FLOAT_PATTERN, '$1"$2"')


def with_json_value(
    df: DataFrame, json_col: str, output_col: str, path: str = ""
) -> DataFrame:
    """Add the variant at ``path`` (such as ``.a.b``) of a JSON column; null for invalid JSON.

    Duplicate keys resolve to the last value, which Spark supports only through a session config.
    """
    set_conf_if_unset(df.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = xxhash64(json_col)
    wrapped_json = concat(
        lit("["), json_col, lit(","), sentinel.cast("string"), lit("]")
    )
    is_valid = try_variant_get(output_col, "$[1]", "bigint") == sentinel
    return df.withColumn(
        output_col, _evaluate_once(try_parse_json(wrapped_json))
    ).withColumn(
        output_col,
        when(is_valid, try_variant_get(output_col, f"$[0]{path}", "variant")),
    )


def with_json_fields(
    df: DataFrame,
    json_col: str,
    output_col: str,
    exact_fields: Sequence[str] | None = None,
) -> DataFrame:
    """Add the top-level fields of a JSON object as parallel arrays ``names`` and ``values``.

    String values are unescaped; other values keep their source text, minus whitespace. Field order
    and duplicate keys are preserved. The column is null unless the input is exactly one object.
    If ``exact_fields`` is given, Spark may reserialize the values of all other fields.
    """
    sentinel = xxhash64(json_col).cast("string")
    wrapped_json = concat(lit("["), json_col, lit(',{"seal":'), sentinel, lit("}]"))
    parsed = from_json(wrapped_json, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    record = get(output_col, 0)
    is_valid = record.isNotNull() & (get(output_col, 1)["seal"] == sentinel)

    def select_value(decoded: Column, raw: Column) -> Column:
        return when(decoded.isNull() | raw.startswith('"'), decoded).otherwise(raw)

    exact_values = zip_with(
        map_values(record), _extract_raw_values(col(json_col)), select_value
    )
    # A key containing an escape sequence may decode to one of the requested fields.
    key_pattern = (
        ""
        if exact_fields is None
        else "|".join([*map(re.escape, exact_fields), r'\\[^"\\]*+'])
    )
    needs_raw_values = col(json_col).rlike(f"(?:{key_pattern}){_REWRITTEN_VALUE}")
    values = when(needs_raw_values, exact_values).otherwise(map_values(record))
    fields = struct(map_keys(record).alias("names"), values.alias("values"))
    return df.withColumn(output_col, _evaluate_once(parsed)).withColumn(
        output_col, when(is_valid, fields)
    )


def _extract_raw_values(json_col: Column) -> Column:
    """Return the source text, minus whitespace, of each top-level value in a valid JSON object."""

    def update_state(state: Column, token: Column) -> Column:
        depth_delta = token.isin("{", "[").cast("int") - token.isin("}", "]").cast(
            "int"
        )
        is_field_end = (state.depth == 1) & token.isin(",", "}")
        ends = when(is_field_end, array_append(state.ends, state.place)).otherwise(
            state.ends
        )
        fields = {
            "place": state.place + 1,
            "depth": state.depth + depth_delta,
            "ends": ends,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def slice_values(tokens: Column, ends: Column) -> Column:
        def extract_value(end: Column, field_index: Column) -> Column:
            # Skip three tokens: the opening brace or comma, the key and the colon.
            start = coalesce(get(ends, field_index - 1), lit(1)) + 3
            return array_join(F.slice(tokens, start, end - start), "")

        return transform(ends, extract_value)

    initial_state = expr(
        "named_struct('place', 1, 'depth', 0, 'ends', CAST(array() AS array<int>))"
    )
    return bind_once(
        regexp_extract_all(json_col, lit(_TOKEN), 0),
        lambda tokens: aggregate(
            tokens,
            initial_state,
            update_state,
            lambda state: slice_values(tokens, state.ends),
        ),
    )


def get_json_field(fields: Column, name: str | Column) -> Column:
    """Look up a field in :func:`with_json_fields` output, using the last of any duplicate keys."""
    reverse_position = array_position(reverse(fields["names"]), name).cast("int")
    return get(fields["values"], size(fields["names"]) - reverse_position)


def json_text(value: Column | str, path: str) -> Column:
    """Extract a variant field as a string; arrays and objects are serialized as compact JSON."""
    return try_variant_get(value, f"$.{path}", "string")


def json_number(value: Column | str, path: str) -> Column:
    """Extract a variant field as a double, accepting quoted and unquoted numbers."""
    return to_double(json_text(value, path))


def json_integer(value: Column | str, path: str) -> Column:
    """Extract a variant field as a bigint; null unless it is an unquoted JSON integer."""
    field = try_variant_get(value, f"$.{path}", "variant")
    return when(schema_of_variant(field) == "BIGINT", field.try_cast("bigint"))


def json_array(value: Column | str, path: str, element_type: str = "variant") -> Column:
    """Extract a variant field as an array; null if it is not an array."""
    return try_variant_get(value, f"$.{path}", f"array<{element_type}>")
