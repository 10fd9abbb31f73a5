import json
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, expr

from siltgate.functions.columns import all_of, quoted, sql_string
from siltgate.functions.json_values import (
    json_integer,
    json_number,
    json_text,
    get_json_field,
    with_json_fields,
    with_json_value,
)
from siltgate.functions.text import snake_case_columns, to_double, to_int32
from siltgate.functions.times import parse_us_time, seconds_between, start_of_hour
from siltgate.sources.literals import create_literal_df


def evaluate(spark, expression, texts) -> dict:
    return dict(
        create_literal_df(spark, zip(texts), "text string")
        .select("text", expression)
        .collect()
    )


def test_to_int32_accepts_only_sign_and_ascii_digits(spark):
    valid_cases = {"7": 7, "+7": 7, "-07": -7, " \t7\r\n": 7, "0" * 30 + "1": 1}
    valid_cases |= {"-2147483648": -(2**31), "2147483647": 2**31 - 1}
    invalid_inputs = [
        None,
        "",
        "+",
        "1.0",
        "1.",
        "1e3",
        "1 2",
        "2147483648",
        "\x007",
        "\u00a07",
        "７",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, to_int32("text"), expected) == expected


def test_to_double_accepts_only_decimal_notation(spark):
    expected = {"1.5": 1.5, " -2e2 ": -200.0, ".5": 0.5}
    expected |= dict.fromkeys([None, "", "NaN", "inf", "1f", "0x10", "true"])
    assert evaluate(spark, to_double(col("text")), expected) == expected


@pytest.mark.usefixtures("as_if_large")
def test_parse_us_time_accepts_only_complete_valid_timestamps(spark):
    expected = {
        "3/7/2019 4:05:09 PM": datetime(2019, 3, 7, 16, 5, 9),
        "02/29/2020 12:0:0 am": datetime(2020, 2, 29),
        "1/1/2020 12:30:00 Pm": datetime(2020, 1, 1, 12, 30),
        "3/8/2026 2:30:00 AM": datetime(2026, 3, 8, 2, 30),
    }
    invalid_dates = [
        "2/29/2019",
        "13/1/2019",
        "1/0/2019",
        "1/1/19",
        "1/1/0000",
        " 1/1/2019",
    ]
    invalid_times = [
        "0:00:00 AM",
        "13:00:00 PM",
        "1:60:00 AM",
        "1:00:60 AM",
        "1:00:00",
        "1:00:00 AM\n",
    ]
    expected |= {f"{date} 1:00:00 AM": None for date in invalid_dates}
    expected |= {f"1/1/2019 {time}": None for time in invalid_times}
    assert evaluate(spark, parse_us_time(col("text")), expected) == expected


@pytest.mark.usefixtures("as_if_large")
def test_wall_clock_arithmetic_ignores_daylight_saving(spark):
    times = [(datetime(2026, 3, 8, 1, 30), datetime(2026, 3, 8, 2, 30, 1, 500))]
    df = create_literal_df(spark, times, "a timestamp_ntz, b timestamp_ntz")
    result = df.select(start_of_hour(df.b), seconds_between(df.a, df.b)).first()
    assert tuple(result) == (datetime(2026, 3, 8, 2), 3601.0005)


def test_snake_case_columns(spark):
    assert snake_case_columns(spark.range(1).toDF(" First  Name!")).columns == [
        "first_name"
    ]
    with pytest.raises(ValueError, match="First Name"):
        snake_case_columns(
            spark.range(1).selectExpr("id AS `First Name`", "id AS first_name")
        )


@pytest.mark.parametrize("text", ["it's", "back\\slash", "a.b`c", "line\nbreak"])
def test_quoting_round_trips(spark, text):
    row = spark.sql(f"SELECT {sql_string(text)} AS {quoted(text)}").first()
    assert row.asDict() == {text: text}


def test_string_literals_escape_variable_substitution(spark):
    assert (
        spark.sql(f"SELECT {sql_string('${spark.app.name}')}").first()[0]
        == "${spark.app.name}"
    )


def test_long_conjunctions_do_not_overflow(spark):
    condition = all_of(expr(f"id <> {number}") for number in range(1500))
    assert spark.range(3000).filter(condition).count() == 1500


def test_json_fields_match_strict_parser(spark):
    # Fuzz synthetic records by corrupting one position at a time.
    rng = random.Random(3)
    seed_records = ['{"a": "x\\n\\u00e9", "b": [1, {"c": null}], "a": -12}']
    seed_records += ['{"a":{"z":true,"b":"é"}}']
    texts = {
        *seed_records,
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 1},{"seal": 0}]',
        "",
        "null",
    }
    for _ in range(1500):
        text = rng.choice(seed_records)
        pos = rng.randrange(len(text) + 1)
        char = rng.choice(["", *'{}[]",: \\x1\t'])
        texts.add(text[:pos] + char + text[pos + rng.choice([0, 1, len(text)]) :])

    def parse_strict(text):
        try:
            record = json.loads(text, parse_constant=int)
        except ValueError:
            return None
        if not isinstance(record, dict):
            return None
        value = record.get("a")
        compact_json = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        return set(record), (
            value if value is None or isinstance(value, str) else compact_json
        )

    parsed_df = with_json_fields(
        create_literal_df(spark, zip(texts), "text string"), "text", "fields"
    )
    rows = parsed_df.select(
        "text", "fields.names", get_json_field(parsed_df.fields, "a")
    ).collect()
    actual = {
        text: None if names is None else (set(names), value)
        for text, names, value in rows
    }
    assert actual == {text: parse_strict(text) for text in texts}


def test_json_values_preserve_types(spark):
    all_nulls = (None, None, None)
    expected = {
        '{"k": {"v": 5000000000}}': ("5000000000", 5e9, 5000000000),
        '{"k": {"v": "5"}}': ("5", 5.0, None),
        '{"k": {"v": 2.5}}': ("2.5", 2.5, None),
        '{"k": {"v": [ "é", 1 ]}}': ('["é",1]', None, None),
        '{"k": {"v": null}}': all_nulls,
        '{"k": {"v": 1}} and more': all_nulls,
        '{"k": {"v": 1}': all_nulls,
        '{"k": 1}': all_nulls,
        None: all_nulls,
    }
    df = with_json_value(
        create_literal_df(spark, zip(expected), "text string"), "text", "k", ".k"
    )
    extractors = (json_text, json_number, json_integer)
    extracted_df = df.select("text", *(extract("k", "v") for extract in extractors))
    assert {row[0]: row[1:] for row in extracted_df.collect()} == expected
