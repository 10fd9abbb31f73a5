import json

from siltgate import Files, StreamingTable, Workflow
from siltgate.operators.raw_lines import parse_json_lines
from siltgate.plans import uploads
from siltgate.sources.literals import create_literal_df
from tests.comparing import to_multiset
from tests.support import ParquetFeed

COLUMNS = "source_file string, line_no bigint, raw_line string, delivery int"


def numbered(source_file, delivery, *lines):
    return [
        (source_file, line_no, line, delivery) for line_no, line in enumerate(lines, 1)
    ]


def test_schema_drift_is_reported_and_rescued_without_changing_columns(spark, store):
    first_delivery = numbered(
        "a.json", 1, '{"Id": 1, "id": 2, "geo": {"x": 1}, "tags": [true]}', "[]"
    )
    second_delivery = numbered(
        "b.json", 2, '{"id": 3, "extra": 1}', '{"geo": "flat"}', '{"id": 4}'
    )
    uploads.load_json_uploads(store, create_literal_df(spark, first_delivery, COLUMNS))
    fields_df = uploads.load_json_uploads(
        store, create_literal_df(spark, first_delivery + second_delivery, COLUMNS)
    )
    expected_subset = {
        ("extra", "string", 1, 2),
        ("geo", "string", 2, 1),
        ("tags", "array", 1, 1),
    }
    assert expected_subset < set(to_multiset(fields_df))

    raw_df = store.table("uploads_raw").orderBy("source_file", "line_no")
    assert raw_df.columns[3:] == ["id", "geo", "id_2", "tags", "rescued_line"]
    assert [row[3:] for row in raw_df.collect()] == [
        ("1", {"x": "1"}, "2", ["true"], None),
        (None, None, "3", None, '{"id": 3, "extra": 1}'),
        (None, None, None, None, '{"geo": "flat"}'),
        (None, None, "4", None, None),
    ]


def test_wide_record_loads_one_column_per_field(spark, store):
    record = {f"field_{index}": str(index) for index in range(600)}
    lines_df = create_literal_df(
        spark, numbered("a.json", 1, json.dumps(record)), COLUMNS
    )
    assert uploads.load_json_uploads(store, lines_df).count() == 600
    loaded_record = store.table("uploads_raw").first().asDict()
    assert (record | {"rescued_line": None}).items() < loaded_record.items()


def test_dynamic_keys_can_be_loaded_as_map(spark, store):
    lines_df = create_literal_df(
        spark, numbered("a.json", 1, '{"7": 1, "8": [2], "7": 3}'), COLUMNS
    )
    uploads.load_json_uploads(store, lines_df, as_map=True)
    assert store.table("uploads_raw").first().fields == {"7": "3", "8": "[2]"}


def test_json_numbers_are_preserved_verbatim(spark):
    expected_by_input = {
        "0.1234567890123456789012": "0.1234567890123456789012",
        "1e400": "1e400",
        '[ -0.50 , {"a": 1E+2, "b": "2.50 ]"}, 7 ]': '[-0.50,{"a":1E+2,"b":"2.50 ]"},7]',
        r'"\" 1.50,"': '" 1.50,',
        "01.5": None,
        "1.5.5": None,
    }
    lines = [(value, f'{{"x": 1.0, "n": {value}}}') for value in expected_by_input]
    parsed_df = parse_json_lines(
        create_literal_df(spark, lines, "given string, raw_line string"), ["n"]
    )
    assert dict(parsed_df.select("given", "n").collect()) == expected_by_input


def test_raw_text_is_preserved_for_schema_drift_and_malformed_lines(store, tmp_path):
    feed = ParquetFeed(tmp_path / "lines", COLUMNS)
    # The truncated record is synthetic test data.
    feed.add(numbered("a.json", 1, '{"n": 1}', '{"n": '))
    uploads.ingest_referral_lines(store, feed.files)
    feed.add(numbered("b.json", 2, '{"n": 2, "z": null, "B": 1}'))
    raw_df = uploads.ingest_referral_lines(store, feed.files).select(
        "n", "new_fields", "raw_line"
    )
    expected = [("1", "", None), (None, None, '{"n": ')]
    expected += [("2", "B,z", '{"n": 2, "z": null, "B": 1}')]
    assert to_multiset(raw_df) == to_multiset(expected)


def test_untrusted_json_files_can_be_streamed_as_text(store, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text('{"n": 1}\nnot a record\n')
    source = Files("lines", str(tmp_path / "in"), "text", "raw_line string")
    raw_table = StreamingTable(
        "raw", reads=source, query=lambda lines: parse_json_lines(lines, ["n"])
    )
    loaded_df = Workflow("uploads", [raw_table]).run(store).table("raw")
    assert to_multiset(loaded_df) == to_multiset(
        [(True, "1", "", None), (False, None, None, "not a record")]
    )


def test_long_csv_lines_are_loaded_or_quarantined(spark, store):
    quoted_line = '"' + 'x""' * 100_000 + '",1'
    malformed_line = "," * 100_000
    lines_df = create_literal_df(
        spark,
        numbered("a.csv", 1, "FIRST NAME,Year", quoted_line, malformed_line),
        COLUMNS,
    )
    valid_df, invalid_df = uploads.load_name_lines(store, lines_df)
    assert to_multiset(valid_df.select("year", "first_name", "sex")) == to_multiset(
        [("1", 'x"' * 100_000, None)]
    )
    assert to_multiset(invalid_df) == to_multiset([("a.csv", 3, malformed_line)])
