"""Landing folder ingestion tests using synthetic files, some intentionally malformed."""

from siltgate import ChangeFeed, Replica, ingest_landing_folder, replicate
from siltgate.session import settings
from siltgate.streaming.landing import build_ingest_report
from siltgate.streaming.replication import key_summary
from tests.comparing import to_multiset
from tests.support import land_csv, run_with_crashes


def test_raw_ingestion_evolves_schema_and_tolerates_malformed_files(
    spark, store, tmp_path
):
    source = tmp_path / "in box"
    (source / "a+b c").mkdir(parents=True)
    initial_files = {
        "1.json": '{"id": 1, "Id": 2}\n\n{"id": \n',
        "1.csv": "Year\n" + "2020\n" * 300,
    }
    initial_files |= {"empty.csv": "", "notes.txt": "skipped"}
    for name, content in initial_files.items():
        (source / name).write_text(content)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        ingest_landing_folder(store, str(source))

    new_files = {
        "a+b c/2.json": '{"id": 3, "geo": { "x": 1.50, "y": "\\u00e9 😀" }, "id": "\\u00e9"}'
    }
    new_files |= {
        "2.csv": 'First Name,YEAR\r\n"A,""b""",\r\nshort\r\n',
        "3.csv": "a,A\n1,2\n",
    }
    for name, content in new_files.items():
        (source / name).write_bytes(content.encode())
    assert run_with_crashes(lambda: ingest_landing_folder(store, str(source))) == 4

    assert to_multiset(
        build_ingest_report(ingest_landing_folder(store, str(source)))
    ) == to_multiset(
        [
            ("1.json", "id", 1, 1, "1"),
            ("1.json", "Id", 1, 1, "2"),
            ("1.csv", "year", 300, 1, "2020"),
            ("a+b c/2.json", "id", 1, 1, "é"),
            ("a+b c/2.json", "geo", 1, 1, '{"x":1.50,"y":"\\u00e9 😀"}'),
            ("2.csv", "first_name", 1, 1, 'A,"b"'),
        ]
    )
    assert store.table("json_raw").columns == ["source_file", "id", "id_2", "geo"]
    expected_rejects = [
        ("1.json", '{"id": '),
        ("2.csv", "short"),
        ("3.csv", "a,A"),
        ("3.csv", "1,2"),
    ]
    assert to_multiset(store.table("rejected_lines")) == to_multiset(expected_rejects)


def test_replica_supports_composite_sequence(store, tmp_path):
    feed = ChangeFeed(["id"], ["day", "tick"], leave_out=["day", "tick"])
    schema = "id int, page string, day date, tick int"
    replica = Replica("pages", str(tmp_path / "in"), schema, feed)
    changes = [(1, "last", "2026-01-02", 10), (1, "second", "2026-01-02", 9)]
    changes += [(1, "first", "2026-01-01", 99), (1, "undated", "never", 1)]
    changes += [("x", "b", "2026-01-01", 1)]
    land_csv(tmp_path / "in", ["id", "page", "day", "tick"], changes)
    replicate(store, [replica])
    assert store.table("pages_current").collect() == [(1, "last")]
    assert key_summary(store, replica, "page").collect() == [
        (1, 3, "first", "last", True)
    ]
    rejects_df = store.table("pages_history_rejects").select("page", "reject_reason")
    assert dict(rejects_df.collect()) == {"undated": "null_sequence", "b": "null_key"}
