import gzip
import os
from decimal import Decimal

import pytest

from siltgate import (
    Action,
    Files,
    MaterializedView,
    Rule,
    RuleViolation,
    Store,
    StreamingTable,
    Summary,
    SummaryTable,
    TableCheck,
    Workflow,
)
from siltgate.operators import event_log, reports, run_history
from siltgate.session import BATCH_BYTES, settings
from siltgate.streaming.audit import AUDIT_TABLE
from tests.comparing import to_multiset
from tests.support import ParquetFeed, land_json


@pytest.fixture
def numbers(spark, tmp_path):
    return ParquetFeed(tmp_path / "numbers", "n int")


def ingest(files: Files) -> Workflow:
    return Workflow("ingest", [StreamingTable("raw", reads=files)])


def test_inferred_schema_persists_until_full_refresh(store, tmp_path):
    source = tmp_path / "in"
    workflow = ingest(Files("files", str(source), "json"))
    land_json(source, [{"a": 1}])
    workflow.run(store)
    backdated_file = land_json(source, [{"a": "x", "b": True}])
    os.utime(backdated_file, (0, 0))
    late_row = ("x", '{"a": "x", "b": true}')
    assert to_multiset(workflow.run(store).table("raw")) == to_multiset(
        [("1", None), late_row]
    )
    workflow.run(store, full_refresh=["raw"])
    assert to_multiset(store.table("raw")) == to_multiset(
        [("1", None, None), ("x", "true", None)]
    )


def test_malformed_or_schema_mismatched_json_is_rescued(spark, tmp_path):
    # The invalid records are synthetic test data.
    invalid_lines = ['{"n": "x"}', '{"n": 2', "[1]", '{"geo": {"x": 1, "y": 2}}']
    valid_lines = ['\ufeff{"n": 1, "geo": {"x": 2}}', "", '{"n": null, "other": null}']
    (tmp_path / "a.json").write_text("\n".join(valid_lines + invalid_lines))
    df = Files("files", str(tmp_path), "json", "n int, geo struct<x: int>").read(spark)
    assert [row.rescued_data for row in df.collect()] == [None, None, *invalid_lines]
    assert df.first() == (1, (2,), None)


def test_json_decimals_preserve_precision(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '{"price": 1.50, "sizes": [0.1234567890123456789012]}'
    )
    assert (
        Files("files", str(tmp_path), "json", "price double").read(spark).first().price
        == 1.5
    )
    inferred_df = Files("files", str(tmp_path), "json").read(spark)
    assert inferred_df.collect() == [("1.50", ["0.1234567890123456789012"], None)]


def test_csv_header_and_line_ending_are_detected_per_file(store, tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    workflow = ingest(Files("files", str(source), "csv", "a int, b string"))
    for name in ("_SUCCESS", "empty.csv"):
        (source / name).touch()
        assert workflow.run(store).table("raw").isEmpty()
    # Some of these records are intentionally malformed.
    contents = {
        "plain [1].csv": b"a,b\n1,one\n",
        "turned.csv": b'\xef\xbb\xbfB,A\r\n"x\r\ny",2\r\n"x\ny",3\r\n',
        "wider.csv": b"a,c,b\n4,new,four\n5,,five\nsix,,6\n7,short\n8,too,long,here\n",
        "narrower.csv.gz": gzip.compress(b"b\nnine"),
    }
    for name, content in contents.items():
        (source / name).write_bytes(content)
    valid = [(1, "one"), (2, "x\r\ny"), (3, "x\ny"), (5, "five"), (None, "nine")]
    rescued = [(4, "four", '{"c":"new"}'), (None, "6", '{"a":"six"}')]
    rescued += [(None, None, "7,short"), (None, None, "8,too,long,here")]
    assert to_multiset(workflow.run(store).table("raw")) == to_multiset(
        [(*row, None) for row in valid] + rescued
    )


def test_schema_is_not_persisted_from_empty_files(store, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").touch()
    workflow = ingest(Files("files", str(tmp_path / "in"), "csv", options={"sep": ";"}))
    with pytest.raises(ValueError, match="needs a schema"):
        workflow.run(store)
    (tmp_path / "in" / "b.csv").write_text("x;y\n1;2\n")
    assert to_multiset(
        workflow.run(store).table("raw").select("x", "y")
    ) == to_multiset([("1", "2")])


def test_backlog_is_committed_in_batches(spark, store, numbers):
    numbers.add([(1,)])
    numbers.add([(2,)])
    with settings(spark, {BATCH_BYTES: "1"}):
        assert to_multiset(
            ingest(numbers.files).run(store).table("raw")
        ) == to_multiset([(1,), (2,)])
    assert len(store.commits("raw")) == 2


def test_failed_and_idle_runs_publish_nothing_except_stale_view_refresh(store, numbers):
    clean = StreamingTable(
        "clean", reads=numbers.files, rules=[Rule("positive", "n > 0", "fail")]
    )
    workflow = Workflow("numbers", [clean, MaterializedView("top", reads="clean")])
    numbers.add([(1,)])
    events = to_multiset(workflow.run(store).table(AUDIT_TABLE))
    assert to_multiset(workflow.run(store).table(AUDIT_TABLE)) == events

    numbers.add([(2,)])
    workflow.run(store, only=["clean"])
    numbers.add([(0,)])
    commit_count = len(store.commits("top"))
    for _ in range(2):
        with pytest.raises(RuleViolation):
            workflow.run(store)
        assert len(store.commits("top")) == commit_count + 1
    assert to_multiset(store.table("top")) == to_multiset([(1,), (2,)])


def test_full_refresh_rebuilds_downstream_and_preserves_upstream_tables(store, numbers):
    def build_workflow(limit):
        limit_rule = Rule("small", f"n < {limit}", Action.QUARANTINE)
        steps = [
            StreamingTable("raw", reads=numbers.files),
            StreamingTable("small", reads="raw", rules=[limit_rule]),
            SummaryTable(
                "tally", reads="small", summary=Summary(["n"], sums={"rows": "1"})
            ),
        ]
        return Workflow("numbers", steps)

    numbers.add([(1,), (5,), (20,)])
    raw_files = build_workflow(3).run(store).table("raw").inputFiles()
    build_workflow(9).run(store, full_refresh=["small"])
    assert store.table("raw").inputFiles() == raw_files
    numbers.add([(5,)])
    assert dict(build_workflow(9).run(store).table("tally").collect()) == {1: 1, 5: 2}
    assert to_multiset(store.table("small_quarantine")) == to_multiset([(20, "small")])

    other_store = Store(store.spark, store.location, "another_session")
    assert dict(build_workflow(9).declare(other_store).table("tally").collect()) == {
        1: 1,
        5: 2,
    }


def test_decimal_sum_type_is_stable_across_merges(store, tmp_path):
    sales = ParquetFeed(tmp_path / "sales", "shop int, price decimal(6,2)")
    summary = Summary(["shop"], sums={"revenue": "price"})
    workflow = Workflow(
        "sales", [SummaryTable("revenue", reads=sales.files, summary=summary)]
    )
    for _ in range(2):
        sales.add([(1, Decimal("9999.99"))])
        workflow.run(store)
    assert to_multiset(store.table("revenue")) == to_multiset(
        [(1, Decimal("19999.98"))]
    )


def test_per_delivery_updates_require_delivery_column(store, numbers):
    step = StreamingTable("raw", reads=numbers.files, per_delivery=True)
    with pytest.raises(ValueError, match="integer column named delivery"):
        Workflow("numbers", [step]).run(store)


def test_failed_check_creates_no_table_and_blocks_later_steps(spark, store, numbers):
    uniqueness_check = TableCheck(
        "uniqueness",
        reads=numbers.files,
        query="SELECT n, count(*) AS copies FROM numbers GROUP BY n",
        rules=[Rule("unique_n", "copies = 1", Action.FAIL)],
    )
    workflow = Workflow(
        "numbers", [uniqueness_check, MaterializedView("copy", reads=numbers.files)]
    )
    numbers.add([(1,), (2,)])
    workflow.run(store)
    numbers.add([(2,)])
    with pytest.raises(RuleViolation, match="unique_n"):
        workflow.run(store)
    assert store.table("copy").count() == 2
    assert not spark.catalog.tableExists(store.identifier("uniqueness"))

    events = store.table(AUDIT_TABLE)
    latest_events = event_log.of_latest_updates(events)
    assert to_multiset(reports.quality(latest_events)) == to_multiset(
        [("uniqueness", "unique_n", 1, 1)]
    )
    assert ("numbers", "copy", '["numbers"]') in to_multiset(
        reports.lineage(latest_events)
    )
    assert (
        reports.runtime_versions(latest_events).first().runtime_version == spark.version
    )
    updates = run_history.summarize_updates(events).orderBy("started_at").collect()
    assert [update.final_state for update in updates] == ["COMPLETED", "FAILED"]


def test_view_retains_previous_rows_on_rule_violation(store, numbers):
    view = MaterializedView(
        "copy", reads=numbers.files, rules=[Rule("positive", "n > 0", "fail")]
    )
    numbers.add([(1,)])
    Workflow("numbers", [view]).run(store)
    numbers.add([(0,)])
    with pytest.raises(RuleViolation):
        Workflow("numbers", [view]).run(store)
    assert to_multiset(store.table("copy")) == to_multiset([(1,)])


def test_sql_supports_ctes_braces_parameters_and_lookups(
    spark, store, numbers, tmp_path
):
    words = ParquetFeed(tmp_path / "words", "n int, word string")
    words.add([(1, "one"), (2, "two"), (3, "three")])
    numbers.add([(1,), (2,), (3,)])
    query = """
        WITH short AS (SELECT * FROM words WHERE word RLIKE '^.{3}$')
        SELECT word FROM numbers JOIN short USING (n) WHERE n >= :least -- closing remark
    """
    step = StreamingTable(
        "spelled", reads=numbers.files, lookups=[words.files], query=query
    )
    Workflow("numbers", [step], {"least": 2}).run(store)
    assert to_multiset(store.table("spelled")) == to_multiset([("two",)])
    assert not spark.catalog.tableExists("numbers")


@pytest.mark.parametrize(
    ("steps", "complaint"),
    [
        (
            [StreamingTable("a", reads="b"), StreamingTable("b", reads="c")],
            "listed after",
        ),
        (
            [MaterializedView("a", reads="c"), StreamingTable("b", reads="a")],
            "cannot stream",
        ),
        (
            [StreamingTable("a", reads="c"), StreamingTable("A", reads="c")],
            "already taken",
        ),
        ([StreamingTable(AUDIT_TABLE, reads="c")], "already taken"),
    ],
)
def test_invalid_workflows_are_rejected(steps, complaint):
    with pytest.raises(ValueError, match=complaint):
        Workflow("unsound", steps)
