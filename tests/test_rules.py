import pytest
from pyspark import TaskContext

from siltgate import Action, InvalidRule, Rule, RuleSet, RuleViolation
from siltgate.sources.literals import create_literal_df
from siltgate.streaming.audit import AuditLog, read_rule_counts
from siltgate.streaming.gate import QualityGate
from siltgate.streaming.replay import replay_quarantine
from tests.comparing import to_multiset
from tests.support import run_with_crashes

COLUMNS = "n int, note string, delivery int"
POSITIVE = Rule("positive", "n > 0")
NOTED = Rule("has note", "note IS NOT NULL")


@pytest.fixture
def batch(spark):
    return lambda *rows: create_literal_df(spark, rows, COLUMNS)


@pytest.fixture
def gate(store, batch):
    return lambda *rules: QualityGate(
        AuditLog(store, "job"), "target", batch(), RuleSet(rules), ""
    )


def counts(store, *columns):
    return to_multiset(
        read_rule_counts(store).select(*columns, "passed_records", "failed_records")
    )


def test_duplicate_rule_name_is_rejected():
    with pytest.raises(ValueError, match="twice"):
        RuleSet.of([("twice", "n > 0"), ("twice", "n > 1")])


@pytest.mark.parametrize("condition", ["missing > 0", "n >", "n + 1", "count(*) > 0"])
def test_invalid_predicate_error_includes_rule_name(gate, condition):
    with pytest.raises(InvalidRule, match="faulty"):
        gate(POSITIVE, Rule("faulty", condition))


def test_all_rules_evaluate_all_rows_and_treat_null_as_violation(store, gate, batch):
    quality_gate = gate(NOTED, POSITIVE.on_violation(Action.DROP))
    df = batch((1, None, 1), (None, None, 1), (0, "a", 1), (2, "", 1))
    quality_gate.publish(df, "once")
    quality_gate.publish(df, "once")
    assert to_multiset(quality_gate.table.read()) == to_multiset(
        [(1, None, 1), (2, "", 1)]
    )
    assert counts(store, "expectation") == to_multiset(
        [("has note", 2, 2), ("positive", 2, 2)]
    )


@pytest.mark.parametrize("rows", [[], [(1, "a", 1)]])
def test_counts_are_recorded_when_output_is_empty(store, gate, batch, rows):
    gate(Rule("never", "false", Action.DROP)).publish(batch(*rows), "once")
    assert counts(store) == to_multiset([(0, len(rows))])


def test_task_retry_does_not_duplicate_counts_or_rows(spark, store, gate):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(0, 60_000, 1, 2).selectExpr(
        "int(id) AS n", "'' AS note", "1 AS delivery"
    )
    quality_gate = gate(POSITIVE.on_violation(Action.DROP))
    quality_gate.publish(df.mapInArrow(fail_first_attempt, COLUMNS), "once")
    assert counts(store) == to_multiset([(59_999, 1)])
    assert quality_gate.table.read().count() == 59_999


def test_rejected_batch_reports_all_violated_rules_and_publishes_nothing(
    store, gate, batch
):
    rules = RuleSet([POSITIVE, NOTED, Rule("small", "n < 9")]).on_violation(Action.FAIL)
    quality_gate = gate(*rules, Rule("even", "n % 2 = 0", Action.QUARANTINE))
    quality_gate.publish(batch((2, "a", 1)), "good")
    with pytest.raises(RuleViolation, match="has note, positive$") as exc_info:
        quality_gate.publish(batch((4, "b", 2), (-1, None, 2)), "bad")
    assert exc_info.value.broken_rules == ["has note", "positive"]
    assert to_multiset(quality_gate.table.read()) == to_multiset([(2, "a", 1)])
    assert quality_gate.quarantine.read().isEmpty()
    assert ("failed", "positive", 1, 1) in counts(store, "status", "expectation")


@pytest.mark.parametrize(
    ("independent", "published"), [(False, {None, 2}), (True, {None, 2, 10})]
)
def test_rejected_delivery_blocks_later_deliveries_unless_independent(
    gate, batch, independent, published
):
    quality_gate = gate(POSITIVE.on_violation(Action.FAIL))
    df = batch((1, "", 10), (1, "", 9), (0, "", 9), (1, "", 2), (1, "", None))
    for _ in range(2):
        with pytest.raises(RuleViolation, match="delivery 9 breaks positive"):
            quality_gate.publish_deliveries(df, independent=independent)
        assert to_multiset(quality_gate.table.read().select("delivery")) == to_multiset(
            zip(published)
        )


def test_published_deliveries_are_not_revalidated_against_new_rules(store, gate, batch):
    gate(POSITIVE).publish_deliveries(batch((0, "", 1)))
    strict_gate = gate(POSITIVE.on_violation(Action.FAIL))
    assert strict_gate.publish_deliveries(
        batch((0, "", 1), (1, "", 2)), expected=[3]
    ) == {1, 2, 3}
    assert counts(store, "delivery") == to_multiset([(1, 0, 1), (2, 1, 0), (3, 0, 0)])


def test_replay_moves_repaired_rows_exactly_once_despite_crashes(store, gate, batch):
    rules = RuleSet([POSITIVE, NOTED]).on_violation(Action.QUARANTINE)
    df = batch((1, "clean", 1), (2, None, 1), (2, None, 1), (0, None, 1))

    def replay():
        return replay_quarantine(
            gate(*rules),
            lambda quarantined_df, _: quarantined_df.fillna("mended", ["note"]),
        )

    assert run_with_crashes(lambda: gate(*rules).publish(df, "load")) == 1
    assert run_with_crashes(replay) == 2
    assert replay().isEmpty()
    gate(*rules).publish(df, "load")
    assert to_multiset(store.table("target")) == to_multiset(
        [(1, "clean", 1), (2, "mended", 1), (2, "mended", 1)]
    )
    assert to_multiset(store.table("target_quarantine")) == to_multiset(
        [(0, None, 1, "positive,has note")]
    )
    assert counts(store, "expectation") == to_multiset(
        [("positive", 3, 1), ("has note", 1, 3)]
    )
