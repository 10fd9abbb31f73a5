"""Page view pipelines that apply data quality rules with each violation action."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from siltgate.functions.times import start_of_hour
from siltgate.operators import event_log
from siltgate.operators.joins import join_lookup
from siltgate.operators.profiling import null_rate_drift, sampled_failure_rates
from siltgate.operators.rules import Action, Rule, RuleSet, required
from siltgate.sources.datasets import dataset_files, read_dataset
from siltgate.sources.files import DELIVERY
from siltgate.sources.store import Store
from siltgate.streaming.audit import AUDIT_TABLE, AuditLog, read_rule_counts
from siltgate.streaming.gate import QualityGate
from siltgate.streaming.replay import replay_quarantine
from siltgate.streaming.steps import DistinctTable, Source, StreamingTable, SummaryTable
from siltgate.streaming.summaries import Summary
from siltgate.streaming.workflow import Workflow, refusals_logged

WORKFLOW, TARGET = "hits", "page_hits"

# Quality rules for hits. A timestamp at or before the cutoff indicates a clock reset.
VALID_TIMESTAMP = Rule(
    "valid timestamp", "hit_time > TIMESTAMP_NTZ '2012-01-01 00:00:00'"
)
VALID_COUNT = Rule("valid_count", "hit_count > 0")
VALID_PAGE = required("valid_current_page", "current_page_id", "current_page_title")
COUNT_AND_PAGE = RuleSet([VALID_COUNT, VALID_PAGE])
ALL_RULES = RuleSet([VALID_TIMESTAMP, VALID_COUNT, VALID_PAGE])


def publish_hits(
    store: Store, hits: DataFrame, rules: RuleSet, label: str
) -> QualityGate:
    """Publish ``hits`` as one batch and record the rule counts. Idempotent per ``label``."""
    with AuditLog(store, WORKFLOW) as audit:
        gate = QualityGate(
            audit, TARGET, hits, rules, "Page views that the rules let through."
        )
        gate.publish(hits, label)
    return gate


def publish_hit_deliveries(store: Store, hits: DataFrame, rules: RuleSet) -> None:
    """Publish each new delivery of ``hits`` independently; raise if any was rejected."""
    with AuditLog(store, WORKFLOW) as audit:
        gate = QualityGate(
            audit, TARGET, hits, rules, "Page views that the rules let through."
        )
        gate.publish_deliveries(hits, independent=True)


def split_hits(store: Store, hits: Source) -> Store:
    """Append new valid hits to ``clean_hits`` and invalid ones to ``clean_hits_quarantine``."""
    clean_table = StreamingTable(
        "clean_hits",
        reads=hits,
        rules=ALL_RULES.on_violation(Action.QUARANTINE),
        comment="Page views with a plausible time, a positive count and a known page.",
    )
    return Workflow(WORKFLOW, [clean_table]).run(store)


def audit_hit_updates(store: Store, hits: DataFrame) -> None:
    """Process each new delivery as update ``u<delivery>`` of two chained, audited datasets."""
    lineage = {"hits_checked": ["page_hits"], "hits_counted": ["hits_checked"]}
    drop_rules = RuleSet([VALID_PAGE.on_violation(Action.DROP)])
    warn_rules = RuleSet([VALID_COUNT])
    with AuditLog(store, WORKFLOW, lineage, run_id="u") as audit:
        page_gate = QualityGate(
            audit, "hits_checked", hits, drop_rules, "Page views of a known page."
        )
        count_gate = QualityGate(
            audit, "hits_counted", hits, warn_rules, "The same, with bad counts noted."
        )
        deliveries = page_gate.publish_deliveries(hits)
        count_gate.publish_deliveries(page_gate.table.read(), expected=deliveries)


def keep_distinct_hits(store: Store, hits: Source) -> DataFrame:
    """Incrementally deduplicate hits into ``distinct_hits``, keeping the first occurrence."""
    table = DistinctTable("distinct_hits", reads=hits, comment="Each page view, once.")
    return Workflow(WORKFLOW, [table]).run(store).table(table.name)


def keep_hourly_rule_metrics(store: Store, hits: Source) -> DataFrame:
    """Incrementally update hourly rule violation counts, including all late-arriving hits."""
    metric_conditions = {
        "input_rows": lit(True),
        "failed_count": ~VALID_COUNT.holds(),
        "failed_page": ~VALID_PAGE.holds(),
        "clean_rows": COUNT_AND_PAGE.all_hold(),
    }
    table = SummaryTable(
        "hourly_rule_metrics",
        reads=hits,
        query=lambda df: df.withColumn("hour_start", start_of_hour(col("hit_time"))),
        summary=Summary(
            ["hour_start"],
            sums={
                name: condition.cast("bigint")
                for name, condition in metric_conditions.items()
            },
        ),
        comment="Page views and rule violations per hour.",
    )
    return Workflow(WORKFLOW, [table]).run(store).table(table.name)


def fill_missing_titles(waiting: DataFrame, clean: DataFrame) -> DataFrame:
    """Fill null titles in ``waiting`` with the page's most frequent title in ``clean``.

    Ties are broken by title in ascending order.
    """
    page_col = "current_page_id"
    title_col = "current_page_title"
    most_common_titles = (
        clean.groupBy(page_col, title_col)
        .agg((-count("*")).alias("rarity"))
        .groupBy(page_col)
        .agg(F.min(struct("rarity", title_col))[title_col].alias("usual_title"))
    )
    joined_df = join_lookup(waiting, most_common_titles, [page_col], "left")
    return joined_df.withColumn(title_col, coalesce(title_col, "usual_title")).select(
        *waiting.columns
    )


def expect_warn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all hits and count invalid timestamps per delivery."""
    return _delivery_outcomes(spark, data_dir, RuleSet([VALID_TIMESTAMP])).select(
        DELIVERY, "expectation", "passed_records", "failed_records", "published_rows"
    )


def expect_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hits that have a page ID and title; drop and count the rest."""
    rules = RuleSet([VALID_PAGE.on_violation(Action.DROP)])
    return _publish_all_hits(spark, data_dir, rules).table.read()


def expect_fail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject any delivery that contains a hit without a positive count."""
    rules = RuleSet([VALID_COUNT.on_violation(Action.FAIL)])
    return _delivery_outcomes(spark, data_dir, rules).select(
        DELIVERY, "input_rows", "failed_records", "status", "published_rows"
    )


def expect_all_warn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all hits and count passed and failed records for each rule in a rule set."""
    counts = read_rule_counts(
        _publish_all_hits(spark, data_dir, COUNT_AND_PAGE).table.store
    )
    return counts.select("dataset", "expectation", "passed_records", "failed_records")


def expect_all_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hits that pass every rule in a rule set."""
    return _publish_all_hits(
        spark, data_dir, COUNT_AND_PAGE.on_violation(Action.DROP)
    ).table.read()


def expect_all_fail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject deliveries that violate any rule in a rule set, and list the failed rules."""
    failed_rules = collect_list(when(col("failed_records") > 0, col("expectation")))
    return (
        _delivery_outcomes(spark, data_dir, COUNT_AND_PAGE.on_violation(Action.FAIL))
        .groupBy(DELIVERY, "input_rows", "failed_rows")
        .agg(
            array_join(sort_array(failed_rules), ",").alias("broken_rules"),
            F.max("published_rows").alias("published_rows"),
        )
    )


def expect_mixed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warn on invalid timestamps, drop hits with invalid pages and fail on invalid counts.

    Each rule is evaluated against all input rows.
    """
    rules = [
        VALID_TIMESTAMP,
        VALID_PAGE.on_violation(Action.DROP),
        VALID_COUNT.on_violation(Action.FAIL),
    ]
    return _delivery_outcomes(spark, data_dir, RuleSet(rules)).select(
        DELIVERY,
        "expectation",
        "action",
        "passed_records",
        "failed_records",
        "published_rows",
    )


def quarantine_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid hits and return them with the rules they failed."""
    store = split_hits(
        Store.scratch(spark, WORKFLOW), dataset_files(data_dir, "page_hits")
    )
    return store.table("clean_hits_quarantine")


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined hits after filling missing titles, and return those that now pass."""
    gate = _publish_all_hits(
        spark, data_dir, COUNT_AND_PAGE.on_violation(Action.QUARANTINE)
    )
    return replay_quarantine(gate, fill_missing_titles)


def record_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lineage and rule counts per update and dataset, read back from the audit table."""
    store = Store.scratch(spark, WORKFLOW)
    audit_hit_updates(store, read_dataset(spark, data_dir, "page_hits"))
    definitions = event_log.get_payloads(store.table(AUDIT_TABLE), "flow_definition")
    inputs = event_log.extract_dependencies(definitions).withColumnRenamed(
        "output_dataset", "dataset"
    )
    return inputs.join(read_rule_counts(store), ["update_id", "dataset"]).select(
        "update_id",
        "dataset",
        "input_dataset",
        "expectation",
        col("passed_records").alias("passing_records"),
        col("failed_records").alias("failing_records"),
    )


def stream_dedupe_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated hits, each with the first delivery it appeared in."""
    return keep_distinct_hits(
        Store.scratch(spark, WORKFLOW), dataset_files(data_dir, "page_hits")
    )


def stream_hourly_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and rule violations per event-time hour."""
    hits = dataset_files(data_dir, "page_hits")
    return keep_hourly_rule_metrics(Store.scratch(spark, WORKFLOW), hits)


def sampled_rule_rates(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate each rule's failure rate from a sample of the hits."""
    hits = read_dataset(spark, data_dir, "page_hits")
    return sampled_failure_rates(hits, ALL_RULES, fraction, seed)


def delivery_null_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag deliveries where a column's null rate drifts significantly from earlier deliveries."""
    return null_rate_drift(read_dataset(spark, data_dir, "page_hits"))


def _publish_all_hits(
    spark: SparkSession, data_dir: str, rules: RuleSet
) -> QualityGate:
    hits = read_dataset(spark, data_dir, "page_hits")
    return publish_hits(Store.scratch(spark, WORKFLOW), hits, rules, label="all")


def _delivery_outcomes(spark: SparkSession, data_dir: str, rules: RuleSet) -> DataFrame:
    """Return audit counts per delivery and rule, with the row count actually in the target."""
    store = Store.scratch(spark, WORKFLOW)
    with refusals_logged():
        publish_hit_deliveries(store, read_dataset(spark, data_dir, "page_hits"), rules)
    published_counts = (
        store.table(TARGET).groupBy(DELIVERY).agg(count("*").alias("published_rows"))
    )
    return (
        read_rule_counts(store)
        .join(published_counts, DELIVERY, "left")
        .fillna(0, ["published_rows"])
    )
