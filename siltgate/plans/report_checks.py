"""Validate an externally generated report against its expected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from siltgate.functions.columns import union_all
from siltgate.operators import table_checks
from siltgate.operators.rules import Action, Rule
from siltgate.sources.datasets import dataset_files, read_dataset
from siltgate.sources.files import DELIVERY
from siltgate.sources.store import Store
from siltgate.streaming.audit import read_rule_counts
from siltgate.streaming.steps import Source, SummaryTable, TableCheck
from siltgate.streaming.summaries import Summary
from siltgate.streaming.workflow import Workflow

WORKFLOW = "report_checks"
RECORD_KEY, PRIMARY_KEY = ["record_key"], ["pk"]
TABLES = ("validation_copy", "report_rows")

FIRST_DELIVERY_SUMMARY = Summary(
    RECORD_KEY,
    minimums={
        "expected_delivery": "expected_delivery",
        "reported_delivery": "reported_delivery",
    },
    shown=[
        *RECORD_KEY,
        "expected_delivery",
        "reported_delivery",
        """CASE WHEN reported_delivery IS NULL THEN 'missing'
                WHEN reported_delivery > expected_delivery THEN 'late'
                ELSE 'on_time' END AS status""",
    ],
    shown_when="expected_delivery IS NOT NULL",
)


def check_report(
    store: Store, expected: Source, report: Source, action: Action = Action.WARN
) -> Store:
    """Check the report for completeness and primary key uniqueness, and record the results."""
    completeness_check = TableCheck(
        "report_compare_tests",
        reads=[expected, report],
        query=lambda *dfs: table_checks.match_counts(*dfs, RECORD_KEY),
        rules=[Rule("no_missing_records", "matched", action)],
        weight="records",
    )
    uniqueness_check = TableCheck(
        "report_pk_tests",
        reads=report,
        query=lambda df: table_checks.key_counts(df, PRIMARY_KEY),
        rules=[Rule("unique_pk", "num_entries = 1", action)],
    )
    return Workflow(WORKFLOW, [completeness_check, uniqueness_check]).run(store)


def track_completeness(store: Store, expected: Source, report: Source) -> DataFrame:
    """Incrementally track which expected records have arrived in the report.

    Only each key's first delivery per source is stored, so either source can lag by any amount,
    and duplicate keys do not fan out as they would in a stream-stream join.
    """

    def union_key_deliveries(expected_df: DataFrame, report_df: DataFrame) -> DataFrame:
        inputs = {"expected_delivery": expected_df, "reported_delivery": report_df}
        dfs = (
            df.select(*RECORD_KEY, col(DELIVERY).alias(name))
            for name, df in inputs.items()
        )
        return union_all(dfs).dropna(subset=RECORD_KEY)

    table = SummaryTable(
        "record_status",
        reads=[expected, report],
        query=union_key_deliveries,
        summary=FIRST_DELIVERY_SUMMARY,
        comment="Whether each expected record came on time, came late or is missing.",
    )
    return Workflow(WORKFLOW, [table]).run(store).table(table.name)


def report_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passed and failed records for the completeness and primary key checks."""
    sources = (dataset_files(data_dir, name) for name in TABLES)
    counts = read_rule_counts(check_report(Store.scratch(spark, WORKFLOW), *sources))
    return counts.select("dataset", "expectation", "passed_records", "failed_records")


def report_missing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected records that are missing from the report."""
    expected, report = (read_dataset(spark, data_dir, name) for name in TABLES)
    return table_checks.find_missing_records(expected, report, RECORD_KEY)


def report_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate primary keys, distinguishing exact duplicates from conflicting rows."""
    report = read_dataset(spark, data_dir, "report_rows")
    return table_checks.find_duplicate_keys(
        report, PRIMARY_KEY, ["record_key", "amount_cents"]
    )


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys whose row counts or amounts differ between the report and its validation copy."""
    expected, report = (read_dataset(spark, data_dir, name) for name in TABLES)
    return table_checks.reconcile(
        expected, report, RECORD_KEY, "amount_cents"
    ).withColumnsRenamed(
        {"expected_amount": "expected_cents", "reported_amount": "reported_cents"}
    )
