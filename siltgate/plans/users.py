"""CDC pipelines for the user table: current state (SCD1), history (SCD2) and feed quality."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import StructType

from siltgate.functions.columns import is_true, total, union_all
from siltgate.operators import feed_checks
from siltgate.operators.changes import DELETED, SEQUENCE, ChangeFeed
from siltgate.operators.rules import Action, Rule
from siltgate.sources.datasets import dataset_files, read_dataset
from siltgate.sources.files import DELIVERY, Files
from siltgate.sources.literals import create_literal_df
from siltgate.sources.scratch import leaving_nothing
from siltgate.sources.store import Store
from siltgate.sources.tables import AppendTable, replace_table
from siltgate.streaming.deliveries import for_each_new_delivery
from siltgate.streaming.drain import drain
from siltgate.streaming.steps import (
    CurrentTable,
    HistoryTable,
    Source,
    Step,
    StreamingTable,
)
from siltgate.streaming.summaries import Summary, SummaryTarget
from siltgate.streaming.targets import CurrentTarget
from siltgate.streaming.workflow import Workflow

WORKFLOW = "users"
CHANGES = "users_cdc"
CURRENT = "target_scd1"
HISTORY = "target_scd2"
FILE_COLUMNS = (
    "user_id bigint, user_name string, city string, operation string, sequence_num bigint, "
    "changed_at timestamp_ntz"
)
OPERATIONS = ("INSERT", "UPDATE", "DELETE", "TRUNCATE")
FEED = ChangeFeed(
    keys=["user_id"],
    sequence_by="sequence_num",
    delete_when="operation = 'DELETE'",
    truncate_when="operation = 'TRUNCATE'",
    leave_out=["operation", "sequence_num", "changed_at", DELIVERY],
)


def change_files(
    source: str, columns: str = FILE_COLUMNS, options: Mapping[str, str] | None = None
) -> Files:
    """Define a CSV source of changes, typed so that sequence numbers compare numerically."""
    return Files(
        "change_files", source, "csv", columns, numbered=True, options=options or {}
    )


def current_table(name: str = CURRENT, feed: ChangeFeed = FEED) -> CurrentTable:
    return CurrentTable(name, reads=CHANGES, feed=feed, comment="The current users.")


def history_table(name: str = HISTORY, feed: ChangeFeed = FEED) -> HistoryTable:
    return HistoryTable(
        name, reads=CHANGES, feed=feed, comment="All versions of all users."
    )


def build_user_workflow(changes: Source, *targets: Step) -> Workflow:
    """Build a workflow that ingests the feed once and tracks progress separately per target."""
    ingest = StreamingTable(
        CHANGES, reads=changes, comment="Every change to a user, as it came."
    )
    return Workflow(WORKFLOW, [ingest, *targets])


def run_current_users_job(
    spark: SparkSession,
    source: str,
    storage: str,
    target: str = CURRENT,
    feed: ChangeFeed = FEED,
    columns: str = FILE_COLUMNS,
    options: Mapping[str, str] | None = None,
) -> Store:
    """Merge new CSV changes from ``source`` into ``target``, an SCD1 table of current users.

    ``columns`` is the DDL schema of the files. Its column order determines how ties are broken.
    """
    table = current_table(target, _exclude_delivery_column(feed))
    return build_user_workflow(change_files(source, columns, options), table).run(
        Store(spark, storage)
    )


def run_user_history_job(
    spark: SparkSession,
    source: str,
    storage: str,
    target: str = HISTORY,
    feed: ChangeFeed = FEED,
    columns: str = FILE_COLUMNS,
    options: Mapping[str, str] | None = None,
) -> Store:
    """Like :func:`run_current_users_job`, but ``target`` is an SCD2 table of all user versions."""
    table = history_table(target, _exclude_delivery_column(feed))
    return build_user_workflow(change_files(source, columns, options), table).run(
        Store(spark, storage)
    )


def upsert_validated_users(store: Store, changes: Source) -> DataFrame:
    """Merge new changes into the current users, quarantining upserts with a null name or city."""
    is_delete_or_truncate = is_true(FEED.delete_when) | FEED.is_truncate()
    is_complete = col("user_name").isNotNull() & col("city").isNotNull()
    validated = StreamingTable(
        "checked_changes",
        reads=changes,
        rules=[
            Rule(
                "complete_upsert",
                is_delete_or_truncate | is_complete,
                Action.QUARANTINE,
            )
        ],
        comment="Changes that cannot overwrite a value with null.",
    )
    current = replace(current_table(), reads=validated.name)
    return Workflow(WORKFLOW, [validated, current]).run(store).table(CURRENT)


def update_users_per_city(store: Store, changes: Files) -> DataFrame:
    """Merge new changes into the current users, and incrementally update the count per city.

    Each batch's pre-images are subtracted and its post-images added, so city changes,
    deletes and truncates need no special handling.
    """
    new_changes = changes.arrivals(store, CURRENT)
    users = CurrentTarget(store, CURRENT, new_changes.like, FEED, "The current users.")

    def with_weight(df: DataFrame, weight: int) -> DataFrame:
        return df.select("city", lit(weight).alias("weight"))

    summary = Summary(
        ["city"], sums={"live_users": "weight"}, shown_when="live_users > 0"
    )
    template = with_weight(users.table.read(), 1)
    comment = "The number of current users in each city."
    cities = SummaryTarget(
        store, "users_per_city", template, summary, comment, owner=users.table
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        users.merge(batch, label)
        before, after = users.before_and_after(label)
        cities.merge(union_all([with_weight(before, -1), with_weight(after, 1)]), label)

    drain(new_changes, users.table, process_batch)
    return cities.table.read()


def publish_net_changes(store: Store, changes: DataFrame) -> DataFrame:
    """Merge each new delivery into the current users, and publish its net changes downstream."""
    users = CurrentTarget(store, CURRENT, changes, FEED, "The current users.")
    columns = "delivery int, user_id bigint, change_type string, user_name string, city string"
    schema = StructType.fromDDL(columns)
    comment = "What each delivery changed in the users."
    published = AppendTable(
        store, "user_net_changes", schema, comment, owner=users.table
    )

    def process_delivery(delivery: DataFrame, label: str) -> None:
        users.merge(delivery, label)
        published.write(
            users.net_changes(label).withColumn(DELIVERY, lit(int(label))), label
        )

    for_each_new_delivery(changes, published, process_delivery)
    return published.read()


def rebuild_current_users(
    store: Store, changes: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Rebuild ``current_users`` from the full feed plus manual corrections.

    The corrections are exposed to SQL users as the temporary view ``user_corrections``.
    """
    corrections.createOrReplaceTempView("user_corrections")
    corrected = union_all([changes, store.spark.table("user_corrections")])
    return replace_table(
        store, "current_users", FEED.current(corrected), "The current users."
    )


def reconcile_targets(current: DataFrame, history: DataFrame) -> DataFrame:
    """Reconcile the SCD1 and SCD2 targets.

    For each user in ``history``, return the version count, whether a version is open, and whether
    the user is in ``current``.
    """
    versions = history.select("user_id", col("valid_to").isNull().alias("open"))
    return (
        union_all([versions, current.select("user_id", lit(True).alias("current"))])
        .groupBy("user_id")
        .agg(
            count("open").alias("versions"),
            F.max("open").alias("open_in_history"),
            (count("current") > 0).alias("in_current"),
        )
        .filter("versions > 0")
    )


def compact_feed(changes: DataFrame) -> DataFrame:
    """Compact the feed to each user's latest upsert or delete, plus the latest truncate.

    This is the smallest feed that yields the same current users, regardless of later changes.
    """
    feed = replace(
        FEED, leave_out=[name for name in FEED.leave_out if name in changes.columns]
    )
    truncates = feed.truncates(changes)
    is_upsert = ~col(DELETED)
    latest_changes = feed.latest(feed.changes(changes), truncates).select(
        "user_id",
        *(when(is_upsert, col(name)).alias(name) for name in ("user_name", "city")),
        when(is_upsert, "UPSERT").otherwise("DELETE").alias("operation"),
        col(SEQUENCE).alias("sequence_num"),
    )
    operation = lit("TRUNCATE").alias("operation")
    latest_truncate = truncates.groupBy(operation).agg(
        F.max(SEQUENCE).alias("sequence_num")
    )
    return union_all([latest_changes, latest_truncate])


def current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current users from the full feed in one batch, e.g. for a backfill."""
    return FEED.current(read_dataset(spark, data_dir, "user_changes"))


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SCD2 user history from the full feed in one batch, e.g. for a backfill."""
    return FEED.history(read_dataset(spark, data_dir, "user_changes"))


def scd1_validated_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current users after quarantining incomplete upserts."""
    changes = dataset_files(data_dir, "user_changes")
    return upsert_validated_users(Store.scratch(spark, WORKFLOW), changes)


def scd1_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net inserts, updates and deletes for each delivery."""
    changes = read_dataset(spark, data_dir, "user_changes")
    return publish_net_changes(Store.scratch(spark, WORKFLOW), changes)


def scd2_as_of_snapshot(
    spark: SparkSession, data_dir: str, sequence: int = 40_000_000_000
) -> DataFrame:
    """Return a snapshot of the user table as of ``sequence``."""
    return FEED.history_at(read_dataset(spark, data_dir, "user_changes"), sequence)


def scd2_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's SCD2 city history; a name change alone does not create a version."""
    return FEED.tracked_history(read_dataset(spark, data_dir, "user_changes"), ["city"])


def scd_both_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both SCD targets from one stream and reconcile them. Only truncates make them differ."""
    changes = dataset_files(data_dir, "user_changes")
    workflow = build_user_workflow(changes, current_table(), history_table())
    store = workflow.run(Store.scratch(spark, WORKFLOW))
    return reconcile_targets(store.table(CURRENT), store.table(HISTORY))


def stream_users_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of current users in each city."""
    changes = dataset_files(data_dir, "user_changes")
    return update_users_per_city(Store.scratch(spark, WORKFLOW), changes)


def change_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rows that fail the feed checks to an audit table, and count them by problem type."""
    compare_cols = ["user_id", "sequence_num", "operation", "user_name", "city"]
    changes = read_dataset(spark, data_dir, "user_changes")
    with leaving_nothing(spark):
        problems = replace_table(
            Store.scratch(spark, WORKFLOW),
            "change_problems",
            feed_checks.find_feed_problems(
                changes, FEED, compare_cols, col("operation").isin(*OPERATIONS)
            ),
            "Offending changes, with their problem and the number of rows concerned.",
        )
    problem_types = create_literal_df(
        spark, zip(feed_checks.PROBLEM_TYPES), "problem string"
    )
    by_problem = union_all([problems, problem_types]).groupBy("problem")
    return by_problem.agg(total("row_count").alias("row_count"))


def change_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-order change count, affected user count and maximum lag per delivery."""
    lateness = feed_checks.summarize_late_changes(
        read_dataset(spark, data_dir, "user_changes"), FEED
    )
    return lateness.withColumnRenamed("late_keys", "late_users")


def change_feed_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted feed with only what is needed to rebuild users and reject late changes."""
    compacted = compact_feed(read_dataset(spark, data_dir, "user_changes"))
    comment = "The changes that still matter."
    return replace_table(
        Store.scratch(spark, WORKFLOW), "compacted_changes", compacted, comment
    )


def _exclude_delivery_column(feed: ChangeFeed) -> ChangeFeed:
    """Exclude the delivery column, which ingestion adds and a custom feed would not account for."""
    return replace(feed, leave_out=[*feed.leave_out, DELIVERY])
