"""Data retention jobs: erase deleted users and archive old events.

Both jobs first persist what will be deleted, labeled with the source table version, and then
rewrite the tables from that record. This lets the next run complete an interrupted one.

The library never deletes files from a caller-provided store. Folders that still contain deleted
rows are passed to ``discard``, a callback supplied by the storage owner.
"""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from siltgate.functions.columns import quoted, total, union_all
from siltgate.operators import event_log
from siltgate.operators.changes import DELETED, SEQUENCE, ChangeFeed
from siltgate.operators.event_log import UPDATE
from siltgate.operators.joins import join_lookup
from siltgate.plans.users import FEED
from siltgate.sources.datasets import read_dataset
from siltgate.sources.scratch import leaving_nothing, materialize
from siltgate.sources.store import Store
from siltgate.sources.tables import AppendTable, SnapshotTable

DiscardCallback = Callable[[list[str]], object]
ERASURE_LOG = "erasure_log"


def erase_users(
    changes: SnapshotTable,
    related_tables: Mapping[SnapshotTable, str],
    discard: DiscardCallback,
    feed: ChangeFeed = FEED,
) -> DataFrame:
    """Delete all rows for users whose latest change is a delete, and return the erasure log.

    ``related_tables`` maps each additional table to its user key column. The log contains the user
    key, ``deleted_sequence``, and a ``<table>_removed`` count of rows deleted from each table.
    """
    (user_key,), label = feed.keys, f"erasure.{changes.version}"
    # Rewrite the changes table last, since its state indicates whether the run completed.
    tables = {**related_tables, changes: user_key}
    erasures = _build_erasure_log(changes, {changes: user_key, **related_tables}, feed)
    log = AppendTable(
        changes.store, ERASURE_LOG, erasures.schema, "Erased users and their rows."
    )
    with leaving_nothing(changes.store.spark):
        if log.holds(label) or _append_if_not_empty(log, erasures, label):
            for table, column in tables.items():
                keys = log.read_batches([label]).select(
                    col(quoted(user_key)).alias(column)
                )
                _delete_by_keys(table, keys, label)
    discard([folder for table in tables for folder in table.superseded_folders()])
    return log.read()


def archive_old_updates(
    live: SnapshotTable,
    archive: AppendTable,
    cutoff: datetime,
    discard: DiscardCallback,
) -> None:
    """Move events before ``cutoff`` from the live log to the archive, without splitting updates.

    An update is retained if it has an event at or after the cutoff, or contains its workflow's
    latest ``create_update`` event, so reports on the latest update are unaffected. Events that do
    not belong to an update are evaluated individually.
    """
    with leaving_nothing(live.store.spark):
        _delete_archived_events(live, archive)
        if _append_if_not_empty(
            archive, _expired_events(live.read(), cutoff), _archive_label(live)
        ):
            _delete_archived_events(live, archive)
    discard(live.superseded_folders())


def erase_deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted users from copies of the changes and page hits, and return the erasure log."""
    store = Store.scratch(spark, "erasure")
    changes = _stored(store, "changes", read_dataset(spark, data_dir, "user_changes"))
    hits = _stored(store, "hits", read_dataset(spark, data_dir, "page_hits"))
    return erase_users(changes, {hits: "user_id"}, lambda _: store.discard_superseded())


def event_log_retention(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2026, 3, 1)
) -> DataFrame:
    """Copy the event log, archive old updates, and count live and archived events per workflow."""
    store = Store.scratch(spark, "retention")
    live = _stored(store, "live_events", read_dataset(spark, data_dir, "run_events"))
    archive = AppendTable(
        store, "archived_events", live.schema, "Events of old updates."
    )
    archive_old_updates(live, archive, cutoff, lambda _: store.discard_superseded())

    live_events = event_log.flatten(live.read()).select("workflow_id", "event_time")
    archived_counts = event_log.flatten(archive.read()).groupBy(*UPDATE).count()
    is_update = col("workflow_id").isNotNull() & col("update_id").isNotNull()
    return (
        union_all([live_events, archived_counts])
        .groupBy("workflow_id")
        .agg(
            count("event_time").alias("live_events"),
            total("count").alias("archived_events"),
            count_if(is_update).alias("archived_updates"),
            F.min("event_time").alias("oldest_live_time"),
        )
    )


def _stored(store: Store, name: str, df: DataFrame) -> SnapshotTable:
    table = SnapshotTable(store, name, df.schema, "A copy of a given table.")
    table.write(df)
    return table


def _build_erasure_log(
    changes: SnapshotTable, tables: Mapping[SnapshotTable, str], feed: ChangeFeed
) -> DataFrame:
    """Count each deleted user's rows per table.

    Uses one aggregation over all tables, so hot keys are partially aggregated before the shuffle.
    """
    (user_key,), count_cols = feed.keys, {
        f"{table.name}_removed": table for table in tables
    }
    change_state = struct(SEQUENCE, DELETED).alias("last")
    user_states = feed.changes(changes.read()).select(quoted(user_key), change_state)
    indicator_dfs = (
        table.read().select(
            col(quoted(tables[table])).alias(user_key), lit(1).alias(name)
        )
        for name, table in count_cols.items()
    )
    return (
        union_all([user_states, *indicator_dfs])
        .groupBy(quoted(user_key))
        .agg(
            F.max("last").alias("last"),
            *(count(name).alias(name) for name in count_cols),
        )
        .filter(f"last.{DELETED}")
        .select(
            quoted(user_key),
            col("last")[SEQUENCE].alias("deleted_sequence"),
            *count_cols,
        )
    )


def _expired_events(events: DataFrame, cutoff: datetime) -> DataFrame:
    # Events outside an update are keyed by event ID. Struct fields are compared null-safely.
    in_update = col("workflow_id").isNotNull() & col("update_id").isNotNull()
    join_key = struct(*UPDATE, when(~in_update, col("event_id")).alias("alone")).alias(
        "_unit"
    )
    is_old = col("event_time") < lit(cutoff.isoformat()).cast("timestamp_ntz")
    flattened = events.select("*", "origin.workflow_id", "origin.update_id")
    retained = flattened.filter(~is_old & in_update).select(join_key)
    retained = retained.union(
        event_log.get_latest_updates(events).select(join_key)
    ).distinct()
    old_events = flattened.filter(is_old).select(*events.columns, join_key)
    return join_lookup(old_events, retained, ["_unit"], "anti").drop("_unit")


def _archive_label(live: SnapshotTable) -> str:
    return f"{live.name}.{live.version}"


def _delete_archived_events(live: SnapshotTable, archive: AppendTable) -> None:
    if archive.holds(label := _archive_label(live)):
        _delete_by_keys(live, archive.read_batches([label]).select("event_id"), label)


def _append_if_not_empty(table: AppendTable, df: DataFrame, label: str) -> bool:
    if not (df := materialize(df)).isEmpty():
        table.write(df, label)
    return table.holds(label)


def _delete_by_keys(table: SnapshotTable, keys: DataFrame, label: str) -> None:
    if not table.holds(label):
        table.write(join_lookup(table.read(), keys, keys.columns, "anti"), label)
