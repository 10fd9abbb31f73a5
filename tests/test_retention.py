import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from siltgate.operators import event_log, reports
from siltgate.plans import retention, users
from siltgate.sources.datasets import read_dataset
from siltgate.sources.literals import create_literal_df
from siltgate.sources.tables import AppendTable, SnapshotTable
from tests.comparing import to_multiset
from tests.support import run_with_crashes


def discard(folders):
    for folder in folders:
        shutil.rmtree(folder.removeprefix("file:"))


def create_table(store, name, df):
    table = SnapshotTable(store, name, df.schema, "")
    table.write(df)
    return table


def read_column_from_files(table, column) -> list:
    files = Path(table.store.location.removeprefix("file:"), table.name).rglob(
        "*.parquet"
    )
    return [
        value
        for file in files
        for value in pq.ParquetFile(file).read()[column].to_pylist()
    ]


def test_erasure_recovers_from_crashes_and_purges_user_from_all_files(spark, store):
    feed = [(1, "INSERT", 1), (1, "DELETE", 2), (1, "UPDATE", 2), (1, "UPDATE", None)]
    feed += [
        (2, "DELETE", 1),
        (2, "INSERT", 2),
        (3, "TRUNCATE", 9),
        (None, "DELETE", 9),
    ]
    feed = [(user_id, "name", "city", *change, None, 1) for user_id, *change in feed]
    feed = create_literal_df(spark, feed, f"{users.FILE_COLUMNS}, delivery int")
    changes_table = create_table(store, "feed", feed)
    visits_table = create_table(
        store,
        "visits",
        create_literal_df(spark, zip([1, 1, 2, None]), "visitor bigint"),
    )

    def run_erasure():
        return retention.erase_users(changes_table, {visits_table: "visitor"}, discard)

    assert run_with_crashes(run_erasure) == 2
    commits_before = [store.commits(name) for name in store.tables]
    assert run_erasure().collect() == [(1, 2, 4, 2)]
    assert [store.commits(name) for name in store.tables] == commits_before
    assert to_multiset(
        zip(read_column_from_files(changes_table, "user_id"))
    ) == to_multiset(zip([2, 2, 3, None]))
    assert to_multiset(
        zip(read_column_from_files(visits_table, "visitor"))
    ) == to_multiset(zip([2, None]))


def test_archival_recovers_from_crashes_and_retains_latest_updates(
    spark, store, sample_dir
):
    events_df = read_dataset(spark, sample_dir, "run_events")
    live_table = create_table(store, "live", events_df)
    archive_table = AppendTable(store, "old", events_df.schema, "")

    def run_archival():
        retention.archive_old_updates(
            live_table, archive_table, datetime(2026, 3, 1), discard
        )

    assert run_with_crashes(run_archival) == 1
    run_archival()
    assert len(archive_table.labels()) == 1
    assert to_multiset(live_table.read().union(archive_table.read())) == to_multiset(
        events_df
    )
    assert (
        len(read_column_from_files(live_table, "event_id")) == live_table.read().count()
    )
    before_df, after_df = map(
        reports.quality,
        map(event_log.of_latest_updates, (events_df, live_table.read())),
    )
    assert to_multiset(after_df) == to_multiset(before_df)
