import os
import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from siltgate import Store, Summary
from siltgate.sources import keyed_table
from siltgate.sources.scratch import (
    leaving_nothing,
    materialize,
    scratch_root,
    workspace,
)
from siltgate.sources.tables import AppendTable, SnapshotTable
from siltgate.streaming.summaries import SummaryTarget
from tests.support import get_physical_plan


def ids(rows) -> list[int]:
    return sorted(row.id for row in rows.collect())


def test_append_is_idempotent_per_label(spark, store):
    table = AppendTable(store, "numbers", spark.range(0).schema, "It's a comment.")
    assert ids(table.read()) == []
    table.write(spark.range(2), "first")
    table.write(spark.range(9), "first")
    table.write(spark.range(1), "second")
    assert ids(table.read()) == [0, 0, 1]
    assert (
        spark.catalog.getTable(store.identifier("numbers")).description
        == "It's a comment."
    )


@pytest.mark.parametrize("kind", [AppendTable, SnapshotTable])
def test_failed_write_leaves_table_unchanged(spark, store, kind):
    table = kind(store, "numbers", spark.range(0).schema, "")
    table.write(spark.range(2))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "if(id = 99, raise_error('lost'), id) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        table.write(failing_df, "next")
    assert ids(table.read()) == [0, 1]
    assert not table.holds("next")


def test_snapshot_can_be_overwritten_from_its_own_data(spark, store):
    table = SnapshotTable(store, "numbers", spark.range(0).schema, "")
    table.write(spark.range(3))
    table.write(table.read().filter("id > 0"))
    assert ids(table.read()) == [1, 2]
    assert [
        ids(spark.read.parquet(folder)) for folder in table.superseded_folders()
    ] == [[0, 1, 2]]


@pytest.mark.parametrize("kind", [AppendTable, SnapshotTable])
def test_tables_can_be_reopened_after_database_is_dropped(spark, tmp_path, kind):
    location = str(tmp_path / "a store")
    schema = spark.range(0).schema
    kind(Store(spark, location, "passing"), "numbers", schema, "").write(
        spark.range(2), "first"
    )
    spark.sql("DROP DATABASE passing CASCADE")
    reopened_table = kind(Store(spark, location), "numbers", schema, "")
    assert reopened_table.holds("first")
    assert ids(reopened_table.read()) == [0, 1]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, store):
    AppendTable(store, "numbers", spark.range(0).schema, "").write(spark.range(1))
    evolved_df = spark.range(1, 2).withColumn("note", lit("new"))
    AppendTable(store, "numbers", evolved_df.schema, "").write(evolved_df)
    assert dict(store.table("numbers").collect()) == {0: None, 1: "new"}

    string_schema = spark.range(1).selectExpr("string(id) AS id").schema
    with pytest.raises(ValueError, match="full refresh"):
        AppendTable(store, "numbers", string_schema, "")
    store.start_over("numbers")
    assert AppendTable(store, "numbers", string_schema, "").read().isEmpty()


def test_table_not_owned_by_store_is_not_overwritten(spark, store):
    spark.range(2).write.saveAsTable(store.identifier("theirs"))
    with pytest.raises(ValueError, match="does not belong"):
        store.declare_table(
            "theirs", spark.range(0).toDF("other").schema, store.location, ""
        )
    assert ids(store.table("theirs")) == [0, 1]


@pytest.mark.parametrize("name", ["../escape", "a b", "_staging"])
def test_unsafe_table_names_are_rejected(spark, store, name):
    with pytest.raises(ValueError, match="table name"):
        AppendTable(store, name, spark.range(0).schema, "")


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_merged_rows_are_preserved_after_compaction_and_expiry(
    spark, store, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_KEYS", broadcast_limit)
    odd_count_summary = Summary(
        ["id"], sums={"times": "1"}, shown=["id"], shown_when="times % 2 = 1"
    )

    def open_target():
        return SummaryTarget(store, "numbers", spark.range(0), odd_count_summary, "")

    open_target().merge(spark.range(200), "load")
    target = open_target()
    int_ids_df = spark.range(199, 201).selectExpr("int(id) AS id")
    target.merge(int_ids_df, "two")
    target.merge(int_ids_df, "two")
    assert ("BroadcastHashJoin" in get_physical_plan(target.table.read())) == bool(
        broadcast_limit
    )
    assert ids(target.table.read()) == [*range(199), 200]
    target.table.compact()
    assert "Exchange" not in get_physical_plan(target.table.read())
    assert target.table.superseded_folders() == []
    assert [*map(ids, open_target().table.before_and_after("two"))] == [[199], [200]]

    target.merge(spark.range(100), "last")
    assert len(expired_folders := target.table.superseded_folders()) == 2
    for folder in expired_folders:
        shutil.rmtree(folder.removeprefix("file:"))
    open_target().merge(spark.range(200), "load")
    assert ids(open_target().table.read()) == [*range(100, 199), 200]


def test_workspace_uses_checkpoint_dir_and_is_removed_on_exit(spark):
    with workspace(spark) as folder:
        assert folder.startswith(spark.conf.get("spark.checkpoint.dir"))
        assert ids(materialize(spark.range(2), folder)) == [0, 1]
    assert not os.path.exists(folder)


def test_job_cleans_up_only_its_own_intermediate_tables(spark):
    existing_df = materialize(spark.range(1))
    entries_before = os.listdir(scratch_root(spark))
    with leaving_nothing(spark):
        assert ids(materialize(existing_df.union(existing_df))) == [0, 0]
    assert sorted(os.listdir(scratch_root(spark))) == sorted(entries_before)
    assert ids(existing_df) == [0]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
