import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siltgate import ChangeFeed
from siltgate.plans import users
from siltgate.sources.datasets import read_dataset
from siltgate.sources.literals import create_literal_df
from siltgate.streaming.targets import CurrentTarget, HistoryTarget
from tests.comparing import to_multiset
from tests.support import ParquetFeed, land_csv, run_with_crashes

COLUMNS = "id int, town string, op string, seq int"
FEED = ChangeFeed(["id"], "seq", "op = 'D'", "op = 'T'", leave_out=["op", "seq"])
USER_HEADER = [
    "user_id",
    "user_name",
    "city",
    "operation",
    "sequence_num",
    "changed_at",
]


def replay(changes) -> tuple[list, list]:
    """Apply changes in sequence order and return the expected current and history rows."""
    valid_changes = {
        c for c in changes if c[3] is not None and (c[0] is not None or c[2] == "T")
    }
    state, versions = {}, {}
    for key, town, op, seq in sorted(
        valid_changes,
        key=lambda c: (c[3], c[2] == "T", c[2] == "D", c[1] is not None, c[1]),
    ):
        if op == "T":
            state.clear()
            continue
        key_versions = versions.setdefault(key, [])
        if key_versions and key_versions[-1][3] is None:
            key_versions[-1][3] = seq
        state.pop(key, None)
        if op != "D":
            state[key] = town
            key_versions.append([key, town, seq, None])
    return list(state.items()), [
        v for key_versions in versions.values() for v in key_versions if v[2] != v[3]
    ]


def create_current_and_history_targets(store, template_df, feed):
    return [
        cls(store, cls.__name__, template_df, feed, "")
        for cls in (CurrentTarget, HistoryTarget)
    ]


def test_changes_are_ordered_by_sequence_not_arrival(spark):
    changes = [
        (1, "Ash", "I", 1),
        (2, "Elm", "I", 2),
        (3, "Oak", "I", 2),
        (1, None, "D", 10),
    ]
    changes += [(2, "Fir", "U", 10), (2, "Yew", "U", 9), (1, "Bay", "U", 9)]
    df = create_literal_df(spark, changes, COLUMNS)
    assert to_multiset(FEED.current(df)) == to_multiset([(2, "Fir"), (3, "Oak")])
    versions = [(1, "Ash", 1, 9), (1, "Bay", 9, 10), (3, "Oak", 2, None)]
    versions += [(2, "Elm", 2, 9), (2, "Yew", 9, 10), (2, "Fir", 10, None)]
    assert to_multiset(FEED.history(df)) == to_multiset(versions)
    with_truncate_df = create_literal_df(
        spark, [*changes, (None, None, "T", 2)], COLUMNS
    )
    assert to_multiset(FEED.current(with_truncate_df)) == to_multiset([(2, "Fir")])


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([1, 2, 3, None]),
            st.sampled_from(["a", "b", "", None]),
            st.sampled_from(["U", "U", "U", "D", "T", None]),
            st.sampled_from([*range(8), None]),
        ),
        min_size=10,
        max_size=40,
    )
)
def test_batch_results_match_sequential_replay(spark, changes):
    current, versions = replay(changes)
    df = create_literal_df(spark, changes, COLUMNS)
    assert to_multiset(FEED.current(df)) == to_multiset(current)
    assert to_multiset(FEED.history(df)) == to_multiset(versions)
    active_versions = [v for v in versions if v[2] <= 4 and (v[3] is None or v[3] > 4)]
    assert to_multiset(FEED.history_at(df, 4)) == to_multiset(active_versions)


def test_merge_supports_composite_keys_special_column_names_and_struct_sequence(
    spark, store
):
    feed = ChangeFeed(
        ["Shop.ID", "item no"], "struct(day, tick)", leave_out=["DAY", "tick"]
    )
    changes = [
        (1, 1, "old", "2026-01-01", 9),
        (1, 1, "new", "2026-01-02", 1),
        (1, 2, "x", "", 1),
    ]
    schema = "`shop.id` int, `item no` int, `the price` string, day string, tick int"
    df = create_literal_df(spark, changes, schema)
    current, history = create_current_and_history_targets(store, df, feed)
    current.merge(df, "all")
    history.merge(df, "all")
    assert to_multiset(current.table.read()) == to_multiset(
        [(1, 1, "new"), (1, 2, "x")]
    )
    assert (1, 1, "old", ("2026-01-01", 9), ("2026-01-02", 1)) in to_multiset(
        history.table.read()
    )


def test_invalid_feed_config_raises(spark):
    with pytest.raises(ValueError, match="list of column names"):
        ChangeFeed("id", "seq")
    with pytest.raises(ValueError, match="key cannot be left out"):
        ChangeFeed(["id"], "seq", leave_out=["ID"])
    with pytest.raises(ValueError, match="opp"):
        ChangeFeed(["id"], "seq", leave_out=["opp"]).current(
            create_literal_df(spark, [], COLUMNS)
        )
    with pytest.raises(ValueError, match="sequence is text"):
        ChangeFeed(["id"], "town").current(create_literal_df(spark, [], COLUMNS))
    ChangeFeed(["id"], "town", text_sequence=True).current(
        create_literal_df(spark, [], COLUMNS)
    )
    with pytest.raises(ValueError, match="valid_to"):
        FEED.history(create_literal_df(spark, [], f"{COLUMNS}, valid_to date"))


def test_merge_supports_non_orderable_types(spark, store):
    changes = [(1, {"a": 1}, "U", 1), (1, {"a": 3}, "U", 2), (1, {"a": 2}, "U", 2)]
    schema = "id int, town map<string,int>, op string, seq int"
    current, history = create_current_and_history_targets(
        store, create_literal_df(spark, [], schema), FEED
    )
    for label, batch in (("first", changes[:1]), ("second", changes[1:])):
        current.merge(create_literal_df(spark, batch, schema), label)
        history.merge(create_literal_df(spark, batch, schema), label)
    assert current.table.read().collect() == [(1, {"a": 3})]
    assert current.net_changes("second").collect() == [(1, "update", {"a": 3})]
    versions = history.table.read().orderBy("valid_from").collect()
    assert versions == [(1, {"a": 1}, 1, 2), (1, {"a": 3}, 2, None)]


@pytest.mark.usefixtures("as_if_large")
def test_targets_match_replay_after_each_out_of_order_batch(spark, store):
    choice = random.Random(7).choice
    keys = [None, *[1] * 10, *range(20)]
    towns = ["a", "b", None]
    events = [
        (choice(keys), choice(towns), choice("UUUD"), choice(range(30)))
        for _ in range(150)
    ]
    late_truncate = (None, None, "T", 22)
    batches = [events[:90], events[60:140], [late_truncate], events[140:] + events[:5]]

    template_df, applied_changes = create_literal_df(spark, [], COLUMNS), []
    targets = create_current_and_history_targets(store, template_df, FEED)
    for batch_id, changes in enumerate(batches):
        applied_changes += changes
        for target, expected in zip(targets, replay(applied_changes)):
            target.merge(create_literal_df(spark, changes, COLUMNS), str(batch_id))
            assert to_multiset(target.table.read()) == to_multiset(expected)
            if changes == [late_truncate]:
                target.table.compact()
    expected_rejects = [
        (*change, "null_key")
        for change in applied_changes
        if change[0] is None and change[2] != "T"
    ]
    assert [to_multiset(target.rejects.read()) for target in targets] == [
        to_multiset(expected_rejects)
    ] * 2


def test_csv_jobs_recover_from_crash_at_every_step(spark, store, tmp_path):
    source = tmp_path / "in"
    targets = users.current_table(), users.history_table()
    workflow = users.build_user_workflow(users.change_files(str(source)), *targets)
    first_batch = [(1, 'A "1",\nx', " Ash ", "INSERT", 10), (2, "", "", "DELETE", 8)]
    first_batch += [("", "", "", "TRUNCATE", 3), (4, "D", "Oak", "INSERT", "")]
    late_batch = [(1, "A", "Elm", "UPDATE", 9), (2, "B", "Fir", "INSERT", 7)]
    late_batch += [(3, "C", "Yew", "INSERT", 3)]

    land_csv(source, USER_HEADER, [(*change, "") for change in first_batch])
    assert (
        run_with_crashes(
            lambda: workflow.run(store, only=[users.CHANGES, users.CURRENT])
        )
        == 2
    )
    assert store.table(users.HISTORY).isEmpty()
    land_csv(source, USER_HEADER, [(*change, "") for change in late_batch])
    assert run_with_crashes(lambda: workflow.run(store)) == 4

    assert to_multiset(store.table(users.CURRENT)) == to_multiset(
        [(1, 'A "1",\nx', " Ash ")]
    )
    assert to_multiset(store.table(users.HISTORY).drop("user_name")) == to_multiset(
        [
            (1, "Elm", 9, 10),
            (1, " Ash ", 10, None),
            (2, "Fir", 7, 8),
            (3, "Yew", 3, None),
        ]
    )
    rejects_df = store.table(f"{users.CURRENT}_rejects").select(
        "user_id", "reject_reason"
    )
    assert to_multiset(rejects_df) == to_multiset([(4, "null_sequence")])
    assert store.table(users.CHANGES).count() == len(first_batch + late_batch)


def test_city_counts_reflect_updates_deletes_and_truncates(store, tmp_path):
    feed = ParquetFeed(tmp_path / "changes", f"{users.FILE_COLUMNS}, delivery int")

    def apply_changes(*changes):
        feed.add([(user_id, "name", *rest) for user_id, *rest in changes])
        run_with_crashes(lambda: users.update_users_per_city(store, feed.files))
        return dict(store.table("users_per_city").collect())

    first_batch = [
        (1, "Ash", "INSERT", 1),
        (2, "Ash", "INSERT", 2),
        (3, None, "INSERT", 3),
    ]
    assert apply_changes(*first_batch) == {"Ash": 2, None: 1}
    second_batch = [
        (1, "Elm", "UPDATE", 5),
        (3, None, "DELETE", 6),
        (None, None, "TRUNCATE", 2),
    ]
    assert apply_changes(*second_batch) == {"Elm": 1}


def test_incomplete_upserts_are_quarantined_with_failed_rule(store, tmp_path):
    feed = ParquetFeed(tmp_path / "changes", f"{users.FILE_COLUMNS}, delivery int")
    feed.add([(1, "A", "Ash", "INSERT", 1), (1, None, "Elm", "UPDATE", 2)])
    assert to_multiset(users.upsert_validated_users(store, feed.files)) == to_multiset(
        [(1, "A", "Ash")]
    )
    quarantined_df = store.table("checked_changes_quarantine").select(
        "sequence_num", "failed_rules"
    )
    assert to_multiset(quarantined_df) == to_multiset([(2, "complete_upsert")])


def test_feed_compaction_is_idempotent_and_preserves_current_state(spark, awkward_dir):
    changes_df = read_dataset(spark, awkward_dir, "user_changes")
    compacted_df = users.compact_feed(changes_df.filter("delivery < 10"))
    assert to_multiset(users.compact_feed(compacted_df)) == to_multiset(compacted_df)
    combined_df = compacted_df.unionByName(
        changes_df.filter("delivery >= 10"), allowMissingColumns=True
    )
    assert to_multiset(users.FEED.current(combined_df)) == to_multiset(
        users.FEED.current(changes_df)
    )


def test_net_changes_are_published_exactly_once_across_reruns(spark, store):
    changes = [
        (1, "A", "Ash", "INSERT", 1, None, 1),
        (1, "A", "Ash", "UPDATE", 2, None, 2),
    ]
    changes += [(2, "B", "Elm", "INSERT", 3, None, 2)]
    df = create_literal_df(spark, changes, f"{users.FILE_COLUMNS}, delivery int")
    users.publish_net_changes(store, df.filter("delivery = 1"))
    assert run_with_crashes(lambda: users.publish_net_changes(store, df)) == 2
    published_df = users.publish_net_changes(store, df)
    assert to_multiset(published_df) == to_multiset(
        [(1, 1, "insert", "A", "Ash"), (2, 2, "insert", "B", "Elm")]
    )


def test_merge_writes_no_more_rows_than_batch_size(spark, store):
    def make_changes(ids_df, op, seq):
        return ids_df.selectExpr(
            "int(id) AS id", f"'{op}' AS town", f"'{op}' AS op", f"{seq} AS seq"
        )

    def count_stored_rows():
        files = Path(store.location.removeprefix("file:")).rglob("*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    initial_df = make_changes(spark.range(50_000), "I", 5)
    updates_df = make_changes(spark.range(0, 50_000, 1000), "U", 6)
    current, history = create_current_and_history_targets(store, initial_df, FEED)
    for target, expected_count in ((current, 50_000), (history, 50_050)):
        target.merge(initial_df, "load")
        initial_count = count_stored_rows()
        target.merge(updates_df, "scattered")
        target.merge(make_changes(spark.range(1), "T", 1), "old_truncate")
        assert count_stored_rows() - initial_count <= 51
        town_counts_df = target.table.read().groupBy("town").count()
        assert dict(town_counts_df.collect()) == {"U": 50, "I": expected_count - 50}
    assert [df.count() for df in current.before_and_after("scattered")] == [50, 50]


def test_merge_supports_non_nullable_key_and_sequence(spark, store):
    df = spark.range(4).selectExpr(
        "concat_ws('-', id % 2) AS key", "id AS ts", "1 AS no"
    )
    current, history = create_current_and_history_targets(
        store, df, ChangeFeed(["key"], "struct(ts, no)")
    )
    current.merge(df, "all")
    history.merge(df, "all")
    assert to_multiset(current.table.read()) == to_multiset([("0", 2, 1), ("1", 3, 1)])
    assert history.table.read().count() == 4


def test_csv_jobs_accept_custom_feed_schema(spark, store, tmp_path):
    feed = ChangeFeed(
        ["Id"], "Seq", "Op = 'D'", "Op = 'T'", leave_out=["Op", "Seq", "At"]
    )
    schema = "Id int, Name string, Town string, Op string, Seq int, At date"
    source = tmp_path / "in"
    jobs = {"now": users.run_current_users_job, "ever": users.run_user_history_job}

    def run_jobs():
        for name, job in jobs.items():
            job(spark, str(source), store.location, name, feed, schema)
        return to_multiset(store.table("now")), to_multiset(store.table("ever"))

    first_batch = [(1, "Ann", "Ash", "I", 1, "soon"), (2, "Bo", "Elm", "I", 2, "")]
    first_batch += [(3, "Cy", "Oak", "I", 2, ""), (1, "", "", "D", 10, "")]
    first_batch += [(2, "Abe", "Zzz", "U", 10, ""), (4, "Di", "Fir", "I", "x", "")]
    land_csv(source, ["id", "name", "town", "op", "seq", "at"], first_batch)
    late_batch = [
        (10, "Aaa", "Zed", 2, "U"),
        (9, "Yew", "Bo", 2, "U"),
        (9, "Bay", "Ann", 1, "U"),
    ]
    land_csv(source, ["SEQ", "TOWN", "NAME", "ID", "OP"], late_batch)
    versions = [
        (1, "Ann", "Ash", 1, 9),
        (1, "Ann", "Bay", 9, 10),
        (3, "Cy", "Oak", 2, None),
    ]
    versions += [
        (2, "Bo", "Elm", 2, 9),
        (2, "Bo", "Yew", 9, 10),
        (2, "Zed", "Aaa", 10, None),
    ]
    assert run_jobs() == (
        to_multiset([(2, "Zed", "Aaa"), (3, "Cy", "Oak")]),
        to_multiset(versions),
    )
    rejects_df = store.table("now_rejects").select(
        "Id", "rescued_data", "reject_reason"
    )
    assert to_multiset(rejects_df) == to_multiset([(4, '{"seq":"x"}', "null_sequence")])

    land_csv(source, ["op", "seq"], [("T", 3)])
    assert run_jobs() == (to_multiset([(2, "Zed", "Aaa")]), to_multiset(versions))
