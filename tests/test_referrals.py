import pytest
from pyspark.sql.functions import col, lit

from siltgate import Action, RuleViolation
from siltgate.operators.sketches import heavy_hitters
from siltgate.plans import referrals
from siltgate.streaming.audit import read_rule_counts
from tests.comparing import to_multiset, connect_duckdb
from tests.support import land_json


def land_clicks(source_dir, delivery, *clicks):
    records = [dict(zip(("curr_title", "prev_title", "n"), click)) for click in clicks]
    land_json(source_dir, [record | {"delivery": delivery} for record in records])


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (referrals.run_referral_job, ("clickstream_prepared", "top_spark_referrers")),
        (referrals.run_referral_sql_job, ("clickstream_clean", "top_spark_referers")),
    ],
)
def test_failed_job_preserves_last_successful_update(
    spark, store, tmp_path, job, tables
):
    source_dir, (cleaned_table, top_referrers_table) = tmp_path / "in", tables
    land_clicks(source_dir, 1, ("It's", None, 5), ("It's", "a", "+5"), (None, "b", 9))
    job(spark, str(source_dir), store.location, "It's")
    land_clicks(source_dir, 2, ("It's", "a", " 5"))
    land_clicks(source_dir, 3, ("It's", "good row of a bad delivery", 8))
    land_clicks(source_dir, 3, ("other", "c", "1.5"))
    land_clicks(source_dir, 4, ("It's", "blocked", 7))
    with pytest.raises(RuleViolation, match="delivery 3 breaks valid_count"):
        job(spark, str(source_dir), store.location, "It's")

    assert to_multiset(store.table(top_referrers_table)) == to_multiset(
        [("a", 5), ("a", 5), (None, 5)]
    )
    assert (store.table(referrals.RAW).count(), store.table(cleaned_table).count()) == (
        7,
        4,
    )
    violations_df = read_rule_counts(store).filter("failed_records > 0")
    expected = [(1, "warn", "committed"), (3, "fail", "failed")]
    assert to_multiset(
        violations_df.select("delivery", "action", "status")
    ) == to_multiset(expected)
    identifiers = (store.identifier(name) for name in (referrals.RAW, *tables))
    assert all(spark.catalog.getTable(name).description for name in identifiers)


def test_restart_with_quarantine_does_not_lose_or_duplicate_rows(
    spark, store, tmp_path
):
    source_dir = tmp_path / "in"
    job = referrals.run_traceable_referral_job
    land_clicks(source_dir, 1, ("p", "a", 2), (None, "a", 3))
    land_clicks(source_dir, 2, ("p", "a", "n/a"))
    land_clicks(source_dir, 3, ("p", "a", 4), ("p", "a", -4))
    with pytest.raises(RuleViolation):
        job(spark, str(source_dir), store.location)
    committed_files = set(store.table(referrals.PREPARED).inputFiles())

    job(spark, str(source_dir), store.location, Action.QUARANTINE)
    assert committed_files < set(store.table(referrals.PREPARED).inputFiles())
    assert to_multiset(store.table(referrals.QUARANTINE).select("n")) == to_multiset(
        [("n/a",), ("-4",)]
    )
    expected = [(1, 2, 2, 0, 5), (2, 1, 0, 1, 0), (3, 2, 1, 1, 4)]
    assert to_multiset(referrals.reconcile_deliveries(store)) == to_multiset(expected)


@pytest.mark.parametrize("folder", ["large_sample_dir", "awkward_dir", "empty_dir"])
def test_referrer_estimates_are_close_to_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    with connect_duckdb(data_dir) as conn:
        page_counts = conn.sql(
            """SELECT curr_title, count(*), count(DISTINCT prev_title) FROM clickstream
               WHERE curr_title || prev_title IS NOT NULL GROUP BY 1"""
        ).fetchall()
        totals = conn.sql(
            "SELECT prev_title, count(prev_title) FROM clickstream GROUP BY 1"
        )
        totals = dict(totals.fetchall())

    estimates = referrals.approx_distinct_referrers(spark, data_dir).collect()
    estimates_by_page = {row.page: row for row in estimates}
    assert len(estimates_by_page) == len(page_counts)
    for page, row_count, referrer_count in page_counts:
        assert estimates_by_page[page].row_count == row_count
        assert estimates_by_page[page].referrers == pytest.approx(
            referrer_count, rel=0.05
        )

    heavy_referrers = dict(referrals.approx_heavy_referrers(spark, data_dir).collect())
    row_count = sum(totals.values())
    assert {
        name for name, count in totals.items() if count >= 0.002 * row_count
    } <= heavy_referrers.keys()
    for name, estimate in heavy_referrers.items():
        assert totals[name] >= 0.001 * row_count >= abs(estimate - totals[name])


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_size(spark):
    case_prefix = "CASE WHEN id % 500 = 0 THEN 'spread' WHEN id < 900 THEN '' WHEN id < 1290 THEN 'light'"
    df = spark.range(0, 400_000, 1, 5).selectExpr(
        f"{case_prefix} ELSE string(id) END AS value"
    )
    estimates = dict(heavy_hitters(df, "value", 0.002).collect())
    assert estimates == pytest.approx({"spread": 800, "": 898}, abs=200)


def test_sketches_cover_deliveries_no_longer_in_source(spark, store):
    def make_clicks(delivery, start, end):
        title_columns = {
            "curr_title": lit("page"),
            "prev_title": col("id").cast("string"),
        }
        return spark.range(start, end).withColumns(
            title_columns | {"delivery": lit(delivery)}
        )

    referrals.summarize_referrers(store, make_clicks(1, 0, 60_000))
    referrals.summarize_referrers(store, make_clicks(2, 40_000, 100_000))
    summary = referrals.summarize_referrers(
        store, make_clicks(2, 40_000, 100_000)
    ).first()
    assert (summary.row_count, summary.referrers) == (
        120_000,
        pytest.approx(100_000, rel=0.05),
    )
