from datetime import date

import pytest

from siltgate import RuleViolation
from siltgate.plans import names, names_duckdb
from siltgate.sources.datasets import read_dataset
from tests.comparing import assert_same_as_sql, to_multiset
from tests.support import land_csv, run_with_crashes

HEADER = ["Year", "First Name", "County", "Sex", "Count"]


def land_name_counts(source, delivery, *counts, header=HEADER):
    land_csv(
        source,
        header,
        [(year, name, "c", "F", n) for year, name, n in counts],
        delivery,
    )


def test_bronze_preserves_raw_text_and_sets_ingestion_timestamp_once(
    spark, store, tmp_path
):
    source = tmp_path / "in"
    texts = [" a ", 'q"t', "c,d", "x\ny", "x\r\ny", "b\\", "😀" * 50_000]
    land_name_counts(source, 1, *((" 2021", text, "") for text in texts))
    initial_rows = (
        names.ingest_names(spark, str(source), store.location)
        .table(names.BRONZE)
        .collect()
    )
    assert to_multiset(row[:6] for row in initial_rows) == to_multiset(
        (" 2021", t, "c", "F", None, 1) for t in texts
    )

    land_name_counts(source, 2, (2022, "", 1))
    bronze_df = names.ingest_names(spark, str(source), store.location).table(
        names.BRONZE
    )
    assert to_multiset(bronze_df.filter("delivery = 1")) == to_multiset(initial_rows)
    assert (
        bronze_df.filter("delivery = 2").first().ingestion_timestamp
        > initial_rows[0].ingestion_timestamp
    )


def test_failed_update_keeps_earlier_commits_and_blocks_later_updates(
    spark, store, tmp_path
):
    source = tmp_path / "in"
    current_year = date.today().year
    land_name_counts(
        source,
        1,
        (2020, "Ann", 2),
        (2020, "Ann", 2),
        (2020, "", 9),
        (current_year, "Bo", 1),
    )
    land_name_counts(source, 2, (2020, "Cy", 5), (current_year + 1, "Di", 0))
    land_name_counts(source, 10, (2020, "Ed", 5))
    for _ in range(2):
        with pytest.raises(RuleViolation, match="valid_count, valid_year"):
            names.run_names_job(spark, str(source), store.location, year=2020)

    assert to_multiset(store.table("top_baby_names_2020")) == to_multiset(
        [(None, 9), ("Ann", 4)]
    )
    status_df = names.update_status(store).filter("expectation = 'valid_year'")
    expected = [
        (1, "committed", 4, 0),
        (2, "failed", 1, 1),
        (10, "blocked", None, None),
    ]
    assert to_multiset(status_df.drop("expectation", "action")) == to_multiset(expected)


def test_sql_job_handles_empty_source_ignores_header_case_and_enforces_max_year(
    spark, store, tmp_path
):
    source = tmp_path / "in"
    top_names_table = "top_baby_names_2021_sql"
    source.mkdir()
    assert (
        names.run_names_sql_job(spark, str(source), store.location)
        .table(top_names_table)
        .isEmpty()
    )
    land_name_counts(
        source, 1, (2021, "Ann", 2), header=[name.upper() for name in HEADER]
    )
    land_name_counts(source, 2, (2021, "Bo", 3), (2025, "Bo", 3))
    with pytest.raises(RuleViolation, match="valid_year"):
        names.run_names_sql_job(spark, str(source), store.location)
    assert to_multiset(store.table(top_names_table)) == to_multiset([("Ann", 2)])


def test_totals_refresh_is_idempotent_across_crashes_and_reruns(
    spark, store, awkward_dir
):
    df = read_dataset(spark, awkward_dir, "baby_names")
    assert run_with_crashes(lambda: names.refresh_name_totals(store, df)) == 3
    totals_df = names.refresh_name_totals(store, df)
    assert_same_as_sql(totals_df, names_duckdb.NAME_TOTALS_REFRESH, awkward_dir)


def test_upsert_handles_out_of_order_deliveries(spark, store, awkward_dir):
    df = read_dataset(spark, awkward_dir, "baby_names")
    names.upsert_name_counts(store, df.filter("delivery > 2"))
    counts_df = names.upsert_name_counts(store, df)
    assert_same_as_sql(counts_df, names_duckdb.SCD1_COMPOSITE_KEY, awkward_dir)
