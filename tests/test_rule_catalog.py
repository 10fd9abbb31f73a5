import pytest

from siltgate import InvalidRule, RuleSet
from siltgate.operators import rule_catalog
from siltgate.operators.rule_suggestions import suggest_rules
from siltgate.plans import markets
from siltgate.sources.datasets import read_dataset
from siltgate.sources.literals import create_literal_df
from siltgate.streaming.audit import read_rule_counts
from tests.comparing import assert_same_as_sql, to_multiset, connect_duckdb
from tests.support import ParquetFeed

CATALOG_COLUMNS = "rule_name string, constraint_sql string, tag string"


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_catalog_rule_results_match_duckdb(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    with connect_duckdb(data_dir) as conn:
        catalog = conn.sql(
            "SELECT rule_name, constraint_sql, tag FROM quality_rules"
        ).fetchall()

        def build_tag_predicate(tag, exclude=None):
            predicates = (
                f"({sql}) IS TRUE"
                for name, sql, rule_tag in catalog
                if rule_tag == tag and name != exclude
            )
            return " AND ".join(["true", *predicates])

        for name, sql, tag in catalog:
            violation_sql = f"({sql}) IS NOT TRUE"
            conditions = (
                sql,
                violation_sql,
                build_tag_predicate(tag),
                f"{violation_sql} AND {build_tag_predicate(tag, exclude=name)}",
            )
            counts = (
                len(conn.sql(f"FROM markets WHERE {condition}"))
                for condition in conditions
            )
            expected.append((name, tag, *counts))

    assert to_multiset(markets.rule_catalog_scorecard(spark, data_dir)) == to_multiset(
        expected
    )
    valid_rows_sql = f"FROM markets WHERE {build_tag_predicate('validity')}"
    assert_same_as_sql(markets.rules_by_tag(spark, data_dir), valid_rows_sql, data_dir)


def test_only_rules_with_exact_tag_match_are_applied_and_counted(spark, store):
    rules = [("big", "ID > 1", "size"), ("unusable", "nonsense(", "Size")]
    catalog_df = create_literal_df(spark, rules, CATALOG_COLUMNS)
    df = spark.range(3)
    assert markets.write_valid_listings(store, df, catalog_df, "size").count() == 1
    assert markets.write_valid_listings(store, df, catalog_df, "unknown").count() == 3
    counts_df = read_rule_counts(store).select(
        "expectation", "passed_records", "failed_records"
    )
    assert to_multiset(counts_df) == to_multiset([("big", 1, 2)])


@pytest.mark.parametrize("condition", ["absent IS NULL", "1 / (id - 2) > 0"])
def test_evaluation_error_includes_rule_name(spark, store, condition):
    rules = [("fine", "id >= 0", "tag"), ("guilty", condition, "tag")]
    catalog_df = create_literal_df(spark, rules, CATALOG_COLUMNS)
    df = spark.range(3)
    with pytest.raises(InvalidRule, match="guilty"):
        rule_catalog.build_scorecard(df, rule_catalog.load_catalog(catalog_df))
    with pytest.raises(InvalidRule, match="guilty"):
        markets.write_valid_listings(store, df, catalog_df, "tag")


def test_suggests_rules_for_synthetic_patterns_unless_already_covered(spark):
    df = spark.range(1000).selectExpr(
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN 'N/A' WHEN 2 THEN '?' ELSE 'AB-' || id END AS code",
        """CASE WHEN id = 0 THEN 'typo' WHEN id < 300 THEN "it's" WHEN id < 600 THEN 'b'
           END AS kind""",
        "md5(string(id)) AS noise",
        "string(NULL) AS unused",
    )

    def get_suggestions(**existing_rules):
        suggestions_df = suggest_rules(df, RuleSet.of(existing_rules))
        return dict(suggestions_df.select("rule_name", "failed_records").collect())

    always_suggested = {"code_format": 2, "kind_allowed_values": 1}
    assert get_suggestions() == always_suggested | {
        "code_required": 1,
        "code_no_filler": 1,
        "noise_required": 0,
    }
    covering_rules = {
        "a": "NOT (code IS NULL OR code = 'N/A')",
        "b": "true AND NOISE is not null",
    }
    assert get_suggestions(**covering_rules) == always_suggested


def test_suggests_no_rules_for_columns_without_pattern(spark, awkward_dir):
    assert markets.suggest_quality_rules(spark, awkward_dir).isEmpty()


def test_suggestions_generalize_to_holdout_and_are_not_repeated(spark, sample_dir):
    train_df, holdout_df = read_dataset(spark, sample_dir, "markets").randomSplit(
        [0.7, 0.3], seed=1
    )
    rules = RuleSet.of(row[:2] for row in suggest_rules(train_df, RuleSet()).collect())
    scores = rules.score(holdout_df).collect()
    assert len(scores) >= 5
    assert all(score.passed_records >= 9 * score.failed_records for score in scores)
    assert suggest_rules(train_df, rules).isEmpty()


def test_suggestions_exclude_rules_covered_by_catalog(spark, sample_dir, empty_dir):
    rule_names = {
        row.rule_name
        for row in markets.suggest_quality_rules(spark, sample_dir).collect()
    }
    assert {"state_name_required", "update_time_format"} <= rule_names
    assert "market_name_required" not in rule_names
    assert markets.suggest_quality_rules(spark, empty_dir).isEmpty()


def test_suggests_allowed_values_for_100_long_codes(spark):
    df = spark.range(1000).selectExpr("repeat(md5(string(id % 100)), 4) AS code")
    rules_by_tag = {row.tag: row for row in suggest_rules(df, RuleSet()).collect()}
    assert rules_by_tag["allowed_values"].constraint_sql.count(",") == 99
    assert rules_by_tag["allowed_values"].failed_records == 0


def test_large_catalog_is_applied_without_truncation(spark, store):
    def make_catalog(size):
        exprs = [
            "string(id) AS rule_name",
            "'id <> ' || id AS constraint_sql",
            "'tag' AS tag",
        ]
        return spark.range(size).selectExpr(*exprs)

    assert len(rule_catalog.load_rules_by_tag(make_catalog(12_000), "tag")) == 12_000
    df = spark.range(-2, 450)
    expected = dict.fromkeys(map(str, range(450)), 1)
    assert (
        markets.write_valid_listings(store, df, make_catalog(450), "tag").count() == 2
    )
    counts_df = read_rule_counts(store).select("expectation", "failed_records")
    assert dict(counts_df.collect()) == expected
    scorecard_df = rule_catalog.build_scorecard(
        df, rule_catalog.load_catalog(make_catalog(450))
    )
    assert to_multiset(scorecard_df) == to_multiset(
        (name, "tag", 451, 1, 2, 1) for name in expected
    )


def test_sql_tables_reload_catalog_rules_on_every_run(spark, store, tmp_path):
    listings_feed = ParquetFeed(tmp_path / "markets", "id int")
    catalog_feed = ParquetFeed(tmp_path / "rules", CATALOG_COLUMNS)
    workflow = markets.build_tagged_workflow(
        listings_feed.files.path, catalog_feed.files.path
    )
    listings_feed.add(zip([None, 1, 2, 2]))
    catalog_feed.add([("known", "ID > 0", "validity"), ("odd", "id % 2 = 1", "format")])
    workflow.run(store)
    listings_feed.add(zip([3, 9]))
    catalog_feed.add(
        [("small", "id < 5", "maintained"), ("unused", "nonsense(", "Validity")]
    )
    report_df = markets.tagged_rule_report(
        workflow.run(store), workflow, catalog_feed.files.read(spark)
    )
    assert to_multiset(report_df) == to_multiset(
        [
            ("markets_valid", "known", "validity", "drop", 5, 1, 5),
            ("markets_valid", "odd", "format", "warn", 3, 3, 5),
            ("markets_maintained", "small", "maintained", "drop", 1, 1, 4),
        ]
    )
    listings_feed.add(zip([4]))
    catalog_feed.add([("guilty", "1 / (id - 4) > 0", "format")])
    with pytest.raises(InvalidRule, match="guilty"):
        workflow.run(store)
