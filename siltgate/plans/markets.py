"""Validation of market directory listings with reusable data quality rules."""

from datetime import date
from importlib import resources
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from siltgate.functions.columns import is_true, total, union_all
from siltgate.functions.times import parse_us_time
from siltgate.operators import rule_catalog
from siltgate.operators.profiling import profile_text_columns
from siltgate.operators.rule_suggestions import suggest_rules
from siltgate.operators.rules import Action, RuleSet, any_present, required
from siltgate.sources.datasets import dataset_files, read_dataset
from siltgate.sources.store import Store
from siltgate.sources.tables import SnapshotTable
from siltgate.streaming.audit import AuditLog, read_rule_counts
from siltgate.streaming.definitions import load_workflow
from siltgate.streaming.gate import QualityGate
from siltgate.streaming.workflow import Workflow

# A listing is valid if it passes VALIDITY, and maintained if it is fresh and has social media.
VALIDITY = RuleSet(
    [
        required("website_not_null", "website"),
        required("location_not_null", "location_name"),
        required("state_not_null", "state_name"),
    ]
)
SOCIAL_MEDIA_ACCESS = any_present(
    "social_media_access", "facebook", "twitter", "youtube"
)
# A listing is fresh if it was updated after this date.
FRESHNESS_CUTOFF = date(2010, 1, 1)


def is_fresh(updated_at: Column, cutoff: date = FRESHNESS_CUTOFF) -> Column:
    return is_true(updated_at.cast("date") > cutoff)


def write_valid_listings(
    store: Store, listings: DataFrame, catalog: DataFrame, tag: str
) -> DataFrame:
    """Write the listings that pass all rules with ``tag``, and record the counts per rule."""
    rules = rule_catalog.load_rules_by_tag(catalog, tag).on_violation(Action.DROP)
    comment = f"Listings that pass every rule tagged {tag}."
    with AuditLog(store, "markets") as audit, rule_catalog.naming_faulty_rule(
        rules, listings
    ):
        gate = QualityGate(
            audit, "passing_markets", listings, rules, comment, kind=SnapshotTable
        )
        gate.publish(listings, uuid4().hex)
    return gate.table.read()


def build_tagged_workflow(
    listings_path: str, catalog_path: str, definition: str | None = None
) -> Workflow:
    """Build a workflow of SQL tables over Parquet listings, with catalog rules selected by tag.

    ``definition`` is TOML with each table's SQL, comment and tags; the default is ``markets.toml``.
    """
    definition = (
        definition or resources.files(__package__).joinpath("markets.toml").read_text()
    )
    return load_workflow(
        definition, {"markets": listings_path, "quality_rules": catalog_path}
    )


def tagged_rule_report(
    store: Store, workflow: Workflow, catalog: DataFrame
) -> DataFrame:
    """Report cumulative pass/fail counts per table and rule, with each table's row count.

    ``workflow`` is the result of :func:`build_tagged_workflow`.
    """
    applied_rules = union_all(
        catalog.filter(col("tag") == entry.tag).select(
            lit(step.name).alias("dataset"),
            col("rule_name").alias("expectation"),
            "tag",
            lit(str(entry.action)).alias("action"),
            store.table(step.name).agg(count("*")).scalar().alias("published_rows"),
        )
        for step in workflow.steps
        for entry in step.rules
    )
    count_cols = ["passed_records", "failed_records"]
    committed_counts = read_rule_counts(store).filter("status = 'committed'")
    sums = (total(name).alias(name) for name in count_cols)
    counts = committed_counts.groupBy("dataset", "expectation").agg(*sums)
    report = applied_rules.join(counts, ["dataset", "expectation"], "left").fillna(
        0, count_cols
    )
    return report.select(
        "dataset", "expectation", "tag", "action", *count_cols, "published_rows"
    )


def markets_sql_tagged_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the listings through the tables of ``markets.toml``, and report on every rule."""
    listings, catalog = (
        dataset_files(data_dir, name) for name in ("markets", "quality_rules")
    )
    workflow = build_tagged_workflow(listings.path, catalog.path)
    store = workflow.run(Store.scratch(spark, "markets"))
    return tagged_rule_report(store, workflow, catalog.read(spark))


def rule_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings with a null website, location or state."""
    return VALIDITY.score(read_dataset(spark, data_dir, "markets"))


def rule_freshness(
    spark: SparkSession, data_dir: str, cutoff: date = FRESHNESS_CUTOFF
) -> DataFrame:
    """Mark listings updated after ``cutoff`` as fresh. Unparseable timestamps count as stale."""
    update_date = parse_us_time(col("update_time")).cast("date").alias("update_date")
    listings = read_dataset(spark, data_dir, "markets").select(
        "market_id", "update_time", update_date
    )
    return listings.withColumn("fresh_data", is_fresh(col("update_date"), cutoff))


def rule_any_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings with and without a social media channel in each state."""
    listings = read_dataset(spark, data_dir, "markets")
    return (
        RuleSet([SOCIAL_MEDIA_ACCESS])
        .score(listings, by=["state_name"])
        .drop("expectation")
    )


def rules_by_tag(
    spark: SparkSession, data_dir: str, tag: str = "validity"
) -> DataFrame:
    """Return the listings that pass every catalog rule with ``tag``."""
    listings, catalog = (
        read_dataset(spark, data_dir, t) for t in ("markets", "quality_rules")
    )
    return write_valid_listings(Store.scratch(spark, "markets"), listings, catalog, tag)


def rule_catalog_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the listings against the whole catalog, per rule and per tag."""
    tag_to_rules = rule_catalog.load_catalog(
        read_dataset(spark, data_dir, "quality_rules")
    )
    return rule_catalog.build_scorecard(
        read_dataset(spark, data_dir, "markets"), tag_to_rules
    )


def markets_current_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest listing for each market, and whether it is valid and maintained.

    Unparseable timestamps rank lowest. Ties are broken in favor of valid, then maintained listings.
    """
    is_maintained = is_fresh(col("updated_at")) & SOCIAL_MEDIA_ACCESS.holds()
    sort_key = struct(
        "updated_at",
        VALIDITY.all_hold().alias("is_valid"),
        is_maintained.alias("is_maintained"),
    )
    return (
        read_dataset(spark, data_dir, "markets")
        .withColumn("updated_at", parse_us_time(col("update_time")))
        .groupBy("market_id")
        .agg(F.max(sort_key).alias("newest"), count("*").alias("listings"))
        .select("market_id", "newest.*", "listings")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the listings to help choose rules."""
    return profile_text_columns(read_dataset(spark, data_dir, "markets"))


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new rules that nearly all listings satisfy, ready to add to the catalog."""
    tag_to_rules = rule_catalog.load_catalog(
        read_dataset(spark, data_dir, "quality_rules")
    )
    existing_rules = RuleSet(rule for rules in tag_to_rules.values() for rule in rules)
    return suggest_rules(read_dataset(spark, data_dir, "markets"), existing_rules)
