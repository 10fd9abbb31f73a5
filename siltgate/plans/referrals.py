"""Ingestion, cleaning and analysis of page-to-page referral counts."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, lit

from siltgate.functions.columns import total, union_all
from siltgate.functions.text import to_int32
from siltgate.operators import sketches
from siltgate.operators.distances import distances_from
from siltgate.operators.page_rank import page_rank
from siltgate.operators.ranking import top_per_group
from siltgate.operators.rules import Action, Rule, RuleSet, required
from siltgate.sources.datasets import dataset_files, read_dataset
from siltgate.sources.files import DELIVERY, Files
from siltgate.sources.literals import create_literal_df
from siltgate.sources.store import Store
from siltgate.sources.tables import replace_table
from siltgate.streaming.definitions import load_workflow
from siltgate.streaming.deliveries import append_new_deliveries
from siltgate.streaming.steps import MaterializedView, Source, StreamingTable
from siltgate.streaming.workflow import Workflow, refusals_logged

PAGE = "Apache_Spark"
RAW = "clickstream_raw"
PREPARED = "clickstream_prepared"
TOP = "top_spark_referrers"
QUARANTINE = f"{PREPARED}_quarantine"
FILE_COLUMNS = (
    "curr_title string, prev_title string, n string, curr_id string, prev_id string, "
    "link_type string, delivery int"
)


def referral_rules(bad_counts: Action = Action.FAIL) -> RuleSet:
    """Return the prepared table's data quality rules."""
    title_rule = required("valid_current_page_title", "current_page_title")
    return RuleSet([title_rule, Rule("valid_count", "click_count > 0", bad_counts)])


def ingest_referrals(spark: SparkSession, source: str, storage: str) -> Store:
    """Append new JSON files from ``source`` to the raw table, keeping values as strings."""
    return Workflow("referrals", [_raw_table(source)]).run(Store(spark, storage))


def run_referral_job(
    spark: SparkSession, source: str, storage: str, page: str = PAGE
) -> Store:
    """Load new JSON files into the raw and prepared tables and refresh top referrals to ``page``.

    A delivery with a count that is not a positive integer is rejected and blocks later deliveries.
    """
    top_view = MaterializedView(
        TOP,
        reads=PREPARED,
        query=lambda prepared_df: get_top_referrals(prepared_df, page),
        comment=f"The ten largest referrals to the page {page}.",
    )
    steps = [_raw_table(source), _prepared_table(RAW), top_view]
    return Workflow("referrals", steps).run(Store(spark, storage))


def run_referral_sql_job(
    spark: SparkSession, source: str, storage: str, page: str = PAGE
) -> Store:
    """Run the SQL version of the referral job from ``referrals.toml``."""
    definition = resources.files(__package__).joinpath("referrals.toml").read_text()
    workflow = load_workflow(definition, {"referral_files": source}, {"page": page})
    return workflow.run(Store(spark, storage))


def run_traceable_referral_job(
    spark: SparkSession, source: str, storage: str, bad_counts: Action = Action.FAIL
) -> Store:
    """Load the raw and prepared tables, retaining the delivery ID on every row.

    After a rejected delivery, rerun with ``bad_counts`` set to quarantine. The job resumes from
    that delivery and writes invalid rows, with their original ``n``, to a quarantine table.
    """
    steps = [_raw_table(source), _prepared_table(RAW, bad_counts, keep_delivery=True)]
    return Workflow("referrals", steps).run(Store(spark, storage))


def reconcile_deliveries(store: Store) -> DataFrame:
    """Reconcile raw row counts with prepared and quarantined row counts for each delivery."""
    tables = {
        "raw_rows": RAW,
        "prepared_rows": PREPARED,
        "quarantined_rows": QUARANTINE,
    }
    tagged_dfs = (
        store.table(name).withColumn(metric, lit(1)) for metric, name in tables.items()
    )
    by_delivery = union_all(tagged_dfs).groupBy(DELIVERY)
    return by_delivery.agg(
        *(count(metric).alias(metric) for metric in tables),
        total(col("click_count") * col("prepared_rows")).alias("total_clicks"),
    )


def prepare(raw: DataFrame) -> DataFrame:
    """Cast and rename referral columns, retaining the original ``n`` and the delivery ID."""
    return raw.select(
        col("curr_title").alias("current_page_title"),
        to_int32("n").alias("click_count"),
        col("prev_title").alias("previous_page_title"),
        "n",
        DELIVERY,
    )


def get_top_referrals(prepared_df: DataFrame, page: str, size: int = 10) -> DataFrame:
    """Return the top referral rows for ``page`` by clicks, breaking ties by referrer ascending."""
    return (
        prepared_df.filter(col("current_page_title") == page)
        .select(col("previous_page_title").alias("referrer"), "click_count")
        .orderBy(desc("click_count"), asc_nulls_last("referrer"))
        .limit(size)
    )


def valid_referrals(clicks: DataFrame) -> DataFrame:
    """Return referrals from ``src`` to ``dst`` with non-null titles and positive ``clicks``."""
    edges = clicks.select("prev_title", "curr_title", to_int32("n")).toDF(
        "src", "dst", "clicks"
    )
    return edges.filter("src IS NOT NULL AND dst IS NOT NULL AND clicks > 0")


def referral_links(clicks: DataFrame) -> DataFrame:
    """Build the referral graph: one edge per ``src`` and ``dst``, weighted by total clicks."""
    return (
        valid_referrals(clicks)
        .groupBy("src", "dst")
        .agg(F.sum("clicks").alias("weight"))
    )


def clickstream_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw referrals into the prepared table, stopping at the first rejected delivery."""
    store = Store.scratch(spark, "referrals")
    with refusals_logged():
        Workflow(
            "referrals", [_prepared_table(dataset_files(data_dir, "clickstream"))]
        ).run(store)
    return store.table(PREPARED)


def top_referrers_per_page(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Write the top referrers per page, each with its share of the page's clicks."""
    clicks = referral_links(read_dataset(spark, data_dir, "clickstream"))
    clicks = clicks.toDF("referrer", "page", "click_count")
    totals = clicks.groupBy("page").agg(F.sum("click_count").alias("page_clicks"))
    top_df = top_per_group(clicks, ["page"], [desc("click_count"), "referrer"], size)
    share = col("click_count") / col("page_clicks")
    ranking = top_df.join(totals, "page").select(
        "page", "position", "referrer", "click_count", share.alias("click_share")
    )
    comment = "The strongest referrers of every page."
    return replace_table(
        Store.scratch(spark, "referrals"), "top_referrers", ranking, comment
    )


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click-weighted PageRank for all pages using ten iterations."""
    edges = referral_links(read_dataset(spark, data_dir, "clickstream"))
    return page_rank(edges).toDF("page", "score")


def referral_distance(
    spark: SparkSession, data_dir: str, page: str = PAGE
) -> DataFrame:
    """Return the shortest path length and next hop for every page that can reach ``page``."""
    edges = valid_referrals(read_dataset(spark, data_dir, "clickstream"))
    reversed_edges = edges.select(
        col("dst").alias("src"), col("src").alias("dst")
    ).distinct()
    origin = create_literal_df(spark, [(page,)], "origin string")
    distances = distances_from(origin, reversed_edges, hops_per_pass=3)
    return distances.select(
        col("node").alias("page"), "hops", col("via").alias("next_page")
    )


def summarize_referrers(store: Store, clicks: DataFrame) -> DataFrame:
    """Store a sketch per page and delivery, and merge them to estimate distinct referrers."""

    def build_sketches(df: DataFrame) -> DataFrame:
        valid_df = df.withColumnRenamed("curr_title", "page").filter(
            col("page").isNotNull()
        )
        return sketches.build_distinct_sketches(
            valid_df, ["page", DELIVERY], "prev_title"
        )

    comment = "A sketch of the referrers of each page in each delivery."
    table = append_new_deliveries(
        store, "referrer_sketches", clicks, build_sketches, comment
    )
    return sketches.estimate_distinct(table.read(), ["page"], "referrers")


def approx_distinct_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct referrers per page."""
    clicks = read_dataset(spark, data_dir, "clickstream")
    return summarize_referrers(Store.scratch(spark, "referrals"), clicks)


def approx_heavy_referrers(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Return referrers that appear in at least ``share`` of all rows, with approximate counts."""
    clicks = read_dataset(spark, data_dir, "clickstream")
    return sketches.heavy_hitters(clicks, "prev_title", share).toDF(
        "referrer", "estimated_rows"
    )


def _raw_table(source: str) -> StreamingTable:
    files = Files("referral_files", source, "json", FILE_COLUMNS)
    return StreamingTable(
        RAW, reads=files, comment="Referral counts as the files brought them."
    )


def _prepared_table(
    raw: Source, bad_counts: Action = Action.FAIL, keep_delivery: bool = False
) -> StreamingTable:
    return StreamingTable(
        PREPARED,
        reads=raw,
        query=prepare,
        rules=referral_rules(bad_counts),
        per_delivery=True,
        leave_out=["n"] if keep_delivery else ["n", DELIVERY],
        comment="Referrals with a checked, typed click count.",
    )
