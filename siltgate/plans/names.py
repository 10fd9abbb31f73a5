"""Ingestion job and derived tables for birth counts by year, first name, county and sex."""

from collections.abc import Mapping
from datetime import date
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    current_timestamp,
    desc,
    lit,
    struct,
    when,
)

from siltgate.functions.columns import union_all
from siltgate.functions.regression import fit_integer_regression
from siltgate.functions.text import snake_case_columns, to_int32
from siltgate.operators.changes import ChangeFeed
from siltgate.operators.ranking import with_rank_in_group, top_per_group
from siltgate.operators.rules import Action, Rule, RuleSet, required
from siltgate.sources.datasets import dataset_files, read_dataset
from siltgate.sources.files import DELIVERY, Files
from siltgate.sources.records import RESCUED
from siltgate.sources.scratch import leaving_nothing, materialize
from siltgate.sources.store import Store
from siltgate.sources.tables import replace_table
from siltgate.streaming.audit import delivery_status
from siltgate.streaming.definitions import load_workflow
from siltgate.streaming.deliveries import for_each_new_delivery
from siltgate.streaming.steps import MaterializedView, Source, StreamingTable
from siltgate.streaming.summaries import Summary, SummaryTarget
from siltgate.streaming.targets import CurrentTarget
from siltgate.streaming.workflow import Workflow, refusals_logged

BRONZE = "baby_names_bronze"
SILVER = "baby_names_silver"
FILE_COLUMNS = (
    "Year string, `First Name` string, County string, Sex string, Count string"
)


def name_rules(max_year: int | None = None, action: Action = Action.FAIL) -> RuleSet:
    """Return the silver table's data quality rules. ``max_year`` defaults to the current year."""
    max_year = date.today().year if max_year is None else max_year
    return RuleSet(
        [
            required("valid_first_name", "first_name"),
            Rule("valid_count", "count > 0", action),
            Rule("valid_year", f"year <= {max_year:d}", action),
        ]
    )


def ingest_names(
    spark: SparkSession,
    source: str,
    storage: str,
    options: Mapping[str, str] | None = None,
) -> Store:
    """Append new CSV files from ``source`` to the bronze table with an ingestion timestamp."""
    return Workflow("names", [_bronze_table(source, options)]).run(
        Store(spark, storage)
    )


def run_names_job(
    spark: SparkSession,
    source: str,
    storage: str,
    year: int = 2021,
    options: Mapping[str, str] | None = None,
) -> Store:
    """Load new CSV files into bronze and silver, then refresh ``top_baby_names_<year>``.

    A delivery with an invalid count or a future year is rejected and blocks later deliveries.
    ``options`` are passed to the CSV reader.
    """
    top_view = MaterializedView(
        f"top_baby_names_{year}",
        reads=SILVER,
        query=lambda silver_df: get_top_names(silver_df, year),
        comment=f"The ten most given names of {year}.",
    )
    steps = [
        _bronze_table(source, options),
        _silver_table(BRONZE, name_rules()),
        top_view,
    ]
    return Workflow("names", steps).run(Store(spark, storage))


def run_names_sql_job(spark: SparkSession, source: str, storage: str) -> Store:
    """Run the SQL version of the names job from ``names.toml``, with a fixed maximum year."""
    definition = resources.files(__package__).joinpath("names.toml").read_text()
    return load_workflow(definition, {"name_files": source}).run(Store(spark, storage))


def update_status(store: Store) -> DataFrame:
    """Return each bronze delivery's silver load status (committed, failed or blocked) by rule."""
    return delivery_status(store, SILVER, name_rules(), store.table(BRONZE))


def refresh_valid_names(
    store: Store, raw: Source, max_year: int, full: bool = False
) -> DataFrame:
    """Refresh silver, dropping invalid rows. ``full`` rebuilds it, e.g. after a rule change."""
    silver = StreamingTable(
        SILVER,
        reads=raw,
        query=typed,
        rules=name_rules(max_year, Action.DROP),
        comment="Name counts with a valid year and count.",
    )
    Workflow("names", [silver]).run(store, full_refresh=[SILVER] if full else [])
    return store.table(SILVER)


def refresh_name_totals(store: Store, names: DataFrame) -> DataFrame:
    """Add each new delivery of raw ``names`` to the stored birth totals per year and name."""
    keys = ["year", "first_name"]

    def compute_subtotals(df: DataFrame) -> DataFrame:
        by_delivery = counted(df).groupBy(*keys, DELIVERY)
        return by_delivery.agg(F.sum("count").alias("births"), count("*").alias("rows"))

    summary = Summary(keys, sums={"total_count": "births", "source_rows": "rows"})
    comment = "Births per year and first name."
    target = SummaryTarget(
        store, "name_totals", compute_subtotals(names), summary, comment
    )
    for_each_new_delivery(names, target.table, target.merge, compute_subtotals)
    return target.table.read()


def upsert_name_counts(store: Store, names: DataFrame) -> DataFrame:
    """Upsert each new delivery of raw ``names``, keyed by year, name, county and sex."""
    feed = ChangeFeed(["year", "first_name", "county", "sex"], sequence_by=DELIVERY)
    comment = "The most recently stated count of each year, name, county and sex."
    target = CurrentTarget(store, "name_counts", counted(names), feed, comment)
    for_each_new_delivery(names, target.table, target.merge, counted)
    return target.table.read()


def typed(names: DataFrame) -> DataFrame:
    """Cast ``year`` and ``count`` in raw or bronze rows to integers, or null if unparseable."""
    renamed_df = names.withColumnsRenamed({"birth_year": "year", "name_count": "count"})
    return renamed_df.withColumns(
        {"year": to_int32("year"), "count": to_int32("count")}
    )


def counted(names: DataFrame) -> DataFrame:
    """Return the :func:`typed` rows with a non-null year and a positive count."""
    return typed(names).filter("year IS NOT NULL AND count > 0")


def get_top_names(silver_df: DataFrame, year: int, size: int = 10) -> DataFrame:
    """Return the names with the most births in ``year``, breaking ties by name ascending."""
    return (
        _yearly_totals(silver_df.filter(col("year") == year))
        .select("first_name", "total_count")
        .orderBy(desc("total_count"), asc_nulls_last("first_name"))
        .limit(size)
    )


def baby_names_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw name counts into the silver table, stopping at the first rejected delivery."""
    store = Store.scratch(spark, "names")
    silver = _silver_table(dataset_files(data_dir, "baby_names"), name_rules())
    with refusals_logged():
        Workflow("names", [silver]).run(store)
    return store.table(SILVER)


def baby_names_full_refresh(
    spark: SparkSession,
    data_dir: str,
    old_max_year: int = 2024,
    new_max_year: int = 2026,
) -> DataFrame:
    """Compare silver by year before and after a full refresh with a new maximum year."""
    store = Store.scratch(spark, "names")
    raw = dataset_files(data_dir, "baby_names")
    before = refresh_valid_names(store, raw, old_max_year).select(
        "year", lit(1).alias("before")
    )
    after = refresh_valid_names(store, raw, new_max_year, full=True).select(
        "year", "count"
    )
    return (
        union_all([before, after])
        .groupBy("year")
        .agg(
            count("before").alias("rows_before"),
            count("count").alias("rows_after"),
            F.sum("count").alias("total_count"),
        )
        .filter("rows_after > 0")
    )


def name_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return births per year and name from a summary table refreshed after each delivery."""
    names = read_dataset(spark, data_dir, "baby_names")
    return refresh_name_totals(Store.scratch(spark, "names"), names)


def scd1_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's count from its latest delivery (SCD Type 1), taking the highest on ties."""
    names = read_dataset(spark, data_dir, "baby_names")
    return upsert_name_counts(Store.scratch(spark, "names"), names)


def top_names_per_year(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Write the most popular names per year, with each name's rank in the previous year."""
    with leaving_nothing(spark):
        totals = materialize(
            _yearly_totals_from_raw(read_dataset(spark, data_dir, "baby_names"))
        )
        ranking = _rank_names_by_year(totals, size)
        comment = "The most given names of every year."
        return replace_table(
            Store.scratch(spark, "names"), "top_names", ranking, comment
        )


def _rank_names_by_year(totals: DataFrame, size: int) -> DataFrame:
    sort_key = struct((-col("total_count")).alias("shortfall"), "first_name")
    next_year = (col("year").cast("bigint") + 1).alias("year")
    prev_df = totals.select(next_year, "first_name", sort_key.alias("standing"))
    top_df = top_per_group(totals, ["year"], [sort_key], size)
    top_df = top_df.join(prev_df, ["year", "first_name"], "left")
    return with_rank_in_group(
        top_df, prev_df, ["year"], "standing", "previous_position"
    ).select("year", "position", "first_name", "total_count", "previous_position")


def name_count_forecast(
    spark: SparkSession, data_dir: str, last_year: int = 2024
) -> DataFrame:
    """Forecast each name's births in ``last_year + 1`` by linear regression on earlier years.

    Requires at least three years with births per name. Missing years are omitted, not zero-filled.
    """
    totals = _yearly_totals_from_raw(read_dataset(spark, data_dir, "baby_names"))
    # With the forecast year as the origin, the intercept is the forecast.
    year_offset = col("year").cast("bigint") - (last_year + 1)
    slope, forecast = fit_integer_regression(year_offset, col("total_count"))
    return (
        totals.filter(col("year") <= last_year)
        .groupBy("first_name")
        .agg(
            count("*").cast("int").alias("years_seen"),
            _zero_if_negligible(slope).alias("slope"),
            _zero_if_negligible(forecast).alias("forecast"),
        )
        .filter("years_seen >= 3")
    )


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) <= 1e-6, 0.0).otherwise(value)


def _yearly_totals(silver_df: DataFrame) -> DataFrame:
    return silver_df.groupBy("year", "first_name").agg(
        F.sum("count").alias("total_count")
    )


def _yearly_totals_from_raw(names: DataFrame) -> DataFrame:
    return _yearly_totals(counted(names).filter(col("first_name").isNotNull()))


def _bronze_table(source: str, options: Mapping[str, str] | None) -> StreamingTable:
    def prepare_bronze(df: DataFrame) -> DataFrame:
        return snake_case_columns(df).withColumn(
            "ingestion_timestamp", current_timestamp()
        )

    return StreamingTable(
        BRONZE,
        reads=Files(
            "name_files",
            source,
            "csv",
            FILE_COLUMNS,
            numbered=True,
            options=options or {},
        ),
        query=prepare_bronze,
        comment="Name counts as the files brought them, with their load time.",
    )


def _silver_table(bronze: Source, rules: RuleSet) -> StreamingTable:
    return StreamingTable(
        SILVER,
        reads=bronze,
        query=typed,
        rules=rules,
        per_delivery=True,
        leave_out=[DELIVERY, RESCUED],
        comment="Name counts with a checked, typed year and count.",
    )
