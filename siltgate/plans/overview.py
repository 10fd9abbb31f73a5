"""Cross-dataset reports: data quality rule results and workflow table inventory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from siltgate.functions.columns import union_all
from siltgate.plans import hits, markets, names, referrals, users
from siltgate.sources.datasets import dataset_files, read_dataset
from siltgate.sources.store import Store


def rule_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passed and failed records for each job's rules over its full input.

    This dry run writes nothing and previews what the jobs would warn about, drop or reject.
    """
    clicks, name_counts, page_hits, listings = (
        read_dataset(spark, data_dir, table)
        for table in ("clickstream", "baby_names", "page_hits", "markets")
    )
    results = {
        referrals.PREPARED: referrals.referral_rules().score(referrals.prepare(clicks)),
        names.SILVER: names.name_rules().score(names.typed(name_counts)),
        hits.TARGET: hits.ALL_RULES.score(page_hits),
        "markets": markets.VALIDITY.score(listings),
    }
    labeled_dfs = (
        df.select(lit(name).alias("dataset"), "*") for name, df in results.items()
    )
    return union_all(labeled_dfs)


def user_table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user workflow and list its tables, with their comments, columns and row counts."""
    changes = dataset_files(data_dir, "user_changes")
    workflow = users.build_user_workflow(
        changes, users.current_table(), users.history_table()
    )
    store = workflow.run(Store.scratch(spark, workflow.name))
    return store.inventory(step.name for step in workflow.steps)
