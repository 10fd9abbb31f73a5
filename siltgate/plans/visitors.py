"""Reports that join page views to the user change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, to_date, when

from siltgate.functions.columns import is_true
from siltgate.operators.changes import DELETED, SEQUENCE
from siltgate.operators.ordered import as_of_join
from siltgate.plans.users import FEED
from siltgate.sources.datasets import read_dataset
from siltgate.sources.files import DELIVERY


def hits_by_city_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hits and views by day and by the user's city as of the time of each hit."""
    hits = read_dataset(spark, data_dir, "page_hits")
    hits = hits.filter("hit_time IS NOT NULL AND hit_count > 0")
    # Anonymous hits never match a city, so pre-aggregate them to one row per day.
    day = to_date("hit_time")
    time = (
        when(col("user_id").isNull(), day).otherwise(col("hit_time")).alias("hit_time")
    )
    aggs = [count("*").alias("hits"), F.sum("hit_count").alias("views")]
    city_changes = _get_city_changes(read_dataset(spark, data_dir, "user_changes"))
    city_changes = city_changes.withColumnRenamed("changed_at", "hit_time")
    return (
        as_of_join(
            hits.groupBy("user_id", time).agg(*aggs),
            city_changes,
            ["user_id"],
            "hit_time",
            "city",
        )
        .groupBy(day.alias("hit_date"), "city")
        .agg(F.sum("hits").alias("hits"), F.sum("views").alias("views"))
    )


def hits_by_user_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and users by delivery and user status.

    The status is ``anonymous``, ``current``, ``removed`` or ``unknown`` (not in the feed). Hits are
    pre-aggregated to one row per user and delivery, so hot keys do not skew the join.
    """
    changes = read_dataset(spark, data_dir, "user_changes")
    latest_state = F.max(struct(SEQUENCE, DELETED)).alias("last")
    users = (
        FEED.changes(changes)
        .groupBy("user_id")
        .agg(latest_state)
        .select("user_id", "last.*")
    )
    is_truncated = (
        col(SEQUENCE) <= FEED.truncates(changes).agg(F.max(SEQUENCE)).scalar()
    )
    status = (
        when(col("user_id").isNull(), "anonymous")
        .when(col(SEQUENCE).isNull(), "unknown")
        .when(col(DELETED) | is_truncated, "removed")
        .otherwise("current")
    )
    return (
        read_dataset(spark, data_dir, "page_hits")
        .groupBy("user_id", DELIVERY)
        .agg(count("*").alias("hits"))
        .join(users, "user_id", "left")
        .withColumn("user_status", status)
        .groupBy(DELIVERY, "user_status")
        .agg(F.sum("hits").alias("hits"), count("user_id").alias("users"))
    )


def _get_city_changes(changes: DataFrame) -> DataFrame:
    """Return each user's resulting city per change timestamp, or null after a delete."""
    is_deleted = is_true(FEED.delete_when).alias("deleted")
    latest_state = F.max(struct("sequence_num", is_deleted, "city"))
    return (
        changes.dropna(subset=["user_id", "sequence_num", "changed_at"])
        .filter(~FEED.is_truncate())
        .groupBy("user_id", "changed_at")
        .agg(when(~latest_state["deleted"], latest_state["city"]).alias("city"))
    )
