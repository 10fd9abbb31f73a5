"""Dataset lineage graph across all workflows and updates in the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, explode, struct

from siltgate.functions.json_values import json_array, json_text
from siltgate.functions.times import seconds_between
from siltgate.operators import event_log
from siltgate.operators.cycles import depths_and_cycles
from siltgate.operators.distances import all_pairs_distances, distances_from
from siltgate.operators.event_log import EVENT_ORDER, PAYLOAD, UPDATE
from siltgate.operators.joins import join_lookup
from siltgate.sources.datasets import read_dataset
from siltgate.sources.scratch import materialize


def lineage_edges(events: DataFrame) -> DataFrame:
    """Return distinct edges from each input (``src``) to any dataset (``dst``) that has read it."""
    dependencies = event_log.extract_dependencies(
        event_log.get_payloads(events, "flow_definition")
    )
    return (
        dependencies.select("input_dataset", "output_dataset")
        .toDF("src", "dst")
        .distinct()
    )


def lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's direct and transitive dependencies with the minimum hop count."""
    paths = all_pairs_distances(
        lineage_edges(read_dataset(spark, data_dir, "run_events"))
    )
    return paths.select(
        col("dst").alias("dataset"), col("src").alias("upstream"), "hops"
    )


def lineage_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's longest upstream path length and whether it is part of a cycle."""
    edges = lineage_edges(read_dataset(spark, data_dir, "run_events"))
    return depths_and_cycles(edges).withColumnRenamed("node", "dataset")


def quality_downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find datasets downstream of a dataset with failed records in its workflow's latest update."""
    events = read_dataset(spark, data_dir, "run_events")
    progress = event_log.get_payloads(
        event_log.of_latest_updates(events), "flow_progress"
    )
    failing_datasets = (
        event_log.extract_rule_results(progress)
        .filter("failed_records > 0 AND dataset IS NOT NULL")
        .select(col("dataset").alias("origin"))
        .distinct()
    )
    return (
        distances_from(failing_datasets, lineage_edges(events))
        .groupBy(col("node").alias("dataset"))
        .agg(count("*").alias("failing_upstreams"), F.min("hops").alias("nearest_hops"))
    )


def stale_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stale datasets with their count of more recently refreshed inputs and lag in hours.

    A dataset is refreshed when an update that defines it completes. Its inputs are taken from the
    latest such update.
    """
    refreshes = materialize(
        _last_refreshes(read_dataset(spark, data_dir, "run_events"))
    )
    input_refreshes = refreshes.selectExpr(
        "dataset AS input", "refreshed_at AS input_refreshed_at"
    )
    lag_hours = seconds_between(col("refreshed_at"), F.max("input_refreshed_at")) / 3600
    dependencies = refreshes.withColumn(
        "input", explode(array_distinct("inputs"))
    ).drop("inputs")
    return (
        join_lookup(dependencies, input_refreshes, ["input"], "inner")
        .filter("input_refreshed_at > refreshed_at")
        .groupBy("dataset", "refreshed_at")
        .agg(count("*").alias("newer_inputs"), lag_hours.alias("hours_behind"))
    )


def _last_refreshes(events: DataFrame) -> DataFrame:
    completed_updates = (
        event_log.get_update_payloads(events, "update_progress")
        .filter(json_text(PAYLOAD, "state") == "COMPLETED")
        .groupBy(*UPDATE)
        .agg(F.max("event_time").alias("refreshed_at"))
    )
    inputs = json_array(PAYLOAD, "input_datasets", "string").alias("inputs")
    definitions = event_log.get_payloads(events, "flow_definition").select(
        *UPDATE,
        *EVENT_ORDER,
        json_text(PAYLOAD, "output_dataset").alias("dataset"),
        inputs
    )
    return (
        join_lookup(
            definitions.filter("dataset IS NOT NULL"),
            completed_updates,
            UPDATE,
            "inner",
        )
        .groupBy("dataset")
        .agg(F.max(struct("refreshed_at", *EVENT_ORDER, "inputs")).alias("last"))
        .select("dataset", "last.refreshed_at", "last.inputs")
    )
