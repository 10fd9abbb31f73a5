"""Trend reports on the shared event log: costs, changes, anomalies and failure risk."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from siltgate.operators import run_history, run_models
from siltgate.sources.datasets import read_dataset

TRAIN_BEFORE = date(2026, 3, 1)


def quality_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily failure rate of each rule across all updates."""
    return run_history.daily_quality(read_dataset(spark, data_dir, "run_events"))


def update_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per update with its initiator, timing, final state, size and failure count."""
    return run_history.summarize_updates(read_dataset(spark, data_dir, "run_events"))


def autoscale_resize_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resize request with its outcome and duration in seconds."""
    return run_history.resize_times(read_dataset(spark, data_dir, "run_events"))


def executor_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and idle executor hours per workflow and day."""
    return run_history.executor_hours(read_dataset(spark, data_dir, "run_events"))


def lineage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset dependencies added or removed by each update."""
    return run_history.lineage_changes(read_dataset(spark, data_dir, "run_events"))


def runtime_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates in which a workflow's runtime version changed."""
    return run_history.runtime_upgrades(read_dataset(spark, data_dir, "run_events"))


def quality_anomalies(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Flag updates after the training period in which a rule's failure rate is abnormally high."""
    return run_models.quality_anomalies(
        read_dataset(spark, data_dir, "run_events"), train_before
    )


def update_failure_model(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Train on earlier updates' load metrics and predict each later update's failure probability."""
    events = read_dataset(spark, data_dir, "run_events")
    return run_models.failure_probabilities(events, train_before)
