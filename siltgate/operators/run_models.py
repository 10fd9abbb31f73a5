"""Models trained on earlier updates in the event log and used to score later ones."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log1p,
    stddev_samp,
    to_date,
    when,
)

from siltgate.functions.json_values import json_number, json_text
from siltgate.operators import event_log
from siltgate.operators.event_log import UPDATE
from siltgate.operators.joins import join_lookup
from siltgate.sources.scratch import materialize, materialize_with_metric

MIN_OBSERVATIONS = 3
RATE_TOLERANCE = 1e-6
FEATURES = ("utilization", "peak_utilization", "queue", "executors", "resize_failed")


def quality_anomalies(
    events: DataFrame, train_before: date, num_stddevs: float = 3
) -> DataFrame:
    """Flag failure rates more than ``num_stddevs`` standard deviations above the training mean.

    An observation is the failure rate for one rule, dataset and update. Observations on or after
    ``train_before`` are scored if their rule has at least three observations before that date.
    """
    rule_keys = ["workflow_id", "dataset", "expectation"]
    total_records = F.sum("passed_records") + F.sum("failed_records")
    observations = materialize(
        event_log.extract_rule_results(
            event_log.get_update_payloads(events, "flow_progress")
        )
        .dropna(subset=["dataset", "expectation", "passed_records", "failed_records"])
        .groupBy(*rule_keys, "update_id")
        .agg(
            when(total_records > 0, F.sum("failed_records") / total_records).alias(
                "failure_rate"
            ),
            (to_date(F.min("event_time")) < train_before).alias("training"),
        )
        .filter(col("failure_rate").isNotNull())
    )
    threshold = avg("failure_rate") + num_stddevs * stddev_samp("failure_rate")
    thresholds = (
        observations.filter("training")
        .groupBy(*rule_keys)
        .agg(when(count("*") >= MIN_OBSERVATIONS, threshold).alias("threshold"))
        .filter(col("threshold").isNotNull())
    )
    return join_lookup(
        observations.filter("NOT training"), thresholds, rule_keys, "inner"
    ).select(
        *UPDATE,
        "dataset",
        "expectation",
        "failure_rate",
        "threshold",
        (col("failure_rate") - col("threshold") > RATE_TOLERANCE).alias("is_anomaly"),
    )


def failure_probabilities(events: DataFrame, train_before: date) -> DataFrame:
    """Predict the failure probability of updates that start on or after ``train_before``.

    Fits a logistic regression on earlier updates, using only resource and autoscale features. If
    the training set has fewer than two classes, falls back to the smoothed failure rate, with a
    small adjustment so that updates with higher utilization still rank as riskier.
    """
    is_training = to_date("started_at") < train_before
    training_counts = array(
        count_if(is_training), count_if(is_training & col("failed"))
    )
    updates, (num_examples, num_failures) = materialize_with_metric(
        extract_update_features(events), training_counts
    )
    if 0 < num_failures < num_examples:
        probability = _fitted_probability(updates.filter(is_training), num_examples)
    else:
        base_rate = (num_failures + 0.05) / (num_examples + 0.1)
        probability = base_rate + (col("utilization") - base_rate) / 1000
    return updates.filter(~is_training).select(
        *UPDATE, probability.alias("failure_probability")
    )


def extract_update_features(events: DataFrame) -> DataFrame:
    """Return ``started_at``, the ``failed`` label and :data:`FEATURES` for each started update."""
    event_types = ("update_progress", "cluster_resources", "autoscale")
    update_events = event_log.filter_update_events(
        event_log.filter_by_event_type(events, "create_update", *event_types)
    )

    def clip_metric(field: str, upper_bound: float) -> Column:
        """Clip a resource metric to ``[0, upper_bound]`` so an outlier cannot dominate the fit."""
        value = json_number("cluster_resources", field)
        return when(
            value.isNotNull(), greatest(least(value, lit(upper_bound)), lit(0.0))
        )

    metrics = event_log.with_payload_per_type(update_events, *event_types).select(
        *UPDATE,
        when(col("event_type") == "create_update", col("event_time")).alias("created"),
        (json_text("update_progress", "state") == "FAILED").alias("failed"),
        (json_text("autoscale", "status") == "FAILED").alias("resize_failed"),
        clip_metric("avg_task_slot_utilization", 1.0).alias("utilization"),
        clip_metric("avg_num_queued_tasks", 1e9).alias("queued"),
        clip_metric("num_executors", 1e9).alias("executors"),
    )
    return (
        metrics.groupBy(*UPDATE)
        .agg(
            F.min("created").alias("started_at"),
            (count_if("failed") > 0).alias("failed"),
            avg("utilization").alias("utilization"),
            F.max("utilization").alias("peak_utilization"),
            avg(log1p("queued")).alias("queue"),
            avg(log1p("executors")).alias("executors"),
            (count_if("resize_failed") > 0).cast("double").alias("resize_failed"),
        )
        .filter(col("started_at").isNotNull())
        .fillna(0.0, list(FEATURES))
    )


def _fitted_probability(training_df: DataFrame, num_examples: int) -> Column:
    """Fit the model and return it as a column expression. Regularization weakens with more data."""
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        training_df
    )
    model = LogisticRegression(regParam=1 / num_examples, tol=1e-4).fit(
        vectors.select("features", col("failed").cast("double").alias("label"))
    )
    weighted_features = (
        float(w) * col(name) for w, name in zip(model.coefficients, FEATURES)
    )
    return 1 / (1 + exp(-sum(weighted_features, lit(model.intercept))))
