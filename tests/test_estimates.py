"""Check that approximate results stay within their error bounds."""

from math import sqrt

import pytest
from pyspark.sql.functions import col

from siltgate.operators.run_models import failure_probabilities
from siltgate.plans import hits, monitoring, trends
from siltgate.plans.common_duckdb import EVENT_CTES
from siltgate.sources.datasets import read_dataset
from tests.comparing import assert_same_rows, connect_duckdb

OUTCOMES_SQL = f"""
WITH {EVENT_CTES}
SELECT workflow_id, update_id, coalesce(avg(utilization), 0) AS utilization,
       min(update_log.event_time) FILTER (event_type = 'create_update') < '2026-03-01' AS training,
       bool_or(event_type = 'update_progress' AND (payload ->> 'state') = 'FAILED')
           IS TRUE AS failed
FROM update_log LEFT JOIN samples USING (workflow_id, update_id, event_id)
GROUP BY 1, 2 HAVING training IS NOT NULL
"""

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["large_sample_dir", "awkward_dir", "empty_dir"]
)


@parametrize_datasets
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    sql = f"""WITH {EVENT_CTES} SELECT workflow_id, list(utilization) FROM samples
              WHERE workflow_id IS NOT NULL AND utilization IS NOT NULL GROUP BY 1"""
    with connect_duckdb(data_dir) as conn:
        samples = dict(conn.sql(sql).fetchall())
    estimates = monitoring.approx_utilization_quantiles(spark, data_dir).collect()
    assert dict(row[:2] for row in estimates) == {
        key: len(readings) for key, readings in samples.items()
    }
    for row in estimates:
        values = samples[row.workflow_id]
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95)):
            assert estimate in values
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.01
            ) * len(values)
            assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(
                values
            )


@parametrize_datasets
def test_sampled_rates_are_within_sampling_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_df = hits.ALL_RULES.score(read_dataset(spark, data_dir, "page_hits"))
    rows = (
        hits.sampled_rule_rates(spark, data_dir).join(exact_df, "expectation").collect()
    )
    assert len(rows) == 3
    for row in rows:
        assert row.input_rows == row.passed_records + row.failed_records
        assert abs(row.sample_rows - row.input_rows / 10) <= 2 * sqrt(row.input_rows)
        if row.sample_rows:
            rate = row.failed_records / row.input_rows
            tolerance = 3 / row.sample_rows + 5 * sqrt(
                rate * (1 - rate) / row.sample_rows
            )
            assert row.failure_rate == pytest.approx(rate, abs=tolerance)
        else:
            assert row.failure_rate is None


def test_failure_model_outperforms_baselines_on_holdout_updates(
    spark, large_sample_dir
):
    with connect_duckdb(large_sample_dir) as conn:
        outcomes = conn.sql(OUTCOMES_SQL).df()
    predictions = (
        trends.update_failure_model(spark, large_sample_dir).toPandas().merge(outcomes)
    )
    assert len(predictions) == (~outcomes.training).sum()

    def roc_auc(scores):
        num_positives = predictions.failed.sum()
        num_negatives = (~predictions.failed).sum()
        return (
            scores.rank()[predictions.failed].mean() - (num_positives + 1) / 2
        ) / num_negatives

    def brier_score(probabilities):
        return ((probabilities - predictions.failed) ** 2).mean()

    assert roc_auc(predictions.failure_probability) > roc_auc(predictions.utilization)
    base_rate = outcomes.failed[outcomes.training].mean()
    assert brier_score(predictions.failure_probability) < brier_score(base_rate)


def test_failure_model_has_no_label_leakage(spark, sample_dir):
    events_df = read_dataset(spark, sample_dir, "run_events")
    scores = failure_probabilities(events_df, trends.TRAIN_BEFORE).collect()
    is_scored = col("origin.update_id").isin([row.update_id for row in scores])
    masked_df = events_df.where(~is_scored | (col("event_type") != "update_progress"))
    assert_same_rows(failure_probabilities(masked_df, trends.TRAIN_BEFORE), scores)


@pytest.mark.parametrize(
    "kept",
    [
        pytest.param("true", id="odd_readings"),
        pytest.param("event_time > '2026-03-02'", id="no_training"),
        pytest.param("event_type <> 'update_progress'", id="no_failures"),
        pytest.param("event_type LIKE '%update%'", id="no_readings"),
    ],
)
def test_failure_model_returns_valid_probabilities_for_edge_cases(
    spark, awkward_dir, kept
):
    events_df = read_dataset(spark, awkward_dir, "run_events").where(kept)
    scores = failure_probabilities(events_df, trends.TRAIN_BEFORE).collect()
    assert scores
    assert all(0 <= row.failure_probability <= 1 for row in scores)
