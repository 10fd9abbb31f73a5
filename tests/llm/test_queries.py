"""Validate queries on the sample tables against reference SQL or held-out labels."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from siltgate.llm import queries, queries_duckdb
from siltgate.sources.datasets import read_dataset
from tests.comparing import assert_same_as_sql


@pytest.mark.parametrize("name", ["exact_copy_groups", "benchmark_contamination"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    result_df = getattr(queries, name)(spark, sample_dir)
    sql = getattr(queries_duckdb, name.upper())
    assert assert_same_as_sql(result_df, sql, sample_dir)


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    held_out_df = queries.document_languages(spark, sample_dir).filter("held_out")
    labelled_df = held_out_df.join(
        read_dataset(spark, sample_dir, "documents"), "doc_id"
    )
    assert labelled_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] > 0.97


def test_bigram_model_outperforms_unigram_on_held_out_documents(spark, sample_dir):
    held_out_df = queries.language_model_scores(spark, sample_dir).filter("held_out")
    count, base_score, score = held_out_df.agg(
        F.count("*"), F.sum("base_score"), F.sum("score")
    ).first()
    assert 70 < count < 130 and base_score < score < 0
