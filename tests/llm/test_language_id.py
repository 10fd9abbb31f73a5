import random

import pytest
from pyspark.sql.functions import lit

from siltgate.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpora import documents, edge_case_rows

COLUMNS = "doc_id long, text string, lang string"
# Three synthetic languages. Two share an alphabet and differ only in letter order.
SYLLABLES = {
    "ka": ["ka", "ri", "mo", "tu"],
    "ak": ["akt", "irm", "om", "uk"],
    "zh": ["жи", "да"],
}


def synthetic_text(language, seed, num_words=20):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    languages = ["ka"] * 400 + ["ak"] * 30 + ["zh"] * 4
    rows = [
        (seed, synthetic_text(lang, seed), lang) for seed, lang in enumerate(languages)
    ]
    invalid_rows = [(1, None, "xx"), (2, "123", "xx"), (3, "no label", None)]
    docs = documents(spark, rows + rows[:1] * 300 + invalid_rows, COLUMNS)
    return fit_language_model(docs, sample_size=60, landmarks=30)


def test_identifies_rare_languages_in_held_out_texts(spark, model):
    assert model.languages == ["ak", "ka", "zh"]
    rows = [
        (n, synthetic_text(lang, 1000 + n).upper(), lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    rows.append((99, "1 " * 50_000 + synthetic_text("ak", 5), "ak"))
    predictions = identify_languages(documents(spark, rows, COLUMNS), model).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_handles_edge_case_rows_and_unknown_scripts(spark, model):
    rows = edge_case_rows() + [(1, "12 + 3 😀"), (2, "言語モデルの訓練データ")]
    docs = documents(spark, rows).withColumn("score", lit("old"))
    predictions = identify_languages(docs, model).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= (0.2 if row.doc_id in (1, 2) else 1)


def test_empty_tables(spark, model):
    empty_df = documents(spark, [], COLUMNS)
    assert identify_languages(empty_df, model).collect() == []
    predictions_df = identify_languages(
        documents(spark, [(1, "kari")]), fit_language_model(empty_df)
    )
    assert [(row.lang_pred, row.score) for row in predictions_df.collect()] == [
        ("und", 0.0)
    ]
