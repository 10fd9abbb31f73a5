"""Tests for malformed encodings. All texts are synthetic; most are deliberately invalid UTF-8."""

import pytest

from siltgate.llm import bpe
from siltgate.llm.decontamination import find_contamination
from siltgate.llm.exact_dedup import find_exact_duplicate_groups
from siltgate.llm.language_id import fit_language_model, identify_languages
from siltgate.llm.pii import find_pii, redacted_text
from siltgate.llm.queries import load_word_vocabulary
from siltgate.sources.literals import create_literal_df
from tests.llm.corpora import documents_from_bytes

CONTENTS = [b"Caf\xe9 kari", b"caf\xe9 KARI", b"caf\xe8 kari"]
CONTENTS += [b"a\x80", b"a\x81", b"\xff", b"kari"]


@pytest.fixture
def docs(spark):
    return documents_from_bytes(spark, CONTENTS)


def column(df, col):
    return [row[1] for row in sorted(df.select("doc_id", col).collect())]


def test_texts_differing_only_in_invalid_bytes_are_not_duplicates(docs):
    assert column(find_exact_duplicate_groups(docs), "keep_id") == [0, 0, 2, 3, 4, 5, 6]


def test_language_id_fits_and_predicts_on_valid_letters(docs):
    predictions_df = identify_languages(docs, fit_language_model(docs))
    assert column(predictions_df, "lang_pred") == ["ka"] * 5 + ["und", "ka"]


def test_fully_redacts_pii_after_invalid_bytes(spark):
    docs = documents_from_bytes(
        spark, [b"caf\xe9 \xf0 to a@example.com \xe2\x82 10.0.0.1 ok"]
    )
    redacted = column(find_pii(docs, passes=1), redacted_text())
    assert redacted == ["caf\ufffd \ufffd to [PII] \ufffd [PII] ok"]


def test_detects_contamination_after_invalid_bytes(spark, docs):
    benchmark_df = create_literal_df(spark, [(1, "kari")], "item_id long, text string")
    assert column(find_contamination(docs, benchmark_df), "n_hit") == [
        1,
        1,
        1,
        0,
        0,
        0,
        1,
    ]


def test_encodes_invalid_bytes_as_replacement_characters(spark, docs):
    sanitized = [content.decode(errors="replace").encode() for content in CONTENTS]
    input_dfs = (docs, documents_from_bytes(spark, sanitized))
    vocabulary = load_word_vocabulary()
    actual, expected = (
        column(bpe.encode(df, vocabulary), "token_ids") for df in input_dfs
    )
    assert actual == expected
