"""Corpus pipeline: language filtering, exact and near deduplication, decontamination, tokenization.

Each stage takes a session, the previous stage's output, and the input data directory. The first
four stages only filter rows and preserve all columns. Null ids and other null columns pass through,
long texts are not truncated, and empty input produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, struct

from siltgate.llm import bpe
from siltgate.llm.decontamination import find_contamination
from siltgate.llm.exact_dedup import drop_exact_duplicates
from siltgate.llm.jaccard_join import drop_near_duplicates
from siltgate.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
)
from siltgate.llm.queries import load_word_vocabulary
from siltgate.session import build_session
from siltgate.sources.datasets import read_dataset
from siltgate.sources.scratch import leaving_nothing, materialize, workspace

# Below this score, every language's one-vs-rest classifier rejects the text.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, empty, have no letters, or match no language in ``lang``.

    Rows without a ``lang`` label are still classified. If no row is labeled, keep every text that
    contains a letter.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return _filter_by_annotation(
        docs, lambda df: identify_languages(df, model), is_known
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    Null text is treated as empty. Duplicate rows are reduced to one.
    """
    return drop_exact_duplicates(docs, keep="largest")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each connected component of near-duplicates.

    Texts are linked at a Jaccard similarity threshold of 0.8 over 5-word shingles. Texts without
    words never match and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in 13-grams shared with ``benchmark``.

    Texts without words are kept. Duplicate rows are either all kept or all dropped.
    """
    benchmark = read_dataset(spark, sf_dir, "benchmark")
    is_clean = ~col("contaminated")
    return _filter_by_annotation(
        docs, lambda df: find_contamination(df, benchmark), is_clean
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the decoded text's SHA-256 for each row.

    A null or empty text has no tokens.
    """
    encoded_df = bpe.encode(
        docs.select("doc_id", "text"), load_word_vocabulary(), and_decode=True
    )
    decoded_hash = sha2("decoded", 256).alias("decoded_sha256")
    return encoded_df.select("doc_id", "token_ids", "n_tokens", decoded_hash)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("ngram_jaccard_join", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_dataset(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark) as scratch_dir:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
        return materialize(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line or ``spark-submit`` and write the output."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    options = parser.parse_args(argv)
    spark = build_session()
    with leaving_nothing(spark):
        run(spark, options.tables).write.parquet(options.output)


def _filter_by_annotation(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on the columns added by ``annotate`` without overwriting any input column."""
    annotated_df = annotate(docs.select("doc_id", "text", struct("*").alias("whole")))
    return annotated_df.filter(condition).select("whole.*")


if __name__ == "__main__":
    main()
