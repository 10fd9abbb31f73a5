"""Queries that run each corpus operator on a full table, replacing large outputs with digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    from_json,
    get,
    lit,
    sha2,
    size,
    struct,
    transform,
    when,
)

from siltgate.llm import bpe, spans, warc
from siltgate.llm.bloom_lm import fit_bloom_model, score_texts
from siltgate.llm.decontamination import find_contamination
from siltgate.llm.documents import fold, text_or_empty
from siltgate.llm.exact_dedup import find_exact_duplicate_groups
from siltgate.llm.jaccard_join import find_near_duplicate_groups
from siltgate.llm.language_id import fit_language_model, identify_languages
from siltgate.llm.pii import PII_PATTERNS, IDENTIFIER_KIND, find_pii
from siltgate.llm.sharding import assign_shards, framed_size
from siltgate.llm.substring_dedup import remove_duplicate_substrings
from siltgate.operators.joins import join_lookup
from siltgate.sources.datasets import read_dataset
from siltgate.sources.scratch import materialize, workspace


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with a 10% holdout."""
    docs = read_dataset(spark, data_dir, "documents")
    held_out = fold(10) == 0
    scores = score_texts(docs, fit_bloom_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing duplicate substrings of at least 400 bytes."""
    return remove_duplicate_substrings(
        read_dataset(spark, data_dir, "documents"), min_length=400
    ).select(
        "doc_id",
        "n_bytes",
        spans.total_span_length(col("removed")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_dataset(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=13, min_percent=5).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with a 25% holdout."""
    docs = read_dataset(spark, data_dir, "documents")
    held_out = fold(4) == 2
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates and count links at a Jaccard threshold of 0.85 on 4-word shingles."""
    groups = find_near_duplicate_groups(
        read_dataset(spark, data_dir, "documents"), 4, 0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of similar byte size, keeping identical texts together."""
    doc_metadata = read_dataset(spark, data_dir, "documents").select(
        "doc_id",
        framed_size().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        sha2(text_or_empty(), 256).alias("text_sha256"),
    )
    return assign_shards(
        materialize(doc_metadata), 24, size="size", group="text_sha256"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and mark the document with the largest id in each group as kept."""
    groups = find_exact_duplicate_groups(
        read_dataset(spark, data_dir, "documents"), keep="largest"
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans for each document, plus counts and a digest of the seed matches."""

    def format_spans(pii_spans: Column) -> Column:
        formatted = transform(
            pii_spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        matches = F.filter("pii", lambda span: span.kind == kind)
        return size(matches).cast("long").alias(f"n_{kind}")

    seeds = F.filter("pii", lambda span: span.kind != IDENTIFIER_KIND)
    return find_pii(read_dataset(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind) for kind in PII_PATTERNS if kind != IDENTIFIER_KIND),
        sha2(format_spans(seeds), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return metadata for each capture."""
    pages = read_dataset(spark, data_dir, "pages")
    metadata_json = get("metadata", 0)["payload"].cast("string")
    page_id = from_json(metadata_json, pages.select("page_id").schema)["page_id"].alias(
        "page_id"
    )
    response_fields = ["record_type", "refers_to", "payload_bytes", "payload_digest"]
    with workspace(spark) as folder:
        warc.write_archives(pages, f"{folder}/archives", min_revisit_bytes=0)
        payload = when(col("record_type") == "metadata", col("payload")).alias(
            "payload"
        )
        records = warc.read_records(spark, f"{folder}/archives")
        records = records.select(
            "record_id", "concurrent_to", *response_fields, payload
        )
        captures = warc.assemble_captures(records, folder)
        response_cols = [col("response")[name].alias(name) for name in response_fields]
        captures = materialize(captures.select("capture_id", page_id, *response_cols))

    is_revisit = col("record_type") == "revisit"
    revisited_ids = (
        captures.filter(is_revisit)
        .select(col("refers_to").alias("capture_id"))
        .distinct()
    )
    originals = captures.join(revisited_ids, "capture_id", "left_semi").select(
        col("capture_id").alias("refers_to"),
        struct("page_id", "payload_bytes").alias("original"),
    )
    return join_lookup(captures, originals.distinct(), ["refers_to"], "left").select(
        "page_id",
        coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the text decoded from them."""
    docs = read_dataset(spark, data_dir, "documents")
    return bpe.encode(docs, load_word_vocabulary(), and_decode=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def load_word_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the lowercase vocabulary with end-of-word marks from ``folder`` or ``$TOKENIZER_DIR``."""
    return bpe.load_vocabulary(
        f"{folder or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
