"""Validate queries that have no reference SQL against brute-force implementations.

The input is the smallest sample dataset plus edge-case rows.
"""

import hashlib
import os
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from siltgate.llm import queries
from tests.comparing import assert_same_rows, to_multiset
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, edge_case_rows
from tests.llm.test_bloom_lm import reference_scores
from tests.llm.test_jaccard_join import reference_jaccard_join
from tests.llm.test_pii import REFERENCE_PATTERNS, reference_seed_spans
from tests.llm.test_sharding import brute_force_min_capacity
from tests.llm.test_substring_dedup import brute_force_substring_dedup

# Output column names that may also appear in the input, with any casing.
RESULT_NAMES = [
    "held_out",
    "Score",
    "kept",
    "n_tokens",
    "shard",
    "SLOT",
    "pii",
    "spans",
    "decoded",
]


@pytest.fixture(scope="module")
def rows(sample_dir):
    sample = pq.read_table(
        Path(sample_dir).with_name("sf0.001") / "documents.parquet"
    ).to_pydict()
    base_rows = list(zip(sample["doc_id"], sample["text"]))
    return (
        base_rows
        + edge_case_rows()
        + base_rows[:3]
        + [(base_rows[3][0], base_rows[4][1]), (None, base_rows[5][1])]
    )


@pytest.fixture(scope="module")
def folder(rows, tmp_path_factory):
    ids, texts = zip(*rows)
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMN_NAMES + RESULT_NAMES, ["extra"] * len(rows)
    )
    path = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts, **extra_columns}),
        path / "documents.parquet",
    )
    return str(path)


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def test_base_scores_exclude_held_out_documents_from_training(spark, rows, folder):
    def is_held_out(doc_id):
        return doc_id is None or zlib.crc32(b"%d" % doc_id) % 10 == 0

    training_rows = [row for row in rows if not is_held_out(row[0])]
    reference_rows = reference_scores(training_rows, rows, order=1, prior=1.0)
    expected = [
        (doc_id, is_held_out(doc_id), *metrics)
        for doc_id, *metrics, _ in reference_rows
    ]
    assert_same_rows(
        queries.language_model_scores(spark, folder).drop("score"), expected
    )


def test_substring_dedup_digests_match_reference(spark, rows, folder):
    expected = [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped))
        for doc_id, size, spans, deduped in brute_force_substring_dedup(rows, 400)
    ]
    assert any(0 < removed_bytes < size for _, size, removed_bytes, _, _ in expected)
    assert to_multiset(queries.repeated_passages(spark, folder)) == to_multiset(
        expected
    )


def test_near_duplicate_groups_match_reference(spark, rows, folder):
    expected = [(*row[:3], row[4]) for row in reference_jaccard_join(rows, 4, "0.85")]
    assert to_multiset(queries.near_copy_groups(spark, folder)) == to_multiset(expected)


def test_shards_have_contiguous_slots_and_minimize_max_size(spark, rows, folder):
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assigned_rows = queries.document_shards(spark, folder).collect()
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "bytes") for doc_id, data in contents
    ]
    assert to_multiset(row[:4] for row in assigned_rows) == to_multiset(expected)

    rows_by_shard = defaultdict(list)
    group_sizes = Counter()
    for row in assigned_rows:
        rows_by_shard[row.shard].append(row)
    for _, data in contents:
        group_sizes[sha256(data)] += len(data) + 8
    assert rows_by_shard.keys() <= set(range(24))
    assert len({(row.text_crc32, row.shard) for row in assigned_rows}) == len(
        group_sizes
    )
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    max_shard_size = max(
        sum(row.size for row in shard_rows) for shard_rows in rows_by_shard.values()
    )
    assert max_shard_size == brute_force_min_capacity(
        [group_sizes[digest] for digest in sorted(group_sizes)], 24
    )


def test_pii_counts_and_digests_match_reference(spark, rows, folder):
    expected = []
    for doc_id, text in rows:
        seed_spans = reference_seed_spans(text)
        serialized = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in seed_spans
        )
        counts = Counter(kind for kind, _, _ in seed_spans)
        expected.append(
            (
                doc_id,
                *(counts[kind] for kind in REFERENCE_PATTERNS),
                sha256(serialized.encode()),
            )
        )
    actual = queries.personal_data(spark, folder).collect()
    assert to_multiset(row[:-1] for row in actual) == to_multiset(expected)
    for row in actual:
        seed_spans = [
            span for span in row.spans.split(",") if not span.startswith("identifier")
        ]
        assert sha256(",".join(seed_spans).encode()) == row.base_sha256


def test_token_round_trip_digests_match_reference(spark, rows, folder):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected = []
    for doc_id, text in rows:
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), sha256(packed), sha256(decoded.encode())))
    assert to_multiset(queries.token_round_trip(spark, folder)) == to_multiset(expected)
