import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siltgate.llm.substring_dedup import remove_duplicate_substrings
from siltgate.llm.suffix_sort import bucket_pointers
from tests.llm.corpora import documents, edge_case_rows, random_text


def brute_force_substring_dedup(rows, min_length):
    contents = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        data[i : i + min_length] for data in contents for i in range(len(data))
    )
    for (doc_id, _), data in zip(rows, contents):
        removal_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if substring_counts[data[i : i + min_length]] > 1:
                removal_mask[i : i + min_length] = b"\1" * min_length
        runs = groupby(range(len(data)), removal_mask.__getitem__)
        removed_runs = [list(run) for is_removed, run in runs if is_removed]
        deduped = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), tuple(
            (run[0], run[-1] + 1) for run in removed_runs
        ), deduped


def assert_removes_duplicate_substrings(spark, rows, min_length, **options):
    results = remove_duplicate_substrings(
        documents(spark, rows), min_length, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in results
    ]
    assert Counter(actual) == Counter(brute_force_substring_dedup(rows, min_length))


def test_handles_repeated_passages_overlaps_and_edge_cases(spark):
    passage = random_text(1, 200)
    short_passage = random_text(2, 200)[:399]
    texts = [
        f"A{passage}B",
        f"ééé{passage[:400]}é{random_text(3, 100)} {passage[350:]}",
        f"C{short_passage}D",
        f"E{short_passage}F",
        "x" * 400,
        "y" * 401,
        "<" + "abcdefg" * 59 + ">",
        "q" * 9000,
        f"{random_text(4, 120)}|{random_text(4, 120)}",
        # A duplicate substring split across adjacent rows must not match.
        passage[:250],
        passage[250:500],
    ]
    assert_removes_duplicate_substrings(
        spark, list(enumerate(texts)) + edge_case_rows(), 400
    )


def test_splits_oversized_buckets_without_missing_duplicates(spark):
    rng = random.Random(5)

    def random_chars(length):
        return "".join(rng.choices("ab", k=length))

    shared_text = random_chars(45)
    texts = [
        random_chars(30) + shared_text[rng.randrange(25) :] + random_chars(30)
        for _ in range(150)
    ]
    rows = list(enumerate(texts + texts[:5] + [random_chars(300) for _ in range(20)]))
    assert_removes_duplicate_substrings(spark, rows, 30, bucket_bytes=150)


def test_empty_table(spark):
    assert_removes_duplicate_substrings(spark, [], 400)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([1, 2, 200]), min_size=1, max_size=200), st.integers(1, 40)
)
def test_buckets_group_suffixes_by_prefix(symbols, depth):
    starts = range(len(symbols) - depth + 1)
    pointers = bucket_pointers(np.array(symbols, np.uint8), depth)
    pairs = {(pointers[i], tuple(symbols[i : i + depth])) for i in starts}
    assert (
        len(pairs)
        == len({pointer for pointer, _ in pairs})
        == len({prefix for _, prefix in pairs})
    )


@pytest.mark.parametrize("largest", [2, 2**61])
def test_unlimited_depth_yields_suffix_array(largest):
    symbols = [*random.Random(0).choices([1, largest], k=150) * 3, 0]
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert np.argsort(bucket_pointers(np.array(symbols))).tolist() == expected
