import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from siltgate.llm import decontamination
from siltgate.llm.decontamination import find_contamination, decontaminated_text
from siltgate.llm.fm_index import FmIndex
from siltgate.sources.literals import create_literal_df
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    ascii_lower,
    edge_case_rows,
    random_text,
)

LONG_ITEM = random_text(1, 30)
ITEMS = [
    (10, LONG_ITEM),
    (9, LONG_ITEM[20:] + " and more"),
    (2, "Short, item!"),
    (2, "Short, item!"),
    (3, "é"),
    (None, "without an id"),
    (5, None),
    (6, "..."),
    (7, "la " * 13),
]
WINDOW = " ".join(LONG_ITEM.split()[8:21])
TEXTS = [
    f"{random_text(2, 40)} {LONG_ITEM.upper().replace(' ', ', ')} {random_text(3, 40)} short ITEM",
    f"{WINDOW} {random_text(4, 247)}",
    f"{WINDOW} {random_text(4, 248)}",
    " ".join(LONG_ITEM.split()[:12]),
    " ".join(LONG_ITEM.split()[12:24]),
    "la " * 40,
    "short",
    "item",
]
ROWS = list(enumerate(TEXTS)) + edge_case_rows()


def benchmark(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def reference_contamination(rows, items, window_size=13):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    for doc_id, text in rows:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for item_id, item in (
            (item_id, tokenize(item)) for item_id, item in items if tokenize(item)
        ):
            size = min(window_size, len(item))
            windows = {item[i : i + size] for i in range(len(item) - size + 1)}
            for start in (
                i for i in range(len(words)) if words[i : i + size] in windows
            ):
                hit_positions.update(range(start, start + size))
                matched_ids.add("" if item_id is None else str(item_id))
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), len(hit_positions), tuple(
            sorted(matched_ids)
        ), contaminated


@pytest.mark.parametrize(
    "rows, items, benchmark_bytes",
    [(ROWS, ITEMS, 10**6), (ROWS, ITEMS, 170), (ROWS, [], 10**6), ([], ITEMS, 10**6)],
    ids=["one block", "several blocks", "no items", "no documents"],
)
def test_contamination_matches_sliding_window_reference(
    spark, rows, items, benchmark_bytes
):
    docs = documents(spark, rows)
    benchmark_df = benchmark(spark, items)
    results = find_contamination(
        docs, benchmark_df, benchmark_bytes=benchmark_bytes
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated)
        for r in results
    ]
    assert Counter(actual) == Counter(reference_contamination(rows, items))
    assert all(
        row[name] == "extra" for row in results for name in CONFLICTING_COLUMN_NAMES
    )


def test_merges_and_removes_contaminated_spans(spark):
    docs = documents(
        spark, [(1, "Voilà: short item, SHORT item. Rest; short-item"), (2, None)]
    )
    annotated_df = find_contamination(docs, benchmark(spark, ITEMS))
    first, second = (
        annotated_df.select("word_spans", decontaminated_text())
        .orderBy("doc_id")
        .collect()
    )
    assert list(map(tuple, first[0])) == [(1, 5), (6, 8)]
    assert (first[1], second[1]) == ("Voilà: Rest; ", None)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=150),
    st.lists(st.integers(1, 4), min_size=1, max_size=4),
)
def test_fm_index_locates_all_occurrences(symbols, pattern):
    index = FmIndex(np.array(symbols, int), alphabet=4)
    (first,), (count,) = index.search(np.array([pattern + [0]]))
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("abcd", max_size=40), min_size=1, max_size=4),
    st.lists(st.tuples(st.integers(0, 40), st.integers(0, 16)), min_size=1, max_size=5),
    st.integers(1, 14),
)
def test_core_prefilter_has_no_false_negatives(sequences, excerpts, window_size):
    items = [
        Row(item_id=str(i), text=" ".join(sequence))
        for i, sequence in enumerate(sequences)
    ]
    texts = [
        " ".join(sequence[start : start + size])
        for sequence in sequences
        for start, size in excerpts
    ]
    results = decontamination._search_shard(
        pa.array(texts), decontamination._build_windows(items, window_size)
    )
    reference_rows = reference_contamination(enumerate(texts), items, window_size)
    for actual, expected in zip(results.to_pylist(), reference_rows, strict=True):
        hit_positions = {
            i
            for span in actual["word_spans"]
            for i in range(span["start"], span["end"])
        }
        assert (
            actual["n_words"],
            len(hit_positions),
            tuple(actual["item_ids"]),
        ) == expected[1:4]


def test_matches_each_benchmark_window_independently():
    words = [f"n{i}" for i in range(45)]
    texts = pa.array([" ".join(words[i : i + 13]) for i in range(len(words))])
    windows = decontamination._build_windows(
        [Row(item_id="1", text=" ".join(words))], 13
    )
    spans = (
        decontamination._search_shard(texts, windows).field("word_spans").to_pylist()
    )
    assert spans == [[{"start": 0, "end": 13}]] * 33 + [[]] * 12
    assert len(windows.cores) == 5
