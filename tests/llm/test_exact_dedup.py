import hashlib
from collections import defaultdict

import pytest

from siltgate.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicate_groups
from tests.comparing import to_multiset
from tests.llm.corpora import documents, ascii_lower, edge_case_rows, random_text

TEXTS = ["The same text"] * 150 + ["THE SAME text", "The same text "]
TEXTS += ["Été", "ÉTé", "éTé", "İI", "İi"]
TEXTS += [random_text(0, 100) + suffix for suffix in "abAB"] + [
    random_text(n % 70, 5) for n in range(200)
]
ROWS = (
    list(enumerate(TEXTS))
    + edge_case_rows()
    + [(None, "the same text")] * 40
    + [(7, "one row")] * 60
)


def reference_exact_dedup(rows, select_id):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[ascii_lower(text)].append(doc_id)
    for text, ids in groups.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        for i, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), i == ids.index(keep_id), digest


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_groups_duplicates_across_range_partitions(spark, keep, pick):
    groups_df = find_exact_duplicate_groups(documents(spark, ROWS), keep)
    assert to_multiset(groups_df.drop("row_key")) == to_multiset(
        reference_exact_dedup(ROWS, pick)
    )


def test_drop_exact_duplicates_preserves_all_columns(spark):
    docs = documents(
        spark, [(2, "Aa"), (1, "aA"), (1, "aA"), (None, "b"), (4, None), (3, "")]
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [(1, "aA"), (None, "b"), (3, "")]
    )


def test_empty_table(spark):
    assert find_exact_duplicate_groups(documents(spark, [])).count() == 0
