import hashlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siltgate.llm.sharding import assign_shards, minimax_cuts, write_shards
from tests.llm.corpora import documents, edge_case_rows, random_text

UNIFORM_ROWS = [
    (doc_id, random_text(doc_id % 350, 5 + doc_id % 350 % 40)) for doc_id in range(400)
]
SKEWED_ROWS = (
    UNIFORM_ROWS
    + [(doc_id, "a third of all rows") for doc_id in range(500, 700)]
    + edge_case_rows()
)


def brute_force_min_capacity(sizes, num_shards):
    """Return the smallest possible maximum shard size by trying every contiguous partitioning."""
    offsets = [0, *accumulate(sizes)]

    @cache
    def min_capacity(start, remaining_shards):
        if remaining_shards == 1:
            return offsets[-1] - offsets[start]
        split_points = range(start, len(offsets))
        return min(
            max(offsets[i] - offsets[start], min_capacity(i, remaining_shards - 1))
            for i in split_points
        )

    return min_capacity(0, num_shards)


@pytest.mark.parametrize(
    "rows",
    [UNIFORM_ROWS, SKEWED_ROWS, UNIFORM_ROWS[:2], []],
    ids=["even", "hot", "few", "none"],
)
def test_assign_shards_minimizes_max_shard_size(spark, rows):
    docs = documents(spark, rows)
    assigned_df = assign_shards(docs, 6, slices=4)
    assert assigned_df.columns == [*docs.columns, "shard", "slot"]
    group_sizes = Counter()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_digest = defaultdict(set)
    for row in (assigned_rows := assigned_df.collect()):
        content = (row.text or "").encode()
        digest = hashlib.sha256(content).digest()
        group_sizes[digest] += len(content) + 8
        shard_sizes[row.shard] += len(content) + 8
        slots_by_shard[row.shard].append(row.slot)
        shards_by_digest[digest].add(row.shard)
    assert Counter(row[:2] for row in assigned_rows) == Counter(rows)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    shard_ids = [
        shard for digest in sorted(group_sizes) for shard in shards_by_digest[digest]
    ]
    assert (
        len(shard_ids) == len(group_sizes)
        and shard_ids == sorted(shard_ids)
        and set(shard_ids) <= set(range(6))
    )
    sizes = [group_sizes[digest] for digest in sorted(group_sizes)]
    assert max(shard_sizes.values(), default=0) == brute_force_min_capacity(sizes, 6)
    if rows is UNIFORM_ROWS:
        assert len(shard_sizes) == 6 and min(shard_sizes.values()) > 0.95 * max(
            shard_sizes.values()
        )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([1, 2, 9, 10, 300]), max_size=5),
        min_size=1,
        max_size=15,
    ),
    st.integers(1, 7),
)
def test_minimax_cuts_are_optimal_with_on_demand_page_fetches(pages, num_shards):
    page_offsets = np.array([0, *accumulate(map(sum, pages))])
    sizes = [size for page in pages for size in page]

    def fetch_boundaries(page_ids):
        return np.array(
            [
                page_offsets[page] + end
                for page in page_ids
                for end in accumulate(pages[page])
            ]
        )

    cuts = minimax_cuts(page_offsets, num_shards, fetch_boundaries)
    assert len(cuts) == num_shards and cuts == sorted(cuts) and cuts[-1] == sum(sizes)
    assert set(cuts) <= {0, *accumulate(sizes)}
    assert np.diff([0, *cuts]).max() == brute_force_min_capacity(sizes, num_shards)


def test_write_shards_orders_rows_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, UNIFORM_ROWS), 3), str(tmp_path / "out")
    )
    files_by_shard = [
        sorted((tmp_path / "out" / f"shard={n}").glob("*.parquet")) for n in range(3)
    ]
    slots_by_shard = [
        pq.read_table(files)["slot"].to_pylist() for files in files_by_shard
    ]
    assert (
        all(slots == list(range(len(slots))) for slots in slots_by_shard)
        and sum(map(len, slots_by_shard)) == 400
    )
