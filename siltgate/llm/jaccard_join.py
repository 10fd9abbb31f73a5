"""An exact Jaccard self-join on word shingles by prefix filtering (PPJoin+, Xiao et al., 2008).

Shingles are ordered by corpus-wide document frequency, rarest first. Similar sets must share one of
their first few shingles, their *prefix*. A shingle that occurs in only one document cannot match,
so it is only counted, which prunes most documents.

The remaining documents are joined on their prefix shingles without materializing candidate pairs.
Each shingle is assigned to the *cell* of the lowest-numbered set that has it in its prefix, so near
duplicates are co-located in a few cells rather than once per shingle. A pair is verified only in
the cell of its first common shingle. Large cells are split into slices, and each *tile* (a pair of
slices) returns at most one row per set.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from siltgate.functions.columns import total
from siltgate.llm.blocks import (
    Batches,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    offsets_of,
    is_run_start,
    offsets_to_row_indices,
    spread,
    rebatch_by_group,
)
from siltgate.llm.components import connected_components
from siltgate.llm.documents import ROW_KEY, filter_by_row_keys, row_key
from siltgate.llm.key_counts import FinalizeFn, count_keys, map_with_lookups
from siltgate.llm.log_bloom import build_filter, read_levels
from siltgate.llm.prefix_filter import ShingleSets, link_sets, prefix_lengths
from siltgate.llm.words import extend_hashes, split_words, word_hashes
from siltgate.operators.joins import join_lookup
from siltgate.sources.scratch import materialize, workspace

TILE = ["cell", "low", "high"]
_SETS = "n_shingles long, digest binary, prefix array<long>, shared binary"
# Minimum weight of a set, in shingles. This bounds the number of pairs in a tile.
_LEAST_WEIGHT = 256
_FILTER_BITS = 12


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    slice_shingles: int = 2**17,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms one shingle. Shingles are compared by 64-bit hashes. Returns, for
    each row of ``docs``: ``doc_id``, ``row_key``, ``n_shingles``, ``component_id`` (the smallest id
    in the connected component), ``kept`` (whether this row has that id) and, with ``count_links``,
    ``n_links`` (the number of directly linked documents). Without ``count_links``, pairs already
    known to be connected are skipped, so a group of near duplicates takes linear time.
    ``slice_shingles`` only bounds the memory used per task.

    Null, empty and blank texts have no shingles and no links; long texts are compared in full.
    Duplicate rows are linked, and either all or none are kept. ``component_id`` is null only if all
    ids in the component are null. If different texts share the smallest id, one of them is kept.
    Other columns are ignored, and empty input gives an empty result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    with workspace(docs.sparkSession) as folder:
        sets = materialize(
            _build_ordered_sets(docs, shingle_words, min_similarity, folder), folder
        )
        nodes = materialize(_deduplicate_sets(sets), folder)
        members = materialize(_cell_members(nodes, folder), folder)
        edges = _join_cells(
            members, nodes, min_similarity, count_links, slice_shingles, folder
        )
        roots = connected_components(edges.filter("node != root"), folder)
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        components = nodes.join(roots, "node", "left").join(link_counts, "node", "left")
        components = components.select(
            "digest",
            "first",
            coalesce("root", "node").alias("root"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
        components = materialize(components, folder)
        representatives = components.groupBy("root").agg(F.min("first").alias("leader"))
        digest_lookup = join_lookup(
            components, representatives, ["root"], "inner", folder
        )
        digest_lookup = digest_lookup.select("digest", "leader", "n_links")
        annotated = join_lookup(
            sets.drop("prefix", "shared"), digest_lookup, ["digest"], "left", folder
        )
        annotated = materialize(annotated.drop("digest"))
    groups = annotated.select(
        "doc_id",
        ROW_KEY,
        "n_shingles",
        coalesce("leader.doc_id", "doc_id").alias("component_id"),
        (coalesce(f"leader.{ROW_KEY}", ROW_KEY) == col(ROW_KEY)).alias("kept"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one row, with all columns, per component from :func:`find_near_duplicate_groups`."""
    groups = find_near_duplicate_groups(
        docs, shingle_words, threshold, count_links=False
    )
    return filter_by_row_keys(docs, groups.filter("kept"))


def _build_ordered_sets(
    docs: DataFrame, words: int, least: Fraction, folder: str
) -> DataFrame:
    """Compute the size, digest and prefix of each document's shingle set.

    If the prefix has shingles that occur in other documents, also list all of the document's shared
    shingles, rarest first. ``least`` is the minimum Jaccard similarity.
    """

    def build_frequency_filter(keys: np.ndarray, counts: np.ndarray) -> dict:
        # Any shingle order gives the same links, so frequencies may be rounded or overestimated.
        return {
            "bits": build_filter(
                keys[counts > 1], counts[counts > 1] // 2, _FILTER_BITS
            )
        }

    def lookup_levels(shard: dict, keys: np.ndarray) -> np.ndarray:
        return read_levels(keys, shard["bits"])

    def prepare(block: pa.RecordBatch) -> tuple[np.ndarray, FinalizeFn]:
        shingles, offsets = _shingle_sets(block["text"], words)

        def finalize(levels: np.ndarray) -> pa.RecordBatch:
            sizes = np.diff(offsets)
            rows = offsets_to_row_indices(offsets)
            shared_counts = np.bincount(rows[levels > 0], minlength=len(block))
            prefix_sizes = prefix_lengths(sizes, shared_counts, least)
            token_mask = (levels > 0) & (prefix_sizes[rows] > 0)
            tokens = levels[token_mask] << 56 | (shingles[token_mask] >> 8).view(
                np.int64
            )
            token_offsets = offsets_of(shared_counts * (prefix_sizes > 0))
            _sort_rows(tokens, token_offsets)
            digests = [
                xxhash.xxh3_128_digest(shingles[a:b])
                for a, b in pairwise(offsets.tolist())
            ]
            columns = {
                "doc_id": block["doc_id"],
                ROW_KEY: block[ROW_KEY],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary(), mask=sizes == 0),
                "prefix": to_list_array(
                    tokens[spread(token_offsets[:-1], prefix_sizes)],
                    offsets_of(prefix_sizes),
                ),
                "shared": to_binary_array(tokens, token_offsets),
            }
            return pa.record_batch(columns)

        return shingles, finalize

    def extract_shingles(texts: pa.Array) -> np.ndarray:
        return _shingle_sets(texts, words)[0]

    frequencies = count_keys(
        docs,
        extract_shingles,
        build_frequency_filter,
        "bits binary",
        lookup_levels,
        folder,
    )
    texts = docs.select("doc_id", row_key().alias(ROW_KEY), "text")
    schema = StructType([*texts.schema[:2], *StructType.fromDDL(_SETS)])
    return map_with_lookups(texts, frequencies, prepare, schema, folder)


def _shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as flat values and row offsets."""
    words = split_words(texts)
    counts = np.diff(words.offsets)
    # Zero-pad each text so that a short one still produces a full shingle.
    text_starts = words.offsets[:-1] + (length - 1) * np.arange(len(texts))
    padded = np.zeros(len(words.starts) + (length - 1) * len(texts), np.uint64)
    padded[spread(text_starts, counts)] = word_hashes(words)
    hashes = padded
    for offset in range(1, length):
        hashes = extend_hashes(hashes[:-1], padded[offset:])
    counts = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    hashes = hashes[spread(text_starts, counts)]
    offsets = offsets_of(counts)
    _sort_rows(hashes, offsets)
    distinct_mask = is_run_start(hashes, offsets_to_row_indices(offsets))
    return hashes[distinct_mask], offsets_of(distinct_mask)[offsets]


def _sort_rows(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Deduplicate sets, keeping those with duplicates or possible matches and assigning ``node`` ids."""
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", ROW_KEY)
    set_columns = [
        first(name).alias(name) for name in ("n_shingles", "prefix", "shared")
    ]
    agg_exprs = [
        F.count("*").alias("copies"),
        F.min(sort_key).alias("first"),
        *set_columns,
    ]
    distinct_sets = (
        sets.filter(col("digest").isNotNull()).groupBy("digest").agg(*agg_exprs)
    )
    candidates = distinct_sets.filter("copies > 1 OR size(prefix) > 0")
    return candidates.withColumn("node", monotonically_increasing_id())


def _cell_members(nodes: DataFrame, folder: str) -> DataFrame:
    """Return the sets in each cell, with the prefix positions of the shingles that the cell owns."""
    weight = greatest(F.length("shared") / 8, lit(_LEAST_WEIGHT)).alias("weight")
    postings = nodes.select(
        "node", weight, posexplode("prefix").alias("place", "shingle")
    )
    shingle_cells = postings.groupBy("shingle").agg(
        F.min("node").alias("cell"), F.count("*").alias("sets")
    )
    shingle_cells = shingle_cells.filter("sets > 1").drop("sets")
    joined = join_lookup(postings, shingle_cells, ["shingle"], "inner", folder)
    return joined.groupBy("cell", "node", "weight").agg(
        collect_list("place").alias("owned")
    )


def _join_cells(
    members: DataFrame,
    nodes: DataFrame,
    least: Fraction,
    count_links: bool,
    slice_shingles: int,
    folder: str,
) -> DataFrame:
    """Run the similarity join within each cell.

    Returns, for each linked node in a tile: ``cell``, ``node``, ``root`` (the smallest node
    reachable within the tile) and ``links``.
    """

    def verify_tiles(tiles: DataFrame, owning_all: bool = False) -> DataFrame:
        return materialize(
            _verify(tiles, nodes, least, count_links, owning_all), folder
        )

    def assign_slices(members: DataFrame) -> DataFrame:
        """Assign pending sets to the first slices of their cell, and ``settled`` sets to the rest."""
        conditions = (~col("settled"), col("settled"))
        weights = [total(when(condition, col("weight"))) for condition in conditions]
        pending_slices, settled_slices = (
            ceil(weight / slice_shingles) for weight in weights
        )
        cells = members.groupBy("cell").agg(
            pending_slices.alias("open"), (pending_slices + settled_slices).alias("all")
        )
        cells = cells.filter("all > 1")
        joined = join_lookup(members, cells, ["cell"], "left", folder).fillna(
            1, ["open", "all"]
        )
        first_slice = when(col("settled"), col("open")).otherwise(0)
        num_slices = when(col("settled"), col("all") - col("open")).otherwise(
            col("open")
        )
        return joined.withColumn(
            "slice", first_slice + pmod(xxhash64("node"), num_slices)
        )

    def explode_tiles(df: DataFrame) -> DataFrame:
        num_partners = when(col("settled"), col("open")).otherwise(col("all"))
        return df.withColumn("partner", _explode_range(num_partners))

    pending = assign_slices(members.withColumn("settled", lit(False)))
    if count_links:
        return verify_tiles(explode_tiles(pending))

    # First probe each slice of a large cell with its pivot (the set that defines the cell),
    # regardless of which cell owns each pair. Sets connected to the pivot are marked as settled
    # and need not be compared with each other.
    large_cells = pending.filter("all > 1")
    is_pivot = col("node") == col("cell")
    pivots = large_cells.filter(is_pivot).withColumn(
        "slice", _explode_range(col("all"))
    )
    probe_tiles = (
        large_cells.filter(~is_pivot).union(pivots).withColumn("partner", col("slice"))
    )
    probe_edges = verify_tiles(probe_tiles, owning_all=True)
    settled = probe_edges.filter((col("root") == col("cell")) & ~is_pivot)
    settled = settled.select("cell", "node", lit(True).alias("settled"))
    members = members.join(settled, ["cell", "node"], "left").fillna(False, ["settled"])
    return probe_edges.union(verify_tiles(explode_tiles(assign_slices(members))))


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0).cast("long"), count - 1))


def _verify(
    tiles: DataFrame,
    nodes: DataFrame,
    least: Fraction,
    count_links: bool,
    owning_all: bool,
) -> DataFrame:
    def join_tiles(batches: Batches) -> Batches:
        for batch, bounds in rebatch_by_group(batches, TILE):
            tokens, offsets = flatten_bytes(batch["shared"], np.int64)
            positions = batch["owned"]
            is_owned = np.full(len(tokens), owning_all)
            row_starts = np.repeat(offsets[:-1], positions.value_lengths())
            is_owned[row_starts + positions.flatten().to_numpy()] = True
            names = ("node", "n_shingles", "copies", "slice")
            node_ids, sizes, copies, slices = (batch[name].to_numpy() for name in names)
            roots = node_ids.copy()
            link_counts = np.zeros(len(batch), np.int64)
            for a, b in pairwise(bounds):
                span = slice(offsets[a], offsets[b])
                tile_offsets = offsets[a : b + 1] - offsets[a]
                sets = ShingleSets(
                    tokens[span],
                    tile_offsets,
                    is_owned[span],
                    sizes[a:b],
                    copies[a:b],
                    slices[a:b],
                )
                labels, link_counts[a:b] = link_sets(sets, least, count_links)
                roots[a:b] = node_ids[a:b][labels]
            columns = {
                "cell": batch["cell"],
                "node": node_ids,
                "root": roots,
                "links": link_counts,
            }
            yield pa.record_batch(columns).filter(link_counts > 0)

    slice_pair = {
        "low": F.least("slice", "partner"),
        "high": greatest("slice", "partner"),
    }
    tiles = tiles.withColumns(slice_pair).select(*TILE, "node", "slice", "owned")
    joined = tiles.join(nodes.select("node", "n_shingles", "copies", "shared"), "node")
    partitioned = joined.repartition(*TILE).sortWithinPartitions(*TILE, "node")
    return partitioned.mapInArrow(
        join_tiles, "cell long, node long, root long, links long"
    )
