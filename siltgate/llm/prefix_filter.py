"""Candidate filters and verification for one tile of the Jaccard join."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from siltgate.llm.blocks import offsets_of, offsets_to_row_indices, spread

# The suffix filter splits both suffixes into this many parts, at the same pivot shingles.
_SUFFIX_PARTS = 4


class ShingleSets(NamedTuple):
    """Ragged array of the ordered shingles that occur in more than one document.

    ``sizes`` also counts shingles unique to a document. ``owned`` marks the prefix shingles whose
    pairs this tile must verify. If the sets come from two ``slices``, only cross-slice pairs count.
    """

    tokens: np.ndarray
    offsets: np.ndarray
    owned: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    slices: np.ndarray


def prefix_lengths(
    sizes: np.ndarray, shared_counts: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the number of shared shingles in each set's prefix. Unique shingles sort first."""
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    return np.clip(shared_counts - min_overlap + 1, 0, shared_counts)


def link_sets(
    sets: ShingleSets, threshold: Fraction, verify_all_pairs: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's component label (lowest set index) and the total copies of its matches.

    Each set probes an inverted index of the prefixes for earlier sets. Unless ``verify_all_pairs``
    is true, candidates already in the same connected component are skipped.
    """
    _, offsets, owned, sizes, copies, slices = sets
    vocabulary, tokens = np.unique(sets.tokens, return_inverse=True)
    rows = offsets_to_row_indices(offsets)
    shared_counts = np.diff(offsets)
    row_token_keys = rows * len(vocabulary) + tokens
    prefix_sizes = prefix_lengths(sizes, shared_counts, threshold)
    postings = spread(offsets[:-1], prefix_sizes)
    postings = postings[np.argsort(tokens[postings], kind="stable")]
    inverted_index = tokens[postings] * len(sizes) + rows[postings]
    numerator = threshold.numerator
    denominator = threshold.denominator
    is_single_slice = slices.min() == slices.max()

    def find_candidates(row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's first matching token position and minimum required overlap."""
        probes = np.arange(offsets[row], offsets[row] + prefix_sizes[row])
        starts = np.searchsorted(inverted_index, tokens[probes] * len(sizes))
        counts = (
            np.searchsorted(inverted_index, tokens[probes] * len(sizes) + row) - starts
        )
        hits = postings[spread(starts, counts)]
        match_pos = np.full(row, len(tokens))
        np.minimum.at(match_pos, rows[hits], hits)
        in_tile = is_single_slice | (slices[:row] != slices[row])
        candidates = np.flatnonzero((match_pos < len(tokens)) & in_tile)
        match_pos = match_pos[candidates]
        probe_pos = probes[np.searchsorted(tokens[probes], tokens[match_pos])]

        pair_sizes = np.sort(
            [sizes[candidates], np.full(len(candidates), sizes[row])], axis=0
        )
        min_overlap = -(
            -pair_sizes.sum(axis=0) * numerator // (numerator + denominator)
        )
        length_mask = pair_sizes[0] * denominator >= pair_sizes[1] * numerator
        position_mask = (
            np.minimum(
                offsets[row + 1] - probe_pos, offsets[candidates + 1] - match_pos
            )
            >= min_overlap
        )
        mask = owned[probe_pos] & length_mask & position_mask
        candidates = candidates[mask]
        match_pos = match_pos[mask]
        probe_pos = probe_pos[mask]
        min_overlap = min_overlap[mask]

        # Suffix filter: the overlap between two pivots is bounded by the shorter segment's length.
        pivots = (
            offsets[row]
            + shared_counts[row] * np.arange(1, _SUFFIX_PARTS)[:, None] // _SUFFIX_PARTS
        )
        splits = np.searchsorted(
            row_token_keys, candidates * len(vocabulary) + tokens[pivots]
        )
        candidate_bounds = np.vstack(
            (match_pos, np.maximum(splits, match_pos), offsets[candidates + 1])
        )
        probe_bounds = np.vstack(
            (
                probe_pos,
                np.maximum(pivots, probe_pos),
                np.full_like(probe_pos, offsets[row + 1]),
            )
        )
        max_overlap = np.minimum(
            np.diff(candidate_bounds, axis=0), np.diff(probe_bounds, axis=0)
        ).sum(axis=0)
        return (
            match_pos[max_overlap >= min_overlap],
            min_overlap[max_overlap >= min_overlap],
        )

    labels = np.arange(len(sizes))
    link_counts = np.zeros(len(sizes), np.int64)
    last_row_by_token = np.zeros(len(vocabulary), np.int32)

    def verify_and_link(
        row: int, match_pos: np.ndarray, min_overlap: np.ndarray
    ) -> None:
        if not len(match_pos):
            return
        lengths = offsets[rows[match_pos] + 1] - match_pos
        is_common = last_row_by_token[tokens[spread(match_pos, lengths)]] == row
        overlaps = np.add.reduceat(is_common, offsets_of(lengths)[:-1], dtype=np.int64)
        linked_rows = rows[match_pos[overlaps >= min_overlap]]
        link_counts[row] += copies[linked_rows].sum()
        link_counts[linked_rows] += copies[row]
        merge_mask = np.zeros(len(sizes), bool)
        merge_mask[labels[linked_rows]] = merge_mask[labels[row]] = True
        labels[merge_mask[labels]] = merge_mask.argmax()

    for row in range(1, len(sizes)):
        match_pos, min_overlap = find_candidates(row)
        last_row_by_token[tokens[offsets[row] : offsets[row + 1]]] = row
        if not verify_all_pairs:
            verify_and_link(row, match_pos[:1], min_overlap[:1])
            unconnected = 1 + np.flatnonzero(labels[rows[match_pos[1:]]] != labels[row])
            match_pos, min_overlap = match_pos[unconnected], min_overlap[unconnected]
        verify_and_link(row, match_pos, min_overlap)
    return labels, link_counts
