"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np


def bucket_pointers(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Return the start index of each suffix's bucket in the suffix array.

    Suffixes share a bucket if their first ``depth`` symbols are equal. If ``depth`` is omitted and
    the input ends with a unique 0 sentinel, each bucket holds one suffix, whose pointer is its rank.

    Suffixes are first bucketed by their leading q-gram. Each bucket with multiple suffixes is then
    sorted by the pointers of the suffixes ``offset`` positions later. Each pass also refines those
    pointers, so the offset doubles on the next pass.
    """
    num_symbols = len(symbols)
    symbol_bits = max(1, int(symbols.max(initial=0)).bit_length())
    depth = depth or num_symbols
    pointer_bits = num_symbols.bit_length()
    sorted_depth = max(1, min(depth, (63 - pointer_bits) // symbol_bits))
    padded = np.append(symbols, np.zeros(sorted_depth, symbols.dtype))
    qgrams = np.zeros(num_symbols, np.int64)
    for offset in range(sorted_depth):
        qgrams = qgrams << symbol_bits | padded[offset : offset + num_symbols]

    # The last pointer is a sentinel for the empty suffix, which sorts before all others.
    pointers = np.append(np.zeros(num_symbols, np.int64), -1)
    tied = _split_buckets(pointers, np.arange(num_symbols), qgrams)
    while len(tied) and sorted_depth < depth:
        offset = min(sorted_depth, depth - sorted_depth)
        next_pointers = pointers[np.minimum(tied + offset, num_symbols)]
        tied = _split_buckets(
            pointers, tied, pointers[tied] << pointer_bits | next_pointers + 1
        )
        sorted_depth += offset
    return pointers[:-1]


def _split_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort whole buckets by ``keys``, update their pointers, and return the suffixes still tied."""
    suffix_bits = len(pointers).bit_length()
    if int(keys.max(initial=0)).bit_length() + suffix_bits <= 63:
        # Sorting packed integers is several times faster than argsort.
        packed = np.sort(keys << suffix_bits | suffixes)
        keys = packed >> suffix_bits
        suffixes = packed & (1 << suffix_bits) - 1
    else:
        order = np.argsort(keys)
        keys, suffixes = keys[order], suffixes[order]

    old_pointers = pointers[suffixes]
    positions = np.arange(len(suffixes))
    is_bucket_start = np.diff(keys, prepend=-1) != 0
    old_starts = np.maximum.accumulate(
        positions * (np.diff(old_pointers, prepend=-1) != 0)
    )
    pointers[suffixes] = (
        old_pointers + np.maximum.accumulate(positions * is_bucket_start) - old_starts
    )
    return suffixes[~(is_bucket_start & np.roll(is_bucket_start, -1))]
