"""An FM-index over a sequence of integers (Ferragina and Manzini, 2000), with vectorized search."""

import numpy as np

from siltgate.llm.blocks import offsets_of
from siltgate.llm.suffix_sort import bucket_pointers

# Suffix array sampling interval: only text positions that are multiples of this are stored.
SAMPLE_STEP = 8


class RankedBits:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<i8")
        self._before = offsets_of(np.bitwise_count(self._words.view(np.uint64)))
        self.zeros = len(bits) - self._before[-1]

    def get(self, indices: np.ndarray) -> np.ndarray:
        return self._words[indices >> 6] >> (indices & 63) & 1 == 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        return self._before[indices >> 6] + np.bitwise_count(
            self._words[indices >> 6] & ~(-1 << (indices & 63))
        )


class FmIndex:
    """Stores the Burrows-Wheeler transform of positive ``symbols`` in a level-wise wavelet tree."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        text = np.append(symbols, 0).astype(np.min_scalar_type(alphabet))
        suffix_array = np.empty(len(text), np.int64)
        suffix_array[bucket_pointers(text)] = np.arange(len(text))
        is_sampled = suffix_array % SAMPLE_STEP == 0
        self._size = len(text)
        self._sampled = RankedBits(is_sampled)
        self._samples = suffix_array[is_sampled]
        # Partition by the least significant bit first, so the last level ends up sorted by symbol.
        bwt, self._levels = text[suffix_array - 1], []
        for bit in range(alphabet.bit_length()):
            is_set = bwt & 1 << bit != 0
            self._levels.append(RankedBits(is_set))
            bwt = np.concatenate((bwt.compress(~is_set), bwt.compress(is_set)))

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first index row and the match count for each zero-padded row of ``patterns``."""
        ranges = np.tile([[0], [self._size]], len(patterns))
        active = np.arange(len(patterns))
        for symbols in patterns.T[::-1]:
            to_extend = active[symbols[active] > 0]
            ranges[:, to_extend] = self._step_back(
                ranges[:, to_extend], symbols[to_extend]
            )
            active = active[ranges[0, active] < ranges[1, active]]
        return ranges[0], ranges[1] - ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each index row by stepping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_STEP):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._step_back(rows[~is_sampled])
        return positions

    def _step_back(
        self, rows: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF mapping to ``rows``, prepending ``symbols`` (by default each row's BWT symbol)."""
        for bit, level in enumerate(self._levels):
            ranks = level.rank(rows)
            is_set = level.get(rows) if symbols is None else symbols >> bit & 1
            rows = np.where(is_set, level.zeros + ranks, rows - ranks)
        return rows
