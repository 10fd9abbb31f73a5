"""A log-frequency Bloom filter (Talbot and Osborne, 2007) over 64-bit keys.

A key with count ``c`` is inserted at levels 1 to ``1 + floor(log2 c)``. A lookup probes successive
levels until the first miss, so it never underestimates, and each level of overestimation requires
another false positive. An entry's bits are confined to two 64-bit words, which avoids most of a
probe's memory accesses.
"""

import numpy as np

from siltgate.llm.words import extend_hashes

_WORDS_PER_ENTRY = 2
# An entry sets up to four bits per word, two for each 12-bit slice of its hash.
_BIT_PAIRS = np.array(
    [1 << code % 64 | 1 << code // 64 for code in range(2**12)], np.uint64
)


def build_filter(keys: np.ndarray, counts: np.ndarray, bits_per_entry: int) -> bytes:
    """Build a serialized filter. At 10 bits per entry, the false positive rate is just over 1%."""
    levels = np.frexp(counts)[1]
    words = np.zeros(128 + int(levels.sum()) * bits_per_entry // 64, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for probe in range(_WORDS_PER_ENTRY):
            np.bitwise_or.at(words, *_probe_positions(keys, level, probe, len(words)))
    return words.tobytes()


def read_levels(keys: np.ndarray, filter_bytes: bytes) -> np.ndarray:
    """Return the number of consecutive levels, starting at 1, that contain each key."""
    words = np.frombuffer(filter_bytes, np.uint64)
    levels = np.zeros(len(keys), np.int64)
    active_indices = np.arange(len(keys))
    for level in range(1, 64):
        for probe in range(_WORDS_PER_ENTRY):
            word_indices, masks = _probe_positions(keys, level, probe, len(words))
            hits = np.flatnonzero(words[word_indices] & masks == masks)
            keys = keys[hits]
            active_indices = active_indices[hits]
        if not len(active_indices):
            break
        levels[active_indices] = level
    return levels


def estimate_count(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    return np.append(0, 0.75 * 2.0 ** np.arange(1, 64) - 0.5)[levels]


def _probe_positions(
    keys: np.ndarray, level: int, probe: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bit mask for the given level and probe."""
    hashes = extend_hashes(keys, _WORDS_PER_ENTRY * level + probe).view(np.int64)
    masks = _BIT_PAIRS[hashes & 4095] | _BIT_PAIRS[hashes >> 12 & 4095]
    return (hashes >> 32 & 2**32 - 1) * num_words >> 32, masks
