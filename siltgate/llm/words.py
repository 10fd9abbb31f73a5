"""Word tokenization for batches of text, and 64-bit hashing of words and word n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from siltgate.llm.blocks import to_binary_array, flatten_bytes, offsets_of

WHITESPACE = b" \t\n\x0b\x0c\r"
# Maximum word length for vectorized hashing. Longer words are hashed individually.
_SHORT_WORD_BYTES = 48
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; ``offsets`` delimits each text's word indices."""

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
    """Split texts on ``separators`` and lowercase ASCII letters. Null texts produce no words."""
    data, text_offsets = flatten_bytes(texts)
    lowercased = data.tobytes().lower()
    in_word = np.frombuffer(
        lowercased.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    data = np.frombuffer(lowercased, np.uint8)
    return Words(data, in_word, starts, ends, np.searchsorted(starts, text_offsets))


def spellings(words: Words) -> pa.Array:
    return to_binary_array(
        words.data[words.in_word], offsets_of(words.ends - words.starts)
    )


def word_hashes(words: Words) -> np.ndarray:
    lengths = words.ends - words.starts
    uint64_view = sliding_uint64_view(words.data)
    hashes = extend_hashes(
        lengths.astype(np.uint64), uint64_view[words.starts] & low_byte_mask(lengths)
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        chunks = uint64_view[words.starts[pending] + offset] & low_byte_mask(
            lengths[pending] - offset
        )
        hashes[pending] = extend_hashes(hashes[pending], chunks)
        pending = pending[lengths[pending] > offset + 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(
            words.data[words.starts[i] : words.ends[i]]
        )
    return hashes


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def low_byte_mask(num_bytes: np.ndarray | int) -> np.ndarray:
    return _LOW_BYTE_MASKS[np.minimum(num_bytes, 8)]


def extend_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Return the updated hash of each sequence after appending one value to it."""
    mixed = hashes * np.uint64(_GOLDEN) + values
    mixed ^= mixed >> 30
    mixed *= np.uint64(_FIRST)
    mixed ^= mixed >> 27
    mixed *= np.uint64(_SECOND)
    mixed ^= mixed >> 31
    return mixed
