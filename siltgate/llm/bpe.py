"""Byte-level BPE encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

Words are deduplicated within each block of texts. Short words are stored as rows of a symbol
matrix, with a parallel matrix of merge ranks for adjacent pairs. Each vectorized step merges the
lowest-ranked pair in every row and updates the two neighboring ranks, until no merges remain. Token
ids are packed into one binary value as little-endian uint32, the layout that training jobs read.
"""

import heapq
import json
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from siltgate.llm.blocks import (
    to_binary_array,
    make_block_udf,
    flatten_bytes,
    to_list_array,
    offsets_of,
    spread,
)
from siltgate.llm.documents import expand_struct
from siltgate.llm.pretokenize import (
    BYTE_ALPHABET,
    check_supported,
    split_chunks,
    split_pieces,
)

# Word length buckets. Scanning is quadratic in word length, so longer words use a heap of ranks.
_WIDTHS = (4, 8, 12, 16, 32, 128)
_NO_RANK = np.iinfo(np.int32).max
# Larger blocks repeat less work on common words, but need more memory.
_BLOCK_BYTES = 4 * 2**20


class Vocabulary(NamedTuple):
    """Lookup tables for BPE encoding and decoding.

    ``pairs`` is sorted and aligned with ``ranks``; ``merged`` maps each rank to its merged token id.
    ``byte_ids`` holds the word-internal and word-final id of each byte. ``spellings`` maps ids to
    decoded bytes, and ``rules`` is the tokenizer config without its vocabulary and merges.
    """

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    special_ids: dict[str, int]
    spellings: pa.Array
    rules: dict


def load_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level BPE tokenizer file, raising on unsupported settings."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    check_supported(config)
    ids, merges = config["model"]["vocab"], config["model"]["merges"]
    config["model"] |= {"vocab": {}, "merges": []}
    suffixes = ("", config["model"].get("end_of_word_suffix") or "")
    byte_ids = np.array(
        [[ids[char + suffix] for char in BYTE_ALPHABET] for suffix in suffixes],
        np.int32,
    )
    merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
    ranks = {
        ids[left] << 32 | ids[right]: rank for rank, (left, right) in enumerate(merges)
    }
    pairs, ranks = np.array([*sorted(ranks.items()), (2**63 - 1, _NO_RANK)]).T
    merged_ids = np.array([ids[left + right] for left, right in merges], np.int32)

    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    byte_decoder = str.maketrans(BYTE_ALPHABET, bytes(range(256)).decode("latin-1"))
    bytes_by_id = {
        token_id: (
            token.translate(byte_decoder).encode("latin-1")
            if config["decoder"]
            else token.encode()
        )
        for token, token_id in ids.items()
    }
    bytes_by_id |= {token_id: token.encode() for token, token_id in special_ids.items()}
    token_bytes = pa.array(
        [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 1)],
        pa.binary(),
    )
    ranks = ranks.astype(np.int32)
    return Vocabulary(
        byte_ids, pairs.copy(), ranks, merged_ids, special_ids, token_bytes, config
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, and_decode: bool = False
) -> DataFrame:
    """Tokenize ``text`` and add ``token_ids`` and ``n_tokens``, without inserting special tokens.

    Special tokens already in the text are encoded as their ids. ``and_decode`` also adds the output
    of :func:`decode` in the same pass. Null or empty text has no tokens, and texts and words have
    no length limit. All rows are preserved, including duplicates. Existing columns with the output
    names are overwritten, and empty input produces empty output.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    fields = {"token_ids": "binary", "n_tokens": "long"}
    if and_decode:
        fields["decoded"] = "string"

    def encode_block(texts: pa.Array) -> pa.Array:
        local_vocab = Vocabulary(*broadcast_vocab.value)
        ids, offsets = _encode_texts(texts, local_vocab)
        decoded = [_decode_ids(ids, offsets, local_vocab)] if and_decode else []
        columns = [to_binary_array(ids, offsets), np.diff(offsets), *decoded]
        return pa.StructArray.from_arrays(columns, list(fields))

    return_type = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    encode_udf = make_block_udf(
        docs.sparkSession, encode_block, return_type, _BLOCK_BYTES
    )
    return expand_struct(docs, encode_udf(col("text")))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, overwriting it if it exists.

    Special tokens are included and unknown ids are skipped. Null decodes to an empty string.
    Without a decoder, tokens are joined with spaces. A byte-level decoder concatenates the bytes
    and replaces invalid UTF-8 with U+FFFD.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def decode_block(packed_ids: pa.Array) -> pa.Array:
        return _decode_ids(
            *flatten_bytes(packed_ids, "<u4"), Vocabulary(*broadcast_vocab.value)
        )

    decode_udf = make_block_udf(df.sparkSession, decode_block, "string")
    return df.withColumn("decoded", decode_udf(col("token_ids")))


def _encode_texts(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into chunks and chunks into pieces, encoding each distinct one only once."""
    chunks, text_offsets = split_chunks(texts)
    chunks = chunks.dictionary_encode()
    pieces, special_ids, chunk_offsets = split_pieces(
        chunks.dictionary, vocabulary.rules, vocabulary.special_ids
    )
    pieces = pieces.dictionary_encode()
    ids, starts, counts = _merge_words(pieces.dictionary, vocabulary)
    starts = starts[pieces.indices]
    counts = counts[pieces.indices]
    is_special = special_ids >= 0
    starts[is_special], counts[is_special] = len(ids) + np.arange(is_special.sum()), 1
    ids = np.append(ids, special_ids[is_special]).astype("<u4")[spread(starts, counts)]
    ids_by_chunk = to_binary_array(ids, offsets_of(counts)[chunk_offsets])
    ids, offsets = flatten_bytes(ids_by_chunk.take(chunks.indices), "<u4")
    return ids, offsets[text_offsets]


def _merge_words(words: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, ...]:
    """Apply BPE merges and return the token ids with each word's start offset and token count."""
    data, offsets = flatten_bytes(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    ids = vocabulary.byte_ids[0][data]
    last_byte_idx = offsets[1:][lengths > 0] - 1
    ids[last_byte_idx] = vocabulary.byte_ids[1][data[last_byte_idx]]
    counts = lengths.copy()
    buckets = np.searchsorted(_WIDTHS, lengths)
    for bucket, width in enumerate(_WIDTHS):
        word_indices = np.flatnonzero(buckets == bucket)
        for batch in np.array_split(
            word_indices, 1 + len(word_indices) * width // 2**18
        ):
            symbols = np.full((len(batch), width), -1, np.int32)
            symbols[np.arange(width) < lengths[batch, None]] = ids[
                spread(starts[batch], lengths[batch])
            ]
            symbols = _merge_rows(symbols, vocabulary)
            counts[batch] = np.count_nonzero(symbols >= 0, axis=1)
            ids[spread(starts[batch], counts[batch])] = symbols[symbols >= 0]
    long_word_indices = np.flatnonzero(buckets == len(_WIDTHS))
    if len(long_word_indices):
        ranks = dict(zip(vocabulary.pairs.tolist(), vocabulary.ranks.tolist()))
        merged_ids = vocabulary.merged.tolist()
        for i in long_word_indices:
            symbols = _merge_long_word(
                ids[starts[i] : offsets[i + 1]].tolist(), ranks, merged_ids
            )
            ids[starts[i] : starts[i] + len(symbols)], counts[i] = symbols, len(symbols)
    return ids, starts, counts


def _merge_rows(symbols: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Apply all BPE merges to a symbol matrix with one word per row, padded with -1."""

    def lookup_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        idx = np.searchsorted(vocabulary.pairs, pairs)
        return np.where(vocabulary.pairs[idx] == pairs, vocabulary.ranks[idx], _NO_RANK)

    result = np.full_like(symbols, -1)
    word_indices = np.arange(len(symbols))
    # Pad both sides so that every pair has a left and a right neighbor.
    symbols = np.pad(symbols, ((0, 0), (1, 1)), constant_values=-1)
    ranks = lookup_ranks(symbols[:, :-1], symbols[:, 1:])
    while len(word_indices):
        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(word_indices)), merge_pos]
        can_merge = min_ranks != _NO_RANK
        result[word_indices[~can_merge], : symbols.shape[1] - 2] = symbols[
            ~can_merge, 1:-1
        ]
        word_indices = word_indices[can_merge]
        symbols = symbols[can_merge]
        ranks = ranks[can_merge]
        merge_pos = merge_pos[can_merge]

        rows = np.arange(len(word_indices))
        prefix_mask = np.arange(ranks.shape[1]) <= merge_pos[:, None]
        symbols = np.where(prefix_mask, symbols[:, :-1], symbols[:, 1:])
        ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
        symbols[rows, merge_pos] = merged_ids = vocabulary.merged[min_ranks[can_merge]]
        ranks[rows, merge_pos - 1] = lookup_ranks(
            symbols[rows, merge_pos - 1], merged_ids
        )
        ranks[rows, merge_pos] = lookup_ranks(merged_ids, symbols[rows, merge_pos + 1])
    return result


def _merge_long_word(
    symbols: list[int], ranks: dict[int, int], merged_ids: list[int]
) -> list[int]:
    """Apply BPE merges to one long word using a doubly linked list and a min-heap of ranks."""
    symbols = [-1, *symbols, -1]
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = list(range(1, len(symbols) + 1))

    def get_rank(pos: int) -> int | None:
        return ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]])

    candidates = ((get_rank(pos), pos) for pos in range(1, len(symbols) - 1))
    heap = sorted(rank << 32 | pos for rank, pos in candidates if rank is not None)
    while heap:
        rank, pos = divmod(heapq.heappop(heap), 2**32)
        if get_rank(pos) == rank:
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos] = merged_ids[rank], -1
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for neighbor in (prev_pos[pos], pos):
                if (rank := get_rank(neighbor)) is not None:
                    heapq.heappush(heap, rank << 32 | neighbor)
    return [symbol for symbol in symbols if symbol >= 0]


def _decode_ids(
    ids: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> pa.Array:
    tokens = vocabulary.spellings.take(
        pa.array(ids, mask=ids >= len(vocabulary.spellings))
    )
    if tokens.null_count:
        is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
        tokens = tokens.drop_null()
        offsets = offsets_of(is_known)[offsets]
    texts = pc.binary_join(
        to_list_array(tokens, offsets), b"" if vocabulary.rules["decoder"] else b" "
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )
