"""Pre-tokenization of texts into pieces for BPE, as configured in a ``tokenizer.json`` file.

Texts are first split into *chunks* at whitespace boundaries that no rule crosses, so each distinct
chunk is pre-tokenized only once. Latin chunks are handled here. Others use the normaliser and
pre-tokenizer of the ``tokenizers`` package, since their letter classes vary by Unicode version.
"""

import json

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from siltgate.llm.blocks import to_binary_array, flatten_bytes, offsets_of

# The two split patterns of public byte-level tokenizers: one drops whitespace, the other keeps it.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Normalisers used with WORD_PATTERN.
LOWERCASE_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Vocabularies map printable bytes to themselves and all others to code points starting at 256.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == 32
]
BYTE_ALPHABET = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)
# Smaller UTF-8 lead bytes only encode characters below the combining marks at U+0300.
_MIN_NON_LATIN_LEAD_BYTE = 0xCC
# Lookup table of the bytes that can start a whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(33), 0xC2, 0xE1, 0xE2, 0xE3])


def check_supported(config: dict) -> None:
    """Raise ``ValueError`` if the tokenizer's output cannot be reproduced exactly."""
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    unsupported_options = [
        *map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ]
    for token in config["added_tokens"]:
        unsupported_options += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        unsupported_options.append(regex.search(r"\s", token["content"]))
    if (
        model.get("type") != "BPE"
        or decoder["type"] != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only plain byte-level BPE with literal special tokens is supported"
        )
    _get_split_pattern(config)


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space or newline ending a whitespace run, and return chunks and offsets."""
    data, text_offsets = flatten_bytes(texts)
    spaces = np.flatnonzero((data[:-1] == 32) | (data[:-1] == 10))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~_MAY_BE_SPACE[data[spaces + 1]]]] = is_boundary[
        text_offsets
    ] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )


def split_pieces(
    chunks: pa.Array, config: dict, special_ids: dict[str, int]
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the normalised pieces, their special token ids (-1 if none) and per-chunk offsets."""
    has_normalizer = bool(config["normalizer"])
    split_latin = regex.compile(_get_split_pattern(config)).findall
    longest_first = sorted(special_ids, key=len, reverse=True)
    special_pattern = regex.compile(
        f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
    )
    tokenizer = Tokenizer.from_str(
        json.dumps(config | {"added_tokens": [], "post_processor": None})
    )
    byte_decoder = str.maketrans(BYTE_ALPHABET, bytes(range(256)).decode("latin-1"))

    data, chunk_offsets = flatten_bytes(chunks)
    needs_fallback = (data >= _MIN_NON_LATIN_LEAD_BYTE) | np.isin(
        data, [token.encode()[0] for token in special_ids]
    )
    fast_path_mask = np.diff(offsets_of(needs_fallback)[chunk_offsets]) == 0
    pieces, special_id_by_index, offsets = [], {}, [0]
    for chunk, use_fast_path in zip(chunks.to_pylist(), fast_path_mask.tolist()):
        text = chunk.decode(errors="replace")
        if use_fast_path:
            pieces += split_latin(text.lower() if has_normalizer else text)
        else:
            for part in special_pattern.split(text):
                if part in special_ids:
                    special_id_by_index[len(pieces)] = special_ids[part]
                    pieces.append("")
                else:
                    part = (
                        tokenizer.normalizer.normalize_str(part)
                        if has_normalizer
                        else part
                    )
                    pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(part)
                    pieces += [
                        piece.translate(byte_decoder).encode("latin-1")
                        for piece, _ in pre_tokens
                    ]
        offsets.append(len(pieces))
    ids = np.full(len(pieces), -1, np.int32)
    ids[list(special_id_by_index)] = list(special_id_by_index.values())
    return pa.array(pieces, pa.binary()), ids, np.array(offsets)


def _get_split_pattern(config: dict) -> str:
    """Return the split pattern, or raise if the normaliser or pre-tokenizer is unsupported."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizer = config["normalizer"]
    *split_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    word_split = {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    if last_step.get("type") == "ByteLevel" and not last_step["add_prefix_space"]:
        uses_builtin_regex = last_step.get("use_regex", True)
        if uses_builtin_regex and not split_steps and not normalizer:
            return SPACED_WORD_PATTERN
        is_normalizer_supported = (
            not normalizer or normalizer.get("normalizers") == LOWERCASE_NORMALISERS
        )
        if (
            not uses_builtin_regex
            and split_steps == [word_split]
            and is_normalizer_supported
        ):
            return WORD_PATTERN
    raise ValueError("this normaliser or pre-tokenizer is not supported")
