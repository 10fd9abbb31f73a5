import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from siltgate.llm import bpe
from siltgate.sources.literals import create_literal_df
from tests.llm.corpora import documents, edge_case_rows

TEXTS = [
    "It's  WE'LL don't 'tis 2024, 3.14!!  \n\n  end \t",
    "x<|endoftext|> y <|startoftext|><|ENDOFTEXT|> <|endoftext|",
    "ΟΔΟΣ İstanbul é ́ ﬁ Ⅷ ½ 한국어 \x1c\x85  　a </w>",
    "a" * 7 + " " + "ab" * 33 + " " + "=" * 128 + " " + "=" * 129,
    "".join(random.Random(0).choices("etaoinshr", k=20_000)),
    " ".join(f"a{chr(code)}B {chr(code)}{chr(code)} 1" for code in range(0x380)),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return bpe.load_vocabulary(path), Tokenizer.from_file(path)


def test_encode_and_decode_match_tokenizers_library(spark, tokenizers):
    vocabulary, reference_tokenizer = tokenizers
    rows = list(enumerate(TEXTS)) + edge_case_rows()
    encoded_df = bpe.encode(documents(spark, rows), vocabulary, and_decode=True)
    results = bpe.decode(
        encoded_df.withColumnRenamed("decoded", "at_once"), vocabulary
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        ids = reference_tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert (np.frombuffer(row.token_ids, "<u4").tolist(), row.n_tokens) == (
            ids,
            len(ids),
        )
        assert (
            row.decoded
            == row.at_once
            == reference_tokenizer.decode(ids, skip_special_tokens=False)
        )
        assert not reference_tokenizer.decoder or row.decoded == (row.text or "")
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []


def test_decode_handles_unknown_ids_nulls_and_partial_characters(spark, tokenizers):
    vocabulary, reference_tokenizer = tokenizers
    ids = [127, 10**6, 500, 160]
    tokens_df = create_literal_df(
        spark, [(np.array(ids, "<u4").tobytes(),), (None,)], "token_ids binary"
    )
    decoded = [row.decoded for row in bpe.decode(tokens_df, vocabulary).collect()]
    assert decoded == [reference_tokenizer.decode(ids, skip_special_tokens=False), ""]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text(st.sampled_from(" \n\t'sé<  ") | st.characters(codec="utf-8"))))
def test_encode_matches_tokenizers_library_on_arbitrary_text(tokenizers, texts):
    vocabulary, reference_tokenizer = tokenizers
    ids, offsets = bpe._encode_texts(pa.array(texts, pa.string()), vocabulary)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert (
            ids[start:end].tolist()
            == reference_tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_bytes()
    )
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="not supported"):
        bpe.load_vocabulary(str(tmp_path / "other.json"))
