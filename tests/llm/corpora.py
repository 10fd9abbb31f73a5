"""Small synthetic test corpora with edge-case rows."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql.functions import col, lit

from siltgate.sources.literals import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "row_key",
    "start",
    "copies",
    "size",
    "digest",
    "value",
    "range",
    "count",
    "a.b",
]
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def ascii_lower(text) -> str:
    return (text or "").translate(_LOWER)


def split_words(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def random_text(seed: int, num_words: int, vocab_size: int = 500) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return null, empty, blank and very long texts, null and duplicate IDs, and duplicate rows."""
    texts = [None, None, "", " \t\n", "É", "é", "a\x00b 😀 x y", "z" * 3000]
    rows = list(enumerate([*texts, random_text(-1, 30_000, 50_000)], first_id))
    duplicate_row = (first_id + 20, "This row comes twice with all its words")
    same_id_rows = [
        (first_id + 21, "one id for two texts"),
        (first_id + 21, "and here the other"),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        (None, "a text without an id"),
        (None, None),
    ]


def documents(spark, rows, schema="doc_id long, text string"):
    """Build a multi-partition DataFrame with extra columns to test for name collisions."""
    docs_df = create_literal_df(spark, rows, schema).coalesce(3)
    return docs_df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def documents_from_bytes(spark, payloads):
    """Build documents that may hold invalid UTF-8, as when crawl payloads are cast to strings."""
    docs_df = documents(spark, list(enumerate(payloads)), "doc_id long, text binary")
    return docs_df.withColumns({"text": col("text").cast("string"), "lang": lit("ka")})
