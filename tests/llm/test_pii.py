"""Tests for PII detection and redaction. All addresses, numbers and handles are synthetic."""

import random
import re

from siltgate.llm.pii import find_pii, redacted_text
from tests.llm.corpora import documents, edge_case_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(char) for char in value if char in "0123456789"]
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits[::-1])
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_seed_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"1.. -+@a_é😀(\n",
        "255",
        "256",
        "007",
        "a@b.c",
        "1.2.3.4",
        "4111 1111 1111 1111",
    ]
    texts = ["".join(rng.choices([*fragments, "+1 555 010"], k=25)) for _ in range(400)]
    texts += [
        "a@b.cc_x@y.zz+q@r.s",
        "😀 +4222222222222 😀",
        "999.1.2.3.4",
        "1" * 20_000 + " 1.1.1.1",
    ]
    texts += ["1 " * 20_000, "a@" + "b." * 20_000 + "c", "4111111111111111@example.com"]
    rows = (
        list(enumerate(texts))
        + edge_case_rows()
        + [(None, texts[0]), (0, texts[0]), (0, texts[1])]
    )
    results = find_pii(documents(spark, rows)).collect()
    assert len(results) == len(rows)
    for row in results:
        seed_spans = [tuple(span) for span in row.pii if span.kind != "identifier"]
        assert seed_spans == reference_seed_spans(row.text)
        for _, start, end in set(map(tuple, row.pii)) - set(seed_spans):
            assert not any(start < seed[2] and seed[1] < end for seed in seed_spans)


def test_learned_patterns_detect_more_identifiers_each_pass(spark):
    texts = [f"Please reach me at user{i}@example.com today" for i in range(60)]
    texts += [f"Reach me at handle_{i}." for i in range(9)]
    texts += [f"my login: handle_{i}" for i in range(9)]
    texts += [
        "so my login: K7-secret-99, é 10.0.0.1",
        "built with version 12.4-beta",
        "me at noon",
    ]
    docs = documents(spark, list(enumerate(texts)))

    def redact(num_passes):
        annotated_df = find_pii(docs, num_passes).orderBy("doc_id")
        return [text for (text,) in annotated_df.select(redacted_text()).collect()]

    one_pass, two_passes = redact(1), redact(2)
    assert one_pass[0] == "Please reach me at [PII] today"
    assert (one_pass[60], one_pass[69], one_pass[-3]) == (
        "Reach me at [PII].",
        "my login: [PII]",
        "so my login: K7-secret-99, é [PII]",
    )
    assert two_passes[-3:] == ["so my login: [PII], é [PII]", *texts[-2:]]


def test_empty_table(spark):
    assert find_pii(documents(spark, [])).count() == 0
