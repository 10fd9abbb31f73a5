"""PII detection by regex matching and bootstrapping, using only DataFrame functions.

Addresses and numbers in a known format are the seeds. The one-word and two-word contexts before a
mention are its lexical *patterns*. Patterns and the values that follow them form a corpus-wide
bipartite graph whose sides are scored alternately: a pattern's confidence comes from its values,
and a value's from its best pattern. For example, "reach me at" can identify a handle that matches
no seed regex.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    forall,
    get,
    length,
    lit,
    lower,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from siltgate.functions.columns import bind_once
from siltgate.llm import spans
from siltgate.llm.documents import ROW_KEY, unique_column_name, row_key
from siltgate.operators.joins import join_lookup
from siltgate.sources.scratch import materialize, workspace

IDENTIFIER_KIND = "identifier"
# Regexes for each seed kind and for candidate identifiers (words containing a digit, @ or _).
# Lookbehinds and possessive quantifiers do not change the matches; they keep Java's regex engine
# linear and avoid deep recursion.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    IDENTIFIER_KIND: r"(?<![\p{L}\w@])(?=[\p{L}.-]{0,32}+[0-9@_])[\p{L}\w@]++(?:[./:-][\p{L}\w@]++)*+",
}
# Prefilter: skip a kind's regex unless the text contains this character.
_REQUIRED_CHARS = {"email": "@", "phone": "+"}
_MIN_IDENTIFIER_LENGTH = 6
# Characters before a mention to search for patterns: up to two words with trailing separators.
_CONTEXT_LENGTH = 64
_CONTEXT = (
    r"(?<!\p{L})((?:\p{L}++[^\p{L}\p{N}\n]{1,4}+)?)(\p{L}++[^\p{L}\p{N}\n]{1,4}+)\z"
)
PII_SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"


def find_pii(
    docs: DataFrame, passes: int = 3, min_confidence: float = 0.7
) -> DataFrame:
    """Add ``pii`` spans (``kind``, ``start``, ``end``) in code points, sorted by start, then kind.

    The seed kinds are ``email``, ``ip`` (octets up to 255), ``card`` (12 to 19 digits that pass the
    Luhn check) and ``phone`` (a plus sign and 9 to 15 digits). Seeds are the leftmost
    non-overlapping matches of each kind and are always reported. An ``identifier`` is a value that
    overlaps no seed and follows a pattern that reaches ``min_confidence`` within ``passes``
    bootstrapping iterations; all of its occurrences are marked.

    Null and empty texts have no spans, and long texts are not truncated. All rows are preserved,
    regardless of id. A value counts once per pattern, so duplicate rows add no evidence. An
    existing ``pii`` column is replaced, and empty input produces empty output. Invalid UTF-8 bytes
    are treated as U+FFFD.
    """
    key_col = unique_column_name()
    spans_col = unique_column_name()
    with workspace(docs.sparkSession) as folder:
        mentions = materialize(_extract_mentions(docs), folder)
        learned_values = _bootstrap(mentions, passes, min_confidence, folder).select(
            "value"
        )
        is_seed = col("kind") != IDENTIFIER_KIND
        identifiers = join_lookup(
            mentions.filter(~is_seed), learned_values, ["value"], "left_semi", folder
        )
        sorted_spans = sort_array(collect_list(struct("start", "form", "kind", "end")))
        pii_spans = transform(
            sorted_spans, lambda span: struct(span.kind, span.start, span.end)
        )
        spans_by_row = (
            mentions.filter(is_seed)
            .unionByName(identifiers)
            .groupBy(col(ROW_KEY).alias(key_col))
        )
        spans_by_row = spans_by_row.agg(pii_spans.cast(PII_SPANS_TYPE).alias(spans_col))
        joined = join_lookup(
            docs.withColumn(key_col, row_key()), spans_by_row, [key_col], "left"
        )
    return joined.withColumn(
        "pii", coalesce(spans_col, array().cast(PII_SPANS_TYPE))
    ).drop(key_col, spans_col)


def redacted_text(mask: str = "[PII]") -> Column:
    """Return the text with each merged span from :func:`find_pii` replaced by ``mask``."""
    masked = spans.without(make_valid_utf8("text"), spans.merged(col("pii")), mask)
    return when(col("text").isNotNull(), masked)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract all seeds and candidate identifiers with their offsets and preceding context."""
    texts = docs.filter(col("text").rlike("[0-9@_]")).select(
        row_key().alias(ROW_KEY), "text"
    )
    texts = texts.withColumn("text", make_valid_utf8("text"))
    matches_by_kind = array(
        *(_find_matches(kind, regex) for kind, regex in PII_PATTERNS.items())
    )
    matches = texts.select(
        ROW_KEY, posexplode(matches_by_kind).alias("form", "matches")
    )
    matches = matches.select(
        ROW_KEY, "form", posexplode("matches").alias("number", "match")
    )
    matches = matches.select(ROW_KEY, "form", "number", "match.*").distinct()

    match_window = Window.partitionBy(ROW_KEY, "form").orderBy("number")
    end = F.sum(col("gap") + length("value")).over(match_window)
    kind = get(lit(list(PII_PATTERNS)), "form")
    with_offsets = matches.repartition(ROW_KEY).withColumns({"end": end, "kind": kind})
    valid_matches = with_offsets.withColumn(
        "start", col("end") - length("value")
    ).filter(_is_valid())

    is_seed = col("kind") != IDENTIFIER_KIND
    doc_window = Window.partitionBy(ROW_KEY)
    prev_seed_end = F.max(when(is_seed, col("end"))).over(doc_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_seed = (prev_seed_end > col("start")) | (next_seed_start < col("end"))
    flagged = valid_matches.withColumn(
        "stays", is_seed | ~coalesce(overlaps_seed, lit(False))
    )
    return flagged.filter("stays").select(
        ROW_KEY, "form", "kind", "start", "end", "value", "before"
    )


def _find_matches(kind: str, regex: str) -> Column:
    """Return each regex match with the length and suffix of the gap since the previous match."""

    def build_match(value: Column, gap: Column) -> Column:
        context = right(gap, lit(_CONTEXT_LENGTH))
        return struct(
            value.alias("value"), length(gap).alias("gap"), context.alias("before")
        )

    def attach_gaps(values: Column) -> Column:
        gaps = F.slice(split("text", regex), 1, size(values))
        return when(size(values) > 0, zip_with(values, gaps, build_match))

    matches = bind_once(regexp_extract_all("text", lit(regex), 0), attach_gaps)
    return when(col("text").contains(_REQUIRED_CHARS.get(kind, "")), matches)


def _is_valid() -> Column:
    kind, value = col("kind"), col("value")
    digits = regexp_replace(value, "[^0-9]", "")
    octet = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (
        when(
            kind == "ip",
            forall(split(value, r"\."), lambda part: part.rlike(f"^{octet}$")),
        )
        .when(kind == "card", length(digits).between(12, 19) & _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(9, 15))
        .when(kind == IDENTIFIER_KIND, length(value) >= _MIN_IDENTIFIER_LENGTH)
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.try_cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def _bootstrap(
    mentions: DataFrame, passes: int, min_confidence: float, folder: str
) -> DataFrame:
    """Return the ``value`` and ``confidence`` of identifiers that follow reliable patterns."""
    bigram, unigram = (
        regexp_extract(lower("before"), _CONTEXT, group) for group in (0, 2)
    )
    pattern = explode(array(bigram, unigram)).alias("pattern")
    edges = mentions.select(pattern, "value", "kind").filter("pattern != ''")
    is_seed = bool_or(col("kind") != IDENTIFIER_KIND).alias("is_seed")
    edges = materialize(edges.groupBy("pattern", "value").agg(is_seed), folder)

    scored_edges = edges.withColumn("confidence", lit(0.0))
    learned_values = scored_edges.select("value", "confidence").limit(0)
    for iteration in range(passes):
        if iteration:
            scored_edges = join_lookup(edges, learned_values, ["value"], "left", folder)
        # Smooth with a pseudocount of one non-PII value, so that a pattern needs several seeds.
        evidence = F.sum(when(col("is_seed"), 1.0).otherwise(col("confidence")))
        confidence = F.round(evidence / (count("*") + 1), 9).alias("confidence")
        patterns = scored_edges.groupBy("pattern").agg(confidence)
        reliable_patterns = patterns.filter(col("confidence") >= min_confidence)
        matched_edges = join_lookup(
            edges.filter("NOT is_seed"), reliable_patterns, ["pattern"], "inner", folder
        )
        learned_values = matched_edges.groupBy("value").agg(
            F.max("confidence").alias("confidence")
        )
    return learned_values
