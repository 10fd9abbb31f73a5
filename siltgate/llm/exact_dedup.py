"""Sort-based exact deduplication using only DataFrame functions.

The normalised texts are range-partitioned using sampled bounds. Each range is sorted, spilling as
needed, and every text is compared in full with the previous one. Equality never relies on a hash.

To limit skew, a heavily duplicated text can be split across several ranges. The runs of equal texts
at range boundaries, at most two per range, are then compared in full and merged.
"""

from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    collect_list,
    concat,
    count,
    count_if,
    decode,
    desc_nulls_last,
    encode,
    inline,
    is_valid_utf8,
    lag,
    lit,
    lower,
    octet_length,
    row_number,
    rpad,
    sha2,
    spark_partition_id,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from siltgate.functions.columns import bind_once
from siltgate.llm.documents import (
    ROW_KEY,
    bisect,
    long_to_binary,
    filter_by_row_keys,
    row_key,
    text_or_empty,
)
from siltgate.session import shuffle_partitions
from siltgate.sources.scratch import materialize

Keep = Literal["smallest", "largest"]
# A range bound is a text prefix, the text's SHA-256 in place of the rest, and a tie-breaker.
_PREFIX_LENGTH = 16
_TEXT_PART = _PREFIX_LENGTH + 32
_SPLITTER = _PREFIX_LENGTH + 32 + 8
# Ranges are hash-partitioned across tasks, so use several per task.
_RANGES_PER_TASK, _SAMPLES_PER_RANGE = 8, 8


def find_exact_duplicate_groups(docs: DataFrame, keep: Keep = "smallest") -> DataFrame:
    """Group documents whose texts are equal after lowercasing A-Z.

    Returns, for each row of ``docs``: ``doc_id``, ``row_key``, ``keep_id`` (the group's smallest or
    largest id), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Null texts are treated as empty. Long texts are compared in full, and invalid UTF-8 is compared
    bytewise. Exactly one row per group is kept, even with duplicate rows or tied ids. A row with a
    null id is kept only if all ids in its group are null. Other columns are ignored, and empty
    input gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    texts = docs.select(
        "doc_id", row_key().alias(ROW_KEY), _normalised_text().alias("content")
    )
    texts = texts.withColumn("text_sha256", sha2("content", 256))
    runs = materialize(_number_sorted_runs(texts, _sample_range_bounds(docs), keep))

    # Structs sort nulls first, so a leading flag makes both min and max prefer non-null ids.
    agg_fn, nulls_last = (F.min, True) if keep == "smallest" else (F.max, False)
    representative = agg_fn(
        struct(F.col("doc_id").isNull() == nulls_last, "doc_id", "range")
    ).alias("leader")
    member_runs = collect_list(struct("range", "run")).alias("runs")
    boundary_groups = runs.filter(F.col("border").isNotNull()).groupBy("border")
    merged_runs = boundary_groups.agg(
        representative, F.sum("run_size").alias("total"), member_runs
    )
    merged_runs = merged_runs.select("leader", "total", inline("runs"))

    is_representative_run = coalesce("leader.range", "range") == F.col("range")
    return runs.join(broadcast(merged_runs), ["range", "run"], "left").select(
        "doc_id",
        ROW_KEY,
        coalesce("leader.doc_id", "run_id").alias("keep_id"),
        coalesce("total", "run_size").alias("group_size"),
        (F.col("opens") & is_representative_run).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, keep: Keep = "smallest") -> DataFrame:
    """Return the kept row, with all columns, of each group from :func:`find_exact_duplicate_groups`."""
    return filter_by_row_keys(
        docs, find_exact_duplicate_groups(docs, keep).filter("kept")
    )


def _normalised_text() -> Column:
    def lowercase_ascii(col: Column) -> Column:
        return translate(col, ascii_uppercase, ascii_lowercase)

    text = text_or_empty()
    # String functions would conflate all invalid UTF-8 bytes. Latin-1 maps each to its own character.
    bytewise = encode(
        lowercase_ascii(decode(text.cast("binary"), "ISO-8859-1")), "ISO-8859-1"
    )
    # Fast path: on ASCII text, ``lower`` is equivalent to ``translate`` and much faster.
    lowercased = when(F.length(text) == octet_length(text), lower(text)).otherwise(
        lowercase_ascii(text)
    )
    return when(is_valid_utf8(text), lowercased.cast("binary")).otherwise(bytewise)


def _range_key() -> Column:
    prefix = rpad(substring("content", 1, _PREFIX_LENGTH), _PREFIX_LENGTH, lit(b"\0"))
    tie_breaker = long_to_binary(xxhash64("doc_id", spark_partition_id()))
    return concat(prefix, unhex("text_sha256"), tie_breaker)


def _sample_range_bounds(docs: DataFrame) -> list[bytes]:
    """Return evenly spaced keys from a sample whose size depends only on the number of tasks."""
    sample_size = (
        _SAMPLES_PER_RANGE * _RANGES_PER_TASK * shuffle_partitions(docs.sparkSession)
    )
    sample = docs.select("doc_id", "text").sample(
        min(1.0, sample_size / (docs.count() or 1)), seed=0
    )
    sample = sample.select("doc_id", _normalised_text().alias("content"))
    keys = (
        sample.withColumn("text_sha256", sha2("content", 256))
        .select(_range_key())
        .collect()
    )
    return sorted(bytes(key) for (key,) in keys)[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _number_sorted_runs(texts: DataFrame, bounds: list[bytes], keep: Keep) -> DataFrame:
    """Number the runs of equal texts in each range. Only boundary runs keep their text, in ``border``."""
    packed_bounds = lit(b"".join(bounds))

    def get_bound(index: Column, length: int = _SPLITTER) -> Column:
        return substring(packed_bounds, index * _SPLITTER + 1, lit(length))

    keyed = texts.withColumn("key", _range_key())
    range_id = bind_once(
        F.col("key"), lambda key: bisect(len(bounds), lambda i: get_bound(i) <= key)
    )
    id_order = (
        asc_nulls_last("doc_id") if keep == "smallest" else desc_nulls_last("doc_id")
    )
    content_window = Window.partitionBy("range").orderBy("content", id_order)
    ranked = keyed.withColumn("range", range_id).withColumns(
        {
            "opens": ~F.col("content").eqNullSafe(lag("content").over(content_window)),
            "place": row_number().over(content_window),
        }
    )

    adjacent_bounds = [
        get_bound(F.col("range") + offset, _TEXT_PART) for offset in (-1, 0)
    ]
    starts_boundary_run = F.col("opens") & substring("key", 1, _TEXT_PART).isin(
        adjacent_bounds
    )
    with_boundaries = ranked.withColumn(
        "border", when(starts_boundary_run, F.col("content"))
    )
    run_number = count_if("opens").over(Window.partitionBy("range").orderBy("place"))
    run_window = Window.partitionBy("range", "run")
    agg_fn = F.min if keep == "smallest" else F.max
    run_stats = {
        "run_id": agg_fn("doc_id").over(run_window),
        "run_size": count("*").over(run_window),
    }
    return (
        with_boundaries.drop("content", "key")
        .withColumn("run", run_number)
        .withColumns(run_stats)
        .drop("place")
    )
