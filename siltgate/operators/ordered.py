"""Skew-resistant ordered operations per key that never send a hot key to a single task.

A window partitioned only by key sorts all rows of that key in one task. Here a hot key is range
partitioned into consecutive *slices* at *cut points* sampled from its own rows. Windows run per
slice, and values needed across slice boundaries are propagated separately. A key with few rows
stays in a single slice.

The choice of cut points does not affect results. They are sampled by hash rather than at random,
so a retried task picks the same ones. The input is materialized first so that sampling does not
recompute it; pass only the required columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from siltgate.functions.columns import quoted, union_all
from siltgate.session import slice_rows
from siltgate.sources.scratch import materialize

# Cap on cut points across all keys, to bound the broadcast size. Larger inputs get larger slices.
MAX_CUTS = 8191
# A row's slice index is the number of preceding cut points, found by an unrolled binary search.
_STRIDES = [2**bit for bit in reversed(range(MAX_CUTS.bit_length()))]


def with_next(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add ``value`` from the key's next row, like ``lead``. ``order`` must be unique per key."""
    return _with_neighbour(rows, keys, order, value, name, "lead").drop(
        "_slice", "_slices"
    )


def with_next_order(
    rows: DataFrame, keys: Sequence[str], order: str, name: str
) -> DataFrame:
    """Add the next ``order`` value for each key.

    The input is not materialized, because sampling needs only the key and order columns.
    """
    lead_df = _with_neighbour(
        rows, keys, [order], col(order), name, "lead", store_first=False
    )
    return lead_df.drop("_slice", "_slices")


def next_order_sql(
    rows: str,
    keys: Sequence[str],
    order: str,
    tiebreakers: Sequence[str],
    name: str,
    rows_per_slice: int,
) -> str:
    """Build SQL that deduplicates on ``keys`` and ``order`` and adds the next order as ``name``.

    Among duplicates, the last row by ``tiebreakers`` is kept. This is the SQL counterpart of
    :func:`with_next_order` over the relation ``rows``, for use in views.
    """
    keys_sql = ", ".join(keys)
    sample_sql = f"""
        SELECT DISTINCT struct({keys_sql}) AS _key, {order} AS _cut FROM {rows}
        WHERE pmod(xxhash64({keys_sql}, {order}), {rows_per_slice}) = 0
        ORDER BY hash(_key, _cut), _key, _cut LIMIT {MAX_CUTS}"""
    cuts_sql = f"SELECT _key, sort_array(collect_list(_cut)) AS _cuts FROM ({sample_sql}) GROUP BY _key"
    sliced_sql = f"""
        SELECT /*+ BROADCAST(cuts) */ * EXCEPT (_key, {name}), 0 AS _slice
        FROM {rows} LEFT JOIN ({cuts_sql}) AS cuts ON struct({keys_sql}) = _key"""
    for stride in _STRIDES:
        step_sql = f"if(get(_cuts, _slice + {stride - 1}) <= {order}, {stride}, 0)"
        sliced_sql = f"SELECT * EXCEPT (_slice), _slice + {step_sql} AS _slice FROM ({sliced_sql})"
    window_sql = (
        f"PARTITION BY {keys_sql}, _slice ORDER BY {', '.join([order, *tiebreakers])}"
    )
    lead_sql = f"""
        SELECT * EXCEPT (_slice, _across), lead({order}, 1, _across) OVER ({window_sql}) AS {name}
        FROM (SELECT * EXCEPT (_cuts), get(_cuts, _slice) AS _across FROM ({sliced_sql}))"""
    return f"SELECT * FROM ({lead_sql}) WHERE NOT {name} <=> {order}"


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add ``value`` from the key's previous row, like ``lag``. ``order`` must be unique per key."""
    return _with_neighbour(rows, keys, order, value, name, "lag").drop(
        "_slice", "_slices"
    )


def runs(
    rows: DataFrame, keys: Sequence[str], order: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``compare_cols`` (null-safe) into runs.

    Each run has the keys, ``compare_cols``, ``run_start`` (``order`` of its first row), ``run_end``
    (``order`` of the row following the run, or null) and ``run_rows``. ``order`` must be unique
    per key.
    """
    lead_df = _with_neighbour(rows, keys, [order], col(order), "run_end", "lead")
    single_row_runs = lead_df.withColumns({"run_start": col(order), "run_rows": lit(1)})
    partial_runs = _merge_adjacent_intervals(
        single_row_runs, [*keys, "_slice"], [*compare_cols, "_slices"]
    )

    # Only a slice's first and last runs can cross a slice boundary: two rows per cut point.
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("run_start")
    is_first, is_last = (
        offset_fn("run_rows").over(slice_window).isNull() for offset_fn in (lag, lead)
    )
    partial_runs = partial_runs.withColumn(
        "_open", (col("_slices") > 1) & (is_first | is_last)
    )
    closed_runs = partial_runs.filter("NOT _open").drop("_slice", "_slices", "_open")
    return _merge_adjacent_intervals(
        partial_runs.filter("_open"), keys, compare_cols
    ).unionByName(closed_runs)


def as_of_join(
    rows: DataFrame, history: DataFrame, keys: Sequence[str], time_col: str, value: str
) -> DataFrame:
    """Add ``value`` from the key's latest ``history`` row at or before each row's ``time_col``.

    The two sides are unioned and sorted instead of joined, so the work is linear in their row
    count. ``time_col`` must be non-null, and unique per key in ``history``. Null keys never match.
    """
    states = history.dropna(subset=list(keys)).select(
        *keys, time_col, struct(value).alias("_state")
    )
    timeline = materialize(union_all([rows, states]))
    states = timeline.filter(col("_state").isNotNull()).select(*states.columns)
    cut_points = _cuts(timeline, keys, [time_col])

    # Forward-fill the last state of each slice into the following slices.
    last_states = (
        _assign_slices(states, cut_points, keys, [time_col])
        .filter(col("_cuts").isNotNull())
        .groupBy(*keys, "_slice", "_slices")
        .agg(
            max_by("_state", time_col).alias("_state"), F.max(time_col).alias(time_col)
        )
    )
    end_slice = expr("lead(_slice, 1, _slices - 1)").over(
        Window.partitionBy(*keys).orderBy("_slice")
    )
    filled_states = last_states.withColumn("_until", end_slice).select(
        *keys, time_col, "_state", explode(sequence("_slice", "_until")).alias("_slice")
    )

    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(time_col, col("_state").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_all(
            [
                _assign_slices(timeline, cut_points, keys, [time_col]).drop(
                    "_cuts", "_slices"
                ),
                filled_states,
            ]
        )
        .withColumn(value, last("_state", ignorenulls=True).over(running_window)[value])
        .filter(col("_state").isNull())
        .select(*map(quoted, rows.columns), value)
    )


def _cuts(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_cols: Column
) -> DataFrame:
    """Sample cut points and return the sorted ``_cuts`` of each ``_key`` with more than one."""
    is_sampled = pmod(xxhash64(*keys, *order), lit(slice_rows(rows.sparkSession))) == 0
    cut_point = struct(struct(*order).alias("position"), *extra_cols)
    return (
        rows.filter(is_sampled)
        .select(struct(*keys).alias("_key"), cut_point.alias("_cut"))
        .distinct()
        .orderBy(F.hash("_key", "_cut"), "_key", "_cut")
        .limit(MAX_CUTS)
        .groupBy("_key")
        .agg(sort_array(collect_list("_cut")).alias("_cuts"))
        .filter(size("_cuts") > 1)
    )


def _assign_slices(
    rows: DataFrame,
    cut_points: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cut_opens_slice: bool = True,
) -> DataFrame:
    """Add each row's ``_slice`` index, plus its key's ``_cuts`` and slice count (``_slices``)."""
    sliced_df = rows.withColumns(
        {"_key": struct(*keys), "_position": struct(*order), "_slice": lit(0)}
    ).join(broadcast(cut_points), "_key", "left")
    comparison_op = "<=" if cut_opens_slice else "<"
    for stride in _STRIDES:
        is_past_cut = (
            f"get(_cuts, _slice + {stride - 1}).position {comparison_op} _position"
        )
        sliced_df = sliced_df.withColumn(
            "_slice", expr(f"_slice + if({is_past_cut}, {stride}, 0)")
        )
    slice_count = coalesce(array_size("_cuts"), lit(0)) + 1
    return sliced_df.withColumn("_slices", slice_count).drop("_key", "_position")


def _with_neighbour(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    offset_fn: str,
    store_first: bool = True,
) -> DataFrame:
    """Apply ``lead`` or ``lag`` per slice, using the cut point's value at slice boundaries."""
    is_lead = offset_fn == "lead"
    rows = rows.withColumn("_own", value)
    rows = materialize(rows) if store_first else rows
    cut_points = _cuts(rows, keys, order, col("_own").alias("value"))
    boundary = get("_cuts", col("_slice") if is_lead else col("_slice") - 1)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    return (
        _assign_slices(rows, cut_points, keys, order, cut_opens_slice=is_lead)
        .withColumn("_across", boundary["value"])
        .drop("_cuts")
        .withColumn(name, expr(f"{offset_fn}(_own, 1, _across)").over(slice_window))
        .drop("_own", "_across")
    )


def _merge_adjacent_intervals(
    intervals: DataFrame, group: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Merge contiguous intervals with equal ``compare_cols`` within each group."""
    group_window = Window.partitionBy(*group).orderBy("run_start")
    previous = lag(struct(col("run_end").alias("_at"), *compare_cols)).over(
        group_window
    )
    is_new_run = ~previous.eqNullSafe(
        struct(col("run_start").alias("_at"), *compare_cols)
    )
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        intervals.withColumn("_opens", is_new_run)
        .withColumn("_run", count_if("_opens").over(running_window))
        .groupBy(*group, "_run", *compare_cols)
        .agg(
            F.min("run_start").alias("run_start"),
            max_by("run_end", "run_start").alias("run_end"),
            F.sum("run_rows").alias("run_rows"),
        )
        .drop("_run")
    )
