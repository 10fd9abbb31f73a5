"""Change data capture: current state and version history from an out-of-order feed.

Changes are ordered by sequence, never by arrival. Among changes with the same key and sequence, a
delete takes precedence, then the greatest values, compared column by column with nulls lowest.
Selecting the latest change is therefore a plain max: Spark pre-aggregates it before the shuffle,
and the result is the same however the feed is ordered, batched or replayed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when
from pyspark.sql.types import StringType, StructType

from siltgate.functions.columns import (
    Expression,
    all_of,
    as_column,
    is_orderable,
    is_true,
    quoted,
)
from siltgate.operators.ordered import runs, with_next_order
from siltgate.sources.records import RESCUED

SEQUENCE = "_sequence"
DELETED = "_deleted"
VALID_FROM = "valid_from"
VALID_TO = "valid_to"


@dataclass(frozen=True, eq=False)
class ChangeFeed:
    """Defines how to interpret a CDC feed. Any row that is not a delete or truncate is an upsert.

    ``leave_out`` lists the columns to exclude from targets. A truncate needs no key: it discards
    all changes at or below its sequence, regardless of when they arrive. History ignores truncates.

    ``sequence_by`` is an expression, or a list of columns that must all be non-null. String
    sequences are rejected because "9" sorts after "10", unless ``text_sequence`` opts in to
    lexicographic ordering.
    """

    keys: Sequence[str]
    sequence_by: Expression | Sequence[str]
    delete_when: Expression | None = None
    truncate_when: Expression | None = None
    leave_out: Sequence[str] = ()
    text_sequence: bool = False

    def __post_init__(self):
        if isinstance(self.keys, str) or not self.keys:
            raise ValueError("keys must be a non-empty list of column names")
        if _lowercase_names(self.keys) & _lowercase_names(self.leave_out):
            raise ValueError("a key cannot be left out of the target")

    @property
    def key_columns(self) -> list[str]:
        return [quoted(key) for key in self.keys]

    def sequence(self) -> Column:
        parts = self._sequence_parts()
        return struct(*parts) if len(parts) > 1 else parts[0]

    def has_sequence(self) -> Column:
        return all_of(part.isNotNull() for part in self._sequence_parts())

    def _sequence_parts(self) -> list[Column]:
        if isinstance(self.sequence_by, Expression):
            return [as_column(self.sequence_by)]
        return [col(quoted(name)) for name in self.sequence_by]

    def has_key(self) -> Column:
        return all_of(col(key).isNotNull() for key in self.key_columns)

    def is_truncate(self) -> Column:
        return is_true(self.truncate_when)

    def defect(self) -> Column:
        """Return the reject reason (``null_sequence`` or ``null_key``), or null for a valid row."""
        is_missing_key = ~self.has_key() & ~self.is_truncate()
        return when(~self.has_sequence(), "null_sequence").when(
            is_missing_key, "null_key"
        )

    def defective(self, df: DataFrame) -> DataFrame:
        """Return the rows that cannot be merged, with their ``reject_reason``."""
        reason = self.defect()
        return df.filter(reason.isNotNull()).withColumn("reject_reason", reason)

    def truncates(self, df: DataFrame) -> DataFrame:
        """Return the sequence of each truncate in the feed."""
        sequence = self.sequence().alias(SEQUENCE)
        return df.filter(self.is_truncate() & self.has_sequence()).select(sequence)

    def changes(self, df: DataFrame, with_truncates: bool = False) -> DataFrame:
        """Return upserts and deletes as the target columns, then ``_sequence`` and ``_deleted``.

        ``with_truncates`` also includes truncates, represented as deletes with a null key.
        """
        unknown = _lowercase_names(self.leave_out) - _lowercase_names(df.columns)
        if unknown:
            raise ValueError(
                f"the feed has no such columns to leave out: {sorted(unknown)}"
            )
        is_truncate = self.is_truncate()
        include = (
            self.has_key() | is_truncate
            if with_truncates
            else self.has_key() & ~is_truncate
        )
        names = _names_except(df.columns, [*self.leave_out, RESCUED])
        columns = {name: col(quoted(name)) for name in names}
        if with_truncates:
            keys = (
                name for name in columns if name.lower() in _lowercase_names(self.keys)
            )
            columns |= {
                name: when(~is_truncate, columns[name]).alias(name) for name in keys
            }
        changes = df.filter(self.has_sequence() & include).select(
            *columns.values(),
            self.sequence().alias(SEQUENCE),
            (is_true(self.delete_when) | is_truncate).alias(DELETED),
        )
        dtype = changes.schema[SEQUENCE].dataType
        dtypes = (
            [part.dataType for part in dtype]
            if len(self._sequence_parts()) > 1
            else [dtype]
        )
        if StringType() in dtypes and not self.text_sequence:
            raise ValueError(
                "the sequence is text: give it a type, or set text_sequence"
            )
        return changes

    def latest(
        self, changes: DataFrame, truncates: DataFrame | None = None
    ) -> DataFrame:
        """Return each key's latest change. Deletes remain as tombstones to block late upserts."""
        if truncates is not None:
            cutoff = truncates.agg(F.max(SEQUENCE)).scalar()
            changes = changes.filter(coalesce(col(SEQUENCE) > cutoff, lit(True)))
        return _get_latest_changes(changes, self.keys, [SEQUENCE, DELETED])

    def steps(self, df: DataFrame) -> DataFrame:
        """Deduplicate :meth:`changes` to one row per key and sequence."""
        changes = self.changes(df)
        if reserved := _lowercase_names(changes.columns) & {VALID_FROM, VALID_TO}:
            raise ValueError(
                f"a history needs these column names for itself: {sorted(reserved)}"
            )
        return _get_latest_changes(changes, [*self.keys, SEQUENCE], [DELETED])

    def current(self, df: DataFrame) -> DataFrame:
        """Return SCD Type 1 state: the latest row of each key that is not deleted or truncated."""
        truncates = None if self.truncate_when is None else self.truncates(df)
        latest = self.latest(self.changes(df), truncates)
        return latest.filter(~col(DELETED)).drop(SEQUENCE, DELETED)

    def history(self, df: DataFrame) -> DataFrame:
        """Return SCD Type 2 history: one version per upsert, over ``[valid_from, valid_to)``."""
        versions = with_next_order(self.steps(df), self.key_columns, SEQUENCE, VALID_TO)
        return (
            versions.filter(~col(DELETED))
            .drop(DELETED)
            .withColumnRenamed(SEQUENCE, VALID_FROM)
        )

    def tracked_history(
        self, df: DataFrame, tracked_columns: Sequence[str]
    ) -> DataFrame:
        """Return SCD Type 2 history where a version ends on a tracked column change or a delete.

        ``changes`` is the number of upserts collapsed into each version.
        """
        compare_columns = [*map(quoted, tracked_columns), DELETED]
        versions = runs(self.steps(df), self.key_columns, SEQUENCE, compare_columns)
        renames = {"run_start": VALID_FROM, "run_end": VALID_TO, "run_rows": "changes"}
        return versions.filter(~col(DELETED)).drop(DELETED).withColumnsRenamed(renames)

    def history_at(self, df: DataFrame, sequence: Any) -> DataFrame:
        """Return the versions as of ``sequence``, using one aggregation instead of full history."""
        changes = self.changes(df)
        agg_sql = latest_change_sql(
            changes.schema, self.keys, [SEQUENCE, DELETED], among="_reached"
        )
        flagged = changes.withColumn("_reached", col(SEQUENCE) <= lit(sequence))
        aggregated = flagged.groupBy(*self.key_columns).agg(
            expr(agg_sql).alias("_winner"),
            F.min(when(~col("_reached"), col(SEQUENCE))).alias(VALID_TO),
        )
        return (
            aggregated.select(*self.key_columns, "_winner.*", VALID_TO)
            .filter(~col(DELETED))
            .select(*_columns_except(changes, [DELETED]), VALID_TO)
            .withColumnRenamed(SEQUENCE, VALID_FROM)
        )


def net_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Diff two snapshots of a keyed table, returning the keys, ``change_type`` and new values."""
    key_columns = [quoted(key) for key in keys]
    content = struct(lit(True), *map(expr, sort_keys_except(after.schema, keys)))
    old, new = col("_old"), col("_new")
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        before.select(*key_columns, content.alias("_old"))
        .join(after.withColumn("_new", content), list(keys), "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *key_columns,
            change_type.alias("change_type"),
            *_columns_except(after, keys),
        )
    )


def latest_change_sql(
    schema: StructType,
    keys: Sequence[str],
    order_by: Sequence[str],
    among: str = "true",
) -> str:
    """Build the SQL aggregate for the greatest change by ``order_by``, then by its other values."""
    excluded = [*keys, *order_by]

    def build_struct_sql(values: Sequence[str]) -> str:
        return f"if({among}, struct({', '.join([*order_by, *values])}), NULL)"

    change_sql = build_struct_sql(
        [quoted(name) for name in _names_except(schema.names, excluded)]
    )
    if is_orderable(schema):
        return f"max({change_sql})"
    return (
        f"max_by({change_sql}, {build_struct_sql(sort_keys_except(schema, excluded))})"
    )


def sort_keys_except(schema: StructType, excluded: Sequence[str]) -> list[str]:
    """Return SQL sort keys for columns not in ``excluded``, using JSON for unorderable types."""
    return [
        (
            quoted(name)
            if is_orderable(schema[name].dataType)
            else f"to_json({quoted(name)})"
        )
        for name in _names_except(schema.names, excluded)
    ]


def _get_latest_changes(
    changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    key_columns = [quoted(name) for name in keys]
    # A max over structs uses sort aggregation, which is fast only with a selective first column.
    hash_prefix = [F.hash(*key_columns)] if len(key_columns) > 1 else []
    latest_change = expr(latest_change_sql(changes.schema, keys, order_by)).alias(
        "_winner"
    )
    aggregated = changes.groupBy(*hash_prefix, *key_columns).agg(latest_change)
    return aggregated.select(*key_columns, "_winner.*").select(
        *map(quoted, changes.columns)
    )


def _columns_except(df: DataFrame, excluded: Sequence[str]) -> list[str]:
    return [quoted(column) for column in _names_except(df.columns, excluded)]


def _names_except(columns: Sequence[str], excluded: Sequence[str]) -> list[str]:
    return [
        column for column in columns if column.lower() not in _lowercase_names(excluded)
    ]


def _lowercase_names(names: Sequence[str]) -> set[str]:
    return {name.lower() for name in names}
