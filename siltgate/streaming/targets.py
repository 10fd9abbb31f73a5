"""Target tables that a change feed is merged into, one batch at a time."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from siltgate.functions.columns import quoted
from siltgate.operators.changes import (
    DELETED,
    SEQUENCE,
    VALID_FROM,
    VALID_TO,
    ChangeFeed,
    net_changes,
    sort_keys_except,
    latest_change_sql,
)
from siltgate.operators.ordered import next_order_sql
from siltgate.session import slice_rows
from siltgate.sources.keyed_table import KeyedTable
from siltgate.sources.store import Store
from siltgate.sources.tables import AppendTable


class ChangeTarget(ABC):
    """A CDC target table, plus ``<name>_rejects`` for rows missing a key or sequence value.

    ``template_df`` provides the feed's schema. Deletes are stored as tombstones hidden from
    readers, so an older, late-arriving upsert cannot undo them. A merge reads only its own batch.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        template_df: DataFrame,
        feed: ChangeFeed,
        comment: str,
    ):
        self._feed = feed
        schema = self._stored(template_df).schema
        output_cols = [
            quoted(column)
            for column in schema.names
            if column not in (SEQUENCE, DELETED)
        ]
        self.table = self._open(store, name, schema, output_cols, comment)
        rejects_comment = (
            f"Changes that could not be merged into {name}, with the reason."
        )
        rejects_schema = feed.defective(template_df).schema
        self.rejects = AppendTable(
            store, f"{name}_rejects", rejects_schema, rejects_comment, owner=self.table
        )

    def merge(self, batch_df: DataFrame, label: str) -> None:
        """Merge one batch of the feed. This is idempotent, even when retried after a crash."""
        self.rejects.write(self._feed.defective(batch_df), label)
        self.table.merge(self._stored(batch_df), label)

    @abstractmethod
    def _stored(self, df: DataFrame) -> DataFrame:
        """Convert feed rows to the change records stored in the table."""

    @abstractmethod
    def _open(
        self,
        store: Store,
        name: str,
        schema: StructType,
        output_cols: list[str],
        comment: str,
    ) -> KeyedTable:
        """Open the table, configured with the merge logic for these change records."""


class CurrentTarget(ChangeTarget):
    """Type 1 slowly changing dimension: the latest row for each key.

    The highest-sequence truncate is stored as a null-key tombstone. Readers use it as a cutoff.
    """

    def before_and_after(self, label: str) -> tuple[DataFrame, DataFrame]:
        """Return rows a merge may have changed (all rows only if it raised the truncate cutoff)."""
        is_truncate = ~self._feed.has_key()
        batch_df, prior_df = (
            df.filter(is_truncate) for df in self.table.batch_and_earlier(label)
        )
        is_newer = coalesce(
            col(SEQUENCE) > prior_df.agg(F.max(SEQUENCE)).scalar(), lit(True)
        )
        return self.table.before_and_after(
            label, everywhere=not batch_df.filter(is_newer).isEmpty()
        )

    def net_changes(self, label: str) -> DataFrame:
        """Return the net inserts, updates and deletes that one merge made visible to readers."""
        return net_changes(*self.before_and_after(label), self._feed.keys)

    def _stored(self, df: DataFrame) -> DataFrame:
        return self._feed.changes(df, with_truncates=True)

    def _open(
        self,
        store: Store,
        name: str,
        schema: StructType,
        output_cols: list[str],
        comment: str,
    ) -> KeyedTable:
        keys = self._feed.keys
        keys_sql = ", ".join(self._feed.key_columns)
        latest_expr = latest_change_sql(schema, keys, [SEQUENCE, DELETED])

        def build_merge_sql(relation: str) -> str:
            latest_sql = f"SELECT {keys_sql}, {latest_expr} AS _winner FROM {relation} GROUP BY {keys_sql}"
            return f"SELECT {keys_sql}, _winner.* FROM ({latest_sql})"

        cutoff = f"(SELECT max({SEQUENCE}) FROM stored WHERE {quoted(keys[0])} IS NULL)"
        cutoff = "NULL" if self._feed.truncate_when is None else cutoff
        return KeyedTable(
            store,
            name,
            schema,
            comment,
            keys,
            build_merge_sql,
            shown=output_cols,
            shown_when=f"NOT {DELETED} AND coalesce({SEQUENCE} > {cutoff}, true)",
            needed_when=f"coalesce({SEQUENCE} >= {cutoff}, true)",
        )


class HistoryTarget(ChangeTarget):
    """Type 2 slowly changing dimension: every version of each key."""

    def _stored(self, df: DataFrame) -> DataFrame:
        return self._feed.steps(df)

    def _open(
        self,
        store: Store,
        name: str,
        schema: StructType,
        output_cols: list[str],
        comment: str,
    ) -> KeyedTable:
        feed = self._feed
        slice_size = slice_rows(store.spark)
        tiebreakers = [
            DELETED,
            *sort_keys_except(schema, [*feed.keys, SEQUENCE, DELETED]),
        ]

        def build_merge_sql(relation: str) -> str:
            return next_order_sql(
                relation, feed.key_columns, SEQUENCE, tiebreakers, VALID_TO, slice_size
            )

        return KeyedTable(
            store,
            name,
            StructType([*schema]).add(VALID_TO, schema[SEQUENCE].dataType),
            comment,
            feed.keys,
            build_merge_sql,
            shown=[*output_cols, f"{SEQUENCE} AS {VALID_FROM}", VALID_TO],
            shown_when=f"NOT {DELETED}",
        )
