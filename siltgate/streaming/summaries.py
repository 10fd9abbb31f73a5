"""Incrementally maintained grouped aggregates.

The stored table is the only state, so there is no watermark and late rows are always counted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltgate.functions.columns import Expression, as_column, quoted
from siltgate.sources.keyed_table import KeyedTable
from siltgate.sources.store import Store
from siltgate.sources.tables import StoredTable


@dataclass(frozen=True, eq=False)
class Summary:
    """Sums, minimums and maximums per key, all of which can be merged with earlier aggregates.

    ``shown`` holds SQL expressions for the columns exposed to readers (e.g. a mean derived from a
    sum and a count), and ``shown_when`` filters the exposed rows.
    """

    keys: Sequence[str]
    sums: Mapping[str, Expression] = field(default_factory=dict)
    minimums: Mapping[str, Expression] = field(default_factory=dict)
    maximums: Mapping[str, Expression] = field(default_factory=dict)
    shown: Sequence[str] | None = None
    shown_when: str = "true"

    def contributions(self, df: DataFrame) -> DataFrame:
        """Convert each input row to a single-row partial aggregate."""
        measures = {**self.sums, **self.minimums, **self.maximums}
        measure_cols = (as_column(expr).alias(name) for name, expr in measures.items())
        return df.select(*map(quoted, self.keys), *measure_cols)

    def combine(self, partials_df: DataFrame) -> DataFrame:
        agg_cols = (F.expr(expr).alias(name) for name, expr in self._merges().items())
        return partials_df.groupBy(*map(quoted, self.keys)).agg(*agg_cols)

    def combine_sql(self, schema: StructType, relation: str) -> str:
        """Return :meth:`combine` as SQL over ``relation``, preserving the types in ``schema``."""
        keys = [quoted(key) for key in self.keys]
        agg_exprs = self._merges()
        for name in self.sums:
            agg_exprs[name] = (
                f"CAST({agg_exprs[name]} AS {schema[name].dataType.simpleString()})"
            )
        agg_cols = (f"{expr} AS {quoted(name)}" for name, expr in agg_exprs.items())
        return f"SELECT {', '.join([*keys, *agg_cols])} FROM {relation} GROUP BY ALL"

    def _merges(self) -> dict[str, str]:
        by_func = {"sum": self.sums, "min": self.minimums, "max": self.maximums}
        return {
            name: f"{func}({quoted(name)})"
            for func, names in by_func.items()
            for name in names
        }


class SummaryTarget:
    """A stored :class:`Summary` of batches with the same schema as ``template_df``."""

    def __init__(
        self,
        store: Store,
        name: str,
        template_df: DataFrame,
        summary: Summary,
        comment: str,
        *,
        owner: StoredTable | None = None,
    ):
        self._summary = summary
        schema = summary.combine(summary.contributions(template_df)).schema
        self.table = KeyedTable(
            store,
            name,
            schema,
            comment,
            summary.keys,
            partial(summary.combine_sql, schema),
            shown=summary.shown,
            shown_when=summary.shown_when,
            owner=owner,
        )

    def merge(self, batch_df: DataFrame, label: str) -> None:
        """Merge a batch. Its label is committed with the new totals, so the merge is idempotent."""
        self.table.merge(self._summary.contributions(batch_df), label)
