"""Dataset types that a workflow can refresh."""

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from functools import partial
from typing import Any, ClassVar, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from siltgate.functions.columns import quoted, union_all
from siltgate.functions.text import register_sql_functions
from siltgate.operators.changes import ChangeFeed
from siltgate.operators.rule_catalog import naming_faulty_rule, load_rules_by_tag
from siltgate.operators.rules import Action, Rule, RuleSet
from siltgate.session import batch_bytes
from siltgate.sources.files import DELIVERY, IncrementalSource, Files, stream_table
from siltgate.sources.store import Store
from siltgate.sources.tables import AppendTable, SnapshotTable
from siltgate.streaming.audit import AuditLog
from siltgate.streaming.drain import drain
from siltgate.streaming.first_seen import append_first_seen
from siltgate.streaming.gate import QualityGate
from siltgate.streaming.summaries import Summary, SummaryTarget
from siltgate.streaming.targets import CurrentTarget, HistoryTarget
from siltgate.streaming.verdicts import RuleViolation, Verdict

Source = str | Files
Query = str | Callable[..., DataFrame]
# Refreshes a dataset and returns whether there was new input.
Refresh = Callable[[], bool]


class RunContext(NamedTuple):
    """Run state for a step. ``after_refusal`` means an upstream table just rejected an update."""

    store: Store
    audit: AuditLog
    parameters: Mapping[str, Any]
    after_refusal: bool = False


class TaggedRules(NamedTuple):
    """A reference to all rules with ``tag`` in a rule catalog, which is reloaded on every run."""

    catalog: Source
    tag: str
    action: Action = Action.WARN


Rules = RuleSet | Sequence[Rule | TaggedRules]


@dataclass(frozen=True, eq=False)
class Step(ABC):
    """A named dataset and how it is computed.

    ``reads`` and ``lookups`` hold landing folders or names of tables in the store. An incremental
    step processes only the new rows of ``reads``; ``lookups`` are always read in full. ``query`` is
    a function that takes one DataFrame per input, or a Spark SQL ``SELECT`` that references the
    inputs by name. For CSV sources, the query runs separately on each micro-batch.
    """

    name: str
    _: KW_ONLY
    reads: Source | Sequence[Source]
    lookups: Sequence[Source] = ()
    query: Query | None = None
    comment: str = ""

    incremental: ClassVar[bool] = True
    append_only: ClassVar[bool] = False

    @property
    def feeds(self) -> list[Source]:
        return [self.reads] if isinstance(self.reads, Source) else list(self.reads)

    @property
    def inputs(self) -> list[str]:
        sources = [*self.feeds, *self.lookups]
        return [
            source if isinstance(source, str) else source.name for source in sources
        ]

    @abstractmethod
    def declare(self, ctx: RunContext) -> Refresh:
        """Create an empty dataset if none exists, and return its refresh function."""

    def rows(
        self, ctx: RunContext, dfs: Sequence[DataFrame] | None = None
    ) -> DataFrame:
        """Apply the query to the given DataFrames for ``reads``, or to the full inputs if omitted."""
        sources = self.lookups if dfs else [*self.feeds, *self.lookups]
        dfs = [*(dfs or ()), *(_read_source(source, ctx.store) for source in sources)]
        if callable(self.query):
            return self.query(*dfs)
        if self.query:
            return _select(ctx, self.query, dict(zip(self.inputs, dfs)))
        if len(dfs) != 1:
            raise ValueError(
                f"{self.name} needs a query, since it does not have exactly one input"
            )
        return dfs[0]

    def arrivals(self, ctx: RunContext, in_pieces: bool = True) -> IncrementalSource:
        """Apply the query to new rows. ``in_pieces`` splits a backlog into size-limited batches."""
        limits = (
            {"maxBytesPerTrigger": str(batch_bytes(ctx.store.spark))}
            if in_pieces
            else {}
        )
        feeds = [self._follow(source, ctx.store, limits) for source in self.feeds]
        if not any(feed.rows_of for feed in feeds):
            df = self.rows(ctx, [feed.stream for feed in feeds])
            return IncrementalSource(df, df)

        # At least one stream holds only file paths. Use a struct per stream to split batches later.
        by_alias = {f"feed_{index}": feed for index, feed in enumerate(feeds)}
        stream = union_all(
            feed.stream.select(struct("*").alias(n)) for n, feed in by_alias.items()
        )

        def transform_batch(batch_df: DataFrame) -> DataFrame:
            dfs = (
                batch_df.filter(col(name).isNotNull()).select(f"{name}.*")
                for name in by_alias
            )
            return self.rows(
                ctx, [feed.rows(feed_df) for feed, feed_df in zip(feeds, dfs)]
            )

        template_df = self.rows(
            ctx, [ctx.store.read_folders(feed.like.schema, []) for feed in feeds]
        )
        return IncrementalSource(stream, template_df, transform_batch)

    def _follow(
        self, source: Source, store: Store, limits: Mapping[str, str]
    ) -> IncrementalSource:
        if isinstance(source, Files):
            return source.arrivals(store, self.name, limits)
        return stream_table(store, source, limits)


@dataclass(frozen=True, eq=False, kw_only=True)
class StreamingTable(Step):
    """Appends each new row exactly once, subject to ``rules``.

    With ``per_delivery``, each value of the query's ``delivery`` column is a separate update, even
    when several have accumulated since the last run. Columns in ``leave_out`` are available to
    rules and retained in the quarantine, but excluded from the table.
    """

    rules: Rules = ()
    per_delivery: bool = False
    leave_out: Sequence[str] = ()

    append_only = True

    def declare(self, ctx: RunContext) -> Refresh:
        source = self.arrivals(ctx, not self.per_delivery)
        rules = _resolve_rules(self.rules, ctx.store)
        if self.per_delivery and dict(source.like.dtypes).get(DELIVERY) not in (
            "int",
            "bigint",
        ):
            raise ValueError(f"{self.name} needs an integer column named {DELIVERY}")
        gate = QualityGate(
            ctx.audit,
            self.name,
            source.like,
            rules,
            self.comment,
            leave_out=self.leave_out,
        )
        publish = gate.publish_deliveries if self.per_delivery else gate.publish

        def publish_with_error_context(batch_df: DataFrame, label: str) -> None:
            with naming_faulty_rule(rules, batch_df):
                publish(batch_df, label)

        has_tagged_rules = any(isinstance(entry, TaggedRules) for entry in self.rules)
        return partial(
            drain,
            source,
            gate.table,
            publish_with_error_context if has_tagged_rules else publish,
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class DistinctTable(Step):
    """Appends the first occurrence of each row, deduplicating on all columns except ``arrival``."""

    arrival: str = DELIVERY

    append_only = True

    def declare(self, ctx: RunContext) -> Refresh:
        source = self.arrivals(ctx, in_pieces=False)
        table = AppendTable(ctx.store, self.name, source.like.schema, self.comment)
        return partial(append_first_seen, source, table, self.arrival)


@dataclass(frozen=True, eq=False, kw_only=True)
class CurrentTable(Step):
    """Merges a change feed into the latest row per key (slowly changing dimension, type 1)."""

    feed: ChangeFeed

    def declare(self, ctx: RunContext) -> Refresh:
        source = self.arrivals(ctx)
        target = CurrentTarget(
            ctx.store, self.name, source.like, self.feed, self.comment
        )
        return partial(drain, source, target.table, target.merge)


@dataclass(frozen=True, eq=False, kw_only=True)
class HistoryTable(Step):
    """Merges a change feed into all versions per key (slowly changing dimension, type 2)."""

    feed: ChangeFeed

    def declare(self, ctx: RunContext) -> Refresh:
        source = self.arrivals(ctx)
        target = HistoryTarget(
            ctx.store, self.name, source.like, self.feed, self.comment
        )
        return partial(drain, source, target.table, target.merge)


@dataclass(frozen=True, eq=False, kw_only=True)
class SummaryTable(Step):
    """Merges new rows into stored aggregates without rescanning earlier rows."""

    summary: Summary

    def declare(self, ctx: RunContext) -> Refresh:
        source = self.arrivals(ctx)
        target = SummaryTarget(
            ctx.store, self.name, source.like, self.summary, self.comment
        )
        return partial(drain, source, target.table, target.merge)


@dataclass(frozen=True, eq=False, kw_only=True)
class MaterializedView(Step):
    """Stores the result of any batch query, replacing the previous one if ``rules`` allow.

    After an upstream rejection, it refreshes only if its input tables have unprocessed commits.
    """

    rules: Rules = ()

    incremental = False

    def declare(self, ctx: RunContext) -> Refresh:
        df = self.rows(ctx)
        rules = _resolve_rules(self.rules, ctx.store)
        gate = QualityGate(
            ctx.audit, self.name, df, rules, self.comment, kind=SnapshotTable
        )
        tables = (
            source for source in [*self.feeds, *self.lookups] if isinstance(source, str)
        )
        input_digest = _digest(
            [commit for table in tables for commit in ctx.store.commits(table)]
        )
        is_stale = not (gate.table.latest_label() or _digest([])).startswith(
            input_digest
        )
        reads_files = any(isinstance(source, Files) for source in self.feeds)

        def refresh() -> bool:
            if is_stale or not ctx.after_refusal:
                gate.publish(df, f"{input_digest}-{uuid4().hex}")
            return is_stale or reads_files

        return refresh


@dataclass(frozen=True, eq=False, kw_only=True)
class TableCheck(Step):
    """Records rule counts for a query result without storing it. A FAIL violation aborts the run.

    If set, ``weight`` names a column holding the number of records that each row represents.
    """

    rules: Rules
    weight: str | None = None

    incremental = False

    def declare(self, ctx: RunContext) -> Refresh:
        df = self.rows(ctx)
        rules = _resolve_rules(self.rules, ctx.store)
        rules.check_against(df)
        return partial(self._check, df, rules, ctx.audit)

    def _check(self, df: DataFrame, rules: RuleSet, audit: AuditLog) -> bool:
        counts = df.agg(*rules.counters(self.weight)).first()
        verdict = Verdict(rules, **counts.asDict(), kept_rows=0)
        audit.record(self.name, {uuid4().hex: verdict})
        if verdict.broken_rules:
            raise RuleViolation(self.name, [verdict])
        return True


def _read_source(source: Source, store: Store) -> DataFrame:
    return (
        source.read(store.spark) if isinstance(source, Files) else store.table(source)
    )


def _resolve_rules(rules: Rules, store: Store) -> RuleSet:
    def expand_entry(entry: Rule | TaggedRules) -> Iterable[Rule]:
        if isinstance(entry, Rule):
            return [entry]
        return load_rules_by_tag(
            _read_source(entry.catalog, store), entry.tag
        ).on_violation(entry.action)

    return RuleSet(rule for entry in rules for rule in expand_entry(entry))


def _digest(commits: Sequence[str]) -> str:
    return hashlib.sha256("\n".join(commits).encode()).hexdigest()[:16]


def _select(ctx: RunContext, query: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Run a ``SELECT`` with its inputs as common table expressions, leaving no temporary views."""
    bindings = {f"input_{index}": df for index, df in enumerate(dfs.values())}
    ctes = (
        f"{quoted(name)} AS (SELECT * FROM {{{key}}})"
        for name, key in zip(dfs, bindings)
    )
    body = query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    statement = f"WITH {', '.join(ctes)} SELECT * FROM (\n{body}\n)"
    register_sql_functions(ctx.store.spark)
    return ctx.store.spark.sql(statement, args=dict(ctx.parameters), **bindings)
