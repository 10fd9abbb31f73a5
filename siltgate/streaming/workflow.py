"""Workflows that refresh a list of steps in order."""

import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from siltgate.sources.keyed_table import KeyedTable
from siltgate.sources.scratch import leaving_nothing
from siltgate.sources.store import Store
from siltgate.streaming.audit import AUDIT_TABLE, AuditLog
from siltgate.streaming.steps import RunContext, Step
from siltgate.streaming.verdicts import RuleViolation

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Workflow:
    """An ordered list of steps. ``parameters`` are bound to the ``:name`` markers in SQL steps."""

    name: str
    steps: Sequence[Step]
    parameters: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self):
        step_names = {step.name for step in self.steps}
        prior_steps = {}
        for step in self.steps:
            if step.name.lower() in {AUDIT_TABLE, *map(str.lower, prior_steps)}:
                raise ValueError(f"the name {step.name} is already taken")
            for table in (
                src for src in (*step.feeds, *step.lookups) if isinstance(src, str)
            ):
                if table in step_names and table not in prior_steps:
                    raise ValueError(
                        f"{step.name} must be listed after {table}, which it reads"
                    )
                is_streamed = step.incremental and table in step.feeds
                if (
                    is_streamed
                    and table in prior_steps
                    and not prior_steps[table].append_only
                ):
                    raise ValueError(
                        f"{step.name} cannot stream {table}, whose rows get replaced"
                    )
            prior_steps[step.name] = step

    def declare(self, store: Store) -> Store:
        """Register all tables for reading in this session without refreshing them."""
        ctx = RunContext(store, AuditLog(store, self.name), self.parameters)
        with leaving_nothing(store.spark):
            for step in self.steps:
                step.declare(ctx)
        return store

    def compact(self, store: Store) -> list[str]:
        """Compact each keyed table's batches into its base. Run periodically as a separate job.

        Returns the folders that no table references anymore, for the storage retention job.
        """
        tables = self.declare(store).tables.values()
        for table in tables:
            if isinstance(table, KeyedTable):
                table.compact()
        return [folder for table in tables for folder in table.superseded_folders()]

    def run(
        self,
        store: Store,
        *,
        only: Collection[str] | None = None,
        full_refresh: Collection[str] = (),
    ) -> Store:
        """Process new data, record the run in the store's audit table, and return the store.

        ``only`` limits the run to the named steps; the others catch up on their next run.
        Tables in ``full_refresh`` and all downstream tables are rebuilt from their inputs.

        When a streaming table rejects an update, later steps still process the preceding updates,
        and :class:`RuleViolation` is raised at the end. Any other failure aborts the run
        immediately. A run with no new data is not recorded.
        """
        unknown_steps = {*(only or ()), *full_refresh} - {
            step.name for step in self.steps
        }
        if unknown_steps:
            raise ValueError(f"{self.name} has no such steps: {sorted(unknown_steps)}")
        # Reset dependents first so that none reads rebuilt rows as new if the run is interrupted.
        for name in reversed(self._with_dependents(full_refresh)):
            store.start_over(name)

        lineage = {step.name: step.inputs for step in self.steps}
        violations = {}
        audit = AuditLog(store, self.name, lineage, full_refresh=bool(full_refresh))
        with audit, leaving_nothing(store.spark):
            for step in self.steps:
                upstream_rejected = step.name in self._with_dependents(violations)
                refresh = step.declare(
                    RunContext(store, audit, self.parameters, upstream_rejected)
                )
                if only is not None and step.name not in only:
                    continue
                logger.info("refreshing %s.%s", store.database, step.name)
                try:
                    if refresh():
                        audit.note_work()
                except RuleViolation as violation:
                    if not step.incremental:
                        raise
                    violations[step.name] = violation
        if violations:
            raise next(iter(violations.values()))
        return store

    def _with_dependents(self, step_names: Collection[str]) -> list[str]:
        affected_steps = []
        for step in self.steps:
            if step.name in step_names or any(
                table in affected_steps for table in step.inputs
            ):
                affected_steps.append(step.name)
        return affected_steps


@contextmanager
def refusals_logged() -> Iterator[None]:
    """Log and suppress :class:`RuleViolation` so that accepted updates can still be inspected."""
    try:
        yield
    except RuleViolation as violation:
        logger.warning("refused: %s", violation)
