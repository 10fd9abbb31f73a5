"""A store's audit table, in the event log format that the monitoring reports read."""

import hashlib
import json
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when
from pyspark.sql.types import StructType

from siltgate.functions.json_values import json_integer, json_text
from siltgate.operators import event_log
from siltgate.operators.rules import RuleSet
from siltgate.sources.files import DELIVERY
from siltgate.sources.store import Store
from siltgate.sources.tables import AppendTable
from siltgate.streaming.verdicts import RuleViolation, Verdict

AUDIT_TABLE = "event_log"
EVENT_COLUMNS = (
    "event_id string, event_time timestamp_ntz, event_type string, "
    "origin struct<workflow_id: string, update_id: string, flow_name: string>, "
    "details string, delivery int"
)


def audit_table(store: Store) -> AppendTable:
    comment = "Starts, lineage, rule counts and outcomes of the updates in this store."
    return AppendTable(store, AUDIT_TABLE, StructType.fromDDL(EVENT_COLUMNS), comment)


class _AuditEvent(NamedTuple):
    """An audit event. Its ID is derived from ``label``, so retries do not create duplicates."""

    label: str
    delivery: int | None
    event_type: str
    dataset: str | None
    payload: Mapping[str, Any]


class AuditLog:
    """The audit log of one workflow run. ``lineage`` maps each dataset to its input datasets.

    Each delivery that the run validates is an update, identified by ``run_id`` followed by the
    delivery number. Work that is not tied to a delivery is attributed to the run's latest update.
    A run that validates nothing, ingests nothing and does not fail logs no events.
    """

    def __init__(
        self,
        store: Store,
        workflow_id: str,
        lineage: Mapping[str, Sequence[str]] | None = None,
        *,
        run_id: str | None = None,
        full_refresh: bool = False,
    ):
        self.table = audit_table(store)
        self.store, self._spark = store, store.spark
        self._workflow_id = workflow_id
        self._lineage = lineage or {}
        self._run_id = run_id or f"{uuid4().hex[:12]}-u"
        self._full_refresh = full_refresh
        self._deliveries: list[int | None] = []
        self._refused: set[int | None] = set()
        self._has_worked = False

    def note_work(self) -> None:
        """Ensure the run is logged as an update even if it validates nothing."""
        self._has_worked = True

    def record(self, dataset: str, results: Mapping[str, Verdict]) -> None:
        """Log rule counts by batch label. A revalidated batch is not counted twice."""
        events = []
        for label, result in results.items():
            delivery = self._current() if result.delivery is None else result.delivery
            events += self._opening(delivery)
            if result.broken_rules:
                self._refused.add(delivery)
                label = f"{label}.refused.{self._run_id}"
            payload = _build_progress_payload(dataset, result)
            events.append(
                _AuditEvent(
                    f"{dataset}.{label}", delivery, "flow_progress", dataset, payload
                )
            )
        # The labels of all attempts at a batch share a prefix: the generation and batch name.
        self._append(events, topic=[dataset, *next(iter(results), "").split(".")[:2]])

    def __enter__(self) -> "AuditLog":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        """Log each update's final state. An error not raised by a rule fails the latest update."""
        failed = error is not None and not isinstance(error, RuleViolation)
        if not (failed or self._has_worked or self._deliveries):
            return
        events = self._opening(self._current())
        if failed:
            self._refused.add(self._current())
        for delivery in self._deliveries:
            state = "FAILED" if delivery in self._refused else "COMPLETED"
            label = f"{state}.{self._workflow_id}.{self._update_id(delivery)}"
            events.append(
                _AuditEvent(label, delivery, "update_progress", None, {"state": state})
            )
        self._append(events, topic=[self._run_id])

    def _current(self) -> int | None:
        return self._deliveries[-1] if self._deliveries else None

    def _update_id(self, delivery: int | None) -> str:
        return f"{self._run_id}{'' if delivery is None else delivery}"

    def _opening(self, delivery: int | None) -> list[_AuditEvent]:
        """Register a delivery and return its start events, unless this run has already seen it."""
        if delivery in self._deliveries:
            return []
        self._deliveries.append(delivery)
        parent, field = event_log.RUNTIME_VERSION.split(".")
        create_payload = {
            "full_refresh": self._full_refresh,
            parent: {field: self._spark.version},
        }
        start_payload = {
            "action": "START",
            "user_name": self._spark.sparkContext.sparkUser(),
        }
        events = [
            ("create_update", None, create_payload),
            ("user_action", None, start_payload),
        ]
        for dataset, inputs in self._lineage.items():
            definition = {"output_dataset": dataset, "input_datasets": list(inputs)}
            events.append(("flow_definition", dataset, definition))
        label = f"start.{self._workflow_id}.{self._update_id(delivery)}"
        return [_AuditEvent(label, delivery, *event) for event in events]

    def _append(self, events: Sequence[_AuditEvent], topic: Sequence[str]) -> None:
        """Write the events as one file, skipping any already logged for this run or ``topic``."""
        run_hash = _digest(self._run_id)[:12]
        topic_hash = _digest(*topic)[:12]
        existing_ids = self.table.written_values(
            "event_id", f"{{{run_hash}-*,*-{topic_hash}-*}}"
        )
        now = datetime.now(UTC).replace(tzinfo=None)
        records = []
        label_counts = Counter()
        for index, event in enumerate(events):
            label_counts[event.label] += 1
            record = {
                "event_id": _digest(event.label, label_counts[event.label]),
                "event_time": now + timedelta(microseconds=index),
                "event_type": event.event_type,
                "origin": (
                    self._workflow_id,
                    self._update_id(event.delivery),
                    event.dataset,
                ),
                "details": json.dumps({event.event_type: event.payload}),
                "delivery": event.delivery,
            }
            if record["event_id"] not in existing_ids:
                records.append(record)
        if records:
            self.table.write_records(
                records, f"{run_hash}-{topic_hash}-{uuid4().hex[:12]}"
            )


def _digest(*parts: object) -> str:
    return hashlib.sha256(json.dumps(parts).encode()).hexdigest()[:32]


def _build_progress_payload(dataset: str, result: Verdict) -> dict[str, Any]:
    is_rejected = bool(result.broken_rules)
    expectations = [
        {
            "name": rule.name,
            "dataset": dataset,
            "action": rule.action,
            "passed_records": result.input_rows - failed_count,
            "failed_records": failed_count,
        }
        for rule, failed_count in zip(result.rules, result.failures)
    ]
    metrics = {
        "num_input_rows": result.input_rows,
        "num_failed_rows": result.failed_rows,
        "num_output_rows": 0 if is_rejected else result.kept_rows,
    }
    status = "FAILED" if is_rejected else "COMPLETED"
    return {
        "status": status,
        "metrics": metrics,
        "data_quality": {"expectations": expectations},
    }


def read_rule_counts(store: Store) -> DataFrame:
    """Read one row per validated batch and rule from the audit table, rejected batches included."""
    events_df = store.table(AUDIT_TABLE).filter(col("event_type") == "flow_progress")
    is_rejected = json_text(event_log.PAYLOAD, "status") == "FAILED"
    return event_log.extract_rule_results(
        event_log.with_payload(events_df, "flow_progress")
    ).select(
        "origin.update_id",
        "dataset",
        "delivery",
        when(is_rejected, "failed").otherwise("committed").alias("status"),
        json_integer(event_log.PAYLOAD, "metrics.num_input_rows").alias("input_rows"),
        json_integer(event_log.PAYLOAD, "metrics.num_failed_rows").alias("failed_rows"),
        "expectation",
        json_text("entry", "action").alias("action"),
        "passed_records",
        "failed_records",
        col("event_time").alias("judged_at"),
    )


def delivery_status(
    store: Store, dataset: str, rules: RuleSet, source_df: DataFrame
) -> DataFrame:
    """Return one row per delivery in ``source_df`` and rule, for a dataset updated per delivery.

    ``status`` comes from the latest attempt: ``committed`` or ``failed``. A delivery that has
    not been attempted is ``blocked`` and has null counts.
    """
    attempt = struct(
        "judged_at", "action", "status", "passed_records", "failed_records"
    )
    latest_attempts_df = (
        read_rule_counts(store)
        .filter(col("dataset") == dataset)
        .groupBy(DELIVERY, "expectation")
        .agg(F.max(attempt).alias("attempt"))
    )
    rule_array = array(
        *(struct(lit(rule.name), lit(rule.action.value)) for rule in rules)
    )
    return (
        source_df.select(DELIVERY)
        .distinct()
        .select(DELIVERY, inline(rule_array).alias("expectation", "action"))
        .join(latest_attempts_df, [DELIVERY, "expectation"], "left")
        .select(
            DELIVERY,
            "expectation",
            coalesce("attempt.action", "action").alias("action"),
            coalesce("attempt.status", lit("blocked")).alias("status"),
            "attempt.passed_records",
            "attempt.failed_records",
        )
    )
