"""Validate batches against data quality rules and publish them to a table."""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if

from siltgate.functions.columns import null_safe_isin
from siltgate.operators.rules import Action, RuleSet
from siltgate.sources.files import DELIVERY
from siltgate.sources.tables import AppendTable, WritableTable
from siltgate.streaming.audit import AuditLog
from siltgate.streaming.verdicts import RuleViolation, Verdict

Delivery = int | None


class QualityGate:
    """A table with its data quality rules, plus ``<name>_quarantine`` if any rule quarantines rows.

    ``template_df`` defines the input schema. The rules and the quarantine table get all columns,
    while the target table excludes those in ``leave_out``. The target is always written last, so a
    batch found there is fully committed, and any other batch can safely be retried.
    """

    def __init__(
        self,
        audit_log: AuditLog,
        name: str,
        template_df: DataFrame,
        rules: RuleSet,
        comment: str,
        *,
        leave_out: Sequence[str] = (),
        kind: type[WritableTable] = AppendTable,
    ):
        rules.check_against(template_df)
        self.rules = rules
        self._audit = audit_log
        store = audit_log.store
        self.table = kind(store, name, template_df.drop(*leave_out).schema, comment)
        self.quarantine = None
        if rules.with_action(Action.QUARANTINE):
            schema = rules.quarantined(template_df).schema
            description = f"Rows that were kept out of {name}."
            self.quarantine = kind(
                store, f"{name}_quarantine", schema, description, owner=self.table
            )

    def publish(self, df: DataFrame, label: str) -> None:
        """Publish ``df`` as one update, or raise :class:`RuleViolation` and publish nothing.

        Rule metrics are collected during the staging write, so the batch is read only once.
        With hundreds of rules, they are computed separately instead, in one pass per rule group.
        """
        if not self.rules:
            self.table.write(df, label)
        elif not self.table.holds(label):
            valid_df, get_result = self._judged(df)
            with self.table.writing(valid_df, label):
                result = get_result()
                self._record({label: result})
                if result.broken_rules:
                    raise RuleViolation(self.table.name, [result])
                if self.quarantine:
                    self.quarantine.write(self.rules.quarantined(df), label)

    def publish_deliveries(
        self,
        df: DataFrame,
        label: str = "delivery",
        *,
        independent: bool = False,
        expected: Iterable[Delivery] = (),
    ) -> set[Delivery]:
        """Publish each delivery in ``df`` as a separate update, in ascending order.

        A rejected delivery blocks all later ones unless ``independent`` is set. Accepted deliveries
        are published before :class:`RuleViolation` is raised and are skipped on retry. Validation
        and writing each take one pass, regardless of the number of deliveries.

        ``expected`` deliveries count as updates even when empty. Returns all delivery numbers.
        """
        prefix = f"{label}."
        published = self._published_deliveries(prefix)
        results = {}
        for result in self._judge(df, published, expected):
            results[prefix + json.dumps(result.delivery)] = result
            if result.broken_rules and not independent:
                break
        accepted = {
            result.delivery: name
            for name, result in results.items()
            if not result.broken_rules
        }
        rejected = [result for result in results.values() if result.broken_rules]

        self._record(results)
        if self.quarantine:
            self.quarantine.write_each(self.rules.quarantined(df), DELIVERY, accepted)
        self.table.write_each(df.filter(self.rules.keeps()), DELIVERY, accepted)
        if rejected:
            raise RuleViolation(self.table.name, rejected)
        return {*published, *(result.delivery for result in results.values())}

    def _judged(self, df: DataFrame) -> tuple[DataFrame, Callable[[], Verdict]]:
        """Return the rows to write and a callable to get the validation result after the write."""
        if len(self.rules.groups()) > 1:
            return df.filter(self.rules.keeps()), lambda: self._verdicts(df, [])[0]
        metrics = Observation()
        flagged_df, flags = self.rules.evaluated_on(df)
        observed_df = flagged_df.withColumn("_kept", flags.keeps()).observe(
            metrics, *_count_expressions(flags)
        )
        return observed_df.filter("_kept"), lambda: Verdict(self.rules, **metrics.get)

    def _verdicts(self, df: DataFrame, group_cols: Sequence[str]) -> list[Verdict]:
        grouped = df.groupBy(*group_cols)
        rule_groups = self.rules.groups()
        input_rows, failed_rows, failures, kept_rows = _count_expressions(self.rules)
        if len(rule_groups) == 1:
            metric_rows = grouped.agg(
                input_rows, failed_rows, failures, kept_rows
            ).collect()
            return [Verdict(self.rules, **row.asDict()) for row in metric_rows]
        failures_by_key = defaultdict(list)
        for rule_group in rule_groups:
            for row in grouped.agg(*rule_group.counters()).collect():
                failures_by_key[row[: len(group_cols)]] += row.failures
        return [
            Verdict(
                self.rules,
                **row.asDict(),
                failures=failures_by_key[row[: len(group_cols)]],
            )
            for row in grouped.agg(input_rows, failed_rows, kept_rows).collect()
        ]

    def _published_deliveries(self, prefix: str) -> set[Delivery]:
        labels = (label for label in self.table.labels() if label.startswith(prefix))
        return {json.loads(label.removeprefix(prefix)) for label in labels}

    def _judge(
        self, df: DataFrame, published: set[Delivery], expected: Iterable[Delivery]
    ) -> list[Verdict]:
        """Return a validation result per unpublished delivery, in ascending order, nulls first."""
        is_unpublished = ~null_safe_isin(col(DELIVERY), published)
        results = {
            number: Verdict.of_no_rows(self.rules, number) for number in expected
        }
        for result in self._verdicts(df.filter(is_unpublished), [DELIVERY]):
            results[result.delivery] = result
        pending = sorted(
            results.keys() - published, key=lambda number: (number is not None, number)
        )
        return [results[number] for number in pending]

    def _record(self, results: dict[str, Verdict]) -> None:
        by_label = {
            f"{self.table.generation}.{label}": result
            for label, result in results.items()
        }
        self._audit.record(self.table.name, by_label)


def _count_expressions(rules: RuleSet) -> list[Column]:
    return [*rules.counters(), count_if(rules.keeps()).alias("kept_rows")]
