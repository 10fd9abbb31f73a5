"""Results of validating an update against a rule set."""

from collections.abc import Sequence
from dataclasses import dataclass

from siltgate.operators.rules import Action, RuleSet


@dataclass(frozen=True)
class Verdict:
    """A validation result. ``failures`` holds the failing row count per rule, in rule order."""

    rules: RuleSet
    input_rows: int
    failed_rows: int
    failures: Sequence[int]
    kept_rows: int
    delivery: int | None = None

    @classmethod
    def of_no_rows(cls, rules: RuleSet, delivery: int | None) -> "Verdict":
        return cls(rules, 0, 0, [0] * len(rules), 0, delivery)

    @property
    def broken_rules(self) -> list[str]:
        """Names of the violated ``Action.FAIL`` rules. Any one of them rejects the whole update."""
        pairs = zip(self.rules, self.failures)
        return sorted(
            rule.name for rule, count in pairs if count and rule.action is Action.FAIL
        )


class RuleViolation(Exception):
    """Raised when updates to a dataset are rejected. None of their rows are published."""

    def __init__(self, dataset: str, verdicts: Sequence[Verdict]):
        self.dataset, self.refused = dataset, verdicts
        self.broken_rules = sorted(
            {name for verdict in verdicts for name in verdict.broken_rules}
        )
        reasons = (
            f"{'the update' if verdict.delivery is None else f'delivery {verdict.delivery}'} "
            f"breaks {', '.join(verdict.broken_rules)}"
            for verdict in verdicts
        )
        super().__init__(f"{dataset}: {'; '.join(reasons)}")
