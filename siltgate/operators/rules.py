"""Named row-level data quality rules.

A row passes a rule only if the condition is true; null counts as a failure. All rules in a set are
evaluated before any row is dropped, so each rule's passed and failed counts sum to the input count.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from enum import StrEnum

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count_if,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from siltgate.functions.columns import Expression, all_of, is_true, quoted, total

FAILED_RULES = "failed_rules"
# Maximum rules per aggregation when a rule set has to be scored in batches.
RULES_PER_GROUP = 200


class Action(StrEnum):
    """The action to take when a row fails a rule. The failure is always counted."""

    WARN = "warn"
    DROP = "drop"
    QUARANTINE = "quarantine"
    FAIL = "fail"


class InvalidRule(ValueError):
    """Raised when a rule's condition cannot be evaluated on its target table."""

    def __init__(self, name: str, cause: Exception):
        super().__init__(
            f"rule {name!r} cannot be evaluated: {str(cause).strip().splitlines()[0]}"
        )
        self.name = name


@dataclass(frozen=True, eq=False)
class Rule:
    name: str
    condition: Expression
    action: Action = Action.WARN

    def __post_init__(self):
        object.__setattr__(self, "action", Action(self.action))

    def holds(self) -> Column:
        return is_true(self.condition)

    def on_violation(self, action: Action) -> "Rule":
        """Return a copy of this rule with the given action."""
        return Rule(self.name, self.condition, action)


def required(name: str, *columns: str) -> Rule:
    """Build a rule requiring all of the columns to be non-null. Empty strings pass."""
    return Rule(
        name, " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns)
    )


def any_present(name: str, *columns: str) -> Rule:
    """Build a rule requiring at least one of the columns to be non-null."""
    return Rule(
        name, " OR ".join(f"{quoted(column)} IS NOT NULL" for column in columns)
    )


class RuleSet:
    """A collection of any number of rules, evaluated together in a single pass."""

    def __init__(self, rules: Iterable[Rule] = ()):
        self._rules = tuple(rules)
        duplicates = [
            name for name, count in Counter(r.name for r in self).items() if count > 1
        ]
        if duplicates:
            raise ValueError(f"rule names must be unique: {duplicates}")

    @classmethod
    def of(
        cls,
        conditions: Mapping[str, Expression] | Iterable[tuple[str, Expression]],
        action: Action = Action.WARN,
    ) -> "RuleSet":
        """Build a rule set from named conditions that share one action."""
        pairs = conditions.items() if isinstance(conditions, Mapping) else conditions
        return cls(Rule(name, condition, action) for name, condition in pairs)

    def __iter__(self) -> Iterator[Rule]:
        return iter(self._rules)

    def __len__(self) -> int:
        return len(self._rules)

    def on_violation(self, action: Action) -> "RuleSet":
        return RuleSet(rule.on_violation(action) for rule in self)

    def with_action(self, *actions: Action) -> "RuleSet":
        return RuleSet(rule for rule in self if rule.action in actions)

    def groups(self) -> list["RuleSet"]:
        """Split into one or more batches, each small enough for Spark to compile its aggregates."""
        offsets = range(0, len(self) or 1, RULES_PER_GROUP)
        return [
            RuleSet(self._rules[offset : offset + RULES_PER_GROUP])
            for offset in offsets
        ]

    def check_against(self, df: DataFrame) -> None:
        """Raise :class:`InvalidRule` if a condition is not a valid predicate on ``df``'s schema."""
        for group in self.groups():
            with suppress(PySparkException):
                df.filter(group.all_hold())
                continue
            for rule in group:
                try:
                    df.filter(rule.holds())
                except PySparkException as error:
                    raise InvalidRule(rule.name, error) from error

    def evaluated_on(self, df: DataFrame) -> tuple[DataFrame, "RuleSet"]:
        """Return ``df`` with a flag column per rule, and the rules rewritten to read those flags.

        This evaluates an expensive condition only once, however many aggregates depend on it.
        """
        rules_by_flag = {f"_holds_{index}": rule for index, rule in enumerate(self)}
        flagged_df = df.select(
            "*", *(rule.holds().alias(flag) for flag, rule in rules_by_flag.items())
        )
        return flagged_df, RuleSet(
            Rule(rule.name, flag, rule.action) for flag, rule in rules_by_flag.items()
        )

    def all_hold(self) -> Column:
        if len(self) <= RULES_PER_GROUP:
            return all_of(rule.holds() for rule in self)
        return size(self.broken_places()) == 0

    def broken_places(self) -> Column:
        """Return the indices of the rules a row fails. The expression bypasses Spark codegen."""
        results = array(*(rule.holds() for rule in self)).cast("array<boolean>")
        return array_compact(
            transform(results, lambda passed, index: when(~passed, index))
        )

    def keeps(self) -> Column:
        """Return a predicate for rows that are neither dropped nor quarantined."""
        return self.with_action(Action.DROP, Action.QUARANTINE).all_hold()

    def failed_names(self) -> Column:
        """Return the comma-separated names of the rules a row fails, in rule set order."""
        return concat_ws(",", *(when(~rule.holds(), rule.name) for rule in self))

    def quarantined(self, df: DataFrame) -> DataFrame:
        """Return rows that fail any quarantine rules, with those rule names in ``failed_rules``."""
        rules = self.with_action(Action.QUARANTINE)
        return df.filter(~rules.all_hold()).withColumn(
            FAILED_RULES, rules.failed_names()
        )

    def counters(self, weight_col: str | None = None) -> list[Column]:
        """Build aggregates ``input_rows``, ``failed_rows`` (any rule) and ``failures`` (per rule).

        If ``weight_col`` is set, it holds the number of records that each row represents.
        """

        def count_where(condition: Column) -> Column:
            return (
                total(when(condition, col(weight_col)))
                if weight_col
                else count_if(condition)
            )

        failure_counts = array(*(count_where(~rule.holds()) for rule in self)).cast(
            "array<bigint>"
        )
        return [
            count_where(lit(True)).alias("input_rows"),
            count_where(~self.all_hold()).alias("failed_rows"),
            failure_counts.alias("failures"),
        ]

    def score(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return ``expectation``, ``passed_records`` and ``failed_records`` per rule and group."""
        rule_names = lit([rule.name for rule in self]).cast("array<string>")
        counts = df.groupBy(*by).agg(*self.counters())
        per_rule_df = counts.select(
            *by, "input_rows", posexplode("failures").alias("at", "failed")
        )
        return per_rule_df.select(
            *by,
            get(rule_names, "at").alias("expectation"),
            (col("input_rows") - col("failed")).alias("passed_records"),
            col("failed").alias("failed_records"),
        )
