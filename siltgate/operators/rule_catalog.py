"""Reusable rules stored in a catalog table of ``rule_name``, ``constraint_sql`` and ``tag``."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import chain

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    posexplode_outer,
    size,
)

from siltgate.operators.rules import InvalidRule, Rule, RuleSet
from siltgate.sources.literals import create_literal_df

SCORECARD_SCHEMA = (
    "rule_name string, tag string, passed_records bigint, failed_records bigint, "
    "tag_passed_records bigint, sole_failures bigint"
)


def load_catalog(catalog: DataFrame) -> dict[str, RuleSet]:
    """Load all rules, grouped by tag. Tags are matched exactly."""
    entries = catalog.select("tag", "rule_name", "constraint_sql").collect()
    rules_by_tag = {}
    for tag, name, condition in sorted(entries):
        rules_by_tag.setdefault(tag, []).append(Rule(name, condition))
    return {tag: RuleSet(rules) for tag, rules in rules_by_tag.items()}


def load_rules_by_tag(catalog: DataFrame, tag: str) -> RuleSet:
    return load_catalog(catalog.filter(col("tag") == tag)).get(tag, RuleSet())


@contextmanager
def naming_faulty_rule(rules: RuleSet, rows: DataFrame) -> Iterator[None]:
    """Raise :class:`InvalidRule` if a rule cannot be evaluated, even if only on some rows.

    Spark runtime errors such as division by zero do not identify the rule. If the block fails, the
    rules are re-evaluated by group and then individually to isolate the cause.
    """

    def get_evaluation_error(rule_subset: Iterable[Rule]) -> Exception | None:
        try:
            rows.agg(
                count("*"), *(count_if(rule.holds()) for rule in rule_subset)
            ).first()
        except (PySparkException, Py4JJavaError) as error:
            return error
        return None

    rules.check_against(rows)
    try:
        yield
    except (PySparkException, Py4JJavaError):
        for rule in chain.from_iterable(filter(get_evaluation_error, rules.groups())):
            if error := get_evaluation_error([rule]):
                raise InvalidRule(rule.name, error) from error
        raise


def build_scorecard(rows: DataFrame, rules_by_tag: Mapping[str, RuleSet]) -> DataFrame:
    """Score ``rows`` against every rule in a single pass.

    ``tag_passed_records`` counts rows that pass every rule with the same tag. ``sole_failures``
    counts rows that fail only this rule within its tag, and so would pass if it were relaxed.
    """
    rules = RuleSet(chain.from_iterable(rules_by_tag.values()))
    if not rules:
        return create_literal_df(rows.sparkSession, [], SCORECARD_SCHEMA)
    # Explode by tag and failed rule so the number of aggregates does not grow with the rule count.
    failures_by_tag = posexplode(
        array(*(tag_rules.broken_places() for tag_rules in rules_by_tag.values()))
    )
    with naming_faulty_rule(rules, rows):
        exploded_failures = posexplode_outer("broken").alias("nth", "rule")
        per_tag_df = rows.select(failures_by_tag.alias("tag", "broken"))
        exploded_df = per_tag_df.select(
            "tag", size("broken").alias("breaks"), exploded_failures
        )
        is_first = coalesce("nth", lit(0)) == 0
        agg_exprs = (count("*"), count_if(col("breaks") == 1), count_if(is_first))
        agg_rows = exploded_df.groupBy("tag", "rule").agg(*agg_exprs).collect()
    row_count = sum(
        first_count for tag_index, *_, first_count in agg_rows if tag_index == 0
    )
    counts = defaultdict(lambda: (0, 0), {row[:2]: row[2:4] for row in agg_rows})
    scores = []
    for tag_index, (tag, tag_rules) in enumerate(rules_by_tag.items()):
        for rule_index, rule in enumerate(tag_rules):
            (failed, sole_failures), (tag_passed, _) = (
                counts[tag_index, rule_index],
                counts[tag_index, None],
            )
            scores.append(
                (rule.name, tag, row_count - failed, failed, tag_passed, sole_failures)
            )
    return create_literal_df(rows.sparkSession, scores, SCORECARD_SCHEMA)
