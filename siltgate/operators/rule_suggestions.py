"""Infer candidate data quality rules that nearly all rows of a table already satisfy.

The first scan profiles the frequent traits of each string column to generate candidates. The second
scores them exactly, alongside the existing rules, so that redundant candidates can be dropped.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    create_map,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from siltgate.functions.columns import as_column, is_true, quoted, sql_string, total
from siltgate.operators.profiling import value_counts
from siltgate.operators.rule_catalog import naming_faulty_rule
from siltgate.operators.rules import Rule, RuleSet
from siltgate.sources.literals import create_literal_df
from siltgate.sources.scratch import materialize, workspace

SUGGESTION_SCHEMA = (
    "rule_name string, constraint_sql string, tag string, column_name string, "
    "passed_records bigint, failed_records bigint, pass_rate double"
)
# Strings commonly entered in place of a missing value.
NULL_PLACEHOLDERS = ("", "-", "n/a", "na", "none", "null", "unknown")
# Minimum fraction of a column's non-null values that must have a trait for it to appear in a rule.
# This limits each column to 500 values and 50 shapes.
MIN_TRAIT_FREQUENCY = {"presence": 0.0, "value": 0.002, "shape": 0.02}

# A shape is a value's format mask: "a" for a word, "w" for multiple words and "9" for a number.
_SHAPE_PATTERNS = {"a": r"[\p{L}\p{M}]+", "w": r"[\p{L}\p{M} ]+", "9": "[0-9]+"}

Traits = Mapping[str, Mapping[str, int]]


class Candidate(NamedTuple):
    column: str
    kind: str
    rule: Rule


def suggest_rules(
    df: DataFrame, existing_rules: RuleSet, min_support: float = 0.95
) -> DataFrame:
    """Suggest rules with a pass rate of at least ``min_support`` on ``df``, in rule catalog format.

    The tag is the rule kind: ``required``, ``no_filler``, ``allowed_values`` or ``format``. Only
    ``required`` rejects nulls; the others measure support over non-null values. A candidate is
    dropped if an existing rule on its column duplicates it or rejects every row that it rejects.
    """
    candidates = [
        Candidate(column, kind, Rule(f"{column}_{kind}", condition))
        for column, traits in sorted(_count_frequent_traits(df).items())
        for kind, condition in _infer_conditions(quoted(column), traits, min_support)
    ]
    candidates = [
        new
        for new in candidates
        if not any(_is_duplicate_rule(rule, new.rule) for rule in existing_rules)
    ]
    redundant = set()
    with naming_faulty_rule(existing_rules, df):
        for group in existing_rules.groups():
            agg_exprs = (_score_candidate(candidate, group) for candidate in candidates)
            row_count, *scores = df.agg(F.count("*"), *agg_exprs).first()
            for candidate, (failed, *missed_counts) in zip(candidates, scores):
                if failed and not all(missed_counts):
                    redundant.add(candidate)
    suggestions = [
        (
            rule.name,
            rule.condition,
            kind,
            column,
            row_count - failed,
            failed,
            1 - failed / row_count,
        )
        for (column, kind, rule), (failed, *_) in zip(candidates, scores)
        if (column, kind, rule) not in redundant
    ]
    return create_literal_df(df.sparkSession, suggestions, SUGGESTION_SCHEMA)


def _count_frequent_traits(df: DataFrame) -> dict[str, Traits]:
    """Count rows by column, aspect and trait, for traits that meet :data:`MIN_TRAIT_FREQUENCY`."""
    value, shape = col("value"), col("value")
    for pattern, symbol in (
        (_SHAPE_PATTERNS["a"], "a"),
        ("a(?: a)++", "w"),
        ("[0-9]+", "9"),
    ):
        shape = regexp_replace(shape, pattern, symbol)
    is_placeholder = lower(trim(value)).isin(*NULL_PLACEHOLDERS)
    aspects = value_counts(df).select(
        "column_name",
        "rows",
        when(value.isNull(), "null")
        .when(is_placeholder, "filler")
        .otherwise("real")
        .alias("presence"),
        when(~is_placeholder, shape).alias("shape"),
        when(~is_placeholder, value).alias("value"),
    )
    counts = (
        aspects.unpivot(["column_name", "rows"], None, "aspect", "trait")
        .filter(col("trait").isNotNull())
        .groupBy("column_name", "aspect", "trait")
        .agg(F.sum("rows").alias("rows"))
    )
    is_non_null = (col("aspect") == "presence") & (col("trait") != "null")
    min_frequency = create_map(
        *(lit(item) for pair in MIN_TRAIT_FREQUENCY.items() for item in pair)
    )
    with workspace(df.sparkSession) as scratch_dir:
        counts = materialize(counts, scratch_dir)
        non_null_count = total(when(is_non_null, col("rows"))).alias("filled")
        joined_df = counts.join(
            broadcast(counts.groupBy("column_name").agg(non_null_count)), "column_name"
        )
        frequent_traits = joined_df.filter(
            col("rows") >= min_frequency[col("aspect")] * col("filled")
        ).collect()
    traits = defaultdict(lambda: defaultdict(dict))
    for row in frequent_traits:
        traits[row.column_name][row.aspect][row.trait] = row.rows
    return traits


def _infer_conditions(
    column: str, traits: Traits, min_support: float
) -> Iterator[tuple[str, str]]:
    """Yield the kind and SQL condition of each rule supported by a column's traits."""
    row_count = sum(traits["presence"].values())
    non_null_count = row_count - traits["presence"].get("null", 0)

    def get_supported_traits(aspect: str) -> list[str]:
        recurring = {
            trait: count for trait, count in traits[aspect].items() if count > 1
        }
        return (
            sorted(recurring)
            if sum(recurring.values()) >= min_support * non_null_count
            else []
        )

    def to_sql_list(strings: Iterable[str]) -> str:
        return f"({', '.join(map(sql_string, strings))})"

    if non_null_count >= min_support * row_count:
        yield "required", f"{column} IS NOT NULL"
    if 0 < traits["presence"].get("filler", 0) <= (1 - min_support) * non_null_count:
        yield "no_filler", f"{column} IS NULL OR lower(trim({column})) NOT IN {to_sql_list(NULL_PLACEHOLDERS)}"
    if values := get_supported_traits("value"):
        yield "allowed_values", f"{column} IS NULL OR {column} IN {to_sql_list(values)}"
    elif shapes := get_supported_traits("shape"):
        pattern = rf"\A(?:{'|'.join(map(_shape_to_regex, shapes))})\z"
        yield "format", f"{column} IS NULL OR {column} RLIKE {sql_string(pattern)}"


def _shape_to_regex(shape: str) -> str:
    return "".join(_SHAPE_PATTERNS.get(symbol) or re.escape(symbol) for symbol in shape)


def _is_duplicate_rule(existing_rule: Rule, new_rule: Rule) -> bool:
    """Return whether ``existing_rule`` has the name of ``new_rule`` or includes its condition.

    Conditions are compared after normalizing case, whitespace and backticks.
    """
    existing_sql, new_sql = (
        " ".join(str(rule.condition).replace("`", "").lower().split())
        for rule in (existing_rule, new_rule)
    )
    conjuncts = (
        [existing_sql] if " or " in existing_sql else existing_sql.split(" and ")
    )
    return existing_rule.name == new_rule.name or new_sql in conjuncts


def _score_candidate(candidate: Candidate, existing_rules: RuleSet) -> Column:
    """Count the rows a candidate rejects, then how many of those each rule on its column misses."""
    column_pattern = re.compile(rf"\b{re.escape(candidate.column)}\b", re.IGNORECASE)
    column_rules = (
        rule for rule in existing_rules if column_pattern.search(str(rule.condition))
    )
    is_rejected = ~candidate.rule.holds()
    # A condition that evaluates to null rejects the row only incidentally, so count it as a miss.
    missed_conditions = (
        is_rejected & ~is_true(~as_column(rule.condition)) for rule in column_rules
    )
    return array(*map(count_if, [is_rejected, *missed_conditions]))
