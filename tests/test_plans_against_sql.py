"""Check that every query with a DuckDB reference statement returns the same result."""

from importlib import import_module
from pkgutil import iter_modules

import pytest

from siltgate import plans
from tests.comparing import assert_same_as_sql, assert_same_rows
from tests.support import get_physical_plan

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def collect_query_sql_pairs():
    for name in (module_info.name for module_info in iter_modules(plans.__path__)):
        if name.endswith("_duckdb"):
            continue
        module = import_module(f"{plans.__name__}.{name}")
        statements = vars(import_module(f"{module.__name__}_duckdb"))
        for function_name, function in vars(module).items():
            if callable(function) and function_name.upper() in statements:
                yield pytest.param(
                    function, statements[function_name.upper()], id=function_name
                )


parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"), list(collect_query_sql_pairs())
)


@parametrize_queries
def test_matches_duckdb_on_sample_tables(spark, sample_dir, query, sql):
    assert_same_as_sql(query(spark, sample_dir), sql, sample_dir)


@parametrize_queries
@pytest.mark.usefixtures("as_if_large")
def test_matches_duckdb_on_edge_cases_with_scalable_plan(
    spark, awkward_dir, query, sql
):
    result_df = query(spark, awkward_dir)
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in get_physical_plan(result_df)
    ]
    assert assert_same_as_sql(
        result_df, sql, awkward_dir
    ), "an empty result proves nothing"


@parametrize_queries
@pytest.mark.thorough
def test_matches_duckdb_on_empty_tables(spark, empty_dir, query, sql):
    assert_same_as_sql(query(spark, empty_dir), sql, empty_dir)


@pytest.mark.parametrize(
    "other", [[("a", 1.0)], [("a", 1.0), ("a", 1.001)], [("a", None)] * 2]
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([("a", 1.0)] * 2, other)
