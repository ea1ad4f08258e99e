"""Check that each query with a reference SQL file returns the same rows as that SQL."""

from functools import partial
from importlib import import_module
from pathlib import Path

import pytest

import freightlens
from tests.builders import get_executed_plan, run_in_background
from tests.sql_comparison import assert_same_rows, run_sql

SQL_FILES = {
    path.stem: path for path in Path(freightlens.__file__).parent.glob("*/sql/*.sql")
}

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")

# Queries that return check or summary rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "compliance_report": 2,
    "cost_optimization_report": 1,
    "data_quality_report": 8,
    "date_validity_check": 5,
    "emissions_summary": 1,
    "metric_correlations": 36,
    "performance_report": 1,
    "referential_integrity_check": 5,
    "revenue_report": 1,
    "sustainability_report": 1,
}


def run_query(name, session, data_dir):
    package = SQL_FILES[name].parent.parent.name
    result_df = getattr(import_module(f"freightlens.{package}.queries"), name)(
        session, data_dir
    )
    return result_df.toArrow(), get_executed_plan(result_df)


@pytest.fixture(scope="module")
def settings(spark, strained_spark, small_tables, awkward_tables, empty_tables):
    return {
        "sample": (spark, small_tables),
        "awkward": (strained_spark, awkward_tables),
        "empty": (spark, empty_tables),
    }


@pytest.fixture(scope="module")
def results(request, settings):
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    tasks = {
        (case["name"], case["data"]): partial(
            run_query, case["name"], *settings[case["data"]]
        )
        for case in selected
    }
    with run_in_background(tasks) as futures:
        yield futures


@pytest.mark.parametrize("name", sorted(SQL_FILES))
@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_query_matches_reference_sql(results, settings, name, data):
    result, plan = results[name, data].result()
    _, data_dir = settings[data]
    assert_same_rows(result, run_sql(SQL_FILES[name].read_text(), data_dir))
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", sorted(SQL_FILES))
@pytest.mark.parametrize("data", ["empty"])
def test_query_handles_empty_tables(results, name, data):
    result, _ = results[name, data].result()
    assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
