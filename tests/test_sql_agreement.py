"""Tests that each analysis with a SQL equivalent returns the same rows as that query in DuckDB."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.queries.catalog import ANALYSES
from tests.support import assert_same_rows, run_sql

SQL_STATEMENTS = {
    name: statement
    for name, analysis in ANALYSES.items()
    if (
        statement := vars(importlib.import_module(f"{analysis.__module__}_sql")).get(
            name.upper()
        )
    )
}


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Yield futures for the rows and physical plan of each selected test case.

    Small Spark jobs spend most of their time waiting, so several run concurrently.
    """

    def run_analysis(name, input_dir):
        result_df = ANALYSES[name](spark, input_dir)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, tables): pool.submit(run_analysis, name, request.getfixturevalue(tables))
        for name, tables in ((case["name"], case["tables"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_folder", "awkward_folder"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_analysis_matches_reference_sql(outcomes, request, name, tables):
    expected = run_sql(request.getfixturevalue(tables), SQL_STATEMENTS[name])
    actual, plan = outcomes[name, tables].result()

    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
