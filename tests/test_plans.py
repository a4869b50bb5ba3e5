"""Check that every plan with a reference SQL query matches that query's result exactly."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_rows_equal, run_reference_sql
from tillcast.plans import get_all_plans, sql

PLANS = get_all_plans()
PLANS_WITH_SQL = [name for name in PLANS if sql.has_statement(name)]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a (columns, rows) future per selected case. Plans run concurrently because a small plan uses only one core."""

    def run_plan(name: str, tables_dir: str):
        result_df = PLANS[name](spark, tables_dir)
        return result_df.columns, result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_plan, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)
    assert not spark.streams.active


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(request, results, name, tables):
    expected = run_reference_sql(name, request.getfixturevalue(tables))
    columns, rows = results.pop((name, tables)).result()
    assert columns == expected.columns
    assert_rows_equal(rows, expected.fetchall())


@pytest.mark.parametrize("tables", ["empty_tables"])
@pytest.mark.parametrize("name", [name for name in PLANS if name not in PLANS_WITH_SQL])
def test_plan_without_reference_sql_returns_no_rows_for_empty_input(
    results, name, tables
):
    _, rows = results.pop((name, tables)).result()
    assert rows == []


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_reference_sql_returns_rows_for_edge_case_tables(awkward_tables, name):
    assert run_reference_sql(name, awkward_tables).fetchall()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="the table text_lines"):
        PLANS["word_count_stream"](spark, str(tmp_path))
