"""Check each query against its DuckDB reference SQL, where one is defined."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from riskmill.cli import get_named_queries
from tests.support.awkward import write_edge_case_tables, write_empty_tables
from tests.support.compare import assert_tables_equal, run_duckdb_query

QUERIES = get_named_queries()


def _get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if _get_reference_sql(name)]


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    return {
        "realistic": data_dir,
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_empty_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def outcomes(spark, folders, request):
    """Run the selected cases concurrently, mapping each to a future of its rows and physical plan."""

    def run_query(name: str, tables: str):
        result_df = QUERIES[name](spark, folders[tables])
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["realistic", "awkward", "empty"])
def test_query_matches_reference_sql(outcomes, folders, name, tables):
    rows, plan = outcomes[name, tables].result()
    assert_tables_equal(
        rows, run_duckdb_query(_get_reference_sql(name), folders[tables])
    )
    for expensive_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
    ):
        assert expensive_operator not in plan
