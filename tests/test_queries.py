"""Test each built-in query against its reference SQL on realistic, edge-case and empty tables."""

from __future__ import annotations

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from loadbay.queries import all_queries
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import assert_matches_sql, get_data_folder, run_sql

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
# These queries are approximate or cannot be expressed in SQL, so they have dedicated tests.
WITHOUT_SQL = {
    "approx_hot_keys",
    "approx_partition_keys",
    "approx_read_splits",
    "approx_run_durations",
    "export_file_manifest",
    "run_failure_risk",
    "sync_all_configured_tasks",
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> dict[str, str]:
    return {
        "realistic": get_data_folder("sf0.01"),
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_empty_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def check_query_result(name: str, tables: str) -> None:
        result_df = QUERIES[name](spark, folders[tables])
        if name in WITHOUT_SQL:
            assert bool(result_df.collect()) == (tables != "empty")
        else:
            assert_matches_sql(result_df, folders[tables], SQL_STATEMENTS[name])

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(check_query_result, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["realistic", "awkward", "empty"])
def test_query_matches_its_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_only_exempt_queries_lack_reference_sql():
    assert {
        name for name, statement in SQL_STATEMENTS.items() if not statement
    } == WITHOUT_SQL


def test_reference_sql_returns_rows_on_edge_case_tables(folders):
    for name in SQL_STATEMENTS.keys() - WITHOUT_SQL:
        _, rows = run_sql(folders["awkward"], SQL_STATEMENTS[name])
        assert rows, f"{name} has nothing to compare"
