"""Check that queries return the same columns, types and rows as their DuckDB reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from salesprep.queries.catalog import all_queries
from tests.awkward_tables import write_empty_tables
from tests.support import (
    LARGE_SCALE_SETTINGS,
    to_multiset,
    connect_duckdb,
    spark_dtypes,
)

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if query.sql]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]

# The sample uses Spark's default file writer. The edge-case tables use large-scale settings
# and a non-UTC time zone.
SESSION_SETTINGS = {
    "sample": {"spark.sql.maxConcurrentOutputFileWriters": "0"},
    "awkward": LARGE_SCALE_SETTINGS
    | {"spark.sql.session.timeZone": "America/Los_Angeles"},
    "empty": {},
}


@pytest.fixture(scope="module")
def folders(data_root, awkward, tmp_path_factory) -> dict[str, Path]:
    empty_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(empty_dir)
    return {"sample": data_root / "sf0.01", "awkward": awkward, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession, folders: dict[str, Path]
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""
    sessions = {dataset: spark.newSession() for dataset in SESSION_SETTINGS}
    for dataset, settings in SESSION_SETTINGS.items():
        for key, value in settings.items():
            sessions[dataset].conf.set(key, value)

    def run_query(name: str, dataset: str) -> tuple:
        result_df = QUERIES[name].run(sessions[dataset], str(folders[dataset]))
        return result_df.dtypes, to_multiset(result_df)

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SESSION_SETTINGS)
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(name, tables, folders, results):
    with connect_duckdb(folders[tables]) as connection:
        expected = connection.sql(QUERIES[name].sql)
        expected_dtypes = spark_dtypes(expected)
        expected_rows = to_multiset(expected.fetchall())

    actual_dtypes, actual_rows = results[name, tables].result()

    assert actual_dtypes == expected_dtypes
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert (list(unexpected)[:3], list(missing)[:3]) == ([], [])
    assert expected_rows or tables == "empty"


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_without_reference_sql_handles_edge_cases_and_empty_input(
    name, tables, results
):
    _, actual_rows = results[name, tables].result()

    if tables == "empty":
        assert list(actual_rows) == (
            [("all", 0)] if name == "approx_distinct_orders" else []
        )
    else:
        assert set(actual_rows.values()) == {1}
