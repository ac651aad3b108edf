"""Tests that compare the queries with their reference SQL and run them on empty tables."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from seismicspark import catalog
from seismicspark.llm import queries
from tests.llm.corpus import edge_case_documents, generate_prose, write_tables
from tests.support import assert_same_rows

QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module")
def odd_data(spark, tmp_path_factory) -> str:
    pages = [
        {"page_id": n, "html": generate_prose(n % 7, 60 * (n % 7)) or None}
        for n in range(30)
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd"), documents=edge_case_documents(), pages=pages
    )


@pytest.mark.parametrize("folder", ["small_data", "odd_data"])
@pytest.mark.parametrize(
    "query", [query for query in QUERIES if catalog.get_reference_sql(query)]
)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as conn:
        for table_name in ("documents", "pages"):
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(catalog.get_reference_sql(query)).to_arrow_table()
    assert_same_rows(query(spark, data_dir).toArrow(), expected)


def test_empty_tables_produce_empty_results(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    with ThreadPoolExecutor(4) as pool:
        assert (
            list(pool.map(lambda query: query(spark, data_dir).collect(), QUERIES))
            == [[]] * 10
        )
