"""Compare each query that has reference SQL against the result of running that SQL in DuckDB."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from seismicspark import catalog
from tests.support import (
    assert_same_rows,
    losing_shuffle_output,
    run_sql,
    tiny_size_limits,
)

QUERIES = catalog.queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if catalog.get_reference_sql(query)
]

# Queries that use a different code path for hot keys, dense cells or large graphs.
SIZE_DEPENDENT_QUERIES = """
    fct_earthquake_daily_stats event_details load_metrics check_unique check_relationships quarantine_events
    replica_reconciliation validate_responses event_revision_history review_latency recurrence_intervals
    site_intensity site_risk_trend project_site_ranking site_nearest_events event_site_impact
    duplicate_event_reports event_identity_groups event_sequences epicentre_density_clusters decluster_catalog
    aftershock_trees magnitude_scale_conversion
""".split()


def _run_selected_queries(request, spark, data_dir: str) -> dict[str, Future]:
    """Run the test class's selected queries concurrently, since on small tables they spend most of their time waiting."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }


def _assert_matches_sql(future: Future, name: str, data_dir: str) -> None:
    expected = run_sql(catalog.get_reference_sql(QUERIES[name]), data_dir)
    assert expected.num_rows, "an empty result would prove nothing"
    assert_same_rows(future.result(), expected)


class TestOnTheSampleTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, small_data):
        return _run_selected_queries(request, spark, small_data)

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_reference_sql(self, results, small_data, name):
        _assert_matches_sql(results[name], name, small_data)


class TestWhenExecutorsAreLost:
    """Test executor loss for queries that salt by partition, number blocks or rows, or count rows during a write."""

    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, awkward_data):
        with tiny_size_limits(spark), losing_shuffle_output(spark):
            return _run_selected_queries(request, spark, awkward_data)

    @pytest.mark.parametrize("name", ["check_unique", "decluster_catalog"])
    def test_query_matches_reference_sql(self, results, awkward_data, name):
        _assert_matches_sql(results[name], name, awkward_data)
