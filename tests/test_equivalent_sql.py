"""Check that every query with a SQL equivalent returns the same result as that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from skyledger.queries.catalog import QUERIES
from skyledger.queries.equivalents import has_equivalent_sql
from tests.support import assert_matches_sql

# These queries return rows even when the input tables are empty.
SUMMARY_QUERIES = [
    "cleaning_loss_report",
    "commercial_coverage",
    "economics_audit",
    "executive_kpis",
    "fare_sales_audit",
    "flights_table_audit",
    "load_flights_staging",
    "mart_constraint_audit",
    "publish_dashboard_views",
    "tier_distribution",
]

CASES = [
    *product(filter(has_equivalent_sql, QUERIES), ["data_dir", "odd_data_dir"]),
    *product(SUMMARY_QUERIES, ["empty_data_dir"]),
]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases concurrently, since a single query leaves most cores idle."""

    def compare(name, data_dir):
        assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    futures = {}
    # Process one data directory at a time, because view names collide across directories.
    for fixture_name in dict.fromkeys(case["tables"] for case in selected_cases):
        data_dir = request.getfixturevalue(fixture_name)
        with ThreadPoolExecutor(4) as executor:
            for name in (
                case["name"]
                for case in selected_cases
                if case["tables"] == fixture_name
            ):
                futures[name, fixture_name] = executor.submit(compare, name, data_dir)
    return futures


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_equivalent_sql(comparisons, name, tables):
    comparisons[name, tables].result()
