"""Test store reports against hand-calculated results for six flights and ten bookings."""

from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from skyledger.analytics import punctuality, revenue
from skyledger.queries.catalog import QUERIES
from skyledger.sources.datasets import read_tables
from tests.odd_tables import write_tables
from tests.support import collect_sorted_rows

INPUT_TABLES = {
    "ops_flights": (
        "flight_id flight_date reporting_airline tail_number origin dest dep_delay_minutes"
        " arr_delay_minutes cancelled cancellation_code diverted distance air_time",
        (1, "2024-01-10", "AA", "N1", "A", "B", 0, 14.9, False, None, False, 100, 60),
        (2, "2024-01-10", "AA", "N1", "B", "A", 30, 15, False, "A", False, 100, 90),
        (3, "2024-02-05", "DL", "N2", "A", "B", 60, 60, None, None, None, 200, 30),
        (
            4,
            "2024-02-06",
            "DL",
            "N2",
            "A",
            "C",
            None,
            None,
            True,
            "B",
            False,
            300,
            None,
        ),
        (5, "2024-04-01", "DL", None, "C", "A", 200, 180, False, None, True, None, 45),
        (
            6,
            "2024-04-02",
            "AA",
            "N3",
            "B",
            "C",
            None,
            None,
            True,
            "a",
            False,
            400,
            None,
        ),
    ),
    "bookings": (
        "booking_id flight_id customer_id class_id ticket_price booking_date",
        (1, 1, 1, 1, 10_000, "2024-01-01"),
        (2, 1, 1, 1, 10_000, "2024-01-09"),
        (3, 1, 2, 2, 0.01, "2024-01-09"),
        (4, 2, 1, 1, 5_000, "2024-01-01"),
        (5, 3, 2, 2, 20_000, "2024-02-04"),
        (6, 3, 9, 9, -0.01, "2024-02-06"),
        (7, 4, 3, 1, 5_000, "2024-02-05"),
        (8, 5, 3, 2, 100, "2024-04-01"),
        (9, 99, 4, 1, 50, "2024-01-01"),
        (10, 99, 4, 1, 50, "2024-01-02"),
    ),
    "aircraft": ("tail_number model seat_capacity", ("N1", "Jet", 4), ("N2", None, 2)),
    "customers": (
        "customer_id loyalty_tier",
        *enumerate(["Gold", "Gold", "Basic", "Basic", "Basic", "gold"], start=1),
    ),
    "ticket_classes": (
        "class_id class_name",
        (1, "Economy"),
        (2, "Premium"),
        (3, "Business"),
    ),
    "airport_source": ("code name country", ("A", "Alpha", "US"), ("B", "Beta", "CA")),
}

# Rows are delimited by semicolons or newlines, and "-" represents null.
EXPECTED_REPORTS = {
    "flight_ledger": """
        1 2024-01-10 AA N1 A B 4 3 0.75 20000.01 13566 6434.01
        2 2024-01-10 AA N1 B A 4 1 0.25 5000 15022 -10022
        3 2024-02-05 DL N2 A B 2 2 1 19999.99 19544 455.99
        5 2024-04-01 DL - C A 150 1 0.0067 100 - -""",
    "revenue_by_route": "A B 40000 5 1; A C 5000 1 2; B A 5000 1 2; C A 100 1 4",
    "route_margins": "A B 2 40000 6890 0.1723 1; B A 1 5000 -10022 -2.0044 2",
    "route_ticket_prices": """
        A B 5 8000 -0.01 20000; A C 1 5000 5000 5000; B A 1 5000 5000 5000; C A 1 100 100 100""",
    "revenue_by_month": """
        2024-01-01 4 25000.01 - -; 2024-02-01 3 24999.99 -0.02 0; 2024-04-01 1 100 - -""",
    "revenue_by_airport": "A Alpha 6 45000 2 5100; B Beta 1 5000 5 40000; C - 1 100 1 5000",
    "revenue_by_ticket_class": "1 Economy 6 30100 59.96; 2 Premium 3 20100.01 40.04; 9 - 1 -0.01 0",
    "capacity_candidates": "",
    "booking_curve": """
        1 1 2 7500 1; 1 9 2 7500 1/2; 2 0 1 100 1; 2 1 2 10000.01 2/3; 9 -1 1 -0.01 1""",
    "customer_lifetime_value": """
        1 Gold 3 25000 2024-01-01 2024-01-09; 2 Gold 2 20000.01 2024-01-09 2024-02-04
        3 Basic 2 5100 2024-02-05 2024-04-01; 4 Basic 2 100 2024-01-01 2024-01-02
        5 Basic 0 0 - -; 6 gold 0 0 - -""",
    "repeat_customers": "1 2 3; 2 2 2; 3 2 2",
    "loyalty_spending": "Basic 3 2 4 5200 1733.33; Gold 2 2 5 45000.01 22500.01; gold 1 0 0 0 0",
    "delay_by_airport": "A 3 2 30 97.5; B 2 2 30 37.45; C 1 2 200 -",
    "delay_by_airline": "AA 3 15 14.95 1/2; DL 3 130 120 1",
    "worst_routes": "",
    "delay_trends": """
        2024-01-01 2 0 0 14.95 1/2 - 1; 2024-02-01 2 1 0 60 1 1/2 -; 2024-04-01 2 1 1 180 1 - -""",
    "cancellation_hotspots": "A 3 1 1/3 0 1 0 0 0 2; B 2 1 1/2 0 0 0 0 1 1; C 1 0 0 0 0 0 0 0 3",
    "underperforming_airports": "B 1 1 1",
    "improvement_priorities": """
        A AA 0 0 4 1; A DL 1 4500 2 195/210; B AA 1 1500 3 1; C DL 1 15000 1 150/210""",
    "aircraft_utilization": "N1 2.5 1 2.5; N2 0.5 1 0.5",
    "flights_per_aircraft": "N1 2 200; N2 1 200",
    "aircraft_model_profit": "2_seats 1 19999.99 455.99 455.99 1; Jet 2 25000.01 -3587.99 -1794 2",
    "cost_per_seat": "N1 2 8 28588 3573.50; N2 1 2 19544 9772",
}

VIEW_BY_REPORT = {
    "revenue_by_route": "vw_revenue_by_route",
    "delay_trends": "vw_monthly_ops_summary",
    "customer_lifetime_value": "vw_customer_ltv",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    rows_by_table = {
        name: [dict(zip(columns.split(), row)) for row in rows]
        for name, (columns, *rows) in INPUT_TABLES.items()
    }
    return write_tables(tmp_path_factory.mktemp("worked"), rows_by_table)


def matches_literal(value, literal: str) -> bool:
    match value:
        case None:
            return literal == "-"
        case str() | date():
            return str(value) == literal.replace("_", " ")
        case float():
            return value == pytest.approx(float(Fraction(literal)))
    return value == Decimal(literal)


def assert_rows_match(df, expected: str) -> None:
    expected_rows = [
        line.split()
        for line in expected.replace(";", "\n").splitlines()
        if line.strip()
    ]
    for row, literals in zip(collect_sorted_rows(df), expected_rows, strict=True):
        assert all(
            matches_literal(*pair) for pair in zip(row, literals, strict=True)
        ), (row, literals)


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_expected_rows(spark, folder, name):
    assert_rows_match(QUERIES[name](spark, folder), EXPECTED_REPORTS[name])


@pytest.mark.parametrize(("name", "view"), VIEW_BY_REPORT.items())
def test_report_registers_temp_view(spark, folder, name, view):
    spark.catalog.dropTempView(view)
    QUERIES[name](spark, folder)
    assert_rows_match(spark.table(view), EXPECTED_REPORTS[name])


def test_thresholds_and_ties(spark, folder):
    flights_df, bookings_df, aircraft_df = read_tables(
        spark, folder, "ops_flights", "bookings", "aircraft"
    )
    assert_rows_match(
        punctuality.worst_routes(flights_df, 1, k=2), "1 B A 1 1 1 15; 2 C A 1 1 1 180"
    )
    assert_rows_match(punctuality.worst_routes(flights_df, 2), "1 A B 2 1 1/2 37.45")

    flight_costs_df = revenue.join_flight_costs(
        flights_df.filter("flight_id <= 2"), bookings_df
    )
    assert_rows_match(
        revenue.capacity_candidates(flight_costs_df, aircraft_df, 0.25),
        "A B 1 3 4 75 6434.01",
    )
    assert_rows_match(
        revenue.capacity_candidates(flight_costs_df, aircraft_df, 0.75),
        "A B 1 3 4 75 6434.01",
    )
    assert_rows_match(
        revenue.capacity_candidates(flight_costs_df, aircraft_df, 0.7501), ""
    )
