import math
from collections import Counter
from datetime import date

import pytest

from skyledger import schemas
from skyledger.operators.dimensions import (
    build_airport_dimension,
    enrich_customers,
    estimate_fleet,
)
from skyledger.plans import booking_store as jobs
from skyledger.plans.store import Store
from skyledger.sources.datasets import read_table, read_tables
from tests import by_hand
from tests.support import (
    assert_mean_close,
    assert_proportion_close,
    collect_sorted_rows,
    stopping_at,
    read_input_rows,
    table,
)

SEAT_CAPACITIES_BY_HAUL = {
    "short": {50, 70, 76},
    "medium": {140, 150, 160, 176},
    "long": {180, 220, 250},
}


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path)


def parse_monthly_files(data_dir):
    files = read_input_rows(data_dir, "monthly_files")
    return [by_hand.parse_monthly_records(file["content"]) for file in files]


def read_accepted_flights(data_dir):
    records = [
        record for file in parse_monthly_files(data_dir) for record in file or []
    ]
    return list(filter(by_hand.is_complete, records))


def test_airport_dimension_deduplicates_by_code(spark):
    rows = [{"name": "Old"}, {"name": "New"}, {"code": "YYY", "country": "US"}]
    source_df = table(spark, schemas.AIRPORT_SOURCE, rows, code="XXX", country="CA")
    assert collect_sorted_rows(
        build_airport_dimension(source_df, "CA"), "airport_code"
    ) == [("XXX",)]


@pytest.mark.parametrize(
    ("miles", "haul"), [("NULL", "short"), (500, "medium"), (1500, "long")]
)
def test_seat_capacities_are_uniformly_distributed(spark, miles, haul):
    flights_df = spark.range(9000).selectExpr(
        "string(id) AS tail_number", f"int({miles}) AS distance"
    )
    counts = dict(estimate_fleet(flights_df).groupBy("seat_capacity").count().collect())
    assert counts.keys() == SEAT_CAPACITIES_BY_HAUL[haul]
    for count in counts.values():
        assert_proportion_close(count, 9000, 1 / len(counts))


def test_tiers_and_signup_dates_match_expected_distributions(spark, store):
    count = 50_000
    source_df = spark.range(count).selectExpr(
        "id customer_id", "'a' first_name", "'b' last_name"
    )

    tier_counts = jobs.load_customers(store, source_df)

    customers = store.customers.read().collect()
    day_offsets = [(row.signup_date - date(2015, 1, 1)).days for row in customers]
    assert tier_counts == Counter(row.loyalty_tier for row in customers)
    for tier, share in {
        "Basic": 0.65,
        "Silver": 0.22,
        "Gold": 0.09,
        "Platinum": 0.04,
    }.items():
        assert_proportion_close(tier_counts[tier], count, share)
    assert (min(day_offsets), max(day_offsets)) == (0, 3652)
    assert_mean_close(sum(day_offsets) / count, 1826, 3653 / math.sqrt(12), count)
    assert set(enrich_customers(source_df.filter("customer_id < 9")).collect()) <= set(
        customers
    )


def test_skipped_loads_leave_their_tables_empty(spark, store, small_data_dir):
    files_df = read_table(spark, small_data_dir, "monthly_files")

    jobs.load_operations(store, None, files_df, skip_aircraft=True)

    tables = store.main_tables.items()
    row_counts = {
        name: spark.read.parquet(stored.folder.path).count() for name, stored in tables
    }
    expected_counts = {
        "ops_flights": len(read_accepted_flights(small_data_dir)),
        "ticket_classes": 3,
    }
    assert row_counts == dict.fromkeys(row_counts, 0) | expected_counts


def test_rebuild_resumes_after_failure_and_is_idempotent(
    spark, store, small_data_dir, tmp_path
):
    inputs = read_tables(
        spark, small_data_dir, "airport_source", "monthly_files", "customers"
    )
    with stopping_at(jobs, "book_flights"):
        jobs.rebuild_booking_store(store, *inputs)
    committed_files = set(tmp_path.glob("**/*.parquet"))

    resumed = jobs.rebuild_booking_store(store, *inputs).first()
    assert committed_files < set(tmp_path.glob("**/*.parquet"))
    rerun = jobs.rebuild_booking_store(
        store, *(df.repartition(3) for df in inputs)
    ).first()
    assert not committed_files & set(tmp_path.glob("**/*.parquet"))

    flights = read_accepted_flights(small_data_dir)
    assert resumed == rerun
    assert rerun[:6] == (
        len(flights),
        len({flight["tail_number"] for flight in flights} - {None}),
        len(read_input_rows(small_data_dir, "customers")),
        sum(not flight["cancelled"] for flight in flights),
        len({flight["flight_date"].replace(day=1) for flight in flights}),
        0,
    )
    assert (
        rerun.total_revenue == rerun.route_view_revenue == rerun.customer_view_spend > 0
    )


def test_summary_counts_each_invalid_booking_once(spark, store):
    store.create()
    flights = [{"flight_id": 1}, {"flight_id": 2, "cancelled": True}]
    store.flights.append(
        table(spark, store.flights.schema, flights, flight_date="2024-01-07")
    )
    store.customers.replace(table(spark, schemas.CUSTOMERS, [{"customer_id": 1}]))
    bookings = [
        {},
        {"flight_id": 2},
        {"customer_id": 9},
        {"flight_id": 9, "class_id": 9},
    ]
    valid_keys = {"flight_id": 1, "customer_id": 1, "class_id": 1}
    store.bookings.append(table(spark, schemas.BOOKINGS, bookings, **valid_keys))
    jobs.publish_dashboard(store)

    assert jobs.summarize_store(store).first().invalid_bookings == 3
