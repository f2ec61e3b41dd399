import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from skyledger.analytics.sketches import approx_frequent_customers
from skyledger.queries import estimates
from tests.support import read_input_rows


def assert_finds_heavy_hitters(
    estimated_counts: dict, exact_counts: Counter, min_share: float
) -> None:
    total = exact_counts.total()
    assert {
        customer_id for customer_id, n in exact_counts.items() if n >= min_share * total
    } <= estimated_counts.keys()
    for customer_id, estimate in estimated_counts.items():
        assert exact_counts[customer_id] >= min_share / 2 * total
        assert abs(estimate - exact_counts[customer_id]) <= math.ceil(
            min_share / 2 * total
        )


def test_approx_percentiles_are_observed_delays_within_rank_error(spark, any_data_dir):
    delays_by_route = defaultdict(list)
    for flight in read_input_rows(any_data_dir, "flights"):
        route = (flight["origin_airport"], flight["destination_airport"])
        if None not in (*route, flight["arrival_delay"]):
            delays_by_route[route].append(flight["arrival_delay"])

    actual = estimates.approx_delay_percentiles(spark, any_data_dir).collect()

    assert sorted(row[:3] for row in actual) == sorted(
        (*k, len(v)) for k, v in delays_by_route.items()
    )
    for row in actual:
        sorted_delays = sorted(delays_by_route[row[:2]])
        rank_tolerance = 0.001 * row.measured_flights + 1
        for quantile, delay in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(sorted_delays, delay) + 1
            max_rank = bisect_right(sorted_delays, delay)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(sorted_delays)
                <= max_rank + rank_tolerance
            )


def test_approx_route_customers_is_close_to_exact_distinct_count(spark, any_data_dir):
    flights = read_input_rows(any_data_dir, "ops_flights")
    route_by_flight = {
        flight["flight_id"]: (flight["origin"], flight["dest"]) for flight in flights
    }
    customers_by_route = defaultdict(list)
    for booking in read_input_rows(any_data_dir, "bookings"):
        if booking["flight_id"] in route_by_flight:
            customers_by_route[route_by_flight[booking["flight_id"]]].append(
                booking["customer_id"]
            )

    actual = estimates.approx_route_customers(spark, any_data_dir).collect()

    assert sorted(row[:3] for row in actual) == sorted(
        (*k, len(v)) for k, v in customers_by_route.items()
    )
    for row in actual:
        assert row.approx_customers == pytest.approx(
            len(set(customers_by_route[row[:2]])), rel=0.05, abs=2
        )


def test_frequent_customers(spark, any_data_dir):
    exact_counts = Counter(
        booking["customer_id"] for booking in read_input_rows(any_data_dir, "bookings")
    )
    estimated_counts = dict(
        estimates.approx_frequent_customers(spark, any_data_dir).collect()
    )
    assert_finds_heavy_hitters(estimated_counts, exact_counts, 0.0005)


@pytest.mark.parametrize("share", [0.0005, 0.01, 0.000006])
def test_frequent_customers_when_cardinality_exceeds_sketch_capacity(spark, share):
    customer_id_expr = (
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN -id ELSE bigint(sqrt(id)) END"
    )
    bookings_df = spark.range(0, 600_000, 1, 6).selectExpr(
        f"{customer_id_expr} AS customer_id"
    )
    exact_counts = Counter(bookings_df.toArrow()["customer_id"].to_pylist())
    assert_finds_heavy_hitters(
        dict(approx_frequent_customers(bookings_df, share).collect()),
        exact_counts,
        share,
    )


def test_frequent_customers_rejects_share_too_small_for_sketch(spark):
    with pytest.raises(ValueError, match="no sketch"):
        approx_frequent_customers(spark.range(1).toDF("customer_id"), 0.000005)


def test_frequent_customers_is_empty_for_empty_input(spark, empty_data_dir):
    assert estimates.approx_frequent_customers(spark, empty_data_dir).isEmpty()
