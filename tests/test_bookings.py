import math

import pandas as pd
import pytest

from skyledger import schemas
from skyledger.operators.bookings import generate_bookings
from skyledger.plans.booking_store import book_flights
from skyledger.plans.store import Store
from skyledger.sources.locations import Location
from tests.support import (
    assert_mean_close,
    assert_proportion_close,
    collect_sorted_rows,
    settings,
    stopping_at,
    table,
)

# Tier -> (number of test customers, booking weight, shares of ticket classes 1, 2 and 3).
TIERS = {
    "Basic": (20, 1.0, (0.88, 0.10, 0.02)),
    "Silver": (10, 1.8, (0.75, 0.20, 0.05)),
    "Gold": (5, 3.0, (0.55, 0.30, 0.15)),
    "Platinum": (1, 5.0, (0.30, 0.35, 0.35)),
    "Staff": (4, 0.0, ()),
}
TIER_BY_MEMBER = dict(
    enumerate(tier for tier, (size, _, _) in TIERS.items() for _ in range(size))
)


@pytest.fixture
def members(spark):
    rows = [
        {"customer_id": customer_id, "loyalty_tier": tier}
        for customer_id, tier in TIER_BY_MEMBER.items()
    ]
    return table(spark, schemas.CUSTOMERS, rows)


@pytest.fixture
def fleet(spark):
    return table(
        spark, schemas.AIRCRAFT, [{"tail_number": "HUGE", "seat_capacity": 50_000}]
    )


def flights(spark, count, **defaults):
    rows = [{"flight_id": 2**60 + index} for index in range(count)]
    return table(spark, schemas.OPS_FLIGHTS, rows, flight_date="2024-06-01", **defaults)


def test_bookings_match_expected_distributions(spark, fleet, members):
    bookings = generate_bookings(
        flights(spark, 1000, distance=1000), fleet, members
    ).toPandas()
    count = len(bookings)
    lead_days = (
        pd.Timestamp("2024-06-01") - pd.to_datetime(bookings.booking_date)
    ).dt.days

    assert sorted(bookings.booking_id) == list(range(1, count + 1))
    assert_mean_close(count / 1000, 150 * 0.8 - 0.5, 150 * math.sqrt(16 / 1100), 1000)
    assert lead_days.between(1, 330).all()
    assert_mean_close(lead_days.mean(), 330 * 2 / 7 + 0.5, lead_days.std(), count)
    total_weight = sum(size * weight for size, weight, _ in TIERS.values())
    for customer_id, tier in TIER_BY_MEMBER.items():
        assert_proportion_close(
            (bookings.customer_id == customer_id).sum(),
            count,
            TIERS[tier][1] / total_weight,
        )
    for tier, tier_bookings in bookings.groupby(
        bookings.customer_id.map(TIER_BY_MEMBER)
    ):
        for class_id, share in enumerate(TIERS[tier][2], start=1):
            assert_proportion_close(
                (tier_bookings.class_id == class_id).sum(), len(tier_bookings), share
            )
    for class_id, multiplier in {1: 1, 2: 1.45, 3: 2.6}.items():
        prices = bookings[bookings.class_id == class_id].ticket_price.astype(float)
        assert (prices / (130 * multiplier)).between(0.8499, 1.1501).all()
        assert_mean_close(prices.mean(), 130 * multiplier, prices.std(), len(prices))


def test_large_flight_is_split_across_partitions(spark, fleet, members):
    bookings_df = generate_bookings(
        flights(spark, 1, tail_number="HUGE"), fleet, members
    )
    bookings_pdf = bookings_df.selectExpr(
        "booking_id", "spark_partition_id() AS task"
    ).toPandas()
    assert sorted(bookings_pdf.booking_id) == list(range(1, len(bookings_pdf) + 1))
    assert len(bookings_pdf) > 10_000 and bookings_pdf.task.nunique() > 1


def test_shuffle_join_and_broadcast_join_produce_same_bookings(
    spark, fleet, members, monkeypatch
):
    broadcast_rows = collect_sorted_rows(
        generate_bookings(flights(spark, 3), fleet, members)
    )
    monkeypatch.setattr("skyledger.operators.joins.MAX_BROADCAST_ROWS", 1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            collect_sorted_rows(generate_bookings(flights(spark, 3), fleet, members))
            == broadcast_rows
        )


def test_shuffle_join_with_customers_preserves_parallelism(
    spark, fleet, members, monkeypatch
):
    monkeypatch.setattr("skyledger.operators.joins.MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr("skyledger.operators.bookings._BOOKINGS_PER_TASK", 100)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        bookings_df = generate_bookings(flights(spark, 25), fleet, members)
        assert bookings_df.rdd.getNumPartitions() >= bookings_df.count() // 100 > 20


def test_generate_bookings_raises_without_eligible_customers(spark, fleet, members):
    with pytest.raises(ValueError, match="no customer"):
        generate_bookings(
            flights(spark, 1), fleet, members.where("loyalty_tier = 'Staff'")
        )


def test_incremental_booking_creates_no_duplicates_after_retry(
    spark, tmp_path, fleet, members
):
    store = Store(spark, tmp_path)
    first_count = book_flights(store, flights(spark, 2), fleet, members)
    with stopping_at(Location, "move_to"):
        book_flights(store, flights(spark, 4), fleet, members)

    second_count = book_flights(store, flights(spark, 4), fleet, members)

    single_run_rows = collect_sorted_rows(
        generate_bookings(flights(spark, 4), fleet, members)
    )
    assert collect_sorted_rows(store.bookings.read()) == single_run_rows
    assert first_count + second_count == len(single_run_rows)
