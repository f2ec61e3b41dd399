import math
from collections import defaultdict

import pytest

from skyledger.operators.fare_sales import generate_fare_sales
from skyledger.operators.flights import commercial_flights
from skyledger.plans.exports import export_fare_sales
from skyledger.queries import mart_builds
from skyledger.sources.datasets import read_table
from tests.support import assert_mean_close, collect_sorted_rows

MIN_FARE_BY_CABIN = {"Economy": 110, "Premium Economy": 180, "Business": 320}


def make_identical_flights(spark, count, flight_date, miles):
    return spark.range(count).selectExpr(
        "id AS flight_id",
        f"DATE '{flight_date}' AS flight_date",
        f"{miles}.00 AS distance",
    )


def test_every_commercial_flight_has_one_consistent_row_per_cabin(spark, any_data_dir):
    commercial_df = commercial_flights(read_table(spark, any_data_dir, "flights"))
    distances = dict(collect_sorted_rows(commercial_df, "flight_id", "distance"))
    sales_df = mart_builds.generate_fare_sales(spark, any_data_dir)
    sales_by_flight = defaultdict(dict)
    for row in sales_df.collect():
        sales_by_flight[row.flight_id][row.fare_class] = row

    assert sales_by_flight.keys() == distances.keys()
    assert collect_sorted_rows(sales_df) == collect_sorted_rows(
        generate_fare_sales(commercial_df.repartition(5))
    )
    for flight_id, cabins in sales_by_flight.items():
        assert cabins.keys() == MIN_FARE_BY_CABIN.keys()
        if distances[flight_id] is None:
            assert {row[2:] for row in cabins.values()} == {(0, 0, None, None)}
            continue
        (seats,) = {row.seat_capacity for row in cabins.values()}
        total_passengers = sum(row.passengers for row in cabins.values())
        assert math.floor(0.48 * seats) <= total_passengers <= 0.98 * seats
        assert cabins["Premium Economy"].passengers == total_passengers * 12 // 100
        assert cabins["Business"].passengers == total_passengers * 6 // 100
        for fare_class, row in cabins.items():
            assert row.average_fare >= MIN_FARE_BY_CABIN[fare_class]
            assert row.ticket_revenue == row.passengers * row.average_fare


@pytest.mark.parametrize(
    ("day", "miles", "seats", "load"),
    [
        pytest.param("2024-01-04", 599, (76, 150), 0.76, id="Thursday off peak"),
        pytest.param("2024-01-05", 600, (140, 200), 0.79, id="Friday off peak"),
        pytest.param("2024-07-01", 1499, (140, 200), 0.82, id="Monday in peak"),
        pytest.param("2024-12-01", 1500, (180, 290), 0.85, id="Sunday in peak"),
    ],
)
def test_fare_sales_match_expected_distributions(spark, day, miles, seats, load):
    count = 20_000
    sales = generate_fare_sales(
        make_identical_flights(spark, count, day, miles)
    ).toPandas()
    flights = sales.groupby("flight_id").agg(
        {"seat_capacity": "max", "passengers": "sum"}
    )

    assert set(flights.seat_capacity) == set(range(seats[0], seats[1] + 1))
    assert_mean_close(
        ((flights.passengers + 0.5) / flights.seat_capacity).mean(), load, 0.07, count
    )
    for fare_class, multiplier in {
        "Economy": 1,
        "Premium Economy": 1.65,
        "Business": 2.9,
    }.items():
        fares = sales[sales.fare_class == fare_class].average_fare.astype(float)
        assert_mean_close(
            fares.mean(), (165 + 0.055 * miles) * multiplier * 1.01, fares.std(), count
        )


def test_export_reports_totals(spark, tmp_path):
    flights_df = make_identical_flights(spark, 50, "2024-01-04", 800)
    business_sales = (
        generate_fare_sales(flights_df).where("fare_class = 'Business'").toPandas()
    )

    report = export_fare_sales(flights_df, str(tmp_path / "sales"))

    totals = report.classes["Business"]
    assert (report.records, report.flights) == (150, 50)
    assert totals.passengers == business_sales.passengers.sum()
    assert totals.revenue == business_sales.ticket_revenue.sum()
    assert float(totals.mean_fare) == pytest.approx(
        business_sales.average_fare.mean(), abs=0.005
    )
