from datetime import date

import numpy as np
import pandas as pd
import pytest

from skyledger import schemas
from skyledger.functions.expressions import with_columns
from skyledger.models.fares import fare_distance_model
from skyledger.models.forecasts import late_arrival_probabilities, load_factor_forecast
from skyledger.models.segments import customer_segments
from skyledger.queries import estimates
from skyledger.sources.datasets import read_table, read_tables
from tests.support import collect_sorted_rows, read_input_rows, table

START_DATE = date(2024, 10, 1)


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.DataFrame(read_input_rows(data_dir, name))


def split(pdf: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    dated_pdf = pdf.dropna(subset="flight_date").sort_values("flight_id")
    return (
        dated_pdf[dated_pdf.flight_date < START_DATE],
        dated_pdf[dated_pdf.flight_date >= START_DATE],
    )


def compute_roc_auc(is_positive: np.ndarray, score: pd.Series) -> float:
    num_positives = is_positive.sum()
    u_statistic = (
        score.rank().to_numpy()[is_positive].sum()
        - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (len(score) - num_positives))


def test_late_arrival_model_outperforms_origin_baseline(spark, data_dir):
    flights = read_pandas_table(data_dir, "flights").dropna(subset="arrival_delay")
    flights = flights[flights.cancelled.eq(False) & flights.diverted.eq(False)]
    train, test = split(flights.assign(late=flights.arrival_delay >= 15))
    labels = test.late.to_numpy()
    base_rate = train.late.mean()
    origin_baseline = test.origin_airport.map(
        train.groupby("origin_airport").late.mean()
    )

    predictions = (
        estimates.late_arrival_model(spark, data_dir).orderBy("flight_id").toPandas()
    )

    assert list(predictions.flight_id) == list(test.flight_id) and list(
        predictions.is_late
    ) == list(labels)
    probability = predictions.late_probability
    assert compute_roc_auc(labels, probability) > compute_roc_auc(
        labels, origin_baseline.fillna(base_rate)
    )
    assert ((probability - labels) ** 2).mean() < ((base_rate - labels) ** 2).mean()


def test_probabilities_have_no_target_leakage_and_ignore_row_order(spark, odd_data_dir):
    flights_df = read_table(spark, odd_data_dir, "flights")
    perturbed_df = with_columns(
        flights_df.repartition(5),
        arrival_delay=f"IF(flight_date >= '{START_DATE}', -arrival_delay, arrival_delay)",
        departure_delay="0",
    )

    original_rows, perturbed_rows = (
        collect_sorted_rows(
            late_arrival_probabilities(df), "flight_id", "late_probability"
        )
        for df in (flights_df, perturbed_df)
    )

    assert original_rows == perturbed_rows
    assert original_rows and all(
        0 < probability < 1 for _, probability in original_rows
    )


def test_load_factor_forecast_outperforms_route_baseline(spark, data_dir):
    sales_by_flight = read_pandas_table(data_dir, "flight_fare_sales").groupby(
        "flight_id"
    )
    seats = sales_by_flight.seat_capacity.max()
    load_factor = (sales_by_flight.passengers.sum() / seats)[seats > 0].rename("load")
    flights = read_pandas_table(data_dir, "flights").join(
        load_factor[load_factor.between(0, 1)], "flight_id", "inner"
    )
    flights = flights.assign(
        route=flights.origin_airport + "-" + flights.destination_airport
    )
    train, test = split(flights.dropna(subset="route"))
    route_baseline = test.route.map(train.groupby("route").load.mean()).fillna(
        train.load.mean()
    )

    predictions = (
        estimates.load_factor_forecast(spark, data_dir).orderBy("flight_id").toPandas()
    )

    assert list(predictions.flight_id) == list(test.flight_id)
    assert list(predictions.load_factor) == list(test.load)
    mae = (predictions.predicted_load_factor - predictions.load_factor).abs().mean()
    assert mae < (route_baseline - test.load).abs().mean()


def test_forecast_uses_default_without_training_data(spark, odd_data_dir):
    tables = read_tables(spark, odd_data_dir, "flights", "flight_fare_sales")
    forecast_df = load_factor_forecast(*tables, start=date(2000, 1, 1))
    assert set(collect_sorted_rows(forecast_df, "predicted_load_factor")) == {(0.5,)}


def test_fare_model_matches_least_squares_fit(spark, any_data_dir):
    bookings = read_pandas_table(any_data_dir, "bookings").merge(
        read_pandas_table(any_data_dir, "ops_flights"), on="flight_id"
    )
    bookings = bookings[
        (bookings.ticket_price > 0)
        & (bookings.distance > 0)
        & bookings.class_id.isin([1, 2, 3])
    ]
    expected = []
    for class_id, group in bookings.groupby("class_id"):
        lead_days = [delta.days for delta in group.flight_date - group.booking_date]
        design_matrix = np.column_stack(
            [np.ones(len(group)), group.distance.astype(float), lead_days]
        )
        coefficients, rss, _, _ = np.linalg.lstsq(
            design_matrix, group.ticket_price.astype(float)
        )
        expected.append(
            (class_id, len(group), *coefficients, np.sqrt(rss[0] / len(group)))
        )

    actual = sorted(estimates.fare_distance_model(spark, any_data_dir).collect())

    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-8)


def test_fare_model_is_null_when_rank_deficient(spark, odd_data_dir):
    # One (flight_id, lead_days) pair per booking. Each flight's ID equals its distance.
    samples_by_class = {
        1: [(1, 1), (2, 1), (1, 2), (3, 7)],
        2: [(1, 3), (2, 6), (3, 9)],
        3: [(3, 1), (3, 2), (3, 5)],
    }
    flights = [{"flight_id": miles, "distance": miles} for miles in (1, 2, 3)]
    bookings = [
        {
            "class_id": class_id,
            "flight_id": miles,
            "booking_date": date(2024, 1, 20 - lead_days),
            "ticket_price": 50 + 3 * miles - lead_days,
        }
        for class_id, samples in samples_by_class.items()
        for miles, lead_days in samples
    ]

    exact_fit, collinear_fit, constant_distance_fit = sorted(
        fare_distance_model(
            table(spark, schemas.OPS_FLIGHTS, flights, flight_date="2024-01-20"),
            table(spark, schemas.BOOKINGS, bookings),
            read_table(spark, odd_data_dir, "ticket_classes"),
        ).collect()
    )

    assert tuple(exact_fit) == pytest.approx((1, 4, 50, 3, -1, 0))
    assert collinear_fit[2:] == constant_distance_fit[2:] == (None,) * 4


def test_segments_converge_and_outperform_spend_quartiles(spark, any_data_dir):
    bookings = read_pandas_table(any_data_dir, "bookings")
    booking_stats = bookings.groupby("customer_id").agg(
        last=("booking_date", "max"),
        count=("booking_id", "size"),
        spend=("ticket_price", "sum"),
    )
    customer_stats = booking_stats[
        booking_stats.index.isin(
            read_pandas_table(any_data_dir, "customers").customer_id
        )
    ]
    recency = [
        delta.days for delta in bookings.booking_date.max() - customer_stats["last"]
    ]

    segments_df = estimates.customer_segments(spark, any_data_dir)

    actual = segments_df.orderBy("customer_id").toPandas().set_index("customer_id")
    rfm = actual[["recency_days", "total_bookings", "total_spend"]]
    assert list(rfm.itertuples()) == list(
        zip(
            customer_stats.index, recency, customer_stats["count"], customer_stats.spend
        )
    )
    log_rfm = np.log1p(rfm.astype(float).clip(lower=0))
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    centroids = features.groupby(actual.segment).mean()
    nearest_segment = centroids.apply(
        lambda centroid: ((features - centroid) ** 2).sum(axis=1), axis=1
    ).idxmin()
    spend_quartile = (
        (rfm.total_spend.astype(float).rank(method="first") - 1) * 4 // len(actual)
    )

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2).sum().sum()
        )

    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.total_spend.is_monotonic_increasing
    )
    assert (nearest_segment == actual.segment).mean() >= 0.95
    assert compute_inertia(actual.segment) <= compute_inertia(spend_quartile)
    tables = read_tables(spark, any_data_dir, "customers", "bookings")
    repartitioned_segments_df = customer_segments(*(df.repartition(5) for df in tables))
    assert collect_sorted_rows(repartitioned_segments_df) == collect_sorted_rows(
        segments_df
    )


@pytest.mark.parametrize(
    ("spends", "segments"),
    [
        pytest.param([10] * 20 + [20, 30, 40], [1] * 20 + [2, 3, 4], id="four kinds"),
        pytest.param([10, 10, 500], [1, 1, 2], id="two kinds"),
        pytest.param([], [], id="nobody"),
    ],
)
def test_segment_count_is_limited_by_distinct_customer_profiles(
    spark, spends, segments
):
    customers = [{"customer_id": customer_id} for customer_id in range(len(spends))]
    bookings = [
        customer | {"ticket_price": spend} for customer, spend in zip(customers, spends)
    ]
    segments_df = customer_segments(
        table(spark, schemas.CUSTOMERS, customers),
        table(spark, schemas.BOOKINGS, bookings, booking_date="2024-01-07"),
    )
    assert [row.segment for row in sorted(segments_df.collect())] == segments


def test_segmentation_raises_when_not_converged(spark, small_data_dir):
    tables = read_tables(spark, small_data_dir, "customers", "bookings")
    with pytest.raises(ArithmeticError, match="did not settle"):
        customer_segments(*tables, max_iterations=1)
