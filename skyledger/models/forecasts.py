"""Flight forecasts trained on historical flights, using only schedule features."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.functions.arithmetic import fraction
from skyledger.functions.expressions import with_columns
from skyledger.functions.flights import IS_COMPLETED, ROUTE_FIELD, hour_of, is_late
from skyledger.models.credibility import fit_factor_model
from skyledger.operators.economics import aggregate_sales_by_flight
from skyledger.sources.scratch import materialize

FORECAST_START = date(2024, 10, 1)

_SEASONAL_FACTORS = {"month": "month(flight_date)", "weekday": "weekday(flight_date)"}

LATENESS_FACTORS = {
    "hour": hour_of("scheduled_departure_time"),
    "origin": "origin_airport",
    "carrier": "carrier_code",
    **_SEASONAL_FACTORS,
}

DEMAND_FACTORS = {**ROUTE_FIELD, "carrier": "carrier_code", **_SEASONAL_FACTORS}


def late_arrival_probabilities(
    flights_df: DataFrame, start: date = FORECAST_START
) -> DataFrame:
    """Return the late flag and its predicted probability for completed flights from ``start`` on."""
    completed_df = flights_df.filter(f"arrival_delay IS NOT NULL AND {IS_COMPLETED}")
    labelled_df = with_columns(completed_df, is_late=is_late("arrival_delay"))
    return _fit_and_predict(
        labelled_df, "is_late", LATENESS_FACTORS, start, "late_probability"
    )


def load_factor_forecast(
    flights_df: DataFrame, sales_df: DataFrame, start: date = FORECAST_START
) -> DataFrame:
    """Return actual and predicted load factors for flights with valid sales from ``start`` on."""
    valid_sales_df = aggregate_sales_by_flight(sales_df).filter(
        "seat_capacity > 0 AND passengers BETWEEN 0 AND seat_capacity"
    )
    valid_flights_df = flights_df.filter(
        "origin_airport IS NOT NULL AND destination_airport IS NOT NULL"
    )
    labelled_df = valid_flights_df.join(valid_sales_df, "flight_id").selectExpr(
        *(
            "flight_id",
            "flight_date",
            "carrier_code",
            "origin_airport",
            "destination_airport",
        ),
        f"{fraction('passengers', 'seat_capacity')} AS load_factor",
    )
    # Training and scoring both need per-flight sales, so materialize to aggregate them only once.
    labelled_df = materialize(labelled_df)
    return _fit_and_predict(
        labelled_df, "load_factor", DEMAND_FACTORS, start, "predicted_load_factor"
    )


def _fit_and_predict(
    labelled_df: DataFrame,
    target: str,
    factors: Mapping[str, str],
    start: date,
    output_col: str,
) -> DataFrame:
    is_training = col("flight_date") < start
    model = fit_factor_model(labelled_df.filter(is_training), target, factors)
    return model.predict(labelled_df.filter(~is_training), output_col).select(
        "flight_id", target, output_col
    )
