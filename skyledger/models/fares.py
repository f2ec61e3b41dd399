"""Linear regression of ticket price on flight distance and booking lead time."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from skyledger.analytics.revenue import join_bookings_to_flights
from skyledger.functions.expressions import with_columns, named_columns

_VARIABLES = {
    "miles": "double(distance)",
    "lead": "double(lead_days)",
    "price": "double(ticket_price)",
}

# Relative tolerance below which a residual variance is treated as floating-point error.
_EPSILON = 1e-12


def fare_distance_model(
    flights_df: DataFrame, bookings_df: DataFrame, ticket_classes_df: DataFrame
) -> DataFrame:
    """Fit a least-squares regression of price on miles and lead days for each ticket class.

    One aggregation computes the means and covariances used to solve the normal equations. The
    coefficients and RMSE are null when miles and lead days are collinear or either is constant.
    """
    fares_df = join_bookings_to_flights(
        flights_df.filter("distance > 0"), bookings_df.filter("ticket_price > 0")
    )
    means = {f"mean_{x}": f"avg({x})" for x in _VARIABLES}
    covariances = {
        f"{x}_{y}": f"covar_pop({x}, {y})"
        for x, y in combinations_with_replacement(_VARIABLES, 2)
    }
    moments_df = (
        fares_df.select("class_id", *named_columns(**_VARIABLES))
        .groupBy("class_id")
        .agg(*named_columns(training_rows="count(*)", **means, **covariances))
    )
    determinant = "(miles_miles * lead_lead - miles_lead * miles_lead)"
    divisor = f"IF({determinant} > {_EPSILON}D * miles_miles * lead_lead, {determinant}, NULL)"
    coefficients_df = with_columns(
        moments_df.join(ticket_classes_df.select("class_id"), "class_id"),
        price_per_mile=f"(miles_price * lead_lead - lead_price * miles_lead) / {divisor}",
        price_per_lead_day=f"(lead_price * miles_miles - miles_price * miles_lead) / {divisor}",
    )
    residual_var = (
        "(price_price - price_per_mile * miles_price - price_per_lead_day * lead_price)"
    )
    return coefficients_df.selectExpr(
        "class_id",
        "training_rows",
        "mean_price - price_per_mile * mean_miles - price_per_lead_day * mean_lead AS base_fare",
        "price_per_mile",
        "price_per_lead_day",
        f"sqrt(IF({residual_var} <= {_EPSILON}D * price_price, 0, {residual_var})) AS rmse",
    )
