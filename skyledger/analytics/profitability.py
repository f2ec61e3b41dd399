"""Profitability and punctuality reports and dashboard views for the mart."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first

from skyledger.analytics.measures import CORE_MEASURES, measures
from skyledger.analytics.views import View
from skyledger.functions.arithmetic import fraction, percent
from skyledger.functions.costs import STANDARD_COSTS, CostModel
from skyledger.functions.expressions import case_when, named_columns, quoted
from skyledger.functions.flights import month_name


@dataclass(frozen=True)
class Summary:
    """An aggregation of one table, grouped by ``keys`` (output name to SQL expression)."""

    keys: Mapping[str, str]
    measures: Sequence[str]

    def of(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*named_columns(**self.keys)).agg(
            *named_columns(**measures(self.measures))
        )

    def as_view(self, name: str, table: str = "economics") -> View:
        output_exprs = {**self.keys, **measures(self.measures)}
        select_list = ", ".join(
            f"{expression} AS {column}" for column, expression in output_exprs.items()
        )
        group_by_clause = (
            f" GROUP BY {', '.join(self.keys.values())}" if self.keys else ""
        )
        return View(name, f"SELECT {select_list} FROM {{{table}}}{group_by_clause}")


def _column_keys(*columns: str) -> dict[str, str]:
    return {column: column for column in columns}


def _band_keys(
    order_col: str, label_col: str, bands: Mapping[str, str]
) -> dict[str, str]:
    """Build grouping keys for the sort position and label of the first matching band."""
    return {
        order_col: case_when(
            (condition, position)
            for position, condition in enumerate(bands.values(), 1)
        ),
        label_col: case_when(
            (condition, quoted(label)) for label, condition in bands.items()
        ),
    }


DELAY_CATEGORIES = {
    "On time or under 15 minutes": "arrival_delay < 15",
    "15-59 minutes": "arrival_delay < 60",
    "60-119 minutes": "arrival_delay < 120",
    "120-179 minutes": "arrival_delay < 180",
    "180+ minutes": "arrival_delay >= 180",
    "Unknown": "true",
}

# The last band also includes flights with a null distance.
DISTANCE_BANDS = {
    "Under 300 miles": "distance < 300",
    "300-599 miles": "distance < 600",
    "600-999 miles": "distance < 1000",
    "1,000-1,499 miles": "distance < 1500",
    "1,500-2,499 miles": "distance < 2500",
    "2,500+ miles": "true",
}

_ROUTE_KEYS = _column_keys("route", "origin_airport", "destination_airport")
_MONTH_NAME = month_name("flight_month")
_PER_FLIGHT_MEASURES = (
    "average_revenue_per_flight",
    "average_operating_cost",
    "average_profit_per_flight",
)

EXECUTIVE_SUMMARY = Summary({}, CORE_MEASURES)

CARRIER_SUMMARY = Summary(
    _column_keys("carrier_code"),
    (*CORE_MEASURES, "weighted_revenue_per_passenger", "average_revenue_per_passenger"),
)

MONTHLY_SUMMARY = Summary(
    {
        "flight_month": "flight_month",
        "month_name": _MONTH_NAME,
        "month_name_padded": f"rpad({_MONTH_NAME}, 9)",
    },
    CORE_MEASURES,
)

WEEKDAY_SUMMARY = Summary(
    _column_keys("day_of_week_number", "day_of_week_name"), CORE_MEASURES
)

ROUTE_SUMMARY = Summary(
    _ROUTE_KEYS,
    (
        "total_flights",
        "total_passengers",
        "total_seat_capacity",
        "total_revenue",
        "total_operating_cost",
        "total_profit",
        "profit_margin_pct",
        "weighted_load_factor_pct",
        "weighted_revenue_per_passenger",
        "route_rasm",
        "average_distance",
        "average_arrival_delay",
        "average_departure_delay",
        "arrival_delay_rate_pct",
        "departure_delay_rate_pct",
    ),
)

DELAY_SUMMARY = Summary(
    _band_keys("delay_order", "delay_category", DELAY_CATEGORIES),
    (
        "total_flights",
        "total_passengers",
        "average_arrival_delay",
        *_PER_FLIGHT_MEASURES,
        "total_revenue",
        "total_operating_cost",
        "total_profit",
        "profit_margin_pct",
    ),
)

DISTANCE_SUMMARY = Summary(
    _band_keys("distance_order", "distance_band", DISTANCE_BANDS),
    (
        "total_flights",
        "total_passengers",
        *_PER_FLIGHT_MEASURES,
        "total_revenue",
        "total_profit",
        "profit_margin_pct",
        "weighted_load_factor_pct",
    ),
)

FARE_CLASS_SUMMARY = Summary(
    _column_keys("fare_class"),
    (
        "total_passengers",
        "total_seat_capacity",
        "total_revenue",
        "weighted_average_fare",
        "fare_class_load_factor_pct",
        "passenger_share_pct",
        "revenue_share_pct",
    ),
)

DASHBOARD_VIEWS = (
    EXECUTIVE_SUMMARY.as_view("vw_executive_summary"),
    CARRIER_SUMMARY.as_view("vw_carrier_performance"),
    MONTHLY_SUMMARY.as_view("vw_monthly_performance"),
    ROUTE_SUMMARY.as_view("vw_route_performance"),
    DELAY_SUMMARY.as_view("vw_delay_impact"),
    FARE_CLASS_SUMMARY.as_view("vw_fare_class_performance", table="sales"),
    WEEKDAY_SUMMARY.as_view("vw_day_of_week_performance"),
    DISTANCE_SUMMARY.as_view("vw_distance_band_performance"),
)


def executive_kpis(economics: DataFrame) -> DataFrame:
    """Return the overall KPIs as a single row."""
    return EXECUTIVE_SUMMARY.of(economics)


def carrier_performance(economics: DataFrame) -> DataFrame:
    """Return volume, profit, yield and punctuality per carrier, ordered by descending profit."""
    return CARRIER_SUMMARY.of(economics).orderBy(
        desc_nulls_first("total_profit"), "carrier_code"
    )


def monthly_performance(economics: DataFrame) -> DataFrame:
    """Return the core measures per month of the year, starting with January."""
    return MONTHLY_SUMMARY.of(economics).orderBy("flight_month")


def weekday_performance(economics: DataFrame) -> DataFrame:
    """Return the core measures per day of the week, starting with Sunday."""
    return WEEKDAY_SUMMARY.of(economics).orderBy("day_of_week_number")


def delay_impact(economics: DataFrame) -> DataFrame:
    """Return cost, profit and margin per arrival delay category, ordered by ascending delay."""
    return DELAY_SUMMARY.of(economics).orderBy("delay_order")


def distance_band_performance(economics: DataFrame) -> DataFrame:
    """Return revenue, cost, profit and load factor per distance band, shortest first."""
    return DISTANCE_SUMMARY.of(economics).orderBy("distance_order")


def fare_class_performance(sales: DataFrame) -> DataFrame:
    """Return the passenger and revenue mix by fare class, ordered by descending revenue."""
    return FARE_CLASS_SUMMARY.of(sales).orderBy(
        desc_nulls_first("total_revenue"), "fare_class"
    )


def route_performance(economics: DataFrame) -> DataFrame:
    """Return capacity, profit, unit revenue and delays per route."""
    return ROUTE_SUMMARY.of(economics)


def most_profitable_routes(
    economics: DataFrame, min_flights: int = 1000, k: int = 20
) -> DataFrame:
    """Return the ``k`` most profitable routes with at least ``min_flights`` flights."""
    routes = _summarize_busy_routes(economics, CORE_MEASURES, min_flights)
    return _top_k_routes(routes, desc_nulls_first("total_profit"), k)


def least_profitable_routes(
    economics: DataFrame, min_flights: int = 1000, k: int = 20
) -> DataFrame:
    """Return the ``k`` least profitable routes with at least ``min_flights`` flights.

    These are candidates for intervention.
    """
    routes = _summarize_busy_routes(economics, CORE_MEASURES, min_flights)
    return _top_k_routes(routes, asc_nulls_last("total_profit"), k)


def unreliable_revenue_routes(
    economics: DataFrame,
    min_flights: int = 1000,
    min_late_share: float = 0.20,
    k: int = 20,
) -> DataFrame:
    """Return the top ``k`` routes by revenue among those with frequent late arrivals.

    A route needs at least ``min_flights`` flights and an unrounded late arrival rate of at least
    ``min_late_share``.
    """
    measure_names = (
        "total_flights",
        "total_revenue",
        "total_profit",
        "profit_margin_pct",
        "average_arrival_delay",
        "arrival_delay_rate_pct",
    )
    routes = _summarize_busy_routes(
        economics, (*measure_names, "late_arrivals"), min_flights
    ).filter(
        col("late_arrivals") >= col("total_flights") * Decimal(str(min_late_share))
    )
    return _top_k_routes(
        routes.drop("late_arrivals"), desc_nulls_first("total_revenue"), k
    )


def route_revenue_efficiency(
    economics: DataFrame, min_flights: int = 1000, k: int = 20
) -> DataFrame:
    """Return the top ``k`` routes by revenue per available seat mile (RASM).

    Routes with fewer than ``min_flights`` flights are excluded.
    """
    measure_names = (
        "total_flights",
        "total_revenue",
        "route_rasm",
        "weighted_load_factor_pct",
        "profit_margin_pct",
    )
    return _top_k_routes(
        _summarize_busy_routes(economics, measure_names, min_flights),
        desc_nulls_first("route_rasm"),
        k,
    )


def route_break_even(
    economics: DataFrame, costs: CostModel = STANDARD_COSTS
) -> DataFrame:
    """Return each route's break-even load factor at its current yield.

    The value is null if revenue per passenger does not exceed the per-passenger cost. Flights with
    a null cost are excluded. ``costs`` must be the model that was used to build ``economics``.
    """
    passenger_cost = f"{costs.per_passenger} * sum(passengers)"
    fixed_cost = f"sum(estimated_operating_cost) - {passenger_cost}"
    contribution = f"greatest(sum(ticket_revenue) - {passenger_cost}, 0)"
    break_even_passengers = f"{fraction(fixed_cost, contribution)} * sum(passengers)"
    return (
        economics.filter("estimated_operating_cost IS NOT NULL")
        .groupBy(*_ROUTE_KEYS)
        .agg(
            *named_columns(
                **measures(["total_flights", "total_profit"]),
                load_factor=fraction("sum(passengers)", "sum(seat_capacity)"),
                break_even_load_factor=fraction(
                    break_even_passengers, "sum(seat_capacity)"
                ),
            )
        )
    )


def dashboard_slices(economics: DataFrame) -> DataFrame:
    """Return dashboard measures for every combination of the carrier, month and route filters.

    An unset filter appears as ``ALL``, or 0 for the month. Flights are pre-aggregated to the finest
    grain, so the cube expands aggregated rows rather than individual flights.
    """
    dimensions = ["carrier_code", "flight_month", "route"]
    additive_cols = (
        "passengers",
        "seat_capacity",
        "ticket_revenue",
        "estimated_profit",
    )
    pre_aggregated = economics.groupBy(*dimensions).agg(
        *named_columns(
            **{column: f"sum({column})" for column in additive_cols},
            **measures(["total_flights", "late_arrivals"]),
        )
    )
    total_measures = ["total_passengers", "total_revenue", "total_profit"]
    slices = pre_aggregated.cube(*dimensions).agg(
        *named_columns(
            total_flights="sum(total_flights)",
            **measures(
                [*total_measures, "profit_margin_pct", "weighted_load_factor_pct"]
            ),
            arrival_delay_rate_pct=percent("sum(late_arrivals)", "sum(total_flights)"),
        )
    )
    return slices.fillna({"carrier_code": "ALL", "flight_month": 0, "route": "ALL"})


def _summarize_busy_routes(
    economics: DataFrame, measure_names: Sequence[str], min_flights: int
) -> DataFrame:
    return (
        Summary(_ROUTE_KEYS, measure_names)
        .of(economics)
        .filter(col("total_flights") >= min_flights)
    )


def _top_k_routes(routes: DataFrame, order_by: Column, k: int) -> DataFrame:
    return routes.orderBy(order_by, "route", "origin_airport").limit(k)
