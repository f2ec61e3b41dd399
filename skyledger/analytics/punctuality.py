"""Delay and cancellation reports on the operations flight table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from skyledger.analytics.views import View
from skyledger.functions.arithmetic import fraction, unrounded_mean
from skyledger.functions.costs import STANDARD_COSTS, CostModel
from skyledger.functions.expressions import with_columns, named_columns, is_in
from skyledger.functions.flights import adjacent_month_value, is_late, truncate_to_month
from skyledger.operators.numbering import get_top_n_rows

CANCELLATION_CODES = ("A", "B", "C", "D")

_MEASURED_COUNT = "count(arr_delay_minutes)"
_LATE_COUNT = f"count_if({is_late('arr_delay_minutes')})"
_LATE_RATE = fraction(_LATE_COUNT, _MEASURED_COUNT)

MONTHLY_OPS_SUMMARY = View(
    "vw_monthly_ops_summary",
    f"""
    WITH months AS (
        SELECT {truncate_to_month("flight_date")} AS month_start,
               count(*) AS total_flights,
               count_if(cancelled) AS cancellations,
               count_if(diverted) AS diversions,
               {unrounded_mean("arr_delay_minutes")} AS average_arrival_delay,
               {_LATE_RATE} AS late_rate
        FROM {{ops_flights}}
        GROUP BY month_start
    )
    SELECT *,
           {adjacent_month_value("late_rate", -1)} AS previous_late_rate,
           {adjacent_month_value("late_rate", 1)} AS next_late_rate
    FROM months
    """,
)


def delay_trends(flights: DataFrame) -> DataFrame:
    """Return flights, cancellations, diversions and delays per month.

    Each row also includes the late rates of the previous and next months.
    """
    return MONTHLY_OPS_SUMMARY.over(ops_flights=flights)


def monthly_airline_operations(flights: DataFrame) -> DataFrame:
    """Count flights, cancellations, diversions and late arrivals per month and airline."""
    return flights.groupBy(
        *named_columns(month_start=truncate_to_month("flight_date")),
        "reporting_airline",
    ).agg(
        *named_columns(
            total_flights="count(*)",
            cancellations="count_if(cancelled)",
            diversions="count_if(diverted)",
            late_flights=_LATE_COUNT,
        )
    )


def delay_by_airport(flights: DataFrame) -> DataFrame:
    """Return each airport's mean departure delay (as origin) and arrival delay (as destination)."""
    movements = flights.selectExpr(
        "stack(2, origin, true, dep_delay_minutes, dest, false, arr_delay_minutes)"
        " AS (airport_code, departs, delay)"
    )
    return movements.groupBy("airport_code").agg(
        *named_columns(
            departures="count_if(departs)",
            arrivals="count_if(NOT departs)",
            average_departure_delay=unrounded_mean("IF(departs, delay, NULL)"),
            average_arrival_delay=unrounded_mean("IF(departs, NULL, delay)"),
        )
    )


def delay_by_airline(flights: DataFrame) -> DataFrame:
    """Return each airline's mean delays and late arrival rate, ignoring null delays."""
    return flights.groupBy("reporting_airline").agg(
        *named_columns(
            total_flights="count(*)",
            average_departure_delay=unrounded_mean("dep_delay_minutes"),
            average_arrival_delay=unrounded_mean("arr_delay_minutes"),
            late_rate=_LATE_RATE,
        )
    )


def worst_routes(flights: DataFrame, min_flights: int = 10, k: int = 20) -> DataFrame:
    """Return the ``k`` routes with the highest late arrival rate.

    A route needs at least ``min_flights`` flights with a non-null arrival delay.
    """
    routes = (
        flights.filter("arr_delay_minutes IS NOT NULL")
        .groupBy("origin", "dest")
        .agg(
            *named_columns(
                measured_flights=_MEASURED_COUNT,
                late_flights=_LATE_COUNT,
                late_rate=_LATE_RATE,
                average_arrival_delay=unrounded_mean("arr_delay_minutes"),
            )
        )
        .filter(col("measured_flights") >= min_flights)
    )
    return get_top_n_rows(
        routes, [desc("late_rate"), "origin", "dest"], k, "route_rank"
    )


def cancellation_hotspots(flights: DataFrame) -> DataFrame:
    """Rank departure airports by cancellation rate, with counts per cancellation code."""
    code_count_exprs = {
        f"code_{code.lower()}": f"count_if(cancelled AND cancellation_code = '{code}')"
        for code in CANCELLATION_CODES
    }
    has_other_code = f"{is_in('cancellation_code', CANCELLATION_CODES)} IS NOT TRUE"
    origin_stats = flights.groupBy("origin").agg(
        *named_columns(
            total_flights="count(*)",
            cancellations="count_if(cancelled)",
            cancellation_rate=fraction("count_if(cancelled)", "count(*)"),
            **code_count_exprs,
            code_other=f"count_if(cancelled AND {has_other_code})",
        )
    )
    return with_columns(
        origin_stats, hotspot_rank="rank() OVER (ORDER BY cancellation_rate DESC)"
    )


def underperforming_airports(flights: DataFrame, min_share: float = 0.75) -> DataFrame:
    """Return origins with a late rate above the network's in at least ``min_share`` of months.

    Only months in which the origin has arrival delay data are counted.
    """
    monthly_counts = (
        flights.filter("arr_delay_minutes IS NOT NULL")
        .groupBy("origin", *named_columns(month_start=truncate_to_month("flight_date")))
        .agg(*named_columns(measured=_MEASURED_COUNT, late=_LATE_COUNT))
    )
    # Compare rates by cross-multiplying, using decimals so that the products stay exact.
    network_total = (
        "CAST(sum({}) OVER (PARTITION BY month_start) AS decimal(17,0))".format
    )
    flagged_months = with_columns(
        monthly_counts,
        is_worse=f"late * {network_total('measured')} > measured * {network_total('late')}",
    )
    return (
        flagged_months.groupBy("origin")
        .agg(
            *named_columns(
                measured_months="count(*)",
                worse_months="count_if(is_worse)",
                worse_share=fraction("count_if(is_worse)", "count(*)"),
            )
        )
        .filter(col("worse_share") >= min_share)
    )


def improvement_priorities(
    flights: DataFrame, costs: CostModel = STANDARD_COSTS
) -> DataFrame:
    """Rank (origin, airline) pairs by total delay penalty, with the cumulative share."""
    penalty = costs.penalty("arr_delay_minutes")
    penalty_totals = flights.groupBy("origin", "reporting_airline").agg(
        *named_columns(
            late_flights=f"count_if({penalty} > 0)", total_penalty=f"sum({penalty})"
        )
    )
    rank_window = "OVER (ORDER BY total_penalty DESC, origin, reporting_airline)"
    return with_columns(
        penalty_totals,
        priority_rank=f"row_number() {rank_window}",
        cumulative_share=fraction(
            f"sum(total_penalty) {rank_window}", "sum(total_penalty) OVER ()"
        ),
    )
