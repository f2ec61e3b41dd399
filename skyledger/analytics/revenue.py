"""Booking store revenue and profit analytics by flight, route, month, airport and ticket class.

There are about 100 bookings per flight, so bookings are pre-aggregated by flight before joining.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from skyledger.analytics.views import View
from skyledger.functions.arithmetic import fraction, mean, to_money, percent, ratio
from skyledger.functions.costs import STANDARD_COSTS, CostModel
from skyledger.functions.expressions import with_columns, named_columns
from skyledger.functions.flights import (
    IS_OPERATED,
    adjacent_month_value,
    truncate_to_month,
)
from skyledger.operators.dimensions import with_aircraft

PRICE_TYPE = "decimal(8,2)"

REVENUE_BY_ROUTE = View(
    "vw_revenue_by_route",
    f"""
    WITH sold AS (
        SELECT flight_id, count(*) AS bookings, sum(ticket_price) AS revenue
        FROM {{bookings}}
        GROUP BY flight_id
    )
    SELECT origin, dest,
           {to_money("sum(revenue)")} AS total_revenue,
           sum(bookings) AS total_bookings,
           rank() OVER (ORDER BY sum(revenue) DESC) AS revenue_rank
    FROM {{ops_flights}} JOIN sold USING (flight_id)
    GROUP BY origin, dest
    """,
)


def join_booking_totals(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Inner join flights to their booking count, revenue and min/max ticket price."""
    booking_totals = bookings.groupBy("flight_id").agg(
        *named_columns(
            total_bookings="count(*)",
            revenue="sum(ticket_price)",
            lowest_price="min(ticket_price)",
            highest_price="max(ticket_price)",
        )
    )
    return flights.join(booking_totals, "flight_id")


def join_flight_costs(
    flights: DataFrame, bookings: DataFrame, cost_model: CostModel = STANDARD_COSTS
) -> DataFrame:
    """Return operated flights that have bookings, with operating cost and profit added."""
    operated_flights = join_booking_totals(flights.filter(IS_OPERATED), bookings)
    cost = cost_model.operating_cost("distance", "total_bookings", "arr_delay_minutes")
    return with_columns(
        operated_flights,
        operating_cost=to_money(cost),
        profit=to_money(f"revenue - {cost}"),
    )


def flight_ledger(costed: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Return seats, load factor, revenue, cost and profit per flight.

    ``costed`` is the output of ``join_flight_costs``.
    """
    return with_aircraft(costed, aircraft).selectExpr(
        *(
            "flight_id",
            "flight_date",
            "reporting_airline",
            "tail_number",
            "origin",
            "dest",
        ),
        "seats",
        "total_bookings",
        f"{ratio('total_bookings', 'seats', 'decimal(14,4)')} AS load_factor",
        f"{to_money('revenue')} AS revenue",
        "operating_cost",
        "profit",
    )


def revenue_by_route(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Rank directional routes by ticket revenue."""
    return REVENUE_BY_ROUTE.over(ops_flights=flights, bookings=bookings)


def route_margins(costed: DataFrame) -> DataFrame:
    """Rank directional routes by profit margin, excluding flights with a null distance."""
    route_totals = (
        costed.filter("distance IS NOT NULL")
        .groupBy("origin", "dest")
        .agg(
            *named_columns(
                total_flights="count(*)",
                total_revenue=to_money("sum(revenue)"),
                total_profit=to_money("sum(profit)"),
                profit_margin=ratio("sum(profit)", "sum(revenue)", "decimal(18,4)"),
            )
        )
    )
    rank = "dense_rank() OVER (ORDER BY profit_margin DESC NULLS LAST)"
    return with_columns(
        route_totals, margin_rank=f"IF(profit_margin IS NULL, NULL, {rank})"
    )


def capacity_candidates(
    costed: DataFrame, aircraft: DataFrame, min_load_factor: float = 0.85
) -> DataFrame:
    """Return profitable routes with a load factor of at least ``min_load_factor``."""
    route_totals = (
        with_aircraft(costed.filter("distance IS NOT NULL"), aircraft)
        .groupBy("origin", "dest")
        .agg(
            *named_columns(
                total_flights="count(*)",
                total_bookings="sum(total_bookings)",
                total_seats="sum(seats)",
                weighted_load_factor_pct=percent("sum(total_bookings)", "sum(seats)"),
                total_profit=to_money("sum(profit)"),
            )
        )
    )
    meets_min_load = col("total_bookings") >= col("total_seats") * Decimal(
        str(min_load_factor)
    )
    return route_totals.filter(
        expr("total_profit > 0 AND total_seats > 0") & meets_min_load
    )


def route_ticket_prices(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Compute the average, minimum and maximum ticket price per directional route."""
    return (
        join_booking_totals(flights, bookings)
        .groupBy("origin", "dest")
        .agg(
            *named_columns(
                total_bookings="sum(total_bookings)",
                average_ticket_price=ratio(
                    "sum(revenue)", "sum(total_bookings)", PRICE_TYPE
                ),
                lowest_ticket_price="min(lowest_price)",
                highest_ticket_price="max(highest_price)",
            )
        )
    )


def revenue_by_month(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Aggregate ticket revenue by travel month, with the month-over-month change."""
    monthly_totals = (
        join_booking_totals(flights, bookings)
        .groupBy(*named_columns(month_start=truncate_to_month("flight_date")))
        .agg(
            *named_columns(
                total_bookings="sum(total_bookings)",
                total_revenue=to_money("sum(revenue)"),
            )
        )
    )
    with_prior_month = with_columns(
        monthly_totals, earlier=adjacent_month_value("total_revenue", -1)
    )
    return with_columns(
        with_prior_month,
        revenue_change=to_money("total_revenue - earlier"),
        revenue_change_pct=percent("total_revenue - earlier", "earlier"),
    ).drop("earlier")


def revenue_by_airport(
    flights: DataFrame, bookings: DataFrame, airports: DataFrame
) -> DataFrame:
    """Aggregate outbound and inbound bookings and revenue by airport.

    Airports missing from ``airports`` are kept with a null name.
    """
    unpivoted = join_booking_totals(flights, bookings).selectExpr(
        "stack(2, origin, 'outbound', dest, 'inbound') AS (airport_code, side)",
        "total_bookings",
        "revenue",
    )
    agg_exprs = {}
    for direction in ("outbound", "inbound"):
        agg_exprs[f"{direction}_bookings"] = (
            f"sum(IF(side = '{direction}', total_bookings, 0))"
        )
        agg_exprs[f"{direction}_revenue"] = to_money(
            f"sum(IF(side = '{direction}', revenue, 0))"
        )
    airport_totals = unpivoted.groupBy("airport_code").agg(*named_columns(**agg_exprs))
    enriched = airport_totals.join(airports, "airport_code", "left")
    return enriched.select("airport_code", "airport_name", *agg_exprs)


def revenue_by_ticket_class(
    bookings: DataFrame, ticket_classes: DataFrame
) -> DataFrame:
    """Aggregate bookings, revenue and revenue share by booked ticket class.

    Classes missing from ``ticket_classes`` are kept with a null name.
    """
    agg_exprs = {
        "total_bookings": "count(*)",
        "total_revenue": to_money("sum(ticket_price)"),
        "revenue_share_pct": percent(
            "sum(ticket_price)", "sum(sum(ticket_price)) OVER ()"
        ),
    }
    class_totals = bookings.groupBy("class_id").agg(*named_columns(**agg_exprs))
    return class_totals.join(ticket_classes, "class_id", "left").select(
        "class_id", "class_name", *agg_exprs
    )


def join_bookings_to_flights(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Inner join bookings to flights and add ``lead_days``, the days from booking to departure.

    Use this when per-flight aggregates are too coarse. Both join inputs come directly from a
    shuffle, so adaptive query execution (AQE) can split partitions skewed by a single flight.
    """
    return with_columns(
        bookings.join(flights, "flight_id"),
        lead_days="datediff(flight_date, booking_date)",
    )


def booking_curve(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Compute bookings, average price and cumulative booking share by class and lead time."""
    lead_time_totals = (
        join_bookings_to_flights(flights, bookings)
        .groupBy("class_id", "lead_days")
        .agg(
            *named_columns(
                total_bookings="count(*)",
                average_ticket_price=mean("ticket_price", PRICE_TYPE),
            )
        )
    )
    return with_columns(
        lead_time_totals,
        booked_share=fraction(
            "sum(total_bookings) OVER (PARTITION BY class_id ORDER BY lead_days DESC)",
            "sum(total_bookings) OVER (PARTITION BY class_id)",
        ),
    )
