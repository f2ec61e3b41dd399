"""Compute revenue, estimated cost and profit for each commercial flight."""

from pyspark.sql import DataFrame

from skyledger import schemas
from skyledger.functions.arithmetic import ratio, sum_in_cents
from skyledger.functions.costs import STANDARD_COSTS, CostModel
from skyledger.functions.expressions import with_columns, named_columns
from skyledger.functions.flights import CALENDAR_FIELDS, DELAY_FLAGS, ROUTE_FIELD


def aggregate_sales_by_flight(sales: DataFrame) -> DataFrame:
    """Aggregate sales per flight. Seat capacity uses max because each fare class row repeats it."""
    return sales.groupBy("flight_id").agg(
        *named_columns(
            seat_capacity="max(seat_capacity)",
            passengers="sum(passengers)",
            revenue=sum_in_cents("ticket_revenue"),
        )
    )


def flight_economics(
    commercial_flights: DataFrame,
    sales: DataFrame,
    cost_model: CostModel = STANDARD_COSTS,
) -> DataFrame:
    """Return one economics record for each flight that has sales.

    Sales are aggregated per flight first, so the join key is unique on both sides. Flights with a
    null distance have revenue, but null cost and profit.
    """
    flights_with_cost = with_columns(
        commercial_flights.join(aggregate_sales_by_flight(sales), "flight_id"),
        cost=cost_model.operating_cost("distance", "passengers", "arrival_delay"),
    )
    return with_columns(
        flights_with_cost,
        **CALENDAR_FIELDS,
        **ROUTE_FIELD,
        **DELAY_FLAGS,
        ticket_revenue="try_cast(revenue AS decimal(14,2))",
        revenue_per_passenger=ratio("revenue", "passengers"),
        load_factor=ratio("passengers", "seat_capacity", "decimal(10,4)"),
        estimated_operating_cost="try_cast(cost AS decimal(14,2))",
        estimated_profit="try_cast(revenue - cost AS decimal(14,2))",
        profit_margin=ratio("revenue - cost", "revenue", "decimal(10,4)"),
        revenue_per_mile=ratio("revenue", "distance", "decimal(12,4)"),
        revenue_per_available_seat_mile=ratio(
            "revenue", "seat_capacity * distance", "decimal(12,4)"
        ),
    ).selectExpr(*schemas.FLIGHT_ECONOMICS.names)
