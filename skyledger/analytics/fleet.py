"""Aircraft utilization, cost and profit reports."""

from pyspark.sql import DataFrame, GroupedData

from skyledger.functions.arithmetic import MONEY_TYPE, fraction, to_money, ratio
from skyledger.functions.expressions import with_columns, named_columns
from skyledger.functions.flights import IS_OPERATED
from skyledger.operators.dimensions import with_aircraft


def aircraft_utilization(flights: DataFrame) -> DataFrame:
    """Return air hours, active days and hours per active day for each tail number."""
    tail_stats = _group_operated_by_tail(flights).agg(
        *named_columns(
            air_hours=fraction("sum(air_time)", "60"),
            active_days="count(DISTINCT flight_date)",
        )
    )
    return with_columns(
        tail_stats, hours_per_active_day=fraction("air_hours", "active_days")
    )


def flights_per_aircraft(flights: DataFrame) -> DataFrame:
    """Return the operated flight count and total miles for each tail number."""
    return _group_operated_by_tail(flights).agg(
        *named_columns(
            operated_flights="count(*)",
            total_miles="CAST(sum(distance) AS decimal(18,1))",
        )
    )


def cost_per_seat(costed: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Return operating cost per available seat by tail number, for flights of known distance."""
    return _group_operated_by_tail(
        with_aircraft(costed.filter("distance IS NOT NULL"), aircraft)
    ).agg(
        *named_columns(
            total_flights="count(*)",
            total_seats="sum(seats)",
            total_operating_cost=to_money("sum(operating_cost)"),
            cost_per_seat=ratio("sum(operating_cost)", "sum(seats)"),
        )
    )


def aircraft_model_profit(costed: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Rank aircraft models by profit. Aircraft with a null model are grouped by seat count."""
    model_stats = (
        with_aircraft(costed.filter("distance IS NOT NULL"), aircraft)
        .groupBy(*named_columns(model_label="coalesce(model, concat(seats, ' seats'))"))
        .agg(
            *named_columns(
                total_flights="count(*)",
                total_revenue=to_money("sum(revenue)"),
                total_profit=to_money("sum(profit)"),
                profit_per_flight=ratio("sum(profit)", "count(*)", MONEY_TYPE),
            )
        )
    )
    return with_columns(
        model_stats, profit_rank="rank() OVER (ORDER BY total_profit DESC)"
    )


def _group_operated_by_tail(flights: DataFrame) -> GroupedData:
    return flights.filter(f"tail_number IS NOT NULL AND {IS_OPERATED}").groupBy(
        "tail_number"
    )
