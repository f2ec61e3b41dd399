"""Measure definitions shared by all reports and views of the mart."""

from collections.abc import Iterable

from skyledger.functions.arithmetic import mean, to_money, percent, ratio

# Aggregates over flight economics records, or over fare sales where the columns exist there.
MEASURES = {
    "total_flights": "count(*)",
    "total_passengers": "sum(passengers)",
    "total_seat_capacity": "sum(seat_capacity)",
    "total_revenue": to_money("sum(ticket_revenue)"),
    "total_operating_cost": to_money("sum(estimated_operating_cost)"),
    "total_profit": to_money("sum(estimated_profit)"),
    "profit_margin_pct": percent("sum(estimated_profit)", "sum(ticket_revenue)"),
    "weighted_load_factor_pct": percent("sum(passengers)", "sum(seat_capacity)"),
    "weighted_revenue_per_passenger": ratio("sum(ticket_revenue)", "sum(passengers)"),
    "average_revenue_per_passenger": mean("revenue_per_passenger"),
    "route_rasm": ratio(
        "sum(ticket_revenue)", "sum(seat_capacity * distance)", "decimal(14,4)"
    ),
    "average_distance": mean("distance"),
    "average_revenue_per_flight": mean("ticket_revenue"),
    "average_operating_cost": mean("estimated_operating_cost"),
    "average_profit_per_flight": mean("estimated_profit"),
    "average_arrival_delay": mean("arrival_delay"),
    "average_departure_delay": mean("departure_delay"),
    "late_arrivals": "count_if(is_arrival_delayed_15)",
    "arrival_delay_rate_pct": percent("count_if(is_arrival_delayed_15)", "count(*)"),
    "departure_delay_rate_pct": percent(
        "count_if(is_departure_delayed_15)", "count(*)"
    ),
    "weighted_average_fare": ratio("sum(ticket_revenue)", "sum(passengers)"),
    # The denominator is total aircraft capacity, so the classes sum to the flight's load factor.
    "fare_class_load_factor_pct": percent("sum(passengers)", "sum(seat_capacity)"),
    "passenger_share_pct": percent("sum(passengers)", "sum(sum(passengers)) OVER ()"),
    "revenue_share_pct": percent(
        "sum(ticket_revenue)", "sum(sum(ticket_revenue)) OVER ()"
    ),
}

# Measures included in every overview report.
CORE_MEASURES = (
    "total_flights",
    "total_passengers",
    "total_revenue",
    "total_operating_cost",
    "total_profit",
    "profit_margin_pct",
    "weighted_load_factor_pct",
    "average_arrival_delay",
    "arrival_delay_rate_pct",
)


def measures(names: Iterable[str]) -> dict[str, str]:
    """Return the SQL expressions for the named measures, in the given order."""
    return {name: MEASURES[name] for name in names}
