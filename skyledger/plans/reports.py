"""Registries of the standard mart and booking store reports, with each report's input tables."""

from pyspark.sql import DataFrame

from skyledger.analytics import customers, fleet, profitability, punctuality, revenue
from skyledger.plans.mart import Mart
from skyledger.plans.store import Store

MART_REPORTS = {
    report.__name__: (report, inputs)
    for report, *inputs in (
        (profitability.executive_kpis, "economics"),
        (profitability.most_profitable_routes, "economics"),
        (profitability.least_profitable_routes, "economics"),
        (profitability.unreliable_revenue_routes, "economics"),
        (profitability.route_revenue_efficiency, "economics"),
        (profitability.route_performance, "economics"),
        (profitability.route_break_even, "economics"),
        (profitability.carrier_performance, "economics"),
        (profitability.monthly_performance, "economics"),
        (profitability.weekday_performance, "economics"),
        (profitability.delay_impact, "economics"),
        (profitability.distance_band_performance, "economics"),
        (profitability.dashboard_slices, "economics"),
        (profitability.fare_class_performance, "sales"),
    )
}

STORE_REPORTS = {
    report.__name__: (report, inputs)
    for report, *inputs in (
        (revenue.flight_ledger, "costed", "aircraft"),
        (revenue.revenue_by_route, "ops_flights", "bookings"),
        (revenue.route_margins, "costed"),
        (revenue.route_ticket_prices, "ops_flights", "bookings"),
        (revenue.revenue_by_month, "ops_flights", "bookings"),
        (revenue.revenue_by_airport, "ops_flights", "bookings", "airports"),
        (revenue.revenue_by_ticket_class, "bookings", "ticket_classes"),
        (revenue.capacity_candidates, "costed", "aircraft"),
        (revenue.booking_curve, "ops_flights", "bookings"),
        (punctuality.delay_by_airport, "ops_flights"),
        (punctuality.delay_by_airline, "ops_flights"),
        (punctuality.worst_routes, "ops_flights"),
        (punctuality.delay_trends, "ops_flights"),
        (punctuality.cancellation_hotspots, "ops_flights"),
        (punctuality.underperforming_airports, "ops_flights"),
        (punctuality.improvement_priorities, "ops_flights"),
        (fleet.aircraft_utilization, "ops_flights"),
        (fleet.flights_per_aircraft, "ops_flights"),
        (fleet.aircraft_model_profit, "costed", "aircraft"),
        (fleet.cost_per_seat, "costed", "aircraft"),
        (customers.customer_lifetime_value, "customers", "bookings"),
        (customers.repeat_customers, "bookings"),
        (customers.loyalty_spending, "customers", "bookings"),
    )
}


def run_mart_report(mart: Mart, name: str) -> DataFrame:
    """Run one of ``MART_REPORTS`` over the stored tables."""
    report, inputs = MART_REPORTS[name]
    tables = {"economics": mart.economics, "sales": mart.sales}
    return report(*(tables[table_name].read() for table_name in inputs))


def run_store_report(store: Store, name: str) -> DataFrame:
    """Run one of ``STORE_REPORTS`` over the stored tables."""

    def read_input(table_name: str) -> DataFrame:
        if table_name == "costed":
            return revenue.join_flight_costs(
                read_input("ops_flights"), read_input("bookings")
            )
        return store.main_tables[table_name].read()

    report, inputs = STORE_REPORTS[name]
    return report(*map(read_input, inputs))
