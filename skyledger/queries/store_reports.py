"""Revenue, customer, fleet and punctuality reports over the booking tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import customers, fleet, punctuality, revenue
from skyledger.analytics.views import View, publish_views
from skyledger.operators.dimensions import with_aircraft
from skyledger.sources.datasets import read_table, read_tables, table_path


def flight_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, load factor, cost and profit for each operated flight with bookings."""
    aircraft = read_table(spark, data_dir, "aircraft")
    return revenue.flight_ledger(_read_costed_flights(spark, data_dir), aircraft)


def revenue_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes by ticket revenue and publish the ``vw_revenue_by_route`` view."""
    _publish_view(spark, data_dir, revenue.REVENUE_BY_ROUTE)
    return revenue.revenue_by_route(
        *read_tables(spark, data_dir, "ops_flights", "bookings")
    )


def route_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes by profit margin."""
    return revenue.route_margins(_read_costed_flights(spark, data_dir))


def route_ticket_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average ticket price and price range for each route."""
    return revenue.route_ticket_prices(
        *read_tables(spark, data_dir, "ops_flights", "bookings")
    )


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket revenue by travel month, with the month-over-month change."""
    return revenue.revenue_by_month(
        *read_tables(spark, data_dir, "ops_flights", "bookings")
    )


def revenue_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outbound and inbound ticket revenue for each airport."""
    *fact_tables, airport_source = read_tables(
        spark, data_dir, "ops_flights", "bookings", "airport_source"
    )
    airports = airport_source.selectExpr("code AS airport_code", "name AS airport_name")
    return revenue.revenue_by_airport(*fact_tables, airports)


def revenue_by_ticket_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings, revenue and revenue share for each ticket class."""
    tables = read_tables(spark, data_dir, "bookings", "ticket_classes")
    return revenue.revenue_by_ticket_class(*tables)


def capacity_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profitable routes with a high load factor."""
    aircraft = read_table(spark, data_dir, "aircraft")
    return revenue.capacity_candidates(_read_costed_flights(spark, data_dir), aircraft)


def booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking volume and prices by lead time for each ticket class."""
    return revenue.booking_curve(
        *read_tables(spark, data_dir, "ops_flights", "bookings")
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings, spend and active period per customer, and publish ``vw_customer_ltv``."""
    _publish_view(spark, data_dir, customers.CUSTOMER_LIFETIME_VALUE)
    return customers.customer_lifetime_value(
        *read_tables(spark, data_dir, "customers", "bookings")
    )


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who booked at least two distinct flights."""
    return customers.repeat_customers(read_table(spark, data_dir, "bookings"))


def loyalty_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member count, buyer count and spend for each loyalty tier."""
    return customers.loyalty_spending(
        *read_tables(spark, data_dir, "customers", "bookings")
    )


def flight_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's bookable seats: the aircraft's capacity, or 150 if unknown."""
    flights = with_aircraft(*read_tables(spark, data_dir, "ops_flights", "aircraft"))
    return flights.select("flight_id", "flight_date", "distance", "cancelled", "seats")


def aircraft_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return air hours and active days for each aircraft."""
    return fleet.aircraft_utilization(read_table(spark, data_dir, "ops_flights"))


def flights_per_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operated flight count and miles flown for each aircraft."""
    return fleet.flights_per_aircraft(read_table(spark, data_dir, "ops_flights"))


def aircraft_model_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank aircraft models by the profit of their booked flights."""
    aircraft = read_table(spark, data_dir, "aircraft")
    return fleet.aircraft_model_profit(_read_costed_flights(spark, data_dir), aircraft)


def cost_per_seat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operating cost per available seat for each aircraft with booked flights."""
    aircraft = read_table(spark, data_dir, "aircraft")
    return fleet.cost_per_seat(_read_costed_flights(spark, data_dir), aircraft)


def delay_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average departure and arrival delay for each airport."""
    return punctuality.delay_by_airport(read_table(spark, data_dir, "ops_flights"))


def delay_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average delays and late rate for each airline."""
    return punctuality.delay_by_airline(read_table(spark, data_dir, "ops_flights"))


def worst_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 routes with the highest late arrival rate."""
    return punctuality.worst_routes(read_table(spark, data_dir, "ops_flights"))


def delay_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly operations with adjacent months and publish ``vw_monthly_ops_summary``."""
    _publish_view(spark, data_dir, punctuality.MONTHLY_OPS_SUMMARY)
    return punctuality.delay_trends(read_table(spark, data_dir, "ops_flights"))


def cancellation_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departure airports by cancellation rate."""
    return punctuality.cancellation_hotspots(read_table(spark, data_dir, "ops_flights"))


def underperforming_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departure airports that are less punctual than the network in most months."""
    return punctuality.underperforming_airports(
        read_table(spark, data_dir, "ops_flights")
    )


def improvement_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank (departure airport, airline) pairs by delay cost."""
    return punctuality.improvement_priorities(
        read_table(spark, data_dir, "ops_flights")
    )


def _read_costed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.join_flight_costs(
        *read_tables(spark, data_dir, "ops_flights", "bookings")
    )


def _publish_view(spark: SparkSession, data_dir: str, view: View) -> None:
    table_names = ("ops_flights", "bookings", "customers")
    publish_views(
        spark, [view], {name: table_path(data_dir, name) for name in table_names}
    )
