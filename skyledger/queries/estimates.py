"""Approximate aggregates, forecasts and segmentation over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import sketches
from skyledger.models import fares, forecasts, segments
from skyledger.sources.datasets import read_table, read_tables


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate arrival delay percentiles per route."""
    return sketches.approx_delay_percentiles(read_table(spark, data_dir, "flights"))


def approx_route_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct customer count per route."""
    return sketches.approx_route_customers(
        *read_tables(spark, data_dir, "ops_flights", "bookings")
    )


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers with a disproportionate share of all bookings (heavy hitters)."""
    return sketches.approx_frequent_customers(read_table(spark, data_dir, "bookings"))


def late_arrival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the late-arrival probability of later flights, training on earlier flights."""
    return forecasts.late_arrival_probabilities(read_table(spark, data_dir, "flights"))


def load_factor_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the load factor of later flights from earlier sales."""
    tables = read_tables(spark, data_dir, "flights", "flight_fare_sales")
    return forecasts.load_factor_forecast(*tables)


def fare_distance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model ticket price as a function of distance and lead time, per ticket class."""
    tables = read_tables(spark, data_dir, "ops_flights", "bookings", "ticket_classes")
    return fares.fare_distance_model(*tables)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers with bookings into four segments by recency, frequency and spend (RFM)."""
    return segments.customer_segments(
        *read_tables(spark, data_dir, "customers", "bookings")
    )
