"""Network delay and airport connectivity reports over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import bottlenecks, connections, delay_chains, hubs
from skyledger.sources.datasets import read_table


def departure_hour_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the delay-prone departure hours at each airport."""
    return bottlenecks.departure_hour_bottlenecks(
        read_table(spark, data_dir, "flights")
    )


def rolling_airport_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily late departures per airport, smoothed over a seven-day rolling window."""
    return bottlenecks.rolling_airport_delays(read_table(spark, data_dir, "flights"))


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the flights whose delay propagated to later legs of the same aircraft."""
    return delay_chains.knock_on_delay_chains(
        read_table(spark, data_dir, "ops_flights")
    )


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by their centrality in the route network."""
    return hubs.airport_hub_rank(read_table(spark, data_dir, "flights"))


def earliest_arrivals_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest arrival and minimum leg count from the hub, per airport and day."""
    return connections.earliest_arrivals_from_hub(
        read_table(spark, data_dir, "flights")
    )
