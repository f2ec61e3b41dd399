"""Streaming jobs that run until all available input in a data directory is processed."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.datasets import read_table, read_tables, stream_table
from skyledger.sources.scratch import create_scratch_dir
from skyledger.streaming.batches import await_streams
from skyledger.streaming.bookings import FlightOccupancyStream, RouteRevenueStream
from skyledger.streaming.flights import (
    DailyCarrierDelaysStream,
    StagedFlightsDedupStream,
    MonthlyFlightsStream,
)


def stream_monthly_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all monthly files and return monthly operations per airline."""
    job = MonthlyFlightsStream(spark, create_scratch_dir(spark).path)
    await_streams(*job.start(stream_table(spark, data_dir, "monthly_files")))
    return job.result.read()


def stream_daily_carrier_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all extract records and return daily on-time performance per carrier."""
    job = DailyCarrierDelaysStream(spark, create_scratch_dir(spark).path)
    await_streams(*job.start(stream_table(spark, data_dir, "flight_extracts")))
    return job.result.read()


def stream_distinct_staged_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged flights and return the deduplicated output."""
    job = StagedFlightsDedupStream(spark, create_scratch_dir(spark).path)
    await_streams(*job.start(stream_table(spark, data_dir, "staging_flights")))
    return job.result.read()


def stream_route_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all bookings and return weekly ticket sales per route."""
    job = RouteRevenueStream(
        read_table(spark, data_dir, "ops_flights"), create_scratch_dir(spark).path
    )
    await_streams(*job.start(stream_table(spark, data_dir, "bookings")))
    return job.result.read()


def stream_flight_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all bookings and return the seats sold per flight."""
    lookup_tables = read_tables(spark, data_dir, "ops_flights", "aircraft")
    job = FlightOccupancyStream(*lookup_tables, create_scratch_dir(spark).path)
    await_streams(*job.start(stream_table(spark, data_dir, "bookings")))
    return job.current().drop("flight_date")
