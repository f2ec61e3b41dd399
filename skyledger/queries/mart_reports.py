"""Profitability reports over the flights and fare sales in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import profitability
from skyledger.operators import flights
from skyledger.queries.inputs import read_economics, read_sales
from skyledger.sources.datasets import read_table


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top routes by completed flights, which define the commercial subset."""
    return flights.rank_top_routes(read_table(spark, data_dir, "flights"))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall commercial and operational KPIs."""
    return profitability.executive_kpis(read_economics(spark, data_dir))


def most_profitable_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most profitable high-volume routes."""
    return profitability.most_profitable_routes(read_economics(spark, data_dir))


def least_profitable_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 least profitable high-volume routes."""
    return profitability.least_profitable_routes(read_economics(spark, data_dir))


def unreliable_revenue_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 high-volume routes by revenue with a late-arrival rate of at least 20%."""
    return profitability.unreliable_revenue_routes(read_economics(spark, data_dir))


def route_revenue_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 high-volume routes by revenue per available seat mile (RASM)."""
    return profitability.route_revenue_efficiency(read_economics(spark, data_dir))


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return capacity, profit, unit revenue and delay metrics per commercial route."""
    return profitability.route_performance(read_economics(spark, data_dir))


def route_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and break-even load factor per commercial route."""
    return profitability.route_break_even(read_economics(spark, data_dir))


def carrier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare carriers on volume, profit, yield and on-time performance."""
    return profitability.carrier_performance(read_economics(spark, data_dir))


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate performance metrics by month of the year."""
    return profitability.monthly_performance(read_economics(spark, data_dir))


def weekday_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate performance metrics by day of the week."""
    return profitability.weekday_performance(read_economics(spark, data_dir))


def delay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cost and profit by arrival delay severity."""
    return profitability.delay_impact(read_economics(spark, data_dir))


def distance_band_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate performance metrics by distance band."""
    return profitability.distance_band_performance(read_economics(spark, data_dir))


def fare_class_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passenger and revenue mix by fare class."""
    return profitability.fare_class_performance(read_sales(spark, data_dir))


def dashboard_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard metrics for every combination of the carrier, month and route filters."""
    return profitability.dashboard_slices(read_economics(spark, data_dir))
