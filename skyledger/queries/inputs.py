"""Input DataFrames shared by several queries.

They are not materialized, so that column pruning limits each query to the columns it needs.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.economics import flight_economics
from skyledger.operators.flights import commercial_flights
from skyledger.parallel import ensure_min_parallelism
from skyledger.sources.datasets import read_table


def read_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_table(spark, data_dir, "flight_extracts"))


def read_commercial(spark: SparkSession, data_dir: str) -> DataFrame:
    return commercial_flights(read_table(spark, data_dir, "flights"))


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_fare_sales")


def read_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_economics(
        read_commercial(spark, data_dir), read_sales(spark, data_dir)
    )
