"""Concurrency and parallelism helpers for when a single Spark job would underutilize the cluster."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent actions concurrently and return their results in order.

    Actions inherit the caller's job group and scratch scope. If one fails, the exception is raised
    only after the others have finished.
    """
    with ThreadPoolExecutor(len(actions)) as executor:
        futures = [
            executor.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]


def get_total_cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file scan only if it has too few splits for expensive per-row processing."""
    total_cores = get_total_cores(df.sparkSession)
    return (
        df.repartition(total_cores)
        if 2 * df.rdd.getNumPartitions() <= total_cores
        else df
    )
