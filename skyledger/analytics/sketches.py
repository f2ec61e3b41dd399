"""Approximate aggregations using mergeable sketches, with memory use independent of row count."""

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.analytics.revenue import join_bookings_to_flights
from skyledger.functions.expressions import with_columns, named_columns
from skyledger.operators.flights import AIRPORT_PAIR

# For a frequent-items sketch tracking n items, the count error is at most (this / n) * total rows.
_FREQUENT_ITEMS_ERROR = 2.625
_MAX_TRACKED_ITEMS = 1_000_000
_MERGE_GROUPS = 256


def approx_delay_percentiles(flights: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Estimate p50, p90 and p99 arrival delay per route, with rank error at most 1/accuracy."""
    route_delays = (
        flights.filter("origin_airport IS NOT NULL AND destination_airport IS NOT NULL")
        .filter("arrival_delay IS NOT NULL")
        .groupBy(*AIRPORT_PAIR)
        .agg(
            *named_columns(
                measured_flights="count(*)",
                delays=f"percentile_approx(arrival_delay, array(0.5, 0.9, 0.99), {accuracy})",
            )
        )
    )
    percentiles = {
        "p50_delay": "delays[0]",
        "p90_delay": "delays[1]",
        "p99_delay": "delays[2]",
    }
    return with_columns(route_delays, **percentiles).drop("delays")


def approx_route_customers(
    flights: DataFrame, bookings: DataFrame, standard_error: float = 0.02
) -> DataFrame:
    """Count bookings and approximate distinct customers per route.

    ``standard_error`` is the relative standard deviation of the distinct count.
    """
    return (
        join_bookings_to_flights(flights, bookings)
        .groupBy("origin", "dest")
        .agg(
            *named_columns(
                total_bookings="count(*)",
                approx_customers=f"approx_count_distinct(customer_id, {standard_error}D)",
            )
        )
    )


def approx_frequent_customers(
    bookings: DataFrame, min_share: float = 0.0005
) -> DataFrame:
    """Find all customers with at least ``min_share`` of bookings, using an approximate count.

    Runs in a single pass without shuffling by customer: each task builds a frequent-items sketch,
    and the sketches are merged in two stages. The sketch never undercounts and overcounts by at
    most ``min_share / 2`` of all bookings, so customers below that share are never returned.

    Raises ``ValueError`` if ``min_share`` is too small for the maximum sketch size. Use
    ``customer_lifetime_value`` for exact counts.
    """
    sketch_size = math.ceil(_FREQUENT_ITEMS_ERROR / (min_share / 2))
    if sketch_size > _MAX_TRACKED_ITEMS:
        raise ValueError(f"no sketch can track a share as small as {min_share}")
    counts = _estimate_customer_counts(bookings, sketch_size)
    heavy_hitters = counts.filter(
        col("count") >= col("total") * Decimal(str(min_share))
    )
    return heavy_hitters.selectExpr("item AS customer_id", "count AS approx_bookings")


def _estimate_customer_counts(bookings: DataFrame, sketch_size: int) -> DataFrame:
    partial_sketches = (
        with_columns(bookings, merge_group=f"spark_partition_id() % {_MERGE_GROUPS}")
        .groupBy("merge_group")
        .agg(
            *named_columns(
                sketch=f"approx_top_k_accumulate(customer_id, {sketch_size})",
                total="count(*)",
            )
        )
    )
    merged = partial_sketches.groupBy(*named_columns(everyone="true")).agg(
        *named_columns(
            sketch=f"approx_top_k_combine(sketch, {sketch_size})", total="sum(total)"
        )
    )
    return merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {sketch_size}))", "total"
    )
