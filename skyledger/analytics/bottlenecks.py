"""Departure delays by airport and time, computed from the mart's flight table."""

from pyspark.sql import DataFrame

from skyledger.functions.arithmetic import fraction
from skyledger.functions.expressions import with_columns, named_columns
from skyledger.functions.flights import IS_OPERATED, hour_of, is_late

_IS_LATE = is_late("departure_delay")


def departure_hour_bottlenecks(flights: DataFrame) -> DataFrame:
    """Rank each airport's scheduled departure hours by late rate, with the exact median delay.

    The median is computed from a delay histogram to avoid shuffling all of a hub's flights into
    a single task.
    """
    keys = ["origin_airport", "departure_hour"]
    histogram = (
        with_columns(flights, departure_hour=hour_of("scheduled_departure_time"))
        .filter("origin_airport IS NOT NULL AND departure_delay IS NOT NULL")
        .filter(f"{IS_OPERATED} AND departure_hour BETWEEN 0 AND 23")
        .groupBy(*keys, "departure_delay")
        .agg(*named_columns(flights="count(*)"))
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    cumulative_counts = with_columns(
        histogram,
        so_far=f"sum(flights) OVER ({partition_clause} ORDER BY departure_delay)",
        in_all=f"sum(flights) OVER ({partition_clause})",
    )
    lower_median = "min(departure_delay) FILTER (WHERE 2 * so_far >= in_all)"
    upper_median = "min(departure_delay) FILTER (WHERE 2 * so_far > in_all)"
    hourly_stats = cumulative_counts.groupBy(*keys).agg(
        *named_columns(
            departures="sum(flights)",
            late_rate=fraction(f"sum(IF({_IS_LATE}, flights, 0))", "sum(flights)"),
            median_delay=fraction(f"{lower_median} + {upper_median}", "2"),
        )
    )
    return with_columns(
        hourly_stats,
        hour_rank="rank() OVER (PARTITION BY origin_airport ORDER BY late_rate DESC)",
    )


def rolling_airport_delays(flights: DataFrame) -> DataFrame:
    """Count late departures per airport, daily and over a trailing window of 7 calendar days."""
    daily_counts = (
        flights.filter("flight_date IS NOT NULL AND origin_airport IS NOT NULL")
        .filter("departure_delay IS NOT NULL")
        .groupBy("origin_airport", "flight_date")
        .agg(
            *named_columns(
                departures="count(*)", late_departures=f"count_if({_IS_LATE})"
            )
        )
    )
    window_7d = "OVER (PARTITION BY origin_airport ORDER BY unix_date(flight_date) RANGE 6 PRECEDING)"
    rolling_counts = with_columns(
        daily_counts,
        departures_7d=f"sum(departures) {window_7d}",
        late_departures_7d=f"sum(late_departures) {window_7d}",
    )
    return with_columns(
        rolling_counts, late_rate_7d=fraction("late_departures_7d", "departures_7d")
    )
