"""Same-day reachability of airports from the busiest origin airport."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from skyledger.functions.expressions import named_columns
from skyledger.functions.flights import (
    IS_COMPLETED,
    to_clock_time,
    is_clock_time,
    minute_of_day,
)
from skyledger.sources.scratch import materialize, superseding

_ARRIVAL_KEYS = ["flight_date", "airport_code"]


def earliest_arrivals_from_hub(
    flights: DataFrame, connection_minutes: int = 45
) -> DataFrame:
    """Return the earliest arrival and fewest legs per day and airport reachable from the hub.

    Runs a breadth-first search over all days at once, adding one leg per join. The frontier holds
    only airports whose arrival time improved in the previous iteration. The search terminates
    because every leg has a positive duration and must arrive on the same day.
    """
    legs = materialize(_build_timetable(flights))
    hub = _find_busiest_origin(legs)
    onward_legs = legs.filter(col("dest") != hub)
    best_arrivals = _aggregate_best_arrivals(
        _legs_to_arrivals(onward_legs.filter(col("origin") == hub), 1)
    )
    with superseding() as checkpoint:
        for leg_count in count(2):
            frontier = best_arrivals.filter("improved").selectExpr(
                "flight_date",
                "airport_code AS origin",
                f"arrives + {connection_minutes} AS ready",
            )
            min_ready_time = frontier.agg(F.min("ready")).first()[0]
            if min_ready_time is None:
                break
            candidate_legs = onward_legs.filter(col("departs") >= min_ready_time)
            connecting_legs = candidate_legs.join(
                frontier, ["flight_date", "origin"]
            ).filter("departs >= ready")
            previous_best = best_arrivals.withColumn("improved", lit(False))
            best_arrivals = checkpoint(
                _aggregate_best_arrivals(
                    previous_best.unionByName(
                        _legs_to_arrivals(connecting_legs, leg_count)
                    )
                )
            )
        arrival_cols = named_columns(earliest_arrival=to_clock_time("arrives"))
        hub_col = lit(hub).cast("string").alias("hub")
        return materialize(
            best_arrivals.select(*_ARRIVAL_KEYS, hub_col, *arrival_cols, "fewest_legs")
        )


def _build_timetable(flights: DataFrame) -> DataFrame:
    """Aggregate flights by date, route and departure minute, keeping the earliest arrival."""
    departure_col = "scheduled_departure_time"
    arrival_col = "scheduled_arrival_time"
    return (
        flights.filter(f"{IS_COMPLETED} AND flight_date IS NOT NULL")
        .filter("origin_airport IS NOT NULL AND destination_airport IS NOT NULL")
        .filter(
            f"{is_clock_time(departure_col)} AND {is_clock_time(arrival_col)} AND {arrival_col} > {departure_col}"
        )
        .groupBy(
            "flight_date",
            *named_columns(
                origin="origin_airport",
                dest="destination_airport",
                departs=minute_of_day(departure_col),
            ),
        )
        .agg(
            *named_columns(
                arrives=minute_of_day(f"min({arrival_col})"), flights="count(*)"
            )
        )
    )


def _find_busiest_origin(legs: DataFrame) -> str | None:
    origin_counts = legs.groupBy("origin").agg(*named_columns(flights="sum(flights)"))
    busiest = origin_counts.orderBy(desc("flights"), "origin").first()
    return busiest.origin if busiest else None


def _legs_to_arrivals(legs: DataFrame, leg_count: int) -> DataFrame:
    return legs.selectExpr(
        "flight_date",
        "dest AS airport_code",
        "arrives",
        f"{leg_count} AS fewest_legs",
        "true AS improved",
    )


def _aggregate_best_arrivals(arrivals: DataFrame) -> DataFrame:
    previous_earliest = "min(arrives) FILTER (WHERE NOT improved)"
    return arrivals.groupBy(*_ARRIVAL_KEYS).agg(
        *named_columns(
            arrives="min(arrives)",
            fewest_legs="min(fewest_legs)",
            improved=f"min(arrives) IS DISTINCT FROM {previous_earliest}",
        )
    )
