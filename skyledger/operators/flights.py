"""Build the flights table with surrogate keys and select its commercial subset."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from skyledger import schemas
from skyledger.functions.expressions import asc_nulls_last, with_columns, named_columns
from skyledger.functions.flights import CALENDAR_FIELDS, IS_COMPLETED
from skyledger.operators.joins import broadcast_if_small
from skyledger.operators.numbering import (
    get_top_n_rows,
    add_row_number,
    estimate_range_partitions,
    add_duplicate_index,
)

AIRPORT_PAIR = ["origin_airport", "destination_airport"]

_SCHEDULE_SORT_COLUMNS = [
    "flight_date",
    "carrier_code",
    "flight_number",
    *AIRPORT_PAIR,
    "scheduled_departure_time",
]


@dataclass(frozen=True)
class CommercialScope:
    """The carriers, date range (``end`` exclusive) and top route count of the commercial subset."""

    carriers: tuple[str, ...] = ("AA", "DL", "UA")
    start: date = date(2024, 1, 1)
    end: date = date(2025, 1, 1)
    routes: int = 130


DEFAULT_COMMERCIAL_SCOPE = CommercialScope()


def assign_flight_ids(staging: DataFrame, above: int = 0) -> DataFrame:
    """Assign sequential IDs from ``above`` + 1 in schedule order, and add calendar columns.

    The remaining columns break ties, so IDs do not depend on input order or partitioning.
    """
    # Duplicate rows compress so well that sizing range partitions by bytes would skew them onto one task.
    sort_columns = [*_add_tiebreaker_columns(*_SCHEDULE_SORT_COLUMNS), "copy"]
    numbered = add_row_number(
        add_duplicate_index(staging, "copy"),
        sort_columns,
        "flight_id",
        estimate_range_partitions(staging),
    )
    flights = with_columns(
        numbered, flight_id=f"flight_id + {above}", **CALENDAR_FIELDS
    )
    return flights.selectExpr(*schemas.KEYED_FLIGHTS.names)


def preview_staging(staging: DataFrame, limit: int = 25) -> DataFrame:
    """Return the first ``limit`` cleaned records, ordered by date, carrier and flight number."""
    return _get_top_n_records(
        staging, _SCHEDULE_SORT_COLUMNS[:3], limit, "row_position"
    )


def preview_flights(staging: DataFrame, limit: int = 25) -> DataFrame:
    """Preview the main columns of the first ``assign_flight_ids`` rows without numbering all rows."""
    id_columns = [
        "flight_id",
        "flight_date",
        "carrier_code",
        "flight_number",
        *AIRPORT_PAIR,
        "route",
    ]
    status_columns = ["departure_delay", "arrival_delay", "cancelled", "diverted"]
    preview = _get_top_n_records(
        staging, _SCHEDULE_SORT_COLUMNS, limit, "flight_id"
    ).select(*id_columns, *status_columns)
    return with_columns(preview, flight_id="bigint(flight_id)", **CALENDAR_FIELDS)


def filter_completed_flights(
    flights: DataFrame, scope: CommercialScope = DEFAULT_COMMERCIAL_SCOPE
) -> DataFrame:
    """Return the in-scope flights that are known to be neither cancelled nor diverted."""
    return flights.filter(
        col("carrier_code").isin(*scope.carriers)
        & expr(
            f"flight_date >= DATE '{scope.start}' AND flight_date < DATE '{scope.end}'"
        )
        & expr(IS_COMPLETED)
    )


def rank_top_routes(
    flights: DataFrame, scope: CommercialScope = DEFAULT_COMMERCIAL_SCOPE
) -> DataFrame:
    """Rank the top directional routes by completed flight count, breaking ties by airport code."""
    route_counts = (
        filter_completed_flights(flights, scope)
        .groupBy(*AIRPORT_PAIR)
        .agg(*named_columns(annual_flights="count(*)"))
    )
    sort_columns = [desc("annual_flights"), *asc_nulls_last(*AIRPORT_PAIR)]
    return get_top_n_rows(route_counts, sort_columns, scope.routes, "route_rank")


def commercial_flights(
    flights: DataFrame, scope: CommercialScope = DEFAULT_COMMERCIAL_SCOPE
) -> DataFrame:
    """Return the completed flights on the scope's top routes, preserving all columns.

    The route list is broadcast when small, which avoids a skewed shuffle even if one route has a
    third of all flights.
    """
    routes = broadcast_if_small(
        rank_top_routes(flights, scope).select(*AIRPORT_PAIR), scope.routes
    )
    top_route_flights = filter_completed_flights(flights, scope).join(
        routes, AIRPORT_PAIR, "left_semi"
    )
    return top_route_flights.select(*flights.columns)


def _get_top_n_records(
    staging: DataFrame, sort_columns: list[str], limit: int, rank_column: str
) -> DataFrame:
    """Return the first ``limit`` records, using a date cutoff to avoid reading later rows in full."""
    sort_date = coalesce("flight_date", lit(date.max))
    cutoff_date = (
        staging.select(sort_date.alias("day"))
        .orderBy("day")
        .limit(limit)
        .agg(F.max("day"))
    )
    candidates = staging.filter(sort_date <= cutoff_date.scalar())
    return get_top_n_rows(
        candidates,
        asc_nulls_last(*_add_tiebreaker_columns(*sort_columns)),
        limit,
        rank_column,
    )


def _add_tiebreaker_columns(*sort_columns: str) -> list[str]:
    return [
        *sort_columns,
        *(name for name in schemas.FLIGHT_RECORD.names if name not in sort_columns),
    ]
