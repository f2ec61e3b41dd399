"""Streaming jobs that join bookings to the stored flights.

Each micro-batch is aggregated by flight before the join, so a popular flight does not cause skew.
"""

import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from decimal import Decimal
from os import PathLike

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DecimalType

from skyledger import schemas
from skyledger.functions.arithmetic import to_money
from skyledger.functions.expressions import with_columns, named_columns
from skyledger.functions.flights import IS_OPERATED
from skyledger.operators.dimensions import with_aircraft
from skyledger.operators.joins import broadcast_if_small
from skyledger.parallel import run_concurrently
from skyledger.schemas import BIGINT, BOOLEAN, DATE, INT, STRING, schema
from skyledger.sources.locations import Location
from skyledger.sources.scratch import materialize, scratch_scope
from skyledger.sources.tables import AppendTable, Table
from skyledger.streaming.batches import start_foreach_batch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WEEKLY_ROUTE_REVENUE_SCHEMA = schema(
    week_start=DATE,
    origin=STRING,
    dest=STRING,
    total_bookings=BIGINT,
    total_revenue=DecimalType(20, 2),
)

_DAILY_SALES_STATE_SCHEMA = "days array<int>, sold array<bigint>"

_FLIGHT_OCCUPANCY_SCHEMA = schema(
    flight_id=BIGINT,
    flight_date=DATE,
    seats=INT,
    seats_sold=BIGINT,
    nearly_full_date=DATE,
    is_oversold=BOOLEAN,
)


class RouteRevenueStream:
    """Maintains booking counts and revenue per route and booking week in ``result``."""

    def __init__(self, flights: DataFrame, path: str | PathLike):
        self.routes = flights.select("flight_id", "origin", "dest")
        self.root = Location(flights.sparkSession, path)
        self.result = Table(
            self.root, "route_weeks", _WEEKLY_ROUTE_REVENUE_SCHEMA, "week_start"
        )
        self.quarantine = AppendTable(self.root, "unmatched_bookings", schemas.BOOKINGS)

    def start(
        self, bookings_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        return [
            start_foreach_batch(
                bookings_df, self._write, self.root, "route_weeks", every
            )
        ]

    @scratch_scope()
    def _write(self, bookings_df: DataFrame, batch_id: str) -> None:
        week_start_expr = "date_sub(booking_date, weekday(booking_date))"
        weekly_sales_df = materialize(
            bookings_df.groupBy(
                "flight_id", *named_columns(week_start=week_start_expr)
            ).agg(*named_columns(bookings="count(*)", revenue="sum(ticket_price)"))
        )
        routes_df = materialize(_filter_flights_for_batch(weekly_sales_df, self.routes))
        unmatched_df = bookings_df.join(routes_df, "flight_id", "left_anti")
        keys = ["week_start", "origin", "dest"]
        delta_df = (
            weekly_sales_df.join(routes_df, "flight_id")
            .groupBy(*keys)
            .agg(
                *named_columns(
                    total_bookings="sum(bookings)",
                    total_revenue=to_money("sum(revenue)"),
                )
            )
        )
        run_concurrently(
            bookings_df.sparkSession,
            lambda: self.result.accumulate(delta_df, keys, batch_id),
            lambda: self.quarantine.append(unmatched_df, batch_id),
        )


class FlightOccupancyStream:
    """Tracks the seats sold on each operated flight and the date it became nearly full.

    A late-arriving booking can move that date earlier, so streaming state holds each flight's daily
    sales. Each batch appends a new version to ``result`` for only the flights it updated.
    """

    def __init__(
        self,
        flights: DataFrame,
        aircraft: DataFrame,
        path: str | PathLike,
        nearly_full_ratio: float = 0.85,
    ):
        self.flights = flights.where(IS_OPERATED)
        self.aircraft = aircraft
        self.nearly_full = nearly_full_ratio
        self.root = Location(flights.sparkSession, path)
        self.result = AppendTable(
            self.root, "fill_versions", _FLIGHT_OCCUPANCY_SCHEMA, sort_by=["flight_id"]
        )

    def start(
        self, bookings_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        updates_df = (
            bookings_df.selectExpr("flight_id", "unix_date(booking_date) AS day")
            .mapInArrow(
                _preaggregate_daily_sales, "flight_id bigint, day int, count_all bigint"
            )
            .groupBy("flight_id")
            .applyInPandasWithState(
                _update_sales_state,
                outputStructType=f"flight_id bigint, {_DAILY_SALES_STATE_SCHEMA}",
                stateStructType=_DAILY_SALES_STATE_SCHEMA,
                outputMode="update",
                timeoutConf=GroupStateTimeout.NoTimeout,
            )
        )
        return [
            start_foreach_batch(
                updates_df, self._write, self.root, "fill_versions", every
            )
        ]

    def current(self) -> DataFrame:
        """Return the latest version of each flight, which is the one with the most seats sold."""
        latest_agg = named_columns(latest="max_by(struct(*), seats_sold)")
        return (
            self.result.read().groupBy("flight_id").agg(*latest_agg).select("latest.*")
        )

    @scratch_scope()
    def _write(self, updates_df: DataFrame, batch_id: str) -> None:
        updates_df = materialize(updates_df)
        flights = with_aircraft(
            _filter_flights_for_batch(updates_df, self.flights), self.aircraft
        )
        exploded_df = updates_df.join(flights, "flight_id").selectExpr(
            "flight_id", "flight_date", "seats", "inline(arrays_zip(days, sold))"
        )
        daily_sales_df = with_columns(
            exploded_df, booking_date="date_from_unix_date(days)"
        )
        self.result.append(
            compute_flight_occupancy(daily_sales_df, self.nearly_full), batch_id
        )


def _filter_flights_for_batch(batch_df: DataFrame, flights: DataFrame) -> DataFrame:
    """Semi-join flights to the batch, broadcasting its IDs if small enough to avoid a shuffle."""
    flight_ids_df = broadcast_if_small(batch_df.select("flight_id"), batch_df.count())
    return flights.join(flight_ids_df, "flight_id", "left_semi")


def _preaggregate_daily_sales(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute map-side partial counts, as a streaming aggregation cannot precede custom state."""
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
        yield from grouped.aggregate([([], "count_all")]).to_batches()


def _update_sales_state(
    flight: tuple, added: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    sales_by_day = Counter(dict(zip(*state.get)) if state.exists else {})
    for pdf in added:
        for day, sold in zip(pdf["day"].tolist(), pdf["count_all"].tolist()):
            sales_by_day[day] += sold
    days = list(sales_by_day)
    sold = list(sales_by_day.values())
    state.update((days, sold))
    yield pd.DataFrame({"flight_id": flight, "days": [days], "sold": [sold]})


def compute_flight_occupancy(
    daily_sales_df: DataFrame, nearly_full_ratio: float
) -> DataFrame:
    """Compute each flight's seats sold, date it reached ``nearly_full_ratio`` and oversold flag."""
    cumulative_df = with_columns(
        daily_sales_df,
        sold_by_then="sum(sold) OVER (PARTITION BY flight_id ORDER BY booking_date)",
    )
    is_nearly_full = f"sold_by_then >= {Decimal(str(nearly_full_ratio)):f} * seats"
    return cumulative_df.groupBy("flight_id", "flight_date", "seats").agg(
        *named_columns(
            seats_sold="sum(sold)",
            nearly_full_date=f"min(booking_date) FILTER (WHERE {is_nearly_full})",
            is_oversold="sum(sold) > seats",
        )
    )
