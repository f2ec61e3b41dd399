"""Append new monthly files to a populated booking store. Existing rows are never modified."""

from pyspark.sql import DataFrame

from skyledger.functions.arithmetic import to_money
from skyledger.functions.draws import DEFAULT_SEED
from skyledger.functions.expressions import with_columns, named_columns, quoted
from skyledger.functions.flights import truncate_to_month
from skyledger.operators.joins import union_by_name
from skyledger.plans import booking_store
from skyledger.plans.flight_loads import load_monthly_files
from skyledger.plans.gates import verify_unique
from skyledger.plans.runs import require_finished
from skyledger.plans.store import Store
from skyledger.sizing import compute_with_sized_partitions
from skyledger.sources.locations import generate_unique_name
from skyledger.sources.tables import LOAD_PARTITION_COLUMN

_REFRESH_LOAD_PREFIX = "refresh"


def refresh_booking_store(
    store: Store,
    monthly_files: DataFrame,
    seed: int = DEFAULT_SEED,
    database: str | None = None,
) -> DataFrame:
    """Append flights from new files, add new aircraft, and generate bookings for new flights only.

    Bookings are written under the same load id as their flights, so after an interruption the next
    call backfills the loads without bookings and never books a flight twice. Publishes the
    dashboard views and returns the result of ``summarize_refreshes``.
    """
    require_finished(store.root)
    store.create()
    new_load_id = generate_unique_name(_REFRESH_LOAD_PREFIX)
    load_monthly_files(store, monthly_files, new_load_id)
    booking_store.load_aircraft(store, store.flights.read(), seed, new_load_id)
    refresh_load_ids = {
        load_id
        for load_id in store.flights.loads()
        if load_id.startswith(_REFRESH_LOAD_PREFIX)
    }
    for load_id in sorted(refresh_load_ids - set(store.bookings.loads())):
        lookups = store.aircraft.read(), store.customers.read()
        booking_store.book_flights(
            store, store.flights.read(load=[load_id]), *lookups, seed, load_id
        )
    verify_unique(
        ops_flights=store.flights.read().select("flight_id"),
        bookings=store.bookings.read().select("booking_id"),
        aircraft=store.aircraft.read().select("tail_number"),
    )
    booking_store.publish_dashboard(store, database)
    return summarize_refreshes(store)


def summarize_refreshes(store: Store) -> DataFrame:
    """Aggregate flights, bookings and revenue by travel month, split into refresh and other loads.

    An added aircraft is counted in the month of its first flight. Bookings with no matching flight
    are excluded.
    """
    flights, bookings, aircraft = (
        with_columns(
            table.scan(),
            is_new=f"startswith({LOAD_PARTITION_COLUMN}, {quoted(_REFRESH_LOAD_PREFIX)})",
        )
        for table in (store.flights, store.bookings, store.aircraft)
    )
    flights = with_columns(flights, month_start=truncate_to_month("flight_date"))
    flight_flags = flights.selectExpr(
        "month_start", "int(NOT is_new) stored", "int(is_new) new"
    )
    first_months = flights.groupBy("tail_number").agg(
        *named_columns(month_start="min(month_start)")
    )
    added_aircraft = first_months.join(
        aircraft.filter("is_new"), "tail_number", "left_semi"
    )
    sales_aggs = {}
    for prefix, predicate in {"stored": "NOT is_new", "new": "is_new"}.items():
        sales_aggs[f"{prefix}_bookings"] = f"count_if({predicate})"
        sales_aggs[f"{prefix}_revenue"] = (
            f"sum(ticket_price) FILTER (WHERE {predicate})"
        )
    flight_sales = (
        bookings.groupBy("flight_id")
        .agg(*named_columns(**sales_aggs))
        .join(flights, "flight_id")
    )
    combined = union_by_name(
        [
            flight_flags.toDF("month_start", "stored_flights", "new_flights"),
            added_aircraft.selectExpr("month_start", "1 AS added_aircraft"),
            flight_sales.select("month_start", *sales_aggs),
        ]
    )
    totals = {name: f"coalesce(sum({name}), 0)" for name in combined.columns[1:]}
    totals |= {
        name: to_money(expr)
        for name, expr in totals.items()
        if name.endswith("revenue")
    }
    summary = combined.groupBy("month_start").agg(*named_columns(**totals))
    return compute_with_sized_partitions(summary, flights, bookings, aircraft)
