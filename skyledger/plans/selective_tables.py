"""Publish the three tables that dashboards filter, laid out for pruning and data skipping.

Commercial flights and economics are partitioned by month and sorted by carrier and route. Bookings
are sorted by class and flight, with a Bloom filter on the customer id.
"""

from pyspark.sql import DataFrame

from skyledger.functions.arithmetic import to_money
from skyledger.functions.expressions import named_columns, quoted
from skyledger.functions.flights import ROUTE_FIELD
from skyledger.operators.joins import union_by_name
from skyledger.parallel import run_concurrently
from skyledger.plans import mart as jobs
from skyledger.plans.gates import verify
from skyledger.plans.mart import Mart
from skyledger.plans.store import Store

_FLIGHT_FILTERS = {
    "month": "date_format(flight_date, 'yyyy-MM')",
    "carrier": "carrier_code",
    **ROUTE_FIELD,
}
_BOOKING_FILTERS = {
    "flight": "flight_id",
    "customer": "customer_id",
    "class": "class_id",
}


def publish_selective_tables(
    mart: Mart, store: Store, flights: DataFrame, sales: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Validate and overwrite each of the three tables, then return ``compute_filter_totals``."""

    def publish_flights() -> None:
        jobs.build_commercial(mart, flights)
        jobs.build_economics(mart, mart.commercial.read(), sales)

    run_concurrently(
        mart.spark, publish_flights, lambda: publish_bookings(store, bookings)
    )
    return compute_filter_totals(mart, store)


def publish_bookings(store: Store, bookings: DataFrame) -> None:
    """Overwrite a store's bookings after checking for duplicate ids and a row count mismatch."""
    # Include the id in the range partitioning key to spread a hot class or flight over many files.
    clustered = bookings.repartitionByRange(*store.bookings.sort_by, "booking_id")
    with store.bookings.replacing(clustered) as draft:
        counts = draft.rows.selectExpr(
            "count(*) AS total", "count(DISTINCT booking_id) AS ids"
        )
        verify("bookings", counts, f"total = {bookings.count()}", "ids = total")


def compute_filter_totals(mart: Mart, store: Store) -> DataFrame:
    """Return the row count, id range and total revenue per table, filter and filter value."""
    table_specs = {
        "commercial_flights": (
            mart.commercial,
            _FLIGHT_FILTERS,
            "flight_id",
            "decimal(NULL)",
        ),
        "flight_economics": (
            mart.economics,
            _FLIGHT_FILTERS,
            "flight_id",
            "ticket_revenue",
        ),
        "bookings": (store.bookings, _BOOKING_FILTERS, "booking_id", "ticket_price"),
    }
    totals = []
    for name, (table, filters, id_col, revenue_expr) in table_specs.items():
        stack_args = ", ".join(
            f"{quoted(label)}, string({expr})" for label, expr in filters.items()
        )
        unpivoted = table.read().selectExpr(
            f"{quoted(name)} AS table_name",
            f"stack({len(filters)}, {stack_args}) AS (filter_name, filter_value)",
            "*",
        )
        metrics = named_columns(
            row_count="count(*)",
            first_id=f"min({id_col})",
            last_id=f"max({id_col})",
            total_revenue=to_money(f"sum({revenue_expr})"),
        )
        totals.append(
            unpivoted.groupBy("table_name", "filter_name", "filter_value").agg(*metrics)
        )
    return union_by_name(totals)
