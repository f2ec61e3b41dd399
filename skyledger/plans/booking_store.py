"""The booking store: airports, flights, fleet, customers, bookings and their dashboard views."""

import logging

from pyspark.sql import DataFrame

from skyledger import schemas
from skyledger.analytics import customers, punctuality, revenue, views
from skyledger.functions.arithmetic import to_money
from skyledger.functions.draws import DEFAULT_SEED
from skyledger.functions.expressions import named_columns, quoted
from skyledger.functions.flights import IS_OPERATED
from skyledger.operators import rules
from skyledger.operators.bookings import generate_bookings
from skyledger.operators.constraints import audit_constraints
from skyledger.operators.dimensions import (
    DEFAULT_COUNTRY,
    DEFAULT_EMAIL_DOMAIN,
    build_airport_dimension,
    estimate_fleet,
)
from skyledger.operators.joins import (
    flag_matching_keys,
    cross_join_summaries,
    union_by_name,
)
from skyledger.plans.exports import export_customers
from skyledger.plans.flight_loads import load_monthly_files
from skyledger.plans.gates import verify_constraints
from skyledger.plans.runs import compute_fingerprint, run_stages
from skyledger.plans.store import Store
from skyledger.sizing import compute_with_sized_partitions, sized_for
from skyledger.sources.csv_files import read_csv_by_position
from skyledger.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

DASHBOARD_VIEWS = (
    revenue.REVENUE_BY_ROUTE,
    punctuality.MONTHLY_OPS_SUMMARY,
    customers.CUSTOMER_LIFETIME_VALUE,
)

# Source data may contain overlong strings and unknown airports; other violations mean a bad build.
_FATAL_VIOLATION_CONDITION = "rule != 'max_length' AND NOT (rule = 'foreign_key' AND column_name IN ('origin', 'dest'))"


def load_airports(
    store: Store, source: DataFrame, country: str = DEFAULT_COUNTRY
) -> int:
    """Insert the country's airports that are not yet in the store and return the number added."""
    added_count = store.airports.append_absent(
        build_airport_dimension(source, country), ["airport_code"]
    )
    log.info("loaded %d airports", added_count)
    return added_count


def load_aircraft(
    store: Store, flights: DataFrame, seed: int = DEFAULT_SEED, load: str | None = None
) -> int:
    """Insert an estimated aircraft record for each new tail number in ``flights``."""
    added_count = store.aircraft.append_absent(
        estimate_fleet(flights, seed), ["tail_number"], load
    )
    log.info("added %d aircraft", added_count)
    return added_count


def load_customers(
    store: Store,
    raw_customers: DataFrame,
    seed: int = DEFAULT_SEED,
    domain: str = DEFAULT_EMAIL_DOMAIN,
) -> dict[str, int]:
    """Export the customer file, overwrite the customer table with it and return counts per tier."""
    export_path = (store.root / "exports" / "customers").path
    tier_counts = export_customers(raw_customers, export_path, seed, domain)
    store.customers.replace(
        read_csv_by_position(store.spark, export_path, schemas.CUSTOMERS)
    )
    return tier_counts


@scratch_scope()
def book_flights(
    store: Store,
    flights: DataFrame,
    aircraft: DataFrame,
    members: DataFrame,
    seed: int = DEFAULT_SEED,
    load: str | None = None,
) -> int:
    """Append bookings for flights that have none yet and return the number written."""
    unbooked_flights = store.bookings.absent(flights, ["flight_id"])
    first_id = store.bookings.highest("booking_id") + 1
    with sized_for(flights, members, store.bookings.read()):
        bookings = generate_bookings(
            unbooked_flights, aircraft, members, seed, first_id
        )
    written_count = store.bookings.append(bookings, load)
    log.info("wrote %d bookings", written_count)
    return written_count


def load_operations(
    store: Store,
    airport_source: DataFrame | None,
    monthly_files: DataFrame | None,
    skip_aircraft: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Create the store and load airports, then flights, then the fleet derived from them.

    Inputs that are None are skipped. Each load is idempotent, so rerunning resumes an interrupted
    run. Returns the result of ``summarize_operations``, which checks the flights' airports against
    the airport dimension.
    """
    store.create()
    if airport_source is not None:
        load_airports(store, airport_source)
    if monthly_files is not None:
        load_monthly_files(store, monthly_files)
    if not skip_aircraft:
        load_aircraft(store, store.flights.read(), seed)
    return summarize_operations(store)


def summarize_operations(store: Store) -> DataFrame:
    """Count loaded rows per table, quarantined rows, rejected files and unknown-airport flights."""
    airports = store.airports.read()
    routes = store.flights.read().groupBy("origin", "dest").count()
    for airport_col in ("origin", "dest"):
        routes = flag_matching_keys(
            routes,
            airports.selectExpr(f"airport_code AS {airport_col}"),
            f"{airport_col}_known",
        )

    def summarize_table(table_name: str, df: DataFrame, **metrics: str) -> DataFrame:
        return df.agg(*named_columns(table_name=quoted(table_name), **metrics))

    summaries = [
        summarize_table("airports", airports, row_count="count(*)"),
        summarize_table("aircraft", store.aircraft.read(), row_count="count(*)"),
        summarize_table(
            "flights", store.quarantined_records.read(), quarantined_rows="count(*)"
        ),
        summarize_table("flights", store.rejected_files(), rejected_files="count(*)"),
        summarize_table(
            "flights",
            routes,
            row_count="sum(count)",
            unknown_airport_rows="sum(IF(origin_known AND dest_known, 0, count))",
        ),
    ]
    combined = union_by_name(summaries)
    total_exprs = {
        metric: f"coalesce(sum({metric}), 0)" for metric in combined.columns[1:]
    }
    return combined.groupBy("table_name").agg(*named_columns(**total_exprs))


def audit_store(store: Store) -> DataFrame:
    """Return violation counts for every constraint declared on the store's tables."""
    tables = {name: table.read() for name, table in store.main_tables.items()}
    return audit_constraints(tables, rules.STORE_CONSTRAINTS)


def publish_dashboard(store: Store, database: str | None = None) -> list[str]:
    """Publish the route revenue, monthly operations and customer lifetime value views."""
    paths = {name: table.folder.path for name, table in store.main_tables.items()}
    return views.publish_views(store.spark, DASHBOARD_VIEWS, paths, database)


def rebuild_booking_store(
    store: Store,
    airport_source: DataFrame,
    monthly_files: DataFrame,
    raw_customers: DataFrame,
    seed: int = DEFAULT_SEED,
    database: str | None = None,
    resume: bool = True,
) -> DataFrame:
    """Rebuild all six tables, audit them, publish the views and return the store's summary.

    An interrupted run resumes from the first incomplete stage. If the previous run completed, or
    the inputs or seed changed, the store is cleared and rebuilt from scratch.
    """
    stages = {
        "reset": store.reset,
        "airports": lambda: load_airports(store, airport_source),
        "flights": lambda: load_monthly_files(store, monthly_files),
        "aircraft": lambda: load_aircraft(store, store.flights.read(), seed),
        "customers": lambda: load_customers(store, raw_customers, seed),
        "bookings": lambda: book_flights(
            store,
            store.flights.read(),
            store.aircraft.read(),
            store.customers.read(),
            seed,
        ),
        "audit": lambda: verify_constraints(
            audit_store(store), _FATAL_VIOLATION_CONDITION
        ),
    }
    fingerprints = [
        compute_fingerprint(df) for df in (airport_source, monthly_files, raw_customers)
    ]
    run_stages(store.root, stages, (fingerprints, seed), resume)
    publish_dashboard(store, database)
    return summarize_store(store, database)


def summarize_store(store: Store, database: str | None = None) -> DataFrame:
    """Return one row with table row counts and revenue totals from both the bookings and the views."""
    flights = store.flights.read()
    bookings = store.bookings.read()
    by_route, by_month, by_customer = views.read_views(
        store.spark, DASHBOARD_VIEWS, database
    )
    parent_tables = {
        "flight_id": flights.filter(IS_OPERATED),
        "customer_id": store.customers.read(),
        "class_id": store.ticket_classes.read(),
    }
    for key, parent in parent_tables.items():
        bookings = flag_matching_keys(bookings, parent.select(key), f"{key}_known")
    is_valid = " AND ".join(f"{key}_known" for key in parent_tables)

    def sum_as_money(column: str, alias: str) -> str:
        return f"{to_money(f'coalesce(sum({column}), 0)')} AS {alias}"

    summary = cross_join_summaries(
        flights.selectExpr(
            "count(*) AS flight_rows", f"count_if({IS_OPERATED}) AS operated_flights"
        ),
        store.aircraft.read().selectExpr("count(*) AS aircraft_rows"),
        parent_tables["customer_id"].selectExpr("count(*) AS customer_rows"),
        by_month.selectExpr("count(*) AS summary_months"),
        bookings.selectExpr(
            f"count_if(NOT ({is_valid})) AS invalid_bookings",
            "count(*) AS booking_rows",
            sum_as_money("ticket_price", "total_revenue"),
        ),
        by_route.selectExpr(sum_as_money("total_revenue", "route_view_revenue")),
        by_customer.selectExpr(sum_as_money("total_spend", "customer_view_spend")),
    )
    count_cols = ["flight_rows", "aircraft_rows", "customer_rows"]
    summary = summary.select(
        *count_cols, *(name for name in summary.columns if name not in count_cols)
    )
    return compute_with_sized_partitions(
        summary, flights, parent_tables["customer_id"], store.bookings.read()
    )
