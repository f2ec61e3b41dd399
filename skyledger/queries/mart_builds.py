"""Mart build jobs, each run standalone against the tables in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.functions.expressions import with_columns, quoted
from skyledger.functions.parsing import DATE_FORMATS
from skyledger.operators import archives, audits
from skyledger.operators.archives import EXTRACT_HEADERS, list_archive_contents
from skyledger.operators.cleaning import Spellings, clean_extracts
from skyledger.operators.fare_sales import ACCEPTED
from skyledger.operators.flights import assign_flight_ids, preview_flights
from skyledger.plans import exports, mart_refresh, selective_tables
from skyledger.plans import mart as jobs
from skyledger.plans.mart import Mart
from skyledger.plans.store import Store
from skyledger.queries.inputs import (
    read_commercial,
    read_economics,
    read_extracts,
    read_sales,
)
from skyledger.sources.csv_files import read_csv, read_csv_by_position
from skyledger.sources.datasets import read_table, read_tables, table_path
from skyledger.sources.scratch import materialize, create_scratch_dir

log = logging.getLogger(__name__)

_LATER_SOURCE_FORMAT = Spellings(("NA", "NULL"), (*DATE_FORMATS, "yyyy/MM/dd"))


def inspect_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV members of every archive, flagging bad archives and header drift."""
    return list_archive_contents(read_table(spark, data_dir, "flight_archives"))


def merge_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw records of all archives to a merged CSV and read it back."""
    scratch_dir = create_scratch_dir(spark)
    merged_path = (scratch_dir / "merged").path
    skipped_path = (scratch_dir / "skipped").path
    exports.export_merged_archives(
        read_table(spark, data_dir, "flight_archives"), merged_path, skipped_path
    )
    lowercase_aliases = (f"{header} AS {header.lower()}" for header in EXTRACT_HEADERS)
    return read_csv(spark, merged_path).selectExpr("archive_name", *lowercase_aliases)


def clean_flight_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed, standardised flight records to CSV and read them back."""
    output_path = (create_scratch_dir(spark) / "cleaned").path
    exports.export_cleaned_extracts(read_extracts(spark, data_dir), output_path)
    return read_csv_by_position(spark, output_path, schemas.CLEANED_FLIGHTS)


def load_flights_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staging table from the cleaned CSV and return its audit results."""
    mart = _create_scratch_mart(spark)
    mart.staging.replace(clean_flight_extracts(spark, data_dir))
    return audits.audit_staging(mart.staging.read())


def build_flights_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flights table from the raw extracts, assigning surrogate keys."""
    mart = _create_staged_mart(spark, data_dir)
    jobs.build_flights(mart)
    return mart.flights.read()


def flights_build_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the row counts, ids, calendar columns and routes of flights after id assignment."""
    staging = _create_staged_mart(spark, data_dir).staging.read()
    return audits.audit_flights_build(staging, assign_flight_ids(staging))


def flights_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main columns of the first 25 flights, with the ids that a build would assign."""
    return preview_flights(clean_extracts(read_extracts(spark, data_dir)))


def build_commercial_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the commercial table: in-scope carriers' completed flights on their busiest routes."""
    mart = _create_scratch_mart(spark)
    jobs.build_commercial(mart, read_table(spark, data_dir, "flights"))
    return mart.commercial.read()


def generate_fare_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export estimated sales per commercial flight and fare class to CSV and read them back."""
    output_path = (create_scratch_dir(spark) / "fare_sales").path
    exports.export_fare_sales(read_commercial(spark, data_dir), output_path)
    return read_csv_by_position(spark, output_path, schemas.FARE_SALES, multiline=False)


def load_fare_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fare sales and return all accepted and quarantined rows with their status."""
    mart = _create_scratch_mart(spark)
    jobs.load_sales(mart, read_sales(spark, data_dir), read_commercial(spark, data_dir))
    accepted = with_columns(mart.sales.read(), status=quoted(ACCEPTED))
    return accepted.unionByName(mart.rejected_sales.read())


def build_flight_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the economics table: revenue, cost, profit and unit revenues per commercial flight."""
    mart = _create_scratch_mart(spark)
    jobs.build_economics(
        mart, read_commercial(spark, data_dir), read_sales(spark, data_dir)
    )
    return mart.economics.read()


def publish_dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight dashboard views and return their row counts and totals."""
    mart = _create_scratch_mart(spark)
    mart.economics.replace(read_economics(spark, data_dir))
    jobs.publish_dashboard(mart, sales_path=table_path(data_dir, "flight_fare_sales"))
    return jobs.reconcile_dashboard(spark)


def rebuild_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full mart rebuild from the archives alone and return its summary."""
    mart = Mart(spark, create_scratch_dir(spark).path)
    return jobs.rebuild_mart(mart, read_table(spark, data_dir, "flight_archives"))


def compare_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each later archive as new, repaired, unchanged, restated or without records."""
    deliveries = read_tables(spark, data_dir, "flight_archives", "later_archives")
    comparison = materialize(archives.compare_deliveries(*deliveries))
    reason_counts = comparison.filter("reason IS NOT NULL").groupBy("reason").count()
    log.info("archives without records: %s", dict(reason_counts.collect()))
    return comparison.drop("reason")


def refresh_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a mart with the later archives and return each flight's before and after state."""
    mart = Mart(spark, create_scratch_dir(spark).path)
    jobs.rebuild_mart(mart, read_table(spark, data_dir, "flight_archives"))
    initial_flight_count = mart.flights.read().count()
    previous_snapshot = materialize(
        _read_commercial_revenue(mart).selectExpr(
            "flight_id",
            "is_commercial AS was_commercial",
            "ticket_revenue AS previous_revenue",
        )
    )
    mart_refresh.refresh_mart(
        mart, read_table(spark, data_dir, "later_archives"), _LATER_SOURCE_FORMAT
    )
    return (
        with_columns(mart.flights.read(), is_new=f"flight_id > {initial_flight_count}")
        .join(previous_snapshot, "flight_id", "left")
        .join(_read_commercial_revenue(mart), "flight_id", "left")
        .fillna(False, ["was_commercial", "is_commercial"])
        .select(
            *(
                "flight_id",
                "is_new",
                "flight_date",
                "carrier_code",
                "tail_number",
                "flight_number",
            ),
            *(
                "origin_airport",
                "destination_airport",
                "scheduled_departure_time",
                "arrival_delay",
            ),
            *("cancelled", "cancellation_code", "diverted", "distance"),
            *("was_commercial", "is_commercial", "previous_revenue"),
            *("seat_capacity", "passengers", "ticket_revenue", "estimated_profit"),
        )
    )


def publish_selective_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three tables that dashboards filter; return control totals per filter value."""
    inputs = read_tables(spark, data_dir, "flights", "flight_fare_sales", "bookings")
    store = Store(spark, create_scratch_dir(spark).path)
    return selective_tables.publish_selective_tables(
        _create_scratch_mart(spark), store, *inputs
    )


def _read_commercial_revenue(mart: Mart) -> DataFrame:
    metric_cols = ["seat_capacity", "passengers", "ticket_revenue", "estimated_profit"]
    commercial = mart.commercial.read().selectExpr("flight_id", "true AS is_commercial")
    return commercial.join(
        mart.economics.read().select("flight_id", *metric_cols), "flight_id", "left"
    )


def _create_scratch_mart(spark: SparkSession) -> Mart:
    return Mart(spark, create_scratch_dir(spark).path, flight_schema=schemas.FLIGHTS)


def _create_staged_mart(spark: SparkSession, data_dir: str) -> Mart:
    mart = _create_scratch_mart(spark)
    mart.staging.replace(clean_extracts(read_extracts(spark, data_dir)))
    return mart
