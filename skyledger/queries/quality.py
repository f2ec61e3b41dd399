"""Data quality audits and previews of the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.operators import audits, rules
from skyledger.operators.cleaning import clean_extracts, audit_cleaning_losses
from skyledger.operators.constraints import audit_constraints
from skyledger.operators.dimensions import DEFAULT_COUNTRY
from skyledger.operators.flights import commercial_flights, preview_staging
from skyledger.queries.inputs import (
    read_commercial,
    read_economics,
    read_extracts,
    read_sales,
)
from skyledger.sources.datasets import read_table, read_tables


def staging_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 25 cleaned records, ordered by date, carrier and flight number."""
    return preview_staging(
        clean_extracts(read_table(spark, data_dir, "flight_extracts"))
    )


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report blank and unparseable values per extract column."""
    return audit_cleaning_losses(read_extracts(spark, data_dir))


def flights_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the flights table: row count, id gaps, date range and missing key fields."""
    return audits.profile_flights(read_table(spark, data_dir, "flights"))


def commercial_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the coverage of the commercial subset, overall and per month."""
    return audits.commercial_coverage(read_commercial(spark, data_dir))


def fare_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the sales import: row count, invalid capacities and rows with no commercial flight."""
    return audits.audit_fare_sales(
        read_sales(spark, data_dir), read_commercial(spark, data_dir)
    )


def fare_sales_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals of the sales import per fare class."""
    return audits.summarize_sales_by_class(
        read_table(spark, data_dir, "flight_fare_sales")
    )


def economics_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the economics records: duplicate ids, null metrics, invalid load factors and totals."""
    return audits.audit_economics(read_economics(spark, data_dir))


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per loyalty tier, including empty tiers and unexpected labels."""
    return audits.tier_distribution(read_table(spark, data_dir, "customers"))


def duplicate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate operations flights and flag those with conflicting values."""
    return audits.find_duplicate_flights(read_table(spark, data_dir, "ops_flights"))


def duplicate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings duplicated under different ids, and the resulting revenue overstatement."""
    return audits.find_duplicate_bookings(read_table(spark, data_dir, "bookings"))


def booking_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bookings inconsistent with their flight or customer, and the revenue affected."""
    tables = read_tables(spark, data_dir, "bookings", "ops_flights", "customers")
    return audits.audit_booking_consistency(*tables)


def mart_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of each constraint on flights and fare sales."""
    tables = {
        name: read_table(spark, data_dir, name) for name in rules.MART_CONSTRAINTS
    }
    tables["commercial_flights"] = commercial_flights(tables["flights"])
    return audit_constraints(tables, rules.MART_CONSTRAINTS)


def store_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of each constraint on the booking store and the airports it would load."""
    tables = {
        name: read_table(spark, data_dir, name) for name in rules.STORE_CONSTRAINTS
    }
    airport_source = read_table(spark, data_dir, "airport_source")
    tables["airport_source"] = airport_source.filter(col("country") == DEFAULT_COUNTRY)
    tables["airports"] = tables["airport_source"].selectExpr("code AS airport_code")
    return audit_constraints(
        tables,
        rules.STORE_CONSTRAINTS | {"airport_source": rules.AIRPORT_SOURCE_CONSTRAINTS},
    )
