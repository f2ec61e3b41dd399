"""Table definitions for the booking store."""

from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.operators.dimensions import build_ticket_class_dimension
from skyledger.schemas import BIGINT, BOOLEAN, STRING, schema, get_column_types
from skyledger.sources.locations import Location
from skyledger.sources.tables import AppendTable, Table

_FLIGHTS_SCHEMA = schema(
    flight_id=BIGINT, file_name=STRING, **get_column_types(schemas.OPS_RECORD)
)
_AIRCRAFT_SCHEMA = schema(**get_column_types(schemas.AIRCRAFT), haul=STRING)
_FILE_LOG_SCHEMA = schema(
    file_name=STRING, is_rejected=BOOLEAN, loaded_rows=BIGINT, quarantined_rows=BIGINT
)
_QUARANTINED_RECORDS_SCHEMA = schema(
    file_name=STRING, line_number=BIGINT, delivered=STRING
)
_QUARANTINED_STAGING_SCHEMA = schema(
    **get_column_types(schemas.OPS_RECORD), reason=STRING
)


class Store:
    """The tables of one booking store, rooted at ``path``.

    ``file_name`` is set for flights loaded from a monthly file, and ``haul`` is set for aircraft
    whose seat count was estimated. ``files`` logs the load outcome of every monthly file; a file
    that was rejected and later loaded has a row for each outcome.
    """

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self.root = root = Location(spark, path)
        self.airports = AppendTable(root, "airports", schemas.AIRPORTS)
        self.aircraft = AppendTable(root, "aircraft", _AIRCRAFT_SCHEMA)
        self.flights = AppendTable(
            root,
            "ops_flights",
            _FLIGHTS_SCHEMA,
            monthly_by="flight_date",
            sort_by=["origin", "dest"],
        )
        self.ticket_classes = Table(root, "ticket_classes", schemas.TICKET_CLASSES)
        self.customers = Table(root, "customers", schemas.CUSTOMERS)
        self.bookings = AppendTable(
            root,
            "bookings",
            schemas.BOOKINGS,
            sort_by=["class_id", "flight_id"],
            looked_up_by=["customer_id"],
        )
        self.staging = AppendTable(root, "staging_flights", schemas.STAGED_FLIGHTS)
        self.files = AppendTable(root, "flight_files", _FILE_LOG_SCHEMA)
        self.quarantined_records = AppendTable(
            root, "quarantined_records", _QUARANTINED_RECORDS_SCHEMA
        )
        self.quarantined_staging = AppendTable(
            root, "quarantined_staging", _QUARANTINED_STAGING_SCHEMA
        )

    @property
    def main_tables(self) -> dict[str, Table]:
        """The six tables that reports read, keyed by the names used in their constraints."""
        return {
            "airports": self.airports,
            "aircraft": self.aircraft,
            "ops_flights": self.flights,
            "ticket_classes": self.ticket_classes,
            "customers": self.customers,
            "bookings": self.bookings,
        }

    def loaded_files(self) -> DataFrame:
        """Return log entries for files with loaded or quarantined rows; these are never re-read."""
        return self.files.read().filter("loaded_rows + quarantined_rows > 0")

    def rejected_files(self) -> DataFrame:
        """Return log entries for files that were rejected and have not been accepted since."""
        file_log = self.files.read()
        accepted = file_log.filter("NOT is_rejected")
        return file_log.filter("is_rejected").join(accepted, "file_name", "left_anti")

    def create(self) -> None:
        """Create any missing main tables and seed the three ticket classes."""
        if self.ticket_classes.read().isEmpty():
            self.ticket_classes.replace(build_ticket_class_dimension(self.spark))
        for table in self.main_tables.values():
            table.create()

    def reset(self) -> None:
        """Truncate the main tables, file log and record quarantine to allow a full reload."""
        for table in (*self.main_tables.values(), self.files, self.quarantined_records):
            table.clear()
        self.create()
