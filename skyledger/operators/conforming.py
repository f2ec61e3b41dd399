"""Conform monthly files and staged rows to the schema of the operations flight table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from skyledger import schemas
from skyledger.functions import parsing
from skyledger.functions.expressions import (
    with_columns,
    case_when,
    named_columns,
    quoted,
)
from skyledger.operators.joins import (
    flag_repeated,
    null_safe_join,
    union_by_name,
    anti_join,
)
from skyledger.operators.numbering import assign_new_ids
from skyledger.sources import deliveries
from skyledger.sources.unpacking import OK

# A flight is loaded only if its date, airline and both airports are non-null.
REQUIRED_COLUMNS = ["flight_date", "reporting_airline", "origin", "dest"]
IS_COMPLETE = " AND ".join(f"{column} IS NOT NULL" for column in REQUIRED_COLUMNS)

# The natural key of a flight, independent of its surrogate ID.
FLIGHT_KEY = [
    "flight_date",
    "reporting_airline",
    "flight_number",
    "origin",
    "dest",
    "crs_dep_time",
]

_HEADERS = [header for header, _, _ in schemas.MONTHLY_COLUMNS]


def parse_monthly_records(files: DataFrame) -> DataFrame:
    """Parse monthly CSV files into typed records, regardless of header case and column order.

    Each row has the flight columns, ``file_name`` and ``line_number``. Incomplete records keep
    their raw values as JSON in ``delivered``. A file with a missing flag column or an unterminated
    quote is rejected entirely and marked ``is_rejected``. Each file also produces one status row
    with a null ``line_number``.
    """
    delivery = deliveries.unpack_files(
        files, f"lower(coalesce({parsing.trim_to_null('name')}, ''))"
    )
    has_flags = (
        "array_contains(header, 'cancelled') AND array_contains(header, 'diverted')"
    )
    file_statuses = delivery.files.selectExpr(
        "source AS file_name",
        f"NOT (status = {quoted(OK)} AND {has_flags}) AS is_rejected",
    )
    records = with_columns(
        delivery.records(_HEADERS, _HEADERS, where=has_flags),
        delivered=f"struct({', '.join(_HEADERS)})",
        **{
            header: parsing.trim_to_null(header)
            for header, _, data_type in schemas.MONTHLY_COLUMNS
            if data_type != schemas.STRING
        },
    )
    typed_records = records.selectExpr(
        "source AS file_name",
        "false AS is_rejected",
        "line_number",
        *(
            f"{parsing.to_type(header, data_type, parsing.is_exactly_one)} AS {name}"
            for header, name, data_type in schemas.MONTHLY_COLUMNS
        ),
        "delivered",
    )
    typed_records = with_columns(
        typed_records, delivered=f"IF({IS_COMPLETE}, NULL, to_json(delivered))"
    )
    return union_by_name([typed_records, file_statuses])


def summarize_file_outcomes(records: DataFrame) -> DataFrame:
    """Count loaded and quarantined ``parse_monthly_records`` rows by file and rejection status."""
    return records.groupBy("file_name", "is_rejected").agg(
        *named_columns(
            loaded_rows=f"count_if({IS_COMPLETE})", quarantined_rows="count(delivered)"
        )
    )


def conform_staged(staged: DataFrame) -> DataFrame:
    """Rename staged columns and convert flags: 1 is true, other numbers false, null stays null."""
    return staged.selectExpr(
        *(
            (
                f"{header} = 1 AS {name}"
                if data_type == schemas.BOOLEAN
                else f"{header} AS {name}"
            )
            for header, name, data_type in schemas.MONTHLY_COLUMNS
        )
    )


def find_incomplete_flights(flights: DataFrame) -> DataFrame:
    """Return rows missing a required value, with ``reason`` set to ``incomplete``."""
    return flights.filter(f"NOT ({IS_COMPLETE})").withColumn(
        "reason", lit("incomplete")
    )


def validate_delivery(flights: DataFrame) -> DataFrame:
    """Deduplicate a delivery and add a rejection ``reason``, which is null for valid rows.

    If a flight has conflicting versions, all are rejected because none can be trusted.
    """
    rejection_rules = [
        (f"NOT ({IS_COMPLETE})", quoted("incomplete")),
        ("conflicts", quoted("conflicting")),
    ]
    versions = flag_repeated(flights.distinct(), FLIGHT_KEY, "conflicts")
    return with_columns(versions, reason=case_when(rejection_rules)).drop("conflicts")


def get_flight_updates(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the existing rows that have changed, updated with the incoming values."""
    value_columns = [
        name for name in schemas.OPS_RECORD.names if name not in FLIGHT_KEY
    ]
    value_struct = f"struct({', '.join(value_columns)})"
    corrections = incoming.selectExpr(*FLIGHT_KEY, f"{value_struct} AS correction")
    changed = null_safe_join(existing, corrections, FLIGHT_KEY, "inner").filter(
        f"{value_struct} != correction"
    )
    return with_columns(
        changed, **{name: f"correction.{name}" for name in value_columns}
    ).drop("correction")


def get_flight_inserts(
    existing: DataFrame, incoming: DataFrame, max_id: int
) -> DataFrame:
    """Return the incoming flights that do not exist yet, with new IDs greater than ``max_id``."""
    new_flights = anti_join(incoming, existing, FLIGHT_KEY)
    return assign_new_ids(new_flights, FLIGHT_KEY, "flight_id", above=max_id)
