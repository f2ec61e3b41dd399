"""Flight ingestion into the store: monthly file loads, staged imports and upserts of corrections."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from skyledger import schemas
from skyledger.functions.expressions import with_columns
from skyledger.operators import conforming
from skyledger.operators.joins import union_by_name, anti_join
from skyledger.operators.numbering import assign_new_ids, add_duplicate_index
from skyledger.parallel import run_concurrently
from skyledger.plans.store import Store
from skyledger.sources.csv_files import read_csv_by_position
from skyledger.sources.locations import generate_unique_name
from skyledger.sources.scratch import materialize, materialized, scratch_scope
from skyledger.sources.tables import LOAD_PARTITION_COLUMN, AppendTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FileLoadReport:
    """Row counts for one load. ``files`` has per-file counts for new and still-rejected files."""

    loaded_rows: int
    quarantined_rows: int
    files: DataFrame


@scratch_scope()
def load_monthly_files(
    store: Store, files: DataFrame, load_id: str | None = None
) -> FileLoadReport:
    """Append flights from files that have not been ingested yet and quarantine invalid records.

    Rejected and empty files are retried, as they may have been fixed since. Each file is written
    atomically and only once to the flights table, the quarantine and, last, the file manifest.
    Rerunning therefore completes a load that was interrupted at any point.
    """
    load_id = load_id or generate_unique_name("files")
    store.flights.recover()
    if store.files.loads():
        files = anti_join(files, store.loaded_files(), ["file_name"])
    records = materialize(conforming.parse_monthly_records(files))

    def get_unloaded_records(table: AppendTable, condition: str) -> DataFrame:
        # Only loads interrupted before the manifest write can contain rows from unlisted files.
        interrupted_loads = set(table.loads()) - set(store.files.loads())
        return table.absent(records.filter(condition), ["file_name"], interrupted_loads)

    flights = get_unloaded_records(store.flights, conforming.IS_COMPLETE)
    invalid_records = get_unloaded_records(
        store.quarantined_records, "delivered IS NOT NULL"
    )
    loaded_count, quarantined_count = run_concurrently(
        store.spark,
        lambda: store.flights.append(
            _assign_new_flight_ids(store, flights, "file_name", "line_number"), load_id
        ),
        lambda: store.quarantined_records.append(invalid_records, load_id),
    )
    outcomes = conforming.summarize_file_outcomes(records)
    new_file_count = store.files.append_absent(outcomes, outcomes.columns, load_id)
    log.info(
        "%d new files: %d flights loaded, %d records quarantined",
        new_file_count,
        loaded_count,
        quarantined_count,
    )
    accepted_files = store.files.read(load=[load_id]).filter("NOT is_rejected")
    return FileLoadReport(
        loaded_count,
        quarantined_count,
        accepted_files.unionByName(store.rejected_files()),
    )


def stage_csv(store: Store, path: str, multiline: bool = True) -> int:
    """Append a CSV to the staging table. It must have a header and 19 columns in staging order."""
    staged = read_csv_by_position(store.spark, path, schemas.STAGED_FLIGHTS, multiline)
    return store.staging.append(staged)


def import_staged_flights(store: Store) -> int:
    """Append the staged flights with new ids, clear staging and return the number added.

    Each staged load keeps its load id in the flights table, which accepts a load id only once.
    Restarting before staging is cleared therefore creates no duplicates.
    """
    store.flights.recover()
    imported_count = sum(
        _import_staged_load(store, load_id) for load_id in store.staging.loads()
    )
    store.staging.clear()
    log.info("imported %d staged flights", imported_count)
    return imported_count


def merge_delivery(store: Store, staged: DataFrame) -> DataFrame:
    """Upsert a delivery into the flights table, updating corrected flights and inserting new ones.

    Only the delivery's month partitions are read, and only those with changes are rewritten. The
    merge is idempotent. Returns the ``flight_id`` and ``action`` of each change.
    """
    return _merge_delivery(staged, store)


@materialized
def _merge_delivery(staged: DataFrame, store: Store) -> DataFrame:
    flights = store.flights
    quarantine = store.quarantined_staging
    flights.recover()
    validated = materialize(
        conforming.validate_delivery(conforming.conform_staged(staged))
    )
    invalid_records = validated.filter("reason IS NOT NULL")
    valid_records = validated.filter("reason IS NULL").drop("reason")
    quarantined_count, months, max_id = run_concurrently(
        store.spark,
        lambda: quarantine.append_absent(invalid_records, quarantine.schema.names),
        lambda: flights.months_of(valid_records),
        lambda: flights.highest("flight_id"),
    )
    existing = flights.scan(month=months)
    updates = with_columns(
        conforming.get_flight_updates(existing, valid_records), action="'updated'"
    )
    inserts = with_columns(
        conforming.get_flight_inserts(existing, valid_records, max_id),
        action="'inserted'",
    )
    new_load_id = lit(generate_unique_name("delivery"))
    changes = materialize(
        union_by_name([updates, inserts.withColumn(LOAD_PARTITION_COLUMN, new_load_id)])
    )
    flights.upsert(changes, ["flight_id"])
    log.info(
        "merged a delivery of %d months; %d rows quarantined",
        len(months),
        quarantined_count,
    )
    return changes.select("flight_id", "action")


def _import_staged_load(store: Store, load_id: str) -> int:
    staged = conforming.conform_staged(store.staging.read(load=[load_id]))
    complete_records = add_duplicate_index(
        staged.filter(conforming.IS_COMPLETE), "copy"
    )
    flights = with_columns(complete_records, file_name="string(NULL)")
    imported_count, _ = run_concurrently(
        store.spark,
        lambda: store.flights.append(
            _assign_new_flight_ids(store, flights, "copy"), load_id
        ),
        lambda: store.quarantined_staging.append(
            conforming.find_incomplete_flights(staged), load_id
        ),
    )
    return imported_count


def _assign_new_flight_ids(
    store: Store, flights: DataFrame, *key_cols: str
) -> DataFrame:
    """Assign ids above any in flights or bookings, so no new flight matches an orphaned booking."""
    max_id = max(
        table.highest("flight_id") for table in (store.flights, store.bookings)
    )
    return assign_new_ids(flights, key_cols, "flight_id", above=max_id)
