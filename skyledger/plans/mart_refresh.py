"""Incrementally load newly delivered archives into a mart, preserving existing flight ids.

A refresh first stages the new flights with their ids and writes a pending marker. All later steps
are idempotent, so the next call completes an interrupted refresh before reading its own archives.
"""

import logging

from pyspark.sql import DataFrame

from skyledger import schemas
from skyledger.functions.costs import STANDARD_COSTS, CostModel
from skyledger.functions.draws import DEFAULT_SEED
from skyledger.functions.expressions import with_columns, case_when, quoted
from skyledger.operators.archives import merge_archives
from skyledger.operators.cleaning import (
    DEFAULT_SOURCE_FORMAT,
    Spellings,
    clean_extracts,
)
from skyledger.operators.economics import flight_economics
from skyledger.operators.fare_sales import generate_fare_sales
from skyledger.operators.flights import (
    DEFAULT_COMMERCIAL_SCOPE,
    CommercialScope,
    commercial_flights,
    assign_flight_ids,
)
from skyledger.operators.joins import union_by_name
from skyledger.plans import mart as jobs
from skyledger.plans.mart import Mart
from skyledger.plans.runs import require_finished
from skyledger.sources.scratch import materialize, materialized, scratch_scope
from skyledger.sources.unpacking import OK

log = logging.getLogger(__name__)


def refresh_mart(
    mart: Mart,
    archives: DataFrame,
    source_format: Spellings = DEFAULT_SOURCE_FORMAT,
    scope: CommercialScope = DEFAULT_COMMERCIAL_SCOPE,
    costs: CostModel = STANDARD_COSTS,
    seed: int = DEFAULT_SEED,
    database: str | None = None,
) -> DataFrame:
    """Load the archives that have no records loaded under their name yet, and update all tables.

    New flights continue the id sequence in schedule order, and only their month partitions are
    rewritten. Routes are re-ranked: sales and economics rows are estimated for flights that enter
    the commercial subset, deleted for those that leave it, and unchanged for the rest. Pass the
    same ``scope``, ``costs`` and ``seed`` that the mart was built with.

    Returns each archive with its ``outcome``: ``added``, ``skipped``, ``empty`` or ``unreadable``.
    """
    require_finished(mart.root)
    _apply_pending_refresh(mart, scope, costs, seed)
    report = _stage_new_archives(archives, mart, source_format)
    _apply_pending_refresh(mart, scope, costs, seed)
    jobs.publish_dashboard(mart, database)
    log.info("archives: %s", dict(report.groupBy("outcome").count().collect()))
    return report


@materialized
def _stage_new_archives(
    archives: DataFrame, mart: Mart, source_format: Spellings
) -> DataFrame:
    """Stage any flights from new archives as a pending refresh; return each archive's outcome."""
    loaded = mart.archives.read().filter("records > 0").select("archive_name")
    merged = merge_archives(archives.join(loaded, "archive_name", "left_anti"), False)
    staged = materialize(clean_extracts(merged.records, source_format))
    if not staged.isEmpty():
        max_id = (
            mart.flights.read().selectExpr("coalesce(max(flight_id), 0)").first()[0]
        )
        with mart.arrived_flights.replacing(
            assign_flight_ids(staged, above=max_id)
        ) as draft:
            jobs.verify_flights(staged, draft.rows, f"minimum_flight_id = {max_id + 1}")
        mart.arrived_archives.replace(merged.outcomes)
        mart.pending_refresh.write()
    outcome = case_when(
        [("records > 0", "'added'"), (f"status = {quoted(OK)}", "'empty'")]
    )
    skipped = loaded.join(archives, "archive_name", "left_semi")
    return union_by_name(
        [
            with_columns(merged.outcomes, outcome=f"coalesce({outcome}, 'unreadable')"),
            with_columns(skipped, outcome="'skipped'"),
        ]
    )


@scratch_scope()
def _apply_pending_refresh(
    mart: Mart, scope: CommercialScope, costs: CostModel, seed: int
) -> None:
    if not mart.pending_refresh.exists():
        return
    for table in (mart.commercial, mart.sales_import, mart.economics, mart.archives):
        table.recover()
    mart.flights.upsert(mart.arrived_flights.read(), ["flight_id"])

    commercial = commercial_flights(
        mart.flights.read_between(scope.start, scope.end), scope
    )
    # Commit the commercial table last, so that a retry identifies the same flights as new to it.
    with mart.commercial.replacing(commercial) as draft:
        jobs.verify_commercial(draft)
        previous_ids = mart.commercial.read().select("flight_id")
        retained_ids = previous_ids.join(draft.rows, "flight_id", "left_semi")
        added_flights = draft.rows.join(previous_ids, "flight_id", "left_anti")

        def filter_retained(df: DataFrame) -> DataFrame:
            return df.join(retained_ids, "flight_id", "left_semi")

        sales = filter_retained(
            mart.sales_import.read().select(*schemas.FARE_SALES.names)
        )
        jobs.load_sales(
            mart,
            sales.unionByName(generate_fare_sales(added_flights, seed)),
            draft.rows,
        )
        added_economics = flight_economics(added_flights, mart.sales.read(), costs)
        jobs.publish_economics(
            mart, filter_retained(mart.economics.read()).unionByName(added_economics)
        )

    new_archives = mart.arrived_archives.read()
    unchanged_archives = mart.archives.read().join(
        new_archives, "archive_name", "left_anti"
    )
    mart.archives.replace(unchanged_archives.unionByName(new_archives))
    mart.close_refresh()
