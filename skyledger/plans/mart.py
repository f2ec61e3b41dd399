"""The mart pipeline, from downloaded archives to per-flight economics and dashboard views.

Each table is derived from upstream tables and fully overwritten, so every job is idempotent. A new
version of a table is validated before it replaces the previous one.
"""

import logging
from os import PathLike

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.types import DataType, StructType

from skyledger import schemas
from skyledger.analytics import profitability, views
from skyledger.functions.arithmetic import to_money
from skyledger.functions.costs import STANDARD_COSTS, CostModel
from skyledger.functions.draws import DEFAULT_SEED
from skyledger.functions.expressions import with_columns, named_columns, quoted
from skyledger.operators import audits, rules
from skyledger.operators.archives import merge_archives
from skyledger.operators.cleaning import (
    DEFAULT_SOURCE_FORMAT,
    Spellings,
    clean_extracts,
)
from skyledger.operators.constraints import audit_constraints
from skyledger.operators.economics import flight_economics
from skyledger.operators.fare_sales import (
    ACCEPTED,
    generate_fare_sales,
    validate_fare_sales,
)
from skyledger.operators.flights import (
    AIRPORT_PAIR,
    DEFAULT_COMMERCIAL_SCOPE,
    CommercialScope,
    commercial_flights,
    assign_flight_ids,
)
from skyledger.operators.joins import cross_join_summaries, union_by_name
from skyledger.parallel import run_concurrently
from skyledger.plans.gates import verify, verify_constraints
from skyledger.plans.runs import compute_fingerprint, run_stages
from skyledger.sources.locations import Location, generate_unique_name
from skyledger.sources.scratch import scratch_scope
from skyledger.sources.tables import StagedWrite, Table
from skyledger.sources.unpacking import OK

log = logging.getLogger(__name__)

_ARCHIVE_STATUS_SCHEMA = schemas.schema(
    archive_name=schemas.STRING,
    status=schemas.STRING,
    records=schemas.BIGINT,
    replaced_chars=schemas.BIGINT,
)
_VALIDATED_SALES_SCHEMA = schemas.schema(
    **schemas.get_column_types(schemas.FARE_SALES), status=schemas.STRING
)


class _SalesImport(Table):
    """Accepted and rejected sales, stored as two partitions of a single write."""

    @property
    def _partitions(self) -> dict[str, DataType]:
        return {"accepted": schemas.BOOLEAN}


class Mart:
    """The tables of a mart stored under ``path``.

    ``flight_schema`` is the schema of the flights from which the commercial subset is selected.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | PathLike,
        flight_schema: StructType = schemas.KEYED_FLIGHTS,
    ):
        self.spark = spark
        self.root = root = Location(spark, path)
        self.archives = Table(root, "archives", _ARCHIVE_STATUS_SCHEMA)
        self.staging = Table(root, "flights_staging", schemas.CLEANED_FLIGHTS)
        layout = "flight_date", ["carrier_code", "route", "flight_date"]
        self.flights = Table(root, "flights", schemas.KEYED_FLIGHTS, *layout)
        self.economics = Table(
            root, "flight_economics", schemas.FLIGHT_ECONOMICS, *layout
        )
        route_sort_cols = ["carrier_code", *AIRPORT_PAIR, "flight_date"]
        self.commercial = Table(
            root, "commercial_flights", flight_schema, "flight_date", route_sort_cols
        )
        self.sales_import = _SalesImport(
            root, "fare_sales_import", _VALIDATED_SALES_SCHEMA
        )
        self.sales = Table(
            self.sales_import.folder, "accepted=true", schemas.FARE_SALES
        )
        self.rejected_sales = Table(
            self.sales_import.folder, "accepted=false", _VALIDATED_SALES_SCHEMA
        )
        # Data from the latest refresh, and a marker that exists until it is applied to all tables.
        self.arrived_flights = Table(
            root / "_refresh", "flights", schemas.KEYED_FLIGHTS
        )
        self.arrived_archives = Table(
            root / "_refresh", "archives", _ARCHIVE_STATUS_SCHEMA
        )
        self.pending_refresh = root / "_refresh" / "pending"

    def close_refresh(self) -> None:
        """Mark the pending refresh, if any, as closed."""
        if self.pending_refresh.exists():
            self.pending_refresh.move_to(
                self.root / "_refresh" / "closed" / generate_unique_name("refresh")
            )


def load_staging(mart: Mart, cleaned_records: DataFrame) -> Row:
    """Overwrite the staging table with cleaned records and return audit metrics for the written data."""
    with mart.staging.replacing(cleaned_records) as staged_write:
        return verify(
            "flights_staging",
            audits.audit_staging(staged_write.rows),
            f"total_rows = {staged_write.written}",
            *(
                f"{error_metric} = 0"
                for error_metric in audits.STAGING_ERROR_CONDITIONS
            ),
        )


@scratch_scope()
def load_archives(
    mart: Mart, archives: DataFrame, spellings: Spellings = DEFAULT_SOURCE_FORMAT
) -> Row:
    """Merge and clean archives directly into staging, and record the status of each archive."""
    merged = merge_archives(archives, further_columns=False)
    metrics = load_staging(mart, clean_extracts(merged.records, spellings))
    mart.archives.replace(merged.outcomes)
    if (
        bad_archive_count := mart.archives.read()
        .filter(f"status != '{OK}' OR replaced_chars > 0")
        .count()
    ):
        log.warning(
            "%d archives are faulty: see %s", bad_archive_count, mart.archives.folder
        )
    return metrics


@scratch_scope()
def build_flights(mart: Mart) -> Row:
    """Rebuild the keyed flights table from staging and return its audit metrics."""
    staging = mart.staging.read()
    with mart.flights.replacing(
        assign_flight_ids(staging), in_date_order=True
    ) as staged_write:
        metrics = verify_flights(staging, staged_write.rows)
        # Ids assigned by an interrupted refresh would conflict with the new numbering.
        mart.close_refresh()
    return metrics


def verify_flights(staging: DataFrame, flights: DataFrame, *conditions: str) -> Row:
    """Verify that ``flights`` matches staging and has contiguous ids; return the audit metrics."""
    return verify(
        "flights",
        audits.audit_flights_build(staging, flights),
        "row_count_difference = 0",
        "distinct_flight_ids = total_flights",
        "unused_flight_ids = 0",
        *(
            f"{error_metric} = 0"
            for error_metric in audits.DERIVED_COLUMN_ERROR_CONDITIONS
        ),
        *conditions,
    )


def build_commercial(
    mart: Mart, flights: DataFrame, scope: CommercialScope = DEFAULT_COMMERCIAL_SCOPE
) -> list[Row]:
    """Overwrite the commercial subset and return its overall (month 0) and monthly coverage."""
    with mart.commercial.replacing(commercial_flights(flights, scope)) as staged_write:
        coverage, _ = run_concurrently(
            mart.spark,
            lambda: sorted(audits.commercial_coverage(staged_write.rows).collect()),
            lambda: verify_commercial(staged_write),
        )
    for row in coverage:
        log.info("commercial_flights: %s", row.asDict())
    return coverage


def verify_commercial(staged_write: StagedWrite) -> Row:
    """Verify that the subset contains every written row and that flight ids are unique."""
    counts = staged_write.rows.selectExpr(
        "count(*) AS total", "count(DISTINCT flight_id) AS ids"
    )
    return verify(
        "commercial_flights", counts, f"total = {staged_write.written}", "ids = total"
    )


def load_sales(mart: Mart, sales: DataFrame, commercial: DataFrame) -> dict[str, int]:
    """Overwrite the sales table with valid rows and quarantine the invalid ones.

    Rows are validated before the write, so the table never contains a constraint violation. Returns
    the ``accepted`` and ``rejected`` row counts.
    """
    observation = Observation()
    validated = with_columns(
        validate_fare_sales(sales, commercial), accepted=f"status = {quoted(ACCEPTED)}"
    )
    observed = validated.observe(
        observation,
        *named_columns(
            accepted="count_if(accepted)", rejected="count_if(NOT accepted)"
        ),
    )
    mart.sales_import.replace(observed)
    mart.sales.create()
    log.info("flight_fare_sales: %s", observation.get)
    return observation.get


def build_economics(
    mart: Mart,
    commercial: DataFrame,
    sales: DataFrame,
    cost_model: CostModel = STANDARD_COSTS,
) -> Row:
    """Rebuild the economics table and return its audit metrics and control totals."""
    return publish_economics(mart, flight_economics(commercial, sales, cost_model))


def publish_economics(mart: Mart, economics: DataFrame) -> Row:
    """Overwrite the economics table after verifying one row per flight; return the audit metrics."""
    with mart.economics.replacing(economics) as staged_write:
        return verify(
            "flight_economics",
            audits.audit_economics(staged_write.rows),
            f"total_flights = {staged_write.written}",
            "distinct_flight_ids = total_flights",
        )


def publish_dashboard(
    mart: Mart, database: str | None = None, sales_path: str | None = None
) -> list[str]:
    """Publish the eight dashboard views, optionally over sales stored outside the mart."""
    paths = {
        "economics": mart.economics.folder.path,
        "sales": sales_path or mart.sales.folder.path,
    }
    view_names = views.publish_views(
        mart.spark, profitability.DASHBOARD_VIEWS, paths, database
    )
    log.info("dashboard views: %s", ", ".join(view_names))
    return view_names


def reconcile_dashboard(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Read each dashboard view by name and return its row count and totals. Totals should match."""
    totals = []
    dashboard_views = profitability.DASHBOARD_VIEWS
    for view, df in zip(
        dashboard_views, views.read_views(spark, dashboard_views, database)
    ):
        profit_expr = "sum(total_profit)" if "total_profit" in df.columns else "NULL"
        agg_exprs = named_columns(
            view_name=quoted(view.name),
            row_count="count(*)",
            total_passengers="sum(total_passengers)",
            total_revenue=to_money("sum(total_revenue)"),
            total_profit=to_money(profit_expr),
        )
        totals.append(df.agg(*agg_exprs))
    return union_by_name(totals)


def rebuild_mart(
    mart: Mart,
    archives: DataFrame,
    scope: CommercialScope = DEFAULT_COMMERCIAL_SCOPE,
    cost_model: CostModel = STANDARD_COSTS,
    seed: int = DEFAULT_SEED,
    database: str | None = None,
    resume: bool = True,
    spellings: Spellings = DEFAULT_SOURCE_FORMAT,
) -> DataFrame:
    """Build every table from the archives, publish the views and return the mart's summary.

    Each table is validated before the next is built. An interrupted run resumes from the first
    incomplete stage. If the previous run completed, or the archives or settings changed,
    everything is rebuilt.
    """

    def build_sales() -> None:
        commercial = mart.commercial.read()
        load_sales(mart, generate_fare_sales(commercial, seed), commercial)
        tables = {
            "flight_fare_sales": mart.sales.read(),
            "commercial_flights": commercial,
        }
        verify_constraints(
            audit_constraints(
                tables, {"flight_fare_sales": rules.FARE_SALES_CONSTRAINTS}
            )
        )

    stages = {
        "staging": lambda: load_archives(mart, archives, spellings),
        "flights": lambda: build_flights(mart),
        "commercial": lambda: build_commercial(
            mart, mart.flights.read_between(scope.start, scope.end), scope
        ),
        "sales": build_sales,
        "economics": lambda: build_economics(
            mart, mart.commercial.read(), mart.sales.read(), cost_model
        ),
    }
    run_stages(
        mart.root,
        stages,
        (compute_fingerprint(archives), spellings, scope, cost_model, seed),
        resume,
    )
    publish_dashboard(mart, database)
    return summarize_mart(mart)


def summarize_mart(mart: Mart) -> DataFrame:
    """Return one row with each table's row count and the headline KPIs."""
    tables_by_metric = {
        "merged_rows": mart.staging,
        "flight_rows": mart.flights,
        "commercial_rows": mart.commercial,
        "sales_rows": mart.sales,
    }
    kpis = profitability.executive_kpis(mart.economics.read()).selectExpr(
        "total_flights AS economics_rows",
        "average_arrival_delay",
        "arrival_delay_rate_pct",
        "total_revenue",
        "total_operating_cost",
        "total_profit",
        "weighted_load_factor_pct",
    )
    row_counts = (
        table.read().selectExpr(f"count(*) AS {name}")
        for name, table in tables_by_metric.items()
    )
    return cross_join_summaries(*row_counts, kpis)
