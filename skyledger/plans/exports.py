"""Jobs that export CSV with a header row. Each overwrites its previous output and returns metrics."""

import logging
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Observation

from skyledger.functions.arithmetic import mean
from skyledger.functions.draws import DEFAULT_SEED
from skyledger.functions.expressions import named_columns, quoted
from skyledger.operators.archives import merge_archives
from skyledger.operators.cleaning import (
    DEFAULT_SOURCE_FORMAT,
    Spellings,
    clean_extracts,
)
from skyledger.operators.dimensions import (
    DEFAULT_EMAIL_DOMAIN,
    TIER_SHARES,
    enrich_customers,
)
from skyledger.operators.fare_sales import FARE_CLASS_NAMES, generate_fare_sales
from skyledger.parallel import run_concurrently
from skyledger.sources.csv_files import write_csv
from skyledger.sources.scratch import scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    rows: int
    columns: int
    skipped_archives: int
    replaced_chars: int = 0


@dataclass(frozen=True)
class ClassTotals:
    passengers: int | None
    revenue: Decimal | None
    mean_fare: Decimal | None


@dataclass(frozen=True)
class SalesReport:
    records: int
    flights: int
    classes: dict[str, ClassTotals]


@scratch_scope()
def export_merged_archives(
    archives: DataFrame, output_path: str, skipped_path: str
) -> MergeReport:
    """Write all columns of all archives to ``output_path`` and list skipped ones in ``skipped_path``."""
    merged = merge_archives(archives)
    row_count, skipped_count, replaced_chars = run_concurrently(
        archives.sparkSession,
        lambda: write_csv(merged.records, output_path),
        lambda: write_csv(merged.skipped, skipped_path),
        lambda: merged.outcomes.selectExpr("coalesce(sum(replaced_chars), 0)").first()[
            0
        ],
    )
    report = MergeReport(
        row_count, len(merged.records.columns), skipped_count, replaced_chars
    )
    log.info(
        "merged into %s: %s; see %s for skipped archives",
        output_path,
        report,
        skipped_path,
    )
    return report


def export_cleaned_extracts(
    extracts: DataFrame,
    output_path: str,
    source_format: Spellings = DEFAULT_SOURCE_FORMAT,
) -> int:
    """Write the cleaned records and return the row count."""
    row_count = write_csv(clean_extracts(extracts, source_format), output_path)
    log.info("wrote %d cleaned rows to %s", row_count, output_path)
    return row_count


def export_fare_sales(
    commercial_flights: DataFrame, output_path: str, seed: int = DEFAULT_SEED
) -> SalesReport:
    """Write estimated fare sales for the flights and return the totals observed during the write."""
    class_metrics = {}
    for name in FARE_CLASS_NAMES:
        if_in_class = f"IF(fare_class = {quoted(name)}, {{}}, NULL)".format
        class_metrics[name] = (
            f"struct(sum({if_in_class('passengers')}), sum({if_in_class('ticket_revenue')}), "
            f"{mean(if_in_class('average_fare'))})"
        )
    observation = Observation()
    sales = generate_fare_sales(commercial_flights, seed)
    flight_count_expr = f"count_if(fare_class = {quoted(FARE_CLASS_NAMES[0])})"
    row_count = write_csv(
        sales.observe(
            observation, *named_columns(flights=flight_count_expr, **class_metrics)
        ),
        output_path,
    )
    metrics = observation.get
    class_totals = {name: ClassTotals(*metrics[name]) for name in FARE_CLASS_NAMES}
    report = SalesReport(row_count, metrics["flights"], class_totals)
    log.info("wrote fare sales to %s: %s", output_path, report)
    return report


def export_customers(
    raw_customers: DataFrame,
    output_path: str,
    seed: int = DEFAULT_SEED,
    domain: str = DEFAULT_EMAIL_DOMAIN,
) -> dict[str, int]:
    """Write the enriched customers and return the customer count per loyalty tier."""
    observation = Observation()
    count_exprs = {
        tier: f"count_if(loyalty_tier = {quoted(tier)})" for tier in TIER_SHARES
    }
    write_csv(
        enrich_customers(raw_customers, seed, domain).observe(
            observation, *named_columns(**count_exprs)
        ),
        output_path,
    )
    log.info("wrote customers to %s: %s", output_path, observation.get)
    return observation.get
