"""The command line: ``python -m skyledger COMMAND ...``, or this package under spark-submit."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.functions.draws import DEFAULT_SEED
from skyledger.functions.parsing import DATE_FORMATS
from skyledger.operators import archives as archive_operators
from skyledger.operators.cleaning import Spellings
from skyledger.operators.flights import DEFAULT_COMMERCIAL_SCOPE, CommercialScope
from skyledger.parallel import ensure_min_parallelism
from skyledger.plans import (
    booking_store,
    exports,
    flight_loads,
    mart,
    mart_refresh,
    reports,
    store_refresh,
)
from skyledger.plans.mart import Mart
from skyledger.plans.store import Store
from skyledger.queries.catalog import QUERIES
from skyledger.session import build_session
from skyledger.sources.csv_files import read_csv, read_csv_by_position
from skyledger.sources.deliveries import (
    read_archive_folder,
    read_monthly_folder,
    stream_monthly_folder,
)
from skyledger.sources.locations import Location
from skyledger.streaming.batches import await_streams
from skyledger.streaming.flights import MonthlyFlightsStream


def inspect_archives(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the CSV members of a folder of ZIP files, and flag drifting headers."""
    return archive_operators.list_archive_contents(
        read_archive_folder(spark, args.archives)
    )


def merge_archives(spark: SparkSession, args: Namespace) -> None:
    """Merge a folder of ZIP files into headered CSV, and list the archives left out."""
    archives = read_archive_folder(spark, args.archives)
    exports.export_merged_archives(archives, args.merged_csv, args.skipped_csv)


def compare_deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show how the archives of a later folder differ from those of an earlier one."""
    folders = (
        read_archive_folder(spark, folder) for folder in (args.earlier, args.later)
    )
    return archive_operators.compare_deliveries(*folders)


def clean_extracts(spark: SparkSession, args: Namespace) -> None:
    """Clean merged CSV into typed CSV."""
    extracts = ensure_min_parallelism(
        read_csv(spark, args.merged_csv, multiline=args.multiline)
    )
    exports.export_cleaned_extracts(extracts, args.cleaned_csv, _build_spellings(args))


def load_flights(spark: SparkSession, args: Namespace) -> None:
    """Build a mart's staging, flights and commercial tables from cleaned CSV."""
    target = Mart(spark, args.mart)
    cleaned = read_csv(spark, args.cleaned_csv, schemas.CLEANED_FLIGHTS, args.multiline)
    mart.load_staging(target, cleaned)
    mart.build_flights(target)
    scope = _build_scope(args)
    mart.build_commercial(
        target, target.flights.read_between(scope.start, scope.end), scope
    )


def estimate_sales(spark: SparkSession, args: Namespace) -> None:
    """Write estimated fare sales for a mart's commercial flights as CSV."""
    exports.export_fare_sales(
        Mart(spark, args.mart).commercial.read(), args.sales_csv, args.seed
    )


def load_sales(spark: SparkSession, args: Namespace) -> None:
    """Load fare sales from CSV into a mart that has flights, and build its economics."""
    target = Mart(spark, args.mart)
    commercial = target.commercial.read()
    sales = read_csv(spark, args.sales_csv, schemas.FARE_SALES, args.multiline)
    mart.load_sales(target, sales, commercial)
    mart.build_economics(target, commercial, target.sales.read())


def rebuild_mart(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build a whole mart from a folder of ZIP files, with estimated sales."""
    return mart.rebuild_mart(
        Mart(spark, args.mart),
        read_archive_folder(spark, args.archives),
        _build_scope(args),
        seed=args.seed,
        database=args.database,
        resume=args.resume,
        spellings=_build_spellings(args),
    )


def refresh_mart(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add the new ZIP files of a folder to a mart, and say what became of each."""
    return mart_refresh.refresh_mart(
        Mart(spark, args.mart),
        read_archive_folder(spark, args.archives),
        _build_spellings(args),
        _build_scope(args),
        seed=args.seed,
        database=args.database,
    )


def load_operations(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add new airports, monthly files and aircraft to a store."""
    store = Store(spark, args.store)
    airports = None if args.skip_airports else spark.read.parquet(args.airports)
    files = None if args.skip_flights else _read_monthly_files(spark, args)
    return booking_store.load_operations(store, airports, files, args.skip_aircraft)


def watch_monthly_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load monthly files into a store as they arrive."""
    job = MonthlyFlightsStream(spark, args.store)
    files = stream_monthly_folder(spark, args.monthly_files, multiline=args.multiline)
    await_streams(*job.start(files, args.every))
    return job.result.read()


def stage_flights(spark: SparkSession, args: Namespace) -> None:
    """Add CSV with the 19 staging columns, in their order, to a store's staging table."""
    flight_loads.stage_csv(Store(spark, args.store), args.csv, args.multiline)


def import_staged(spark: SparkSession, args: Namespace) -> None:
    """Append a store's staged flights to its flight table, and clear staging."""
    flight_loads.import_staged_flights(Store(spark, args.store))


def merge_delivery(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a corrected delivery, as CSV in staging order, into a store's flights."""
    delivery = read_csv_by_position(
        spark, args.csv, schemas.STAGED_FLIGHTS, args.multiline
    )
    return (
        flight_loads.merge_delivery(Store(spark, args.store), delivery)
        .groupBy("action")
        .count()
    )


def load_customers(spark: SparkSession, args: Namespace) -> None:
    """Make a list of people, with estimated signup dates and tiers, a store's customers."""
    people = spark.read.parquet(args.people)
    booking_store.load_customers(Store(spark, args.store), people, args.seed)


def book_flights(spark: SparkSession, args: Namespace) -> None:
    """Add estimated bookings for those of a store's flights that have none."""
    store = Store(spark, args.store)
    flights = store.flights.read()
    if args.limit is not None:
        flights = flights.orderBy("flight_id").limit(args.limit)
    fleet = store.aircraft.read()
    members = store.customers.read()
    booking_store.book_flights(store, flights, fleet, members, args.seed)


def rebuild_store(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build a whole booking store from airports, monthly files and a list of people."""
    return booking_store.rebuild_booking_store(
        Store(spark, args.store),
        spark.read.parquet(args.airports),
        _read_monthly_files(spark, args),
        spark.read.parquet(args.people),
        seed=args.seed,
        database=args.database,
        resume=args.resume,
    )


def refresh_store(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add the new monthly files of a folder to a booking store, and book their flights."""
    store = Store(spark, args.store)
    files = _read_monthly_files(spark, args)
    return store_refresh.refresh_booking_store(store, files, args.seed, args.database)


def publish_views(spark: SparkSession, args: Namespace) -> None:
    """Store the dashboard views of a mart, a store or both in a catalog database."""
    if args.mart:
        mart.publish_dashboard(Mart(spark, args.mart), args.database)
    if args.store:
        booking_store.publish_dashboard(Store(spark, args.store), args.database)


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report over a mart or a store that has been built."""
    if not Location(spark, args.folder).exists():
        raise FileNotFoundError(f"no mart or store in {args.folder}")
    if args.name in reports.MART_REPORTS:
        return reports.run_mart_report(Mart(spark, args.folder), args.name)
    return reports.run_store_report(Store(spark, args.folder), args.name)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a query over a folder of input tables."""
    return QUERIES[args.name](spark, args.data_dir)


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    result = args.command(build_session(), args)
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.show, truncate=40)


def _build_scope(args: Namespace) -> CommercialScope:
    return CommercialScope(tuple(args.carriers), args.start, args.end, args.routes)


def _build_spellings(args: Namespace) -> Spellings:
    return Spellings(tuple(args.null_tokens), tuple(args.date_formats))


def _read_monthly_files(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_monthly_folder(spark, args.monthly_files, args.multiline)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger")
    parser.add_argument(
        "--save", metavar="NEW_FOLDER", help="write the result there as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=40, help="otherwise print so many rows of it"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *paths: str, options: Sequence = ()
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = commands.add_parser(
            name, help=summary, description=summary, parents=options
        )
        subparser.set_defaults(command=command)
        for path in paths:
            subparser.add_argument(path)
        return subparser

    scope = argparse.ArgumentParser(add_help=False)
    scope.add_argument(
        "--carriers", nargs="+", default=DEFAULT_COMMERCIAL_SCOPE.carriers
    )
    scope.add_argument(
        "--start", type=date.fromisoformat, default=DEFAULT_COMMERCIAL_SCOPE.start
    )
    scope.add_argument(
        "--end", type=date.fromisoformat, default=DEFAULT_COMMERCIAL_SCOPE.end
    )
    scope.add_argument("--routes", type=int, default=DEFAULT_COMMERCIAL_SCOPE.routes)

    seed = argparse.ArgumentParser(add_help=False)
    seed.add_argument("--seed", type=int, default=DEFAULT_SEED)

    csv = argparse.ArgumentParser(add_help=False)
    csv.add_argument(
        "--multiline",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="whether values may hold line breaks; if not, many tasks share a large file",
    )

    spellings = argparse.ArgumentParser(add_help=False)
    spellings.add_argument(
        "--null-tokens", nargs="+", default=(), help="such as NA NULL"
    )
    spellings.add_argument("--date-formats", nargs="+", default=DATE_FORMATS)

    refresh = argparse.ArgumentParser(add_help=False, parents=[seed])
    refresh.add_argument(
        "--database", help="store the dashboard views in this catalog database"
    )

    rebuild = argparse.ArgumentParser(add_help=False, parents=[refresh])
    rebuild.add_argument(
        "--resume", action=argparse.BooleanOptionalAction, default=True
    )

    add(inspect_archives, "archives")
    add(merge_archives, "archives", "merged_csv", "skipped_csv")
    add(compare_deliveries, "earlier", "later")
    add(clean_extracts, "merged_csv", "cleaned_csv", options=[csv, spellings])
    add(load_flights, "cleaned_csv", "mart", options=[csv, scope])
    add(estimate_sales, "mart", "sales_csv", options=[seed])
    add(load_sales, "sales_csv", "mart", options=[csv])
    add(rebuild_mart, "archives", "mart", options=[scope, spellings, rebuild])
    add(refresh_mart, "archives", "mart", options=[scope, spellings, refresh])
    operations = add(
        load_operations, "airports", "monthly_files", "store", options=[csv]
    )
    for step in ("airports", "flights", "aircraft"):
        operations.add_argument(f"--skip-{step}", action="store_true")
    add(watch_monthly_files, "monthly_files", "store", options=[csv]).add_argument(
        "--every",
        help='keep looking this often, such as "5 minutes"; by default catch up and end',
    )
    add(stage_flights, "csv", "store", options=[csv])
    add(import_staged, "store")
    add(merge_delivery, "csv", "store", options=[csv])
    add(load_customers, "people", "store", options=[seed])
    add(book_flights, "store", options=[seed]).add_argument(
        "--limit",
        type=int,
        help="for a trial, book only so many flights with the lowest ids",
    )
    add(
        rebuild_store,
        "airports",
        "monthly_files",
        "people",
        "store",
        options=[csv, rebuild],
    )
    add(refresh_store, "monthly_files", "store", options=[csv, refresh])
    publishing = add(publish_views, "database")
    publishing.add_argument("--mart")
    publishing.add_argument("--store")
    all_reports = reports.MART_REPORTS | reports.STORE_REPORTS
    _add_name_argument(
        add(report, "folder"), {name: run for name, (run, _) in all_reports.items()}
    )
    _add_name_argument(add(query, "data_dir"), QUERIES)
    return parser


def _add_name_argument(
    parser: argparse.ArgumentParser, functions: Mapping[str, Callable]
) -> None:
    """Add the argument ``name``, and explain each choice by the first line of its docstring."""
    parser.add_argument("name", choices=functions, metavar="name")
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}: {function.__doc__.splitlines()[0]}"
        for name, function in functions.items()
    )
