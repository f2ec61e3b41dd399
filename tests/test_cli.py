"""End-to-end tests that run the CLI commands in sequence against files on disk."""

import pytest

from skyledger.cli import main
from skyledger.operators.dimensions import DEFAULT_SEATS
from skyledger.plans import reports
from skyledger.plans.mart import Mart
from skyledger.plans.store import Store
from skyledger.sources.datasets import table_path
from tests.support import collect_sorted_rows, read_input_rows


def run(*args):
    main([str(arg) for arg in args])


def test_stepwise_build_matches_full_mart_rebuild(spark, small_data_dir, tmp_path):
    zip_dir, merged_dir, cleaned_dir, sales_dir = (
        tmp_path / name for name in ("zips", "raw", "clean", "sales")
    )
    zip_dir.mkdir()
    for archive in read_input_rows(small_data_dir, "flight_archives"):
        (zip_dir / archive["archive_name"]).write_bytes(archive["content"])
    scope_args = ["--carriers", "AA", "DL", "--routes", 5]

    run("merge-archives", zip_dir, merged_dir, tmp_path / "skipped")
    run("clean-extracts", merged_dir, cleaned_dir)
    run("load-flights", cleaned_dir, tmp_path / "steps", *scope_args)
    run("estimate-sales", tmp_path / "steps", sales_dir)
    run("load-sales", sales_dir, tmp_path / "steps")
    run("rebuild-mart", zip_dir, tmp_path / "whole", *scope_args)
    run(
        "--save", tmp_path / "report", "report", tmp_path / "whole", "route_performance"
    )

    assert spark.read.parquet(str(tmp_path / "report")).count() == 5
    stepwise_mart = Mart(spark, tmp_path / "steps")
    rebuilt_mart = Mart(spark, tmp_path / "whole")
    assert collect_sorted_rows(stepwise_mart.economics.read()) == collect_sorted_rows(
        rebuilt_mart.economics.read()
    )


def test_builds_store_step_by_step(spark, small_data_dir, tmp_path, capsys):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "jan.csv").write_text(
        "FlightDate,Reporting_Airline,Origin,Dest,Cancelled,Diverted\n1/7/2024,AA,A,B,0,0\n"
    )
    (tmp_path / "fix.csv").write_text(
        "any," * 18 + "names\n2024-01-07,AA,,,A,B,,,,,,90,0,,0,,,,\n"
    )
    airports_path = table_path(small_data_dir, "airport_source")

    run(
        "load-operations",
        airports_path,
        tmp_path / "raw",
        tmp_path / "store",
        "--skip-airports",
    )
    run("merge-delivery", tmp_path / "fix.csv", tmp_path / "store")
    run("load-customers", table_path(small_data_dir, "customers"), tmp_path / "store")
    run("book-flights", tmp_path / "store", "--limit", 1)
    run("report", tmp_path / "store", "delay_by_airline")

    assert "|AA|1|NULL|90.0|1.0|" in capsys.readouterr().out.replace(" ", "")
    assert 0 < Store(spark, tmp_path / "store").bookings.read().count() <= DEFAULT_SEATS


def test_every_report_resolves_against_table_schemas(spark, tmp_path):
    for name in reports.MART_REPORTS:
        assert reports.run_mart_report(Mart(spark, tmp_path), name).columns
    for name in reports.STORE_REPORTS:
        assert reports.run_store_report(Store(spark, tmp_path), name).columns


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        run("query", "anywhere", "no_such_query")
    assert "executive_kpis" in capsys.readouterr().err
