from datetime import date
from decimal import Decimal
from itertools import product
from urllib.parse import urlparse

import duckdb
import pytest
from pyarrow.parquet import ParquetFile

from skyledger import schemas
from skyledger.analytics import profitability
from skyledger.analytics.views import list_published_views
from skyledger.functions.costs import CostModel
from skyledger.operators import audits
from skyledger.operators.economics import flight_economics
from skyledger.operators.flights import (
    CommercialScope,
    commercial_flights,
    rank_top_routes,
)
from skyledger.plans import mart as jobs
from skyledger.plans.gates import DataQualityError
from skyledger.plans.mart import Mart
from skyledger.plans.mart_refresh import refresh_mart
from skyledger.plans.selective_tables import publish_bookings
from skyledger.plans.store import Store
from skyledger.queries import mart_builds
from skyledger.sources.datasets import read_table
from skyledger.sources.deliveries import read_archive_folder
from skyledger.sources.scratch import get_checkpoint_dir
from tests import by_hand
from tests.support import (
    collect_sorted_rows,
    stopping_at,
    read_input_rows,
    table,
    make_zip_archive,
)


def flights(spark, rows):
    return table(
        spark,
        schemas.FLIGHTS,
        [{"flight_id": flight_id} | row for flight_id, row in enumerate(rows, start=1)],
        flight_date="2024-01-07",
        carrier_code="AA",
        origin_airport="ATL",
        destination_airport="BOS",
        cancelled=False,
        diverted=False,
    )


def parse_decimals(text: str) -> tuple:
    return tuple(None if token == "null" else Decimal(token) for token in text.split())


@pytest.fixture
def worked_example(spark):
    """Return four flights and their fare sales, whose expected economics were calculated by hand."""
    distances_and_delays = [(1000, 14), (1000, 15), (300, 180), (0, None)]
    capacities_and_sales = [
        (200, [(123, 200), (18, 330), (9, 580)]),
        (200, [(123, 200), (18, 330), (9, 580)]),
        (100, [(67, 110), (9, 180), (4, 320)]),
        (0, [(0, 110), (0, 180), (0, 320)]),
    ]
    sales = [
        dict(
            flight_id=flight_id,
            seat_capacity=seats,
            passengers=passengers,
            ticket_revenue=passengers * fare,
        )
        for flight_id, (seats, class_sales) in enumerate(capacities_and_sales, start=1)
        for passengers, fare in class_sales
    ]
    return (
        flights(
            spark,
            [
                {"distance": miles, "arrival_delay": delay}
                for miles, delay in distances_and_delays
            ],
        ),
        table(spark, schemas.FARE_SALES, sales, fare_class="Economy"),
    )


def test_flight_economics_match_expected_values(worked_example):
    economics_df = flight_economics(*worked_example)

    assert [row[18:] for row in sorted(economics_df.collect())] == [
        parse_decimals("35760 238.40 0.75 30300 5460 0.1527 35.76 0.1788"),
        parse_decimals("35760 238.40 0.75 31800 3960 0.1107 35.76 0.1788"),
        parse_decimals("10270 128.38 0.80 33260 -22990 -2.2386 34.2333 0.3423"),
        parse_decimals("0 null null 12000 -12000 null null null"),
    ]
    assert collect_sorted_rows(profitability.executive_kpis(economics_df)) == [
        parse_decimals("4 380 81790 107360 -25570 -31.26 76.00 69.67 50.00")
    ]


def test_route_reports_order_nulls_and_ties(spark):
    def make_route_rows(route, profit, num_delayed, num_flights):
        rows = [
            {"is_arrival_delayed_15": index < num_delayed}
            for index in range(num_flights)
        ]
        return [row | {"route": route, "estimated_profit": profit} for row in rows]

    rows = [
        *make_route_rows("B", 1, 1, 5),
        *make_route_rows("A", 1, 0, 5),
        *make_route_rows("N", None, 0, 5),
    ]
    rows += [
        *make_route_rows("L", -1, 4000, 20_001),
        *make_route_rows("quiet", 9, 4, 4),
    ]
    economics_df = table(spark, schemas.FLIGHT_ECONOMICS, rows, ticket_revenue=1)

    def collect_routes(report_fn):
        return [
            row.route for row in report_fn(economics_df, min_flights=5, k=3).collect()
        ]

    assert collect_routes(profitability.most_profitable_routes) == ["N", "A", "B"]
    assert collect_routes(profitability.least_profitable_routes) == ["L", "A", "B"]
    # Route L's delay rate rounds to 20.00%, but its exact rate is just below the 20% threshold.
    assert collect_routes(profitability.unreliable_revenue_routes) == ["B"]


def test_scope_is_configurable_and_null_airport_counts_toward_top_routes(spark):
    scope = CommercialScope(("WN",), date(2023, 6, 1), date(2023, 7, 1), routes=2)
    in_scope_row = {"carrier_code": "WN", "flight_date": "2023-06-01"}
    rows = [
        in_scope_row,
        in_scope_row | {"origin_airport": "BOS", "destination_airport": "ATL"},
        in_scope_row | {"origin_airport": None},
        in_scope_row | {"origin_airport": None},
        in_scope_row | {"flight_date": "2023-07-01"},
        in_scope_row | {"diverted": None},
        in_scope_row | {"carrier_code": "AA"},
    ]

    assert collect_sorted_rows(rank_top_routes(flights(spark, rows), scope)) == [
        (1, None, "BOS", 2),
        (2, "ATL", "BOS", 1),
    ]
    assert collect_sorted_rows(
        commercial_flights(flights(spark, rows), scope), "flight_id"
    ) == [(1,)]


def test_revenue_efficiency_ranks_by_rounded_rasm_with_nulls_first(spark):
    # Routes B and A both round to 0.5000, so A ranks first even though B has slightly more revenue.
    revenues = {"B": 5000.40, "A": 4999.60, **{f"R{n:02}": 100 - n for n in range(20)}}
    rows = [
        {"route": route, "ticket_revenue": revenue}
        for route, revenue in revenues.items()
    ]
    rows = [*rows, {"route": "Z", "ticket_revenue": 1, "distance": None}] * 2
    rows.append({"route": "quiet", "ticket_revenue": 9999})
    economics_df = table(
        spark, schemas.FLIGHT_ECONOMICS, rows, seat_capacity=100, distance=100
    )

    ranked_rows = profitability.route_revenue_efficiency(
        economics_df, min_flights=2
    ).collect()

    assert [row.route for row in ranked_rows] == [
        "Z",
        "A",
        "B",
        *(f"R{n:02}" for n in range(17)),
    ]
    assert tuple(row.route_rasm for row in ranked_rows[:4]) == parse_decimals(
        "null 0.5 0.5 0.01"
    )


def test_break_even_and_dashboard_slices_match_expected_values(worked_example):
    economics_df = flight_economics(*worked_example)
    (route,) = profitability.route_break_even(economics_df).collect()
    # 380 passengers in 500 seats incur 8,360 in variable costs, leaving 73,430 toward fixed costs of 99,000.
    assert route[-2:] == pytest.approx((0.76, 0.76 * 99_000 / 73_430))

    slices = collect_sorted_rows(profitability.dashboard_slices(economics_df))
    assert [row[:3] for row in slices] == list(
        product(["AA", "ALL"], [0, 1], ["ALL", "ATL-BOS"])
    )
    assert {row[3:] for row in slices} == {
        parse_decimals("4 380 81790 -25570 -31.26 76.00 50.00")
    }


def test_duplicate_ids_fail_build_and_preserve_tables_and_views(
    spark, tmp_path, worked_example
):
    mart = Mart(spark, tmp_path, schemas.FLIGHTS)
    mart.sales.create()
    jobs.build_commercial(mart, worked_example[0])
    jobs.build_economics(mart, *worked_example)
    jobs.publish_dashboard(mart)

    duplicates_df = flights(spark, [{"flight_id": 1}, {"flight_id": 1}])
    with pytest.raises(DataQualityError, match="commercial_flights"):
        jobs.build_commercial(mart, duplicates_df)
    with pytest.raises(DataQualityError, match="flight_economics"):
        jobs.build_economics(mart, duplicates_df, worked_example[1])

    assert collect_sorted_rows(mart.commercial.read()) == collect_sorted_rows(
        worked_example[0]
    )
    assert spark.table("vw_executive_summary").first().total_flights == 4


def test_date_filter_prunes_month_partitions(spark, tmp_path, worked_example):
    mart = Mart(spark, tmp_path, schemas.FLIGHTS)
    jobs.build_commercial(mart, flights(spark, [{}, {"flight_date": "2024-02-01"}]))
    jobs.build_economics(mart, mart.commercial.read(), worked_example[1])
    february_files = list(tmp_path.glob("*/month=2024-02-01/*.parquet"))
    for part_file in february_files:
        # Corrupt the file so that the read fails unless this partition is pruned.
        part_file.write_bytes(b"not parquet")

    assert len(february_files) == 2
    for mart_table in (mart.commercial, mart.economics):
        january_df = mart_table.read_between(date(2024, 1, 1), date(2024, 1, 31))
        assert collect_sorted_rows(january_df, "flight_id") == [(1,)]


def test_publish_bookings_requires_unique_ids_and_supports_data_skipping(
    spark, tmp_path, data_dir
):
    store = Store(spark, tmp_path)
    bookings_df = read_table(spark, data_dir, "bookings")
    publish_bookings(store, bookings_df)
    with pytest.raises(DataQualityError, match="bookings"):
        publish_bookings(store, bookings_df.union(bookings_df.limit(1)))

    assert store.bookings.read().count() == bookings_df.count()
    for part_file in tmp_path.glob("bookings/*/*.parquet"):
        sort_keys = duckdb.sql(
            f"SELECT class_id, flight_id FROM '{part_file}'"
        ).fetchall()
        assert sort_keys == sorted(sort_keys)
        customer_id_metadata = ParquetFile(part_file).metadata.row_group(0).column(2)
        bloom_filter_query = f"FROM parquet_metadata('{part_file}') WHERE bloom_filter_offset IS NOT NULL"
        # Parquet omits the Bloom filter when a column chunk is fully dictionary-encoded.
        assert (
            customer_id_metadata.has_dictionary_page
            or duckdb.sql(bloom_filter_query).fetchall()
        )


def test_preview_writes_no_checkpoints(spark, small_data_dir):
    checkpoints_before = get_checkpoint_dir(spark).names()
    assert mart_builds.flights_preview(spark, small_data_dir).count() == 25
    assert get_checkpoint_dir(spark).names() == checkpoints_before


def test_build_audits_detect_injected_errors(spark):
    valid_defaults = dict(
        flight_date="2024-01-07", flight_year=2024, flight_month=1, day_of_week_number=0
    ) | dict(
        origin_airport="A", destination_airport="B", route="A-B", carrier_code="AA"
    )
    invalid_rows = [
        {"flight_id": 1, "flight_year": 2023},
        {"flight_id": 1, "flight_month": 13},
        {"flight_id": 4, "day_of_week_number": 7},
        {"flight_id": 5, "route": "B-A"},
        {"flight_id": None, "route": None, "origin_airport": None},
    ]
    inconsistent_flag_row = {"is_arrival_delayed_15": True, "arrival_delay": 14}
    staging_df = table(
        spark, schemas.CLEANED_FLIGHTS, [inconsistent_flag_row] + [{}] * 5
    )

    keyed_df = table(spark, schemas.KEYED_FLIGHTS, invalid_rows, **valid_defaults)
    metrics = audits.audit_flights_build(staging_df, keyed_df).first()

    single_error_metrics = [
        *audits.DERIVED_COLUMN_ERROR_CONDITIONS,
        "row_count_difference",
        "missing_flight_ids",
    ]
    assert {name: metrics[name] for name in single_error_metrics} == dict.fromkeys(
        single_error_metrics, 1
    )
    assert (
        metrics.distinct_flight_ids,
        metrics.unused_flight_ids,
        metrics.missing_routes,
    ) == (3, 2, 1)
    assert (
        audits.audit_staging(staging_df).first().inconsistent_arrival_delay_flags == 1
    )


def test_flights_are_partitioned_by_month_and_sorted_by_carrier_and_route(
    spark, small_data_dir
):
    files = mart_builds.build_flights_table(spark, small_data_dir).inputFiles()
    part_files = [file for file in files if file.endswith(".parquet")]
    assert len(part_files) >= 12
    for part_file in part_files:
        rows = ParquetFile(urlparse(part_file).path).read().to_pylist()
        sort_keys = [(row["carrier_code"] or "", row["route"] or "") for row in rows]
        assert sort_keys == sorted(sort_keys)
        assert len({(row["flight_year"], row["flight_month"]) for row in rows}) == 1


def test_views_match_reports_and_reflect_rebuilt_table(spark, tmp_path, worked_example):
    mart = Mart(spark, tmp_path)
    mart.sales.replace(worked_example[1])
    jobs.build_economics(mart, *worked_example)
    jobs.publish_dashboard(mart)
    assert spark.table("vw_executive_summary").first().total_profit == -25570

    jobs.build_economics(mart, *worked_example, CostModel(per_flight=0))

    assert spark.table("vw_executive_summary").first().total_profit == 48000 - 25570
    economics_df = mart.economics.read()
    reports_by_view = {
        "vw_carrier_performance": profitability.carrier_performance(economics_df),
        "vw_day_of_week_performance": profitability.weekday_performance(economics_df),
        "vw_delay_impact": profitability.delay_impact(economics_df),
        "vw_distance_band_performance": profitability.distance_band_performance(
            economics_df
        ),
        "vw_fare_class_performance": profitability.fare_class_performance(
            mart.sales.read()
        ),
        "vw_monthly_performance": profitability.monthly_performance(economics_df),
        "vw_route_performance": profitability.route_performance(economics_df),
    }
    for view_name, report_df in reports_by_view.items():
        assert spark.table(view_name).dtypes == report_df.dtypes
        assert collect_sorted_rows(spark.table(view_name)) == collect_sorted_rows(
            report_df
        )


def test_views_can_be_persisted_to_database(spark, tmp_path):
    mart = Mart(spark, tmp_path)
    mart.economics.create()
    mart.sales.create()
    spark.sql("CREATE DATABASE dashboards")
    for name in list_published_views(spark):
        spark.catalog.dropTempView(name)

    published_views = jobs.publish_dashboard(mart, database="dashboards")

    assert published_views == sorted(
        view.name for view in profitability.DASHBOARD_VIEWS
    )
    assert (
        spark.newSession()
        .table("dashboards.vw_executive_summary")
        .first()
        .total_flights
        == 0
    )


def test_rebuild_is_resumable_and_idempotent(spark, data_dir, tmp_path):
    mart = Mart(spark, tmp_path)
    archives_df = read_table(spark, data_dir, "flight_archives")
    with stopping_at(jobs, "build_economics"):
        jobs.rebuild_mart(mart, archives_df)
    committed_files = set(tmp_path.glob("**/*.parquet"))

    resumed = jobs.rebuild_mart(mart, archives_df).first()
    assert committed_files < set(tmp_path.glob("**/*.parquet"))
    rerun = jobs.rebuild_mart(mart, archives_df.repartition(3)).first()
    assert not committed_files & set(tmp_path.glob("**/*.parquet"))

    source_row_count = 0
    for archive in read_input_rows(data_dir, "flight_archives"):
        members = by_hand.read_archive_members(archive["content"]) or {}
        source_row_count += len(
            next((rows for name, rows in members.items() if name.endswith(".csv")), [])[
                1:
            ]
        )
    num_with_distance = mart.commercial.read().filter("distance IS NOT NULL").count()
    assert resumed == rerun
    assert rerun.merged_rows == rerun.flight_rows == source_row_count
    assert (rerun.economics_rows, rerun.sales_rows) == (
        num_with_distance,
        3 * num_with_distance,
    )
    assert (
        mart.rejected_sales.read().count()
        == 3 * (rerun.commercial_rows - num_with_distance)
        > 0
    )
    assert rerun.total_profit == rerun.total_revenue - rerun.total_operating_cost
    assert 69 <= rerun.weighted_load_factor_pct <= 91


def test_interrupted_rebuild_restarts_when_archives_are_added(spark, tmp_path):
    mart = Mart(spark, tmp_path / "mart")
    archive = make_zip_archive({"a.csv": "ORIGIN\n" + "AAA\n" * 10})
    (tmp_path / "jan.zip").write_bytes(archive)
    with stopping_at(jobs, "build_flights"):
        jobs.rebuild_mart(mart, read_archive_folder(spark, str(tmp_path)))
    for name in ("feb.zip", "mar.zip"):
        (tmp_path / name).write_bytes(archive)
    with pytest.raises(RuntimeError, match="unfinished"):
        refresh_mart(mart, read_archive_folder(spark, str(tmp_path)))

    summary = jobs.rebuild_mart(mart, read_archive_folder(spark, str(tmp_path))).first()

    assert summary.merged_rows == summary.flight_rows == 30


def test_rebuild_handles_empty_input(spark, empty_data_dir):
    assert collect_sorted_rows(mart_builds.rebuild_mart(spark, empty_data_dir)) == [
        (0,) * 5 + (None,) * 6
    ]
