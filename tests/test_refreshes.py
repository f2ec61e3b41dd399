from collections import Counter
from datetime import date
from pathlib import Path

from skyledger import schemas
from skyledger.functions.expressions import with_columns
from skyledger.operators.archives import EXTRACT_HEADERS, compare_deliveries
from skyledger.operators.cleaning import Spellings
from skyledger.operators.flights import CommercialScope
from skyledger.plans import booking_store
from skyledger.plans import mart as jobs
from skyledger.plans.mart import Mart
from skyledger.plans.mart_refresh import refresh_mart
from skyledger.plans.store import Store
from skyledger.plans.store_refresh import refresh_booking_store
from skyledger.queries import mart_builds
from tests import by_hand
from tests.support import (
    sort_rows,
    collect_sorted_rows,
    stopping_at,
    read_input_rows,
    table,
    make_zip_archive,
)

TWO_ROUTE_SCOPE = CommercialScope(routes=2)
SLASH_DATE_FORMATS = Spellings(("NA",), ("yyyy-MM-dd", "yyyy/MM/dd"))


def archives(spark, **records: list[str] | bytes):
    header = "FL_DATE,ORIGIN,TAIL_NUM,OP_UNIQUE_CARRIER,DEST,DISTANCE\n"

    def build_content(lines) -> bytes:
        if isinstance(lines, bytes):
            return lines
        return make_zip_archive(
            {"a.csv": header + "".join(f"{line},AA,Z,500\n" for line in lines)}
        )

    rows = [
        {"archive_name": name, "content": build_content(lines)}
        for name, lines in records.items()
    ]
    return table(spark, schemas.ARCHIVES, rows)


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    return {
        part_file: part_file.stat().st_mtime_ns
        for part_file in directory.glob("[!_]*/**/*.parquet")
    }


def count_records_by_archive(data_dir: str, table_name: str) -> dict[str, Counter]:
    return {
        row["archive_name"]: Counter(
            by_hand.parse_archive_records(row["content"], EXTRACT_HEADERS)
        )
        for row in read_input_rows(data_dir, table_name)
    }


def test_compare_deliveries_treats_records_as_multisets(spark, data_dir):
    earlier, later = (
        count_records_by_archive(data_dir, f"{prefix}_archives")
        for prefix in ("flight", "later")
    )
    expected = []
    for name, new in later.items():
        old = earlier.get(name, Counter())
        conditions = [not new, name not in earlier, not old, new == old, True]
        status = ["no_records", "new", "repaired", "unchanged", "restated"][
            conditions.index(True)
        ]
        expected.append(
            (
                name,
                status,
                *(counts.total() for counts in (new, old, new - old, old - new)),
            )
        )

    assert collect_sorted_rows(
        mart_builds.compare_deliveries(spark, data_dir)
    ) == sort_rows(expected)


def test_compare_deliveries_covers_all_statuses(spark):
    line_a = "2024-01-01,A,N1"
    line_b = "2024-01-01,B,"
    earlier_df = archives(
        spark,
        a=[line_a, line_b],
        b=[line_a, line_b],
        c=b"made-up junk",
        d=[line_a],
        gone=[line_a],
    )
    later_df = archives(
        spark,
        a=[line_b, line_a],
        b=[line_a] * 3,
        c=[line_a],
        d=['x,"open'],
        e=[line_b],
        f=[],
    )
    assert collect_sorted_rows(compare_deliveries(earlier_df, later_df)) == [
        ("a", "unchanged", 2, 2, 0, 0, None),
        ("b", "restated", 3, 2, 2, 1, None),
        ("c", "repaired", 1, 0, 1, 0, None),
        ("d", "no_records", 0, 1, 0, 1, "open_quote"),
        ("e", "new", 1, 0, 1, 0, None),
        ("f", "no_records", 0, 0, 0, 0, "header_only"),
    ]


def test_mart_refresh_after_failure_reranks_routes_and_preserves_unchanged_rows(
    spark, tmp_path
):
    mart = Mart(spark, tmp_path)
    initial_df = archives(
        spark, a=["2024-03-01,A,N1"] * 3 + ["2024-04-01,B,N1"], b=b"made-up junk"
    )
    jobs.rebuild_mart(mart, initial_df, TWO_ROUTE_SCOPE)
    initial_flights = collect_sorted_rows(mart.flights.read())
    initial_mtimes = get_parquet_mtimes(tmp_path / "flights")
    retained_economics = collect_sorted_rows(
        mart.economics.read().filter("origin_airport = 'A'")
    )
    later_df = archives(
        spark,
        a=["2024-01-01,X,N9"],
        b=["2024/04/02,C,NA", "2024-01-05,C, NA"],
        c=[],
        d=['"'],
    )

    with stopping_at(jobs, "publish_economics"):
        refresh_mart(mart, later_df, SLASH_DATE_FORMATS, TWO_ROUTE_SCOPE)
    assert spark.table("vw_executive_summary").first().total_flights == 4
    outcomes_df = refresh_mart(
        mart,
        archives(spark, e=["2024-01-01,D,N2"]),
        SLASH_DATE_FORMATS,
        TWO_ROUTE_SCOPE,
    )

    assert collect_sorted_rows(outcomes_df, "archive_name", "outcome", "records") == [
        ("e", "added", 1)
    ]
    assert (
        collect_sorted_rows(mart.flights.read().filter("flight_id <= 4"))
        == initial_flights
    )
    new_flights_df = mart.flights.read().filter("flight_id > 4")
    assert collect_sorted_rows(
        new_flights_df, "flight_id", "flight_date", "tail_number"
    ) == [
        (5, date(2024, 1, 5), "NA"),
        (6, date(2024, 4, 2), None),
        (7, date(2024, 1, 1), "N2"),
    ]
    unchanged_files = (
        initial_mtimes.items() & get_parquet_mtimes(tmp_path / "flights").items()
    )
    assert {part_file.parent.name for part_file, _ in unchanged_files} == {
        "month=2024-03-01"
    }
    assert (
        collect_sorted_rows(mart.economics.read().filter("flight_id <= 4"))
        == retained_economics
    )
    assert collect_sorted_rows(mart.sales.read().groupBy("flight_id").count()) == [
        (flight_id, 3) for flight_id in (1, 2, 3, 5, 6)
    ]
    routes_df = spark.table("vw_route_performance")
    assert collect_sorted_rows(routes_df, "route", "total_flights") == [
        ("A-Z", 3),
        ("C-Z", 2),
    ]

    mtimes_before_rerun = get_parquet_mtimes(tmp_path)
    rerun_outcomes_df = refresh_mart(
        mart, later_df, SLASH_DATE_FORMATS, TWO_ROUTE_SCOPE
    )
    assert get_parquet_mtimes(tmp_path) == mtimes_before_rerun
    assert dict(
        collect_sorted_rows(rerun_outcomes_df, "archive_name", "outcome")
    ) == dict(a="skipped", b="skipped", c="empty", d="unreadable")


def test_mart_refresh_matches_reference_on_input_archives(spark, data_dir):
    earlier, later = (
        count_records_by_archive(data_dir, f"{prefix}_archives")
        for prefix in ("flight", "later")
    )
    existing_count = sum(counts.total() for counts in earlier.values())
    added_count = sum(
        counts.total() for name, counts in later.items() if not earlier.get(name)
    )

    rows = sorted(mart_builds.refresh_mart(spark, data_dir).collect())

    assert [row[:2] for row in rows] == [
        (i + 1, i >= existing_count) for i in range(existing_count + added_count)
    ]
    for flag_col, flights in {
        "was_commercial": rows[:existing_count],
        "is_commercial": rows,
    }.items():
        route_by_flight = {
            row.flight_id: (row.origin_airport, row.destination_airport)
            for row in flights
            if row.carrier_code in ("AA", "DL", "UA")
            and not (row.cancelled or row.diverted)
            if row.flight_date and row.flight_date.year == 2024
        }
        route_counts = Counter(route_by_flight.values())
        ranked_routes = sorted(
            route_counts,
            key=lambda route: (
                -route_counts[route],
                [(code is None, code) for code in route],
            ),
        )
        top_routes = {route for route in ranked_routes[:130] if None not in route}
        expected_ids = {
            flight_id
            for flight_id, route in route_by_flight.items()
            if route in top_routes
        }
        assert {row.flight_id for row in rows if row[flag_col]} == expected_ids
    for row in rows:
        assert (row.ticket_revenue is not None) == (
            row.is_commercial and row.distance is not None
        )
        if row.was_commercial and row.is_commercial:
            assert row.previous_revenue == row.ticket_revenue


def test_store_refresh_after_failure_books_each_new_flight_once(spark, tmp_path):
    store = Store(spark, tmp_path)
    flight_defaults = dict(
        flight_date="2024-01-07", reporting_airline="AA", origin="A", dest="B"
    )
    existing_flights = [{"flight_id": 1, "tail_number": "N1"}, {"flight_id": 2}]
    store.flights.append(
        with_columns(
            table(spark, schemas.OPS_FLIGHTS, existing_flights, **flight_defaults),
            file_name="'old'",
        )
    )
    customer = {"customer_id": 1, "loyalty_tier": "Gold"}
    store.customers.replace(table(spark, schemas.CUSTOMERS, [customer]))
    existing_bookings = [
        {"booking_id": 5, "flight_id": 1},
        {"booking_id": 9, "flight_id": 10**7},
    ]
    store.bookings.append(
        table(
            spark, schemas.BOOKINGS, existing_bookings, customer_id=1, ticket_price=10
        )
    )
    csv_text = (
        "FlightDate,Reporting_Airline,Origin,Dest,Cancelled,Diverted,Tail_Number\n"
    )
    csv_text += "2024-02-01,AA,A,C,0,0,N1\n2024-02-02,AA,A,C,1,0,N2\n"
    files_df = spark.createDataFrame([("feb.csv", csv_text)], schemas.MONTHLY_FILES)

    with stopping_at(booking_store, "book_flights"):
        refresh_booking_store(store, files_df)
    january, february = sorted(refresh_booking_store(store, files_df).collect())

    new_bookings = store.bookings.read().filter("booking_id > 9").collect()
    assert january[1:] == (2, 0, 1, 1, 10, 0, 0)
    assert february[1:] == (
        0,
        2,
        1,
        0,
        0,
        len(new_bookings),
        sum(row.ticket_price for row in new_bookings),
    )
    (booked_flight_id,) = {row.flight_id for row in new_bookings}
    assert booked_flight_id > 10**7 and len(new_bookings) <= 76
    assert (
        spark.table("vw_customer_ltv").first().total_bookings == len(new_bookings) + 2
    )
    mtimes_before_rerun = get_parquet_mtimes(tmp_path)
    assert sorted(refresh_booking_store(store, files_df).collect()) == [
        january,
        february,
    ]
    assert get_parquet_mtimes(tmp_path) == mtimes_before_rerun
