"""Test each stream with out-of-order input in three files and a failure and restart midway."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet
import pytest

from skyledger import schemas
from skyledger.queries import streams
from skyledger.sources.datasets import (
    INPUT_SCHEMAS,
    read_table,
    read_tables,
    stream_table,
    table_path,
)
from skyledger.sources.deliveries import stream_monthly_folder
from skyledger.sources.locations import Location
from skyledger.streaming.batches import start_foreach_batch, await_streams
from skyledger.streaming.bookings import FlightOccupancyStream, RouteRevenueStream
from skyledger.streaming.flights import (
    DailyCarrierDelaysStream,
    StagedFlightsDedupStream,
    MonthlyFlightsStream,
)
from tests import by_hand
from tests.support import (
    SimulatedJobFailure,
    make_arrow_table,
    assert_matches_sql,
    sort_rows,
    collect_sorted_rows,
    read_input_rows,
    table,
)


@pytest.fixture
def feed(spark, odd_data_dir, tmp_path, monkeypatch):
    def run_with_restart(job, table_name: str, last_write_method: str) -> None:
        """Fail the second micro-batch just after ``last_write_method`` to force a full replay."""
        arrow_table = pyarrow.parquet.read_table(table_path(odd_data_dir, table_name))
        input_dir = Path(table_path(str(tmp_path), table_name))
        input_dir.mkdir()

        def ingest_file(file_index: int) -> None:
            pyarrow.parquet.write_table(
                arrow_table[file_index::3], input_dir / f"{file_index}.parquet"
            )
            await_streams(
                *job.start(
                    stream_table(spark, str(tmp_path), table_name, files_per_batch=1)
                )
            )

        def write_then_fail(
            *args, original_write=getattr(job.result, last_write_method)
        ):
            original_write(*args)
            raise SimulatedJobFailure("stopped for the test")

        ingest_file(0)
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the"
        ):
            patch.setattr(job.result, last_write_method, write_then_fail)
            ingest_file(1)
        ingest_file(2)

    return run_with_restart


def compute_expected_airline_months(data_dir: str) -> list[tuple]:
    metrics = {}
    for file in read_input_rows(data_dir, "monthly_files"):
        for flight in filter(
            by_hand.is_complete, by_hand.parse_monthly_records(file["content"]) or []
        ):
            key = (flight["flight_date"].replace(day=1), flight["reporting_airline"])
            metrics.setdefault(key, Counter()).update(
                flights=1,
                cancelled=int(flight["cancelled"]),
                diverted=int(flight["diverted"]),
                late=int((flight["arr_delay_minutes"] or 0) >= 15),
            )
    return sort_rows((*key, *counts.values()) for key, counts in metrics.items())


def test_monthly_flights_in_single_batch(spark, data_dir):
    assert collect_sorted_rows(
        streams.stream_monthly_flights(spark, data_dir)
    ) == compute_expected_airline_months(data_dir)


def test_monthly_flights(spark, feed, odd_data_dir, tmp_path):
    job = MonthlyFlightsStream(spark, tmp_path / "out")
    feed(job, "monthly_files", "accumulate")

    expected = compute_expected_airline_months(odd_data_dir)
    assert collect_sorted_rows(job.result.read()) == expected
    assert job.store.flights.read().count() == sum(row[2] for row in expected)
    assert collect_sorted_rows(
        job.store.files.read().filter("is_rejected"), "file_name"
    ) == [
        ("empty.csv",),
        ("flagless.csv",),
    ]


def test_monthly_flights_ingests_new_files_while_running(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = MonthlyFlightsStream(spark, tmp_path / "out")
    (query,) = job.start(
        stream_monthly_folder(spark, str(tmp_path / "inbox")), every="1 second"
    )
    try:
        staged_file = tmp_path / "jan.csv"
        staged_file.write_text(
            "FlightDate,Reporting_Airline,Origin,Dest,Cancelled,Diverted\n1/7/2024,AA,A,B,1,0\n"
        )
        staged_file.rename(tmp_path / "inbox" / "jan.csv")
        # The first call may return after a trigger that listed files just before this one arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert [row[1:] for row in job.result.read().collect()] == [("AA", 1, 1, 0, 0)]


def test_daily_carrier_delays(spark, feed, odd_data_dir, tmp_path):
    job = DailyCarrierDelaysStream(spark, tmp_path / "out")
    feed(job, "flight_extracts", "upsert")

    assert_matches_sql(job.result.read(), "stream_daily_carrier_delays", odd_data_dir)
    aggregated_count = sum(row.total_flights for row in job.result.read().collect())
    input_count = len(read_input_rows(odd_data_dir, "flight_extracts"))
    assert job.quarantine.read().count() == input_count - aggregated_count > 0


def test_staged_flights_deduplication(spark, feed, odd_data_dir, tmp_path):
    job = StagedFlightsDedupStream(spark, tmp_path / "out")
    feed(job, "staging_flights", "append")

    assert_matches_sql(
        job.result.read(), "stream_distinct_staged_flights", odd_data_dir
    )
    staged_rows = map(
        by_hand.conformed, read_input_rows(odd_data_dir, "staging_flights")
    )
    assert (
        job.quarantine.read().count()
        == sum(not by_hand.is_complete(row) for row in staged_rows)
        > 0
    )


def test_route_revenue(spark, feed, odd_data_dir, tmp_path):
    job = RouteRevenueStream(
        read_table(spark, odd_data_dir, "ops_flights"), tmp_path / "out"
    )
    feed(job, "bookings", "accumulate")

    assert_matches_sql(job.result.read(), "stream_route_revenue", odd_data_dir)
    aggregated_count = sum(row.total_bookings for row in job.result.read().collect())
    assert (
        job.quarantine.read().count()
        == len(read_input_rows(odd_data_dir, "bookings")) - aggregated_count
        > 0
    )


def test_flight_occupancy(spark, feed, odd_data_dir, tmp_path):
    job = FlightOccupancyStream(
        *read_tables(spark, odd_data_dir, "ops_flights", "aircraft"), tmp_path / "out"
    )
    feed(job, "bookings", "append")

    assert_matches_sql(
        job.current().drop("flight_date"), "stream_flight_fill", odd_data_dir
    )


def measure_batch_costs(
    spark, job, data_dir: Path, table_name: str, batches: list[list[dict]]
) -> list[tuple]:
    """Return the number of state rows updated and output rows written for each micro-batch."""
    input_dir = Path(table_path(str(data_dir), table_name))
    input_dir.mkdir()
    for batch_index, rows in enumerate(batches):
        part_file = input_dir / f"{batch_index}.parquet"
        pyarrow.parquet.write_table(
            make_arrow_table(INPUT_SCHEMAS[table_name], rows), part_file
        )
    queries = job.start(
        stream_table(spark, str(data_dir), table_name, files_per_batch=1)
    )
    await_streams(*queries)
    state_rows_updated = [
        progress.stateOperators[0].numRowsUpdated
        for progress in queries[0].recentProgress
    ]
    rows_written = [
        count
        for _, count in collect_sorted_rows(job.result.scan().groupBy("load").count())
    ]
    return list(zip(state_rows_updated, rows_written, strict=True))


def test_flight_occupancy_batch_cost_does_not_grow_with_history(spark, tmp_path):
    flights = [
        {"flight_id": flight_id, "flight_date": "2024-01-31"} for flight_id in range(61)
    ]
    lookup_dfs = table(spark, schemas.OPS_FLIGHTS, flights), table(
        spark, schemas.AIRCRAFT, []
    )
    job = FlightOccupancyStream(*lookup_dfs, tmp_path / "out")
    batches = [
        [
            {"flight_id": flight_id, "booking_date": f"2024-01-{day + 1:02}"}
            for flight_id in [*range(10 * day, 10 * day + 10), *[60] * 30]
        ]
        for day in range(6)
    ]

    assert (
        measure_batch_costs(spark, job, tmp_path, "bookings", batches) == [(11, 11)] * 6
    )
    (oversold_flight,) = job.current().filter("is_oversold").collect()
    assert (
        oversold_flight.flight_id,
        oversold_flight.seats_sold,
        oversold_flight.nearly_full_date.day,
    ) == (60, 180, 5)


def test_staged_flights_batch_cost_does_not_grow_with_history(spark, tmp_path):
    job = StagedFlightsDedupStream(spark, tmp_path / "out")
    flight = dict(flightdate="2024-01-07", reporting_airline="AA", origin="A", dest="B")
    batches = [
        [flight | {"tail_number": f"N{batch_index}-{i}"} for i in range(10)]
        + [flight] * 30
        for batch_index in range(6)
    ]

    costs = measure_batch_costs(spark, job, tmp_path, "staging_flights", batches)

    assert costs == [(11, 11)] + [(11, 10)] * 5


def test_await_streams_stops_earlier_query_on_failure(spark, odd_data_dir, tmp_path):
    def fail_batch(*_):
        raise SimulatedJobFailure("stopped for the test")

    stream_df = stream_table(spark, odd_data_dir, "aircraft")
    root = Location(spark, tmp_path)
    long_running_query = start_foreach_batch(
        stream_df, lambda *_: None, root, "endless", every="1 second"
    )
    with pytest.raises(Exception, match="stopped for the"):
        await_streams(
            long_running_query,
            start_foreach_batch(
                stream_df, fail_batch, root, "failing", every="1 second"
            ),
        )
    assert not long_running_query.isActive
