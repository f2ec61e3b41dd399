import json

import pytest

from skyledger import schemas
from skyledger.plans import flight_loads
from skyledger.plans.store import Store
from skyledger.sources.datasets import read_table
from skyledger.sources.deliveries import read_file_blocks, read_monthly_folder
from skyledger.sources.locations import Location
from skyledger.sources.tables import Table
from tests import by_hand
from tests.support import sort_rows, collect_sorted_rows, stopping_at, read_input_rows

FLIGHT_KEY_COLUMNS = (
    "flight_date",
    "reporting_airline",
    "flight_number",
    "origin",
    "dest",
    "crs_dep_time",
)
CSV_HEADER = "FlightDate,Reporting_Airline,Origin,Dest,Cancelled,Diverted\n"


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


def read_complete_staged_flights(data_dir):
    flights = map(by_hand.conformed, read_input_rows(data_dir, "staging_flights"))
    return list(filter(by_hand.is_complete, flights))


def assert_new_ids(rows, existing_flights):
    ids = {row.flight_id for row in rows}
    assert len(ids) == len(rows) and min(ids) > max(
        flight["flight_id"] for flight in existing_flights
    )


def test_loads_new_files_incrementally(spark, store, tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()

    def run_load():
        return flight_loads.load_monthly_files(
            store, read_monthly_folder(spark, str(raw_dir))
        )

    assert run_load().loaded_rows == 0
    (raw_dir / "jan.csv").write_text(
        CSV_HEADER + "2024-01-07,AA,A,B,0,0\n\nsoon,AA,A,B,0,0\n"
    )
    (raw_dir / "empty.csv").write_text("")
    first_report = run_load()
    assert collect_sorted_rows(first_report.files) == [
        ("empty.csv", True, 0, 0),
        ("jan.csv", False, 1, 1),
    ]
    (raw_dir / "feb.csv").write_text(CSV_HEADER + "2024-02-07,AA,A,B,0,0\n" * 2)
    second_report = run_load()

    assert (
        first_report.loaded_rows,
        first_report.quarantined_rows,
        second_report.loaded_rows,
    ) == (1, 1, 2)
    assert [row.file_name for row in sorted(store.flights.read().collect())] == [
        "jan.csv",
        "feb.csv",
        "feb.csv",
    ]
    (quarantined,) = store.quarantined_records.read().collect()
    assert (
        quarantined.line_number,
        json.loads(quarantined.delivered)["flightdate"],
    ) == (4, "soon")


def test_rejected_files_are_reported_until_fixed_then_loaded_once(
    spark, store, tmp_path
):
    record = "2024-01-07,AA,A,B,0,0\n"
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()

    def write_and_load(**file_contents):
        for name, content in file_contents.items():
            (raw_dir / f"{name}.csv").write_text(content)
        report = flight_loads.load_monthly_files(
            store, read_monthly_folder(spark, str(raw_dir))
        )
        return collect_sorted_rows(report.files)

    rejected = [("feb.csv", True, 0, 0), ("jan.csv", True, 0, 0)]
    assert (
        write_and_load(
            jan="", feb=CSV_HEADER + record + '2024-02-01,"AA,A,B,0,0\n' + record * 9
        )
        == rejected
    )
    assert write_and_load() == rejected
    assert write_and_load(jan=CSV_HEADER + record * 100) == [
        rejected[0],
        ("jan.csv", False, 100, 0),
    ]
    assert (
        write_and_load() == collect_sorted_rows(store.rejected_files()) == rejected[:1]
    )
    assert store.flights.read().count() == 100


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_non_multiline_csv_is_split_across_partitions(spark, store, tmp_path, ending):
    lines = [
        CSV_HEADER.strip(),
        *(f'2024-01-07,"A,{n}",A,B,0,0' for n in range(3000)),
        "",
        "x,,,,0,0",
    ]
    (tmp_path / "year.csv").write_bytes(ending.join(lines).encode())
    files_df = read_monthly_folder(
        spark, str(tmp_path), multiline=False, part_bytes=1000
    )

    flight_loads.load_monthly_files(store, files_df)

    assert (
        read_file_blocks(files_df).selectExpr("spark_partition_id()").distinct().count()
        == 8
    )
    loaded_rows = collect_sorted_rows(store.flights.read(), "reporting_airline")
    assert loaded_rows == sort_rows([f"A,{n}"] for n in range(3000))
    assert collect_sorted_rows(store.quarantined_records.read(), "line_number") == [
        (3003,)
    ]


@pytest.mark.parametrize("completed_writes", [1, 2])
def test_interrupted_file_load_completes_on_retry(spark, store, completed_writes):
    content = CSV_HEADER + "2024-01-07,AA,A,B,0,0\n,,,,0,0\n"
    files_df = spark.createDataFrame([("jan.csv", content)], schemas.MONTHLY_FILES)
    with stopping_at(Location, "move_to", completed_writes + 1):
        flight_loads.load_monthly_files(store, files_df)

    flight_loads.load_monthly_files(store, files_df)

    assert store.flights.read().count() == store.quarantined_records.read().count() == 1
    assert collect_sorted_rows(store.files.read()) == [("jan.csv", False, 1, 1)]


@pytest.mark.parametrize(
    ("owner", "function", "call"),
    [(Location, "move_to", 2), (Table, "clear", 1)],
    ids=["between the two writes", "before staging is cleared"],
)
def test_interrupted_import_does_not_lose_or_duplicate_rows(
    store, tmp_path, owner, function, call
):
    record = "2024-01-07,AA,N1,12,AAA,BBB,0830,,,,,,1.0,,0.0,100.0,,,\n"
    (tmp_path / "staged.csv").write_text("any," * 18 + "names\n" + record + record[10:])
    flight_loads.stage_csv(store, str(tmp_path / "staged.csv"))
    with stopping_at(owner, function, call):
        flight_loads.import_staged_flights(store)
    assert store.staging.read().count() == 2

    flight_loads.stage_csv(store, str(tmp_path / "staged.csv"))
    flight_loads.import_staged_flights(store)

    flights = store.flights.read().collect()
    assert [(f.flight_number, f.crs_dep_time, f.cancelled) for f in flights] == [
        ("12", 830, True)
    ] * 2
    assert flights[0].flight_id != flights[1].flight_id
    assert (store.quarantined_staging.read().count(), store.staging.read().count()) == (
        2,
        0,
    )
