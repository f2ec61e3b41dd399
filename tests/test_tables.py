from datetime import date
from types import SimpleNamespace

import pytest

from skyledger.parallel import run_concurrently
from skyledger.schemas import BIGINT, DATE, INT, STRING, schema
from skyledger.sources import scratch
from skyledger.sources.csv_files import read_csv, read_csv_by_position, write_csv
from skyledger.sources.locations import Location
from skyledger.sources.tables import AppendTable, Table
from tests.support import SimulatedJobFailure, collect_sorted_rows, stopping_at, table

TOTALS_SCHEMA = schema(day=DATE, total=BIGINT)
JAN_1 = date(2024, 1, 1)
JAN_2 = date(2024, 1, 2)
FEB_1 = date(2024, 2, 1)


@pytest.fixture
def totals(spark):
    return lambda *rows: table(
        spark, TOTALS_SCHEMA, [dict(zip(TOTALS_SCHEMA.names, row)) for row in rows]
    )


@pytest.fixture
def monthly(spark, tmp_path):
    return Table(Location(spark, tmp_path), "totals", TOTALS_SCHEMA, monthly_by="day")


@pytest.fixture
def growing(spark, tmp_path):
    return AppendTable(
        Location(spark, tmp_path), "totals", TOTALS_SCHEMA, monthly_by="day"
    )


def test_empty_table_is_readable_by_path_without_explicit_schema(
    spark, growing, totals
):
    assert collect_sorted_rows(growing.read()) == []
    growing.append(totals((JAN_1, 1)))
    growing.clear()
    df = spark.read.parquet(growing.folder.path)
    assert (df.schema, df.count(), growing.loads()) == (TOTALS_SCHEMA, 0, [])


def test_read_between_prunes_month_partitions(monthly, totals, tmp_path):
    monthly.replace(totals((JAN_1, 1), (JAN_2, 2), (FEB_1, 3), (None, 4)))
    for part_file in tmp_path.glob("totals/month=2024-02-01/*.parquet"):
        # Corrupt this partition so the read fails unless it is pruned.
        part_file.write_bytes(b"not parquet")
    assert collect_sorted_rows(monthly.read_between(JAN_2, date(2024, 1, 31))) == [
        (JAN_2, 2)
    ]


def test_failed_write_or_validation_preserves_existing_rows(spark, monthly, totals):
    monthly.replace(totals((JAN_1, 1)))
    failing_df = spark.range(1).selectExpr(
        "current_date() AS day", "bigint(raise_error('bad')) total"
    )
    with pytest.raises(Exception, match="bad"):
        monthly.replace(failing_df)
    with pytest.raises(SimulatedJobFailure), monthly.replacing(
        totals((FEB_1, 2))
    ) as staged:
        assert collect_sorted_rows(staged.rows) == [(FEB_1, 2)]
        raise SimulatedJobFailure
    monthly.recover()
    assert collect_sorted_rows(monthly.read()) == [(JAN_1, 1)]


def test_recover_completes_replace_interrupted_between_renames(monthly, totals):
    monthly.replace(totals((JAN_1, 1)))
    with stopping_at(Location, "move_to", call=2):
        monthly.replace(totals((FEB_1, 2)))
    monthly.recover()
    assert collect_sorted_rows(monthly.read()) == [(FEB_1, 2)]


def test_append_is_atomic_and_idempotent(growing, totals):
    df = totals((JAN_1, 1), (FEB_1, 2))
    with stopping_at(Location, "move_to"):
        growing.append(df, "first")
    assert collect_sorted_rows(growing.read()) == []

    assert [growing.append(df, "first"), growing.append(df, "first")] == [2, 0]
    assert (
        collect_sorted_rows(growing.read())
        == collect_sorted_rows(growing.read(load=["first"]))
        == collect_sorted_rows(df)
    )


def test_append_absent_skips_existing_keys(growing, totals):
    growing.append(totals((JAN_1, 1), (None, 2)))
    assert (
        growing.append_absent(totals((JAN_1, 7), (None, 8), (FEB_1, 9)), ["day"]) == 1
    )
    assert collect_sorted_rows(growing.read(), "total") == [(1,), (2,), (9,)]


def test_high_water_mark_does_not_rescan_old_loads(growing, totals, tmp_path):
    assert growing.highest("total") == 0
    growing.append(totals((JAN_1, 7)), "old")
    assert growing.highest("total") == 7
    for part_file in tmp_path.glob("totals/load=old/*/*.parquet"):
        # Corrupt this load so that any rescan fails.
        part_file.write_bytes(b"not parquet")

    growing.append(totals((JAN_1, 3)))
    assert growing.highest("total") == 7
    growing.append(totals((FEB_1, 9)))
    assert growing.highest("total") == 9
    growing.clear()
    assert growing.highest("total") == 0


def test_upsert_rewrites_only_affected_partitions(monthly, totals, tmp_path):
    monthly.upsert(totals((JAN_1, 1), (JAN_2, 2), (FEB_1, 3)), ["day"])
    february_files = set(tmp_path.glob("totals/month=2024-02-01/*"))

    monthly.upsert(totals((JAN_2, 20)), ["day"])

    assert collect_sorted_rows(monthly.read()) == [(JAN_1, 1), (JAN_2, 20), (FEB_1, 3)]
    assert set(tmp_path.glob("totals/month=2024-02-01/*")) == february_files


def test_accumulate_merges_null_date_partition(monthly, totals):
    monthly.accumulate(totals((None, 1)), ["day"], "first")
    monthly.accumulate(totals((None, 2)), ["day"], "second")
    assert collect_sorted_rows(monthly.read()) == [(None, 3)]


@pytest.mark.parametrize(
    ("owner", "function", "call"),
    [(Location, "write", 1), (Table, "_write", 2), (Location, "move_to", 1)],
    ids=["before it is ready", "before the overwrite", "after the overwrite"],
)
def test_interrupted_accumulate_is_applied_exactly_once(
    monthly, totals, owner, function, call
):
    monthly.accumulate(totals((JAN_1, 1), (JAN_2, 2)), ["day"], "first")
    second_batch_df = totals((JAN_1, 10), (FEB_1, 30))
    with stopping_at(owner, function, call):
        monthly.accumulate(second_batch_df, ["day"], "second")

    for _ in range(2):
        monthly.accumulate(second_batch_df, ["day"], "second")

    assert collect_sorted_rows(monthly.read()) == [(JAN_1, 11), (JAN_2, 2), (FEB_1, 30)]


def test_first_accumulate_interrupted_after_rename_is_not_reapplied(monthly, totals):
    with stopping_at(Location, "move_to", call=2):
        monthly.accumulate(totals((JAN_1, 1)), ["day"], "first")
    monthly.accumulate(totals((JAN_1, 1)), ["day"], "first")
    assert collect_sorted_rows(monthly.read()) == [(JAN_1, 1)]


def test_csv_round_trips_edge_case_strings(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        "\ta",
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        "a\r\nb",
        "\r",
        "#",
        "ñ",
    ]
    csv_schema = schema(first=STRING, number=INT, last=STRING)
    rows = [{"first": text, "number": i, "last": text} for i, text in enumerate(texts)]
    input_df = table(spark, csv_schema, rows)

    assert write_csv(input_df, str(tmp_path / "out")) == len(texts)
    assert collect_sorted_rows(
        read_csv_by_position(spark, str(tmp_path / "out"), csv_schema)
    ) == collect_sorted_rows(input_df)


def test_write_csv_does_not_overwrite_unrelated_files(totals, tmp_path):
    (tmp_path / "notes.csv").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.csv"):
        with pytest.raises(FileExistsError):
            write_csv(totals(), str(path))
    assert (tmp_path / "notes.csv").read_text() == "keep me"


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path)).collect()
    with pytest.raises(ValueError, match="lacks the columns"):
        read_csv(spark, str(tmp_path), TOTALS_SCHEMA)


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark, totals):
    checkpoint_dir = scratch.get_checkpoint_dir(spark)
    unscoped_df = scratch.materialize(totals((JAN_1, 1)))
    with scratch.scratch_scope():
        (scoped_df,) = run_concurrently(spark, lambda: scratch.materialize(unscoped_df))
        part_file = Location(spark, scoped_df.inputFiles()[0])
        assert part_file.qualified().startswith(checkpoint_dir.qualified())
    assert not part_file.exists()
    assert collect_sorted_rows(unscoped_df) == [(JAN_1, 1)]


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
