import csv
import io
import random
import zipfile

import pytest

from skyledger import schemas
from skyledger.operators.archives import (
    EXTRACT_HEADERS,
    list_archive_contents,
    merge_archives,
)
from skyledger.plans.exports import MergeReport, export_merged_archives
from skyledger.queries import mart_builds
from skyledger.sources import deliveries, unpacking
from skyledger.sources.csv_files import read_csv
from skyledger.sources.deliveries import read_archive_folder
from tests import by_hand
from tests.support import (
    sort_rows,
    collect_sorted_rows,
    read_input_rows,
    table,
    make_zip_archive,
)


def archives(spark, **contents):
    rows = [
        {"archive_name": name, "content": content} for name, content in contents.items()
    ]
    return table(spark, schemas.ARCHIVES, rows)


def test_inventory_lists_every_csv_member(spark, any_data_dir):
    expected = []
    for name, content in _read_sorted_archives(any_data_dir):
        members = by_hand.read_archive_members(content)
        csv_members = {
            m: rows for m, rows in (members or {}).items() if m.lower().endswith(".csv")
        }
        if not csv_members:
            expected.append(
                [name, 0, None, "no_csv" if members else "bad_zip", None, None, None]
            )
        for position, (member, rows) in enumerate(csv_members.items(), start=1):
            details = (
                ["ok", len(rows[0]), rows[0], rows[1:6]] if rows else ["unreadable"]
            )
            expected.append([name, position, member, *details, None, None, None][:7])
    first_header = next(row[5] for row in expected if row[5])

    assert collect_sorted_rows(
        mart_builds.inspect_archives(spark, any_data_dir)
    ) == sort_rows([*row, row[5] and row[5] != first_header] for row in expected)


def test_merge_matches_columns_by_name(spark, any_data_dir):
    expected = []
    for name, content in _read_sorted_archives(any_data_dir):
        members = by_hand.read_archive_members(content) or {}
        rows = next(
            (rows for member, rows in members.items() if member.endswith(".csv")), []
        )
        for record in rows[1:]:
            fields = dict(zip(rows[0], record))
            expected.append(
                [name, *(fields.get(header) or None for header in EXTRACT_HEADERS)]
            )

    assert collect_sorted_rows(
        mart_builds.merge_archives(spark, any_data_dir)
    ) == sort_rows(expected)


def test_export_keeps_extra_columns_and_overwrites_existing_output(spark, tmp_path):
    output_path = str(tmp_path / "merged")
    skipped_path = str(tmp_path / "skipped")
    export_merged_archives(
        archives(spark, old=make_zip_archive({"a.csv": "OLD\n1\n"})),
        output_path,
        skipped_path,
    )
    archives_df = archives(
        spark,
        a=make_zip_archive(
            {"a.csv": "ORIGIN,gate.no,,origin\nAAA,7,unnamed,lower,surplus\n"}
        ),
        b=make_zip_archive({"b.csv": "DEST,ORIGIN\nCCC,BBB\n"}),
        c=b"made-up bytes that are no archive",
    )

    report = export_merged_archives(archives_df, output_path, skipped_path)

    merged_df = read_csv(spark, output_path)
    assert report == MergeReport(rows=2, columns=26, skipped_archives=1)
    assert merged_df.columns == ["archive_name", *EXTRACT_HEADERS, "gate.no", "origin_"]
    assert collect_sorted_rows(merged_df, "ORIGIN", "DEST", "`gate.no`", "origin_") == [
        ("AAA", None, "7", "lower"),
        ("BBB", "CCC", None, None),
    ]
    assert collect_sorted_rows(read_csv(spark, skipped_path)) == [("c", "bad_zip")]


def test_corruption_at_end_of_large_member_yields_no_rows(spark):
    intact = make_zip_archive(
        {"a.csv": "ORIGIN\n" + "AAA\n" * 50_000 + "END\n"}, zipfile.ZIP_STORED
    )
    # Corrupt the last record so that the checksum no longer matches.
    archives_df = archives(spark, intact=intact, damaged=intact.replace(b"END", b"end"))

    merged = merge_archives(archives_df)

    assert collect_sorted_rows(merged.records.groupBy("archive_name").count()) == [
        ("intact", 50_001)
    ]
    assert collect_sorted_rows(merged.skipped) == [("damaged", "bad_zip")]
    assert merged.records.selectExpr("spark_partition_id()").distinct().count() > 1


@pytest.mark.parametrize("sound_records", [2, 5000])
def test_invalid_utf8_byte_is_replaced_and_reported(spark, sound_records):
    # The last record is deliberately invalid UTF-8: it contains a Latin-1 byte.
    archives_df = archives(
        spark,
        a=make_zip_archive({"a.csv": b"ORIGIN\n" + b"A\n" * sound_records + b"\xe9"}),
    )

    merged = merge_archives(archives_df)

    assert collect_sorted_rows(
        list_archive_contents(archives_df), "status", "header"
    ) == [("ok", ["ORIGIN"])]
    assert collect_sorted_rows(merged.outcomes) == [("a", "ok", sound_records + 1, 1)]
    assert merged.records.filter("ORIGIN = '\ufffd'").count() == 1


def test_archive_larger_than_2gb_is_streamed(spark, tmp_path):
    # ZIP allows arbitrary leading bytes, so use a sparse file to avoid taking up disk space.
    with (tmp_path / "large.zip").open("wb") as archive:
        archive.seek(2**31)
        archive.write(make_zip_archive({"a.csv": "ORIGIN\nAAA\n"}))
    merged = merge_archives(read_archive_folder(spark, str(tmp_path)))
    assert collect_sorted_rows(merged.records, "archive_name", "ORIGIN") == [
        ("large.zip", "AAA")
    ]


def test_storage_error_is_not_reported_as_bad_archive():
    class FailingStream(io.BytesIO):
        def readinto(self, _):
            raise OSError("connection lost")

    reader = unpacking.StorageFileReader(
        FailingStream(make_zip_archive({"a.csv": "ORIGIN\nAAA\n"}))
    )
    with pytest.raises(unpacking.StorageError):
        list(unpacking.archive_blocks(10, reader))


def test_read_archive_folder_handles_missing_input_and_unusual_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="not found"):
        read_archive_folder(spark, str(tmp_path / "missing"))
    (tmp_path / "notes.txt").write_text("no archive")
    with pytest.raises(FileNotFoundError, match="no ZIP"):
        read_archive_folder(spark, str(tmp_path))

    (tmp_path / "jan (1) 100%.zip").write_bytes(
        make_zip_archive({"a.csv": "A,B\n1,\n"})
    )
    (tmp_path / "zero bytes.zip").write_bytes(b"")
    inventory_df = list_archive_contents(read_archive_folder(spark, str(tmp_path)))

    assert collect_sorted_rows(inventory_df, "archive_name", "status", "sample") == [
        ("jan (1) 100%.zip", "ok", [["1", ""]]),
        ("zero bytes.zip", "bad_zip", None),
    ]


def test_fuzzed_csv_matches_stdlib_reader_or_reports_unclosed_quote(spark, monkeypatch):
    monkeypatch.setattr(deliveries, "BLOCK_RECORDS", 3)
    rng = random.Random(0)
    texts = {
        str(index): "x,y,z\n" + "".join(rng.choices('ab,""\r\n é', k=rng.randrange(60)))
        for index in range(2000)
    }
    expected_statuses, expected_records = [], []
    for name, text in texts.items():
        expected_statuses.append(
            (name, "open_quote" if by_hand.ends_inside_quote(text) else "ok")
        )
        reader = csv.reader(io.StringIO(text, newline=""))
        rows = [(name, reader.line_num, *[*row, "", ""][:3]) for row in reader if row]
        if expected_statuses[-1][1] == "ok":
            expected_records += [[field or None for field in row] for row in rows[1:]]

    delivery = deliveries.unpack_files(
        spark.createDataFrame(texts.items(), schemas.MONTHLY_FILES)
    )

    assert collect_sorted_rows(delivery.files, "source", "status") == sort_rows(
        expected_statuses
    )
    assert collect_sorted_rows(delivery.records("xyz", "xyz")) == sort_rows(
        expected_records
    )


def _read_sorted_archives(data_dir):
    return sorted(
        tuple(row.values()) for row in read_input_rows(data_dir, "flight_archives")
    )
