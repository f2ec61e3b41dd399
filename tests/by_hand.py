"""Plain-Python reference parsers for the input files, used to verify the Spark jobs."""

import csv
import io
import re
import zipfile
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from skyledger import schemas
from tests.odd_tables import BYTE_ORDER_MARK

REQUIRED_COLUMNS = ("flight_date", "reporting_airline", "origin", "dest")


def parse_csv_rows(text: str) -> list[list[str]]:
    lines = io.StringIO(text.removeprefix(BYTE_ORDER_MARK), newline="")
    return [row for row in csv.reader(lines) if row]


def read_archive_members(content: bytes) -> dict[str, list[list[str]]] | None:
    """Return the CSV rows of each archive member, or None if the content is not a valid ZIP."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    return {
        name: parse_csv_rows(archive.read(name).decode()) for name in archive.namelist()
    }


def ends_inside_quote(text: str) -> bool:
    return parse_csv_rows(text + "\nlast")[-1] != ["last"]


def parse_archive_records(content: bytes, columns: list[str]) -> list[tuple]:
    """Read ``columns`` from an archive's first CSV member. Malformed input gives no records."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        csv_contents = (
            archive.read(name) for name in archive.namelist() if name.endswith(".csv")
        )
        text = next(csv_contents, b"").decode()
    except zipfile.BadZipFile:
        return []
    header, *records = [[]] if ends_inside_quote(text) else parse_csv_rows(text) or [[]]
    return [
        tuple(dict(zip(header, row)).get(name) or None for name in columns)
        for row in records
    ]


def parse_monthly_records(text: str) -> list[dict] | None:
    """Parse a monthly file into typed records, or return None if the file is rejected."""
    header, *records = parse_csv_rows(text) or [[]]
    header = [name.strip().lower() for name in header]
    if not {"cancelled", "diverted"} <= set(header):
        return None
    return [
        {
            name: _cast_value(
                dict(zip(header, record)).get(source_column, ""), data_type
            )
            for source_column, name, data_type in schemas.MONTHLY_COLUMNS
        }
        for record in records
    ]


def conformed(staged: dict) -> dict:
    flight = {
        name: staged[source_column]
        for source_column, name, _ in schemas.MONTHLY_COLUMNS
    }
    flags = [flag for flag in ("cancelled", "diverted") if flight[flag] is not None]
    return flight | {flag: flight[flag] == 1 for flag in flags}


def is_complete(flight: dict) -> bool:
    return all(flight[name] is not None for name in REQUIRED_COLUMNS)


def _cast_value(text: str, data_type):
    if data_type == schemas.STRING:
        return text or None
    if data_type == schemas.DATE:
        return _parse_date(re.split("[ T]", text.strip())[0])
    is_decimal = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", text.strip())
    number = Decimal(text) if is_decimal else None
    if data_type == schemas.BOOLEAN:
        return number == 1
    if number is None or abs(number) > 10**9:
        return None
    if data_type == schemas.SMALLINT:
        return (
            int(number)
            if number == int(number) and -(2**15) <= number < 2**15
            else None
        )
    rounded = number.quantize(Decimal("0.1"), ROUND_HALF_UP) + 0
    return rounded if abs(rounded) < 10 ** (data_type.precision - 1) else None


def _parse_date(text: str) -> date | None:
    for date_format in ("%Y-%m-%d", "%m/%d/%Y"):
        try:
            return datetime.strptime(text, date_format).date()
        except ValueError:
            continue
    return None
