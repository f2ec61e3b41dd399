"""Permissive parsers for raw source strings. Malformed values become null instead of raising.

Casts are guarded by regexes because a plain cast also accepts inputs such as ``1e3`` or ``2024``
(as a date). The parsers expect input that has been trimmed with ``trim_to_null``.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
)

from skyledger.functions.expressions import case_when

# Characters with the Unicode White_Space property.
_ASCII_SPACES = "\t\n\v\f\r "
_NON_ASCII_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_ALL_SPACES = _ASCII_SPACES + "".join(map(chr, _NON_ASCII_SPACES))

_SIGN_PATTERN = r"^[+-]?(?=\.?\d)"
_NUMBER_PATTERN = _SIGN_PATTERN + r"\d*(?:\.\d*)?\z"
_WHOLE_NUMBER_PATTERN = _SIGN_PATTERN + r"\d*(?:\.0*)?\z"
_AT_LEAST_ONE_PATTERN = r"^[+-]?0*[1-9]\d*(?:\.\d*)?\z"
_EXACTLY_ONE_PATTERN = r"^\+?0*1(?:\.0*)?\z"

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_SUFFIX_PATTERN = r"(?:\z|(?:T|\s+)\d\d?:\d\d)"
_DATE_FIELD_PATTERNS = {
    "yyyy": _YEAR_PATTERN,
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
}

ISO_DATE, US_DATE = DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")

_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'


def _matches(text: str, pattern: str) -> str:
    return f"{text} RLIKE r'{pattern}'"


def split_csv_record(record: str) -> str:
    """Split a CSV record into a variable-length array of fields.

    ``from_csv`` requires a fixed schema and treats records with any other field count as malformed.
    """
    raw_fields = f"regexp_extract_all(',' || {record}, r',((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+)', 1)"
    content, suffix = (
        f"regexp_extract(field, r'(?s)^{_QUOTED_FIELD_PATTERN}(.*)', {group})"
        for group in (1, 2)
    )
    unquoted = f"""IF(startswith(field, '"'), replace({content}, '""', '"') || {suffix}, field)"""
    parsed_fields = f"transform({raw_fields}, field -> {unquoted})"
    return f"""IF(contains({record}, '"'), {parsed_fields}, split({record}, ','))"""


def trim_to_null(text: str) -> str:
    """Trim leading and trailing Unicode whitespace, returning null if the result is empty."""
    # ASCII fast path: trim cost grows with the size of the character set, and most input is ASCII.
    trim_chars = (
        f"IF(length({text}) = octet_length({text}), '{_ASCII_SPACES}', '{_ALL_SPACES}')"
    )
    return f"nullif(btrim({text}, {trim_chars}), '')"


def is_number(text: str) -> str:
    """Check whether the string is a plain decimal number of any size."""
    return _matches(text, _NUMBER_PATTERN)


def is_at_least_one(text: str) -> str:
    """Check whether the string is a number with an absolute value of at least 1. Never null."""
    return f"coalesce({_matches(text, _AT_LEAST_ONE_PATTERN)}, false)"


def is_exactly_one(text: str) -> str:
    """Check whether the string is a number equal to 1. Never null."""
    return f"coalesce({_matches(text, _EXACTLY_ONE_PATTERN)}, false)"


def to_date(text: str, formats: Sequence[str] = DATE_FORMATS) -> str:
    """Parse a date using the first matching format, ignoring any trailing time component.

    Each format must contain ``yyyy``, ``MM`` or ``M``, and ``dd`` or ``d``, with any separators.
    """
    return f"try_cast({case_when(_match_date_format(text, fmt) for fmt in formats)} AS date)"


def _match_date_format(text: str, fmt: str) -> tuple[str, str]:
    """Return a predicate matching ``fmt`` and an expression that normalizes to year-month-day."""
    parts = re.split("(y+|M+|d+)", fmt)
    fields = parts[1::2]
    if sorted(field[0] for field in fields) != ["M", "d", "y"] or set(fields) - set(
        _DATE_FIELD_PATTERNS
    ):
        raise ValueError(f"cannot read dates written as {fmt}")
    parts[::2] = map(re.escape, parts[::2])
    parts[1::2] = (f"({_DATE_FIELD_PATTERNS[field]})" for field in fields)
    pattern = "^" + "".join(parts)
    # Fast path for the common formats: substrings are several times faster than regexp_replace.
    month_and_day = f"substring_index({text}, '/', 2)"
    year = f"substring({text}, octet_length({month_and_day}) + 2, 4)"
    normalized = {
        ISO_DATE: f"substring({text}, 1, 10)",
        US_DATE: f"concat({year}, '-', replace({month_and_day}, '/', '-'))",
    }.get(
        fmt,
        f"regexp_replace({text}, r'(?s){pattern}.*', '{_iso_date_replacement(fields)}')",
    )
    return _matches(text, pattern + _TIME_SUFFIX_PATTERN), normalized


def _iso_date_replacement(fields: Sequence[str]) -> str:
    letters = [field[0] for field in fields]
    return "-".join(f"${letters.index(letter) + 1}" for letter in "yMd")


def to_decimal(text: str, data_type: DecimalType) -> str:
    """Parse a plain decimal, rounding half away from zero. Returns null on overflow."""
    return f"CASE WHEN {is_number(text)} THEN try_cast({text} AS {data_type.simpleString()}) END"


def to_whole_number(text: str, data_type: IntegralType) -> str:
    """Parse an integer, accepting forms like ``0830`` or ``830.0``. Returns null on overflow."""
    number = (
        f"try_cast(try_cast({text} AS decimal(18,0)) AS {data_type.simpleString()})"
    )
    return f"CASE WHEN {_matches(text, _WHOLE_NUMBER_PATTERN)} THEN {number} END"


def to_type(
    text: str,
    data_type: DataType,
    parse_boolean: Callable[[str], str] = is_at_least_one,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> str:
    """Parse the string as ``data_type``. ``parse_boolean`` determines which numbers map to true."""
    match data_type:
        case StringType():
            return text
        case BooleanType():
            return parse_boolean(text)
        case DateType():
            return to_date(text, date_formats)
        case DecimalType():
            return to_decimal(text, data_type)
        case IntegralType():
            return to_whole_number(text, data_type)
    raise TypeError(f"no reader for {data_type.simpleString()}")
