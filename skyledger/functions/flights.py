"""Shared definitions of derived flight fields, such as "late" and "operated"."""

LATE_THRESHOLD_MINUTES = 15

# A flight with a null flag still counts as operated, but not as completed.
IS_OPERATED = "cancelled IS NOT TRUE"
IS_COMPLETED = "NOT cancelled AND NOT diverted"

_DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday"
_MONTH_NAMES = "January February March April May June July August September October November December"


def is_late(delay: str) -> str:
    """Check whether the delay is at least 15 minutes. A null delay counts as on time."""
    return f"coalesce({delay} >= {LATE_THRESHOLD_MINUTES}, false)"


def hour_of(hhmm: str) -> str:
    """Extract the hour from an HHMM time. Midnight (2400) is hour 24."""
    return f"CAST(floor({hhmm} / 100) AS int)"


def is_clock_time(hhmm: str) -> str:
    """Check whether the number is a valid HHMM time."""
    return f"({hhmm} BETWEEN 0 AND 2400 AND {hhmm} % 100 < 60)"


def minute_of_day(hhmm: str) -> str:
    """Convert an HHMM time to minutes since midnight."""
    return f"CAST({hhmm} DIV 100 * 60 + {hhmm} % 100 AS int)"


def to_clock_time(minutes: str) -> str:
    """Convert minutes since midnight to an HHMM time."""
    return f"CAST({minutes} DIV 60 * 100 + {minutes} % 60 AS int)"


def truncate_to_month(date: str) -> str:
    """Truncate the date to the first day of its month."""
    return f"trunc({date}, 'month')"


def month_name(month: str) -> str:
    """Return the full English name for a month number (1-12)."""
    return _name_at(month, _MONTH_NAMES)


def day_name(date: str) -> str:
    """Return the full English name of the date's day of the week."""
    return _name_at(f"dayofweek({date})", _DAY_NAMES)


def _name_at(index: str, names: str) -> str:
    """Look up a name by 1-based index, which is several times faster than formatting a date."""
    return f"try_element_at(split('{names}', ' '), {index})"


def adjacent_month_value(value: str, offset: int) -> str:
    """Build a window expression for ``value`` in the previous (-1) or next (1) calendar month.

    Expects one row per ``month_start``. Evaluates to null if the adjacent month is missing.
    """
    window = "OVER (ORDER BY month_start)"
    is_adjacent = (
        f"lead(month_start, {offset}) {window} = add_months(month_start, {offset})"
    )
    return f"IF({is_adjacent}, lead({value}, {offset}) {window}, NULL)"


ROUTE_FIELD = {"route": "concat(origin_airport, '-', destination_airport)"}

DELAY_FLAGS = {
    "is_arrival_delayed_15": is_late("arrival_delay"),
    "is_departure_delayed_15": is_late("departure_delay"),
}

# Weeks start on Sunday (day 0).
CALENDAR_FIELDS = {
    "flight_year": "year(flight_date)",
    "flight_month": "month(flight_date)",
    "day_of_week_number": "dayofweek(flight_date) - 1",
    "day_of_week_name": day_name("flight_date"),
}
