"""Parse raw string extracts into typed flight records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger import schemas
from skyledger.functions import parsing
from skyledger.functions.expressions import quote_identifier, named_columns, is_in
from skyledger.functions.flights import DELAY_FLAGS, ROUTE_FIELD, hour_of

_DERIVED_COLUMNS = {
    **ROUTE_FIELD,
    "departure_hour": hour_of("scheduled_departure_time"),
    **DELAY_FLAGS,
}


@dataclass(frozen=True)
class Spellings:
    """A source's date formats and null tokens. Tokens must match the raw value exactly."""

    null_tokens: tuple[str, ...] = ()
    date_formats: tuple[str, ...] = parsing.DATE_FORMATS


DEFAULT_SOURCE_FORMAT = Spellings()


def clean_extracts(
    extracts: DataFrame, source_format: Spellings = DEFAULT_SOURCE_FORMAT
) -> DataFrame:
    """Rename and cast the 23 extract columns, and add route, departure hour and delay flags.

    No rows are dropped: blank or unparseable values become null, or false for flags. Headers are
    case-insensitive, and extra columns are appended unchanged. Supports streaming DataFrames.
    """
    known_columns = {*schemas.EXTRACTS.names, *schemas.CLEANED_FLIGHTS.names}
    extra_columns = [
        quote_identifier(name)
        for name in extracts.columns
        if name.lower() not in known_columns
    ]
    cast_exprs = [
        f"{parsing.to_type(raw_name, data_type, date_formats=source_format.date_formats)} AS {name}"
        for raw_name, name, data_type in schemas.EXTRACT_COLUMNS
    ]
    derived_exprs = [
        f"{expression} AS {name}" for name, expression in _DERIVED_COLUMNS.items()
    ]
    return (
        extracts.selectExpr(
            *_trimmed_column_exprs(source_format.null_tokens), *extra_columns
        )
        .selectExpr(*cast_exprs, *extra_columns)
        .selectExpr(*schemas.FLIGHT_RECORD.names, *derived_exprs, *extra_columns)
    )


def audit_cleaning_losses(extracts: DataFrame) -> DataFrame:
    """Count the blank, unparseable and valid values in each extract column."""
    count_exprs = {"total": "count(*)"}
    report_structs = []
    for raw_name, _, data_type in schemas.EXTRACT_COLUMNS:
        is_parseable = f"{parsing.to_type(raw_name, data_type)} IS NOT NULL"
        if data_type == schemas.BOOLEAN:
            is_parseable = parsing.is_number(raw_name)
        count_exprs |= {
            f"filled_{raw_name}": f"count({raw_name})",
            f"valid_{raw_name}": f"count_if({is_parseable})",
        }
        report_structs.append(
            f"struct('{raw_name}' AS column_name, total - filled_{raw_name} AS blank_values, "
            f"filled_{raw_name} - valid_{raw_name} AS unreadable_values, valid_{raw_name} AS valid_values)"
        )
    totals = extracts.selectExpr(*_trimmed_column_exprs()).agg(
        *named_columns(**count_exprs)
    )
    return totals.selectExpr(f"inline(array({', '.join(report_structs)}))")


def _trimmed_column_exprs(null_tokens: tuple[str, ...] = ()) -> list[str]:
    def trim_expr(name: str) -> str:
        trimmed = parsing.trim_to_null(name)
        return (
            f"IF({is_in(name, null_tokens)}, NULL, {trimmed})"
            if null_tokens
            else trimmed
        )

    return [f"{trim_expr(name)} AS {name}" for name in schemas.EXTRACTS.names]
