"""Helpers for building SQL expression strings and applying them to DataFrames."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for ``select``, ``groupBy`` or ``agg``."""
    return [
        F.expr(f"{expr} AS {quote_identifier(name)}")
        for name, expr in expressions.items()
    ]


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument, in a single projection."""
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def asc_nulls_last(*columns: str) -> list[Column]:
    """Build ascending sort keys with nulls last."""
    return [F.expr(column).asc_nulls_last() for column in columns]


def quote_identifier(name: str) -> str:
    """Escape ``name`` and quote it as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted(text: str) -> str:
    """Escape ``text`` and quote it as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(expr: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate that tests ``expr`` against the strings in ``values``."""
    return f"({expr} IN ({', '.join(map(quoted, values))}))"


def case_when(
    branches: Iterable[tuple[str, object]], otherwise: object = "NULL"
) -> str:
    """Build a ``CASE WHEN`` expression from ``(condition, value)`` pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return (
        f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else str(otherwise)
    )
