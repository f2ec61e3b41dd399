"""Monetary totals, ratios and means, rounded once using HALF_UP (half away from zero).

Spark's ``avg`` already rounds decimals and dividing integers returns a double, so rounding either
result to cents can go in the wrong direction. These helpers divide sums as fixed-precision
decimals, which keeps 16 decimal places in the quotient before it is rounded to the result type.
"""

MONEY_TYPE = "decimal(20,2)"
METRIC_TYPE = "decimal(14,2)"


def to_money(amount: str) -> str:
    """Cast the amount to ``MONEY_TYPE``, the type used for all reported totals."""
    return f"CAST({amount} AS {MONEY_TYPE})"


def sum_in_cents(amount: str) -> str:
    """Sum a monetary column, accumulating it as bigint cents.

    With millions of groups, this halves the shuffle size and is much cheaper than summing a
    high-precision decimal.
    """
    return f"CAST(sum(CAST({amount} * 100 AS bigint)) * 0.01 AS decimal(18,2))"


def deterministic_sum(value: str) -> str:
    """Sum doubles in fixed point (6 decimal places) so the result is independent of row order."""
    return f"(sum(CAST(rint(({value}) * 1e6) AS bigint)) / 1e6)"


def ratio(numerator: str, denominator: str, result_type: str = METRIC_TYPE) -> str:
    """Divide and round to ``result_type``, returning null on division by zero or overflow."""
    quotient = f"try_divide(CAST({numerator} AS decimal(24,4)), CAST({denominator} AS decimal(22,2)))"
    return f"try_cast({quotient} AS {result_type})"


def percent(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return ratio(f"100 * ({part})", total)


def mean(value: str, result_type: str = METRIC_TYPE) -> str:
    """Average the non-null values and round to ``result_type``."""
    return ratio(f"sum({value})", f"count({value})", result_type)


def fraction(numerator: str, denominator: str) -> str:
    """Divide as doubles without rounding, returning null on division by zero."""
    return f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"


def unrounded_mean(value: str) -> str:
    """Average the non-null values as a double, independent of row order."""
    return fraction(f"sum({value})", f"count({value})")
