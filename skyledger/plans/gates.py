"""Data quality gates that log audit results and fail the job if a table is unfit for use."""

import logging

from pyspark.sql import DataFrame, Row

from skyledger.operators.constraints import TableConstraints, audit_constraints

log = logging.getLogger(__name__)


class DataQualityError(RuntimeError):
    """Raised when a table fails a check that downstream stages depend on."""


def verify(table_name: str, metrics_df: DataFrame, *conditions: str) -> Row:
    """Log and return the single row of ``metrics_df``; raise unless it meets all SQL ``conditions``."""
    metrics, results = metrics_df.selectExpr(
        "struct(*)", f"array({', '.join(conditions)})"
    ).first()
    log.info("%s: %s", table_name, metrics.asDict())
    if failed := [
        condition for condition, passed in zip(conditions, results) if not passed
    ]:
        raise DataQualityError(
            f"{table_name}: expected {' and '.join(failed)}, found {metrics.asDict()}"
        )
    return metrics


def verify_unique(**keys_by_table: DataFrame) -> None:
    """Raise unless the columns of each DataFrame, passed by table name, form a primary key."""
    constraints = {
        table: TableConstraints(primary_key=df.columns)
        for table, df in keys_by_table.items()
    }
    verify_constraints(audit_constraints(keys_by_table, constraints))


def verify_constraints(audit_df: DataFrame, fatal_condition: str = "true") -> None:
    """Log the violations from a constraint audit and raise if any match ``fatal_condition``."""
    violated_rules = (
        audit_df.selectExpr("*", f"{fatal_condition} AS is_fatal")
        .filter("violations > 0")
        .collect()
    )
    errors = []
    for table, rule, column, violations, is_fatal in violated_rules:
        message = f"{table}: {rule} on {column} is broken by {violations} row(s)"
        log.warning(message)
        if is_fatal:
            errors.append(message)
    if errors:
        raise DataQualityError("; ".join(errors))
