"""Declarative key, not-null, length and check constraints, audited with Spark.

Parquet does not enforce constraints, so the jobs count violations instead. As in SQL, a null
violates only a ``not_null`` constraint.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.functions.expressions import with_columns, named_columns, is_in, quoted
from skyledger.operators.joins import union_by_name
from skyledger.sizing import compute_with_sized_partitions


@dataclass(frozen=True)
class Check:
    """A row-level constraint, violated when the SQL condition ``broken_when`` is true."""

    rule: str
    column: str
    broken_when: str


@dataclass(frozen=True)
class ForeignKey:
    """Every non-null value of ``column`` must exist in ``parent_column`` of table ``parent``."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableConstraints:
    """The primary key, foreign keys and check constraints of a table."""

    primary_key: Sequence[str] = ()
    foreign_keys: Sequence[ForeignKey] = ()
    checks: Sequence[Check] = ()


def not_null(*columns: str) -> list[Check]:
    return [Check("not_null", column, f"{column} IS NULL") for column in columns]


def nonnegative(*columns: str) -> list[Check]:
    return [Check("nonnegative", column, f"{column} < 0") for column in columns]


def max_length(**limits: int) -> list[Check]:
    return [
        Check("max_length", name, f"length({name}) > {limit}")
        for name, limit in limits.items()
    ]


def allowed_values(column: str, values: Sequence[str]) -> Check:
    return Check("allowed_values", column, f"NOT {is_in(column, values)}")


def audit_constraints(
    tables: Mapping[str, DataFrame], constraints: Mapping[str, TableConstraints]
) -> DataFrame:
    """Return ``table_name``, ``rule``, ``column_name`` and ``violations`` for each constraint.

    ``tables`` must contain the constrained tables and the tables their foreign keys reference.
    Each table scan emits only violations, which are summed in a single aggregation. Large tables
    are audited eagerly, with the number of partitions based on their row counts.
    """
    violation_dfs = [
        with_columns(counts, table_name=quoted(name))
        for name, table_constraints in constraints.items()
        for counts in _iter_violation_counts(tables[name], table_constraints, tables)
    ]
    violations = (
        union_by_name(violation_dfs)
        .groupBy("table_name", "label.rule", "label.column_name")
        .agg(*named_columns(violations="sum(violations)"))
    )
    return compute_with_sized_partitions(violations, *tables.values())


def _iter_violation_counts(
    df: DataFrame, constraints: TableConstraints, parent_tables: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``label`` and ``violations``. The last has a zero count for each rule."""
    checks = {
        _rule_label_expr(check.rule, check.column): check.broken_when
        for check in constraints.checks
    }
    labels = list(checks)
    if checks:
        yield _find_check_violations(df, checks)
    if constraints.primary_key:
        label = _rule_label_expr("primary_key", ",".join(constraints.primary_key))
        labels.append(label)
        yield _count_duplicate_keys(df, constraints.primary_key, label)
    for key in constraints.foreign_keys:
        label = _rule_label_expr("foreign_key", key.column)
        labels.append(label)
        yield _count_foreign_key_violations(df, key, parent_tables[key.parent], label)
    all_labels_expr = f"explode(array({', '.join(labels)}))"
    yield df.sparkSession.sql(f"SELECT {all_labels_expr} AS label, 0L AS violations")


def _rule_label_expr(rule: str, column: str) -> str:
    return f"struct({quoted(rule)} AS rule, {quoted(column)} AS column_name)"


def _count_duplicate_keys(
    df: DataFrame, key_columns: Sequence[str], label: str
) -> DataFrame:
    duplicates = (
        df.dropna(subset=list(key_columns))
        .groupBy(*key_columns)
        .count()
        .filter("count > 1")
    )
    return duplicates.selectExpr(f"{label} AS label", "count - 1 AS violations")


def _count_foreign_key_violations(
    df: DataFrame, key: ForeignKey, parent: DataFrame, label: str
) -> DataFrame:
    # Aggregate to distinct keys first so that a hot key cannot skew the join.
    key_counts = df.filter(f"{key.column} IS NOT NULL").groupBy(key.column).count()
    parent_keys = parent.selectExpr(f"{key.parent_column} AS {key.column}")
    orphan_keys = key_counts.join(parent_keys, key.column, "left_anti")
    return orphan_keys.selectExpr(f"{label} AS label", "count AS violations")


def _find_check_violations(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    has_violation = " OR ".join(f"({condition})" for condition in checks.values())
    label_exprs = ", ".join(
        f"IF({condition}, {label}, NULL)" for label, condition in checks.items()
    )
    labels = df.filter(has_violation).selectExpr(
        f"explode(array({label_exprs})) AS label"
    )
    return labels.filter("label IS NOT NULL").selectExpr("label", "1L AS violations")
