"""Join helpers that avoid data skew when one key holds a large share of the rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from skyledger.functions.expressions import with_columns, named_columns

# With a few id or code columns, this many rows take about 100 MB on each executor.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(rows: DataFrame, at_most: int) -> DataFrame:
    """Add a broadcast hint to narrow ``rows`` if their maximum count, ``at_most``, is small enough."""
    return broadcast(rows) if at_most <= MAX_BROADCAST_ROWS else rows


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, at_most: int, min_partitions: int
) -> DataFrame:
    """Join a narrow ``lookup`` table of up to ``at_most`` rows on an evenly distributed ``key``.

    If the lookup is too large to broadcast, the join uses at least ``min_partitions`` partitions.
    """
    partitioned = (
        rows if at_most <= MAX_BROADCAST_ROWS else rows.repartition(min_partitions, key)
    )
    return partitioned.join(broadcast_if_small(lookup, at_most), key)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    AQE splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An aggregation on the same keys next to a plain
    join prevents that. Null-safe keys force a new shuffle, so skew handling always applies here.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(join_condition), how)
    return joined.drop(*aliases.values())


def anti_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys have no null-safe match in ``right``."""
    return null_safe_join(rows, right.select(*keys).distinct(), keys, "left_anti")


def flag_matching_keys(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add ``flag_col``, true for rows that match ``keys`` on all its columns. Keys must be unique."""
    joined = rows.join(with_columns(keys, **{flag_col: "true"}), keys.columns, "left")
    return with_columns(joined, **{flag_col: f"{flag_col} IS NOT NULL"})


def flag_repeated(rows: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
    """Add ``flag_col``, true for rows with duplicate keys.

    Key counts are aggregated and joined back, because a window would send all rows of a hot key
    to a single task.
    """
    duplicate_keys = (
        rows.groupBy(*keys)
        .agg(*named_columns(**{flag_col: "count(*) > 1"}))
        .filter(flag_col)
    )
    return with_columns(
        null_safe_join(rows, duplicate_keys, keys, "left"),
        **{flag_col: f"{flag_col} IS NOT NULL"},
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    combined = union_by_name(summaries)
    return combined.agg(
        *named_columns(**{column: f"max({column})" for column in combined.columns})
    )
