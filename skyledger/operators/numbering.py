"""Global row numbers, ids and running totals, without moving a whole table to one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, monotonically_increasing_id, row_number

from skyledger.functions.expressions import asc_nulls_last, with_columns, named_columns
from skyledger.operators.joins import broadcast_if_small
from skyledger.parallel import get_total_cores, get_shuffle_partitions
from skyledger.sources.scratch import materialize

# monotonically_increasing_id has the partition id in the upper 31 bits, the row index in the lower 33.
_PARTITION_ID_EXPR = "CAST(shiftright(_slot, 33) AS int)"
_PARTITION_ROW_INDEX_EXPR = f"(_slot & {2**33 - 1}L)"
_TEMP_COLUMNS = ("_slot", "_run", "_start")

_NUM_ID_BUCKETS = 65_536

_ROWS_PER_RANGE_PARTITION = 2_000_000
# Spark samples about a million rows to pick range bounds; balanced partitions need about 50 each.
_MAX_RANGE_PARTITIONS = 20_000


def estimate_range_partitions(df: DataFrame) -> int:
    """Estimate the number of range partitions for sorting a materialized table from its row count."""
    num_partitions = max(
        df.count() // _ROWS_PER_RANGE_PARTITION + 1, get_total_cores(df.sparkSession)
    )
    return min(num_partitions, _MAX_RANGE_PARTITIONS)


def add_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a global 1-based row number, ascending by ``order_by`` with nulls last.

    Rows are range-partitioned, sorted and materialized, then offset by the row count of the
    preceding partitions. Ties share a partition, so the last sort column should be a tiebreaker.
    Unless ``num_partitions`` is given, Spark sizes the partitions by their compressed bytes.
    """
    with_offsets = _add_partition_offsets(
        _materialize_sorted_partitions(df, order_by, num_partitions),
        "1",
        num_partitions,
    )
    return with_columns(
        with_offsets, **{output_col: f"_start + {_PARTITION_ROW_INDEX_EXPR} + 1"}
    ).drop(*_TEMP_COLUMNS)


def get_top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1 in a leading ``rank_col`` column.

    Each task computes its local top ``n``, so only those rows are shuffled.
    """
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def add_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of the integer column ``value_col`` over all preceding rows."""
    with_offsets = _add_partition_offsets(
        _materialize_sorted_partitions(df, order_by), value_col
    )
    local_sum = (
        f"sum({value_col}) OVER (PARTITION BY _run ORDER BY _slot) - {value_col}"
    )
    return with_columns(with_offsets, **{output_col: f"_start + {local_sum}"}).drop(
        *_TEMP_COLUMNS
    )


def assign_new_ids(
    df: DataFrame, key_cols: Sequence[str], id_col: str, above: int
) -> DataFrame:
    """Add unique ids greater than ``above``. The ids have gaps and follow no particular order.

    Rows are hashed into buckets by ``key_cols``, which must be a unique key, and the buckets' row
    numbers are interleaved. This takes one balanced shuffle and is deterministic for the same input.
    """
    bucketed = with_columns(
        df, _lane=f"pmod(xxhash64({', '.join(key_cols)}), {_NUM_ID_BUCKETS})"
    )
    row_index = (
        row_number().over(Window.partitionBy("_lane").orderBy(*key_cols)).cast("bigint")
        - 1
    )
    return bucketed.withColumn(
        id_col, row_index * _NUM_ID_BUCKETS + col("_lane") + (above + 1)
    ).drop("_lane")


def add_duplicate_index(df: DataFrame, output_col: str) -> DataFrame:
    """Add an index that distinguishes identical rows, so duplicates can be spread across partitions.

    ``df`` must be a plain file scan; otherwise a retried task may assign different indexes.
    """
    return df.withColumn(output_col, monotonically_increasing_id())


def _materialize_sorted_partitions(
    df: DataFrame, order_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort the rows, then materialize them to pin the sampled range bounds."""
    sort_keys = asc_nulls_last(*order_by)
    partitioned = (
        df.repartitionByRange(num_partitions, *sort_keys)
        if num_partitions
        else df.repartitionByRange(*sort_keys)
    )
    sorted_df = partitioned.sortWithinPartitions(*sort_keys)
    return materialize(sorted_df.withColumn("_slot", monotonically_increasing_id()))


def _add_partition_offsets(
    df: DataFrame, value_expr: str, num_partitions: int | None = None
) -> DataFrame:
    """Add ``_start``, the sum of ``value_expr`` in preceding partitions, using per-partition totals."""
    df = with_columns(df, _run=_PARTITION_ID_EXPR)
    totals = df.groupBy("_run").agg(
        *named_columns(total=f"coalesce(sum({value_expr}), 0)")
    )
    offsets = totals.selectExpr(
        "_run", "sum(total) OVER (ORDER BY _run) - total AS _start"
    )
    max_partitions = num_partitions or get_shuffle_partitions(df.sparkSession)
    return df.join(broadcast_if_small(offsets, max_partitions), "_run")
