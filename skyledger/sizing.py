"""Scale partition counts with table size to keep per-task memory bounded.

Spark partitions scans and shuffles by compressed size and caps shuffles at a fixed number of
partitions. An ID compresses to a few bytes but takes about 100 bytes in a hash table, so this
module derives the partition count from the row count instead.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from skyledger.operators.joins import union_by_name
from skyledger.parallel import get_total_cores
from skyledger.session import overriding
from skyledger.sources.scratch import materialize

ROWS_PER_TASK = 2_000_000


@contextmanager
def sized_for(*tables: DataFrame) -> Iterator[bool]:
    """Temporarily set scan and shuffle partition counts from the total row count of ``tables``.

    Unlike ``repartition``, this preserves the partial aggregation that mitigates key skew. It
    modifies session config, so use it around ``run_concurrently``, not inside it. Yields whether
    the config was overridden, which is unnecessary when the tables fit in a single task.
    """
    spark = tables[0].sparkSession
    row_count = union_by_name([table.select() for table in tables]).count()
    if row_count <= ROWS_PER_TASK:
        yield False
        return
    num_partitions = str(
        max(math.ceil(row_count / ROWS_PER_TASK), get_total_cores(spark))
    )
    conf = {
        "spark.sql.files.minPartitionNum": num_partitions,
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overriding(spark, conf):
        yield True


def compute_with_sized_partitions(
    summary_df: DataFrame, *tables: DataFrame
) -> DataFrame:
    """Return ``summary_df``, materialized under ``sized_for`` if its input ``tables`` are large."""
    with sized_for(*tables) as is_large:
        return materialize(summary_df) if is_large else summary_df
