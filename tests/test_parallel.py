import pytest

from skyledger.parallel import ensure_min_parallelism, run_concurrently
from tests.support import SimulatedJobFailure


def test_concurrent_actions_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "sales")
    try:
        assert run_concurrently(
            spark, lambda: 1, lambda: sc.getLocalProperty("team")
        ) == [1, "sales"]
    finally:
        sc.setLocalProperty("team", None)


def test_failure_is_raised_after_other_actions_finish(spark):
    def fail():
        raise SimulatedJobFailure

    counts = []
    with pytest.raises(SimulatedJobFailure):
        run_concurrently(spark, fail, lambda: counts.append(spark.range(3).count()))
    assert counts == [3]


def test_repartitions_only_when_below_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, 1, parallelism)
    assert ensure_min_parallelism(partitioned_df) is partitioned_df
    assert (
        ensure_min_parallelism(spark.range(0, 100, 1, 1)).rdd.getNumPartitions()
        == parallelism
    )
