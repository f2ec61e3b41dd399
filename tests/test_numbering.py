from itertools import accumulate

from skyledger.operators.numbering import (
    assign_new_ids,
    add_row_number,
    add_exclusive_prefix_sum,
)
from tests.support import collect_sorted_rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_row_numbers_span_partitions_with_nulls_last(spark):
    df = spark.range(0, 3000, 1, 5).selectExpr("id", "nullif(id % 3, 0) AS hot")
    with settings(spark, NO_COALESCE_CONF):
        numbered_rows = add_row_number(df, ["hot", "id"], "position").collect()

    sorted_rows = sorted(
        numbered_rows, key=lambda row: (row.hot is None, row.hot, row.id)
    )
    assert [row.position for row in sorted_rows] == list(range(1, 3001))


def test_plan_size_does_not_grow_with_partition_count(spark, capsys):
    plan_sizes = []
    for num_partitions in (2, 200):
        add_row_number(spark.range(1000), ["id"], "position", num_partitions).explain()
        plan_sizes.append(len(capsys.readouterr().out))
    assert plan_sizes[1] < plan_sizes[0] + 100


def test_prefix_sum_spans_partitions(spark):
    df = spark.range(0, 1000, 1, 5).selectExpr("id", "id % 7 AS amount")
    with settings(spark, NO_COALESCE_CONF):
        actual = sorted(
            add_exclusive_prefix_sum(df, ["id"], "amount", "before").collect()
        )

    expected = accumulate((row.amount for row in actual[:-1]), initial=0)
    assert [row.before for row in actual] == list(expected)


def test_new_ids_are_unique_deterministic_and_above_offset(spark):
    def generate_ids(num_partitions):
        return assign_new_ids(
            spark.range(0, 100_000, 1, num_partitions), ["id"], "new", above=500
        )

    agg_exprs = ["count(DISTINCT new)", "min(new) > 500", "bit_xor(xxhash64(id, new))"]
    first, second = (
        collect_sorted_rows(generate_ids(n).selectExpr(*agg_exprs)) for n in (2, 7)
    )
    assert first == second and first[0][:2] == (100_000, True)
