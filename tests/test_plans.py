"""Tests for the query plan properties that keep jobs fast on large and skewed tables."""

import re

import pytest

from skyledger.operators.joins import flag_repeated, anti_join
from skyledger.operators.numbering import add_row_number, add_duplicate_index
from skyledger.queries import mart_reports, quality, store_reports
from skyledger.queries.catalog import QUERIES
from skyledger.schemas import BIGINT, DATE, schema
from skyledger.sources.locations import Location
from skyledger.sources.tables import Table
from tests.support import settings

REPORT_MODULES = {module.__name__ for module in (mart_reports, quality, store_reports)}

# Make Spark plan tables of a few megabytes as if they were far too large for a single task.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.shuffle.partitions": "32",
}


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def make_skewed_df(spark):
    return spark.range(0, 150_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )


def test_reports_avoid_python_udfs_and_use_only_equi_joins(
    spark, small_data_dir, capsys
):
    for name, query in QUERIES.items():
        if query.__module__ in REPORT_MODULES:
            plan = get_query_plan(query(spark, small_data_dir), capsys)
            assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan), name


def test_report_uses_predicate_pushdown_and_column_pruning(
    spark, small_data_dir, capsys
):
    plan = get_query_plan(mart_reports.executive_kpis(spark, small_data_dir), capsys)
    assert "In(carrier_code, [AA,DL,UA])" in plan
    assert "GreaterThanOrEqual(flight_date,2024-01-01)" in plan
    assert not re.search("tail_number|average_fare|revenue_per_mile|Window", plan)


@pytest.mark.parametrize(
    "join",
    [
        pytest.param(
            lambda df: flag_repeated(df, ["key"], "repeated"), id="flag_repeated"
        ),
        pytest.param(lambda df: anti_join(df, df.where("key > 0"), ["key"]), id="anti"),
    ],
)
def test_join_with_aggregate_uses_skew_join_for_hot_key(spark, capsys, join):
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = join(make_skewed_df(spark))
        joined_df.toArrow()
        assert "skew=true" in get_query_plan(joined_df, capsys)


def test_duplicate_rows_are_numbered_in_parallel(spark):
    duplicates_df = add_duplicate_index(
        spark.range(0, 5000, 1, 4).selectExpr("'same' AS value"), "copy"
    )
    with settings(spark, LARGE_TABLE_CONF):
        numbered_df = add_row_number(duplicates_df, ["value", "copy"], "position")
    assert len(numbered_df.inputFiles()) == 32
    assert sorted(row.position for row in numbered_df.collect()) == list(range(1, 5001))


def test_skewed_month_partition_is_written_in_parallel(spark, tmp_path):
    table = Table(
        Location(spark, tmp_path), "rows", schema(day=DATE, payload=BIGINT), "day"
    )
    with settings(spark, LARGE_TABLE_CONF):
        table.replace(
            make_skewed_df(spark).selectExpr("DATE '2024-01-07' AS day", "payload")
        )
    assert len(list(tmp_path.glob("rows/month=2024-01-01/*.parquet"))) >= 4
