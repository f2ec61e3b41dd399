"""Helpers for building small tables and comparing results."""

import io
import math
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType

from skyledger.queries.equivalents import build_equivalent_sql
from skyledger.sources.datasets import INPUT_SCHEMAS, table_path


class SimulatedJobFailure(Exception):
    """Raised to simulate a job failing mid-run."""


def make_arrow_table(schema: StructType, rows: list[dict], **defaults) -> pa.Table:
    """Build an Arrow table, coercing dates and decimals and filling missing columns with null."""

    def coerce(value, data_type):
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(str(value))
        if isinstance(value, str) and isinstance(data_type, DateType):
            return date.fromisoformat(value)
        return value

    records = [
        {
            name: coerce(value, schema[name].dataType)
            for name, value in (defaults | row).items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, schema: StructType, rows: list[dict], **defaults
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows, **defaults), schema)


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts, without using Spark."""
    return pyarrow.parquet.read_table(table_path(data_dir, name)).to_pylist()


def make_zip_archive(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        return [repr(value) for value in row if not isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows and sort them with ``sort_rows`` for order-independent comparison."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        expected = pa.table(connection.sql(build_equivalent_sql(query_name)))
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    expected_rows = sort_rows(row.values() for row in expected.to_pylist())
    actual_rows = collect_sorted_rows(df)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or actual_row == tuple(
            pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
            for value in expected_row
        )


def assert_mean_close(
    observed: float, expected: float, stddev: float, sample_size: int
) -> None:
    """Assert that a sample mean is within five standard errors of its expected value."""
    assert abs(float(observed) - expected) <= 5 * stddev / math.sqrt(sample_size)


def assert_proportion_close(successes: int, sample_size: int, expected: float) -> None:
    assert_mean_close(
        successes / sample_size,
        expected,
        math.sqrt(expected * (1 - expected)),
        sample_size,
    )


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def measure_max_stage_tasks(
    spark: SparkSession, action: Callable
) -> tuple[object, int]:
    """Run an action and return its result and the highest task count among its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return result, max(stage.numCompletedTasks for stage in stages if stage)


@contextmanager
def stopping_at(target: object, function_name: str, call: int = 1) -> Iterator[None]:
    """Patch a function to fail on call number ``call`` and assert that the block raises that error."""
    original = getattr(target, function_name)
    call_counter = iter(range(1, 10**6))

    def fail_once(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedJobFailure("stopped for the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the"
    ):
        patch.setattr(target, function_name, fail_once)
        yield
