"""Test that task counts scale with table size, regardless of the session's partition setting."""

import pytest

from skyledger import schemas
from skyledger.operators.constraints import (
    TableConstraints,
    ForeignKey,
    audit_constraints,
)
from skyledger.plans.booking_store import publish_dashboard, summarize_store
from skyledger.plans.store import Store
from skyledger.plans.store_refresh import summarize_refreshes
from skyledger.sizing import sized_for
from tests.support import (
    SimulatedJobFailure,
    measure_max_stage_tasks,
    collect_sorted_rows,
    table,
)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr("skyledger.sizing.ROWS_PER_TASK", 100)


@pytest.fixture
def store(spark, tmp_path):
    """Return a store with 3,000 bookings, each priced at 10, for one customer and one flight."""
    store = Store(spark, tmp_path)
    store.create()
    flight = {"flight_id": 1, "flight_date": "2024-01-07"}
    store.flights.append(table(spark, store.flights.schema, [flight]))
    store.customers.replace(table(spark, schemas.CUSTOMERS, [{"customer_id": 1}]))
    booking_defaults = {
        "flight_id": 1,
        "customer_id": 1,
        "class_id": 1,
        "ticket_price": 10,
    }
    bookings = [{"booking_id": booking_id} for booking_id in range(3000)]
    store.bookings.append(table(spark, schemas.BOOKINGS, bookings, **booking_defaults))
    return store


@pytest.mark.parametrize("count", [2000, 4000])
def test_audit_parallelism_scales_with_key_count(spark, count):
    tables = {
        "sales": spark.range(count).selectExpr("IF(id < 5, -1, nullif(id, 7)) AS id"),
        "flights": spark.range(count - 10),
    }
    constraints = {
        "sales": TableConstraints(["id"], [ForeignKey("id", "flights", "id")])
    }

    violations, num_tasks = measure_max_stage_tasks(
        spark, lambda: collect_sorted_rows(audit_constraints(tables, constraints))
    )

    assert violations == [
        ("sales", "foreign_key", "id", 15),
        ("sales", "primary_key", "id", 4),
    ]
    assert num_tasks >= 2 * count / 100


def test_store_summary_parallelism_scales_with_booking_count(spark, store):
    publish_dashboard(store)
    summary, num_tasks = measure_max_stage_tasks(
        spark, lambda: collect_sorted_rows(summarize_store(store))
    )
    assert summary == [(1, 0, 1, 1, 1, 0, 3000, 30_000, 30_000, 30_000)]
    assert num_tasks >= 30


def test_refresh_summary_parallelism_scales_with_booking_count(spark, store):
    (january,), num_tasks = measure_max_stage_tasks(
        spark, lambda: collect_sorted_rows(summarize_refreshes(store))
    )
    assert january[1:] == (1, 0, 0, 3000, 30_000, 0, 0)
    assert num_tasks >= 30


def test_spark_conf_is_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(SimulatedJobFailure), sized_for(spark.range(5000)):
        assert spark.conf.getAll != original_conf
        raise SimulatedJobFailure
    assert spark.conf.getAll == original_conf
