import numpy as np
import pytest

from skyledger import schemas
from skyledger.analytics.connections import earliest_arrivals_from_hub
from skyledger.analytics.delay_chains import knock_on_delay_chains, range_partition_legs
from skyledger.analytics.hubs import airport_hub_rank
from skyledger.queries import network
from skyledger.sources.datasets import read_table
from skyledger.sources.scratch import get_checkpoint_dir
from tests.odd_tables import write_tables
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    read_input_rows,
    table,
)


def assert_matches_exact_page_rank(ranks_df, data_dir, tolerance):
    edges = [
        (flight["origin_airport"], flight["destination_airport"])
        for flight in read_input_rows(data_dir, "flights")
        if not flight["cancelled"]
    ]
    edges = [edge for edge in edges if None not in edge and edge[0] != edge[1]]
    airport_index = {
        code: i
        for i, code in enumerate(sorted({code for edge in edges for code in edge}))
    }
    num_airports = len(airport_index)
    adjacency = np.zeros((num_airports, num_airports))
    for origin, dest in edges:
        adjacency[airport_index[dest], airport_index[origin]] += 1
    departures = adjacency.sum(axis=0)
    transition_matrix = np.where(
        departures > 0, adjacency / np.maximum(departures, 1), 1 / num_airports
    )
    expected = np.linalg.solve(
        np.eye(num_airports) - 0.85 * transition_matrix,
        np.full(num_airports, 0.15 / num_airports),
    )

    actual = sorted(ranks_df.collect())
    assert [row[:2] for row in actual] == list(zip(airport_index, departures))
    assert [row.hub_score for row in actual] == pytest.approx(
        expected, abs=tolerance, rel=0
    )


def test_hub_scores_match_exact_page_rank(spark, any_data_dir):
    assert_matches_exact_page_rank(
        network.airport_hub_rank(spark, any_data_dir), any_data_dir, 1e-11
    )


def test_hub_rank_handles_cycles_and_dangling_nodes_and_keeps_one_checkpoint(
    spark, tmp_path
):
    edges = ["AB", "BA", "CA", "CD", "CD", "EF"]
    rows = [
        {"origin_airport": origin, "destination_airport": dest}
        for origin, dest in edges
    ]
    input_dir = write_tables(tmp_path, {"flights": rows})
    checkpoints_before = get_checkpoint_dir(spark).names()

    ranks_df = airport_hub_rank(read_table(spark, input_dir, "flights"), tolerance=1e-4)

    assert_matches_exact_page_rank(ranks_df, input_dir, 1e-4)
    assert len(get_checkpoint_dir(spark).names()) == len(checkpoints_before) + 1


def test_network_queries_handle_empty_input(spark, empty_data_dir):
    assert network.airport_hub_rank(spark, empty_data_dir).isEmpty()
    assert network.earliest_arrivals_from_hub(spark, empty_data_dir).isEmpty()


def test_earliest_arrival_and_fewest_legs_can_use_different_itineraries(spark):
    legs = [
        ("HUB", "A", 600, 700),
        ("HUB", "C", 2000, 2400),
        ("HUB", "HUB", 100, 200),
        ("A", "B", 745, 830),
        ("A", "MISSED", 744, 900),
        ("B", "C", 915, 1000),
        ("C", "D", 1100, 1200),
        ("D", "HUB", 1300, 1400),
    ]
    columns = ["origin_airport", "destination_airport"]
    columns += ["scheduled_departure_time", "scheduled_arrival_time"]
    defaults = {"flight_date": "2024-01-07", "cancelled": False, "diverted": False}
    flights_df = table(
        spark, schemas.FLIGHTS, [dict(zip(columns, leg)) for leg in legs], **defaults
    )

    arrivals_df = earliest_arrivals_from_hub(flights_df)

    assert collect_sorted_rows(
        arrivals_df, "airport_code", "earliest_arrival", "fewest_legs"
    ) == [
        ("A", 700, 1),
        ("B", 830, 2),
        ("C", 1000, 1),
        ("D", 1200, 4),
    ]


@pytest.mark.parametrize("stretches", [1, 7, 150])
def test_delay_chains_are_independent_of_partition_count(
    spark, odd_data_dir, stretches
):
    chains_df = knock_on_delay_chains(
        read_table(spark, odd_data_dir, "ops_flights"), stretches
    )
    assert_matches_sql(chains_df, "knock_on_delay_chains", odd_data_dir)


def test_skewed_day_with_sparse_ids_is_partitioned_evenly(spark):
    skewed_df = spark.range(40_000).selectExpr(
        *(
            "id * 100000 AS flight_id",
            "'N1' tail_number",
            "DATE '2024-01-07' flight_date",
        ),
        *("900 crs_dep_time", "'A' origin", "'A' dest", "false cancelled"),
        *("20.0 dep_delay_minutes", "20.0 arr_delay_minutes"),
    )
    partition_sizes_df = range_partition_legs(skewed_df, 8).groupBy("part").count()
    assert partition_sizes_df.agg({"count": "max"}).first()[0] < 10_000
    assert collect_sorted_rows(
        knock_on_delay_chains(skewed_df, 8), "root_flight_id", "knock_on_flights"
    ) == [(0, 39_999)]


def test_delay_chains_are_detected_within_and_across_partitions(spark):
    on_time_ids = {0, 25, 27, 28}
    rows = [
        {"flight_id": i, "dep_delay_minutes": 0 if i in on_time_ids else 20}
        for i in range(50)
    ]
    defaults = {
        "tail_number": "N1",
        "flight_date": "2024-01-07",
        "origin": "A",
        "dest": "A",
    }
    flights_df = table(
        spark,
        schemas.OPS_FLIGHTS,
        rows,
        crs_dep_time=900,
        arr_delay_minutes=15,
        **defaults,
    )

    chains_df = knock_on_delay_chains(flights_df, stretches=5)

    assert collect_sorted_rows(
        chains_df, "root_flight_id", "knock_on_flights", "knock_on_minutes"
    ) == [
        (0, 24, 480),
        (25, 1, 20),
        (28, 21, 420),
    ]
