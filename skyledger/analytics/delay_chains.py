"""Delay propagation between consecutive legs flown by an aircraft on the same day.

A chain is a root flight plus the consecutive flights that inherit its delay. Every flight starts
as a single-leg chain, and adjacent chains are merged where the delay propagates.

Placeholder tail numbers or duplicate loads can heavily skew the (tail, date) key. Legs are
therefore range-partitioned into evenly sized partitions, regardless of day boundaries. Chains are
merged within each partition first, and then across the few partition boundaries.
"""

from pyspark.sql import DataFrame

from skyledger.functions.expressions import with_columns, named_columns
from skyledger.functions.flights import IS_OPERATED, is_late

_AIRCRAFT_DAY_KEYS = ["tail_number", "flight_date"]
_SORT_KEYS = [*_AIRCRAFT_DAY_KEYS, "crs_dep_time", "root_flight_id"]
_ROOT_COLUMNS = ["root_flight_id", "crs_dep_time", "root_origin", "root_delay"]


def knock_on_delay_chains(
    flights: DataFrame, stretches: int | None = None
) -> DataFrame:
    """Return one row per chain that has knock-on flights, with their total departure delay.

    ``stretches`` is the number of range partitions. If omitted, Spark chooses it.
    """
    chains = _merge_adjacent_chains(range_partition_legs(flights, stretches), ["part"])
    # Only a partition's first and last chains can still merge; the others each get a unique key.
    is_at_boundary = "opens_part OR closes_part"
    chains = with_columns(
        chains.filter(f"{is_at_boundary} OR knock_on_flights > 0"),
        part=f"IF({is_at_boundary}, NULL, root_flight_id)",
    )
    return (
        _merge_adjacent_chains(chains, [*_AIRCRAFT_DAY_KEYS, "part"])
        .filter("knock_on_flights > 0")
        .select(
            "root_flight_id",
            *_AIRCRAFT_DAY_KEYS,
            "root_origin",
            "knock_on_flights",
            "knock_on_minutes",
        )
    )


def range_partition_legs(flights: DataFrame, stretches: int | None = None) -> DataFrame:
    """Range-partition operated legs as single-leg chains, with the partition id in ``part``."""
    legs = flights.filter(
        f"tail_number IS NOT NULL AND crs_dep_time IS NOT NULL AND {IS_OPERATED}"
    )
    chains = legs.select(
        *_AIRCRAFT_DAY_KEYS,
        "crs_dep_time",
        *named_columns(
            root_flight_id="flight_id",
            root_origin="origin",
            root_delay="coalesce(dep_delay_minutes, 0)",
            hands_on_at=f"IF({is_late('arr_delay_minutes')}, dest, NULL)",
        ),
    )
    return with_columns(
        chains.repartitionByRange(*([stretches] if stretches else []), *_SORT_KEYS),
        part="spark_partition_id()",
        knock_on_flights="0L",
        knock_on_minutes="0",
        opens_part="true",
    )


def _merge_adjacent_chains(chains: DataFrame, partition_keys: list[str]) -> DataFrame:
    """Merge each chain that inherits a delay into its predecessor, per ``partition_keys`` group.

    ``hands_on_at`` is the destination of a chain's last flight if it arrives late, otherwise null.
    Only chains with ``opens_part`` set can inherit a delay: the others have already been compared
    with their predecessor.
    """
    window = f"OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY {', '.join(_SORT_KEYS)})"
    is_same_aircraft_day = " AND ".join(
        f"{column} <=> lag({column}) {window}" for column in _AIRCRAFT_DAY_KEYS
    )
    inherits_delay = (
        f"{is_late('root_delay')} AND root_origin = lag(hands_on_at) {window}"
    )
    flagged_chains = with_columns(
        chains,
        inherits=f"coalesce(opens_part AND {is_same_aircraft_day} AND {inherits_delay}, false)",
        place=f"row_number() {window}",
        closes_part=f"lead(root_flight_id) {window} IS NULL",
    )
    forward_fill_exprs = {
        name: f"last(IF(inherits, NULL, {name}), true) {window}"
        for name in _ROOT_COLUMNS
    }
    total_minutes = "sum(knock_on_minutes + IF(inherits, own_delay, 0))"
    chains_with_root = with_columns(
        flagged_chains, own_delay="root_delay", **forward_fill_exprs
    )
    return chains_with_root.groupBy(*_AIRCRAFT_DAY_KEYS, "part", *_ROOT_COLUMNS).agg(
        *named_columns(
            hands_on_at="max_by(hands_on_at, place)",
            knock_on_flights="sum(knock_on_flights) + count_if(inherits)",
            knock_on_minutes=f"CAST({total_minutes} AS decimal(16,1))",
            opens_part="min(place) = 1",
            closes_part="bool_or(closes_part)",
        )
    )
