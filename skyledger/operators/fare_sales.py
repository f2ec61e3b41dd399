"""Generate estimated fare-class sales for flights and validate incoming sales records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger import schemas
from skyledger.functions.draws import DEFAULT_SEED, SeededRandom, round_to_cents
from skyledger.functions.expressions import (
    with_columns,
    case_when,
    named_columns,
    is_in,
    quoted,
)
from skyledger.operators.joins import flag_matching_keys, flag_repeated

ACCEPTED = "accepted"
SALES_KEY = ["flight_id", "fare_class"]


@dataclass(frozen=True)
class FareClass:
    """A fare class with its passenger percentage, base fare multiplier and minimum fare."""

    name: str
    passenger_pct: int
    multiplier: float
    lowest_fare: float


FARE_CLASSES = (
    FareClass("Economy", 82, 1.00, 110),
    FareClass("Premium Economy", 12, 1.65, 180),
    FareClass("Business", 6, 2.90, 320),
)
FARE_CLASS_NAMES = [fare_class.name for fare_class in FARE_CLASSES]


@dataclass(frozen=True)
class SalesModel:
    """Parameters for estimating seat capacity, demand and fares."""

    # Each band is (exclusive upper bound in miles or None for no limit, min seats, max seats).
    seat_bands: tuple[tuple[int | None, int, int], ...] = (
        (600, 76, 150),
        (1500, 140, 200),
        (None, 180, 290),
    )
    base_load: float = 0.76
    peak_months: tuple[int, ...] = (3, 6, 7, 8, 11, 12)
    peak_load: float = 0.06
    friday_to_sunday_load: float = 0.03
    load_deviation: float = 0.07
    load_range: tuple[float, float] = (0.48, 0.98)
    base_fare: float = 165
    fare_per_mile: float = 0.055
    fare_deviation: float = 18
    lowest_base_fare: float = 120
    fare_spread: tuple[float, float] = (0.90, 1.12)


DEFAULT_SALES_MODEL = SalesModel()


def generate_fare_sales(
    flights: DataFrame,
    seed: int = DEFAULT_SEED,
    model: SalesModel = DEFAULT_SALES_MODEL,
) -> DataFrame:
    """Generate one row of estimated sales per flight and fare class, without a shuffle.

    Flights with a null distance get zero seats and passengers, and null fare and revenue.
    """
    rng = SeededRandom(seed, "flight_id")
    estimates = flights.select(
        "flight_id",
        *named_columns(
            seat_capacity=_seat_capacity_expr(rng, model),
            load=_load(rng, model),
            base_fare=_base_fare_expr(rng, model),
        ),
    )
    with_passengers = with_columns(
        estimates, on_board="CAST(floor(seat_capacity * load) AS int)"
    )
    return _add_fare_and_revenue(
        allocate_fare_classes(with_passengers),
        SeededRandom(seed, ", ".join(SALES_KEY)),
        model,
    )


def allocate_fare_classes(flights: DataFrame) -> DataFrame:
    """Allocate ``on_board`` passengers to fare classes. The first gets the rounding remainder."""
    premium_counts = [
        f"on_board * {fare_class.passenger_pct} DIV 100"
        for fare_class in FARE_CLASSES[1:]
    ]
    passenger_counts = [" - ".join(["on_board", *premium_counts]), *premium_counts]
    class_structs = ", ".join(
        f"struct({quoted(fare_class.name)} AS fare_class, CAST({count} AS int) AS passengers, "
        f"{fare_class.multiplier}D AS multiplier, {fare_class.lowest_fare}D AS lowest_fare)"
        for fare_class, count in zip(FARE_CLASSES, passenger_counts)
    )
    return flights.selectExpr("*", f"inline(array({class_structs}))")


def validate_fare_sales(sales: DataFrame, commercial_flights: DataFrame) -> DataFrame:
    """Add a ``status`` to each sales row: the first validation rule it fails, or ``accepted``."""
    rejection_rules = {
        "missing_value": " OR ".join(
            f"{name} IS NULL" for name in schemas.FARE_SALES.names
        ),
        "repeated_key": "is_repeated",
        "unknown_flight": "NOT is_commercial",
        "bad_class": f"NOT {is_in('fare_class', FARE_CLASS_NAMES)}",
        "negative_seats": "seat_capacity < 0",
        "negative_passengers": "passengers < 0",
        "over_capacity": "passengers > seat_capacity",
        "negative_fare": "average_fare < 0",
        "negative_revenue": "ticket_revenue < 0",
    }
    status = case_when(
        ((condition, quoted(name)) for name, condition in rejection_rules.items()),
        quoted(ACCEPTED),
    )
    with_duplicate_flag = flag_repeated(sales, SALES_KEY, "is_repeated")
    flagged = flag_matching_keys(
        with_duplicate_flag, commercial_flights.select("flight_id"), "is_commercial"
    )
    return flagged.selectExpr(*schemas.FARE_SALES.names, f"{status} AS status")


def _seat_capacity_expr(rng: SeededRandom, model: SalesModel) -> str:
    branches = (
        (
            "distance IS NOT NULL" if max_miles is None else f"distance < {max_miles}",
            rng.integer("seats", min_seats, max_seats),
        )
        for max_miles, min_seats, max_seats in model.seat_bands
    )
    return f"CAST({case_when(branches, otherwise=0)} AS int)"


def _load(rng: SeededRandom, model: SalesModel) -> str:
    is_peak = " OR ".join(
        ["false", *(f"month(flight_date) = {m}" for m in model.peak_months)]
    )
    load_factor = (
        f"{model.base_load}D + IF({is_peak}, {model.peak_load}D, 0D)"
        f" + IF(weekday(flight_date) >= 4, {model.friday_to_sunday_load}D, 0D)"
        f" + {rng.normal('load', model.load_deviation)}"
    )
    min_load, max_load = model.load_range
    return f"least({max_load}D, greatest({min_load}D, {load_factor}))"


def _base_fare_expr(rng: SeededRandom, model: SalesModel) -> str:
    fare = (
        f"{model.base_fare}D + {model.fare_per_mile}D * distance"
        f" + {rng.normal('base fare', model.fare_deviation)}"
    )
    # greatest() ignores nulls, so without this guard a null distance would get the minimum fare.
    return f"IF(distance IS NULL, NULL, greatest({model.lowest_base_fare}D, {fare}))"


def _add_fare_and_revenue(
    allocations: DataFrame, rng: SeededRandom, model: SalesModel
) -> DataFrame:
    fare = f"base_fare * multiplier * {rng.uniform('fare', *model.fare_spread)}"
    clamped_fare = round_to_cents(f"greatest(lowest_fare, {fare})", "decimal(10,2)")
    with_fare = with_columns(
        allocations, average_fare=f"IF(base_fare IS NULL, NULL, {clamped_fare})"
    )
    with_revenue = with_columns(
        with_fare, ticket_revenue="CAST(passengers * average_fare AS decimal(14,2))"
    )
    return with_revenue.select(*schemas.FARE_SALES.names)
