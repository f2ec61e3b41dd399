"""Dimension tables for the booking store: airports, aircraft, ticket classes and customers."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from skyledger.functions.draws import DEFAULT_SEED, SeededRandom
from skyledger.functions.expressions import (
    with_columns,
    case_when,
    named_columns,
    quoted,
)
from skyledger.operators.joins import null_safe_join

DEFAULT_COUNTRY = "US"
DEFAULT_EMAIL_DOMAIN = "example.com"
DEFAULT_SEATS = 150

# Maps class ID to (name, multiplier on the base ticket price).
TICKET_CLASSES = {
    1: ("Economy", 1.00),
    2: ("Premium Economy", 1.45),
    3: ("Business", 2.60),
}

# The share of customers in each loyalty tier.
TIER_SHARES = {"Basic": 0.65, "Silver": 0.22, "Gold": 0.09, "Platinum": 0.04}

MIN_SIGNUP_DATE = date(2015, 1, 1)
MAX_SIGNUP_DATE = date(2024, 12, 31)


@dataclass(frozen=True)
class HaulCategory:
    """Seat capacities for aircraft with a mean flight distance below ``miles`` (None: no limit)."""

    name: str
    miles: int | None
    seat_counts: tuple[int, ...]


HAUL_CATEGORIES = (
    HaulCategory("short", 500, (50, 70, 76)),
    HaulCategory("medium", 1500, (140, 150, 160, 176)),
    HaulCategory("long", None, (180, 220, 250)),
)


def build_airport_dimension(
    source: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Filter a worldwide airport list to one country and deduplicate it by airport code."""
    attributes = named_columns(
        airport_name="name",
        city="city",
        state="subd",
        latitude="try_cast(lat AS decimal(9,6))",
        longitude="try_cast(lon AS decimal(9,6))",
    )
    return (
        source.filter(col("country") == country)
        .groupBy(*named_columns(airport_code="code"))
        .agg(F.max(struct(*attributes)).alias("details"))
        .select("airport_code", "details.*")
    )


def estimate_fleet(flights: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return one aircraft per tail number, sampling seat capacity by its mean flight distance."""
    distance_by_tail = (
        flights.filter("tail_number IS NOT NULL")
        .groupBy("tail_number")
        .agg(
            *named_columns(
                miles="coalesce(sum(distance), 0)",
                measured="greatest(count(distance), 1)",
            )
        )
    )
    rng = SeededRandom(seed, "tail_number")
    haul_conditions = [
        "true" if haul.miles is None else f"miles < {haul.miles} * measured"
        for haul in HAUL_CATEGORIES
    ]
    seat_exprs = (
        rng.choice("seats", dict.fromkeys(haul.seat_counts, 1))
        for haul in HAUL_CATEGORIES
    )
    return distance_by_tail.select(
        "tail_number",
        *named_columns(
            manufacturer="CAST(NULL AS string)",
            model="CAST(NULL AS string)",
            seat_capacity=case_when(zip(haul_conditions, seat_exprs)),
            year_manufactured="CAST(NULL AS int)",
            haul=case_when(
                zip(haul_conditions, (quoted(haul.name) for haul in HAUL_CATEGORIES))
            ),
        ),
    )


def with_aircraft(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Add each flight's aircraft ``model`` and ``seats``, defaulting to 150 seats if unknown."""
    fleet = aircraft.filter("tail_number IS NOT NULL").selectExpr(
        "tail_number", "model", "seat_capacity AS seats"
    )
    joined = null_safe_join(flights, fleet, ["tail_number"], "left")
    return with_columns(joined, seats=f"coalesce(seats, {DEFAULT_SEATS})")


def build_ticket_class_dimension(spark: SparkSession) -> DataFrame:
    """Return the three ticket classes with their price multipliers."""
    rows = ", ".join(
        f"({class_id}L, {quoted(name)}, CAST({multiplier} AS decimal(4,2)))"
        for class_id, (name, multiplier) in TICKET_CLASSES.items()
    )
    return spark.sql(
        f"VALUES {rows} AS classes(class_id, class_name, price_multiplier)"
    )


def enrich_customers(
    customers: DataFrame, seed: int = DEFAULT_SEED, domain: str = DEFAULT_EMAIL_DOMAIN
) -> DataFrame:
    """Add an email address, plus a random signup date and loyalty tier seeded by customer ID."""
    rng = SeededRandom(seed, "customer_id")
    signup_offset_days = rng.integer(
        "signup", 0, (MAX_SIGNUP_DATE - MIN_SIGNUP_DATE).days
    )
    return customers.select(
        "customer_id",
        "first_name",
        "last_name",
        *named_columns(
            email=f"lower(concat(first_name, '.', last_name, customer_id, '@', {quoted(domain)}))",
            signup_date=f"date_add(DATE '{MIN_SIGNUP_DATE}', CAST({signup_offset_days} AS int))",
            loyalty_tier=rng.choice(
                "tier", {quoted(tier): share for tier, share in TIER_SHARES.items()}
            ),
        ),
    )
