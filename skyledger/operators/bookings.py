"""Generate synthetic seat-level bookings from flights."""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger import schemas
from skyledger.functions.draws import DEFAULT_SEED, SeededRandom, round_to_cents
from skyledger.functions.expressions import with_columns, case_when
from skyledger.functions.flights import IS_OPERATED
from skyledger.operators.dimensions import TICKET_CLASSES, with_aircraft
from skyledger.operators.joins import join_lookup
from skyledger.operators.numbering import add_row_number, add_exclusive_prefix_sum
from skyledger.parallel import get_total_cores, run_concurrently


@dataclass(frozen=True)
class BookingProfile:
    """A loyalty tier's sampling weight and its percentage of bookings in classes 1, 2 and 3."""

    weight: float
    class_pct: tuple[int, int, int]


TIER_BOOKING_PROFILES = {
    "Basic": BookingProfile(1.0, (88, 10, 2)),
    "Silver": BookingProfile(1.8, (75, 20, 5)),
    "Gold": BookingProfile(3.0, (55, 30, 15)),
    "Platinum": BookingProfile(5.0, (30, 35, 35)),
}

# Beta distribution parameters for flight load factor and booking lead time.
LOAD_FACTOR_BETA_PARAMS = (8, 2)
LEAD_TIME_BETA_PARAMS = (2, 5)
MAX_LEAD_DAYS = 330

PRICE_PER_MILE = 0.13
PRICE_FACTOR_RANGE = (0.85, 1.15)
MIN_TICKET_PRICE = 35

# Caps the bookings exploded from a single row, regardless of the aircraft's seat capacity.
_SEATS_PER_BLOCK = 1024
_BOOKINGS_PER_TASK = 4_000_000


def generate_bookings(
    flights: DataFrame,
    aircraft: DataFrame,
    customers: DataFrame,
    seed: int = DEFAULT_SEED,
    first_id: int = 1,
) -> DataFrame:
    """Generate one booking per sold seat on each operated flight, with IDs from ``first_id``.

    Customers are sampled with replacement, weighted by loyalty tier. To avoid evaluating every
    customer for every seat, each seat samples a tier and then a position within it. An equi-join
    with no key skew maps that position to a customer. Raises ``ValueError`` if no customer is in a
    known tier.
    """
    (customer_index, tier_sizes), (seats, num_partitions) = run_concurrently(
        flights.sparkSession,
        lambda: _index_customers_by_tier(customers),
        lambda: _explode_sold_seats(
            with_aircraft(flights.filter(IS_OPERATED), aircraft), seed
        ),
    )
    rng = SeededRandom(seed, "flight_id, seat")
    lead_days = (
        f"1 + floor({MAX_LEAD_DAYS} * {rng.beta('lead', *LEAD_TIME_BETA_PARAMS)})"
    )
    bookings = with_columns(
        _assign_customer_and_class(seats, rng, tier_sizes),
        booking_id=f"{first_id}L + sold_before + seat",
        ticket_price=_ticket_price_expr(rng),
        booking_date=f"date_sub(flight_date, CAST({lead_days} AS int))",
    )
    num_customers = sum(tier_sizes.values())
    num_partitions += num_customers // _BOOKINGS_PER_TASK
    return join_lookup(
        bookings, customer_index, "position", num_customers, num_partitions
    ).select(*schemas.BOOKINGS.names)


def _index_customers_by_tier(customers: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return eligible customers numbered by tier and ID, and the tier sizes in the same order."""
    eligible_customers = customers.filter(
        col("loyalty_tier").isin(*TIER_BOOKING_PROFILES)
    )
    sort_columns = ["loyalty_tier", "customer_id"]
    customer_index = add_row_number(
        eligible_customers.select(*sort_columns), sort_columns, "position"
    )
    tier_sizes = dict(sorted(customer_index.groupBy("loyalty_tier").count().collect()))
    if not tier_sizes:
        raise ValueError(
            f"no customer to book for: none is in a tier of {list(TIER_BOOKING_PROFILES)}"
        )
    return customer_index, tier_sizes


def _explode_sold_seats(flights: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Explode flights to one row per sold seat, and return the rows and the partition count.

    ``seat`` is zero-based, and ``sold_before`` is the total of seats sold on preceding flights.
    The row count grows over 100x, so flights are first repartitioned based on the output size.
    """
    load_factor = SeededRandom(seed, "flight_id").beta("load", *LOAD_FACTOR_BETA_PARAMS)
    seat_counts = flights.selectExpr(
        "flight_id",
        "flight_date",
        "CAST(coalesce(distance, 0) AS double) AS miles",
        f"floor(seats * {load_factor}) AS sold",
    ).filter("sold > 0")
    with_offsets = add_exclusive_prefix_sum(
        seat_counts, ["flight_id"], "sold", "sold_before"
    )
    num_bookings = with_offsets.agg(F.sum("sold")).first()[0] or 0
    num_partitions = max(
        get_total_cores(flights.sparkSession), num_bookings // _BOOKINGS_PER_TASK
    )
    blocks = with_columns(
        with_offsets, block=f"explode(sequence(0, sold - 1, {_SEATS_PER_BLOCK}))"
    )
    repartitioned = blocks.repartition(num_partitions, "flight_id", "block")
    block_end = f"least(block + {_SEATS_PER_BLOCK}, sold)"
    return (
        with_columns(repartitioned, seat=f"explode(sequence(block, {block_end} - 1))"),
        num_partitions,
    )


def _assign_customer_and_class(
    seats: DataFrame, rng: SeededRandom, tier_sizes: dict[str, int]
) -> DataFrame:
    """Sample a tier per seat, then a customer index ``position`` and ``class_id`` for that tier."""
    profiles = [TIER_BOOKING_PROFILES[tier] for tier in tier_sizes]
    sizes = list(tier_sizes.values())
    tier_weights = {
        tier: profiles[tier].weight * size for tier, size in enumerate(sizes)
    }
    tier_conditions = [f"tier = {tier}" for tier in tier_weights]
    position_exprs = (
        rng.integer("member", last_position - size + 1, last_position)
        for size, last_position in zip(sizes, accumulate(sizes))
    )
    class_exprs = (
        rng.choice("class", dict(zip(TICKET_CLASSES, profile.class_pct)))
        for profile in profiles
    )
    return with_columns(
        with_columns(seats, tier=rng.choice("tier", tier_weights)),
        position=case_when(zip(tier_conditions, position_exprs)),
        class_id=f"CAST({case_when(zip(tier_conditions, class_exprs))} AS bigint)",
    )


def _ticket_price_expr(rng: SeededRandom) -> str:
    class_multiplier = case_when(
        (f"class_id = {class_id}", f"{multiplier}D")
        for class_id, (_, multiplier) in TICKET_CLASSES.items()
    )
    price = f"{PRICE_PER_MILE}D * miles * {class_multiplier} * {rng.uniform('price', *PRICE_FACTOR_RANGE)}"
    return round_to_cents(f"greatest({MIN_TICKET_PRICE}D, {price})", "decimal(8,2)")
