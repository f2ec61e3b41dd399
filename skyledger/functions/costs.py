"""Cost model for estimating flight operating costs."""

from dataclasses import dataclass
from decimal import Decimal

from skyledger.functions.expressions import case_when


@dataclass(frozen=True)
class CostModel:
    """Dollar rates per flight, per mile and per passenger, plus tiered arrival delay penalties."""

    per_flight: int | Decimal = 12000
    per_mile: int | Decimal = 15
    per_passenger: int | Decimal = 22
    # Each tier is (minimum arrival delay in minutes, penalty in dollars).
    delay_penalties: tuple[tuple[int, int], ...] = (
        (15, 1500),
        (60, 4500),
        (120, 9000),
        (180, 15000),
    )

    def penalty(self, delay: str) -> str:
        """Return the arrival delay penalty, or 0 if the delay is null or below the lowest tier."""
        tiers_desc = sorted(self.delay_penalties, reverse=True)
        branches = (
            (f"{delay} >= {minutes}", dollars) for minutes, dollars in tiers_desc
        )
        return case_when(branches, otherwise=0)

    def operating_cost(self, distance: str, passengers: str, delay: str) -> str:
        """Return the unrounded operating cost of a flight, or null if its distance is null."""
        return (
            f"({self.per_flight} + {self.per_passenger} * {passengers} + {self.penalty(delay)}"
            f" + {self.per_mile} * {distance})"
        )


STANDARD_COSTS = CostModel()
