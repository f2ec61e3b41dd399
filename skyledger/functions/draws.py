"""Deterministic pseudorandom values derived from a seed and a row key.

``rand(seed)`` depends on partitioning and row order, so task retries and reruns can produce
different values. Hashing the key makes each row's values reproducible.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from skyledger.functions.expressions import case_when, quoted

DEFAULT_SEED = 42


@dataclass(frozen=True)
class SeededRandom:
    """Builds random sampling expressions keyed on ``key``, one or more comma-separated columns.

    Samples with different ``salt`` values are independent of each other.
    """

    seed: int
    key: str

    def unit(self, salt: str) -> str:
        """Sample uniformly from the open interval (0, 1)."""
        salted_seed = f"xxhash64({self.seed}L, {quoted(salt)})"
        return f"((shiftrightunsigned(xxhash64({salted_seed}, {self.key}), 12) + 0.5D) / {2**52}D)"

    def uniform(self, salt: str, low: float, high: float) -> str:
        """Sample uniformly between ``low`` and ``high``."""
        return f"({low}D + {high - low}D * {self.unit(salt)})"

    def integer(self, salt: str, low: int, high: int) -> str:
        """Sample a bigint between ``low`` and ``high``, inclusive."""
        return f"({low}L + floor({high - low + 1}D * {self.unit(salt)}))"

    def normal(self, salt: str, stddev: float) -> str:
        """Sample from a zero-mean normal distribution using the Box-Muller transform."""
        radius = f"sqrt(-2 * ln({self.unit(f'{salt} radius')}))"
        return f"({stddev}D * {radius} * cos(2 * pi() * {self.unit(f'{salt} angle')}))"

    def beta(self, salt: str, alpha: int, beta: int) -> str:
        """Sample from a beta distribution with integer shape parameters.

        Beta(a, b) is the product of b independent Beta(a + i, 1) variates, each a power of a
        uniform variate. The symmetry Beta(a, b) = 1 - Beta(b, a) limits this to min(a, b) factors.
        """
        if beta > alpha:
            return f"(1 - {self.beta(salt, beta, alpha)})"
        factors = (
            f"pow({self.unit(f'{salt} {i}')}, 1D / {alpha + i})" for i in range(beta)
        )
        return f"({' * '.join(factors)})"

    def choice(self, salt: str, weights: Mapping[object, float]) -> str:
        """Sample one of the SQL values in ``weights``, in proportion to its weight."""
        *values, last_value = weights
        total = sum(weights.values())
        sample = self.unit(salt)
        conditions = (
            f"{sample} < {cum_weight / total}D"
            for cum_weight in accumulate(weights.values())
        )
        return case_when(zip(conditions, values), otherwise=last_value)


def round_to_cents(amount: str, result_type: str) -> str:
    """Round a sampled dollar amount to cents and cast to ``result_type``, or null on overflow."""
    return f"try_cast(CAST(floor(({amount}) * 100 + 0.5D) AS decimal(15,0)) * 0.01 AS {result_type})"
