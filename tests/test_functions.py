import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest

from skyledger.functions.arithmetic import mean, percent, ratio
from skyledger.functions.costs import STANDARD_COSTS
from skyledger.functions.draws import SeededRandom
from skyledger.functions.expressions import named_columns, quoted
from tests.support import assert_mean_close, collect_sorted_rows

DRAWS = SeededRandom(42, "id")


def round_half_away_from_zero(value: Fraction, places: int) -> Decimal:
    unscaled = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(-unscaled if value < 0 else unscaled).scaleb(-places)


def test_ratio_avoids_double_rounding_near_ties(spark):
    rng = random.Random(1)
    pairs = []
    for _ in range(300):
        divisor_cents = (
            rng.choice([1, -1]) * 20_000 * rng.randrange(1, 10 ** rng.randrange(1, 10))
        )
        tie_cents = divisor_cents * (2 * rng.randrange(-5000, 5000) + 1) // 20_000
        pairs += [
            (Decimal(tie_cents + offset) / 100, Decimal(divisor_cents) / 100)
            for offset in (-1, 0, 1)
        ]
    df = spark.createDataFrame(pairs, "n decimal(20,2), d decimal(20,2)")

    result_df = df.selectExpr(
        "n", "d", ratio("n", "d", "decimal(14,4)"), percent("n", "d")
    )

    for n, d, quotient, percentage in result_df.collect():
        assert quotient == round_half_away_from_zero(Fraction(n) / Fraction(d), 4)
        assert percentage == 100 * quotient


def test_ratio_is_null_on_zero_divisor_or_overflow(spark):
    result_df = spark.range(1).selectExpr(
        ratio("1", "0"), ratio("1000", "1", "decimal(4,2)")
    )
    assert collect_sorted_rows(result_df) == [(None, None)]


def test_mean_avoids_double_rounding(spark):
    df = spark.range(20_001).selectExpr(
        "CAST(IF(id = 0, 100, 0) AS decimal(10,2)) AS x"
    )
    assert collect_sorted_rows(df.selectExpr(mean("x"))) == [(Decimal("0.00"),)]


def test_escapes_special_characters_in_literals_and_column_names(spark):
    text = "it's `a` \\ b.c"
    assert spark.range(1).select(
        *named_columns(**{text: quoted(text)})
    ).first().asDict() == {text: text}


def test_delay_penalty_tier_boundaries(spark):
    penalty_by_delay = {
        None: 0,
        14: 0,
        15: 1500,
        59: 1500,
        60: 4500,
        119: 4500,
        120: 9000,
        180: 15000,
    }
    delays_df = spark.createDataFrame(
        [(delay,) for delay in penalty_by_delay], "delay int"
    )
    assert (
        dict(
            collect_sorted_rows(
                delays_df.selectExpr("delay", STANDARD_COSTS.penalty("delay"))
            )
        )
        == penalty_by_delay
    )


@pytest.mark.parametrize(
    ("draw", "expected", "variance"),
    [
        pytest.param(DRAWS.uniform("a", 2, 4), 3, 4 / 12, id="uniform"),
        pytest.param(DRAWS.integer("a", 1, 6), 3.5, 35 / 12, id="integer"),
        pytest.param(DRAWS.normal("a", 18), 0, 18**2, id="normal"),
        pytest.param(DRAWS.beta("a", 8, 2), 0.8, 16 / 1100, id="beta leaning right"),
        pytest.param(DRAWS.beta("a", 2, 5), 2 / 7, 10 / 392, id="beta leaning left"),
        pytest.param(DRAWS.choice("a", {0: 3, 1: 1}), 0.25, 3 / 16, id="choice"),
    ],
)
def test_random_samples_match_expected_moments_and_are_uncorrelated(
    spark, draw, expected, variance
):
    sample_size = 200_000
    samples_df = spark.range(sample_size).selectExpr(
        f"{draw} AS x", f"{DRAWS.unit('b')} AS other"
    )
    stats = samples_df.selectExpr("avg(x)", "var_pop(x)", "corr(x, other)").first()
    assert_mean_close(stats[0], expected, math.sqrt(variance), sample_size)
    assert stats[1] == pytest.approx(variance, rel=0.02)
    assert_mean_close(stats[2], 0, 1, sample_size)


def test_random_samples_depend_on_seed_not_partitioning(spark):
    def collect_samples(seed, num_partitions):
        df = spark.range(0, 50, 1, num_partitions)
        return collect_sorted_rows(
            df.selectExpr("id", SeededRandom(seed, "id").unit("a"))
        )

    assert collect_samples(42, 1) == collect_samples(42, 7) != collect_samples(43, 7)
