"""A factor model for rates between 0 and 1, with Bühlmann-Straub credibility weights.

The mean of each factor level (an airport, an hour) is shrunk towards the overall mean. Shrinkage is
stronger when the level has few rows or the factor has little between-level variance, so pure-noise
factors drop out automatically and there are no hyperparameters to tune. Fitting uses one integer
aggregation, so the model is bit-for-bit reproducible regardless of partitioning.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.functions.arithmetic import deterministic_sum
from skyledger.functions.expressions import (
    with_columns,
    case_when,
    named_columns,
    quoted,
)
from skyledger.operators.joins import broadcast_if_small
from skyledger.sources.scratch import materialize

# Clip rates this far from 0 and 1, where the log odds are infinite.
_RATE_EPSILON = 1e-4
_DEFAULT_PRIOR_RATE = 0.5


@dataclass(frozen=True)
class FactorModel:
    """The overall ``baseline`` rate and the credibility-weighted ``rate`` per factor ``level``."""

    factors: Mapping[str, str]
    baseline: float
    rates: DataFrame

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted rate as ``output_col``.

        Factor effects are additive in log odds; a null or unseen level contributes 0.
        """
        baseline = _log_odds(f"{self.baseline}D")
        level_exprs = {
            f"{factor}_level": f"string({level})"
            for factor, level in self.factors.items()
        }
        effect_cols = [f"{factor}_effect" for factor in self.factors]
        scored_df = with_columns(df, **level_exprs)
        for factor, level_col, effect_col in zip(
            self.factors, level_exprs, effect_cols
        ):
            effects_df = self.rates.filter(f"factor = {quoted(factor)}").selectExpr(
                f"level AS {level_col}",
                f"{_log_odds('rate')} - {baseline} AS {effect_col}",
            )
            scored_df = scored_df.join(effects_df, level_col, "left")
        log_odds = " + ".join(
            [baseline, *(f"coalesce({effect_col}, 0)" for effect_col in effect_cols)]
        )
        return with_columns(
            scored_df, **{output_col: f"1 / (1 + exp(-({log_odds})))"}
        ).drop(*level_exprs, *effect_cols)


def fit_factor_model(
    training_df: DataFrame, target: str, factors: Mapping[str, str]
) -> FactorModel:
    """Fit a model of the ``target`` rate. ``factors`` maps factor names to level expressions."""
    level_stats_df = _aggregate_by_level(training_df, target, factors)
    pooled_df = with_columns(
        level_stats_df,
        all_rows=_sum_over_levels("n"),
        level_count=_sum_over_levels("1"),
        baseline=f"{_sum_over_levels('y')} / {_sum_over_levels('n')}",
        level_squares=_sum_over_levels("y * y / n"),
        row_squares=_sum_over_levels("y_squared"),
        concentration=f"{_sum_over_levels('n * n')} / {_sum_over_levels('n')}",
    )
    # Estimate the within-level variance, and the between-level variance net of sampling noise.
    within_var = (
        "greatest(try_divide(row_squares - level_squares, all_rows - level_count), 0)"
    )
    excess_squares = f"level_squares - all_rows * baseline * baseline - (level_count - 1) * {within_var}"
    between_var = f"greatest(try_divide({excess_squares}, all_rows - concentration), 0)"
    credibility = (
        f"coalesce(try_divide(n * {between_var}, n * {between_var} + {within_var}), 0)"
    )
    rates_df = materialize(
        pooled_df.selectExpr(
            "factor",
            "level",
            "baseline",
            f"baseline + {credibility} * (y / n - baseline) AS rate",
        )
    )
    row_count, baseline = rates_df.selectExpr("count(*)", "max(baseline)").first()
    lookup_df = broadcast_if_small(rates_df.drop("baseline"), at_most=row_count)
    return FactorModel(
        factors, _DEFAULT_PRIOR_RATE if baseline is None else baseline, lookup_df
    )


def _sum_over_levels(expr: str) -> str:
    """Build a window sum over a factor's levels, ordered so that float addition is deterministic."""
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return f"sum({expr}) OVER (PARTITION BY factor ORDER BY level {window_frame})"


def _log_odds(rate: str) -> str:
    clipped = f"least(greatest({rate}, {_RATE_EPSILON}D), {1 - _RATE_EPSILON}D)"
    return f"ln({clipped} / (1 - {clipped}))"


def _aggregate_by_level(
    training_df: DataFrame, target: str, factors: Mapping[str, str]
) -> DataFrame:
    """Compute the row count ``n``, target sum and sum of squares per ``factor`` and ``level``."""
    projected_df = training_df.select(*named_columns(**factors, y=f"double({target})"))
    return projected_df.groupingSets([[factor] for factor in factors], *factors).agg(
        *named_columns(
            factor=case_when(
                (f"grouping({name}) = 0", quoted(name)) for name in factors
            ),
            level=f"coalesce({', '.join(f'string({name})' for name in factors)})",
            n="double(count(*))",
            y=deterministic_sum("y"),
            y_squared=deterministic_sum("y * y"),
        )
    )
