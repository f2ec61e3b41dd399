"""Airport centrality in the route network, computed with PageRank."""

from pyspark.sql import DataFrame, Observation

from skyledger.functions.expressions import with_columns, named_columns
from skyledger.functions.flights import IS_OPERATED
from skyledger.sources.scratch import materialize, materialized, superseding

DAMPING = 0.85
TOLERANCE = 1e-12

# More iterations per job would save writes, but adaptive query execution replans after each one.
_ITERATIONS_PER_JOB = 8
_MAX_JOBS = 100


@materialized
def airport_hub_rank(flights: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return each airport's departures and PageRank, with routes weighted by operated flights.

    Flights are aggregated once into edge weights: each route's share of its origin's departures.
    An iteration is then one join and one aggregation. Each job runs several iterations and observes
    the change in scores while checkpointing them. Iteration stops when the L1 error bound falls
    below ``tolerance``.
    """
    routes = materialize(_build_route_edges(flights))
    airports = routes.filter("origin = dest").selectExpr(
        "origin AS airport_code", "departures"
    )
    if not (num_airports := airports.count()):
        return with_columns(airports, hub_score="0D")
    contraction_factor = DAMPING**_ITERATIONS_PER_JOB
    scores = with_columns(airports, hub_score=f"1D / {num_airports}")
    dangling_mass = 0.0
    with superseding() as checkpoint:
        for _ in range(_MAX_JOBS):
            # Distribute the teleport probability and dangling-node mass uniformly across airports.
            updated_scores = _propagate_scores(
                scores, routes, (1 - DAMPING + DAMPING * dangling_mass) / num_airports
            )
            observation = Observation()
            metrics = named_columns(
                mass="sum(hub_score)",
                stranded="sum(IF(departures = 0, hub_score, 0))",
                change="sum(abs(hub_score - before))",
            )
            checkpointed = checkpoint(updated_scores.observe(observation, *metrics))
            total_mass, dangling_mass, l1_delta = (
                observation.get[name] for name in ("mass", "stranded", "change")
            )
            scores, dangling_mass = (
                with_columns(checkpointed, hub_score=f"hub_score / {total_mass}D"),
                dangling_mass / total_mass,
            )
            if (
                2
                * l1_delta
                / total_mass
                * contraction_factor
                / (1 - contraction_factor)
                < tolerance
            ):
                return materialize(scores.drop("before"))
    raise ArithmeticError(f"hub scores cannot be computed to within {tolerance}")


def _build_route_edges(flights: DataFrame) -> DataFrame:
    """Build one edge per route, weighted by its ``share`` of the origin's ``departures``.

    Every airport also gets a zero-weight self-loop so that it is retained in each iteration.
    """
    route_counts = (
        flights.filter(f"origin_airport != destination_airport AND {IS_OPERATED}")
        .groupBy(*named_columns(a="origin_airport", b="destination_airport"))
        .count()
    )
    edges_expr = "stack(3, a, b, count, a, a, 0L, b, b, 0L) AS (origin, dest, flights)"
    routes = route_counts.selectExpr(edges_expr).distinct()
    routes = with_columns(routes, departures="sum(flights) OVER (PARTITION BY origin)")
    return with_columns(routes, share="flights / greatest(departures, 1)")


def _propagate_scores(
    scores: DataFrame, routes: DataFrame, base_score: float
) -> DataFrame:
    """Run one job's PageRank iterations. An inexact ``base_score`` only scales the fixed point."""
    scores = with_columns(scores, before="hub_score")
    for _ in range(_ITERATIONS_PER_JOB):
        scores = (
            scores.selectExpr("airport_code AS origin", "hub_score", "before")
            .join(routes, "origin")
            .groupBy(*named_columns(airport_code="dest"))
            .agg(
                *named_columns(
                    departures="max(IF(origin = dest, departures, 0))",
                    hub_score=f"{base_score}D + {DAMPING}D * sum(hub_score * share)",
                    before="max(IF(origin = dest, before, 0))",
                )
            )
        )
    return scores
