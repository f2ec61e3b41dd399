"""Customer segmentation by recency, frequency and spend (RFM) using k-means.

Clusters are initialized from equal-sized spend quantiles instead of random centroids, so the result
is deterministic and fits at least as well as those quantiles do. Each iteration runs one
aggregation over the customers and collects only the segment means.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, desc

from skyledger.analytics.customers import customer_lifetime_value
from skyledger.functions.arithmetic import deterministic_sum
from skyledger.functions.expressions import with_columns, case_when, named_columns
from skyledger.operators.numbering import add_row_number

# Maps each segment to its centroid in feature space.
Centroids = dict[int, tuple[float, ...]]

# Spend comes first so that centroids sort by it.
_FEATURES = {
    "spend": "log1p(greatest(double(total_spend), 0))",
    "frequency": "log1p(total_bookings)",
    "recency": "log1p(recency_days)",
}
_FEATURE_MEANS = {name: f"{deterministic_sum(name)} / count(*)" for name in _FEATURES}
_PROFILE_COLUMNS = [
    "customer_id",
    "loyalty_tier",
    "recency_days",
    "total_bookings",
    "total_spend",
]

# Squared distances up to this tolerance are treated as rounding error in the mean.
_DISTANCE_TOLERANCE = 1e-12


def customer_segments(
    customers_df: DataFrame,
    bookings_df: DataFrame,
    num_segments: int = 4,
    min_stable_fraction: float = 0.98,
    max_iterations: int = 100,
) -> DataFrame:
    """Return the profile and ``segment`` of each customer with bookings.

    Segments are numbered from 1 by ascending mean spend. The algorithm converges once at least
    ``min_stable_fraction`` of the customers are nearest to their own segment's centroid, and raises
    ``ArithmeticError`` if that does not happen within ``max_iterations``.
    """
    profiles_df = _build_customer_profiles(customers_df, bookings_df)
    ranked_df = add_row_number(
        profiles_df, ["total_spend", "customer_id"], "spend_rank"
    )
    features_df, row_count = _standardize_features(with_columns(ranked_df, **_FEATURES))

    segment_expr = f"int((spend_rank - 1) * {num_segments} DIV {max(row_count, 1)})"
    means, _ = _update_centroids(features_df, segment_expr, previous=segment_expr)
    for iteration in count() if row_count else ():
        if iteration == max_iterations:
            raise ArithmeticError(
                f"the segments did not settle in {max_iterations} iterations"
            )
        centroids = _reseed_empty_clusters(features_df, means, num_segments)
        nearest_expr = f"{_nearest_centroid_expr(centroids)}.segment"
        next_means, num_reassigned = _update_centroids(
            features_df, nearest_expr, previous=segment_expr
        )
        if (
            centroids == means
            and num_reassigned <= (1 - min_stable_fraction) * row_count
        ):
            break
        segment_expr, means = nearest_expr, next_means

    ranked_labels = enumerate(sorted(means, key=means.get), start=1)
    rank_expr = case_when((f"segment = {label}", rank) for rank, label in ranked_labels)
    return with_columns(features_df, segment=segment_expr).selectExpr(
        *_PROFILE_COLUMNS, f"int({rank_expr}) AS segment"
    )


def _build_customer_profiles(
    customers_df: DataFrame, bookings_df: DataFrame
) -> DataFrame:
    max_booking_date = bookings_df.selectExpr("max(booking_date)").scalar()
    return (
        customer_lifetime_value(customers_df, bookings_df)
        .filter("last_booking_date IS NOT NULL")
        .withColumn("recency_days", datediff(max_booking_date, "last_booking_date"))
        .select(*_PROFILE_COLUMNS)
    )


def _standardize_features(features_df: DataFrame) -> tuple[DataFrame, int]:
    """Scale each feature to zero mean and unit variance; return the result and its row count."""
    # Cast the standard deviation to float to drop its last digits, which vary with row order.
    moments = {
        name: f"struct({mean}, float(stddev_pop({name})))"
        for name, mean in _FEATURE_MEANS.items()
    }
    stats = features_df.agg(*named_columns(size="count(*)", **moments)).first()
    scaled_exprs = {}
    for name in _FEATURES:
        mean, stddev = stats[name]
        scaled_exprs[name] = f"({name} - {mean}D) / {stddev}D" if stddev else "0D"
    return with_columns(features_df, **scaled_exprs), stats.size


def _update_centroids(
    features_df: DataFrame, segment_expr: str, previous: str
) -> tuple[Centroids, int]:
    """Return the centroid of each non-empty segment and the number of reassigned points."""
    rows = (
        with_columns(features_df, segment=segment_expr, previous=previous)
        .groupBy("segment")
        .agg(*named_columns(**_FEATURE_MEANS, moved="count_if(segment != previous)"))
        .collect()
    )
    means = {row.segment: tuple(row[name] for name in _FEATURES) for row in rows}
    return means, sum(row.moved for row in rows)


def _reseed_empty_clusters(
    features_df: DataFrame, means: Centroids, num_segments: int
) -> Centroids:
    """Reinitialize each empty segment at the point farthest from its nearest centroid."""
    centroids = dict(means)
    for empty_segment in sorted(set(range(num_segments)) - means.keys()):
        candidates_df = with_columns(
            features_df, gap=f"{_nearest_centroid_expr(centroids)}.gap"
        ).filter(f"gap > {_DISTANCE_TOLERANCE}D")
        if (
            farthest := candidates_df.orderBy(desc("gap"), *_FEATURES)
            .select(*_FEATURES)
            .first()
        ):
            centroids[empty_segment] = tuple(farthest)
    return centroids


def _nearest_centroid_expr(centroids: Centroids) -> str:
    """Build a SQL struct of the nearest centroid's squared distance (``gap``) and ``segment``."""
    candidates = []
    for segment, centroid in centroids.items():
        squared_distance = " + ".join(
            f"pow({name} - {coord}D, 2)" for name, coord in zip(_FEATURES, centroid)
        )
        candidates.append(f"struct({squared_distance} AS gap, {segment} AS segment)")
    return f"array_min(array({', '.join(candidates)}))"
