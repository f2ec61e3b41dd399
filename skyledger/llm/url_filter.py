"""Rule-based URL filtering with a logistic regression fallback.

The model's features are hashed character n-grams of the host and path. Parsing, training and
scoring all use SQL expressions, and classification is a single projection with no shuffle.
"""

import json
import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    exp,
    expr,
    from_json,
    inline,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sqrt,
    struct,
    transform,
    translate,
    when,
)

from skyledger.sources.scratch import materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


@dataclass(frozen=True)
class UrlFeatures:
    """Feature hashing configuration for URLs: the n-gram sizes and the number of hash buckets."""

    sizes: tuple[int, ...] = (3, 4, 5)
    buckets: int = 1 << 14

    def of(self, host: Column, path: Column) -> Column:
        """Return an array of (bucket, value) features, with an extra last bucket for the intercept.

        Host and path are normalized separately so that a long path cannot dominate the host.
        """
        intercept = struct(lit(self.buckets).alias("bucket"), lit(0.5).alias("value"))
        return concat(
            self._grams("host", host), self._grams("path", path), array(intercept)
        )

    def _grams(self, namespace: str, text: Column) -> Column:
        padded = concat(lit("^"), text, lit("$"))
        # A lookahead regex needs one pass; taking a substring per position would rescan the text.
        ngram_arrays = [
            regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))")) for n in self.sizes
        ]

        def hash_and_normalize(ngrams: Column) -> Column:
            value = (1 / sqrt(size(ngrams))).alias("value")
            return transform(
                ngrams,
                lambda ngram: struct(
                    pmod(F.hash(lit(namespace), ngram), lit(self.buckets)).alias(
                        "bucket"
                    ),
                    value,
                ),
            )

        return transform(array(concat(*ngram_arrays)), hash_and_normalize)[0]


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per bucket of ``features``."""

    features: UrlFeatures
    weights: Sequence[float]

    def block_probability(self, features: Column) -> Column:
        # Catalyst constant-folds this to one literal; a literal list would add a node per weight.
        weights = from_json(lit(json.dumps(list(self.weights))), "array<double>")
        margin = aggregate(
            features, lit(0.0), lambda acc, x: acc + weights[x["bucket"]] * x["value"]
        )
        return 1 / (1 + exp(-margin))


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


@scratch_scope()
def train_url_model(
    labelled_df: DataFrame,
    features: UrlFeatures = UrlFeatures(),
    num_steps: int = 20,
    step_size: float = 6.0,
    l2: float = 1e-4,
) -> UrlModel:
    """Train the model on ``url`` and ``blocked`` columns with Nesterov accelerated gradient descent.

    Each step runs one aggregation over all labelled rows and collects only the per-bucket sums.
    Class weights are balanced. Rows with a null label are ignored, and duplicate rows each count.
    If there are no labels, the model predicts a probability of 0.5 for every URL.
    """
    url = col("url")
    training_df = materialize(
        labelled_df.filter("blocked IS NOT NULL").select(
            "blocked",
            features.of(extract_host(url), extract_path(url)).alias("features"),
        )
    )
    class_counts = dict(training_df.groupBy("blocked").count().collect())
    blocked = col("blocked")
    class_weight = when(blocked, 0.5 / class_counts.get(True, 1)).otherwise(
        0.5 / class_counts.get(False, 1)
    )

    def compute_gradient(coefficients: Sequence[float]) -> dict[int, float]:
        error = UrlModel(features, coefficients).block_probability(
            col("features")
        ) - blocked.cast("double")
        terms_df = training_df.withColumn("error", class_weight * error).select(
            "error", inline("features")
        )
        return dict(
            terms_df.groupBy("bucket").agg(F.sum(expr("error * value"))).collect()
        )

    weights = lookahead = [0.0] * (features.buckets + 1)
    for step in range(num_steps if class_counts else 0):
        gradient = compute_gradient(lookahead)
        next_weights = [
            w - step_size * (gradient.get(i, 0.0) + l2 * w)
            for i, w in enumerate(lookahead)
        ]
        lookahead = [
            new + step / (step + 3) * (new - old)
            for new, old in zip(next_weights, weights)
        ]
        weights = next_weights
    if not all(map(math.isfinite, weights)):
        raise ArithmeticError("training diverged; lower step_size")
    return UrlModel(features, weights)


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify every row of ``pages_df`` (``page_id``, ``url``), including duplicates and null ids.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches,
    ``rule`` is null and the URL is blocked when ``block_probability`` exceeds ``threshold``. A URL
    that is null or has no ``://`` gets an empty host and path and is classified like any other.
    Extra columns are ignored, and empty input produces empty output.
    """
    host, path = col("host"), col("path")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_matches = [
        when(rule.fits(host, path), array(lit(rule.name), lit(rule.verdict)))
        for rule in sorted_rules
    ]
    url = col("url")
    parsed_df = pages_df.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    scored_df = parsed_df.withColumns(
        {
            "ruling": coalesce(*rule_matches, lit(None).cast("array<string>")),
            "block_probability": model.block_probability(model.features.of(host, path)),
        }
    )
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return scored_df.select(
        "page_id",
        host,
        path,
        col("ruling")[0].alias("rule"),
        coalesce(col("ruling")[1], model_verdict).alias("verdict"),
        F.round("block_probability", 6).alias("block_probability"),
    )
