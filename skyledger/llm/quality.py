"""Filter out repetitive or incompressible text using zstandard compression ratios.

Prose compresses by a fairly constant factor after adjusting for length. Text that compresses much
better is repetitive, and text that compresses much worse is encoded data or noise. Per-chunk ratios
detect such sections inside a document whose overall ratio looks normal.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when, xxhash64

from skyledger.functions.expressions import named_columns
from skyledger.llm.arrays import (
    GOLDEN_GAMMA,
    duplicate_mask,
    lengths_to_offsets,
    parent_indices,
    segment_sums,
)
from skyledger.llm.tasks import Columns, map_texts
from skyledger.llm.words import WHITE_SPACE, Words, window_hashes

_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_REPEAT_NGRAM_SIZE = 3
# Buckets grow by a factor of sqrt(2); this many covers the longest text that Spark can hold.
_LENGTH_BUCKETS = 63
_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    compression_ratio double, min_ratio double, max_ratio double,
    n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    ``bands`` lists (bytes, min ratio, max ratio) in ascending order of length, where the ratio is
    compressed size over original size. Thresholds are interpolated over log length and clamped
    outside that range. The defaults suit Latin-script prose at compression ``level`` 3.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[float, float, float], ...] = (
        (64, 0.55, 1.25),
        (256, 0.42, 0.91),
        (1024, 0.33, 0.74),
        (4096, 0.27, 0.66),
        (16384, 0.23, 0.60),
        (65536, 0.20, 0.56),
        (1048576, 0.17, 0.54),
    )
    chunk_bytes: int = 1024
    max_bad_chunk_share: float = 0.3
    level: int = 3

    def limits(self, sizes) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum acceptable compression ratios for the given text sizes."""
        lengths, min_ratios, max_ratios = np.array(self.bands).T
        log_sizes = np.log(np.maximum(sizes, 1))
        knots = np.log(lengths)
        return np.interp(log_sizes, knots, min_ratios), np.interp(
            log_sizes, knots, max_ratios
        )


def fit_compression_bands(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    spread: float = 1.5,
    min_margin: float = 0.1,
    min_documents: int = 100,
) -> QualityRules:
    """Return ``rules`` with bands fitted to a corpus, as typical ratios vary by script and style.

    Distinct texts with enough words are bucketed by length, in steps of a factor of sqrt(2). Each
    band extends beyond its bucket's quartiles by ``spread`` interquartile ranges, and by at least
    ``min_margin`` times the lower quartile. Upper thresholds are only ever raised, since less
    common languages fall on that side. Buckets with fewer than ``min_documents`` texts keep their
    thresholds, so an empty corpus changes none of them.
    """

    def measure_texts(texts: list[bytes]) -> Columns:
        has_min_words = [
            len(text.split(None, rules.min_words)) >= rules.min_words for text in texts
        ]
        return {
            "enough": has_min_words,
            "size": list(map(len, texts)),
            "ratio": _compression_ratios(rules, texts),
        }

    hashed = docs.select("doc_id", "text", xxhash64("text").alias("digest"))
    # Rounding leaves few distinct ratios, so the exact percentile only needs a small histogram.
    quartiles = dict(
        map_texts(
            hashed, measure_texts, "enough boolean, size long, ratio double", ["digest"]
        )
        .filter("enough AND size > 0")
        .select(
            "digest",
            *named_columns(step="int(round(2 * log2(size)))", ratio="round(ratio, 3)")
        )
        .distinct()
        .groupBy("step")
        .agg(
            *named_columns(
                quartiles="percentile(ratio, array(0.25, 0.75))", texts="count(*)"
            )
        )
        .filter(col("texts") >= min_documents)
        .drop("texts")
        .collect()
    )

    def fit_band(bucket: int) -> tuple[float, float, float]:
        length = 2 ** (bucket / 2)
        min_ratio, max_ratio = map(float, rules.limits(length))
        if bucket not in quartiles:
            return length, min_ratio, max_ratio
        q1, q3 = quartiles[bucket]
        margin = max(spread * (q3 - q1), min_margin * q1)
        return length, q1 - margin, max(q3 + margin, max_ratio)

    return replace(rules, bands=tuple(map(fit_band, range(_LENGTH_BUCKETS))))


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute each document's quality metrics and check them against ``rules``, without a shuffle.

    Returns one row per input row, including duplicate rows and null ids.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words covered by a trigram that occurs more than once in the text.
    ``base_failed`` flags too few words (including null or empty text) or too many repeated words.

    ``reason`` names the first rule that a document fails and is null if it is ``kept``. A value
    exactly at its threshold passes. Empty text has a null compression ratio.
    """
    metrics = map_texts(docs, partial(_compute_metrics, rules), _METRICS_SCHEMA)
    too_short = col("n_words") < rules.min_words
    too_many_repeats = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    max_bad_chunks = rules.max_bad_chunk_share * col("n_chunks")
    reason = (
        when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(expr("compression_ratio < min_ratio"), "repetitive")
        .when(expr("compression_ratio > max_ratio"), "incompressible")
        .when(col("n_repetitive_chunks") > max_bad_chunks, "repetitive_chunks")
        .when(col("n_incompressible_chunks") > max_bad_chunks, "incompressible_chunks")
    )
    return metrics.withColumns(
        {
            "base_failed": too_short | too_many_repeats,
            "kept": reason.isNull(),
            "reason": reason,
        }
    )


def _compute_metrics(rules: QualityRules, texts: list[bytes]) -> Columns:
    words = Words(texts)
    ignored_bytes = WHITE_SPACE + _CONTINUATION_BYTES
    return {
        "n_words": words.counts,
        "word_chars": [len(text.translate(None, ignored_bytes)) for text in texts],
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": _count_repeated_words(words),
        **_compute_compression_metrics(rules, texts),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    doc_indices = parent_indices(words.offsets)
    starts = np.flatnonzero(
        doc_indices[: 1 - _REPEAT_NGRAM_SIZE] == doc_indices[_REPEAT_NGRAM_SIZE - 1 :]
    )
    ngram_hashes = window_hashes(words.hashes(), _REPEAT_NGRAM_SIZE)[starts]
    repeated_starts = starts[
        duplicate_mask(
            ngram_hashes + doc_indices[starts].view(np.uint64) * GOLDEN_GAMMA
        )
    ]
    covered = np.zeros(len(doc_indices), bool)
    covered[repeated_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    return segment_sums(covered, words.offsets)


def _compression_ratios(
    rules: QualityRules, texts: Iterable[bytes]
) -> list[float | None]:
    compress = zstandard.ZstdCompressor(
        level=rules.level, write_content_size=False
    ).compress
    return [len(compress(text)) / len(text) if text else None for text in texts]


def _compute_compression_metrics(
    rules: QualityRules, texts: Sequence[bytes]
) -> Columns:
    chunk_size = rules.chunk_bytes
    starts = [_chunk_starts(len(text), chunk_size) for text in texts]
    chunks = (
        text[start : start + chunk_size]
        for text, text_starts in zip(texts, starts)
        for start in text_starts
    )
    chunk_ratios = np.array(_compression_ratios(rules, chunks))
    offsets = lengths_to_offsets(list(map(len, starts)))
    min_ratios, max_ratios = rules.limits(list(map(len, texts)))
    min_chunk_ratio, max_chunk_ratio = rules.limits(chunk_size)
    return {
        "compression_ratio": _compression_ratios(rules, texts),
        "min_ratio": min_ratios,
        "max_ratio": max_ratios,
        "n_chunks": np.diff(offsets),
        "n_repetitive_chunks": segment_sums(chunk_ratios < min_chunk_ratio, offsets),
        "n_incompressible_chunks": segment_sums(
            chunk_ratios > max_chunk_ratio, offsets
        ),
    }


def _chunk_starts(length: int, chunk_size: int) -> list[int]:
    """Return the start offsets of full-size chunks that cover a text.

    The last chunk may overlap the previous one. A text shorter than ``chunk_size`` has no chunks.
    """
    return (
        [*range(0, length - chunk_size, chunk_size), length - chunk_size]
        if length >= chunk_size
        else []
    )
