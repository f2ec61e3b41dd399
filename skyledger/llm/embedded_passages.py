"""Detect duplicate passages that begin or end inside a paragraph, using sliding-window MinHash.

A longer paragraph containing a pasted passage is not similar to the passage's source, so their
LSH bands may never collide. This module hashes every window of words instead, using one MinHash
value as its band, so identical windows always collide. Most adjacent windows also share a band, so
a segment of about twenty is shuffled as one row. Only segments that collide but have different
digests are compared window by window.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from skyledger.functions.expressions import named_columns
from skyledger.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from skyledger.llm.spans import with_parts
from skyledger.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    iter_text_slices,
    select_utf8_texts,
)
from skyledger.llm.words import Words, window_hashes
from skyledger.operators.joins import null_safe_join
from skyledger.sources.scratch import materialize, materialized

_SPAN_COLUMNS = ["doc_id", "start", "end"]
_WINDOW_SCHEMA = "doc_id long, start long, end long, digest long"
# Long enough that unrelated texts rarely have a shingle in common, even in a very large corpus.
_SHINGLE_WORDS = 10


@materialized
def embedded_passages(docs: DataFrame, window_words: int) -> DataFrame:
    """Return the byte ranges (``doc_id``, ``start``, ``end``) duplicated from a lower-id document.

    A range is a run of overlapping windows of ``window_words`` words, each of which also occurs in
    a document with a lower id. Whitespace, line breaks and ASCII case are ignored, and windows are
    compared by 64-bit hashes. A text that is null or shorter than a window has no windows. ``docs``
    must have one row per id.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    texts = select_utf8_texts(docs)
    segments = _find_colliding_segments(texts, window_words)
    candidates = segments.filter("NOT copied").select(*_SPAN_COLUMNS)
    candidate_texts = with_parts(texts, candidates, count=candidates.count())
    windows = materialize(
        map_batches(
            candidate_texts, partial(_hash_windows, window_words), _WINDOW_SCHEMA
        )
    )
    duplicates = _with_first_doc_id(windows, "digest").filter("doc_id > first")
    return _merge_overlapping_spans(
        segments.filter("copied")
        .select(*_SPAN_COLUMNS)
        .union(duplicates.select(*_SPAN_COLUMNS))
    )


@materialized
def _find_colliding_segments(texts: DataFrame, width: int) -> DataFrame:
    """Return segments ``copied`` exactly from their band's first document, plus those to verify."""
    segments = materialize(
        map_batches(
            texts, partial(_hash_segments, width), f"{_WINDOW_SCHEMA}, band long"
        )
    )
    colliding = _with_first_doc_id(
        segments,
        "band",
        original="min_by(digest, doc_id)",
        varied="min(digest) <> max(digest)",
    )
    flagged = colliding.withColumn(
        "copied", expr("doc_id > first AND digest = original")
    )
    return flagged.filter("copied OR varied").select(*_SPAN_COLUMNS, "copied")


def _with_first_doc_id(df: DataFrame, key: str, **aggregates: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in multiple documents, adding the lowest id as ``first``."""
    key_stats = df.groupBy(key).agg(
        *named_columns(first="min(doc_id)", last="max(doc_id)", **aggregates)
    )
    return null_safe_join(df, key_stats.filter("first < last"), [key], "inner")


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge each run of overlapping spans in a document into a single span."""
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
    return (
        spans.withColumn("opening", group_start)
        .select("doc_id", F.max("opening").over(window_spec).alias("start"), "end")
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
    )


class _Windows:
    """All sliding word windows of a slice of documents, in text order."""

    def __init__(self, texts: list[bytes], width: int):
        words = Words([text.lower() for text in texts])
        window_counts = np.maximum(words.counts - width + 1, 0)
        self._width = width
        self._hashes = words.hashes()
        self._text_starts = words.text_starts
        self._firsts = concat_ranges(words.offsets[:-1], window_counts)
        self._starts, self._ends = (
            words.starts[self._firsts],
            words.ends[self._firsts + width - 1],
        )
        self.owners = parent_indices(lengths_to_offsets(window_counts))
        self.digests = window_hashes(self._hashes, width)[self._firsts].view(np.int64)

    def bands(self) -> np.ndarray:
        """Return each window's minimum shingle hash, computed over spans that double in length."""
        shingle_words = min(_SHINGLE_WORDS, self._width)
        min_hashes = window_hashes(self._hashes, shingle_words).view(np.int64)
        covered = 1
        num_shingles = self._width - shingle_words + 1
        while step := min(covered, num_shingles - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        return min_hashes[self._firsts]

    def within(
        self, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the windows that make up the given byte ranges of ``texts``."""
        first = self._starts.searchsorted(self._text_starts[texts] + starts)
        last = self._ends.searchsorted(self._text_starts[texts] + ends)
        return concat_ranges(first, last - first + 1)

    def spans(self, first: np.ndarray, last: np.ndarray) -> Columns:
        """Return the text-relative ``start`` and ``end`` of windows ``first`` through ``last``."""
        text_starts = self._text_starts[self.owners[first]]
        return {
            "start": self._starts[first] - text_starts,
            "end": self._ends[last] - text_starts,
        }


def _hash_segments(width: int, batches: Batches) -> Iterator[Columns]:
    for batch, texts in iter_text_slices(batches):
        windows = _Windows(texts, width)
        bands = windows.bands()
        segment_offsets = run_offsets(windows.owners, bands)
        yield {
            "doc_id": batch["doc_id"].take(windows.owners[segment_offsets[:-1]]),
            **windows.spans(segment_offsets[:-1], segment_offsets[1:] - 1),
            "digest": segment_sums(windows.digests, segment_offsets),
            "band": bands[segment_offsets[:-1]],
        }


def _hash_windows(width: int, batches: Batches) -> Iterator[Columns]:
    for batch, texts in iter_text_slices(batches):
        windows = _Windows(texts, width)
        text_indices = np.repeat(np.arange(len(texts)), batch["parts"].value_lengths())
        starts, ends = (
            field.to_numpy() for field in batch["parts"].flatten().flatten()
        )
        window_indices = windows.within(text_indices, starts, ends)
        yield {
            "doc_id": batch["doc_id"].take(windows.owners[window_indices]),
            **windows.spans(window_indices, window_indices),
            "digest": windows.digests[window_indices],
        }
