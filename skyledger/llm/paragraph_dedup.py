"""Remove exact and near-duplicate passages using MinHash LSH over paragraphs.

Paragraphs that collide in a band of their MinHash signature are verified by exact Jaccard
similarity. Each connected component of similar paragraphs is a cluster, in which only the first
occurrence counts as original. Duplicates that do not follow paragraph boundaries are found by
``embedded_passages``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    monotonically_increasing_id,
    row_number,
)

from skyledger.functions.expressions import named_columns
from skyledger.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    from_list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
)
from skyledger.llm.components import connected_components
from skyledger.llm.documents import deduplicate_by_id
from skyledger.llm.embedded_passages import embedded_passages
from skyledger.llm.shared_hashes import count_shared_hashes
from skyledger.llm.spans import with_parts, remove_spans
from skyledger.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    iter_text_slices,
    select_utf8_texts,
)
from skyledger.llm.tiles import (
    SHINGLES_PER_BLOCK,
    Tile,
    build_similarity_edges,
    with_leaders,
)
from skyledger.llm.words import Words, digests, shingle_sets
from skyledger.operators.joins import null_safe_join
from skyledger.sources.scratch import materialize, materialized

_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_PARAGRAPH_SCHEMA = """
    doc_id long, number long, start long, end long, n_words long,
    digest_a long, digest_b long, bands array<long>
"""


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters for a signature of ``bands`` times ``rows`` MinHash values."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, similarity: float, recall: float, max_hashes: int = 64
    ) -> LshBanding:
        """Choose the most rows per band (fewest false positives) that still reach ``recall``.

        ``recall`` is the collision probability for a pair exactly at ``similarity``; more similar
        pairs are missed far less often.
        """
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")

    def collision_chance(self, similarity: float) -> float:
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def keys(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one row of band keys per shingle list. Every list must be non-empty."""
        multipliers = (
            mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        values = shingles.astype(np.uint32)
        permuted = np.empty(len(shingles), np.uint32)
        keys = np.zeros((self.bands, len(starts)), np.uint64)
        for key, band_multipliers in zip(
            keys, multipliers.reshape(self.bands, self.rows)
        ):
            for multiplier in band_multipliers:
                np.multiply(values, multiplier, out=permuted)
                key[:] = mix64(key + multiplier) * GOLDEN_GAMMA + np.minimum.reduceat(
                    permuted, starts
                )
        return mix64(keys).T.view(np.int64)


def dedup_paragraphs(
    docs: DataFrame, carried: Sequence[str] = (), window_words: int = 50, **options
) -> DataFrame:
    """Return one row per document with ``repeated_passages`` removed from its ``text``.

    Any run of ``window_words`` consecutive words that also occurs in a document with a smaller id
    is removed too, regardless of paragraph boundaries. The surrounding whitespace is preserved.

    ``spans`` lists the removed ranges and ``n_removed`` their total size, in UTF-8 bytes of the
    input. Documents without duplicate passages, including null and empty ones, are returned
    unchanged. The ``carried`` columns of ``docs`` are passed through.
    """
    docs = deduplicate_by_id(docs, ["text", *carried])
    paragraph_spans = repeated_passages(docs, **options).drop("n_words")
    duplicate_spans = paragraph_spans.unionByName(embedded_passages(docs, window_words))
    cleaned = remove_spans(docs, duplicate_spans, carried, duplicate_spans.count())
    text = col("kept").cast("string").alias("text")
    return cleaned.select("doc_id", text, "n_bytes", "n_removed", "spans", *carried)


@materialized
def repeated_passages(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    recall: float = 0.999,
    min_words: int = 30,
    part_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Find byte ranges (``doc_id``, ``start``, ``end``, ``n_words``) that duplicate earlier text.

    A paragraph is a line with at least one word, including its line feed. Its shingles are its
    ASCII-lowercased n-grams of ``shingle_words`` words, or the whole paragraph if it is shorter.
    Paragraphs are linked when their Jaccard similarity is at least ``min_percent``, and LSH finds
    ``recall`` of those links. In each cluster, every paragraph but the first by ``doc_id`` and
    position is a duplicate, even within the same document.

    A passage is a run of consecutive duplicates with at least ``min_words`` words, so headings and
    stock phrases are preserved. Input rows are deduplicated with ``deduplicate_by_id``.
    """
    docs = deduplicate_by_id(docs)
    banding = LshBanding.tuned(min_percent / 100, recall)
    candidates = _find_candidate_paragraphs(docs, shingle_words, banding)
    representatives = candidates.filter("id = paragraph")
    assignments = with_leaders(
        representatives.select("id", explode("bands").alias("key"))
    )
    assignments = materialize(
        assignments.join(representatives.select("id", "doc_id", "start", "end"), "id")
    )
    docs_with_spans = with_parts(
        select_utf8_texts(docs), assignments.select("doc_id", "start", "end", "id")
    )
    shingled = map_batches(
        docs_with_spans,
        partial(_build_shingle_sets, shingle_words),
        "id long, shingles array<long>",
    )
    shingled = shingled.join(
        assignments.selectExpr("id", "leader", "keys", "1L AS copies"), "id"
    )
    edges = build_similarity_edges(
        shingled, partial(_verify_tile, min_percent), min_percent, False, part_shingles
    )

    clustered = candidates.join(connected_components(edges), "id", "left").selectExpr(
        "coalesce(component, id) AS cluster",
        "doc_id",
        "number",
        "start",
        "end",
        "n_words",
    )
    return _merge_duplicate_paragraphs(materialize(clustered)).filter(
        col("n_words") >= min_words
    )


@materialized
def _find_candidate_paragraphs(
    docs: DataFrame, width: int, banding: LshBanding
) -> DataFrame:
    """Return paragraphs with a band collision. Those with identical shingles share an ``id``."""

    def iter_band_keys(batches: Batches) -> Iterator[tuple]:
        for rows in batches:
            yield rows["paragraph"].to_numpy(), *from_list_array(rows["bands"])

    signatures = map_batches(
        select_utf8_texts(docs),
        partial(_compute_signatures, width, banding),
        _PARAGRAPH_SCHEMA,
    )
    paragraphs = materialize(
        signatures.withColumn("paragraph", monotonically_increasing_id())
    )
    num_keys = paragraphs.count() * banding.bands
    collisions = materialize(
        count_shared_hashes(
            paragraphs.select("paragraph", "bands"), iter_band_keys, num_keys
        )
    )
    candidates = materialize(
        paragraphs.join(collisions, expr("paragraph = id"), "left_semi")
    )
    canonical_ids = candidates.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("paragraph").alias("id")
    )
    return null_safe_join(candidates, canonical_ids, _DIGEST_COLUMNS, "inner")


def _merge_duplicate_paragraphs(clustered: DataFrame) -> DataFrame:
    """Merge consecutive duplicate paragraphs (all but the first of each cluster) into spans."""
    first_occurrences = clustered.groupBy("cluster").agg(
        *named_columns(first="min(struct(doc_id, number))")
    )
    run_id = col("number") - row_number().over(
        Window.partitionBy("doc_id").orderBy("number")
    )
    return (
        null_safe_join(clustered, first_occurrences, ["cluster"], "inner")
        .filter("struct(doc_id, number) > first")
        .withColumn("run", run_id)
        .groupBy("doc_id", "run")
        .agg(*named_columns(start="min(start)", end="max(end)", n_words="sum(n_words)"))
        .drop("run")
    )


def _compute_signatures(
    width: int, banding: LshBanding, batches: Batches
) -> Iterator[Columns]:
    for rows, texts in iter_text_slices(batches):
        lines = [text.lower().split(b"\n") for text in texts]
        line_offsets = lengths_to_offsets(list(map(len, lines)))
        words = Words([line for doc_lines in lines for line in doc_lines])
        shingles, offsets = words.shingles(width)
        nonblank = np.flatnonzero(words.counts)
        doc_indices = parent_indices(line_offsets)[nonblank]
        doc_start, next_start = (
            words.text_starts[line_offsets[doc_indices + step]] for step in (0, 1)
        )
        band_keys = banding.keys(shingles, offsets[nonblank])
        yield {
            "doc_id": rows["doc_id"].take(doc_indices),
            "number": np.arange(len(doc_indices))
            - np.searchsorted(doc_indices, doc_indices),
            "start": words.text_starts[nonblank] - doc_start,
            "end": np.minimum(words.text_starts[nonblank + 1], next_start - 1)
            - doc_start,
            "n_words": words.counts[nonblank],
            "bands": to_list_array(
                band_keys.ravel(), banding.bands * np.arange(len(nonblank) + 1)
            ),
            **digests(shingles, np.append(offsets[nonblank], len(shingles))),
        }


def _build_shingle_sets(width: int, batches: Batches) -> Iterator[Columns]:
    for rows, texts in iter_text_slices(batches):
        paragraphs = {
            span["id"]: text[span["start"] : span["end"]]
            for text, spans in zip(texts, rows["parts"].to_pylist())
            for span in spans
        }
        sets = shingle_sets(list(paragraphs.values()), width)
        yield {"id": list(paragraphs), "shingles": to_list_array(*sets)}


def _verify_tile(min_percent: int, tile: Tile) -> Iterator[tuple[int, np.ndarray]]:
    """Yield band collisions that meet the Jaccard threshold, skipping already connected pairs.

    ``tile.hosts`` is the build side of the band index and ``tile.guests`` is the probe side.
    """
    sets = [frozenset(shingles.tolist()) for shingles in tile.shingles]
    buckets: dict[int, list[int]] = {}
    for build_idx in range(tile.hosts):
        for key in tile.keys[build_idx].tolist():
            buckets.setdefault(key, []).append(build_idx)
    for probe_idx in tile.guests:
        candidates = {
            build_idx
            for key in tile.keys[probe_idx].tolist()
            for build_idx in buckets.get(key, ())
        }
        for build_idx in candidates:
            if (
                build_idx < tile.limits[probe_idx]
                and tile.roots[build_idx] != tile.roots[probe_idx]
            ):
                overlap = len(sets[probe_idx] & sets[build_idx])
                if 100 * overlap >= min_percent * (
                    len(sets[probe_idx]) + len(sets[build_idx]) - overlap
                ):
                    yield probe_idx, np.array([build_idx])
