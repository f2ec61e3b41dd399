"""Find all long repeated byte strings using LSM-style levels of suffix arrays.

A level is the sparse suffix array of one or more batches: a Parquet table of suffix positions
sorted lexicographically by their first bytes (the ``head``). Each new batch gets its own array,
which is merge-joined against all levels on ``head``. Levels with the same number of batches are
then compacted, like carries in a binary counter, so ``n`` batches need at most ``log2(n) + 1``
levels.

Like any suffix array, the index does not store the text. Matches are extended to their exact length
by reading the source documents.
"""

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.expressions import with_columns, named_columns
from skyledger.llm.documents import deduplicate_by_id
from skyledger.llm.spans import with_parts, remove_spans
from skyledger.llm.suffixes import find_repeated_windows, sample_suffixes
from skyledger.llm.tasks import (
    Batches,
    Columns,
    batch_to_columns,
    map_batches,
    iter_text_slices,
    select_utf8_texts,
    rebatch_by_group,
)
from skyledger.operators.joins import flag_repeated, null_safe_join, union_by_name
from skyledger.sources.locations import Location, generate_unique_name
from skyledger.sources.scratch import (
    lean_scope,
    materialize,
    materialized,
    create_scratch_dir,
)

_SUFFIX_SCHEMA = (
    "head binary, doc_id long, start long, lead int, windows int, repeats long"
)
_SEGMENT_SCHEMA = (
    "doc_id long, start long, lead int, windows int, repeats long, stretch binary"
)
_SEGMENT_BATCH_SIZE = 4096


class SuffixIndex:
    """An incremental, on-disk index of repeated substrings of at least ``min_bytes``.

    Each batch is committed by writing a small manifest. An interrupted batch has no manifest and
    can be retried. Compacted levels stay on disk; any not listed in ``levels`` may be deleted.
    """

    def __init__(
        self, spark: SparkSession, index_dir: str, min_bytes: int = 400, depth: int = 32
    ):
        if not 8 <= depth <= min_bytes <= 1 << 16:
            raise ValueError("expected 8 <= depth <= min_bytes <= 65,536")
        self._spark = spark
        self._folder = Location(spark, index_dir)
        self._min_bytes, self._depth = min_bytes, depth
        self._state = {"shape": [min_bytes, depth], "levels": {}, "matches": []}
        if manifests := (self._folder / "manifests").names():
            saved_state = json.loads(
                (self._folder / "manifests" / manifests[-1]).read()
            )
            if saved_state["shape"] != self._state["shape"]:
                raise ValueError(
                    f"this index has min_bytes and depth {saved_state['shape']}"
                )
            self._state = saved_state

    @property
    def levels(self) -> dict[str, int]:
        """Mapping of each level's subdirectory to its number of batches, oldest first."""
        return dict(self._state["levels"])

    def add(self, docs: DataFrame) -> None:
        """Index a batch of documents. Their ids must not already be in the index."""
        with lean_scope(self._spark):
            sample_fn = partial(_sample_suffix_batches, self._min_bytes, self._depth)
            suffixes = map_batches(
                select_utf8_texts(deduplicate_by_id(docs)), sample_fn, _SUFFIX_SCHEMA
            )
            new_level = self._write_level(materialize(suffixes))
            levels = self.levels
            matches_dir = generate_unique_name("matches")
            matched_heads = _merge_scan(
                self._read([new_level]), self._read(list(levels))
            )
            matched_heads.write.parquet((self._folder / matches_dir).path)

            to_compact, num_batches = [new_level], 1
            while levels and list(levels.values())[-1] == num_batches:
                to_compact.append(levels.popitem()[0])
                num_batches *= 2
            levels[
                (
                    self._write_level(self._read(to_compact))
                    if num_batches > 1
                    else new_level
                )
            ] = num_batches
        self._commit(
            {"levels": levels, "matches": [*self._state["matches"], matches_dir]}
        )

    def repeated_spans(self, docs: DataFrame, max_variants: int = 20_000) -> DataFrame:
        """Return byte ranges (``doc_id``, ``start``, ``end``) that together cover every repeat.

        ``docs`` must contain all indexed documents. Identical segments are deduplicated before
        comparison. Up to ``max_variants`` distinct segments with the same head are sorted in one
        task; for a head with more, the segments are exploded into individual windows.
        """
        heads = self._read(self._state["matches"], "head binary")
        matched_suffixes = (
            self._read(list(self.levels)).join(heads, "head", "left_semi").drop("head")
        )
        docs_with_matches = with_parts(
            select_utf8_texts(deduplicate_by_id(docs)), matched_suffixes
        )
        segments = map_batches(
            docs_with_matches,
            partial(_extract_segments, self._min_bytes),
            _SEGMENT_SCHEMA,
        )
        return _extend_matches(segments, self._min_bytes, self._depth, max_variants)

    def _write_level(self, suffixes: DataFrame) -> str:
        """Write a level. The sort key includes the position to spread a hot head across files."""
        name = generate_unique_name("level")
        sort_cols = ("head", "doc_id", "start")
        sorted_suffixes = suffixes.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        sorted_suffixes.write.parquet((self._folder / name).path, compression="zstd")
        return name

    def _read(self, names: list[str], schema: str = _SUFFIX_SCHEMA) -> DataFrame:
        paths = [(self._folder / name).path for name in names]
        return self._spark.read.schema(schema).parquet(*paths)

    def _commit(self, changes: dict) -> None:
        state = self._state | changes
        temp_manifest = self._folder / generate_unique_name("manifest")
        temp_manifest.write(json.dumps(state).encode())
        temp_manifest.move_to(
            self._folder / "manifests" / f"{len(state['matches']):09d}.json"
        )
        self._state = state


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, batches: int = 4
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document.
    Substrings never cross document boundaries. Documents are hash-partitioned into ``batches`` to
    build a temporary index; the number of batches does not affect the result.

    Returns one row per document with ``n_bytes``, ``n_removed``, the removed ``spans`` and the
    remaining UTF-8 bytes in ``kept``. Span boundaries may split a multi-byte character. Null text
    is treated as empty. The input is deduplicated with ``deduplicate_by_id``.
    """
    docs = deduplicate_by_id(docs)
    cleaned_docs = remove_spans(docs, _find_spans_with_index(docs, min_bytes, batches))
    return with_columns(cleaned_docs, kept="coalesce(kept, X'')")


@materialized
def _find_spans_with_index(docs: DataFrame, min_bytes: int, batches: int) -> DataFrame:
    spark = docs.sparkSession
    index = SuffixIndex(
        spark, create_scratch_dir(spark).path, min_bytes, min(32, min_bytes // 2)
    )
    for batch in range(batches):
        index.add(docs.filter(f"pmod(xxhash64(doc_id), {batches}) = {batch}"))
    return index.repeated_spans(docs)


def _merge_scan(new_suffixes: DataFrame, existing_suffixes: DataFrame) -> DataFrame:
    """Return the heads that repeat within the new array or also occur in an existing level."""
    new_heads = new_suffixes.groupBy("head").agg(F.sum("repeats").alias("suffixes"))
    existing_heads = with_columns(
        existing_suffixes.select("head").distinct(), known="true"
    ).hint("merge")
    return (
        new_heads.join(existing_heads, "head", "left")
        .filter("suffixes > 1 OR known")
        .select("head")
    )


@materialized
def _extend_matches(
    segments: DataFrame, length: int, depth: int, max_variants: int
) -> DataFrame:
    # A segment's first window determines its anchor, so its bytes alone identify it.
    segments = materialize(with_columns(segments, variant="unhex(sha2(stretch, 256))"))
    variants = segments.groupBy("variant", "lead", "stretch").agg(
        *named_columns(copies="sum(repeats)")
    )
    variants = materialize(
        with_columns(variants, head=f"substring(stretch, lead + 1, {depth})")
    )
    shared_heads = variants.groupBy("head").count().filter("count > 1")
    candidates = materialize(null_safe_join(variants, shared_heads, ["head"], "inner"))

    last_window = f"length(stretch) - {length}"
    exact_runs = variants.filter("copies > 1").selectExpr(
        "variant", "0 first", f"{last_window} last"
    )
    by_head = candidates.filter(f"count <= {max_variants}").repartition("head")
    partial_runs = map_batches(
        by_head.sortWithinPartitions("head"),
        partial(_compare_segments, length),
        "variant binary, first int, last int",
    )
    window_expr = f"substring(stretch, first + 1, {length})"
    hot_head_windows = (
        candidates.filter(f"count > {max_variants}")
        .selectExpr(
            "variant", "stretch", f"explode(sequence(0, {last_window})) AS first"
        )
        .selectExpr("variant", "first", f"unhex(sha2({window_expr}, 256)) AS key")
    )
    repeated_windows = flag_repeated(hot_head_windows, ["key"], "again").filter("again")
    runs = union_by_name(
        [
            exact_runs,
            partial_runs,
            repeated_windows.selectExpr("variant", "first", "first AS last"),
        ]
    )
    return segments.join(materialize(runs), "variant").selectExpr(
        "doc_id",
        "start + first AS start",
        f"start + (repeats - 1) * windows + last + {length} AS end",
    )


def _sample_suffix_batches(
    length: int, depth: int, batches: Batches
) -> Iterator[Columns]:
    for rows, texts in iter_text_slices(batches):
        suffixes = sample_suffixes(texts, length, depth)
        yield suffixes | {"doc_id": rows["doc_id"].take(suffixes["text"])}


def _extract_segments(length: int, batches: Batches) -> Iterator[Columns]:
    for rows, texts in iter_text_slices(batches):
        doc_indices = np.repeat(np.arange(len(texts)), rows["parts"].value_lengths())
        parts = pa.Table.from_struct_array(rows["parts"].flatten()).append_column(
            "doc", [doc_indices]
        )
        for chunk in parts.to_batches(_SEGMENT_BATCH_SIZE):
            positions = zip(
                *(chunk[name].to_pylist() for name in ("doc", "start", "windows"))
            )
            yield batch_to_columns(chunk) | {
                "doc_id": rows["doc_id"].take(chunk["doc"]),
                "stretch": [
                    texts[doc][start : start + count + length - 1]
                    for doc, start, count in positions
                ],
            }


def _compare_segments(length: int, batches: Batches) -> Iterator[Columns]:
    for rows, _ in rebatch_by_group(batches, "head"):
        anchor_offsets = rows["lead"].to_numpy()
        segment_idx, first, last = find_repeated_windows(
            rows["stretch"].to_pylist(), anchor_offsets, length
        )
        yield {
            "variant": rows["variant"].take(segment_idx),
            "first": first,
            "last": last,
        }
