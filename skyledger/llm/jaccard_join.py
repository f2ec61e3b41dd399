"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets, so a group of duplicates costs no more than one document.
2. Prune sets with too many unique shingles to be similar to any other set.
3. Collapse large groups of sets that differ only in unique shingles (e.g. a timestamp) into one
   representative.
4. Route sets to tiles by their rarest shingles; similar sets share one, so they share a tile.
5. In each tile, index the host sets and query the index with each guest set using DivideSkip.

No step introduces false negatives. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger.functions.expressions import with_columns, named_columns
from skyledger.llm.arrays import to_list_array
from skyledger.llm.components import connected_components
from skyledger.llm.divide_skip import InvertedIndex
from skyledger.llm.documents import deduplicate_by_id
from skyledger.llm.shared_hashes import count_shared_hashes
from skyledger.llm.tasks import (
    Batches,
    Columns,
    map_texts,
    iter_text_slices,
    select_utf8_texts,
)
from skyledger.llm.tiles import (
    SHINGLES_PER_BLOCK,
    Tile,
    build_similarity_edges,
    with_leaders,
)
from skyledger.llm.words import digests, shingle_sets
from skyledger.operators.joins import null_safe_join
from skyledger.sources.scratch import materialize, materialized

_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_PREFILTER_BYTES = 1 << 21
_MIN_COLLAPSE_SIZE = 8


@materialized
def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    count_links: bool = True,
    part_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return one row per document with ``n_shingles``, ``component_id`` and optionally ``n_links``.

    A document's set contains its distinct shingles of ``shingle_words`` words, with A to Z
    lower-cased; a shorter text is one shingle. Two documents are linked if the intersection of
    their sets is at least ``min_percent`` of the union. A null or blank text has an empty set and
    no links. ``component_id`` is the smallest id in the document's connected component. Rows are
    deduplicated with ``deduplicate_by_id``.

    Disable ``count_links`` if only components are needed: a large group of near-duplicates is then
    connected through its leader, which avoids comparing all pairs of its members.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must lie between 1 and 100")
    docs = deduplicate_by_id(docs)
    duplicate_groups = materialize(_group_exact_duplicates(docs, shingle_words))
    sets = materialize(
        _filter_candidate_sets(docs, duplicate_groups, shingle_words, min_percent)
    )
    profiles = materialize(
        _with_representatives(materialize(_build_set_profiles(sets, min_percent)))
    )
    representatives = profiles.filter("id = stand_in")
    keyed_sets = (
        with_leaders(representatives.selectExpr("id", "explode(prefix) AS key"))
        .join(representatives.selectExpr("id", "crowd AS copies"), "id")
        .join(sets.drop("copies"), "id")
    )
    search_fn = partial(_search_tile, min_percent)
    edges = materialize(
        build_similarity_edges(
            keyed_sets, search_fn, min_percent, count_links, part_shingles
        )
    )

    components = _resolve_components(profiles, edges)
    output_exprs = {"component_id": "coalesce(component, id)"}
    if count_links:
        output_exprs["n_links"] = "copies - 1 + coalesce(links, 0)"
    return null_safe_join(duplicate_groups, components, ["id"], "left").select(
        "doc_id", "n_shingles", *named_columns(**output_exprs)
    )


def _required_overlap(size_col: str, min_percent: int) -> str:
    return f"({min_percent}L * {size_col} + 99) DIV 100"


def _group_exact_duplicates(docs: DataFrame, width: int) -> DataFrame:
    """Return each document with the lowest ``id`` and count (``copies``) of those with its set."""

    def fingerprint_texts(texts: list[bytes]) -> Columns:
        hashes, offsets = shingle_sets(texts, width)
        return {"n_shingles": np.diff(offsets), **digests(hashes, offsets)}

    fingerprints = materialize(
        map_texts(
            docs, fingerprint_texts, "n_shingles long, digest_a long, digest_b long"
        )
    )
    groups = fingerprints.filter("n_shingles > 0").groupBy(*_DIGEST_COLUMNS)
    duplicates = groups.agg(*named_columns(id="min(doc_id)", copies="count(*)")).filter(
        "copies > 1"
    )
    joined = null_safe_join(fingerprints, duplicates, _DIGEST_COLUMNS, "left").drop(
        *_DIGEST_COLUMNS
    )
    return with_columns(joined, id="coalesce(id, doc_id)", copies="coalesce(copies, 1)")


def _filter_candidate_sets(
    docs: DataFrame, duplicate_groups: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Return the distinct sets that share enough shingles with other documents to have a link."""

    def hash_shingles(batches: Batches) -> Iterator[tuple]:
        for batch, texts in iter_text_slices(batches, _PREFILTER_BYTES):
            yield batch["doc_id"].to_numpy(), *shingle_sets(texts, width)

    total_shingles = duplicate_groups.agg(F.sum("n_shingles")).collect()[0][0] or 0
    candidates = materialize(
        duplicate_groups.filter("id = doc_id")
        .join(
            count_shared_hashes(select_utf8_texts(docs), hash_shingles, total_shingles),
            "id",
        )
        .filter(f"shared >= {_required_overlap('n_shingles', min_percent)}")
        .select("doc_id", "copies")
    )
    sets = map_texts(
        docs.join(candidates, "doc_id"),
        lambda texts: {"shingles": to_list_array(*shingle_sets(texts, width))},
        "shingles array<long>",
        carried=["copies"],
    )
    return sets.withColumnRenamed("doc_id", "id")


def _build_set_profiles(sets: DataFrame, min_percent: int) -> DataFrame:
    """Profile each set by the shingles it shares with other sets.

    ``prefix`` lists the shared shingles by ascending frequency, omitting the last (required
    overlap - 1). ``look`` is a signature: sets with the same value have the same size and shared
    shingles, so they are equally similar to any third set. ``mutual`` indicates whether such sets
    are linked to each other.
    """
    postings = with_columns(sets, size="size(shingles)").selectExpr(
        "id", "copies", "size", "explode(shingles) AS key"
    )
    frequencies = postings.groupBy("key").count().filter("count > 1")
    slack_expr = f"size(shared) - {_required_overlap('size', min_percent)}"
    profile_cols = named_columns(
        prefix=f"slice(shared, 1, greatest(0, {slack_expr} + 1))",
        look="struct(xxhash64(size, shared) AS a, xxhash64(-size, shared) AS b)",
        mutual=f"100L * size(shared) >= {min_percent} * (2L * size - size(shared))",
    )
    return (
        null_safe_join(postings, frequencies, ["key"], "inner")
        .groupBy("id", "copies", "size")
        .agg(*named_columns(shared="sort_array(collect_list(struct(count, key))).key"))
        .select("id", "copies", *profile_cols)
    )


def _with_representatives(profiles: DataFrame) -> DataFrame:
    """Add each set's representative (``stand_in``) and its group's document count (``crowd``)."""
    groups = profiles.groupBy("look").agg(
        *named_columns(stand_in="min(id)", crowd="sum(copies)", sets="count(*)")
    )
    joined = null_safe_join(
        profiles, groups.filter(f"sets >= {_MIN_COLLAPSE_SIZE}"), ["look"], "left"
    )
    return with_columns(
        joined, stand_in="coalesce(stand_in, id)", crowd="coalesce(crowd, copies)"
    )


def _resolve_components(profiles: DataFrame, edges: DataFrame) -> DataFrame:
    """Derive each set's ``component`` and its ``links`` to other sets from its representative."""
    link_counts = edges.groupBy(col("a").alias("id")).agg(F.sum("links").alias("links"))
    components = connected_components(edges).join(link_counts, "id", "left")
    output_cols = named_columns(
        component="coalesce(component, IF(mutual, stand_in, id))",
        links="coalesce(links, 0) + IF(mutual, crowd - copies, 0)",
    )
    joined = null_safe_join(
        profiles, components.withColumnRenamed("id", "stand_in"), ["stand_in"], "left"
    )
    return joined.select("id", *output_cols)


def _search_tile(min_percent: int, tile: Tile) -> Iterator[tuple[int, np.ndarray]]:
    index = InvertedIndex(tile.shingles[: tile.hosts]) if tile.guests else None
    for query_idx in tile.guests:
        query = tile.shingles[query_idx]
        min_overlap = -(-min_percent * len(query) // 100)
        candidates, overlaps = index.search(query, min_overlap, tile.limits[query_idx])
        union_sizes = len(query) + index.sizes[candidates] - overlaps
        yield query_idx, candidates[100 * overlaps >= min_percent * union_sizes]
