"""Compare shingle sets that share a key in bounded-size tiles, without materializing all pairs.

Each set is assigned a leader: the first, in a random order, of all sets that share a key with it.
Sets with the same leader form a group, and near duplicates almost always land in the same one.

As in a join, each group has a build side (``hosts``) and a probe side (``guests``). A set is a host
in its own group. It is also a guest in that group and in any earlier group that contains one of its
keys, so every pair with a common key appears as host and guest. Each side is split into blocks, and
a tile is one host block paired with one guest block, compared within a single task.

A tile emits a spanning forest of its matches and a count per set, rather than every matching pair.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from skyledger.functions.expressions import with_columns, named_columns
from skyledger.llm.arrays import from_list_array
from skyledger.llm.tasks import Batches, Columns, map_batches, rebatch_by_group
from skyledger.operators.joins import null_safe_join
from skyledger.parallel import get_shuffle_partitions
from skyledger.sources.scratch import materialize

# Target block size in shingles. Each set adds a fixed overhead, which bounds the sets per block.
SHINGLES_PER_BLOCK = 400_000
_SET_OVERHEAD = 256


@dataclass(frozen=True)
class Tile:
    """The sets in a tile, one per row: first the ``hosts`` sorted by id, then the guests.

    Guest ``g`` must be compared with the host rows below ``limits[g]``. ``roots`` holds the
    smallest id in each row's connected component so far.
    """

    shingles: list[np.ndarray]
    keys: list[np.ndarray]
    hosts: int
    limits: np.ndarray
    roots: np.ndarray

    @property
    def guests(self) -> list[int]:
        return np.flatnonzero(self.limits).tolist()


# Yields each guest's row index with the row indices of its matching hosts.
TileComparator = Callable[[Tile], Iterable[tuple[int, np.ndarray]]]


def with_leaders(keys: DataFrame) -> DataFrame:
    """Return each id's shared ``keys`` and ``leader``, given distinct (``id``, ``key``) rows."""
    key_leaders = keys.groupBy("key").agg(
        *named_columns(first="min_by(id, xxhash64(id))", ids="count(*)")
    )
    return (
        null_safe_join(keys, key_leaders.filter("ids > 1"), ["key"], "inner")
        .groupBy("id")
        .agg(
            *named_columns(
                leader="min_by(first, xxhash64(first))", keys="collect_list(key)"
            )
        )
    )


def build_similarity_edges(
    sets: DataFrame,
    comparator: TileComparator,
    min_percent: int,
    count_links: bool,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect the sets matched by ``comparator``.

    Summing ``links`` by ``a`` gives that set's match count. ``sets`` must have ``id``, ``leader``,
    ``keys``, ``shingles`` and ``copies``, the set's weight when it is counted as a match.

    Counting links requires every tile of a group, which is quadratic in the group size. If
    ``count_links`` is false, sets in a large group whose Jaccard similarity to the leader is at
    least ``min_percent`` are connected through the leader and not compared with each other.
    """
    sets = materialize(with_columns(sets, load=f"size(shingles) + {_SET_OVERHEAD}"))
    if count_links:
        sets = with_columns(sets, open="true")
    else:
        sets = materialize(
            _match_against_leaders(sets, min_percent, shingles_per_block)
        )
    sets = with_columns(sets, group="struct(xxhash64(leader) AS rank, open)")
    tile_assignments = _assign_tiles(
        materialize(_assign_groups(sets)), shingles_per_block
    )
    # Near duplicates compress so well that size-based partitioning would skew their tiles into
    # a few partitions, so set the partition count explicitly.
    tiles = (
        tile_assignments.join(sets.select("id", "copies", "keys", "shingles"), "id")
        .repartition(get_shuffle_partitions(sets.sparkSession), "tile")
        .sortWithinPartitions("tile", "guest", "id")
    )
    edges = map_batches(
        tiles, partial(_emit_tile_edges, comparator), "a long, b long, links long"
    )
    return edges.union(sets.filter("NOT open").selectExpr("id", "leader", "0L"))


def _match_against_leaders(
    sets: DataFrame, min_percent: int, shingles_per_block: int
) -> DataFrame:
    """Add an ``open`` column, which is false for sets in a large group that match their leader."""
    large_groups = (
        sets.groupBy("leader")
        .agg(F.sum("load").alias("load"))
        .filter(f"load > {shingles_per_block}")
    )
    leaders = sets.selectExpr("id leader", "shingles leading").join(
        large_groups, "leader", "left_semi"
    )
    with_overlap = with_columns(
        null_safe_join(sets, leaders, ["leader"], "left"),
        common="bigint(array_size(array_intersect(shingles, leading)))",
    )
    is_similar = (
        f"100 * common >= {min_percent} * (size(shingles) + size(leading) - common)"
    )
    return with_columns(with_overlap, open=f"({is_similar}) IS NOT TRUE").drop(
        "leading", "common"
    )


def _assign_groups(sets: DataFrame) -> DataFrame:
    """Assign each set to groups as a host or a guest, flagging its ``own`` group."""
    set_keys = sets.select(
        "id", "load", col("group").alias("home"), explode("keys").alias("key")
    )
    key_groups = set_keys.selectExpr("key", "home AS group").distinct()
    cross_group_guests = (
        null_safe_join(set_keys, key_groups, ["key"], "inner")
        .filter("group < home")
        .selectExpr("id", "load", "group", "true AS guest", "false AS own")
        .distinct()
    )
    guest_expr = "explode(IF(open, array(false, true), array(false))) AS guest"
    return sets.selectExpr("id", "load", "group", guest_expr, "true AS own").union(
        cross_group_guests
    )


def _assign_tiles(memberships: DataFrame, shingles_per_block: int) -> DataFrame:
    """Hash-partition both sides of a group into blocks and pair every host and guest block."""
    block_counts = memberships.groupBy("group").agg(
        *named_columns(
            host_parts=f"ceil(sum(IF(guest, 0, load)) / {shingles_per_block})",
            guest_parts=f"ceil(sum(IF(guest, load, 0)) / {shingles_per_block})",
        )
    )
    replicated = null_safe_join(
        memberships, block_counts.filter("guest_parts > 0"), ["group"], "inner"
    ).selectExpr(
        "*",
        "pmod(xxhash64(id, guest), IF(guest, guest_parts, host_parts)) AS part",
        "explode(sequence(0L, IF(guest, host_parts, guest_parts) - 1)) AS other",
    )
    tile_expr = (
        "xxhash64(group, IF(guest, other, part), IF(guest, part, other)) AS tile"
    )
    return replicated.selectExpr(tile_expr, "id", "guest", "own")


def _emit_tile_edges(comparator: TileComparator, batches: Batches) -> Iterator[Columns]:
    for rows, offsets in rebatch_by_group(batches, "tile"):
        ids, copies, is_guest, is_own_group = (
            rows[name].to_numpy(zero_copy_only=False)
            for name in ("id", "copies", "guest", "own")
        )
        shingles, keys = (
            _split_by_offsets(*from_list_array(rows[name]))
            for name in ("shingles", "keys")
        )
        roots = ids.copy()
        link_counts = np.zeros(len(ids), np.int64)
        for span in map(slice, offsets[:-1].tolist(), offsets[1:].tolist()):
            num_hosts = len(ids[span]) - np.count_nonzero(is_guest[span])
            # A pair within one group appears twice, so compare only when the guest's id is greater.
            limits = np.where(
                is_own_group[span],
                ids[span][:num_hosts].searchsorted(ids[span]),
                num_hosts,
            )
            tile = Tile(
                shingles[span],
                keys[span],
                num_hosts,
                limits * is_guest[span],
                roots[span],
            )
            for row, matches in comparator(tile):
                link_counts[span][row] += copies[span][matches].sum()
                link_counts[span][matches] += copies[span][row]
                _union_components(tile.roots, row, matches)
        has_links = link_counts > 0
        yield {
            "a": ids[has_links],
            "b": roots[has_links],
            "links": link_counts[has_links],
        }


def _split_by_offsets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [
        values[start:end]
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
    ]


def _union_components(roots: np.ndarray, row: int, matches: np.ndarray) -> None:
    min_root, *other_roots = sorted({roots[row].item(), *roots[matches].tolist()})
    for root in other_roots:
        roots[roots == root] = min_root
