"""Count how many of each item's hashes occur in other items, to filter out items with no matches.

Most of a corpus is unique, so this prefilter sees far more hashes than any later step. Hashes are
shuffled in packed blocks at about five bytes each, and a repeated hash only once per input slice.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.arrays import to_binary_array, mix64, duplicate_mask, run_offsets
from skyledger.llm.tasks import Batches, Columns, map_batches

# Yields, per input slice: the item ids, their distinct 64-bit hashes, and each item's offsets.
Hasher = Callable[[Batches], Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]]

_BLOCK_SCHEMA = (
    "bucket long, lone binary, lone_ids binary, common binary, common_ids binary"
)


def count_shared_hashes(
    df: DataFrame, hasher: Hasher, total_hashes: int, bucket_hashes: int = 1_000_000
) -> DataFrame:
    """Return ``id`` and the ``shared`` hash count for items that share a hash with another item.

    ``total_hashes`` determines the number of buckets. Only 32 bits of each hash are compared within
    a bucket, so a rare collision can make a count too high, but it is never too low.
    """
    buckets = max(1, math.ceil(total_hashes / bucket_hashes))
    return (
        map_batches(df, partial(_partition_hashes, hasher, buckets), _BLOCK_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            lambda blocks: _find_shared_hash_ids(blocks, buckets),
            "bucket long, ids binary",
        )
        .groupBy("bucket")
        .applyInArrow(_count_by_id, "id long, shared long")
    )


def _partition_hashes(
    hasher: Hasher, buckets: int, batches: Batches
) -> Iterator[Columns]:
    """Partition hashes into one packed block per slice and bucket.

    ``lone`` holds the hashes that occur once in the slice, each paired with its id. ``common``
    holds the repeated hashes, deduplicated. Their ids are already known to share a hash, so they
    are spread across all buckets.
    """

    def to_bucket(values: np.ndarray) -> np.ndarray:
        return (values % buckets).astype(np.min_scalar_type(buckets))

    for ids, hashes, offsets in hasher(batches):
        item_ids = np.repeat(ids, np.diff(offsets))
        is_duplicate = duplicate_mask(hashes)
        singletons = hashes[~is_duplicate]
        duplicates = np.unique(hashes[is_duplicate])
        sections = [
            (
                to_bucket(singletons >> 32),
                {
                    "lone": singletons.astype(np.uint32),
                    "lone_ids": item_ids[~is_duplicate],
                },
            ),
            (to_bucket(duplicates >> 32), {"common": duplicates.astype(np.uint32)}),
            (
                to_bucket(item_ids[is_duplicate] ^ hashes[is_duplicate]),
                {"common_ids": item_ids[is_duplicate]},
            ),
        ]
        used_buckets = np.unique(
            np.concatenate([bucket_ids for bucket_ids, _ in sections])
        )
        block = {"bucket": used_buckets}
        for bucket_ids, columns in sections:
            order = np.argsort(bucket_ids, kind="stable")
            bounds = np.append(
                np.searchsorted(bucket_ids[order], used_buckets), len(bucket_ids)
            )
            block |= {
                name: to_binary_array(values[order], bounds)
                for name, values in columns.items()
            }
        yield block


def _find_shared_hash_ids(blocks: pa.Table, buckets: int) -> pa.Table:
    """Return the item id of each shared hash in a bucket, in packed blocks partitioned by id."""
    singletons = _concat_blobs(blocks, "lone", np.uint32)
    duplicates = _concat_blobs(blocks, "common", np.uint32)
    is_shared = duplicate_mask(np.concatenate([singletons, duplicates]))[
        : len(singletons)
    ]
    ids = np.concatenate(
        [
            _concat_blobs(blocks, "lone_ids")[is_shared],
            _concat_blobs(blocks, "common_ids"),
        ]
    )
    bucket_ids = (mix64(ids.view(np.uint64)) % buckets).view(np.int64)
    order = np.argsort(bucket_ids, kind="stable")
    bounds = run_offsets(bucket_ids[order])
    return pa.table(
        {
            "bucket": bucket_ids[order[bounds[:-1]]],
            "ids": to_binary_array(ids[order], bounds),
        }
    )


def _count_by_id(blocks: pa.Table) -> pa.Table:
    ids, counts = np.unique(_concat_blobs(blocks, "ids"), return_counts=True)
    return pa.table({"id": ids, "shared": counts})


def _concat_blobs(blocks: pa.Table, column: str, dtype=np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(blocks[column].to_pylist()), dtype)
