"""Pack tokenized documents into training sequences using first-fit decreasing.

Documents are hash-partitioned into groups by id, and each group is packed independently. Token ids
are therefore shuffled only once, and a hot source or a large set of duplicates causes no skew.
"""

import math
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from skyledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from skyledger.llm.documents import deduplicate_by_id
from skyledger.llm.tasks import (
    Batches,
    Columns,
    PackageBroadcast,
    batch_to_columns,
    map_batches,
    iter_text_slices,
    select_utf8_texts,
)
from skyledger.llm.token_ids import TokenEncoder

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class FirstFitPacker:
    """First-fit packer for equal-capacity bins, backed by a max tournament tree of free space."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1
        self._free = [0, capacity]

    def place(self, size: int) -> tuple[int, int]:
        """Add an item to the first bin with room; return the bin index and the item's offset."""
        if size > self._free[1]:
            self._double()
        free, node = self._free, 1
        while node < self._leaves:
            node = 2 * node + (free[2 * node] < size)
        placement = node - self._leaves, self._capacity - free[node]
        free[node] -= size
        while node := node // 2:
            free[node] = max(free[2 * node], free[2 * node + 1])
        return placement

    def _double(self) -> None:
        bins = self._free[self._leaves :] + [self._capacity] * self._leaves
        self._leaves = len(bins)
        self._free = free = [0] * len(bins) + bins
        for node in range(len(bins) - 1, 0, -1):
            free[node] = max(free[2 * node], free[2 * node + 1])


def resolve_tokenizer_path(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> Path:
    """Return the path of a tokenizer definition in ``folder``, which defaults to $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def pack_documents(
    docs: DataFrame,
    tokenizer: str | Path,
    sequence_length: int = 2048,
    end_id: int = 1,
    group_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position in a sequence.

    Each document is encoded as its token ids followed by ``end_id``, so null or empty text yields
    only that id. A document is split only if it exceeds ``sequence_length``, into full sequences
    and a remainder. ``start`` is the piece's token offset in the document, ``ids`` holds its token
    ids as little-endian 32-bit integers, and ``offset`` is its position in sequence
    ``sequence_id``. Sequence ids are not contiguous.

    Groups hold ``group_size`` documents on average; larger groups need less padding. Pieces of
    equal length are placed in id order, so the result depends only on the documents and ``seed``.
    Input rows are deduplicated with ``deduplicate_by_id``. ``tokenizer`` is a local file, which is
    broadcast to the executors.
    """
    docs = deduplicate_by_id(docs)
    num_groups = max(1, math.ceil(docs.count() / group_size))
    encoder = PackageBroadcast(
        docs.sparkSession, TokenEncoder(Path(tokenizer).read_text(encoding="utf-8"))
    )
    pieces = map_batches(
        select_utf8_texts(docs),
        partial(_tokenize_and_split, encoder, sequence_length, end_id),
        _PIECE_SCHEMA,
    )
    sorted_pieces = (
        pieces.withColumn("group", pmod(xxhash64("doc_id", lit(seed)), lit(num_groups)))
        .repartition("group")
        .sortWithinPartitions("group", desc("length"), "doc_id", "start")
    )
    output_schema = f"{_PIECE_SCHEMA}, sequence_id long, offset long"
    return map_batches(
        sorted_pieces, partial(_pack_pieces, sequence_length), output_schema
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: padded ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id",
        rpad(ids, 4 * sequence_length, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def _tokenize_and_split(
    encoder: PackageBroadcast, limit: int, end_id: int, batches: Batches
) -> Iterator[Columns]:
    for rows, texts in iter_text_slices(batches):
        ids, offsets = encoder.value.encode(texts)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // limit)
        doc_indices = parent_indices(lengths_to_offsets(piece_counts))
        start = limit * concat_ranges(np.zeros_like(piece_counts), piece_counts)
        length = np.minimum(limit, token_counts[doc_indices] - start)
        yield {
            "doc_id": rows["doc_id"].take(doc_indices),
            "start": start,
            "length": length,
            "doc_tokens": token_counts[doc_indices],
            "ids": to_binary_array(
                np.insert(ids, offsets[1:], end_id), lengths_to_offsets(length)
            ),
        }


def _pack_pieces(limit: int, batches: Batches) -> Iterator[Columns]:
    """Assign pieces to sequences. Input is sorted, so it streams with only the tree in memory."""
    current_group, packer = None, None
    for batch in batches:
        sequence_ids, offsets = [], []
        for group, length in zip(
            batch["group"].to_pylist(), batch["length"].to_pylist()
        ):
            if group != current_group:
                current_group = group
                packer = FirstFitPacker(limit)
            bin_index, offset = packer.place(length)
            sequence_ids.append((group << 32) + bin_index)
            offsets.append(offset)
        yield batch_to_columns(batch) | {"sequence_id": sequence_ids, "offset": offsets}
