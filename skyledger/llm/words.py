"""Vectorized word tokenization and hashing for batches of UTF-8 texts."""

import string
from collections.abc import Sequence

import numpy as np

from skyledger.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
_LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))
_ALPHANUMERIC = _LETTERS + string.digits.encode()

# Lookup tables from byte to character class. A word is a run of bytes of the same nonzero class.
NOT_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))
LETTERS = bytes(byte in _LETTERS for byte in range(256))
ALPHANUMERIC = bytes(byte in _ALPHANUMERIC for byte in range(256))
WORDS_AND_MARKS = bytes(NOT_SPACE[byte] + ALPHANUMERIC[byte] for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """A batch of texts tokenized into words.

    ``data`` holds the texts, each surrounded by newlines; text ``i`` begins at ``text_starts[i]``.
    Its word boundaries are the slice ``offsets[i]:offsets[i + 1]`` of ``starts`` and ``ends``.
    """

    def __init__(self, texts: Sequence[bytes], class_table: bytes = NOT_SPACE):
        joined = b"\n".join([b"", *texts, b"\n" * 8])
        self.data = np.frombuffer(joined, np.uint8)
        self.text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
        byte_classes = np.frombuffer(joined.translate(class_table), np.uint8)
        boundaries = 1 + np.flatnonzero(byte_classes[1:] != byte_classes[:-1])
        word_indices = np.flatnonzero(byte_classes[boundaries])
        self.starts = boundaries[word_indices]
        self.ends = boundaries[word_indices + 1]
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends - self.starts)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in text order, and per-text offsets.

        A text with at least one but fewer than ``width`` words produces a single shingle.
        """
        counts = self.counts
        pad_offsets = (width - 1) * np.arange(len(counts))
        padded = np.zeros(len(self.starts) + (width - 1) * (len(counts) + 1), np.uint64)
        padded[concat_ranges(self.offsets[:-1] + pad_offsets, counts)] = self.hashes()
        shingle_counts = np.maximum(counts - width + 1, np.minimum(counts, 1))
        hashes = window_hashes(padded, width)[
            concat_ranges(self.offsets[:-1] + pad_offsets, shingle_counts)
        ]
        return hashes, lengths_to_offsets(shingle_counts)


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte span in 8-byte chunks. ``data`` must have 8 bytes of trailing padding."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_chunks)
    byte_offsets = 8 * concat_ranges(np.ones_like(long_spans), extra_chunks)
    chunks = uint64_view[starts[span_ids] + byte_offsets]
    chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    chunks += byte_offsets.view(np.uint64) * GOLDEN_GAMMA
    hashes[long_spans] += segment_sums(
        mix64(chunks), lengths_to_offsets(extra_chunks), np.uint64
    )
    return hashes + lengths.view(np.uint64)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one combined hash for each sliding window of ``width`` consecutive hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:num_windows].copy()
    for shift in range(1, width):
        windows *= GOLDEN_GAMMA
        windows += hashes[shift : shift + num_windows]
    return mix64(windows)


def shingle_sets(texts: Sequence[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each ASCII-lowercased text's distinct shingles as sorted signed hashes and offsets."""
    hashes, offsets = Words([text.lower() for text in texts]).shingles(width)
    hashes = hashes.view(np.int64)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    text_indices = parent_indices(offsets)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_indices[1:] != text_indices[:-1])
    return hashes[is_first], lengths_to_offsets(segment_sums(is_first, offsets))


def digests(hashes: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Return an order-independent 128-bit digest of each list of hashes, as two 64-bit halves."""
    hashes = hashes.view(np.uint64)
    halves = {"digest_a": hashes, "digest_b": mix64(hashes + GOLDEN_GAMMA)}
    return {
        name: segment_sums(half, offsets, np.uint64).view(np.int64)
        for name, half in halves.items()
    }
