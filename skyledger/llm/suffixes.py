"""Executor-side routines for the suffix index: suffix sampling and full-length comparison.

A window is a run of ``length`` bytes. Its anchor (minimizer) is the position whose next eight bytes
have the smallest hash, among positions followed by ``depth`` bytes in the window. Equal windows
have the same anchor offset, so only suffixes at anchors need indexing: about two in every
``length - depth``.

A segment is the text covered by consecutive windows with the same anchor. ``lead`` is the anchor's
byte offset from the start of the segment.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skyledger.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    duplicate_mask,
    lengths_to_offsets,
    run_offsets,
)

_POSITION_BITS = 20
_WINDOW_BATCH_SIZE = 1 << 15


def sample_suffixes(
    texts: Sequence[bytes], length: int, depth: int
) -> dict[str, Sequence]:
    """Return each segment's ``text`` index, ``start``, ``lead``, ``windows`` and ``head``.

    Periodic text has an anchor in every period, so consecutive identical segments are run-length
    encoded as one entry with a ``repeats`` count.
    """
    data = np.frombuffer(b"".join([*texts, bytes(length)]), np.uint8)
    text_starts = lengths_to_offsets([len(text) for text in texts])
    text_limits = np.maximum(text_starts[1:] - length + 1, text_starts[:-1])
    changes, anchors = _find_anchor_changes(data, length, depth)
    bounds = np.unique(np.concatenate([changes, text_starts, text_limits]))
    text_idx = np.searchsorted(text_starts, bounds[:-1], "right") - 1
    in_text = bounds[:-1] < text_limits[text_idx]
    text_idx = text_idx[in_text]
    starts = bounds[:-1][in_text]
    window_counts = np.diff(bounds)[in_text]
    anchor_offsets = anchors[np.searchsorted(changes, starts, "right") - 1] - starts

    run_starts = np.flatnonzero(
        ~_same_as_previous(data, length, starts, anchor_offsets, window_counts)
    )
    heads = sliding_window_view(data, depth)[
        starts[run_starts] + anchor_offsets[run_starts]
    ]
    return {
        "text": text_idx[run_starts],
        "start": starts[run_starts] - text_starts[text_idx[run_starts]],
        "lead": anchor_offsets[run_starts],
        "windows": window_counts[run_starts],
        "repeats": np.diff(run_starts, append=len(starts)),
        "head": to_binary_array(heads.ravel(), depth * np.arange(len(run_starts) + 1)),
    }


def find_repeated_windows(
    segments: Sequence[bytes], anchor_offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return runs of windows shared with another segment: segment index, first and last window.

    A window that starts ``shift`` bytes before its anchor occurs in every segment that matches on
    the ``shift`` bytes before the anchor and the ``length - shift`` bytes from the anchor onward.
    Sorting by suffix, and by reversed prefix, turns each condition into a contiguous range.
    """
    anchors = anchor_offsets.tolist()
    suffixes = _SortedTexts(
        [text[anchor:] for text, anchor in zip(segments, anchors)], length
    )
    prefixes = _SortedTexts(
        [text[:anchor][::-1] for text, anchor in zip(segments, anchors)], length
    )
    window_counts = np.array([len(text) for text in segments]) - length + 1
    # One flag per window plus a sentinel per segment, so that runs never cross segment boundaries.
    offsets = lengths_to_offsets(window_counts + 1)
    is_repeated = np.zeros(offsets[-1], bool)
    for shift in range(max(anchors) + 1):
        candidates = np.flatnonzero(
            (anchor_offsets >= shift) & (anchor_offsets - window_counts < shift)
        )
        suffix_ids = suffixes.classes(length - shift, candidates)
        prefix_ids = prefixes.classes(shift, candidates)
        duplicates = candidates[duplicate_mask(suffix_ids * len(segments) + prefix_ids)]
        is_repeated[offsets[duplicates] + anchor_offsets[duplicates] - shift] = True
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    segment_idx = np.searchsorted(offsets, run_starts, "right") - 1
    return (
        segment_idx,
        run_starts - offsets[segment_idx],
        run_ends - 1 - offsets[segment_idx],
    )


class _SortedTexts:
    """Lexicographic ranks and the longest common prefix (LCP) array for a list of texts."""

    def __init__(self, texts: Sequence[bytes], width: int):
        padded = np.array(texts, f"S{width}")
        order = np.argsort(padded)
        rows = padded[order].view(np.uint8).reshape(-1, width)
        differs = rows[1:] != rows[:-1]
        self._common = np.append(
            0, np.where(differs.any(axis=1), differs.argmax(axis=1), width)
        )
        self._ranks = np.argsort(order)

    def classes(self, prefix_length: int, texts: np.ndarray) -> np.ndarray:
        """Return equivalence class ids for the given text indices, by first ``prefix_length`` bytes."""
        return np.cumsum(self._common < prefix_length)[self._ranks[texts]]


def _find_anchor_changes(
    data: np.ndarray, length: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows whose anchor differs from the previous window's, and their anchors."""
    ngrams = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    num_candidates = length - depth + 1
    num_windows = len(data) - length + 1
    positions = np.arange(_WINDOW_BATCH_SIZE + num_candidates, dtype=np.uint64)
    changes, anchors = [], []
    for batch_start in range(0, num_windows, _WINDOW_BATCH_SIZE):
        count = min(_WINDOW_BATCH_SIZE, num_windows - batch_start) + num_candidates - 1
        values = ngrams[batch_start : batch_start + count]
        # Give eight identical bytes the maximum hash; otherwise every byte of a separator line
        # such as "--------" could become an anchor.
        hashes = ~((values - (values << 8 | values >> 56)) * GOLDEN_GAMMA)
        ranks = hashes >> _POSITION_BITS << _POSITION_BITS | positions[:count]
        covered = 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            covered = covered + step
        changed = run_offsets(ranks)[:-1]
        changes.append(batch_start + changed)
        anchors.append(
            batch_start + (ranks[changed] % (1 << _POSITION_BITS)).astype(np.int64)
        )
    changes = np.concatenate(changes)
    anchors = np.concatenate(anchors)
    distinct = run_offsets(anchors)[:-1]
    return changes[distinct], anchors[distinct]


def _same_as_previous(
    data: np.ndarray,
    length: int,
    starts: np.ndarray,
    anchor_offsets: np.ndarray,
    window_counts: np.ndarray,
) -> np.ndarray:
    """Return a mask of segments that directly follow one with the same anchor offset and bytes."""
    is_same = np.zeros(len(starts), bool)
    run_bounds = run_offsets(
        anchor_offsets, window_counts, starts - lengths_to_offsets(window_counts)[:-1]
    )
    for run in np.flatnonzero(np.diff(run_bounds) > 1):
        run_start = run_bounds[run]
        run_end = run_bounds[run + 1]
        period = window_counts[run_start]
        size = window_counts[run_start] + length - 1
        text = data[starts[run_start] : starts[run_end - 1] + size]
        mismatches = np.flatnonzero(text[:-period] != text[period:])
        prev_starts = period * np.arange(run_end - run_start - 1)
        left, right = mismatches.searchsorted([prev_starts, prev_starts + size])
        is_same[run_start + 1 : run_end] = left == right
    return is_same
