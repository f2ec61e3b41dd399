"""T-occurrence search over inverted lists with DivideSkip (Li, Lu and Lu, ICDE 2008)."""

import heapq
import math
from bisect import bisect_left
from collections.abc import Sequence

import numpy as np

from skyledger.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

# The paper's coefficient for how many lists to treat as long.
_MU = 0.0085
# Number of consecutive set ids merged per step; batching them avoids most heap operations.
_STRIDE = 256


class InvertedIndex:
    """Maps each shingle to a sorted posting list of the ids of the sets that contain it.

    All lists are stored in one sorted array, with each posting encoded as list base plus set id.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(shingles) for shingles in sets])
        self._shingles, list_ids = np.unique(np.concatenate(sets), return_inverse=True)
        self._postings = np.sort(
            list_ids * len(sets) + parent_indices(lengths_to_offsets(self.sizes))
        )

    def search(
        self, query: np.ndarray, min_overlap: int, id_limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the sets with ids below ``id_limit`` that have at least ``min_overlap`` query shingles.

        Returns their ids and exact overlaps. A match must appear in enough of the short lists even
        if it appears in all the long ones, so the short lists are merged and the long ones probed.
        """
        list_ids = self._shingles.searchsorted(query)
        bases = list_ids[self._shingles.take(list_ids, mode="clip") == query] * len(
            self.sizes
        )
        starts, ends = self._postings.searchsorted([bases, bases + id_limit])
        lengths = ends - starts
        longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        if len(longest_first) < min_overlap:
            return bases[:0], bases[:0]
        num_long = min(
            min_overlap - 1, int(min_overlap / (_MU * math.log2(lengths.max()) + 1))
        )
        long_lists = longest_first[:num_long]
        short_lists = longest_first[num_long:]

        counts = self._merge_skip(
            bases[short_lists],
            starts[short_lists],
            ends[short_lists],
            min_overlap - num_long,
        )
        candidates = np.flatnonzero(
            (counts >= min_overlap - num_long) & (self.sizes >= min_overlap)
        )
        probes = np.sort(bases[long_lists])[:, None] + candidates
        probe_hits = (
            self._postings.take(self._postings.searchsorted(probes), mode="clip")
            == probes
        )
        overlaps = counts[candidates] + probe_hits.sum(axis=0)
        return candidates[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]

    def _merge_skip(
        self, bases: np.ndarray, starts: np.ndarray, ends: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Count the lists containing each set; exact only for sets in at least ``threshold`` lists."""
        postings = memoryview(self._postings)
        heads = self._postings[starts] - bases
        heap = list(zip(heads.tolist(), starts.tolist(), ends.tolist(), bases.tolist()))
        heapq.heapify(heap)
        ranges = []
        while len(heap) >= threshold:
            popped = [heapq.heappop(heap) for _ in range(threshold)]
            # Ids below the largest popped head are in too few lists, so skip each list ahead to it.
            pivot = popped[-1][0]
            while heap and heap[0][0] < pivot + _STRIDE:
                popped.append(heapq.heappop(heap))
            for _, pos, end, base in popped:
                pos = bisect_left(postings, base + pivot, pos, end)
                next_pos = bisect_left(postings, base + pivot + _STRIDE, pos, end)
                ranges.append((pos, next_pos - pos))
                if next_pos < end:
                    heapq.heappush(
                        heap, (postings[next_pos] - base, next_pos, end, base)
                    )
        merged = self._postings[concat_ranges(*np.array(ranges).T)] % len(self.sizes)
        return np.bincount(merged, minlength=len(self.sizes))
