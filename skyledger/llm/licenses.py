"""License notice detection using patience alignment against templates.

Only the windows around a template's cue words are aligned. This loses no matches, because a
template has more cue words than a match is allowed to miss. It also keeps words unique within the
window, which they would rarely be within a long document.
"""

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from skyledger.llm.arrays import run_offsets
from skyledger.llm.license_templates import (
    CATEGORIES,
    RESERVED,
    TEMPLATES,
    LicenseTemplate,
)
from skyledger.llm.tasks import Columns, map_texts
from skyledger.llm.words import ALPHANUMERIC, Words

_RESULT_SCHEMA = """
    license string, category string, coverage double,
    matches array<struct<license string, category string, coverage double, start long, end long>>
"""
_PREFILTER_BITS = 20

Pair = tuple[int, int]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Detect license notices in each document, without a shuffle.

    Returns one row per input row, including duplicate rows and null ids.

    Case, punctuation and line breaks are ignored. A template matches when at least ``min_coverage``
    of its words are aligned, including all required words, with at most one inserted word per two
    template words. Overlapping matches are resolved by most aligned words, then highest coverage,
    then template order. ``matches`` lists the remaining matches in text order, with byte offsets.

    ``license``, ``category`` and ``coverage`` come from the most restrictive match. A bare
    reservation of rights counts only if the document grants no license. All three are null if
    nothing matches, e.g. for null or empty text.
    """
    return map_texts(docs, _Scanner(templates, min_coverage).scan, _RESULT_SCHEMA)


def patience_alignment(left: Sequence, right: Sequence) -> list[Pair]:
    """Return the index pairs of matching words, strictly increasing on both sides.

    Words that are unique on both sides serve as anchors, and their longest increasing subsequence
    is kept. The gaps between anchors are aligned the same way, as more words become unique there.
    """
    pairs: list[Pair] = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_range, right_range = gaps.pop()
        anchors = _longest_increasing_subsequence(
            _find_anchors(_places(left, left_range), _places(right, right_range))
        )
        pairs += anchors
        bounds = [
            (left_range.start - 1, right_range.start - 1),
            *anchors,
            (left_range.stop, right_range.stop),
        ]
        gaps += [
            (range(a + 1, next_a), range(b + 1, next_b))
            for (a, b), (next_a, next_b) in zip(bounds, bounds[1:])
            if anchors and a + 1 < next_a and b + 1 < next_b
        ]
    return sorted(pairs)


def _places(words: Sequence, index_range: range) -> dict:
    positions = defaultdict(list)
    for pos in index_range:
        positions[words[pos]].append(pos)
    return positions


def _find_anchors(left: dict, right: dict) -> list[Pair]:
    """Pair up words unique on both sides, in left order; fall back to the earliest common word."""
    common = [
        (positions, right[word]) for word, positions in left.items() if word in right
    ]
    unique = [
        (left_pos[0], right_pos[0])
        for left_pos, right_pos in common
        if len(left_pos) == len(right_pos) == 1
    ]
    return (
        unique
        or sorted(
            ((left_pos[0], right_pos[0]) for left_pos, right_pos in common), key=sum
        )[:1]
    )


def _longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


class _Match(NamedTuple):
    aligned: int
    coverage: float
    template: int
    first: int
    last: int


class _Pattern:
    """A license template compiled to word hashes."""

    def __init__(self, number: int, template: LicenseTemplate, min_coverage: float):
        segments = Words(
            re.split(rb"[{}]", template.text.encode().lower()), ALPHANUMERIC
        )
        self.number = number
        self.words = segments.hashes().tolist()
        in_braces = np.repeat(np.arange(len(segments.counts)) % 2, segments.counts)
        self.required = set(np.flatnonzero(in_braces).tolist())
        self.required_words = {self.words[pos] for pos in self.required}
        self.needed = max(1, math.ceil(round(min_coverage * len(self.words), 9)))
        self.insertions = len(self.words) // 2
        longest_first = np.argsort(
            segments.starts - segments.ends, kind="stable"
        ).tolist()
        # Prefer long words as cues because they are rare. A single required word is enough;
        # otherwise use one more cue than the number of words a match may miss.
        self.cues = [pos for pos in longest_first if pos in self.required][:1]
        self.cues = self.cues or longest_first[: len(self.words) - self.needed + 1]

    def matches(self, doc_hashes: np.ndarray, expected_start: int) -> Iterator[_Match]:
        """Yield matches near ``expected_start``.

        The window is widened gradually so that an adjacent notice cannot distort the alignment.
        """
        size = len(self.words)
        for margin in sorted({0, self.insertions // 2, self.insertions}):
            window_start = max(0, expected_start - margin)
            window = doc_hashes[window_start : expected_start + size + margin].tolist()
            window_words = set(window)
            if (
                self.required_words <= window_words
                and self._found(window_words) >= self.needed
            ):
                pairs = patience_alignment(self.words, window)
                start = window_start + pairs[0][1]
                end = window_start + pairs[-1][1]
                if len(pairs) >= max(
                    self.needed, end - start + 1 - self.insertions
                ) and self.required <= {pos for pos, _ in pairs}:
                    yield _Match(len(pairs), len(pairs) / size, self.number, start, end)
                if len(pairs) == size:
                    return

    def _found(self, window_words: set) -> int:
        return sum(map(window_words.__contains__, self.words))


class _Scanner:
    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._templates = list(templates)
        self._cues: dict[int, list[tuple[_Pattern, int]]] = {}
        for index, template in enumerate(templates):
            pattern = _Pattern(index, template, min_coverage)
            for pos in pattern.cues:
                self._cues.setdefault(pattern.words[pos], []).append((pattern, pos))

    def scan(self, texts: list[bytes]) -> Columns:
        words = Words([text.lower() for text in texts], ALPHANUMERIC)
        hashes = words.hashes()
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[[cue >> (64 - _PREFILTER_BITS) for cue in self._cues]] = True
        hits = np.flatnonzero(prefilter[hashes >> (64 - _PREFILTER_BITS)])
        doc_indices = np.searchsorted(words.offsets, hits, "right") - 1
        doc_matches: list[list[dict]] = [[] for _ in texts]
        hit_offsets = run_offsets(doc_indices)
        for begin, end in zip(hit_offsets, hit_offsets[1:]):
            doc_idx = doc_indices[begin]
            word_start, word_end = words.offsets[doc_idx : doc_idx + 2]
            doc_matches[doc_idx] = [
                {
                    "license": self._templates[match.template].license,
                    "category": self._templates[match.template].category,
                    "coverage": match.coverage,
                    "start": words.starts[word_start + match.first]
                    - words.text_starts[doc_idx],
                    "end": words.ends[word_start + match.last]
                    - words.text_starts[doc_idx],
                }
                for match in self._best_matches(
                    hashes[word_start:word_end], hits[begin:end] - word_start
                )
            ]
        most_restrictive = [
            max(matches, key=_restrictiveness, default={}) for matches in doc_matches
        ]
        columns = ("license", "category", "coverage")
        return {"matches": doc_matches} | {
            name: [match.get(name) for match in most_restrictive] for name in columns
        }

    def _best_matches(self, doc_hashes: np.ndarray, hits: np.ndarray) -> list[_Match]:
        candidates = {
            (pattern, hit - pos)
            for hit, word in zip(hits.tolist(), doc_hashes[hits].tolist())
            for pattern, pos in self._cues.get(word, ())
        }
        matches = {
            match
            for pattern, start in candidates
            for match in pattern.matches(doc_hashes, start)
        }
        selected, covered = [], set()
        for match in sorted(
            matches, key=lambda m: (-m.aligned, -m.coverage, m.last - m.first, m)
        ):
            if covered.isdisjoint(span := range(match.first, match.last + 1)):
                covered.update(span)
                selected.append(match)
        return sorted(selected, key=lambda match: match.first)


def _restrictiveness(match: dict) -> tuple:
    return (
        match["category"] != RESERVED,
        CATEGORIES.index(match["category"]),
        match["coverage"],
    )
