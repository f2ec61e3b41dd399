"""Identify the languages of a document with a mixture model.

Each language is a distribution over hashed byte n-grams. A document is modelled as a sequence of
short phrases, each in one language. Expectation-maximisation estimates the language proportions,
and a language is selected only if it raises the likelihood by more than a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct

from skyledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from skyledger.llm.tasks import (
    Batches,
    Columns,
    PackageBroadcast,
    map_batches,
    map_in_arrow,
    map_texts,
    iter_text_slices,
    select_utf8_texts,
)
from skyledger.llm.words import LETTERS, Words

UNDETERMINED = "und"

_NGRAM_BYTES = 4
_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
_PHRASE_WORDS = 4
# Uniform smoothing weight, so that an n-gram unseen in training favours no language.
_UNSEEN_SHARE = 0.01
# Cap on the log-likelihood ratio that a single phrase can contribute against a language.
_MAX_EVIDENCE = 20.0
_LETTER_PATTERN = regex.compile(r"\p{L}")
_CASE_FOLD_TABLE = bytes(byte * LETTERS[byte] for byte in range(256)).lower()
_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Log-probabilities of every n-gram bucket for each language, with languages in sorted order."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


@dataclass(frozen=True)
class MixtureSettings:
    """Mixture model settings. Each selected language costs ``penalty`` times the log phrase count."""

    penalty: float = 3.0
    iterations: int = 6


def fit_language_profiles(
    labelled_docs: DataFrame, max_languages: int = 128
) -> LanguageProfiles:
    """Fit an n-gram profile for each ``lang``, ignoring rows with a null label or no letters.

    Each profile takes 1 MB regardless of corpus size, and all profiles are broadcast when used, so
    more than ``max_languages`` distinct labels raise a ``ValueError``.
    """
    training_df = select_utf8_texts(labelled_docs.filter("lang IS NOT NULL"), "lang")
    if (num_languages := training_df.select("lang").distinct().count()) > max_languages:
        raise ValueError(
            f"{num_languages} languages are labelled, but max_languages is {max_languages}"
        )
    totals = (
        map_batches(training_df, _count_ngrams, "lang string, bucket int, grams long")
        .groupBy("lang", "bucket")
        .agg(F.sum("grams").cast("float").alias("grams"))
        .groupBy("lang")
        .agg(collect_list(struct("bucket", "grams")).alias("counts"))
        .toArrow()
        .sort_by("lang")
    )
    frequencies = np.zeros((totals.num_rows, _NUM_BUCKETS), np.float32)
    for profile, counts in zip(frequencies, totals["counts"]):
        buckets, ngram_counts = (
            column.to_numpy() for column in counts.values.flatten()
        )
        profile[buckets] = ngram_counts
    frequencies *= (1 - _UNSEEN_SHARE) / frequencies.sum(axis=1, keepdims=True)
    return LanguageProfiles(
        tuple(totals["lang"].to_pylist()),
        np.log(frequencies + _UNSEEN_SHARE / _NUM_BUCKETS),
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    settings: MixtureSettings = MixtureSettings(),
) -> DataFrame:
    """Predict the languages of each row from its text alone, including duplicate rows and null ids.

    ``languages`` lists the selected languages with their proportions, largest first; ties are
    broken alphabetically. ``lang_pred`` is the top language. ``score`` is its proportion times the
    probability that it has not been confused with an unselected language.

    A text that is null or has no letters gets ``und``, score 0 and no languages. So does every
    text if ``profiles`` contains no languages.
    """
    profiles_bc = PackageBroadcast(docs.sparkSession, profiles)
    return map_texts(
        docs,
        lambda texts: _identify_batch(texts, profiles_bc.value, settings),
        _RESULT_SCHEMA,
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.5,
    wanted: Sequence[str] | None = None,
    settings: MixtureSettings = MixtureSettings(),
) -> DataFrame:
    """Keep the rows whose predicted language is in ``wanted`` with at least ``min_score``.

    Predictions match ``identify_languages``, and ``wanted`` defaults to every language in
    ``profiles``. All columns are preserved and no shuffle is needed.
    """
    profiles_bc = PackageBroadcast(docs.sparkSession, profiles)
    allowed_langs = list(profiles.languages if wanted is None else wanted)

    def filter_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches):
            predictions = _identify_batch(texts, profiles_bc.value, settings)
            yield batch.filter(
                np.isin(predictions["lang_pred"], allowed_langs)
                & (predictions["score"] >= min_score)
            )

    return map_in_arrow(docs, filter_batches, docs.schema)


def _has_letter(text: bytes) -> bool:
    return _LETTER_PATTERN.search(text.decode(errors="replace")) is not None


def _grams(texts: Sequence[bytes]) -> tuple[Words, np.ndarray]:
    """Return the texts' words and the bucket of the n-gram at each byte (0 if it has no letters)."""
    padding = bytes(_NGRAM_BYTES)
    words = Words([padding + text for text in texts], LETTERS)
    letters = words.data.tobytes().translate(_CASE_FOLD_TABLE)
    ngrams = np.ndarray(len(letters) - _NGRAM_BYTES + 1, "<u4", letters, strides=(1,))
    return words, (ngrams * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)


def _count_ngrams(batches: Batches) -> Iterator[Columns]:
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
    for batch, texts in iter_text_slices(batches):
        texts_by_language = defaultdict(list)
        for language, text in zip(batch["lang"].to_pylist(), texts):
            if _has_letter(text):
                texts_by_language[language].append(text)
        for language, language_texts in texts_by_language.items():
            counts[language] += np.bincount(
                _grams(language_texts)[1], minlength=_NUM_BUCKETS
            )
    for language, ngram_counts in counts.items():
        buckets = 1 + np.flatnonzero(ngram_counts[1:])
        yield {
            "lang": [language] * len(buckets),
            "bucket": buckets,
            "grams": ngram_counts[buckets],
        }


def _identify_batch(
    texts: list[bytes], profiles: LanguageProfiles, settings: MixtureSettings
) -> Columns:
    labels = np.array([*profiles.languages, UNDETERMINED], object)
    valid_indices = np.flatnonzero(
        [bool(profiles.languages) and _has_letter(text) for text in texts]
    )
    shares = np.zeros((len(texts), len(labels)))
    scores = np.zeros(len(texts))
    if len(valid_indices):
        phrases = _Phrases([texts[i] for i in valid_indices], profiles)
        selected_shares = phrases.select(settings)
        shares[valid_indices, :-1] = selected_shares.T
        scores[valid_indices] = selected_shares.max(axis=0) * phrases.certainty(
            selected_shares
        )
    order = np.argsort(-shares, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares, order, axis=1).round(4)
    is_present = sorted_shares > 0
    languages = pa.array(labels[order[is_present]], pa.string())
    language_shares = pa.StructArray.from_arrays(
        [languages, sorted_shares[is_present]], ["lang", "share"]
    )
    return {
        "lang_pred": np.where(is_present[:, 0], labels[order[:, 0]], UNDETERMINED),
        "score": scores.clip(0, 1).round(4),
        "languages": to_list_array(
            language_shares, lengths_to_offsets(is_present.sum(axis=1))
        ),
    }


class _Phrases:
    """Phrase likelihoods for texts with at least one word. Every matrix has one row per language."""

    def __init__(self, texts: list[bytes], profiles: LanguageProfiles):
        words, buckets = _grams(texts)
        self.counts = -(-words.counts // _PHRASE_WORDS)
        self._offsets = lengths_to_offsets(self.counts)
        positions = concat_ranges(np.zeros_like(self.counts), self.counts)
        first_words = (
            words.offsets[parent_indices(self._offsets)] + _PHRASE_WORDS * positions
        )
        starts, buckets = words.starts[first_words] - (
            _NGRAM_BYTES - 1
        ), buckets.astype(np.intp)
        log_probs = [
            np.add.reduceat(row.take(buckets), starts)
            for row in profiles.log_probabilities
        ]
        # Each byte appears in several n-grams, so rescale to avoid overcounting its evidence.
        self._logs = np.maximum(
            (log_probs - np.max(log_probs, axis=0)) / _NGRAM_BYTES, -_MAX_EVIDENCE
        )
        self._likelihoods = np.exp(self._logs)

    def select(self, settings: MixtureSettings) -> np.ndarray:
        """Return each text's proportions for the language set with the best penalised likelihood.

        Selection starts with the most likely single language. The others are added in descending
        order of their proportions in the unrestricted mixture, up to the full set of languages.
        """
        num_languages = len(self._logs)
        uniform = np.full(
            (num_languages, len(self.counts)), 1 / num_languages, np.float32
        )
        unrestricted = self._fit(uniform, settings.iterations)
        is_most_likely = np.arange(num_languages)[:, None] == self._per_text(
            self._logs
        ).argmax(axis=0)
        rank = np.argsort(
            np.argsort(-unrestricted - is_most_likely, axis=0, kind="stable"), axis=0
        )
        # A single phrase, such as a name or a quotation, must not be enough to add a language.
        penalty = np.maximum(settings.penalty * np.log1p(self.counts), _MAX_EVIDENCE)
        best_shares, best_score = unrestricted, -np.inf
        for size in range(1, num_languages + 1):
            # Log-likelihoods are at most 0, so stop once the penalty alone rules out larger sets.
            if np.all(best_score >= -size * penalty):
                break
            shares = self._fit(
                unrestricted * (rank < size), settings.iterations if size > 1 else 1
            )
            score = (
                self._per_text(np.log(self._joint(shares).sum(axis=0))) - size * penalty
            )
            best_shares = np.where(score > best_score, shares, best_shares)
            best_score = np.maximum(score, best_score)
        return best_shares

    def certainty(self, shares: np.ndarray) -> np.ndarray:
        """Return the probability that the top language's phrases are not in an unselected one."""
        is_top = np.arange(len(shares))[:, None] == shares.argmax(axis=0)
        weights = (self._responsibilities(shares) * self._per_phrase(is_top)).sum(
            axis=0
        )
        evidence = np.where(
            is_top | (shares == 0), self._per_text(weights * self._logs), -np.inf
        )
        odds = np.exp(evidence - evidence.max(axis=0))
        return (odds * is_top).sum(axis=0) / odds.sum(axis=0)

    def _fit(self, shares: np.ndarray, iterations: int) -> np.ndarray:
        for _ in range(iterations):
            shares = self._per_text(
                self._responsibilities(shares)
            ) / self.counts.astype(np.float32)
        return shares

    def _responsibilities(self, shares: np.ndarray) -> np.ndarray:
        joint = self._joint(shares)
        return joint / joint.sum(axis=0)

    def _joint(self, shares: np.ndarray) -> np.ndarray:
        return self._likelihoods * self._per_phrase(shares)

    def _per_phrase(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, self.counts, axis=-1)

    def _per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self._offsets[:-1], axis=-1)
