"""Score documents by masked pseudo-likelihood, predicting each token from its two-sided context.

The vocabulary is built from the whole corpus, and every document is used for training. In each
round, network replicas train on separate random shards of documents, and Spark averages their
weights. Only the vocabulary and a single weight vector are collected to the driver. Rare word
counts stay in a DataFrame, which is joined with the documents being scored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
)

from skyledger.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from skyledger.llm.tasks import (
    Batches,
    Columns,
    PackageBroadcast,
    map_batches,
    map_texts,
    iter_text_slices,
    select_utf8_texts,
    rebatch_by_group,
)
from skyledger.llm.window_network import Adam, WindowNetwork
from skyledger.llm.words import WORDS_AND_MARKS, Words
from skyledger.sources.scratch import lean_scope, materialize, materialized

_SCORING_BATCH_SIZE = 1 << 17
# Weight deltas are summed in fixed point, so that summation order cannot change the model.
_FIXED_POINT_SCALE = 2.0**48
# Log counts of rare words are also summed in fixed point, so that identical texts score the same.
_LOG_FIXED_POINT_SCALE = 2**24
# Each task pre-aggregates the weight deltas of its replicas and emits the sum in shards.
_REPLICAS_PER_TASK = 8
_WEIGHTS_PER_SHARD = 1 << 14
_WEIGHT_DELTA_SCHEMA = "part long, changes binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    The vocabulary takes the most frequent words until they make up ``coverage`` of the corpus or
    occur fewer than ``min_uses`` times. Rarer words are hashed by their last two bytes into
    ``endings`` suffix tokens. More words are then added to round the vocabulary size up to a
    perfect square of at least ``classes`` squared.

    The network sees ``context`` tokens on each side. Every position is a training target once. Each
    document is assigned to one of the ``rounds``, in which a replica trains on about
    ``replica_examples`` targets in ``steps`` mini-batches.
    """

    classes: int = 48
    endings: int = 256
    context: int = 2
    embedding: int = 16
    hidden: int = 32
    rounds: int = 4
    replica_examples: int = 500_000
    steps: int = 128
    learning_rate: float = 0.01
    seed: int = 0
    coverage: float = 0.9
    min_uses: int = 5

    def __post_init__(self):
        if not 0 < self.endings < 2**16:
            raise ValueError("endings must lie between 0 and 65,536")
        if not 0 <= self.coverage <= 1:
            raise ValueError("coverage must lie between 0 and 1")


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes of the frequent words and their token ids. The last ids are suffix tokens."""

    hashes: np.ndarray
    tokens: np.ndarray
    counts: np.ndarray
    rare_words: np.ndarray

    @property
    def first_ending(self) -> int:
        return len(self.counts) - len(self.rare_words)

    @cached_property
    def _places(self) -> pd.Index:
        return pd.Index(self.hashes)

    def tokens_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to token ids, using the suffix token for out-of-vocabulary words."""
        indices = self._places.get_indexer(hashes)
        suffix_tokens = np.uint32(self.first_ending) + hashes.astype(np.uint16)
        return np.where(indices >= 0, self.tokens[indices], suffix_tokens).astype(
            np.uint32
        )

    def encode(self, texts: list[bytes], context: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one row per token (its context, then the token) and each text's row offsets."""
        words, hashes = _hash_words(texts, len(self.rare_words))
        windows = _build_context_windows(
            self.tokens_of(hashes), words.counts, context, len(self.counts)
        )
        return windows, words.offsets


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A trained network, its vocabulary, and the corpus frequency (``uses``) of every ``word``."""

    vocabulary: Vocabulary
    network: WindowNetwork
    context: int
    words: DataFrame


def train_masked_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaskedLanguageModel:
    """Train a masked language model on all rows, including duplicates.

    If the corpus has no text, all tokens remain equally likely. The model depends only on the rows
    and ``config``, not on partitioning. Its word count table stays available until the enclosing
    ``scratch_scope``, or the application, ends.
    """
    word_counts = _count_words(docs, config.endings)
    with lean_scope(docs.sparkSession):
        vocabulary = _build_vocabulary(word_counts, config)
        return MaskedLanguageModel(
            vocabulary,
            _train_network(docs, vocabulary, config),
            config.context,
            word_counts,
        )


@materialized
def score_documents(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Compute each document's pseudo-log-likelihood and pseudo-perplexity without shuffling text.

    Returns one row per input row, including duplicate rows and null ids.

    Tokens are ASCII-lowercased runs of either alphanumeric characters or punctuation.
    ``pseudo_log_likelihood`` is the sum of each token's natural log probability given its context.
    The ``n_rare`` out-of-vocabulary words share their suffix token's probability in proportion to
    their training corpus counts, with add-0.5 smoothing to cover unseen words.
    ``pseudo_perplexity`` is the inverse geometric mean of the token probabilities. Check both
    tails: garbled text scores high, and formulaic or repetitive text scores low. Null or empty text
    has no tokens, a log-likelihood of 0 and a null perplexity. Identical texts score the same.
    """
    model_broadcast = PackageBroadcast(
        docs.sparkSession, (model.vocabulary, model.network, model.context)
    )
    scored = materialize(
        map_texts(
            docs,
            lambda texts: _score_texts(texts, *model_broadcast.value),
            "n_tokens long, n_rare long, if_unseen double, rare array<long>",
        ).withColumn("row", monotonically_increasing_id())
    )
    rare_word_gains = (
        scored.select("row", explode("rare").alias("word"))
        .join(model.words, "word")
        .groupBy("row")
        .agg(expr(f"sum(bigint(ln(2 * uses + 1) * {_LOG_FIXED_POINT_SCALE})) AS gain"))
    )
    log_likelihood = f"if_unseen + coalesce(gain, 0) / {_LOG_FIXED_POINT_SCALE} AS pseudo_log_likelihood"
    perplexity = expr("exp(-try_divide(pseudo_log_likelihood, n_tokens))")
    return (
        scored.join(rare_word_gains, "row", "left")
        .orderBy("row")
        .selectExpr("doc_id", "n_tokens", "n_rare", log_likelihood)
        .withColumn("pseudo_perplexity", perplexity)
    )


def _hash_words(texts: list[bytes], num_suffixes: int) -> tuple[Words, np.ndarray]:
    """Return the words and their hashes, with the suffix bucket in the low 16 bits of each hash."""
    words = Words([text.lower() for text in texts], WORDS_AND_MARKS)
    last_byte = words.data[words.ends - 1]
    prev_byte = words.data[np.maximum(words.ends - 2, words.starts)]
    return words, words.hashes() << 16 | (
        prev_byte * np.uint32(31) + last_byte
    ) % np.uint32(num_suffixes)


def _build_context_windows(
    tokens: np.ndarray, counts: np.ndarray, context: int, pad_id: int
) -> np.ndarray:
    """Build a row per token: its context, then the token itself.

    ``counts`` gives the number of tokens in each text. Text boundaries are padded with ``pad_id``.
    """
    positions = concat_ranges(
        lengths_to_offsets(counts + context)[:-1] + context, counts
    )
    padded = np.full(len(tokens) + context * (len(counts) + 1), pad_id, np.uint32)
    padded[positions] = tokens
    shifts = [*range(-context, 0), *range(1, context + 1), 0]
    return np.stack([padded[positions + shift] for shift in shifts], axis=1)


@materialized
def _count_words(docs: DataFrame, num_suffixes: int) -> DataFrame:
    def count_partition(batches: Batches) -> Iterator[Columns]:
        for _, texts in iter_text_slices(batches, 1 << 22):
            hashes, counts = np.unique(
                _hash_words(texts, num_suffixes)[1], return_counts=True
            )
            yield {"word": hashes.view(np.int64), "uses": counts}

    return (
        map_batches(select_utf8_texts(docs), count_partition, "word long, uses long")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .withColumn("ending", expr("word & 65535"))
    )


def _compute_vocabulary_size(word_counts: DataFrame, config: TrainingConfig) -> int:
    """Count the most frequent words needed to reach ``coverage``, stopping below ``min_uses``."""
    histogram = sorted(word_counts.groupBy("uses").count().collect(), reverse=True)
    size = 0
    remaining = config.coverage * sum(
        frequency * num_words for frequency, num_words in histogram
    )
    for frequency, num_words in histogram:
        if remaining <= 0 or frequency < config.min_uses:
            break
        size += min(num_words, math.ceil(remaining / frequency))
        remaining -= frequency * num_words
    return size


def _build_vocabulary(word_counts: DataFrame, config: TrainingConfig) -> Vocabulary:
    size = (
        max(
            config.classes,
            math.isqrt(_compute_vocabulary_size(word_counts, config) + config.endings)
            + 1,
        )
        ** 2
    )
    top_words = (
        word_counts.orderBy(desc("uses"), "word").limit(size - config.endings).collect()
    )
    counts = np.zeros(size)
    rare_words = np.zeros(config.endings)
    suffix_stats = (
        word_counts.groupBy("ending").agg(F.sum("uses"), count("*")).collect()
    )
    for suffix, frequency, num_words in suffix_stats:
        counts[suffix - config.endings], rare_words[suffix] = frequency, num_words
    for token, row in enumerate(top_words):
        counts[token] = row.uses
        counts[row.ending - config.endings] -= row.uses
        rare_words[row.ending] -= 1
    hashes = np.array([row.word for row in top_words] + [-1], np.int64).view(np.uint64)
    order = np.argsort(hashes, kind="stable")
    return Vocabulary(hashes[order], order, counts, rare_words)


def _train_network(
    docs: DataFrame, vocabulary: Vocabulary, config: TrainingConfig
) -> WindowNetwork:
    spark = docs.sparkSession
    network = WindowNetwork.untrained(
        vocabulary.counts,
        2 * config.context,
        config.embedding,
        config.hidden,
        config.seed,
    )
    tokenize_fn = partial(_tokenise, PackageBroadcast(spark, vocabulary), config)
    tokenized = materialize(
        map_batches(select_utf8_texts(docs), tokenize_fn, "lot long, tokens binary")
    )
    total_examples = max(1.0, vocabulary.counts.sum())
    num_replicas = math.ceil(total_examples / config.rounds / config.replica_examples)
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = min(
        num_replicas,
        num_cores * math.ceil(num_replicas / num_cores / _REPLICAS_PER_TASK),
    )
    for round_idx in range(config.rounds):
        partitioned = (
            tokenized.where(f"lot % {config.rounds} = {round_idx}")
            .withColumn(
                "replica", expr(f"int(lot DIV {config.rounds} % {num_replicas})")
            )
            .repartitionById(num_tasks, "replica")
            .sortWithinPartitions("replica")
        )
        train_fn = partial(
            _train_replicas, PackageBroadcast(spark, network), config, total_examples
        )
        delta_shards = (
            map_batches(partitioned, train_fn, _WEIGHT_DELTA_SCHEMA)
            .groupBy("part")
            .applyInArrow(_sum_weight_deltas, _WEIGHT_DELTA_SCHEMA)
            .toArrow()
        )
        if delta_shards.num_rows:
            delta_sum = _concat_blobs(delta_shards.sort_by("part")["changes"], np.int64)
            network = network.with_flat(network.flat() + delta_sum[:-1] / delta_sum[-1])
    return network


def _tokenise(
    vocabulary: PackageBroadcast, config: TrainingConfig, batches: Batches
) -> Iterator[Columns]:
    """Yield each document's tokens and the hash (``lot``) that assigns its round and replica."""
    for rows, texts in iter_text_slices(batches):
        words, hashes = _hash_words(texts, config.endings)
        tokens = vocabulary.value.tokens_of(hashes)
        doc_ids = rows["doc_id"].fill_null(0).to_numpy().view(np.uint64)
        shard_keys = mix64(
            doc_ids * GOLDEN_GAMMA
            + mix64(segment_sums(tokens, words.offsets, np.uint64) + config.seed)
        )
        yield {"lot": shard_keys >> 1, "tokens": to_binary_array(tokens, words.offsets)}


def _train_replicas(
    start: PackageBroadcast, config: TrainingConfig, expected: float, batches: Batches
) -> Iterator[Columns]:
    delta_sum = sum(
        _train_replica(start.value, config, expected, rows[begin:end])
        for rows, offsets in rebatch_by_group(batches, "replica")
        for begin, end in zip(offsets, offsets[1:])
    )
    if np.any(delta_sum):
        shard_offsets = np.append(
            np.arange(0, len(delta_sum), _WEIGHTS_PER_SHARD), len(delta_sum)
        )
        yield {
            "part": shard_offsets[:-1],
            "changes": to_binary_array(delta_sum, shard_offsets),
        }


def _train_replica(
    start: WindowNetwork, config: TrainingConfig, expected: float, rows: pa.RecordBatch
) -> np.ndarray:
    """Return the replica's weight deltas scaled by its share of examples, then that share."""
    blobs = rows.sort_by([("lot", "ascending"), ("tokens", "ascending")])["tokens"]
    tokens = _concat_blobs(blobs, np.uint32)
    counts = pc.binary_length(blobs).to_numpy() // tokens.itemsize
    examples = _build_context_windows(tokens, counts, config.context, start.classes**2)
    initial_weights = start.flat()
    network = start.with_flat(initial_weights)
    optimizer = Adam(network, config.learning_rate)
    shuffled = examples.take(
        np.random.default_rng(config.seed).permutation(len(examples)), axis=0
    )
    for batch in filter(len, np.array_split(shuffled, config.steps)):
        optimizer.step(network.gradients(batch[:, :-1], batch[:, -1]))
    delta = np.append(network.flat() - initial_weights, 1.0) * (
        _FIXED_POINT_SCALE * len(examples) / expected
    )
    return delta.astype(np.int64)


def _sum_weight_deltas(rows: pa.Table) -> pa.Table:
    delta_sum = (
        _concat_blobs(rows["changes"], np.int64).reshape(rows.num_rows, -1).sum(axis=0)
    )
    return pa.table({"part": rows["part"][:1], "changes": [delta_sum.tobytes()]})


def _concat_blobs(blobs: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype)


def _score_texts(
    texts: list[bytes], vocabulary: Vocabulary, network: WindowNetwork, context: int
) -> Columns:
    """Return each text's rare words and its log-likelihood with all of them treated as unseen."""
    words, hashes = _hash_words(texts, len(vocabulary.rare_words))
    examples = _build_context_windows(
        vocabulary.tokens_of(hashes), words.counts, context, len(vocabulary.counts)
    )
    targets = examples[:, -1]
    first_suffix_id = vocabulary.first_ending
    # Add-0.5 smoothing, scaled by 2: a seen word has weight 2 * count + 1 and an unseen word 1.
    normalizers = 2 * vocabulary.counts[first_suffix_id:] + vocabulary.rare_words + 1
    log_probs = np.append(np.zeros(first_suffix_id), -np.log(normalizers))[targets]
    for start in range(0, len(examples), _SCORING_BATCH_SIZE):
        batch_slice = slice(start, start + _SCORING_BATCH_SIZE)
        log_probs[batch_slice] += network.log_probabilities(
            examples[batch_slice, :-1], targets[batch_slice]
        )
    is_rare = targets >= first_suffix_id
    n_rare = segment_sums(is_rare, words.offsets)
    return {
        "n_tokens": words.counts,
        "n_rare": n_rare,
        "if_unseen": segment_sums(log_probs, words.offsets, np.float64),
        "rare": to_list_array(
            hashes[is_rare].view(np.int64), lengths_to_offsets(n_rare)
        ),
    }
