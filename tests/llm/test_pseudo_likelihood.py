import math
import random
from statistics import median

import numpy as np
import pytest

from skyledger.llm import queries
from skyledger.llm.pseudo_likelihood import (
    TrainingConfig,
    score_documents,
    train_masked_model,
)
from skyledger.llm.window_network import Adam, WindowNetwork
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    with_edge_case_ids,
)
from tests.support import read_input_rows

SMALL_TRAINING_PLAN = TrainingConfig(
    classes=8, endings=8, rounds=2, replica_examples=1500
)


def make_sequential_words(seed: int, n_words: int = 200) -> list[str]:
    """Return a synthetic sequence in which each word is predictable from either neighbour."""
    return [f"w{(seed + n) % 37}" for n in range(n_words)]


@pytest.fixture(scope="module")
def network() -> WindowNetwork:
    weights = WindowNetwork.untrained(np.arange(9), 4, 3, 5, seed=0).weights
    rng = np.random.default_rng(0)
    return WindowNetwork(
        {name: rng.normal(size=weight.shape) for name, weight in weights.items()}
    )


@pytest.fixture(scope="module")
def training_rows() -> list[tuple]:
    return [(n, " ".join(make_sequential_words(n))) for n in range(300)]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return train_masked_model(
        create_documents_df(spark, training_rows), SMALL_TRAINING_PLAN
    )


def test_probabilities_sum_to_one(network):
    log_probs = network.log_probabilities(
        np.tile([9, 1, 4, 2], (9, 1)), np.arange(9)[::-1]
    )
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    contexts = rng.integers(0, 10, (30, 4))
    targets = rng.integers(0, 9, 30)
    for name, gradient in network.gradients(contexts, targets).items():
        perturbation = 1e-3 * rng.normal(size=gradient.shape)
        log_prob_minus, log_prob_plus = (
            WindowNetwork(
                network.weights | {name: network.weights[name] + sign * perturbation}
            )
            .log_probabilities(contexts, targets)
            .mean(dtype=float)
            for sign in (-1, 1)
        )
        assert (log_prob_minus - log_prob_plus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=0.02
        )


def test_held_out_text_has_much_lower_perplexity_than_shuffled_text(spark, model):
    words = make_sequential_words(5, 150)
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, 150))]
    ordered, shuffled = collect_by_id(
        score_documents(create_documents_df(spark, texts), model)
    ).values()
    assert ordered.pseudo_perplexity < 3 and shuffled.pseudo_perplexity > 37


def test_prediction_uses_left_and_right_context(model):
    def score_middle_token(text: bytes) -> float:
        examples, _ = model.vocabulary.encode([text], model.context)
        return model.network.log_probabilities(examples[:, :-1], examples[:, -1])[2]

    assert score_middle_token(b"w1 w2 w3 w4 w5") > max(
        score_middle_token(b"w20 w21 w3 w4 w5"), score_middle_token(b"w1 w2 w3 w23 w24")
    )


def test_training_is_independent_of_partitioning(spark, training_rows, model):
    retrained_model = train_masked_model(
        create_documents_df(spark, training_rows[::-1], partitions=1),
        SMALL_TRAINING_PLAN,
    )
    assert np.array_equal(retrained_model.network.flat(), model.network.flat())


@pytest.mark.parametrize("distinct", [500, 80_000])
def test_vocabulary_size_scales_with_corpus(spark, distinct):
    docs_df = create_documents_df(
        spark, [" ".join(f"w{n}" for n in range(distinct))] * 5
    )
    trained_model = train_masked_model(
        docs_df, TrainingConfig(classes=8, endings=8, rounds=1)
    )
    row = score_documents(docs_df, trained_model).first()
    assert row.n_tokens == distinct and row.n_rare <= 0.1 * distinct
    assert row.pseudo_perplexity < 2 * distinct


def test_rare_words_split_suffix_probability_by_smoothed_count(spark):
    # Synthetic words with the same suffix, each too rare for the vocabulary.
    word_counts = {"blorting": 4, "snarfing": 1, "xqzzng": 0}
    frequent_text = " ".join(f"w{n}" for n in range(56))
    corpus = [frequent_text] * 10 + [
        word for word, count in word_counts.items() for _ in range(count)
    ]
    trained_model = train_masked_model(
        create_documents_df(spark, corpus), SMALL_TRAINING_PLAN
    )

    def compute_rare_word_factors(text: str) -> list[float]:
        examples, _ = trained_model.vocabulary.encode(
            [text.encode()], trained_model.context
        )
        network_log_prob = trained_model.network.log_probabilities(
            examples[:, :-1], examples[:, -1]
        ).sum()
        scored_df = score_documents(
            create_documents_df(spark, [(None, text), (1, text), (1, text)]),
            trained_model,
        )
        return [
            math.exp(row.pseudo_log_likelihood - network_log_prob)
            for row in scored_df.collect()
        ]

    smoothed_probs = {word: (count + 0.5) / 6.5 for word, count in word_counts.items()}
    for text in [*word_counts, "w1 blorting blorting w2 snarfing xqzzng"]:
        expected = math.prod(smoothed_probs.get(word, 1) for word in text.split())
        assert compute_rare_word_factors(text) == pytest.approx(
            [expected] * 3, rel=1e-4
        )


def test_every_position_is_a_training_target(spark):
    texts = [" ".join(f"d{doc_id}w{n}" for n in range(doc_id)) for doc_id in range(10)]
    config = TrainingConfig(classes=8, endings=8, rounds=1, steps=1)
    trained_model = train_masked_model(create_documents_df(spark, texts), config)
    examples, _ = trained_model.vocabulary.encode(
        [text.encode() for text in texts], config.context
    )
    expected = WindowNetwork.untrained(
        trained_model.vocabulary.counts,
        2 * config.context,
        config.embedding,
        config.hidden,
        config.seed,
    )
    Adam(expected, config.learning_rate).step(
        expected.gradients(examples[:, :-1], examples[:, -1])
    )
    assert len(examples) == 45
    assert np.allclose(trained_model.network.flat(), expected.flat(), atol=1e-5)


@pytest.mark.parametrize(
    "training", [[], [None], with_edge_case_ids(EDGE_CASE_TEXTS)[0]], ids=len
)
def test_training_and_scoring_handle_edge_case_rows(spark, training):
    rows, texts_by_id = with_edge_case_ids(EDGE_CASE_TEXTS)
    trained_model = train_masked_model(
        create_documents_df(spark, training), SMALL_TRAINING_PLAN
    )
    scored_rows = score_documents(
        create_documents_df(spark, rows), trained_model
    ).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        if (texts_by_id.get(row.doc_id, "no id") or "").split():
            assert (
                math.isfinite(row.pseudo_log_likelihood) and row.pseudo_perplexity >= 1
            )
        else:
            assert tuple(row)[1:] == (0, 0, 0.0, None)
    assert (
        score_documents(create_documents_df(spark, []), trained_model).collect() == []
    )


def test_query_scores_all_documents_and_duplicates_get_equal_scores(spark, data_dir):
    actual = collect_by_id(queries.pseudo_likelihoods(spark, data_dir))
    scores_by_text = {}
    for row in read_input_rows(data_dir, "documents"):
        score = actual[row["doc_id"]].pseudo_perplexity
        assert scores_by_text.setdefault(row["text"], score) == pytest.approx(
            score, rel=1e-5
        )
    assert 10 < median(scores_by_text.values()) < 5000
