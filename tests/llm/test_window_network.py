import sys

import numpy as np
import pytest

from skyledger.llm.window_network import Adam, WindowNetwork


def random_network(n_classes: int, weight_std: float = 1.0) -> WindowNetwork:
    template = WindowNetwork.untrained(np.ones(n_classes**2), 4, 3, 5, seed=0)
    return template.with_flat(
        np.random.default_rng(0).normal(0, weight_std, len(template.flat()))
    )


def random_examples(n_classes: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    examples = np.random.default_rng(1).integers(0, n_classes**2, (count, 5))
    return examples[:, :-1], examples[:, -1]


def count_python_calls(func, *args) -> int:
    events, previous_profiler = [], sys.getprofile()
    sys.setprofile(lambda _frame, event, _arg: events.append(event))
    try:
        func(*args)
    finally:
        sys.setprofile(previous_profiler)
    return events.count("call")


def test_gradient_computation_makes_fewer_python_calls_than_classes():
    contexts, _ = random_examples(300, 300)
    assert (
        count_python_calls(
            random_network(300).gradients, contexts, 300 * np.arange(300)
        )
        < 300
    )


@pytest.mark.parametrize("classes", [15, 16, 17, 256, 257])
@pytest.mark.parametrize("spread", [0.5, 6])
def test_probabilities_sum_to_one_with_many_tokens_and_large_logits(classes, spread):
    targets = np.random.default_rng(0).permutation(classes**2)
    contexts = np.tile([9, 1, 4, 2], (len(targets), 1))
    log_probs = random_network(classes, spread).log_probabilities(contexts, targets)
    assert np.isfinite(log_probs).all() and np.exp(log_probs).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_multi_block_batch_matches_mini_batch_results():
    network, (contexts, targets) = random_network(12), random_examples(12, 5000)
    mini_batches = list(zip(np.split(contexts, 100), np.split(targets, 100)))
    log_probs = np.concatenate(
        [network.log_probabilities(*batch) for batch in mini_batches]
    )
    assert np.allclose(
        network.log_probabilities(contexts, targets), log_probs, atol=1e-4
    )
    batch_gradients = [network.gradients(*batch) for batch in mini_batches]
    for name, gradient in network.gradients(contexts, targets).items():
        assert np.allclose(
            gradient,
            np.mean([grads[name] for grads in batch_gradients], axis=0),
            atol=1e-5,
        )


def test_adam_matches_reference_including_weights_with_zero_gradient():
    network, (contexts, targets) = random_network(100), random_examples(100, 400)
    optimiser = Adam(network, 0.01)
    expected = network.flat().astype(float)
    first_moment = 0
    second_moment = 0
    for step, batch in enumerate(zip(np.split(contexts, 20), np.split(targets, 20)), 1):
        gradients = network.gradients(*batch)
        flat_gradient = WindowNetwork(gradients).flat().astype(float)
        first_moment = 0.9 * first_moment + 0.1 * flat_gradient
        second_moment = 0.999 * second_moment + 0.001 * flat_gradient**2
        expected -= (
            0.01
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
            * first_moment
            / (second_moment**0.5 + 1e-4)
        )
        optimiser.step(gradients)
    assert np.allclose(network.flat(), expected, atol=1e-5)
