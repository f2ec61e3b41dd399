"""A small network that predicts a token from the tokens on both sides of it.

The neighbours' embeddings are joined and passed through one hidden layer. The output is a softmax
in two steps, first over classes of tokens and then within the class, so that a prediction costs
twice the square root of the vocabulary and still is an exact probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from skyledger.llm.arrays import run_offsets

Weights = dict[str, np.ndarray]

_ADAM_BETAS = 0.9, 0.999
# Work is done in blocks that stay in the processor's cache, also with a large vocabulary.
_EXAMPLES_PER_BLOCK = 512
_WEIGHTS_PER_BLOCK = 1 << 15


class WindowNetwork:
    """Tokens are numbered from 0 to a square less one; the square itself stands for no token."""

    def __init__(self, weights: Weights):
        self.weights = weights
        self.classes = len(weights["class_bias"])

    @classmethod
    def untrained(
        cls, counts: np.ndarray, neighbours: int, embedding: int, hidden: int, seed: int
    ) -> WindowNetwork:
        """A network that gives each token its share of ``counts``, whatever the context."""
        classes = math.isqrt(len(counts))
        counts = counts.reshape(classes, classes) + 0.5
        normal = np.random.default_rng(seed).standard_normal
        weights = {
            "embedding": 0.1 * normal((classes**2 + 1, embedding)),
            "hidden": normal((hidden, neighbours * embedding))
            / math.sqrt(neighbours * embedding),
            "hidden_bias": np.full((hidden, 1), 0.1),
            "class": np.zeros((classes, hidden)),
            "class_bias": np.log(counts.sum(axis=1, keepdims=True) / counts.sum()),
            "token": np.zeros((classes, classes, hidden)),
            "token_bias": np.log(counts / counts.sum(axis=1, keepdims=True))[
                :, :, None
            ],
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def flat(self) -> np.ndarray:
        """All weights as one vector."""
        return np.concatenate([values.ravel() for values in self.weights.values()])

    def with_flat(self, vector: np.ndarray) -> WindowNetwork:
        """A network of this shape that holds a copy of ``vector``."""
        ends = np.cumsum([values.size for values in self.weights.values()])
        parts = zip(
            self.weights.items(), np.split(vector.astype(np.float32), ends[:-1])
        )
        return WindowNetwork(
            {name: part.reshape(old.shape) for (name, old), part in parts}
        )

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """The log-probability of each target given its row of neighbours."""
        result = np.empty(len(targets), np.float32)
        for rows, run in self._passes(contexts, targets):
            result[rows] = run.log_probabilities
        return result

    def gradients(self, contexts: np.ndarray, targets: np.ndarray) -> Weights:
        """The gradient of the targets' mean negative log-probability."""
        slopes = {name: np.zeros_like(values) for name, values in self.weights.items()}
        for _, run in self._passes(contexts, targets):
            run.backward(slopes, len(targets))
        return slopes

    def _passes(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, _ForwardPass]]:
        # In a narrow type, NumPy sorts by radix.
        order = np.argsort(
            targets.astype(np.min_scalar_type(self.classes**2)), kind="stable"
        )
        contexts = contexts.take(order, axis=0)
        targets = targets[order]
        for start in range(0, len(order), _EXAMPLES_PER_BLOCK):
            block = slice(start, start + _EXAMPLES_PER_BLOCK)
            yield order[block], _ForwardPass(self, contexts[block], targets[block])


class Adam:
    """The Adam optimiser, which changes a network's weights in place."""

    def __init__(self, network: WindowNetwork, rate: float):
        self._weights = network.weights
        self._rate = rate
        self._steps = 0
        self._means = {
            name: np.zeros_like(values) for name, values in self._weights.items()
        }
        self._squares = {
            name: np.zeros_like(values) for name, values in self._weights.items()
        }

    def step(self, gradients: Weights) -> None:
        self._steps += 1
        first, second = _ADAM_BETAS
        rate = (
            self._rate * math.sqrt(1 - second**self._steps) / (1 - first**self._steps)
        )
        for name, gradient in gradients.items():
            arrays = (
                gradient,
                self._means[name],
                self._squares[name],
                self._weights[name],
            )
            vectors = [values.reshape(-1) for values in arrays]
            spare = np.empty((2, _WEIGHTS_PER_BLOCK), gradient.dtype)
            for start in range(0, gradient.size, _WEIGHTS_PER_BLOCK):
                slope, mean, square, own = (
                    v[start : start + _WEIGHTS_PER_BLOCK] for v in vectors
                )
                change, scale = spare[:, : len(own)]
                np.subtract(slope, mean, out=change)
                mean += np.multiply(change, 1 - first, out=change)
                np.subtract(np.square(slope, out=change), square, out=change)
                square += np.multiply(change, 1 - second, out=change)
                np.add(np.sqrt(square, out=scale), 1e-4, out=scale)
                own -= np.divide(np.multiply(mean, rate, out=change), scale, out=change)


class _ForwardPass:
    """A forward pass. Examples are the rows of every matrix, and come sorted by their target."""

    def __init__(
        self, network: WindowNetwork, contexts: np.ndarray, targets: np.ndarray
    ):
        self._weights = weights = network.weights
        self._contexts = contexts
        classes, tokens = np.divmod(targets, network.classes)
        bounds = run_offsets(classes).tolist()
        self._runs = list(
            zip(classes[bounds[:-1]].tolist(), map(slice, bounds, bounds[1:]))
        )

        self._inputs = (
            weights["embedding"].take(contexts, axis=0).reshape(len(targets), -1)
        )
        self._hidden = np.maximum(
            self._inputs @ weights["hidden"].T + weights["hidden_bias"].T, 0
        )
        class_logits = self._hidden @ weights["class"].T
        class_logits += weights["class_bias"].T
        self._by_class = _Softmax(class_logits, classes)
        token_logits = np.empty_like(class_logits)
        for number, run in self._runs:
            self._hidden[run].dot(weights["token"][number].T, out=token_logits[run])
        token_logits += weights["token_bias"][:, :, 0].take(classes, axis=0)
        self._by_token = _Softmax(token_logits, tokens)
        self.log_probabilities = self._by_class.of_targets + self._by_token.of_targets

    def backward(self, slopes: Weights, count: int) -> None:
        """Add to ``slopes`` these examples' part of the gradient over ``count`` examples."""
        weights, hidden = self._weights, self._hidden
        class_errors = self._by_class.errors(count)
        token_errors = self._by_token.errors(count)
        errors = class_errors @ weights["class"]
        from_tokens = np.empty_like(errors)
        biases = slopes["token_bias"][:, :, 0]
        for number, run in self._runs:
            own = token_errors[run]
            slope = slopes["token"][number]
            bias = biases[number]
            slope += own.T.dot(hidden[run])
            bias += np.add.reduce(own) if len(own) > 1 else own[0]
            own.dot(weights["token"][number], out=from_tokens[run])
        errors += from_tokens
        errors *= hidden > 0
        slopes["class"] += class_errors.T @ hidden
        slopes["class_bias"][:, 0] += class_errors.sum(axis=0)
        slopes["hidden"] += errors.T @ self._inputs
        slopes["hidden_bias"][:, 0] += errors.sum(axis=0)
        table = slopes["embedding"]
        cells = self._contexts.reshape(-1, 1) * np.intp(table.shape[1]) + np.arange(
            table.shape[1]
        )
        np.add.at(
            table.reshape(-1), cells.ravel(), (errors @ weights["hidden"]).ravel()
        )


class _Softmax:
    """The softmax of each row, computed in place."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray):
        starts = np.arange(0, logits.size, logits.shape[1])
        self._targets = starts + targets
        # Over many short rows, finding where the maximum lies is faster than finding its value.
        logits -= logits.take(starts + logits.argmax(axis=1))[:, None]
        chosen = logits.take(self._targets)
        self._odds = np.exp(logits, out=logits)
        self._totals = self._odds @ np.ones(logits.shape[1], logits.dtype)
        self.of_targets = chosen - np.log(self._totals)

    def errors(self, count: int) -> np.ndarray:
        """The slopes of the logits, which take the place of the odds."""
        errors = self._odds
        errors *= 1 / (count * self._totals[:, None])
        errors.reshape(-1)[self._targets] -= 1 / count
        return errors
