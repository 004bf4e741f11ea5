"""A small neural network that predicts a masked word from its left and right context.

The context embeddings are concatenated and passed through one hidden layer. A two-level hierarchical
softmax predicts a frequency class and then a word within that class, so a prediction costs about
O(sqrt(vocabulary size)) and is still exactly normalized.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from tallyard.llm.arrays import run_bounds

RARE_BUCKETS = 2**14
_EMBEDDING, _HIDDEN = 8, 16
_LEARNING_RATE = 0.01
_MOMENTUM_DECAY = 0.9
_VARIANCE_DECAY = 0.99


class WindowNetwork:
    """Masked word model with `context` words on each side. Word IDs are ordered by descending `counts`.

    ID `len(counts)` marks a text boundary. The next `RARE_BUCKETS` IDs are hash buckets for rare
    words: each has its own context embedding but maps to ID 0 as a target. All parameters are
    views into `weights`. At initialization, the network equals the unigram model given by `counts`.
    """

    def __init__(
        self,
        counts: np.ndarray,
        context: int,
        weights: np.ndarray | None = None,
        seed: int = 0,
    ) -> None:
        self.edge, self.context = len(counts), context
        self._neighbours = np.array(
            [offset for offset in range(-context, context + 1) if offset]
        )
        # Giving each class an equal sum of sqrt(count) minimizes the expected size of a word's class.
        sqrt_counts = np.sqrt(counts)
        self._class_bounds = run_bounds(
            (np.cumsum(sqrt_counts) - sqrt_counts)
            * np.sqrt(len(counts) / 4)
            // sqrt_counts.sum()
        )
        self._class_of = np.repeat(
            np.arange(len(self._class_bounds) - 1), np.diff(self._class_bounds)
        ).astype(np.int16)
        # The last row of each linear layer's matrix is its bias.
        self._shapes = [
            (len(counts) + 1 + RARE_BUCKETS, _EMBEDDING),
            (2 * context * _EMBEDDING + 1, _HIDDEN),
            (_HIDDEN + 1, len(self._class_bounds) - 1),
            *((_HIDDEN + 1, size) for size in np.diff(self._class_bounds)),
        ]
        self.weights = (
            self._initial_weights(counts, seed) if weights is None else weights.copy()
        )
        self._layers = self._split(self.weights)

    def log_probabilities(
        self, sequence: np.ndarray, masked_positions: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of the word at each masked position, given its context."""
        order, targets = self._by_class(sequence[masked_positions])
        _, _, hidden = self._forward(sequence, masked_positions[order])
        log_probs = np.zeros(len(masked_positions))
        for layer_idx, rows, labels in self._choices(targets):
            logits = _shifted_logits(hidden[rows], self._layers[layer_idx])
            log_probs[order[rows]] += logits[labels, np.arange(len(labels))] - np.log(
                np.exp(logits).sum(axis=0)
            )
        return log_probs

    def gradient(
        self, sequence: np.ndarray, masked_positions: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood at `masked_positions`, laid out like `weights`."""
        order, targets = self._by_class(sequence[masked_positions])
        context_ids, inputs, hidden = self._forward(sequence, masked_positions[order])
        gradient = np.zeros_like(self.weights)
        layer_grads = self._split(gradient)
        hidden_grad = np.zeros_like(hidden)
        for layer_idx, rows, labels in self._choices(targets):
            logit_grad = np.exp(_shifted_logits(hidden[rows], self._layers[layer_idx]))
            logit_grad *= 1 / logit_grad.sum(axis=0)
            logit_grad[labels, np.arange(len(labels))] -= 1
            hidden_grad[rows] += _backward(
                hidden[rows],
                logit_grad.T,
                self._layers[layer_idx],
                layer_grads[layer_idx],
            )
        input_grad = _backward(
            inputs, hidden_grad * (hidden > 0), self._layers[1], layer_grads[1]
        )
        flat_indices = context_ids.reshape(-1, 1) * _EMBEDDING + np.arange(_EMBEDDING)
        np.add.at(layer_grads[0].ravel(), flat_indices.ravel(), input_grad.ravel())
        return gradient / len(masked_positions)

    def _by_class(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort masked words by class, and their target IDs in that order."""
        targets = np.where(word_ids > self.edge, 0, word_ids)
        order = np.argsort(self._class_of[targets], kind="stable")
        return order, targets[order]

    def _forward(
        self, sequence: np.ndarray, masked_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        embeddings, hidden_layer = self._layers[:2]
        context_ids = sequence[masked_positions[:, None] + self._neighbours]
        inputs = embeddings.take(context_ids, axis=0).reshape(len(masked_positions), -1)
        return (
            context_ids,
            inputs,
            np.maximum(inputs @ hidden_layer[:-1] + hidden_layer[-1], 0),
        )

    def _choices(self, targets: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Yield the layer index, row slice and labels for each softmax. `targets` must be sorted by class."""
        classes = self._class_of[targets]
        yield 2, slice(None), classes
        for start, end in pairwise(run_bounds(classes)):
            yield 3 + classes[start], slice(start, end), targets[
                start:end
            ] - self._class_bounds[classes[start]]

    def _split(self, flat: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum([rows * columns for rows, columns in self._shapes])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(flat, ends[:-1]), self._shapes, strict=True)
        ]

    def _initial_weights(self, counts: np.ndarray, seed: int) -> np.ndarray:
        weights = np.zeros(
            sum(rows * columns for rows, columns in self._shapes), np.float32
        )
        embeddings, hidden_layer, class_layer, *word_layers = self._split(weights)
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        # Initialize rare-word embeddings identically so that they diverge only through training.
        embeddings[self.edge + 1 :] = embeddings[0]
        hidden_layer[:-1] = rng.normal(
            0, np.sqrt(2 / len(hidden_layer)), hidden_layer[:-1].shape
        )
        class_layer[-1] = np.log(np.add.reduceat(counts, self._class_bounds[:-1]))
        for layer, class_counts in zip(
            word_layers, np.split(counts, self._class_bounds[1:-1]), strict=True
        ):
            layer[-1] = np.log(class_counts)
        return weights


class Adam:
    """Adam optimizer that updates `weights` in place."""

    def __init__(self, weights: np.ndarray) -> None:
        self._weights = weights
        self._momentum = np.zeros_like(weights)
        self._variance = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        """Perform a single optimization step."""
        self._steps += 1
        self._momentum += (1 - _MOMENTUM_DECAY) * (gradient - self._momentum)
        self._variance += (1 - _VARIANCE_DECAY) * (gradient * gradient - self._variance)
        step_size = (
            _LEARNING_RATE
            * (1 - _VARIANCE_DECAY**self._steps) ** 0.5
            / (1 - _MOMENTUM_DECAY**self._steps)
        )
        self._weights -= step_size * self._momentum / (np.sqrt(self._variance) + 1e-5)


def _shifted_logits(hidden: np.ndarray, layer: np.ndarray) -> np.ndarray:
    """Return max-subtracted logits with one column per example, since NumPy reduces much faster along axis 0."""
    logits = layer[:-1].T @ hidden.T
    logits += layer[-1, :, None]
    logits -= logits.max(axis=0)
    return logits


def _backward(
    inputs: np.ndarray,
    output_grad: np.ndarray,
    layer: np.ndarray,
    layer_grad: np.ndarray,
) -> np.ndarray:
    """Backpropagate through a linear layer, writing `layer_grad` in place and returning the input gradient."""
    layer_grad[:-1], layer_grad[-1] = inputs.T @ output_grad, output_grad.sum(axis=0)
    return output_grad @ layer[:-1].T
