"""A NumPy GRU language model over symbols, with a class-factored softmax.

Symbol ``s`` belongs to class ``s // class_size``. Its probability is the class probability times
its probability within the class, so a step costs two small softmaxes instead of one over the whole
vocabulary. Symbol 0 marks the end of a document. It is also the first input of the next document
and resets the hidden state.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

END = 0
LANES = 256
WINDOW = 16


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions: the hidden size, and the vocabulary as equally sized classes of symbols."""

    hidden: int = 16
    classes: int = 32
    class_size: int = 32

    @property
    def symbols(self) -> int:
        return self.classes * self.class_size

    @property
    def layers(self) -> list[tuple[int, ...]]:
        """Shapes of the gates' input and recurrent weights, then both output layers with biases."""
        return [
            (3, self.symbols, self.hidden),
            (3, self.hidden, self.hidden),
            (self.classes, self.hidden + 1),
            (self.classes, self.class_size, self.hidden + 1),
        ]

    def split(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split a flat weight vector into one view per layer."""
        ends = np.cumsum([math.prod(layer) for layer in self.layers])
        return [
            part.reshape(layer)
            for part, layer in zip(np.split(weights, ends), self.layers)
        ]


def init_weights(shape: ModelShape, symbol_counts: np.ndarray) -> np.ndarray:
    """Return small random weights, with biases that make the untrained network a unigram model."""
    size = sum(math.prod(layer) for layer in shape.layers)
    weights = np.random.default_rng(0).normal(0, 0.1, size).astype(np.float32)
    _, _, class_weights, symbol_weights = shape.split(weights)
    counts = np.maximum(symbol_counts, 1e-9).reshape(shape.classes, shape.class_size)
    class_weights[:, -1] = np.log(counts.sum(axis=1) / counts.sum())
    symbol_weights[:, :, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
    return weights


class _StepCache(NamedTuple):
    """Activations of one time step, cached for backpropagation.

    ``before`` and ``after`` are the previous and new hidden states, and ``recalled`` is the
    recurrent projection that feeds the candidate state.
    """

    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


class ForwardPass:
    """The forward pass over one window of steps; inputs and targets have shape (time, batch)."""

    def __init__(
        self,
        shape: ModelShape,
        weights: np.ndarray,
        state: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
    ):
        self._shape = shape
        self._weights = weights
        self._inputs = inputs
        self._embedding, self._recurrent, self._to_class, self._to_symbol = shape.split(
            weights
        )
        self._steps = self._recur(state)
        self.state = self._steps[-1].after
        self._predict(targets.ravel())

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log-probability of each target."""
        log_probs = np.empty(len(self._order))
        log_probs[self._order] = np.log(
            self._class_chances[self._class_targets]
        ) + np.log(self._symbol_chances[self._symbol_targets])
        return log_probs.reshape(self._inputs.shape)

    def gradient(self) -> np.ndarray:
        """Return the gradient of the summed loss, truncated at the start of the window."""
        gradient = np.zeros_like(self._weights)
        d_embedding, d_recurrent, d_class_weights, d_symbol_weights = self._shape.split(
            gradient
        )
        d_states = self._back_to_states(d_class_weights, d_symbol_weights)
        d_gates = self._back_through_time(d_states, d_recurrent)
        hidden = self._shape.hidden
        flat_indices = (
            self._inputs.astype(np.int64)[:, :, None] * hidden + np.arange(hidden)
        ).ravel()
        for d_table, d_gate in zip(d_embedding, d_gates):
            np.add.at(d_table.ravel(), flat_indices, d_gate.ravel())
        return gradient

    def _recur(self, state: np.ndarray) -> list[_StepCache]:
        steps = []
        for symbols in self._inputs:
            prev_state = state.copy()
            prev_state[symbols == END] = 0
            input_proj = self._embedding.take(symbols, axis=1)
            hidden_proj = prev_state @ self._recurrent
            update, reset = 0.5 + 0.5 * np.tanh(
                0.5 * (input_proj[:2] + hidden_proj[:2])
            )
            candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
            state = prev_state + update * (candidate - prev_state)
            steps.append(
                _StepCache(prev_state, update, reset, hidden_proj[2], candidate, state)
            )
        return steps

    def _predict(self, targets: np.ndarray) -> None:
        """Compute the class and symbol softmaxes, with one column per target, sorted by class."""
        shape = self._shape
        columns = np.arange(len(targets))
        self._order = np.argsort(targets, kind="stable")
        classes, index_in_class = np.divmod(targets[self._order], shape.class_size)
        self._class_targets, self._symbol_targets = (classes, columns), (
            index_in_class,
            columns,
        )
        bounds = pairwise(
            np.searchsorted(classes, np.arange(shape.classes + 1)).tolist()
        )
        self._by_class = [
            (class_id, slice(a, b)) for class_id, (a, b) in enumerate(bounds) if a < b
        ]

        states = np.concatenate([step.after for step in self._steps])
        self._features = np.ones((len(targets), shape.hidden + 1), states.dtype)
        self._features[:, :-1] = states.take(self._order, axis=0)
        logits = [
            self._to_symbol[class_id] @ self._features[span].T
            for class_id, span in self._by_class
        ]
        self._symbol_chances = _softmax_columns(np.hstack(logits))
        self._class_chances = _softmax_columns(self._to_class @ self._features.T)

    def _back_to_states(
        self, d_class_weights: np.ndarray, d_symbol_weights: np.ndarray
    ) -> np.ndarray:
        class_errors = self._class_chances.copy()
        symbol_errors = self._symbol_chances.copy()
        class_errors[self._class_targets] -= 1
        symbol_errors[self._symbol_targets] -= 1
        d_class_weights += class_errors @ self._features
        d_sorted = class_errors.T @ self._to_class[:, :-1]
        for class_id, span in self._by_class:
            d_symbol_weights[class_id] = symbol_errors[:, span] @ self._features[span]
            d_sorted[span] += (
                symbol_errors[:, span].T @ self._to_symbol[class_id, :, :-1]
            )
        d_states = np.empty_like(d_sorted)
        d_states[self._order] = d_sorted
        return d_states.reshape(*self._inputs.shape, -1)

    def _back_through_time(
        self, d_states: np.ndarray, d_recurrent: np.ndarray
    ) -> np.ndarray:
        d_gates = np.empty((3, *d_states.shape), d_states.dtype)
        recurrent_transposed = np.ascontiguousarray(self._recurrent.transpose(0, 2, 1))
        d_prev_state = np.zeros_like(self.state)
        for t in reversed(range(len(self._steps))):
            step = self._steps[t]
            d_state = d_states[t] + d_prev_state
            d_gated = d_state * step.update
            d_update = d_gated * (step.candidate - step.after)
            d_candidate = d_gated * (1 - step.candidate**2)
            d_hidden_proj = d_candidate * step.reset
            d_reset = d_hidden_proj * step.recalled * (1 - step.reset)
            d_gates[0, t], d_gates[1, t], d_gates[2, t] = d_update, d_reset, d_candidate
            d_prev_state = d_state - d_gated
            for gate, d_proj in enumerate((d_update, d_reset, d_hidden_proj)):
                d_recurrent[gate] += step.before.T @ d_proj
                d_prev_state += d_proj @ recurrent_transposed[gate]
            d_prev_state[self._inputs[t] == END] = 0
        return d_gates


def _softmax_columns(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits


class Trainer:
    """Trains a copy of the weights using truncated backpropagation through time and Adam."""

    def __init__(self, shape: ModelShape, weights: np.ndarray, learning_rate: float):
        self.shape = shape
        self.weights = weights.copy()
        self.rate = learning_rate
        self.tokens = self._updates = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one pass over concatenated documents, batched into equal-length sequences."""
        batch_size = min(LANES, math.ceil(len(symbols) / WINDOW**2))
        targets = np.resize(symbols, (batch_size, math.ceil(len(symbols) / batch_size)))
        inputs = np.roll(targets, 1).T.copy()
        targets = targets.T.copy()
        state = np.zeros((batch_size, self.shape.hidden), self.weights.dtype)
        for start in range(0, len(inputs), WINDOW):
            steps = slice(start, start + WINDOW)
            forward = ForwardPass(
                self.shape, self.weights, state, inputs[steps], targets[steps]
            )
            self._descend(forward.gradient())
            state = forward.state
        self.tokens += len(symbols)

    def _descend(self, gradient: np.ndarray) -> None:
        """Apply one Adam update.

        The gradient is summed over tokens, so an epsilon of 1 damps rarely updated weights.
        """
        self._updates += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        rms = np.sqrt(self._square / (1 - 0.99**self._updates))
        self.weights -= self.rate / (1 - 0.9**self._updates) * self._mean / (rms + 1)


def log_likelihoods(
    shape: ModelShape, weights: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the natural log-probability of each document delimited by ``offsets``.

    Documents of similar length are batched together, and hidden state carries over between windows.
    """
    lengths = np.diff(offsets)
    totals = np.zeros(len(offsets) - 1)
    longest_first = np.argsort(-lengths, kind="stable")
    for batch_start in range(0, len(lengths), LANES):
        active = longest_first[batch_start : batch_start + LANES]
        state = np.zeros((len(active), shape.hidden), weights.dtype)
        start = 0
        while len(active):
            stop = min(start + WINDOW * LANES // len(active), lengths[active[0]])
            steps = np.arange(start, stop)[:, None]
            positions = offsets[active] + np.minimum(steps, lengths[active] - 1)
            forward = ForwardPass(
                shape, weights, state, symbols[positions - 1], symbols[positions]
            )
            totals[active] += forward.log_probabilities().sum(
                axis=0, where=steps < lengths[active]
            )
            active = active[lengths[active] > stop]
            start = stop
            state = forward.state[: len(active)]
    return totals
