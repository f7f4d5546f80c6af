"""The GRU language model that each task trains or evaluates on its partition of the corpus.

The output is factored as in Goodman, "Classes for Fast Maximum Entropy Training" (2001): a softmax over
classes times a softmax over the members of the target class, giving 64 logits per token instead of 1,024.
Texts are processed in batches. Arrays are laid out as (step, unit, batch).
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

CLASSES = 32
SYMBOLS = CLASSES * CLASSES
END_SYMBOL = 0
"""The end-of-text symbol. As an input, it resets the hidden state and starts the next text."""

BPTT_STEPS = 16
"""The number of steps to backpropagate through. The hidden state carries over between windows."""

SCORING_BATCH_SIZE = 1024
SCORING_CELLS = 16384

_PADDING = -1
_ADAM_BETAS = (0.9, 0.99)


class Weights(NamedTuple):
    """The model parameters. Gate rows are in the order update, reset, candidate."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray
    to_member: np.ndarray
    member_bias: np.ndarray


def initialise_weights(symbol_counts: np.ndarray, units: int, seed: int) -> Weights:
    """Return small random weights, with output biases initialised to the unigram distribution."""
    rng = np.random.default_rng(seed)
    counts = (symbol_counts + 0.01).reshape(CLASSES, CLASSES, 1)
    class_counts = counts.sum(axis=1)
    params = (
        rng.normal(0, 0.3, (SYMBOLS, units)),
        rng.normal(0, units**-0.5, (3 * units, units)),
        rng.normal(0, units**-0.5, (3 * units, units)),
        np.repeat([1.0, 0.0, 0.0], units)[:, None],
        rng.normal(0, 0.05, (CLASSES, units)),
        np.log(class_counts / class_counts.sum()),
        rng.normal(0, 0.05, (CLASSES, CLASSES, units)),
        np.log(counts / class_counts[:, None]),
    )
    return Weights(*(param.astype(np.float32) for param in params))


class UnrolledGru:
    """The GRU unrolled over one window of symbols with shape (step, batch). Negative targets are padding."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ):
        self._weights, self._inputs = weights, inputs
        self._recur(state)
        self._predict(targets.ravel())

    def _recur(self, state: np.ndarray) -> None:
        weights, units = self._weights, len(state)
        self._embedded = weights.embedding.take(self._inputs, axis=0)
        self._carried = (self._inputs != END_SYMBOL).astype(state.dtype)
        input_projs = weights.from_input @ self._embedded.mT + weights.gate_bias
        self._steps, self._outputs = [], np.empty_like(self._embedded)
        for input_proj, carry_mask, output in zip(
            input_projs, self._carried, self._outputs
        ):
            prev_state = state * carry_mask
            state_proj = weights.from_state @ prev_state
            gates = 0.5 + 0.5 * np.tanh(
                0.5 * (input_proj[:-units] + state_proj[:-units])
            )
            candidate = np.tanh(
                input_proj[-units:] + gates[units:] * state_proj[-units:]
            )
            state = candidate + gates[:units] * (prev_state - candidate)
            self._steps.append(
                (
                    prev_state,
                    gates[:units],
                    gates[units:],
                    state_proj[-units:],
                    candidate,
                )
            )
            output[:] = state.T
        self.state = state

    def _predict(self, targets: np.ndarray) -> None:
        """Compute both softmaxes, sorting positions by target so that each class needs one matrix product."""
        weights = self._weights
        self._cells = np.argsort(targets, kind="stable")[
            np.count_nonzero(targets < 0) :
        ]
        self._hidden = self._outputs.reshape(len(targets), -1).take(self._cells, axis=0)
        classes, members = np.divmod(targets[self._cells], CLASSES)
        self._by_class = [
            slice(*bounds)
            for bounds in pairwise(np.searchsorted(classes, range(CLASSES + 1)))
        ]
        logits = np.empty((2, CLASSES, len(self._cells)), self._hidden.dtype)
        np.add(weights.to_class @ self._hidden.T, weights.class_bias, out=logits[0])
        for class_slice, matrix, bias in zip(
            self._by_class, weights.to_member, weights.member_bias
        ):
            np.add(
                matrix @ self._hidden[class_slice].T,
                bias,
                out=logits[1][:, class_slice],
            )
        logits -= logits.max(axis=1, keepdims=True)
        self._right = (
            [[0], [1]],
            np.stack([classes, members]),
            np.arange(len(self._cells)),
        )
        target_logits = logits[self._right]
        self._odds = np.exp(logits, out=logits)
        self._totals = self._odds.sum(axis=1, keepdims=True)
        self.log_probabilities = np.zeros(self._inputs.shape)
        self.log_probabilities.ravel()[self._cells] = (
            target_logits - np.log(self._totals[:, 0])
        ).sum(axis=0)

    def gradient(self) -> Weights:
        """Return the gradient of the window's negative log-likelihood, truncated at its initial state."""
        weights, (steps, batch_size, units) = self._weights, self._outputs.shape
        d_logits = self._odds / self._totals
        d_logits[self._right] -= 1
        d_hidden = d_logits[0].T @ weights.to_class
        for class_slice, matrix in zip(self._by_class, weights.to_member):
            d_hidden[class_slice] += d_logits[1][:, class_slice].T @ matrix
        d_outputs = np.zeros_like(self._outputs)
        d_outputs.reshape(-1, units)[self._cells] = d_hidden

        d_input_projs = np.empty((steps, 3 * units, batch_size), d_outputs.dtype)
        d_from_state = np.zeros_like(weights.from_state)
        d_state = np.zeros_like(self.state)
        for step in reversed(range(steps)):
            prev_state, update, reset, candidate_proj, candidate = self._steps[step]
            d_state += d_outputs[step].T
            d_candidate = d_state * (1 - update)
            d_preactivation = d_candidate * (1 - candidate * candidate)
            d_candidate_proj = d_preactivation * reset
            d_gates = (
                d_candidate * update * (prev_state - candidate),
                d_candidate_proj * candidate_proj * (1 - reset),
            )
            np.concatenate([*d_gates, d_preactivation], out=d_input_projs[step])
            d_state_proj = np.concatenate([*d_gates, d_candidate_proj])
            d_from_state += d_state_proj @ prev_state.T
            d_state = (
                d_state * update + weights.from_state.T @ d_state_proj
            ) * self._carried[step]

        d_embedded = (
            (weights.from_input.T @ d_input_projs).transpose(1, 0, 2).reshape(units, -1)
        )
        inputs = self._inputs.ravel().astype(np.intp)
        return Weights(
            embedding=np.stack(
                [np.bincount(inputs, d_unit, SYMBOLS) for d_unit in d_embedded], axis=1
            ),
            from_input=(d_input_projs @ self._embedded).sum(axis=0),
            from_state=d_from_state,
            gate_bias=d_input_projs.sum(axis=0).sum(axis=1, keepdims=True),
            to_class=d_logits[0] @ self._hidden,
            class_bias=d_logits[0].sum(axis=1, keepdims=True),
            to_member=np.stack(
                [
                    d_logits[1][:, class_slice] @ self._hidden[class_slice]
                    for class_slice in self._by_class
                ]
            ),
            member_bias=np.stack(
                [
                    d_logits[1][:, class_slice].sum(axis=1, keepdims=True)
                    for class_slice in self._by_class
                ]
            ),
        )


def _zero_state(weights: Weights, batch_size: int) -> np.ndarray:
    return np.zeros((weights.embedding.shape[1], batch_size), weights.embedding.dtype)


def train(
    initial_weights: Weights, symbols: np.ndarray, learning_rate: float
) -> Weights:
    """Train for one epoch on `END_SYMBOL`-terminated texts, using Adam and truncated BPTT.

    The batch size and the number of updates both grow as the square root of the input length.
    """
    batch_size = math.ceil(math.sqrt(len(symbols)) / 2)
    pad_len = -len(symbols) % batch_size
    targets = (
        np.pad(symbols, (0, pad_len), constant_values=_PADDING)
        .reshape(batch_size, -1)
        .T.copy()
    )
    inputs = (
        np.pad(symbols[:-1], (1, pad_len), constant_values=END_SYMBOL)
        .reshape(batch_size, -1)
        .T.copy()
    )
    weights = Weights(*map(np.copy, initial_weights))
    state = _zero_state(initial_weights, batch_size)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    beta1, beta2 = _ADAM_BETAS
    for step, offset in enumerate(range(0, len(targets), BPTT_STEPS), start=1):
        window = UnrolledGru(
            weights,
            inputs[offset : offset + BPTT_STEPS],
            targets[offset : offset + BPTT_STEPS],
            state,
        )
        state = window.state
        step_size = learning_rate * math.sqrt(1 - beta2**step) / (1 - beta1**step)
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            weights, window.gradient(), moments
        ):
            exp_avg += (1 - beta1) * (grad - exp_avg)
            exp_avg_sq += (1 - beta2) * (grad * grad - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-3)
    return weights


def log_likelihoods(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return the natural log-likelihood of each `END_SYMBOL`-terminated text, carrying state through the text."""
    ends = np.flatnonzero(symbols == END_SYMBOL) + 1
    lengths = np.diff(ends, prepend=0)
    totals = np.zeros(len(ends))
    inputs = np.pad(symbols[:-1], (1, 0), constant_values=END_SYMBOL)
    longest_first = np.argsort(-lengths, kind="stable")
    for batch_start in range(0, len(ends), SCORING_BATCH_SIZE):
        active_ids = longest_first[batch_start : batch_start + SCORING_BATCH_SIZE]
        offset = 0
        state = _zero_state(weights, len(active_ids))
        while len(active_ids):
            steps = min(
                SCORING_CELLS // len(active_ids),
                lengths[active_ids[len(active_ids) // 2]] - offset,
            )
            positions = (
                ends[active_ids]
                - lengths[active_ids]
                + offset
                + np.arange(steps)[:, None]
            )
            targets = np.where(
                positions < ends[active_ids],
                symbols.take(positions, mode="clip"),
                _PADDING,
            )
            window = UnrolledGru(
                weights, inputs.take(positions, mode="clip"), targets, state
            )
            totals[active_ids] += window.log_probabilities.sum(axis=0)
            offset += steps
            active_ids = active_ids[lengths[active_ids] > offset]
            state = window.state[:, : len(active_ids)]
    return totals
