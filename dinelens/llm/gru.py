"""A bidirectional GRU that classifies every byte of a window.

Windows are the columns of a ``(time, batch)`` array of symbols, so each time step is vectorized over
all windows and both directions. With ``x`` a symbol's three input vectors and ``u = state @ recurrent``:

    update, reset = sigmoid(2 * (x[:2] + u[:2]))
    candidate = tanh(x[2] + reset * u[2])
    state += update * (candidate - state)
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PAD = 256

_SYMBOLS = PAD + 1
_SHUT = -30.0
_ADAM_DECAYS = (0.9, 0.99)


class Weights(NamedTuple):
    """The network parameters. Axes of size 3 index the gates, and axes of size 2 the directions."""

    inputs: np.ndarray  # (3, 2 * symbols, hidden)
    recurrent: np.ndarray  # (3, 2, hidden, hidden)
    outputs: np.ndarray  # (2, classes, hidden)
    bias: np.ndarray  # (classes, 1)


class _Step(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    state: np.ndarray


def init_weights(
    hidden_size: int, num_classes: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. The update gate is saturated at 0 for padding, so padding never changes the state."""
    inputs = rng.normal(0, 0.3, (3, 2 * _SYMBOLS, hidden_size))
    inputs[0] -= 0.5
    inputs[0, [PAD, _SYMBOLS + PAD]] = _SHUT
    recurrent = rng.normal(0, 0.5 / hidden_size**0.5, (3, 2, hidden_size, hidden_size))
    outputs = rng.normal(0, 1 / hidden_size**0.5, (2, num_classes, hidden_size))
    return Weights(
        *(
            param.astype(np.float32)
            for param in (inputs, recurrent, outputs, np.zeros((num_classes, 1)))
        )
    )


def predict_probabilities(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return the ``(time, classes, batch)`` class probabilities, with zeros at padded positions."""
    return _output_probabilities(
        weights,
        (
            step.state
            for step in _forward_steps(weights, _bidirectional_indices(symbols))
        ),
        symbols,
    )


def gradients(weights: Weights, symbols: np.ndarray, labels: np.ndarray) -> Weights:
    """Compute the gradient of the mean per-position cross-entropy by backpropagation through time."""
    rows = _bidirectional_indices(symbols)
    prev_states, gates, candidate_recurrent, states = map(
        np.stack, zip(*_forward_steps(weights, rows))
    )
    valid_mask = symbols != PAD
    d_logits = _output_probabilities(weights, states, symbols)
    d_logits[:, labels, np.arange(len(labels))] -= valid_mask
    d_logits /= max(int(valid_mask.sum()), 1)
    d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_states = d_direction_logits.mT @ weights.outputs

    # Partial derivatives of each step's new state with respect to its three gate pre-activations.
    update, reset, candidate = gates.swapaxes(0, 1)
    candidate_deriv = update * (1 - candidate**2)
    update_deriv = (candidate - prev_states) * 2 * update * (1 - update)
    reset_deriv = candidate_deriv * candidate_recurrent * 2 * reset * (1 - reset)
    input_derivs = np.stack([update_deriv, reset_deriv, candidate_deriv], axis=1)
    recurrent_derivs = np.stack(
        [update_deriv, reset_deriv, candidate_deriv * reset], axis=1
    )
    for t in range(len(symbols) - 1, 0, -1):
        d_prev_per_gate = (recurrent_derivs[t] * d_states[t]) @ weights.recurrent.mT
        d_states[t - 1] += d_states[t] * (1 - update[t]) + d_prev_per_gate.sum(axis=0)

    d_inputs = _sum_gradients_by_row(
        input_derivs * d_states[:, None], rows, weights.inputs
    )
    d_recurrent = (
        prev_states[:, None].mT @ (recurrent_derivs * d_states[:, None])
    ).sum(axis=0)
    return Weights(
        d_inputs,
        d_recurrent,
        (d_direction_logits @ states).sum(axis=0),
        d_logits.sum(axis=(0, 2))[:, None],
    )


def train(
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    steps: int,
    num_classes: int,
    hidden_size: int,
    learning_rate: float,
) -> Weights:
    """Train with Adam on ``steps`` batches of symbols and labels, decaying the learning rate to 0 in the second half."""
    weights = init_weights(hidden_size, num_classes, np.random.default_rng(0))
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    beta1, beta2 = _ADAM_DECAYS
    for step, (symbols, labels) in enumerate(batches, 1):
        step_size = (
            learning_rate
            * min(1, 2 * (1 - (step - 1) / steps))
            * (1 - beta2**step) ** 0.5
            / (1 - beta1**step)
        )
        grads = gradients(weights, symbols, labels)
        for param, grad, (first_moment, second_moment) in zip(weights, grads, moments):
            first_moment += (1 - beta1) * (grad - first_moment)
            second_moment += (1 - beta2) * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
    return weights


def _bidirectional_indices(symbols: np.ndarray) -> np.ndarray:
    """Return the ``(time, direction, batch)`` row indices into ``Weights.inputs`` for both directions."""
    return np.stack([symbols, symbols[::-1] + _SYMBOLS], axis=1).astype(
        np.intp, order="C"
    )


def _forward_steps(weights: Weights, rows: np.ndarray) -> Iterator[_Step]:
    state = np.zeros((*rows.shape[1:], weights.inputs.shape[-1]), weights.inputs.dtype)
    for row in rows:
        gates = weights.inputs.take(row, axis=1, mode="clip")
        recurrent_proj = state @ weights.recurrent
        sigmoids, candidate = gates[:2], gates[2]
        sigmoids += recurrent_proj[:2]
        np.tanh(sigmoids, out=sigmoids)
        sigmoids += 1
        sigmoids *= 0.5
        candidate += gates[1] * recurrent_proj[2]
        np.tanh(candidate, out=candidate)
        prev_state, state = state, candidate - state
        state *= gates[0]
        state += prev_state
        yield _Step(prev_state, gates, recurrent_proj[2], state)


def _output_probabilities(
    weights: Weights, states: Iterator[np.ndarray], symbols: np.ndarray
) -> np.ndarray:
    direction_logits = np.stack([weights.outputs @ state.mT for state in states])
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + weights.bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits * (
        (symbols != PAD)[:, None] / exp_logits.sum(axis=1, keepdims=True)
    )


def _sum_gradients_by_row(
    grads: np.ndarray, rows: np.ndarray, embeddings: np.ndarray
) -> np.ndarray:
    """Sum the ``(time, 3, direction, batch, hidden)`` gradients by the embedding row each position looked up."""
    hidden_size = embeddings.shape[-1]
    flat_indices = (rows[..., None] * hidden_size + np.arange(hidden_size)).ravel()
    sums = [
        np.bincount(flat_indices, gate_grads.ravel(), embeddings[0].size)
        for gate_grads in grads.swapaxes(0, 1)
    ]
    return np.reshape(sums, embeddings.shape).astype(embeddings.dtype)
