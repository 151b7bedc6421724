"""A bidirectional gated recurrent unit (GRU) network that labels every byte of a window (Cho et al., 2014).

Windows are the columns of a byte matrix, so each time step is vectorised across all windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8. It pads short windows and leaves the hidden state unchanged.
PADDING = np.uint8(0xFF)
_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))
_MAX_GRADIENT_NORM = 1.0


class GRUParams(NamedTuple):
    """Network weights or their gradients.

    Shapes: `inputs` is (direction, gate, byte, unit), `recurrent` is (direction, gate, unit, unit), `outputs` is
    (direction, label, unit) and `bias` is (label, 1).
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


class _StepCache(NamedTuple):
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    state: np.ndarray


def init_network(num_labels: int, units: int, rng: np.random.Generator) -> GRUParams:
    shapes = (
        (2, 3, 256, units),
        (2, 3, units, units),
        (2, num_labels, units),
        (num_labels, 1),
    )
    network = GRUParams(
        *(rng.normal(0, units**-0.5, shape).astype(np.float32) for shape in shapes)
    )
    # Vary the update gate bias so that units start with a range of memory timescales.
    network.inputs[:, _UPDATE] += np.linspace(-1, 3, units)
    network.inputs[:, _UPDATE, PADDING] = 1000
    return network


def _forward_steps(
    input_weights: np.ndarray, recurrent_weights: np.ndarray, windows: np.ndarray
) -> Iterator[_StepCache]:
    # sigmoid(x) = (1 + tanh(x / 2)) / 2, and the inner division by 2 can be applied to the weights up front.
    gate_scale = np.array([0.5, 0.5, 1], input_weights.dtype)[:, None, None]
    input_weights = input_weights * gate_scale
    recurrent_weights = recurrent_weights * gate_scale
    state = np.zeros((windows.shape[1], input_weights.shape[-1]), input_weights.dtype)
    for step_bytes in windows:
        gates = input_weights.take(step_bytes, axis=1)
        hidden_proj = state @ recurrent_weights
        sigmoid_gates = gates[:_CANDIDATE]
        candidate = gates[_CANDIDATE]
        sigmoid_gates += hidden_proj[:_CANDIDATE]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        prev_state, state = state, state - candidate
        state *= gates[_UPDATE]
        state += candidate
        yield _StepCache(prev_state, gates, hidden_proj[_CANDIDATE], state)


def predict_position_probabilities(
    network: GRUParams, windows: np.ndarray, tape: list[_StepCache] | None = None
) -> np.ndarray:
    """Return probabilities of shape (position, label, window). If given, `tape` records steps for backpropagation."""
    logits = np.tile(network.bias, (len(windows), 1, windows.shape[1]))
    for direction, order in enumerate(_DIRECTIONS):
        steps = _forward_steps(
            network.inputs[direction], network.recurrent[direction], windows[order]
        )
        for logit, step in zip(logits[order], steps):
            logit += network.outputs[direction] @ step.state.T
            if tape is not None:
                tape.append(step)
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def compute_gradients(
    network: GRUParams, windows: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> GRUParams:
    """Compute gradients of the mean cross-entropy over the positions in `mask`, using backpropagation through time."""
    tape: list[_StepCache] = []
    d_logits = predict_position_probabilities(network, windows, tape)
    d_logits[:, labels, np.arange(len(labels))] -= 1
    d_logits *= (mask / mask.sum())[:, None, :]
    gradients = GRUParams(*(np.zeros_like(weights) for weights in network))
    gradients.bias[:, 0] = d_logits.sum(axis=(0, 2))
    for direction, order in enumerate(_DIRECTIONS):
        steps = tape[direction * len(windows) : (direction + 1) * len(windows)]
        prev_states, gates, hidden_proj, states = map(np.stack, zip(*steps))
        update, reset, candidate = gates.swapaxes(0, 1)
        d_candidate = (1 - update) * (1 - candidate**2)
        d_update = (prev_states - candidate) * update * (1 - update)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_inputs = np.stack([d_update, d_reset, d_candidate], axis=2)
        d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset], axis=1)

        d_states = d_logits[order].swapaxes(1, 2) @ network.outputs[direction]
        recurrent_transposed = network.recurrent[direction].swapaxes(1, 2).copy()
        d_prev_state = 0
        for t in reversed(range(len(windows))):
            d_states[t] += d_prev_state
            d_hidden_proj[t] *= d_states[t]
            d_prev_state = d_states[t] * update[t] + (
                d_hidden_proj[t] @ recurrent_transposed
            ).sum(axis=0)

        gradients.outputs[direction] = (d_logits[order] @ states).sum(axis=0)
        gradients.recurrent[direction] = (
            prev_states.swapaxes(1, 2)[:, None] @ d_hidden_proj
        ).sum(axis=0)
        d_inputs *= d_states[:, :, None]
        for byte in np.unique(windows):
            gradients.inputs[direction, :, byte] = d_inputs[windows[order] == byte].sum(
                axis=0
            )
    return gradients


def train(
    network: GRUParams,
    batches: Iterator[tuple[np.ndarray, ...]],
    steps: int,
    learning_rate: float,
) -> None:
    """Train in place on (windows, mask, labels) batches using Adam, gradient clipping and linear learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, batch in zip(range(1, steps + 1), batches):
        gradients = compute_gradients(network, *batch)
        norm = float(np.sqrt(sum(np.square(gradient).sum() for gradient in gradients)))
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            gradient *= _MAX_GRADIENT_NORM / max(norm, _MAX_GRADIENT_NORM)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
