"""A bidirectional gated recurrent unit (GRU) network that classifies each byte in a text window.

Arrays are time-major, (position, window, ...), so each time step is vectorised across the batch.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

# Padding token for short windows, after the 256 byte values. It leaves the hidden state unchanged.
PADDING = 256

_KEEP, _RESET, _FRESH = range(3)
_DIRECTION_SLICES = (slice(None), slice(None, None, -1))


class Network(NamedTuple):
    """Weights by direction: (2, gate, token, unit), (2, gate, unit, unit), (2, label, unit)."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


class _Step(NamedTuple):
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    state: np.ndarray


def init_network(n_labels: int, hidden_size: int, rng: np.random.Generator) -> Network:
    """Initialise a network with small random weights."""
    inputs = rng.normal(0, 0.1, (2, 3, PADDING + 1, hidden_size))
    inputs[:, _KEEP] += 0.5
    # Saturate the update gate for padding, so it is exactly 1 and has zero gradient.
    inputs[:, _KEEP, PADDING] = 1e4
    recurrent = rng.normal(
        0, 0.5 / np.sqrt(hidden_size), (2, 3, hidden_size, hidden_size)
    )
    outputs = rng.normal(0, 1 / np.sqrt(hidden_size), (2, n_labels, hidden_size))
    params = (inputs, recurrent, outputs, np.zeros((n_labels, 1)))
    return Network(*(param.astype(np.float32) for param in params))


def predict_position_probabilities(network: Network, tokens: np.ndarray) -> np.ndarray:
    """Return probabilities (position, label, window) for tokens of shape (position, window)."""
    return _output_probabilities(
        network,
        tokens,
        lambda direction, batch: _forward_pass(network, direction, batch),
    )


def loss_and_gradient(
    network: Network, tokens: np.ndarray, labels: np.ndarray
) -> tuple[float, Network]:
    """Return the mean per-byte cross-entropy loss against the window labels, and its gradient."""
    activations = [
        list(_forward_pass(network, direction, tokens[order]))
        for direction, order in _iter_directions()
    ]
    d_logits = _output_probabilities(
        network, tokens, lambda direction, _: activations[direction]
    )
    is_byte = tokens != PADDING
    loss_weights = (is_byte / max(1, is_byte.sum())).astype(d_logits.dtype)
    target_idx = (slice(None), labels, np.arange(len(labels)))
    loss = -(np.log(d_logits[target_idx] + 1e-30) * loss_weights).sum()
    d_logits[target_idx] -= 1
    d_logits *= loss_weights[:, None]
    direction_grads = [
        _backpropagate(
            network, direction, tokens[order], activations[direction], d_logits[order]
        )
        for direction, order in _iter_directions()
    ]
    return float(loss), Network(
        *map(np.stack, zip(*direction_grads)), d_logits.sum((0, 2))[:, None]
    )


def train(
    network: Network,
    next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float,
) -> Network:
    """Train on (tokens, labels) batches using Adam, gradient clipping and learning rate decay."""
    network = Network(*map(np.copy, network))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        _, grads = loss_and_gradient(network, *next_batch())
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        step_size = learning_rate * min(1, 2 * (1 - (step - 1) / steps))
        step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            grad /= max(1, grad_norm)
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _iter_directions() -> Iterator[tuple[int, slice]]:
    return enumerate(_DIRECTION_SLICES)


def _forward_pass(
    network: Network, direction: int, tokens: np.ndarray
) -> Iterator[_Step]:
    """Run the forward pass for one direction. Gates use (1 + tanh x) / 2, a rescaled sigmoid."""
    inputs = network.inputs[direction]
    recurrent = network.recurrent[direction]
    prev_state = np.zeros((tokens.shape[1], inputs.shape[-1]), inputs.dtype)
    for step_tokens in tokens:
        gates = inputs.take(step_tokens, axis=1)
        hidden_proj = prev_state @ recurrent
        sigmoid_gates = gates[:_FRESH]
        candidate = gates[_FRESH]
        sigmoid_gates += hidden_proj[:_FRESH]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += gates[_RESET] * hidden_proj[_FRESH]
        np.tanh(candidate, out=candidate)
        state = prev_state - candidate
        state *= gates[_KEEP]
        state += candidate
        yield _Step(prev_state, gates, hidden_proj[_FRESH], state)
        prev_state = state


def _output_probabilities(
    network: Network, tokens: np.ndarray, get_steps: Callable
) -> np.ndarray:
    seq_len, batch_size = tokens.shape
    logits = np.tile(network.bias, (seq_len, 1, batch_size))
    for direction, order in _iter_directions():
        for step_logits, step in zip(
            logits[order], get_steps(direction, tokens[order])
        ):
            step_logits += network.outputs[direction] @ step.state.T
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def _backpropagate(
    network: Network,
    direction: int,
    tokens: np.ndarray,
    steps: list[_Step],
    d_logits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Backpropagate through time to one direction's input, recurrent and output weights."""
    recurrent_transposed = network.recurrent[direction].transpose(0, 2, 1).copy()
    d_recurrent = np.zeros_like(recurrent_transposed)
    d_outputs = np.zeros_like(network.outputs[direction])
    d_gates = np.empty((len(steps), *steps[0].gates.shape), d_logits.dtype)
    d_state = np.zeros_like(steps[0].state)
    for step, d_logit, d_gate in zip(steps[::-1], d_logits[::-1], d_gates[::-1]):
        update, reset, candidate = step.gates
        d_outputs += d_logit @ step.state
        d_state += d_logit.T @ network.outputs[direction]
        d_candidate = d_state * (1 - update)
        d_gate[_FRESH] = d_candidate * (1 - candidate * candidate)
        d_gate[_KEEP] = d_candidate * (step.previous - candidate) * 2 * update
        d_gate[_RESET] = d_gate[_FRESH] * step.recalled * 2 * reset * (1 - reset)
        d_hidden_proj = d_gate.copy()
        d_hidden_proj[_FRESH] *= reset
        d_recurrent += step.previous.T @ d_hidden_proj
        d_state = d_state * update + (d_hidden_proj @ recurrent_transposed).sum(axis=0)
    unique_tokens, inverse = np.unique(tokens, return_inverse=True)
    one_hot = (np.arange(len(unique_tokens))[:, None] == inverse.ravel()).astype(
        d_logits.dtype
    )
    d_inputs = np.zeros_like(network.inputs[direction])
    d_inputs[:, unique_tokens] = one_hot @ d_gates.swapaxes(0, 1).reshape(
        3, tokens.size, -1
    )
    return d_inputs, d_recurrent, d_outputs
