"""A bidirectional gated recurrent unit (GRU) network that classifies every byte of a text (Cho et al., 2014).

Texts are split into windows and batched as the columns of a matrix, so each time step advances all windows in both
directions. Each window takes an initial hidden state per direction, zero by default. Padding does not change the state.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfstats.llm.learning import sigmoid

PADDING = 256
_VOCAB_SIZE = 257
_CLOSED_GATE_LOGIT = -1e4


class ByteGru(NamedTuple):
    """GRU weights. Leading axes of size 3 index the update gate, reset gate and candidate; of size 2, the direction."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, units: int, n_classes: int, rng: np.random.Generator
    ) -> "ByteGru":
        """Create a randomly initialised network with ``units`` hidden units per direction."""
        shapes = (
            (3, 2 * _VOCAB_SIZE, units),
            (3, 2, units, units),
            (2, n_classes, units),
            (n_classes, 1),
        )
        return cls(
            *(rng.normal(0, units**-0.5, shape).astype(np.float32) for shape in shapes)
        )

    def probabilities(
        self, windows: np.ndarray, initial_states: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return class probabilities of shape (time, class, window) for windows of shape (time, window)."""
        return self.read_out(self.states(windows, windows, initial_states))

    def states(
        self,
        forward: np.ndarray,
        backward: np.ndarray,
        initial_states: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Return hidden states of shape (time, direction, window, unit) for equal-sized forward and backward batches.

        Gives the same states as ``_steps``, but works in place because this is the hot path when scoring a corpus. Each
        gate divides by ``1 + exp(-x)``, ``tanh(x)`` is ``2 / (1 + exp(-2x)) - 1``, and the constant factors are folded
        into the weights.
        """
        factors = np.float32([-1, -1, -2])[:, None, None]
        inputs = self._gated_inputs() * factors
        recurrent = self.recurrent * factors[:, None]
        states = np.empty(
            (len(forward) + 1, 2, forward.shape[1], inputs.shape[2]), inputs.dtype
        )
        states[0] = initial_states
        input_proj, hidden_proj = np.empty((2, 3, *states[0].shape), inputs.dtype)
        gates, (update, reset, delta) = input_proj[:2], input_proj
        with np.errstate(over="ignore"):
            for input_ids, prev_state, state in zip(
                _bidirectional_indices(forward, backward),
                states[:-1],
                states[1:],
                strict=True,
            ):
                inputs.take(input_ids, axis=1, out=input_proj, mode="clip")
                np.matmul(prev_state, recurrent, out=hidden_proj)
                gates += hidden_proj[:2]
                np.exp(gates, out=gates)
                gates += 1
                delta += np.divide(hidden_proj[2], reset, out=reset)
                np.exp(delta, out=delta)
                delta += 1
                np.divide(2, delta, out=delta)
                delta -= 1
                delta -= prev_state
                delta /= update
                np.add(prev_state, delta, out=state)
        return states[1:]

    def read_out(self, states: np.ndarray) -> np.ndarray:
        """Apply the output layer and softmax to the forward and backward ``states`` of the same windows."""
        direction_logits = self.outputs @ states.swapaxes(2, 3)
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def gradients(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        initial_states: np.ndarray | int = 0,
    ) -> "ByteGru":
        """Compute the gradient of the mean per-byte cross-entropy using backpropagation through time."""
        steps = list(self._steps(windows, initial_states))
        states = np.stack([state for *_, state in steps])
        d_logits = self.read_out(states)
        is_byte = windows != PADDING
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= (is_byte / is_byte.sum())[:, None]
        d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_output_states = d_direction_logits.swapaxes(2, 3) @ self.outputs

        d_inputs = np.zeros_like(self.inputs)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        for step, d_output_state in zip(
            steps[::-1], d_output_states[::-1], strict=True
        ):
            input_ids, prev_state, hidden_proj, gates, candidate, _ = step
            (update, reset), d_state = gates, d_state + d_output_state
            d_candidate = d_state * update * (1 - candidate * candidate)
            d_preactivations = np.stack(
                [
                    d_state * (candidate - prev_state),
                    d_candidate * hidden_proj[2],
                    d_candidate,
                ]
            )
            d_preactivations[:2] *= gates * (1 - gates)
            _scatter_add(d_inputs, input_ids, d_preactivations)
            d_preactivations[2] *= reset
            d_recurrent += prev_state.swapaxes(1, 2) @ d_preactivations
            d_state = d_state * (1 - update) + (
                d_preactivations @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)
        return ByteGru(
            d_inputs,
            d_recurrent,
            (d_direction_logits @ states).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        )

    def _gated_inputs(self) -> np.ndarray:
        """Return a copy of the input weights with the update gate closed for padding."""
        inputs = self.inputs.copy()
        inputs[0, PADDING::_VOCAB_SIZE] = _CLOSED_GATE_LOGIT
        return inputs

    def _steps(
        self, windows: np.ndarray, initial_states: np.ndarray | int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each time step's intermediate values for backpropagation, followed by its new hidden state."""
        inputs = self._gated_inputs()
        state = (
            np.zeros((2, windows.shape[1], inputs.shape[2]), inputs.dtype)
            + initial_states
        )
        for input_ids in _bidirectional_indices(windows, windows):
            prev_state = state
            input_proj = inputs.take(input_ids, axis=1)
            hidden_proj = state @ self.recurrent
            gates = sigmoid(input_proj[:2] + hidden_proj[:2])
            candidate = np.tanh(input_proj[2] + gates[1] * hidden_proj[2])
            state = prev_state + gates[0] * (candidate - prev_state)
            yield input_ids, prev_state, hidden_proj, gates, candidate, state


def _bidirectional_indices(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Return each step's row indices into ``inputs``, with shape (time, direction, window)."""
    return np.stack([forward, backward[::-1] + _VOCAB_SIZE], axis=1)


def _scatter_add(table: np.ndarray, indices: np.ndarray, values: np.ndarray) -> None:
    """Apply ``table[:, indices] += values``, accumulating duplicate indices. Flat indices use NumPy's fast path."""
    flat_indices = np.arange(table.size).reshape(table.shape).take(indices, axis=1)
    np.add.at(table.reshape(-1), flat_indices.ravel(), values.ravel())
