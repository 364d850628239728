"""A bidirectional GRU (Cho et al. 2014) byte classifier, with backpropagation through time.

Both directions are computed together in one stacked array, the second over the reversed bytes. In
the shapes below, T is the window length, B the batch size, H the hidden units per direction and C
the number of classes. The three gates are, in order, update, reset and candidate.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_N_BYTES = 256


class ByteGru(NamedTuple):
    """GRU weights. Each row of ``inputs`` is a byte's input projection, including the gate bias."""

    inputs: np.ndarray  # (gate, direction * 256 + byte, H)
    recurrent: np.ndarray  # (gate, direction, H, H)
    output: np.ndarray  # (direction, C, H)
    bias: np.ndarray  # (C, 1)

    @classmethod
    def random(cls, units: int, n_classes: int, rng: np.random.Generator) -> ByteGru:
        """Initialize random weights, biasing the update gates toward keeping the previous state."""
        inputs = rng.normal(0, 0.1, (3, 2 * _N_BYTES, units))
        inputs[0] += np.linspace(-1, 2, units)
        recurrent = rng.normal(0, units**-0.5, (3, 2, units, units))
        output = rng.normal(0, units**-0.5, (2, n_classes, units))
        params = (inputs, recurrent, output, np.zeros((n_classes, 1)))
        return cls(*(param.astype(np.float32) for param in params))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return per-position class probabilities (T, C, B) for byte windows (B, T)."""
        return self._softmax(self._states(_input_indices(windows))[1:])

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> tuple[float, ByteGru]:
        """Return the cross-entropy loss and its gradients, with per-position ``weights`` (T, B)."""
        input_ids, tape = _input_indices(windows), []
        states = self._states(input_ids, tape)
        d_logits = self._softmax(states[1:])
        target_index = (slice(None), labels, np.arange(len(labels)))
        loss = -float(
            (weights * np.log(np.maximum(d_logits[target_index], 1e-30))).sum()
        )
        d_logits[target_index] -= 1
        d_logits *= weights[:, None]
        d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)

        d_inputs, d_hidden_proj = self._unroll(
            d_direction_logits.mT @ self.output, states, tape
        )
        units = self.inputs.shape[2]
        flat_indices = (input_ids[..., None] * units + np.arange(units)).ravel()
        d_input_weights = [
            np.bincount(flat_indices, d_gate.ravel(), self.inputs[0].size)
            for d_gate in d_inputs
        ]
        return loss, ByteGru(
            np.reshape(d_input_weights, self.inputs.shape),
            (states[:-1].mT @ d_hidden_proj).sum(axis=1),
            (d_direction_logits @ states[1:]).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        )

    def _states(self, input_ids: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Compute the hidden states (T + 1, direction, B, H), starting from a zero state.

        If ``tape`` is given, gate activations are appended to it for backpropagation.
        """
        states = np.empty(
            (len(input_ids) + 1, *input_ids.shape[1:], self.inputs.shape[2]),
            self.bias.dtype,
        )
        states[0] = 0
        for step_ids, prev_state, next_state in zip(input_ids, states, states[1:]):
            gates = self.inputs.take(step_ids, axis=1, mode="clip")
            hidden_proj = prev_state @ self.recurrent
            sigmoid_gates, (update, reset, candidate) = gates[:2], gates
            sigmoid_gates += hidden_proj[:2]
            _sigmoid_in_place(sigmoid_gates)
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            np.subtract(prev_state, candidate, out=next_state)
            next_state *= update
            next_state += candidate
            if tape is not None:
                tape.append((update, reset, candidate, hidden_proj[2]))
        return states

    def _softmax(self, states: np.ndarray) -> np.ndarray:
        direction_logits = self.output @ states.mT
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _unroll(
        self, d_states: np.ndarray, states: np.ndarray, tape: list
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time to each gate's input and hidden-state projections."""
        d_inputs = np.empty((3, *d_states.shape), d_states.dtype)
        d_hidden_proj = np.empty_like(d_inputs)
        d_carry = np.zeros_like(d_states[0])
        for step in reversed(range(len(tape))):
            update, reset, candidate, hidden_proj = tape[step]
            d_state = d_carry + d_states[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_inputs[0, step] = (
                d_state * (states[step] - candidate) * update * (1 - update)
            )
            d_inputs[1, step] = d_candidate * hidden_proj * reset * (1 - reset)
            d_inputs[2, step] = d_candidate
            d_hidden_proj[:2, step] = d_inputs[:2, step]
            d_hidden_proj[2, step] = d_candidate * reset
            d_carry = d_state * update + (
                d_hidden_proj[:, step] @ self.recurrent.mT
            ).sum(axis=0)
        return d_inputs, d_hidden_proj


class Adam:
    """Adam optimizer (Kingma and Ba 2015) that updates a network's weights in place."""

    def __init__(self, network: ByteGru):
        self.network = network
        self.moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in network
        ]
        self.steps = 0

    def step(self, gradients: ByteGru, learning_rate: float) -> None:
        """Apply ``gradients``, clipped to a global norm of 1."""
        self.steps += 1
        norm = max(1.0, sum(float((grad**2).sum()) for grad in gradients) ** 0.5)
        learning_rate *= (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for param, gradient, (exp_avg, exp_avg_sq) in zip(
            self.network, gradients, self.moments
        ):
            exp_avg += 0.1 * (gradient / norm - exp_avg)
            exp_avg_sq += 0.01 * ((gradient / norm) ** 2 - exp_avg_sq)
            param -= learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-5)


def _input_indices(windows: np.ndarray) -> np.ndarray:
    """Return the row indices into ``inputs`` for each time step, with shape (T, direction, B)."""
    forward = windows.T.astype(np.intp, order="C")
    return np.stack([forward, forward[::-1] + _N_BYTES], axis=1)


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
