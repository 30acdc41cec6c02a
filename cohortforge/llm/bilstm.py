"""A bidirectional LSTM for binary sequence labelling.

A batch consists of a matrix of concatenated sequences and their lengths. No padding is used: sequences are sorted by
descending length, and each time step processes only those that are still active.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from cohortforge.llm.batches import lengths_to_offsets
from cohortforge.llm.learning import Parameters, random_weights, sigmoid

# Indexes the leading axis, which stacks the forward and backward directions so they are computed together.
_DIRECTION_INDICES = np.arange(2)[:, None]


def _steps(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward input row indices for each time step."""
    order = np.argsort(-lengths, kind="stable")
    offsets = lengths_to_offsets(lengths)
    start_rows = np.stack([offsets[:-1][order], offsets[1:][order] - 1])
    strides = np.array([[1], [-1]])
    for step, num_active in enumerate(
        np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    ):
        yield start_rows[:, :num_active] + step * strides


@dataclass
class BidirectionalLstm:
    parameters: Parameters

    @classmethod
    def untrained(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> BidirectionalLstm:
        """Initialise random weights with a forget gate bias of 1. Gate order is input, forget, output, candidate."""
        return cls(
            {
                "input": random_weights(
                    rng, 2, input_size, 4 * hidden_size, fan_in=input_size
                ),
                "recurrent": random_weights(
                    rng, 2, hidden_size, 4 * hidden_size, fan_in=4 * hidden_size
                ),
                "bias": np.tile(
                    np.repeat(np.float32([0, 1, 0, 0]), hidden_size), (2, 1, 1)
                ),
                "output": random_weights(
                    rng, 2, hidden_size, 1, fan_in=2 * hidden_size
                ),
                "direct": np.zeros(input_size, np.float32),
            }
        )

    def _read(
        self, inputs: np.ndarray, lengths: np.ndarray, cache: list | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        weights = self.parameters
        hidden_size = weights["recurrent"].shape[1]
        input_proj = inputs @ weights["input"] + weights["bias"]
        states = np.empty((2, len(inputs), hidden_size), input_proj.dtype)
        state = cell = np.zeros((2, len(lengths), hidden_size), input_proj.dtype)
        for rows in _steps(lengths):
            prev_state = state[:, : rows.shape[1]]
            prev_cell = cell[:, : rows.shape[1]]
            preactivation = (
                input_proj[_DIRECTION_INDICES, rows] + prev_state @ weights["recurrent"]
            )
            candidate, gates = np.tanh(preactivation[..., -hidden_size:]), sigmoid(
                preactivation
            )
            in_gate, forget_gate, out_gate = (
                gates[..., i * hidden_size : (i + 1) * hidden_size] for i in range(3)
            )
            cell = forget_gate * prev_cell + in_gate * candidate
            tanh_cell = np.tanh(cell)
            states[_DIRECTION_INDICES, rows] = state = out_gate * tanh_cell
            if cache is not None:
                cache.append(
                    (
                        rows,
                        prev_state,
                        prev_cell,
                        in_gate,
                        forget_gate,
                        out_gate,
                        candidate,
                        tanh_cell,
                    )
                )
        return (states @ weights["output"]).sum(axis=(0, 2)) + inputs @ weights[
            "direct"
        ], states

    def logits(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return one logit per input row. Values above zero predict the positive class."""
        return self._read(inputs, lengths)[0]

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Parameters]:
        """Compute the mean cross-entropy loss and its gradients using full backpropagation through time."""
        weights, cache = self.parameters, []
        logits, states = self._read(inputs, lengths, cache)
        loss = np.logaddexp(0, np.where(labels, -logits, logits)).mean()
        logit_grads = (sigmoid(logits) - labels) / len(labels)
        state_grads = logit_grads[:, None] * weights["output"].mT

        gate_grads = np.empty((2, len(inputs), weights["bias"].shape[2]), states.dtype)
        prev_states = np.empty_like(states)
        d_state_next, d_cell_next = np.zeros(
            (2, 2, len(lengths), states.shape[2]), states.dtype
        )
        for (
            rows,
            prev_state,
            prev_cell,
            in_gate,
            forget_gate,
            out_gate,
            candidate,
            tanh_cell,
        ) in reversed(cache):
            active = np.s_[:, : rows.shape[1]]
            d_state = d_state_next[active] + state_grads[_DIRECTION_INDICES, rows]
            d_cell = d_cell_next[active] + d_state * out_gate * (
                1 - tanh_cell * tanh_cell
            )
            d_gates = (
                d_cell * candidate * in_gate * (1 - in_gate),
                d_cell * prev_cell * forget_gate * (1 - forget_gate),
                d_state * tanh_cell * out_gate * (1 - out_gate),
                d_cell * in_gate * (1 - candidate * candidate),
            )
            gate_grads[_DIRECTION_INDICES, rows] = d_preactivation = np.concatenate(
                d_gates, axis=2
            )
            prev_states[_DIRECTION_INDICES, rows] = prev_state
            d_state_next[active], d_cell_next[active] = (
                d_preactivation @ weights["recurrent"].mT,
                d_cell * forget_gate,
            )
        return loss, {
            "input": inputs.T @ gate_grads,
            "recurrent": prev_states.mT @ gate_grads,
            "bias": gate_grads.sum(axis=1, keepdims=True),
            "output": states.mT @ logit_grads[:, None],
            "direct": logit_grads @ inputs,
        }
