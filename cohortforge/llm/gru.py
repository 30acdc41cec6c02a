"""A GRU language model over integer symbol ids, with a class-factored softmax.

A symbol's probability is P(class) * P(symbol | class), so a prediction needs two small softmaxes instead of one over
the full vocabulary. Documents are packed into parallel sequences (lanes), which form the trailing batch axis.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cohortforge.functions.arrays import sum_by_label
from cohortforge.llm.batches import lengths_to_offsets
from cohortforge.llm.learning import Adam, Parameters, random_weights, sigmoid

# End-of-document symbol. It resets the hidden state, which keeps documents independent of each other.
END = 0

MAX_LANES = 256
MIN_UPDATES = 48
TOKENS_PER_SCORING_WINDOW = 8192


class _ForwardCache(NamedTuple):
    """Activations cached by a window's forward pass for the backward pass. ``steps`` has one entry per time step."""

    inputs: np.ndarray
    embedded: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray

    @property
    def outputs(self) -> np.ndarray:
        """Hidden states, one row per token, with a constant 1 appended for the bias term."""
        steps, hidden_dim, lanes = self.states.shape
        rows = np.ones((steps, lanes, hidden_dim + 1), self.states.dtype)
        rows[:, :, :-1] = self.states.transpose(0, 2, 1)
        return rows.reshape(-1, hidden_dim + 1)


def _target_log_probs(
    logits: np.ndarray, targets: np.ndarray, compute_grads: bool
) -> np.ndarray:
    """Return each column's target log probability. With ``compute_grads``, ``logits`` becomes the loss gradient."""
    flat_indices = targets * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.take(flat_indices)
    exp_sums = np.exp(logits, out=logits).sum(axis=0)
    if compute_grads:
        logits *= 1 / exp_sums
        logits.reshape(-1)[flat_indices] -= 1
    return target_logits - np.log(exp_sums)


@dataclass
class GatedLanguageModel:
    """A GRU language model. Class ``c`` covers the symbol ids in ``[class_starts[c], class_starts[c + 1])``."""

    parameters: Parameters
    class_starts: np.ndarray

    @classmethod
    def from_frequencies(
        cls,
        frequencies: np.ndarray,
        num_classes: int,
        embedding: int,
        hidden: int,
        rng: np.random.Generator,
    ) -> GatedLanguageModel:
        """Initialise a model to predict the given unigram frequencies. Classes are balanced by sqrt frequency."""
        sqrt_freqs = np.sqrt(frequencies)
        bins = (
            num_classes * (np.cumsum(sqrt_freqs) - sqrt_freqs) / sqrt_freqs.sum()
        ).astype(int)
        starts = np.append(np.flatnonzero(np.diff(bins, prepend=-1)), len(bins))
        class_freqs = np.add.reduceat(frequencies, starts[:-1])

        def init_output_layer(priors: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [np.zeros((len(priors), hidden)), np.log(priors)]
            ).astype(np.float32)

        parameters = {
            "embedding": random_weights(
                rng, len(frequencies), embedding, fan_in=embedding
            ),
            "input": random_weights(rng, 3 * hidden, embedding, fan_in=embedding),
            "recurrent": random_weights(rng, 3 * hidden, hidden, fan_in=4 * hidden),
            # Spread the update gate biases so initial memory timescales range from one token to a few dozen.
            "bias": np.concatenate(
                [np.linspace(-2, 3, hidden), np.zeros(2 * hidden)]
            ).astype(np.float32)[:, None],
            "class": init_output_layer(class_freqs / class_freqs.sum()),
            "symbol": init_output_layer(
                frequencies / np.repeat(class_freqs, np.diff(starts))
            ),
        }
        return cls(parameters, starts)

    def copy(self) -> GatedLanguageModel:
        return GatedLanguageModel(
            {name: value.copy() for name, value in self.parameters.items()},
            self.class_starts,
        )

    def blank_state(self, lanes: int) -> np.ndarray:
        recurrent = self.parameters["recurrent"]
        return np.zeros((recurrent.shape[1], lanes), recurrent.dtype)

    def _forward(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        weights, hidden_dim = self.parameters, len(state)
        embedded = weights["embedding"].take(inputs, axis=0)
        state_masks = (inputs != END).astype(state.dtype)
        steps = []
        states = np.empty((len(inputs), *state.shape), state.dtype)
        for vectors, state_mask, out in zip(embedded, state_masks, states):
            prev_state = state * state_mask
            input_proj = weights["input"] @ vectors.T
            hidden_proj = weights["recurrent"] @ prev_state
            input_proj += weights["bias"]
            gates = sigmoid(input_proj[:-hidden_dim] + hidden_proj[:-hidden_dim])
            update = gates[:hidden_dim]
            reset = gates[hidden_dim:]
            candidate_proj = hidden_proj[-hidden_dim:]
            candidate = np.tanh(input_proj[-hidden_dim:] + reset * candidate_proj)
            state = np.add(candidate, update * (prev_state - candidate), out=out)
            steps.append(
                (state_mask, prev_state, update, reset, candidate_proj, candidate)
            )
        return _ForwardCache(inputs, embedded, steps, states)

    def _backward(self, cache: _ForwardCache, output_grads: np.ndarray) -> Parameters:
        """Run backpropagation through time, truncated to one window."""
        weights = self.parameters
        steps, hidden_dim, lanes = cache.states.shape
        state_grads = output_grads.reshape(steps, lanes, hidden_dim)
        gradients = {
            name: np.zeros_like(weights[name]) for name in ("input", "recurrent")
        }
        gate_grads, bias_grads = np.zeros(
            (2, 3 * hidden_dim, lanes), output_grads.dtype
        )
        embedded_grads = np.empty(
            (cache.embedded.shape[2], steps, lanes), output_grads.dtype
        )
        hidden_grad = self.blank_state(lanes)
        for step in reversed(range(steps)):
            state_mask, prev_state, update, reset, candidate_proj, candidate = (
                cache.steps[step]
            )
            hidden_grad += state_grads[step].T
            carry_grad = hidden_grad * update
            hidden_grad -= carry_grad
            np.multiply(
                hidden_grad, cache.states[step] - candidate, out=gate_grads[:hidden_dim]
            )
            np.multiply(
                hidden_grad, 1 - candidate * candidate, out=gate_grads[-hidden_dim:]
            )
            candidate_proj_grad = gate_grads[-hidden_dim:] * reset
            np.multiply(
                candidate_proj_grad * candidate_proj,
                1 - reset,
                out=gate_grads[hidden_dim:-hidden_dim],
            )
            bias_grads += gate_grads
            gradients["input"] += gate_grads @ cache.embedded[step]
            embedded_grads[:, step] = weights["input"].T @ gate_grads
            gate_grads[-hidden_dim:] = candidate_proj_grad
            gradients["recurrent"] += gate_grads @ prev_state.T
            hidden_grad = (
                carry_grad + weights["recurrent"].T @ gate_grads
            ) * state_mask
        token_grads = embedded_grads.reshape(len(embedded_grads), -1).T
        embedding_grad = sum_by_label(
            cache.inputs.ravel(), token_grads, len(weights["embedding"])
        )
        return gradients | {
            "bias": bias_grads.sum(axis=1, keepdims=True),
            "embedding": embedding_grad,
        }

    def _predict(
        self,
        outputs: np.ndarray,
        targets: np.ndarray,
        gradients: Parameters | None = None,
    ) -> np.ndarray:
        """Return each target's log probability. If given, ``gradients`` is filled with gradients of the summed loss."""
        weights = self.parameters
        starts = self.class_starts
        training = gradients is not None
        classes = np.repeat(np.arange(len(starts) - 1), np.diff(starts)).take(targets)
        class_grads = weights["class"] @ outputs.T
        class_log_probs = _target_log_probs(class_grads, classes, training)

        order = np.argsort(classes.astype(np.uint16), kind="stable")
        sorted_outputs = outputs.take(order, axis=0)
        local_targets = (targets - starts.take(classes)).take(order)
        symbol_log_probs = np.zeros_like(class_log_probs)
        sorted_grads = np.zeros_like(sorted_outputs)
        symbol_grad = np.zeros_like(weights["symbol"]) if training else None
        for (low, high), (start, stop) in zip(
            pairwise(starts), pairwise(lengths_to_offsets(np.bincount(classes)))
        ):
            if stop > start and high - low > 1:
                layer = weights["symbol"][low:high]
                rows = sorted_outputs[start:stop]
                logit_grads = layer @ rows.T
                symbol_log_probs[start:stop] = _target_log_probs(
                    logit_grads, local_targets[start:stop], training
                )
                if training:
                    symbol_grad[low:high], sorted_grads[start:stop] = (
                        logit_grads @ rows,
                        logit_grads.T @ layer,
                    )

        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        if training:
            output_grads = class_grads.T @ weights["class"] + sorted_grads.take(
                inverse_order, axis=0
            )
            gradients.update(
                {
                    "class": class_grads @ outputs,
                    "symbol": symbol_grad,
                    "outputs": output_grads,
                }
            )
        return class_log_probs + symbol_log_probs.take(inverse_order)

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, Parameters, np.ndarray]:
        """Return a window's mean loss, its gradients, and the initial hidden state for the next window."""
        cache, grad_sums = self._forward(inputs, state), {}
        loss = -self._predict(cache.outputs, targets.ravel(), grad_sums).mean()
        grad_sums |= self._backward(cache, grad_sums.pop("outputs")[:, :-1])
        return (
            loss,
            {name: value / targets.size for name, value in grad_sums.items()},
            cache.states[-1],
        )

    def learn(
        self,
        symbols: np.ndarray,
        window_size: int,
        optimiser: Adam,
        learning_rate: float,
    ) -> None:
        """Train for one epoch on concatenated documents using truncated backpropagation through time.

        The stream is split into equal-length lanes; the last is padded by wrapping around to the start of the stream.
        """
        lanes = int(np.clip(len(symbols) // (window_size * MIN_UPDATES), 1, MAX_LANES))
        state = self.blank_state(lanes)
        for _, inputs, targets in _iter_windows(
            np.resize(symbols, (lanes, -(-len(symbols) // lanes))), window_size
        ):
            _, gradients, state = self.gradients(inputs, targets, state)
            optimiser.step(gradients, learning_rate)

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each document's log-likelihood (natural log), carrying the hidden state across the whole document."""
        spans, shape = _assign_lanes(np.diff(offsets))
        packed = np.full(shape, END, symbols.dtype)
        log_probs = np.empty(shape, np.float32)
        for span, (start, stop) in zip(spans, pairwise(offsets)):
            packed[span] = symbols[start:stop]
        state = self.blank_state(len(packed))
        for columns, inputs, targets in _iter_windows(
            packed, max(TOKENS_PER_SCORING_WINDOW // len(packed), 1)
        ):
            cache = self._forward(inputs, state)
            log_probs[:, columns] = (
                self._predict(cache.outputs, targets.ravel()).reshape(targets.shape).T
            )
            state = cache.states[-1]
        return np.array([log_probs[span].sum(dtype=np.float64) for span in spans])


def _iter_windows(
    packed: np.ndarray, steps: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the column slice and the time-major inputs and targets for each consecutive window."""
    prev_symbols = np.full((1, len(packed)), END)
    for start in range(0, packed.shape[1], steps):
        targets = np.ascontiguousarray(packed[:, start : start + steps].T, np.int64)
        yield slice(start, start + steps), np.concatenate(
            [prev_symbols, targets[:-1]]
        ), targets
        prev_symbols = targets[-1:]


def _assign_lanes(
    lengths: np.ndarray,
) -> tuple[list[tuple[int, slice]], tuple[int, int]]:
    """Assign documents, longest first, to the least-loaded lane. Return (lane, columns) spans and the packed shape."""
    lanes = int(np.clip(lengths.sum() // lengths.max(), 1, MAX_LANES))
    loads = [(0, lane) for lane in range(lanes)]
    spans = [None] * len(lengths)
    for doc_index in np.argsort(-lengths, kind="stable"):
        load, lane = loads[0]
        spans[doc_index] = (lane, slice(load, load + lengths[doc_index]))
        heapq.heapreplace(loads, (load + int(lengths[doc_index]), lane))
    return spans, (lanes, max(loads)[0])
