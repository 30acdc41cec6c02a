"""Vector bin packing using the dot-product heuristic of Panigrahy et al. (2011)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class SequenceLimits(NamedTuple):
    """Capacity limits for one training sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


class Segment(NamedTuple):
    """A span of ``length`` tokens at offset ``start`` in an example. The last ``loss_tokens`` count toward the loss."""

    example: int
    start: int
    length: int
    loss_tokens: int

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple[Segment, Segment]:
        """Split into the longest prefix within both limits and the remainder."""
        masked_tokens = self.length - self.loss_tokens
        length = min(self.length, max_tokens, masked_tokens + max_loss_tokens)
        loss_tokens = max(length - masked_tokens, 0)
        remainder = Segment(
            self.example,
            self.start + length,
            self.length - length,
            self.loss_tokens - loss_tokens,
        )
        return Segment(self.example, self.start, length, loss_tokens), remainder


def pack(
    lengths: np.ndarray,
    loss_token_counts: np.ndarray,
    limits: SequenceLimits,
    max_padding: int | None,
) -> Iterator[list[Segment]]:
    """Pack examples into sequences, one sequence at a time, given their token and loss-token counts.

    A segment's demand vector is (tokens, 1 segment, loss tokens). Each step picks, among the segments that fit, the one
    whose demand has the largest dot product with the remaining capacity; each dimension is weighted by the number of
    sequences its total demand would fill. Ties go to the earlier segment. An example is split if it exceeds a limit on
    its own, or if no segment fits and more than ``max_padding`` tokens would be left unused.
    """
    segments = []
    for example_idx, (length, loss_tokens) in enumerate(
        zip(lengths.tolist(), loss_token_counts.tolist())
    ):
        remainder = Segment(example_idx, 0, length, loss_tokens)
        while remainder.length:
            segment, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            if segment.length == limits.tokens:
                yield [segment]
            else:
                segments.append(segment)

    capacity = np.array(limits, np.float64)
    demands = (
        np.array(
            [(segment.length, 1, segment.loss_tokens) for segment in segments],
            np.float64,
        )
        .reshape(-1, 3)
        .T.copy()
    )
    weights = demands.sum(axis=1) / capacity**3
    pending = np.ones(len(segments), bool)
    while pending.any():
        free_capacity, sequence = capacity.copy(), []
        while free_capacity[0] and free_capacity[1]:
            scores = (weights * free_capacity) @ demands * pending
            fits = (
                pending
                & (demands[0] <= free_capacity[0])
                & (demands[2] <= free_capacity[2])
            )
            best = np.argmax(scores * fits)
            if not fits[best]:
                best = np.argmax(scores)
                if (
                    max_padding is None
                    or free_capacity[0] <= max_padding
                    or not free_capacity[2]
                    or not pending[best]
                ):
                    break
            segment, segments[best] = segments[best].cut(
                int(free_capacity[0]), int(free_capacity[2])
            )
            demands[:, best], pending[best] = (
                segments[best].length,
                1,
                segments[best].loss_tokens,
            ), segments[best].length
            free_capacity -= (segment.length, 1, segment.loss_tokens)
            sequence.append(segment)
        yield sequence
