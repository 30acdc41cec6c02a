"""Select how many documents of each length to sample to meet a word budget."""

from __future__ import annotations

import numpy as np

# Number of words of the budget reserved for the exact knapsack solver. This bounds the size of its DP table.
RESERVE = 1 << 15


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many of the ``counts`` documents of each positive length to select for a total close to ``budget``.

    Most of the budget is allocated proportionally across lengths, to avoid bias towards short or long documents.
    A bounded knapsack over the remaining documents then finds the subset closest to the remaining budget.
    """
    selected = _allocate_proportionally(lengths, counts, max(budget - RESERVE, 0))
    return selected + closest_subset(
        lengths, counts - selected, budget - int(selected @ lengths), rng
    )


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select the same fraction of each length within ``budget``, carrying rounding remainders to shorter lengths."""
    selected = np.zeros_like(counts)
    total_words = int(counts @ lengths)
    cumulative_words = allocated_words = 0
    for index in np.argsort(-lengths):
        length = int(lengths[index])
        count = int(counts[index])
        cumulative_words += length * count
        selected[index] = min(
            count,
            (budget * cumulative_words // total_words - allocated_words) // length,
        )
        allocated_words += length * int(selected[index])
    return selected


def closest_subset(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the document counts, capped at ``counts``, whose total is closest to ``budget`` (the lower one on ties).

    Binary splitting groups the documents of each length into bundles of 1, 2, 4, ..., which can form any count. The DP
    table stores the first bundle to reach each total. Totals above twice the budget are worse than selecting nothing.
    """
    table_size = 2 * budget + 1
    bundles = []
    for index in rng.permutation(len(lengths)):
        remaining = min(int(counts[index]), (table_size - 1) // int(lengths[index]))
        size = 1
        while remaining:
            bundles.append((index, min(size, remaining)))
            remaining = remaining - min(size, remaining)
            size = 2 * size

    reachable = np.zeros(table_size, bool)
    backpointers = np.zeros(table_size, np.int32)
    reachable[0] = True
    for bundle_id, (index, size) in enumerate(bundles):
        if reachable[budget]:
            break
        weight = size * lengths[index]
        new_totals = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_totals], backpointers[new_totals] = True, bundle_id

    totals = np.flatnonzero(reachable)
    total = totals[np.argmin(np.abs(totals - budget))]
    selected = np.zeros_like(counts)
    while total:
        index, size = bundles[backpointers[total]]
        selected[index] += size
        total -= size * lengths[index]
    return selected
