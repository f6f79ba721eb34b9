"""Plan sequence packing from a length histogram using column generation (Gilmore and Gomory, 1961).

A pattern specifies how many pieces of each length are packed into one sequence. The linear program (LP)
chooses how often to use each pattern so that all pieces fit in the fewest sequences. Its dual prices give
each piece a value, and a knapsack subproblem finds patterns whose value exceeds their cost of one sequence.
The problem size depends only on the sequence length, not on the corpus size.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

# The LP is considered solved once its objective is within this relative gap of the lower bound.
OPTIMALITY_GAP = 1e-3
EPSILON = 1e-9


def quantize_lengths(
    histogram: Mapping[int, int], max_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Round lengths up to at most `max_classes` values, keeping padding low. Return the values and their counts."""
    lengths = np.array(sorted(histogram), np.int64)
    counts = np.array([histogram[length] for length in lengths], np.int64)
    while len(lengths) > max_classes:
        merge_index = np.argmin(counts[:-1] * np.diff(lengths))
        counts[merge_index + 1] += counts[merge_index]
        lengths, counts = np.delete(lengths, merge_index), np.delete(
            counts, merge_index
        )
    return lengths, counts


def price_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each length, one per column. `lengths` must be ascending."""
    best_value = np.zeros(capacity + 1)
    last_piece = np.full(capacity + 1, -1)
    for piece, (size, price) in enumerate(zip(lengths.tolist(), prices.tolist())):
        improves_value = price > best_value[size] + EPSILON
        # Binary decomposition: adding 1, 2, 4, ... copies in turn covers every possible count.
        while improves_value and size <= capacity:
            candidate_value = best_value[:-size] + price
            last_piece[size:][candidate_value > best_value[size:]] = piece
            np.maximum(best_value[size:], candidate_value, out=best_value[size:])
            size, price = 2 * size, 2 * price
    patterns = np.eye(len(lengths))
    free_space = capacity - lengths
    while len(open_patterns := np.flatnonzero(last_piece[free_space] >= 0)):
        pieces = last_piece[free_space[open_patterns]]
        patterns[pieces, open_patterns] += 1
        free_space[open_patterns] -= lengths[pieces]
    return patterns


def solve_relaxation(
    lengths: np.ndarray, counts: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation by the revised simplex method. Return patterns as columns and their fractional usage."""
    basis = np.diag(capacity // lengths).astype(float)
    inverse = np.diag(1 / basis.diagonal())
    # Perturb the demands slightly to prevent cycling among degenerate bases.
    demands = counts + np.random.default_rng(0).uniform(1e-6, 2e-6, len(counts))
    usage = inverse @ demands
    lower_bound = demands @ lengths / capacity
    while True:
        dual_prices = inverse.sum(axis=0)
        candidates = price_patterns(lengths, dual_prices, capacity)
        best_gain = np.max(dual_prices @ candidates) - 1
        lower_bound = max(lower_bound, usage.sum() / (1 + best_gain))
        if usage.sum() <= lower_bound * (1 + OPTIMALITY_GAP):
            return basis.astype(np.int64), usage
        while (gains := inverse.sum(axis=0) @ candidates - 1).max() > best_gain / 8:
            entering = candidates[:, gains.argmax()]
            direction = inverse @ entering
            ratios = np.where(
                direction > EPSILON, usage / np.maximum(direction, EPSILON), np.inf
            )
            leaving = ratios.argmin()
            pivot_row = inverse[leaving] / direction[leaving]
            inverse -= np.outer(direction, pivot_row)
            usage = np.maximum(usage - ratios[leaving] * direction, 0)
            basis[:, leaving], inverse[leaving], usage[leaving] = (
                entering,
                pivot_row,
                ratios[leaving],
            )


def plan_patterns(
    lengths: np.ndarray, counts: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, repeat count) pairs that pack exactly `counts` pieces. `lengths` must be ascending.

    The LP solution is rounded down, which leaves less than one sequence per length. The remaining
    pieces are packed greedily, longest first.
    """
    if not len(lengths):
        return []
    patterns, usage = solve_relaxation(lengths, counts, capacity)
    plan, remaining = [], counts.copy()

    def add_pattern(pattern: np.ndarray, max_repeats: float) -> None:
        if (
            n_repeats := int(
                min(max_repeats, *remaining[pattern > 0] // pattern[pattern > 0])
            )
        ) > 0:
            plan.append((pattern, n_repeats))
            remaining[:] -= n_repeats * pattern

    for pattern, max_repeats in zip(patterns.T, usage):
        add_pattern(pattern, max_repeats + 1e-4)
    while remaining.any():
        pattern, free_space = np.zeros_like(remaining), capacity
        for piece in np.flatnonzero(remaining)[::-1]:
            pattern[piece] = min(remaining[piece], free_space // lengths[piece])
            free_space -= pattern[piece] * lengths[piece]
        add_pattern(pattern, np.inf)
    return plan
