"""Test sequence packing by round-tripping token ids, and the packing planner against known optima."""

import os
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from foldsmith.llm.cutting_stock import quantize_lengths, plan_patterns, price_patterns

END, PAD = 2, -1
FRAGMENTS = [*"aZé.,!'s 1\n\t ́\x1c\x00Σ中😀", "'re", "<|endoftext|>", "word"]


def test_plan_is_optimal_where_first_fit_decreasing_is_not():
    lengths = np.array([23, 26, 27, 51])
    counts = np.array([1200, 600, 600, 600])
    assert sum(n_bins for _, n_bins in plan_patterns(lengths, counts, 100)) == 900


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 64), st.integers(1, 10**10), min_size=1),
    st.integers(1, 64),
)
def test_plan_packs_every_item_exactly_once(histogram, max_classes):
    lengths, counts = quantize_lengths(histogram, max_classes)
    counts_by_class = Counter()
    for length, count in histogram.items():
        counts_by_class[np.searchsorted(lengths, length)] += count
    plan = plan_patterns(lengths, counts, 64)
    assert all(pattern @ lengths <= 64 for pattern, _ in plan)
    assert (
        dict(enumerate(sum(pattern * n_bins for pattern, n_bins in plan)))
        == counts_by_class
    )


def test_knapsack_finds_best_pattern_for_each_length():
    lengths = np.array([3, 5, 7, 11])
    prices = np.array([0.1, 0.19, -0.2, 0.43])
    feasible_patterns = [
        pattern
        for pattern in map(np.array, product(range(10), repeat=4))
        if pattern @ lengths <= 29
    ]
    best_values = [
        max(pattern @ prices for pattern in feasible_patterns if pattern[i])
        for i in range(4)
    ]
    assert prices @ price_patterns(lengths, prices, 29) == pytest.approx(best_values)
