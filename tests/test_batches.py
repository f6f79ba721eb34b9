"""Tests for summing arrays across partitions."""

import tracemalloc

import numpy as np
import pyarrow as pa

from foldsmith.batches import FAN_IN, _concat_slice_totals, sum_large_arrays


def test_sum_large_arrays_collects_only_final_sum_to_driver(
    spark, cluster_sized, monkeypatch
):
    df, collected = spark.range(0, 60, 1, 6), []
    original_collect = type(df).collect
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda self: collected.extend(original_collect(self)) or collected,
    )
    total = sum_large_arrays(
        df, lambda batches: sum(map(len, batches)) * np.arange(70_000), 70_000
    )
    np.testing.assert_array_equal(total, 60 * np.arange(70_000))
    assert sum(len(row.total) for row in collected) == total.nbytes


def test_merging_partial_sums_uses_bounded_memory():
    positions = list(reversed(range(FAN_IN)))
    partial_sums = pa.table(
        {
            "place": positions,
            "total": [np.full(100_000, float(pos)).tobytes() for pos in positions],
        }
    )
    tracemalloc.start()
    try:
        total = _concat_slice_totals(partial_sums)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(total, np.full(100_000, sum(positions)))
    assert peak_bytes < 4 * total.nbytes
