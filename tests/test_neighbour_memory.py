"""Tests for the memory usage of the nearest-neighbour search within a single cell."""

import tracemalloc

import numpy as np
import pyarrow as pa

from foldsmith.batches import from_matrix
from foldsmith.operators.neighbours import _knn_in_cell


def test_peak_memory_grows_sublinearly_with_query_count():
    rng = np.random.default_rng(3)
    points = rng.integers(0, 2, (600, 20)).astype(float)
    reference_table = pa.table(
        {
            "point": from_matrix(points),
            "id": np.arange(600),
            "label": np.zeros(600, np.int32),
        }
    )

    def measure_peak_memory(n_queries):
        queries = rng.integers(0, 2, (n_queries, 20)).astype(float)
        tracemalloc.start()
        try:
            actual = _knn_in_cell(
                3, pa.table({"point": from_matrix(queries)}), reference_table
            )
            _, peak_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        expected_ids = np.argsort(
            ((points - queries[-1]) ** 2).sum(axis=1), kind="stable"
        )[:3]
        assert [
            neighbour["id"] for neighbour in actual["neighbours"][n_queries - 1].as_py()
        ] == expected_ids.tolist()
        return peak_bytes

    assert measure_peak_memory(12_000) < 2 * measure_peak_memory(2_000)
