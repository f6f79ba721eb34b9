"""Exact k-nearest-neighbour search between two large tables, without a cross join.

1. Queries are deduplicated and labelled rows are capped at k per point, so duplicates add no search cost.
2. A k-d tree built on a sample of the labelled (reference) points partitions space into balanced cells.
3. A query's distance to its k-th nearest sampled point is an upper bound on the distance to its true
   k-th neighbour, so the query is routed only to the cells within that radius.
4. Each cell computes a local top k for its queries, and the partial results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldsmith.batches import from_ragged, to_matrix
from foldsmith.operators.joins import Lookup, left_join_lookups
from foldsmith.session import run_concurrently
from foldsmith.settings import POINTS_PER_CELL
from foldsmith.workspace import (
    MaterializedFrame,
    materialize,
    ensure_min_parallelism,
    materialize_with_size,
)

MAX_CELLS = 16_384
SAMPLES_PER_CELL = 64
LEAF_SIZE = 128
QUERIES_PER_BLOCK = 2_048
NEIGHBOURS_TYPE = "array<struct<squared_distance: double, id: long, label: int>>"


class KDTree:
    """A k-d tree with median splits, whose leaves partition the entire space."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.points = points
        self.order = np.arange(len(points))
        self.root = self._cut(0, len(points), leaf_size)

    def _cut(self, start: int, end: int, leaf_size: int) -> slice | tuple:
        """Build a subtree. A leaf is a slice of `order`; an internal node is (axis, threshold, left, right)."""
        indices = self.order[start:end]
        extent = np.ptp(self.points[indices], axis=0)
        if len(indices) <= leaf_size or not extent.any():
            return slice(start, end)
        axis = extent.argmax()
        values = self.points[indices, axis]
        threshold = min(np.median(values), values[values < values.max()].max())
        is_left = values <= threshold
        self.order[start:end] = np.concatenate([indices[is_left], indices[~is_left]])
        middle = start + int(is_left.sum())
        return (
            axis,
            threshold,
            self._cut(start, middle, leaf_size),
            self._cut(middle, end, leaf_size),
        )

    def reached(
        self, queries: np.ndarray, sq_radii: np.ndarray | None
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each visited leaf with the indices of the queries in it or within squared distance `sq_radii`."""
        stack = [(self.root, np.arange(len(queries)), np.zeros(queries.shape))]
        while stack:
            node, indices, sq_offsets = stack.pop()
            if isinstance(node, slice):
                yield node, indices
                continue
            axis, threshold, *children = node
            offset = queries[indices, axis] - threshold
            for child, inside in zip(children, (offset <= 0, offset > 0)):
                child_sq_offsets = sq_offsets.copy()
                child_sq_offsets[~inside, axis] = offset[~inside] ** 2
                is_near = (
                    inside
                    if sq_radii is None
                    else child_sq_offsets.sum(axis=1) * (1 - 1e-9) <= sq_radii[indices]
                )
                if is_near.any():
                    stack.append((child, indices[is_near], child_sq_offsets[is_near]))

    def squared_distances(self, queries: np.ndarray, point_slice: slice) -> np.ndarray:
        points = self.points[self.order[point_slice]]
        return sum(
            np.subtract.outer(queries[:, axis], points[:, axis]) ** 2
            for axis in range(points.shape[1])
        )

    def reach(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return a squared search radius per query that covers at least `k` points; infinite if there are fewer."""
        sq_radii = np.full(len(queries), np.inf)
        if len(self.points) >= k:
            for leaf, indices in self.reached(queries, None):
                distances = self.squared_distances(
                    queries[indices], slice(max(leaf.start - k, 0), leaf.stop + k)
                )
                sq_radii[indices] = np.partition(distances, k - 1, axis=1)[:, k - 1]
        return sq_radii


def _knn_in_cell(k: int, queries: pa.Table, references: pa.Table) -> pa.Table:
    """Find each query's `k` nearest reference points in one cell, processing queries in blocks to limit memory."""
    tree = (
        KDTree(to_matrix(references["point"]), LEAF_SIZE)
        if len(queries) and len(references)
        else None
    )
    blocks = (
        queries.slice(start, QUERIES_PER_BLOCK)
        for start in range(0, len(queries) or 1, QUERIES_PER_BLOCK)
    )
    return pa.concat_tables(
        _knn_for_block(k, block, references, tree) for block in blocks
    )


def _knn_for_block(
    k: int, queries: pa.Table, references: pa.Table, tree: KDTree | None
) -> pa.Table:
    candidates = [np.empty(0, dtype) for dtype in (np.int64, np.int64, np.float64)]
    if tree:
        points = to_matrix(queries["point"])
        sq_radii = tree.reach(points, k)
        leaf_candidates = []
        for leaf, indices in tree.reached(points, sq_radii):
            distances = tree.squared_distances(points[indices], leaf)
            if distances.shape[1] >= k:
                sq_radii[indices] = np.minimum(
                    sq_radii[indices], np.partition(distances, k - 1, axis=1)[:, k - 1]
                )
            query_idx, ref_idx = np.nonzero(distances <= sq_radii[indices, None])
            leaf_candidates.append(
                (
                    indices[query_idx],
                    tree.order[leaf][ref_idx],
                    distances[query_idx, ref_idx],
                )
            )
        candidates = [np.concatenate(part) for part in zip(*leaf_candidates)]
    query_idx, ref_idx, distance = candidates
    ids = references["id"].to_numpy()[ref_idx]
    labels = references["label"].to_numpy()[ref_idx]
    ranked = np.lexsort((ids, distance, query_idx))
    top_k = ranked[
        np.arange(len(ranked)) - np.searchsorted(query_idx[ranked], query_idx[ranked])
        < k
    ]
    flat_neighbours = pa.StructArray.from_arrays(
        [distance[top_k], ids[top_k], labels[top_k]],
        ["squared_distance", "id", "label"],
    )
    neighbours = from_ragged(
        flat_neighbours, np.bincount(query_idx[top_k], minlength=len(queries))
    )
    return pa.table(
        {
            "point": queries["point"].cast(pa.list_(pa.float64())),
            "neighbours": neighbours,
        }
    )


def _assign_cells(df: DataFrame, tree: KDTree, k: int | None) -> DataFrame:
    """Append each point's `cell`. If `k` is set, emit one row per cell that may contain one of its neighbours."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["point"])
            leaves, indices_per_leaf = zip(
                *tree.reached(points, tree.reach(points, k) if k else None)
            )
            cell_ids = np.repeat(
                [leaf.start for leaf in leaves],
                [len(indices) for indices in indices_per_leaf],
            )
            yield batch.take(np.concatenate(indices_per_leaf)).append_column(
                "cell", pa.array(cell_ids)
            )

    return df.mapInArrow(assign_batches, f"{df.schema.toDDL()}, cell long")


def _partition_space(references: MaterializedFrame, cell_size: int) -> KDTree | None:
    """Build a k-d tree of cells from sampled reference points, or return `None` if all points fit in one task."""
    sample_size = (
        min(math.ceil(references.n_rows / cell_size), MAX_CELLS) * SAMPLES_PER_CELL
    )
    if sample_size <= SAMPLES_PER_CELL:
        return None
    sample = references.sample(sample_size).select("point").toArrow()
    return KDTree(to_matrix(sample["point"]), min(SAMPLES_PER_CELL, cell_size))


def nearest_neighbours(
    queries: DataFrame, labelled: DataFrame, key: str, label: str, k: int = 3
) -> DataFrame:
    """Append each query's `k` nearest labelled rows by Euclidean distance, breaking ties by lowest key.

    Both tables must have an array of finite doubles named `point`, and `key` must be an integer. The
    `neighbours` column lists `squared_distance`, `id` and `label`. The result is empty if `labelled` is empty.
    """
    cell_size = POINTS_PER_CELL.get(queries.sparkSession)
    # Only the k lowest keys at a point can be selected as neighbours. Spark also applies the limit before
    # the shuffle, so a heavily duplicated point doesn't cause skew. The hash speeds up the sort.
    references = labelled.select(
        "point",
        F.col(key).cast("long").alias("id"),
        F.col(label).cast("int").alias("label"),
    )
    row_number = F.row_number().over(
        Window.partitionBy(F.xxhash64("point"), "point").orderBy("id")
    )
    references, query_points = run_concurrently(
        queries.sparkSession,
        lambda: materialize_with_size(
            references.withColumn("copy", row_number)
            .filter(F.col("copy") <= k)
            .drop("copy")
        ),
        # The alias avoids ambiguous column references when both sides come from the same table.
        lambda: materialize_with_size(
            queries.select(F.col("point").alias("point")).distinct()
        ),
    )

    if tree := _partition_space(references, cell_size):
        ref_cells = _assign_cells(references.rows, tree, None)
        query_cells = materialize(
            _assign_cells(ensure_min_parallelism(query_points.rows), tree, k)
        )
        skewed_cells = dict(
            query_cells.groupBy("cell")
            .count()
            .filter(F.col("count") > cell_size)
            .collect()
        )
    else:
        ref_cells, query_cells = (
            frame.rows.withColumn("cell", F.lit(0))
            for frame in (references, query_points)
        )
        skewed_cells = {0: query_points.n_rows}

    # Salt the queries of skewed cells and replicate those cells' reference points to every salt.
    map_entries = ", ".join(
        f"{cell}, {n_queries // cell_size + 1}"
        for cell, n_queries in skewed_cells.items()
    )
    n_salts_sql = f"coalesce(map({map_entries})[int(cell)], 1)" if skewed_cells else "1"
    query_cells = query_cells.selectExpr(
        "cell", f"pmod(xxhash64(point), {n_salts_sql}) AS lane", "point"
    )
    ref_cells = ref_cells.selectExpr(
        "*", f"explode(sequence(0L, {n_salts_sql} - 1)) AS lane"
    )

    def find_cell_neighbours(
        cell_queries: pa.Table, cell_references: pa.Table
    ) -> pa.Table:
        return _knn_in_cell(k, cell_queries, cell_references)

    candidates = (
        query_cells.groupBy("cell", "lane")
        .cogroup(ref_cells.groupBy("cell", "lane"))
        .applyInArrow(
            find_cell_neighbours, f"point array<double>, neighbours {NEIGHBOURS_TYPE}"
        )
    )
    if tree:
        top_k = F.slice(F.sort_array(F.flatten(F.collect_list("neighbours"))), 1, k)
        candidates = candidates.groupBy("point").agg(top_k.alias("neighbours"))
    return left_join_lookups(queries, Lookup.of(candidates, ["point"])).filter(
        F.array_size("neighbours") > 0
    )


def RANGE_COLUMN(neighbours: str = "neighbours") -> Column:
    """Return the majority vote: 1 if more than half of the neighbours have label 1, otherwise 0."""
    n_positive = F.size(F.filter(neighbours, lambda neighbour: neighbour["label"] == 1))
    return (2 * n_positive > F.size(neighbours)).cast("int")
