"""Histogram-based regression tree training on binned examples, one level of many trees per Spark job.

Each task reads a shard (a group of partitions) and accumulates one histogram per open leaf, i.e. per leaf still
to be evaluated for a split. The histograms are shuffled by node and summed, and only each node's best split is
collected. The shard count depends on cluster size, so the shuffle doesn't grow with the number of partitions.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, groupby, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldsmith.models.binned import (
    NUM_READERS,
    BinnedExamples,
    FeatureBins,
    ExampleBatch,
    pack,
    unpack,
)
from foldsmith.operators.reshaping import union_all
from foldsmith.workspace import releasing_shuffles

# Impurity decreases below this are treated as rounding error.
MIN_GAIN = 1e-14
# Relative tolerance for comparing means, since histograms are shuffled in single precision.
PRECISION = 1e-6
# Small enough for a chunk to fit in the CPU cache.
VALUES_PER_HISTOGRAM_CHUNK = 1 << 16
# Below this feature fraction, selecting the sampled features is faster than aggregating all of them.
FEATURE_SUBSET_THRESHOLD = 0.5
# Approximate slot limit per task. A slot is one bin of one feature and takes 8 or 20 bytes.
SLOTS_PER_TASK = 1 << 23
# To avoid shuffling more slots than this per level, several tasks read each shard for different trees.
SLOTS_PER_LEVEL = 1 << 23
# Reading a partition takes about as long as building its histograms for this many trees.
TREES_PER_READ = 4
BYTES_PER_BATCH = 1 << 20
NODE_PAYLOAD_SCHEMA = "tree long, node long, content binary"


@dataclass(frozen=True)
class Tree:
    """A binary tree rooted at node 1. Node k routes values <= its threshold to node 2k, and the rest to 2k + 1.

    `splits` maps each internal node to its feature, threshold and gain, with parents before children.
    """

    splits: dict[int, tuple[int, float, float]]
    leaves: dict[int, float]

    def scaled(self, rate: float) -> Tree:
        return Tree(
            self.splits,
            {node_id: rate * value for node_id, value in self.leaves.items()},
        )

    def on_features(self, positions: Mapping[int, int]) -> Tree:
        """Return the tree with its feature indices remapped through `positions`."""
        splits = {
            node_id: (positions[feature], *rest)
            for node_id, (feature, *rest) in self.splits.items()
        }
        return Tree(splits, self.leaves)

    def gains(self, n_features: int) -> np.ndarray:
        gains = np.zeros(n_features)
        for feature, _, gain in self.splits.values():
            gains[feature] += gain
        return gains

    def rows_by_leaf(
        self, values: np.ndarray | ExampleBatch, rows: np.ndarray | None = None
    ) -> dict[int, np.ndarray]:
        node_rows = {1: np.arange(len(values)) if rows is None else rows}
        for node_id, (feature, threshold, _) in self.splits.items():
            rows = node_rows.pop(node_id)
            goes_left = values[rows, feature] <= threshold
            node_rows[2 * node_id], node_rows[2 * node_id + 1] = rows.compress(
                goes_left
            ), rows.compress(~goes_left)
        return node_rows


def leaf_sums(
    trees: Iterable[Tree], values: np.ndarray | ExampleBatch, rows: np.ndarray
) -> np.ndarray:
    """Sum each row's leaf values across `trees`. The indices in `rows` must be distinct."""
    totals = np.zeros(rows.max(initial=0) + 1)
    for tree in trees:
        for leaf, leaf_rows in tree.rows_by_leaf(values, rows).items():
            totals[leaf_rows] += tree.leaves[leaf]
    return totals[rows]


class TrainingSample(NamedTuple):
    """Row indices sampled from a batch (possibly repeated), plus targets and weights for the entire batch."""

    rows: np.ndarray
    targets: np.ndarray
    weights: np.ndarray

    def measures(self) -> list[np.ndarray]:
        """Return per-example histogram statistics, packing two into one number to accumulate both in one pass."""
        if (self.weights == 1).all() and (
            (self.targets == 0) | (self.targets == 1)
        ).all():
            return [self.targets.astype(np.uint64) << 32 | 1]
        return [
            self.targets * self.weights + 1j * self.weights,
            np.ones(len(self.targets), np.uint32),
        ]


class Split(NamedTuple):
    feature: int
    threshold: float
    gain: float
    means: list[float]
    n_rows: list[float]


class Node(NamedTuple):
    mean: float
    weight: float
    split: Split | None

    def plain(self) -> tuple:
        return self.mean, self.weight, self.split and tuple(self.split)


@dataclass(frozen=True)
class TreeSpec:
    """One tree's sampling function and hyperparameters. `feature_share` is the feature fraction sampled per split."""

    lesson: Callable[[ExampleBatch], TrainingSample]
    seeds: Sequence[int]
    max_depth: int
    feature_share: float = 1.0
    min_leaf_rows: int = 1
    min_split: int = 2
    max_leaves: float = math.inf

    @property
    def is_narrow(self) -> bool:
        return self.feature_share < FEATURE_SUBSET_THRESHOLD

    def slots_per_node(self, bins: FeatureBins) -> float:
        """Estimate the number of histogram slots a task allocates per node."""
        return bins.sizes.sum() * (self.feature_share if self.is_narrow else 1)

    def choice(
        self, bins: FeatureBins, node: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sample a node's candidate features and return their mask, bin counts and histogram offsets."""
        draws = np.random.default_rng([*self.seeds, node]).random(len(bins.edges))
        kth = max(math.ceil(round(self.feature_share * len(draws), 9)), 1) - 1
        feature_mask = draws <= np.partition(draws, kth)[kth]
        sizes = bins.sizes[feature_mask]
        return feature_mask, sizes, sizes.cumsum() - sizes

    def tree(self, nodes: Mapping[int, Node]) -> tuple[Tree, list[int]]:
        """Build a tree from the evaluated nodes, best-first by gain, and return it with its open leaves."""
        splits, leaves, n_rows, frontier = {}, {}, {}, []

        def add_leaf(node_id: int, mean: float, row_count: float) -> None:
            leaves[node_id], n_rows[node_id] = mean, row_count
            if node_id in nodes and (split := nodes[node_id].split):
                heapq.heappush(frontier, (-split.gain, node_id, split))

        add_leaf(1, nodes[1].mean if nodes else 0.0, math.inf)
        while frontier and len(leaves) < self.max_leaves:
            _, node_id, split = heapq.heappop(frontier)
            del leaves[node_id]
            splits[node_id] = (
                split.feature,
                split.threshold,
                split.gain / nodes[1].weight,
            )
            for side in (0, 1):
                add_leaf(2 * node_id + side, split.means[side], split.n_rows[side])
        min_rows = max(self.min_split, 2 * self.min_leaf_rows)
        candidates = (
            leaf for leaf in leaves if leaf not in nodes and n_rows[leaf] >= min_rows
        )
        return Tree(splits, leaves), [
            leaf for leaf in candidates if leaf < max(2**self.max_depth, 2)
        ]

    def judge(
        self, bins: FeatureBins, node: int, histograms: Iterable[np.ndarray]
    ) -> Node:
        """Merge a node's histograms and find the split that most reduces squared error, taking the first on ties."""
        feature_mask, sizes, offsets = self.choice(bins, node)
        # Weighted target sums, weights and counts. If all weights are 1, the counts are reused as weights.
        bin_stats = sum(
            histogram[[0, 1, -1]].astype(np.float64) for histogram in histograms
        )
        cumulative = bin_stats.cumsum(axis=1)
        totals = np.add.reduceat(bin_stats, offsets, axis=1)
        left = cumulative - (cumulative[:, offsets] - bin_stats[:, offsets]).repeat(
            sizes, axis=1
        )
        sums, weights, counts = np.stack(
            [left, totals.repeat(sizes, axis=1) - left], axis=1
        )
        target_sum, weight, n_rows = totals[:, 0].tolist()
        leaf = Node(target_sum / weight if weight else 0.0, weight, None)

        is_valid_split = (
            (bin_stats[2] > 0)
            & (counts.min(axis=0) >= self.min_leaf_rows)
            & (weights.min(axis=0) > 0)
        )
        candidates = np.flatnonzero(is_valid_split)
        if not len(candidates) or n_rows < self.min_split or node >= 2**self.max_depth:
            return leaf
        weights = weights.take(candidates, axis=1)
        means = sums.take(candidates, axis=1) / weights
        mean_diffs = np.abs(means[0] - means[1])
        gains = (
            weights[0]
            * weights[1]
            / weight
            * mean_diffs**2
            * (mean_diffs > PRECISION * np.abs(means[0]))
        )
        best = np.argmax(gains >= gains.max() * (1 - PRECISION))
        if gains[best] < MIN_GAIN * weight:
            return leaf
        position = offsets.searchsorted(candidates[best], "right") - 1
        feature = int(np.flatnonzero(feature_mask)[position])
        threshold = float(bins.edges[feature][candidates[best] - offsets[position]])
        child_stats = means[:, best].tolist(), counts[:, candidates[best]].tolist()
        return leaf._replace(
            split=Split(feature, threshold, float(gains[best]), *child_stats)
        )


class HistogramSlots:
    """Maps a batch's examples to histogram slots, in chunks of (row indices, slot indices, slots per row)."""

    def __init__(self, part: ExampleBatch):
        self.part = part
        self.slot_type = np.min_scalar_type(part.bins.sizes.sum())

    @cached_property
    def _listing(self) -> tuple[pa.Array, np.ndarray, int]:
        part = self.part
        offsets = (part.bins.sizes.cumsum() - part.bins.sizes).astype(self.slot_type)
        slots, lengths = bytearray(), []
        for codes in (part.codes[chunk[0] : chunk[-1] + 1] for chunk in part.pieces()):
            sparse_indices = np.flatnonzero(codes != part.bins.fullest)
            slots += (codes + offsets).take(sparse_indices).data
            lengths.append(
                np.diff(
                    sparse_indices.searchsorted(
                        np.arange(len(codes) + 1) * len(offsets)
                    )
                )
            )
        lengths = np.concatenate(lengths)
        buffers = [
            None,
            pa.py_buffer(np.append(0, lengths.cumsum() * self.slot_type.itemsize)),
            pa.py_buffer(slots),
        ]
        chunk_size = math.ceil(VALUES_PER_HISTOGRAM_CHUNK / (lengths.mean() + 1))
        return (
            pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers),
            lengths,
            chunk_size,
        )

    def rare(
        self, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield slots for all features, skipping each one's most frequent bin to keep sparse features cheap."""
        slots_by_row, lengths, chunk_size = self._listing
        for chunk in (
            rows[start : start + chunk_size]
            for start in range(0, len(rows), chunk_size)
        ):
            slots = np.frombuffer(
                slots_by_row.take(chunk).buffers()[2],
                self.slot_type,
                lengths[chunk].sum(),
            )
            yield chunk, slots.astype(np.intp), lengths[chunk]

    def chosen(
        self, rows: np.ndarray, features: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield slots for the given features, whose bins start at `offsets`."""
        chunk_size = math.ceil(VALUES_PER_HISTOGRAM_CHUNK / len(features))
        for chunk in (
            rows[start : start + chunk_size]
            for start in range(0, len(rows), chunk_size)
        ):
            yield chunk, (
                self.part.codes.take(chunk, axis=0).take(features, axis=1) + offsets
            ).ravel(), len(features)


class Histogram:
    """Accumulates `TrainingSample.measures` per slot for one node. The last entry holds the total over all rows."""

    def __init__(
        self,
        bins: FeatureBins,
        spec: TreeSpec,
        node: int,
        measures: Sequence[np.ndarray],
    ):
        self.is_chosen, sizes, self.starts = spec.choice(bins, node)
        self.bins, self.features, self.is_narrow = (
            bins,
            np.flatnonzero(self.is_chosen),
            spec.is_narrow,
        )
        n_slots = (sizes if self.is_narrow else bins.sizes).sum()
        self.tallies = [np.zeros(n_slots + 1, measure.dtype) for measure in measures]

    def add(
        self, slots: HistogramSlots, rows: np.ndarray, measures: Sequence[np.ndarray]
    ) -> None:
        chunks = (
            slots.chosen(rows, self.features, self.starts)
            if self.is_narrow
            else slots.rare(rows)
        )
        for chunk_rows, slot_indices, lengths in chunks:
            for accumulator, measure in zip(self.tallies, measures):
                values = measure[chunk_rows]
                np.add.at(accumulator, slot_indices, values.repeat(lengths))
                accumulator[-1] += values.sum()

    def finished(self) -> np.ndarray:
        """Return the histogram of the node's candidate features, in the format `TreeSpec.judge` expects."""
        sums, *counts = self.tallies
        stats = (
            [sums.real, sums.imag, *counts]
            if counts
            else [sums >> 32, sums.astype(np.uint32)]
        )
        if counts and np.array_equal(*stats[1:]):
            del stats[1]
        if self.is_narrow:
            return np.array([stat[:-1] for stat in stats], np.float32)
        bin_stats = np.array(stats, np.float64)
        selected = bin_stats.take(
            np.flatnonzero(self.is_chosen.repeat(self.bins.sizes)), axis=1
        )
        remainder = bin_stats[:, -1:] - np.add.reduceat(selected, self.starts, axis=1)
        selected[:, self.starts + self.bins.fullest[self.is_chosen]] = remainder * (
            remainder[-1] > 0
        )
        return selected.astype(np.float32)


def _build_histograms(
    batch_slots: Iterable[HistogramSlots],
    saplings: Sequence[TreeSpec],
    active_trees: Mapping[int, tuple[Tree, list[int]]],
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (tree ID, node ID, histogram) for each open leaf that has rows in the given batches."""
    histograms = {}
    for slots in batch_slots:
        for tree_id, (tree, leaves) in active_trees.items():
            sample = saplings[tree_id].lesson(slots.part)
            measures, rows_by_leaf = sample.measures(), tree.rows_by_leaf(
                slots.part, sample.rows
            )
            for node_id in (leaf for leaf in leaves if len(rows_by_leaf[leaf])):
                # Count-only batches and weighted batches use separate histograms.
                if (key := (tree_id, node_id, len(measures))) not in histograms:
                    histograms[key] = Histogram(
                        slots.part.bins, saplings[tree_id], node_id, measures
                    )
                histograms[key].add(slots, rows_by_leaf[node_id], measures)
    for key in list(histograms):
        yield *key[:2], histograms.pop(key).finished()


def _to_record_batches(
    entries: Iterable[tuple[int, int, object]],
) -> Iterator[pa.RecordBatch]:
    """Serialize entries into size-bounded record batches matching `NODE_PAYLOAD_SCHEMA`."""
    rows, n_bytes = [], 0
    for tree_id, node_id, payload in entries:
        rows.append({"tree": tree_id, "node": node_id, "content": pack(payload)})
        if (n_bytes := n_bytes + len(rows[-1]["content"])) > BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows)
            rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _plan_task_layout(
    n_partitions: int, cores: int, n_trees: int, n_slots: float
) -> tuple[int, int]:
    """Choose the number of data shards and tree groups. Each task reads one shard for one tree group."""

    def estimate_duration(layout: tuple[int, int]) -> int:
        n_shards, n_groups = layout
        task_cost = math.ceil(n_partitions / n_shards) * (
            math.ceil(n_trees / n_groups) + TREES_PER_READ
        )
        return math.ceil(n_shards * n_groups / cores) * task_cost

    max_shards = max(
        min(int(SLOTS_PER_LEVEL / n_slots), cores),
        math.ceil(cores / min(n_trees, NUM_READERS)),
        2,
    )
    shard_counts = range(min(n_partitions, 2), min(n_partitions, max_shards) + 1)
    return min(
        product(shard_counts, range(1, min(n_trees, cores) + 1)), key=estimate_duration
    )


def _evaluate_level(
    examples: BinnedExamples,
    saplings: Sequence[TreeSpec],
    active_trees: Mapping[int, tuple[Tree, list[int]]],
) -> Iterator[DataFrame]:
    """Compute a `Node` for each open leaf of the active trees, in as many passes as needed to fit in task memory."""
    bins = examples.bins
    cores = examples.blocks.sparkSession.sparkContext.defaultParallelism
    n_slots = {
        tree_id: len(leaves) * saplings[tree_id].slots_per_node(bins)
        for tree_id, (_, leaves) in active_trees.items()
    }
    n_shards, n_groups = _plan_task_layout(
        examples.n_partitions, cores, len(active_trees), sum(n_slots.values())
    )
    tree_groups = [list(active_trees)[start::n_groups] for start in range(n_groups)]
    sharded_df = examples.blocks.coalesce(n_shards)

    def build_histogram_df(node_keys: np.ndarray) -> DataFrame:
        tree_ids, node_ids = node_keys.T
        packed = pack(
            {
                tree_id: (
                    active_trees[tree_id][0].splits,
                    node_ids[tree_ids == tree_id].tolist(),
                )
                for tree_id in set(tree_ids.tolist())
            }
        )

        def aggregate_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            task_trees = {
                tree_id: (Tree(splits, {}), leaves)
                for tree_id, (splits, leaves) in unpack(packed).items()
            }
            return _to_record_batches(
                _build_histograms(
                    map(HistogramSlots, ExampleBatch.read(bins, batches)),
                    saplings,
                    task_trees,
                )
            )

        return sharded_df.mapInArrow(aggregate_shard, NODE_PAYLOAD_SCHEMA)

    def find_best_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        return _to_record_batches(
            (
                tree_id,
                node_id,
                saplings[tree_id]
                .judge(bins, node_id, (unpack(payload) for *_, payload in node_rows))
                .plain(),
            )
            for (tree_id, node_id), node_rows in groupby(rows, lambda row: row[:2])
        )

    n_passes = math.ceil(
        max(sum(map(n_slots.get, group)) for group in tree_groups) / SLOTS_PER_TASK
    )
    open_leaves = (
        [(tree_id, leaf) for tree_id in group for leaf in active_trees[tree_id][1]]
        for group in tree_groups
    )
    for pass_keys in zip(
        *(np.array_split(node_keys, n_passes) for node_keys in open_leaves)
    ):
        if n_nodes := sum(map(len, pass_keys)):
            histograms_df = union_all(map(build_histogram_df, filter(len, pass_keys)))
            shuffled_df = histograms_df.repartition(
                min(cores, n_nodes), "tree", "node"
            ).sortWithinPartitions("tree", "node")
            yield shuffled_df.mapInArrow(find_best_splits, NODE_PAYLOAD_SCHEMA)


def _evaluate_all_levels(
    examples: BinnedExamples, saplings: Sequence[TreeSpec]
) -> DataFrame:
    """Compute every `Node` for a single-partition table, whose histograms are complete without a shuffle."""
    bins = examples.bins
    cores = examples.blocks.sparkSession.sparkContext.defaultParallelism
    n_groups = math.ceil(len(saplings) / math.ceil(len(saplings) / cores))

    def evaluate_tree(
        slots: HistogramSlots, tree_id: int
    ) -> Iterable[tuple[int, int, tuple]]:
        spec, nodes = saplings[tree_id], {}
        while level := {
            node_id: spec.judge(bins, node_id, [histogram])
            for _, node_id, histogram in _build_histograms(
                [slots], saplings, {tree_id: spec.tree(nodes)}
            )
        }:
            nodes |= level
        return ((tree_id, node_id, node.plain()) for node_id, node in nodes.items())

    def evaluate_tree_group(tree_ids: range) -> DataFrame:
        def evaluate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for slots in map(
                HistogramSlots, ExampleBatch.read(bins, batches, math.inf)
            ):
                yield from _to_record_batches(
                    entry
                    for tree_id in tree_ids
                    for entry in evaluate_tree(slots, tree_id)
                )

        return examples.blocks.mapInArrow(evaluate_partition, NODE_PAYLOAD_SCHEMA)

    return union_all(
        evaluate_tree_group(range(start, len(saplings), n_groups))
        for start in range(n_groups)
    )


def grow(examples: BinnedExamples, saplings: Sequence[TreeSpec]) -> list[Tree]:
    """Train one tree per spec in parallel. A leaf's value is the weighted mean of its targets, or 0 if it has no rows."""
    nodes = [{} for _ in saplings]
    is_single_partition = examples.n_partitions == 1
    states = [spec.tree({}) for spec in saplings]
    active_trees = dict(enumerate(states))
    while active_trees:
        with releasing_shuffles(examples.blocks.sparkSession):
            node_dfs = (
                [_evaluate_all_levels(examples, saplings)]
                if is_single_partition
                else _evaluate_level(examples, saplings, active_trees)
            )
            for tree_id, node_id, payload in chain.from_iterable(
                df.collect() for df in node_dfs
            ):
                mean, weight, split = unpack(payload)
                nodes[tree_id][node_id] = Node(mean, weight, split and Split(*split))
        for tree_id in active_trees:
            states[tree_id] = saplings[tree_id].tree(nodes[tree_id])
        active_trees = {
            tree_id: states[tree_id]
            for tree_id in active_trees
            if nodes[tree_id] and states[tree_id][1]
        }
    return [tree for tree, _ in states]
