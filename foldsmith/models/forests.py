"""Cross-validating forests on wide tables.

MLlib keeps a copy of the table for every fit, and shuffles uncompressed histograms of every node from
every partition. Here all folds' trees grow on one table of binned examples.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, product

import numpy as np

from foldsmith.models.binned import BinnedExamples, ExampleBatch, pack, unpack
from foldsmith.models.growth import TrainingSample, TreeSpec, Tree, grow, leaf_sums
from foldsmith.models.trees import Forest

# This bounds the histograms that are on disk at one time.
TREES_PER_BATCH = 48
# The chances that a bootstrap sample holds a row at most 0, 1, 2, ... times.
POISSON_CDF = np.cumsum([1 / math.e / math.factorial(times) for times in range(18)])


@dataclass(frozen=True)
class BinnedForestModel:
    """The packed trees, and each feature's mean share of the impurity that a tree removes."""

    trees: Sequence[bytes]
    importances: np.ndarray

    def predictor(self) -> Callable[[ExampleBatch, np.ndarray], np.ndarray]:
        """A function that scores some binned examples inside a task."""
        return partial(_average_leaf_values, self.trees)


def _average_leaf_values(
    packed: Sequence[bytes], part: ExampleBatch, rows: np.ndarray
) -> np.ndarray:
    return (
        leaf_sums((Tree(*unpack(tree)) for tree in packed), part, rows) / len(packed)
    ).clip(0, 1)


def _draw_training_sample(
    fold: int,
    seeds: Sequence[int],
    resample: bool,
    class_weights: tuple[float, float],
    part: ExampleBatch,
) -> TrainingSample:
    rows = np.flatnonzero(part.is_train(fold))
    if resample:
        rows = rows.repeat(POISSON_CDF.searchsorted(part.draws(*seeds)[rows]))
    return TrainingSample(rows, part.labels, part.weights(class_weights))


@dataclass(frozen=True)
class BinnedForest(Forest):
    """A `Forest` that can also be fitted without each fold of binned examples."""

    max_bins: int = 32

    def fit_folds(
        self, examples: BinnedExamples, folds: int
    ) -> list[BinnedForestModel]:
        width = len(examples.bins.edges)
        trees = [[] for _ in range(folds)]
        shares = np.zeros((folds, width))
        at_once = math.ceil(
            folds * self.trees / math.ceil(folds * self.trees / TREES_PER_BATCH)
        )
        for places in batched(product(range(folds), range(self.trees)), at_once):
            for (fold, _), tree in zip(
                places,
                grow(examples, [self._sapling(*place, width) for place in places]),
            ):
                trees[fold].append(pack((tree.splits, tree.leaves)))
                gains = tree.gains(width)
                shares[fold] += gains / (gains.sum() or 1)
        return [
            BinnedForestModel(own, share / (share.sum() or 1))
            for own, share in zip(trees, shares)
        ]

    def _sapling(self, fold: int, number: int, width: int) -> TreeSpec:
        return TreeSpec(
            partial(
                _draw_training_sample,
                fold,
                (self.seed, number),
                self.resample,
                self.class_weights,
            ),
            seeds=(self.seed, number),
            max_depth=self.max_depth,
            feature_share=self.feature_share or 1 / math.sqrt(width),
            min_leaf_rows=self.min_leaf_rows,
            min_split=self.min_split,
        )
