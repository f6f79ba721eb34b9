"""Decision trees and random forests for a binary (0/1) label.

Both are trained as MLlib regression trees. For a 0/1 label the variance is half the Gini impurity, so
the splits are the same and a leaf's mean is its probability. MLlib's classification trees merge
sibling leaves that predict the same class, which loses the ranking when classes are imbalanced.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.batches import apply_matrix_udf, to_matrix, to_ragged
from foldsmith.functions.randomness import DEFAULT_SEED
from foldsmith.models.examples import SCORE, WEIGHT, with_weights
from foldsmith.models.growth import MIN_GAIN
from foldsmith.workspace import ScratchDirectory

# The maximum tree depth that MLlib supports.
UNPRUNED_DEPTH = 30
DEEP_TREE_DEPTH = 12
SAVED_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, rawCount: bigint, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int>>"""


@dataclass(frozen=True)
class TreeModel:
    fitted: DecisionTreeRegressionModel | RandomForestRegressionModel

    @property
    def importances(self) -> np.ndarray:
        """Feature importances, as fractions of the total impurity decrease."""
        return self.fitted.featureImportances.toArray()

    def transform(self, examples: DataFrame) -> DataFrame:
        probability = F.expr("least(greatest(prediction, 0), 1)")
        return (
            self.fitted.transform(examples)
            .withColumn(SCORE, probability)
            .drop("prediction")
        )


@dataclass(frozen=True)
class DecisionTree:
    """A single tree that splits until impurity stops decreasing. Its model also appends a `leaf` column."""

    max_depth: int = UNPRUNED_DEPTH
    max_bins: int = 256

    def fit(self, train: DataFrame, held_out: DataFrame | None = None) -> TreeModel:
        tree = DecisionTreeRegressor(
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            minInfoGain=MIN_GAIN,
            weightCol=WEIGHT,
            leafCol="leaf",
            seed=DEFAULT_SEED,
        )
        return TreeModel(tree.fit(with_weights(train)))


@dataclass(frozen=True)
class Forest:
    """A random forest that samples a fraction `feature_share` of the features at every split.

    By default it samples `sqrt(n_features)` features. With `resample`, each tree is trained on a bootstrap
    sample, otherwise on all rows. A split requires `min_split` rows in the node and `min_leaf_rows` in each child.
    """

    trees: int
    max_depth: int = UNPRUNED_DEPTH
    feature_share: float | None = None
    min_split: int = 2
    min_leaf_rows: int = 1
    resample: bool = True
    class_weights: tuple[float, float] = (1.0, 1.0)
    seed: int = DEFAULT_SEED

    def fit(
        self, train: DataFrame, held_out: DataFrame | None = None
    ) -> TreeModel | PrunedForest:
        forest = RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            featureSubsetStrategy=(
                str(float(self.feature_share)) if self.feature_share else "sqrt"
            ),
            minInstancesPerNode=self.min_leaf_rows,
            minInfoGain=MIN_GAIN,
            bootstrap=self.resample,
            # Without cached node IDs, the partially built forest is sent to every task at each level.
            cacheNodeIds=self.max_depth > DEEP_TREE_DEPTH,
            weightCol=WEIGHT,
            seed=self.seed,
        ).fit(with_weights(train, self.class_weights))
        if self.min_split <= 2 * self.min_leaf_rows:
            return TreeModel(forest)
        return PrunedForest.of(train.sparkSession, forest, self.min_split)


@dataclass(frozen=True)
class PrunedForest:
    """A forest post-pruned to enforce a minimum row count per split, which MLlib has no parameter for.

    Each row is still routed to a leaf of every unpruned tree, but gets the prediction of the node at which
    splitting should have stopped.
    """

    fitted: RandomForestRegressionModel
    leaf_values: np.ndarray
    first_leaves: np.ndarray
    importances: np.ndarray

    @classmethod
    def of(
        cls, spark: SparkSession, forest: RandomForestRegressionModel, min_split: int
    ) -> PrunedForest:
        """Prune the trees on the executors. MLlib exposes node row counts only in the saved model data."""
        n_features = forest.numFeatures

        def prune(tree_nodes: pa.Table) -> pa.Table:
            leaf_values, gains = prune_tree(
                tree_nodes.sort_by("id"), min_split, n_features
            )
            return pa.table(
                {
                    "treeID": tree_nodes["treeID"][:1],
                    "leaves": [leaf_values],
                    "gains": [gains],
                }
            )

        with ScratchDirectory(spark, "forest") as scratch:
            forest.save(scratch.path("model"))
            nodes_df = spark.read.schema(SAVED_NODE_SCHEMA).parquet(
                scratch.path("model/data")
            )
            trees = (
                nodes_df.select("treeID", "nodeData.*", "nodeData.split.featureIndex")
                .drop("split")
                .groupBy("treeID")
            )
            pruned = trees.applyInArrow(
                prune, "treeID int, leaves array<double>, gains array<double>"
            ).toArrow()
        leaf_values, offsets = to_ragged(
            pruned.sort_by("treeID")["leaves"].combine_chunks()
        )
        gains = to_matrix(pruned["gains"]).sum(axis=0)
        return cls(forest, leaf_values, offsets[:-1], gains / (gains.sum() or 1))

    def transform(self, examples: DataFrame) -> DataFrame:
        leaf_values = self.leaf_values
        tree_offsets = self.first_leaves

        def average_leaves(leaf_indices: np.ndarray) -> np.ndarray:
            return (
                leaf_values[tree_offsets + leaf_indices.astype(np.intp)]
                .mean(axis=1, keepdims=True)
                .clip(0, 1)
            )

        leaves_df = self.fitted.transform(examples, {self.fitted.leafCol: "leaves"})
        return leaves_df.select(
            *examples.columns,
            apply_matrix_udf(average_leaves, vector_to_array(leaves_df.leaves))[
                0
            ].alias(SCORE),
        )


def prune_tree(
    nodes: pa.Table, min_split: int, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prune the splits of nodes with fewer than `min_split` rows.

    Returns the prediction for each original leaf in depth-first order, and each feature's fraction of
    the remaining gain.
    """
    columns = {name: nodes[name].to_numpy() for name in nodes.column_names}
    is_leaf = columns["leftChild"] < 0
    below_min_split = columns["rawCount"] < min_split
    effective_ids = np.arange(len(nodes))
    pruned_ids = np.flatnonzero(~is_leaf & below_min_split)
    effective_ids[columns["leftChild"][pruned_ids]] = effective_ids[
        columns["rightChild"][pruned_ids]
    ] = pruned_ids
    for _ in range(UNPRUNED_DEPTH.bit_length()):
        effective_ids = effective_ids[effective_ids]
    is_retained = ~is_leaf & ~below_min_split
    gains = np.bincount(
        columns["featureIndex"][is_retained],
        (columns["gain"] * columns["rawCount"])[is_retained],
        n_features,
    )
    return columns["prediction"][effective_ids[is_leaf]], gains / (gains.sum() or 1)
