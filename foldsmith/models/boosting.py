"""Gradient-boosted trees with constant initialization, early stopping and truncation to the best round.

MLlib's implementation starts from a tree without shrinkage, has no leaf limit, and can't resume training.
Here the examples are binned once and store a margin for each fold's model. Each round fits one tree per model
to the Newton step of the loss at that margin, keeps its highest-gain splits, and adds it to the margin once.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.batches import apply_matrix_udf, create_local_dataframe
from foldsmith.functions.randomness import DEFAULT_SEED
from foldsmith.functions.scalar import sigmoid
from foldsmith.models.binned import (
    NO_FOLD,
    BinnedExamples,
    FeatureBins,
    ExampleBatch,
    binned,
)
from foldsmith.models.examples import FOLD, ID, LABEL, SCORE, WEIGHT, with_weights
from foldsmith.models.growth import TrainingSample, TreeSpec, Tree, grow, leaf_sums
from foldsmith.operators.features import FEATURES
from foldsmith.operators.metrics import roc_auc
from foldsmith.workspace import materialize

MARGIN = "margin"
# Checkpoint the margins at this interval to limit the number of trees reapplied in each round.
ROUNDS_PER_CHECKPOINT = 32
# Keeps the Newton step finite for confidently misclassified rows, and the log odds finite for single-class data.
MIN_HESSIAN = 1e-4
# Above this feature count, only the features used in splits are sent to Python.
NARROW = 128
RULE_SCHEMA = (
    "tree int, node int, feature string, threshold double, value double, base double"
)


def early_stop(errors: Sequence[float | None], patience: int) -> tuple[int, int]:
    """Return the best and last rounds (1-based) when stopping after `patience` rounds without improvement.

    If no error values are available, all rounds are run and kept.
    """
    best_round, best_error = 0, math.inf
    for round_number, error in enumerate(errors, start=1):
        if error is not None and error < best_error:
            best_round, best_error = round_number, error
        elif best_round and round_number - best_round >= patience:
            return best_round, round_number
    return best_round or len(errors), len(errors)


def _sum_leaf_values(trees: Sequence[Tree], vector_col: str) -> Column:
    def sum_batch(values: np.ndarray) -> np.ndarray:
        return leaf_sums(trees, values, np.arange(len(values)))[:, None]

    return apply_matrix_udf(sum_batch, vector_to_array(F.col(vector_col)))[0]


def _add_leaf_values(
    examples: DataFrame, column: str, trees: Sequence[Tree], width: int
) -> DataFrame:
    """Add the sum of each example's leaf values to `column`."""
    used_features = sorted(
        {feature for tree in trees for feature, _, _ in tree.splits.values()}
    )
    if not used_features:
        return examples.withColumn(
            column, F.col(column) + sum(tree.leaves[1] for tree in trees)
        )
    if width <= NARROW:
        return examples.withColumn(
            column, F.col(column) + _sum_leaf_values(trees, FEATURES)
        )
    positions = {feature: position for position, feature in enumerate(used_features)}
    sliced_df = VectorSlicer(
        inputCol=FEATURES, outputCol="_used", indices=used_features
    ).transform(examples)
    leaf_sum = _sum_leaf_values(
        [tree.on_features(positions) for tree in trees], "_used"
    )
    return sliced_df.withColumn(column, F.col(column) + leaf_sum).drop("_used")


@dataclass(frozen=True)
class BoostedModel:
    """A fitted ensemble: the base margin, all trained trees (`grown`), and the validation error per round."""

    learner: Booster
    base: float
    grown: Sequence[Tree]
    errors: Sequence[float | None]
    best_round: int
    n_features: int

    @property
    def kept(self) -> Sequence[Tree]:
        return self.grown[: self.best_round]

    @property
    def importances(self) -> np.ndarray:
        """Normalized gain-based feature importances of the trees up to the best round."""
        gains = sum(
            (tree.gains(self.n_features) for tree in self.kept),
            np.zeros(self.n_features),
        )
        return gains / (gains.sum() or 1)

    def transform(self, examples: DataFrame) -> DataFrame:
        margins_df = _add_leaf_values(
            examples.withColumn(SCORE, F.lit(self.base)),
            SCORE,
            self.kept,
            self.n_features,
        )
        return margins_df.withColumn(SCORE, self.learner.score(F.col(SCORE)))

    def predictor(self) -> Callable[[ExampleBatch, np.ndarray], np.ndarray]:
        """Return a function that scores selected rows of a binned batch inside a Spark task."""
        inverse_link = self.learner.expected
        base_margin = self.base
        trees = self.kept
        return lambda part, rows: inverse_link(
            base_margin + leaf_sums(trees, part, rows)
        )

    def leaves(self) -> Column:
        """Return an array column with the example's leaf node ID in each trained tree."""
        return _look_up_leaf_outcomes(
            self.grown, [dict(zip(tree.leaves, tree.leaves)) for tree in self.grown]
        ).cast("array<int>")

    def steps(self) -> Column:
        """Return an array column with each trained tree's contribution to the example's margin."""
        return _look_up_leaf_outcomes(self.grown, [tree.leaves for tree in self.grown])

    def rules(self, spark: SparkSession, names: Sequence[str]) -> DataFrame:
        """Export the kept trees as `RULE_SCHEMA` rows. An example's margin is `base` plus its leaf values."""

        def iter_nodes(tree: Tree) -> Iterator[tuple]:
            yield from (
                (node, names[feature], threshold, None)
                for node, (feature, threshold, _) in tree.splits.items()
            )
            yield from (
                (node, None, None, value) for node, value in tree.leaves.items()
            )

        rows = [
            (tree_id, *node, self.base)
            for tree_id, tree in enumerate(self.kept, start=1)
            for node in iter_nodes(tree)
        ]
        return create_local_dataframe(spark, rows, RULE_SCHEMA)


def _look_up_leaf_outcomes(
    trees: Sequence[Tree], outcomes: Sequence[dict[int, float]]
) -> Column:
    def look_up(values: np.ndarray) -> np.ndarray:
        result = np.empty((len(values), len(trees)))
        for tree_id, tree in enumerate(trees):
            for leaf, rows in tree.rows_by_leaf(values).items():
                result[rows, tree_id] = outcomes[tree_id][leaf]
        return result

    return apply_matrix_udf(look_up, vector_to_array(F.col(FEATURES)))


def _update_margins(trees: Sequence[Sequence[Tree]], part: ExampleBatch) -> np.ndarray:
    """Return a batch's margins after applying each fold's additional trees."""
    rows = np.arange(len(part.margins))
    return part.margins + np.column_stack(
        [leaf_sums(fold_trees, part, rows) for fold_trees in trees]
    )


class BoostingState(NamedTuple):
    """The examples with their accumulated leaf values, and the base margin of each model still in training."""

    examples: BinnedExamples
    bases: Mapping[int, float]

    def held_out(self) -> DataFrame:
        """Return the active models' held-out examples with their out-of-fold margins."""
        folds = list(self.bases)
        base_margins = np.bincount(folds, list(self.bases.values()))

        def compute_margins(part: ExampleBatch, rows: np.ndarray) -> np.ndarray:
            return base_margins[part.folds[rows]] + part.margins[rows, part.folds[rows]]

        return self.examples.scored(
            lambda part: np.isin(part.folds, folds), compute_margins
        ).withColumnRenamed(SCORE, MARGIN)


@dataclass(frozen=True)
class Booster(ABC):
    """Base class for gradient-boosted tree learners.

    Each tree has at most `max_leaves` leaves, each with at least `min_leaf_rows` sampled rows.
    `column_share` is the fraction of features sampled per split. If `patience` is None, all rounds are kept.
    """

    rounds: int
    rate: float
    max_depth: int
    patience: int | None = None
    row_share: float = 1.0
    column_share: float = 1.0
    max_leaves: int | None = None
    min_leaf_rows: int = 1
    positive_weight: float = 1.0
    max_bins: int = 32
    seed: int = DEFAULT_SEED

    @abstractmethod
    def margin_of(self, mean_label: float) -> float:
        """Convert a mean label to a margin (the link function)."""

    @abstractmethod
    def score(self, margin: Column) -> Column:
        """Convert a margin to a prediction (the inverse link function)."""

    @staticmethod
    @abstractmethod
    def expected(margins: np.ndarray) -> np.ndarray:
        """Convert an array of margins to predictions. The NumPy equivalent of `score`."""

    @staticmethod
    @abstractmethod
    def curvature(scores: np.ndarray) -> np.ndarray:
        """Return the Hessian (second derivative) of the loss."""

    @abstractmethod
    def errors(self, examples: DataFrame) -> DataFrame:
        """Compute the validation error per `fold` from the margins, for selecting the best round."""

    def fit(self, train: DataFrame, held_out: DataFrame | None = None) -> BoostedModel:
        def assign_fold(df: DataFrame, fold: int) -> DataFrame:
            return with_weights(df).select(
                F.xxhash64(ID).alias(ID),
                LABEL,
                WEIGHT,
                FEATURES,
                F.lit(fold).alias(FOLD),
            )

        learner = replace(self, patience=None) if held_out is None else self
        input_df = (
            assign_fold(train, 1)
            if learner.patience is None
            else assign_fold(train, 1).union(assign_fold(held_out, 0))
        )
        with binned(
            input_df, FeatureBins.fit(train, self.max_bins, self.seed), folds=1
        ) as examples:
            return learner.fit_folds(examples, 1)[0]

    def fit_folds(self, examples: BinnedExamples, folds: int) -> list[BoostedModel]:
        """Fit one model per fold, holding that fold out for early stopping. All models share each pass over the data."""
        base_margins = self._bases(examples, folds)
        fold_trees = [[] for _ in range(folds)]
        errors = [[] for _ in range(folds)]
        best_rounds, active_folds = [self.rounds] * folds, dict(enumerate(base_margins))
        current, checkpoint, checkpoint_round = examples, examples, 0
        try:
            for round_number in range(1, self.rounds + 1):
                for fold, tree in self._grow(
                    BoostingState(current, active_folds), round_number
                ).items():
                    fold_trees[fold].append(tree)
                if current is not examples:
                    current.blocks.unpersist()
                current = checkpoint.with_margins(
                    partial(
                        _update_margins,
                        [trees[checkpoint_round:] for trees in fold_trees],
                    )
                )
                if round_number % ROUNDS_PER_CHECKPOINT == 0:
                    current = checkpoint = replace(
                        current, blocks=materialize(current.blocks)
                    )
                    checkpoint_round = round_number
                current.blocks.persist()
                if self.patience is None:
                    continue
                round_errors = dict(
                    self.errors(
                        BoostingState(current, active_folds).held_out()
                    ).collect()
                )
                for fold in active_folds:
                    errors[fold].append(round_errors.get(fold))
                    best_rounds[fold], _ = early_stop(errors[fold], self.patience)
                if not (
                    active_folds := {
                        fold: base_margins[fold]
                        for fold in active_folds
                        if round_number - best_rounds[fold] < self.patience
                    }
                ):
                    break
        finally:
            if current is not examples:
                current.blocks.unpersist()
        return [
            BoostedModel(self, *fields, len(examples.bins.edges))
            for fields in zip(base_margins, fold_trees, errors, best_rounds)
        ]

    def _bases(self, examples: BinnedExamples, folds: int) -> list[float]:
        """Compute the optimal constant margin for each fold's model from the other folds."""
        labelled_df = examples.scored(
            lambda part: part.folds != NO_FOLD, lambda part, rows: part.labels[rows]
        )
        by_fold = with_weights(labelled_df, (1.0, self.positive_weight)).groupBy(FOLD)
        totals = sorted(
            by_fold.agg(F.expr(f"sum({WEIGHT} * {SCORE})"), F.sum(WEIGHT)).collect()
        )

        def compute_base_margin(fold: int) -> float:
            if not (
                train_totals := [
                    sums for other_fold, *sums in totals if other_fold != fold
                ]
            ):
                raise ValueError("There are no labelled rows to learn from")
            label_sum, weight_sum = map(sum, zip(*train_totals))
            return self.margin_of(label_sum / weight_sum)

        return [compute_base_margin(fold) for fold in range(folds)]

    def _grow(self, state: BoostingState, round_number: int) -> dict[int, Tree]:
        inverse_link = self.expected
        compute_hessians = self.curvature
        row_fraction = self.row_share
        seeds = (self.seed, round_number)
        class_weights = (1.0, self.positive_weight)

        def draw_sample(
            fold: int, base_margin: float, part: ExampleBatch
        ) -> TrainingSample:
            scores = inverse_link(base_margin + part.margins[:, fold])
            hessians = compute_hessians(scores)
            rows = np.flatnonzero(
                part.is_train(fold) & (part.draws(*seeds) < row_fraction)
            )
            return TrainingSample(
                rows,
                (part.labels - scores) / hessians,
                part.weights(class_weights) * hessians,
            )

        tree_specs = [
            TreeSpec(
                partial(draw_sample, fold, base_margin),
                seeds=seeds,
                max_depth=self.max_depth,
                feature_share=self.column_share,
                min_leaf_rows=self.min_leaf_rows,
                max_leaves=self.max_leaves or math.inf,
            )
            for fold, base_margin in state.bases.items()
        ]
        return {
            fold: tree.scaled(self.rate)
            for fold, tree in zip(state.bases, grow(state.examples, tree_specs))
        }


class BoostedClassifier(Booster):
    """Boosted trees for 0/1 labels, using log loss and early stopping on held-out AUC. Scores are probabilities."""

    def margin_of(self, mean_label: float) -> float:
        return math.log(
            max(mean_label, MIN_HESSIAN**2) / max(1 - mean_label, MIN_HESSIAN**2)
        )

    def score(self, margin: Column) -> Column:
        return sigmoid(margin)

    @staticmethod
    def expected(margins: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -margins))

    @staticmethod
    def curvature(scores: np.ndarray) -> np.ndarray:
        return np.maximum(scores * (1 - scores), MIN_HESSIAN)

    def errors(self, examples: DataFrame) -> DataFrame:
        return roc_auc(examples, LABEL, MARGIN, [FOLD]).select(FOLD, 1 - F.col("auc"))


class BoostedRegressor(Booster):
    """Boosted trees for regression, using squared error and early stopping on held-out RMSE."""

    def margin_of(self, mean_label: float) -> float:
        return mean_label

    def score(self, margin: Column) -> Column:
        return margin

    @staticmethod
    def expected(margins: np.ndarray) -> np.ndarray:
        return margins

    @staticmethod
    def curvature(scores: np.ndarray) -> np.ndarray:
        return np.ones_like(scores)

    def errors(self, examples: DataFrame) -> DataFrame:
        return examples.groupBy(FOLD).agg(
            F.expr(f"sqrt(avg(pow({MARGIN} - {LABEL}, 2)))")
        )


def rmse_by_round(model: BoostedModel, examples: DataFrame) -> list[float]:
    """Compute a regressor's RMSE after each boosting round in a single pass over `examples`."""
    base_margin = model.base
    margins = F.posexplode(
        apply_matrix_udf(
            lambda contributions: base_margin + contributions.cumsum(axis=1),
            model.steps(),
        )
    )
    by_round = examples.select(LABEL, margins.alias("round", MARGIN)).groupBy("round")
    return [
        error
        for _, error in sorted(
            by_round.agg(F.expr(f"sqrt(avg(pow({MARGIN} - {LABEL}, 2)))")).collect()
        )
    ]
