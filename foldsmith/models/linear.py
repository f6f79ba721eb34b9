"""Linear classifiers for a binary (0/1) label.

Each minimises `cost` times the total loss plus an L2 penalty of half the squared weights. Features
are not standardised and the intercept is not regularised.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.batches import apply_matrix_udf
from foldsmith.functions.randomness import DEFAULT_SEED
from foldsmith.functions.scalar import sigmoid
from foldsmith.models.examples import (
    LABEL,
    SCORE,
    WEIGHT,
    n_features,
    require_convergence,
    with_weights,
)
from foldsmith.operators.features import FEATURES


def _total_weight_and_positive_rate(train: DataFrame) -> tuple[float, float]:
    """Return the total sample weight and the weighted positive rate.

    MLlib divides the loss, but not the penalty, by the total weight.
    """
    total_weight, positive_weight = train.agg(
        F.sum(WEIGHT), F.sum(F.col(WEIGHT) * F.col(LABEL))
    ).first()
    if not total_weight:
        raise ValueError("There are no labelled rows to learn from")
    return total_weight, positive_weight / total_weight


@dataclass(frozen=True)
class LogisticModel:
    weights: Sequence[float]
    intercept: float

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for an array of feature values."""
        terms = F.zip_with(
            features, F.lit(list(self.weights)), lambda value, weight: value * weight
        )
        return sigmoid(
            F.aggregate(terms, F.lit(self.intercept), lambda acc, term: acc + term)
        )

    def transform(self, examples: DataFrame) -> DataFrame:
        return examples.withColumn(
            SCORE, self.probability(vector_to_array(F.col(FEATURES)))
        )


@dataclass(frozen=True)
class Logistic:
    cost: float = 1.0
    tolerance: float = 1e-12
    max_iterations: int = 5_000

    def fit(self, train: DataFrame, held_out: DataFrame | None = None) -> LogisticModel:
        train = with_weights(train)
        total_weight, _ = _total_weight_and_positive_rate(train)
        model = LogisticRegression(
            regParam=1 / (self.cost * total_weight),
            standardization=False,
            tol=self.tolerance,
            maxIter=self.max_iterations,
            weightCol=WEIGHT,
        ).fit(train)
        require_convergence(model.summary.totalIterations, self.max_iterations)
        return LogisticModel(model.coefficients.toArray().tolist(), model.intercept)


@dataclass(frozen=True)
class KernelModel:
    frequencies: np.ndarray
    weights: np.ndarray
    intercept: float

    def transform(self, examples: DataFrame) -> DataFrame:
        """Append the decision value as `margin` and its sigmoid as `score`."""

        def compute_margins(features: np.ndarray) -> np.ndarray:
            # Round because a matrix product's last digits vary with a row's position in its batch.
            unique_rows, inverse = np.unique(features, axis=0, return_inverse=True)
            return np.round(
                _compute_fourier_features(unique_rows, self.frequencies) @ self.weights
                + self.intercept,
                9,
            )[inverse, None]

        margins_df = examples.withColumn(
            "margin",
            apply_matrix_udf(compute_margins, vector_to_array(F.col(FEATURES)))[0],
        )
        return margins_df.withColumn(SCORE, sigmoid(F.col("margin")))


def _compute_fourier_features(
    features: np.ndarray, frequencies: np.ndarray
) -> np.ndarray:
    phases = features @ frequencies
    fourier_features = np.empty((len(features), 2 * frequencies.shape[1]))
    for trig_func, output_half in zip((np.cos, np.sin), np.hsplit(fourier_features, 2)):
        trig_func(phases, out=output_half)
    fourier_features /= np.sqrt(frequencies.shape[1])
    return fourier_features


@dataclass(frozen=True)
class KernelSvm:
    """A hinge-loss classifier with the Gaussian (RBF) kernel `exp(-gamma * distance ** 2)`.

    An exact kernel SVM compares all pairs of rows. Random Fourier features (Rahimi and Recht,
    2007) approximate the kernel with a dot product, which makes the problem linear. `gamma` defaults
    to `1 / n_features`.
    """

    cost: float = 1.0
    gamma: float | None = None
    n_frequencies: int = 128
    tolerance: float = 1e-3
    max_iterations: int = 2_000
    seed: int = DEFAULT_SEED

    def fit(self, train: DataFrame, held_out: DataFrame | None = None) -> KernelModel:
        input_dim = n_features(train)
        stddev = np.sqrt(2 * (self.gamma or 1 / input_dim))
        frequencies = np.random.default_rng(self.seed).normal(
            0, stddev, (input_dim, self.n_frequencies)
        )
        fourier_features = apply_matrix_udf(
            lambda batch: _compute_fourier_features(batch, frequencies),
            vector_to_array(F.col(FEATURES)),
        )
        train = with_weights(train)
        total_weight, positive_rate = _total_weight_and_positive_rate(train)
        if positive_rate in (0, 1):
            return KernelModel(
                frequencies, np.zeros(2 * self.n_frequencies), 2 * positive_rate - 1
            )
        model = LinearSVC(
            regParam=1 / (self.cost * total_weight),
            standardization=False,
            tol=self.tolerance,
            maxIter=self.max_iterations,
            weightCol=WEIGHT,
        ).fit(train.withColumn(FEATURES, array_to_vector(fourier_features)))
        require_convergence(model.summary().totalIterations, self.max_iterations)
        return KernelModel(frequencies, model.coefficients.toArray(), model.intercept)
