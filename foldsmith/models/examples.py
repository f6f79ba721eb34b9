"""Training data preparation, plus the interfaces and helpers shared by all learners."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.operators.cleaning import fill_non_finite
from foldsmith.operators.features import FEATURES, FeatureTable
from foldsmith.settings import VALUES_PER_PARTITION
from foldsmith.workspace import MaterializedFrame, materialize_with_size

ID = "id"
LABEL = "label"
WEIGHT = "weight"
FOLD = "fold"
SCORE = "score"

# Lower than any real value, so that a tree can isolate missing values with a split.
MISSING_SENTINEL = -1e30
# Below this many feature values, task startup overhead outweighs the extra parallelism.
MIN_VALUES_PER_PARTITION = 200_000
# Approximate per-row processing cost, expressed as a number of feature values.
ROW_OVERHEAD = 64


class Model(Protocol):
    def transform(self, examples: DataFrame) -> DataFrame:
        """Append a `score` column. A classifier predicts label 1 if and only if the score exceeds 0.5."""


class Learner(Protocol):
    def fit(self, train: DataFrame, held_out: DataFrame | None = None) -> Model:
        """Fit a model on labelled examples. `held_out` may only be used for early stopping."""


@contextmanager
def cached_for_training(
    stored: MaterializedFrame, n_values: int, key: str, fits: int = 1
) -> Iterator[DataFrame]:
    """Cache a materialized DataFrame for iterative training, with partitions sized for `fits` concurrent learners.

    The layout is independent of input order, so row sampling is reproducible.
    Recovering from a lost executor only requires rereading the checkpoint.
    """
    spark = stored.rows.sparkSession
    cores_per_fit = math.ceil(spark.sparkContext.defaultParallelism / fits)
    min_partitions = math.ceil(
        (n_values + ROW_OVERHEAD * stored.n_rows) / VALUES_PER_PARTITION.get(spark)
    )
    n_partitions = max(
        min_partitions, min(cores_per_fit, n_values // MIN_VALUES_PER_PARTITION), 1
    )
    cached_df = (
        stored.rows.repartition(n_partitions, key)
        .sortWithinPartitions(F.xxhash64(key), key)
        .persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def with_feature_vectors(table: FeatureTable, missing: float = 0.0) -> DataFrame:
    """Return the table's rows with `features` as an MLlib vector, replacing non-finite values with `missing`."""
    df, sparse_cols = table.sparse_parts()
    dense_vector = array_to_vector(fill_non_finite(FEATURES, missing)).alias(
        "_dense", metadata=_vector_size_metadata(len(table.types))
    )
    # VectorAssembler stores mostly zero vectors in sparse format, which MLlib validates much faster.
    assembler = VectorAssembler(inputCols=["_dense", *sparse_cols], outputCol=FEATURES)
    assembled_df = assembler.transform(df.select("*", dense_vector).drop(FEATURES))
    return assembled_df.drop("_dense", *sparse_cols).withMetadata(
        FEATURES, _vector_size_metadata(len(table.names))
    )


def _vector_size_metadata(size: int) -> dict:
    return {"ml_attr": {"num_attrs": size}}


def as_examples(
    table: FeatureTable, key: str, label: str, missing: float = 0.0
) -> DataFrame:
    """Convert a table to the learner input schema: `id`, `label` and `features` (see `with_feature_vectors`)."""
    return with_feature_vectors(table, missing).select(
        F.col(key).alias(ID), F.col(label).alias(LABEL), FEATURES
    )


@contextmanager
def training_examples(
    table: FeatureTable, key: str, label: str, missing: float = 0.0, fits: int = 1
) -> Iterator[DataFrame]:
    """Yield the result of `as_examples`, cached for the duration of the context."""
    materialized = materialize_with_size(as_examples(table, key, label, missing))
    with cached_for_training(
        materialized, materialized.n_rows * len(table.names), ID, fits
    ) as examples:
        yield examples


@dataclass(frozen=True)
class DeduplicatingLearner:
    """Wraps a learner to train on deduplicated examples, weighted by their occurrence counts.

    With few distinct feature combinations, training cost no longer grows with the table size. Only suitable
    for learners that neither sample nor count rows.
    """

    learner: Learner

    def fit(self, train: DataFrame, held_out: DataFrame | None = None) -> Model:
        counts_df = train.groupBy(FEATURES, LABEL).agg(
            F.count("*").cast("double").alias(WEIGHT)
        )
        materialized = materialize_with_size(
            counts_df.withColumn(ID, F.xxhash64(FEATURES, LABEL))
        )
        with cached_for_training(
            materialized, materialized.n_rows * n_features(train), ID
        ) as deduplicated_df:
            return self.learner.fit(deduplicated_df, held_out)


def n_features(examples: DataFrame) -> int:
    return examples.schema[FEATURES].metadata["ml_attr"]["num_attrs"]


def with_weights(
    examples: DataFrame, class_weights: tuple[float, float] = (1.0, 1.0)
) -> DataFrame:
    """Set `weight` to the sample weight (1 by default) times the class weight for label 0 or 1."""
    sample_weight = F.col(WEIGHT) if WEIGHT in examples.columns else F.lit(1.0)
    negative_weight, positive_weight = class_weights
    return examples.withColumn(
        WEIGHT,
        sample_weight
        * F.when(F.col(LABEL) == 1, positive_weight).otherwise(negative_weight),
    )


def filter_labelled(examples: DataFrame) -> DataFrame:
    return examples.filter(F.col(LABEL).isNotNull())


def require_convergence(iterations: int, max_iterations: int) -> None:
    """Raise if a fit stopped at its iteration limit rather than its convergence tolerance."""
    if iterations >= max_iterations:
        raise RuntimeError(
            f"The fit has not converged after {max_iterations} iterations"
        )
