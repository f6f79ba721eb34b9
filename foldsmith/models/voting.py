"""K-nearest neighbours wrapped in the learner interface, so it can be validated like any other model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.models.examples import ID, LABEL, SCORE
from foldsmith.operators.features import FEATURES
from foldsmith.operators.neighbours import RANGE_COLUMN, nearest_neighbours


def _with_points(examples: DataFrame) -> DataFrame:
    return examples.withColumn("point", vector_to_array(F.col(FEATURES)))


@dataclass(frozen=True)
class NeighbourModel:
    train: DataFrame
    k: int

    def transform(self, examples: DataFrame) -> DataFrame:
        neighbours_df = nearest_neighbours(
            _with_points(examples), _with_points(self.train), ID, LABEL, self.k
        )
        return neighbours_df.withColumn(SCORE, RANGE_COLUMN().cast("double")).drop(
            "point", "neighbours"
        )


@dataclass(frozen=True)
class NearestNeighbours:
    k: int = 3

    def fit(
        self, train: DataFrame, held_out: DataFrame | None = None
    ) -> NeighbourModel:
        return NeighbourModel(train, self.k)
