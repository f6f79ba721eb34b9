"""Tests for metrics, blending and nearest neighbours against brute-force pairwise implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldsmith import batches
from foldsmith.operators import blending, metrics
from foldsmith.operators.neighbours import nearest_neighbours
from tests.support import pairwise_auc


@pytest.fixture
def scored():
    rng = np.random.default_rng(2)
    labels = (rng.random(900) < 0.3).astype(int)
    scores = (labels + rng.normal(size=(2, 900))).round(1)
    scores[0, ::3] = 0.5
    return pd.DataFrame(
        {"id": range(900), "label": labels, "a": scores[0], "b": scores[1]}
    )


def test_auc_gives_ties_half_credit_and_is_scale_invariant(spark, scored, any_size):
    df = spark.createDataFrame(scored).withColumn("steep", F.exp(F.col("a") * 9))
    for score_col in ("a", "steep"):
        assert metrics.roc_auc(df, "label", score_col).first().auc == pytest.approx(
            pairwise_auc(scored.label, scored.a)
        )


def test_auc_is_null_without_both_classes(spark, scored):
    positives_df = spark.createDataFrame(scored).where("label = 1")
    assert metrics.roc_auc(positives_df, "label", "a").first() == (
        scored.label.sum(),
        0,
        None,
    )
    for df in (positives_df, positives_df.limit(0)):
        assert metrics.auc_per_candidate(
            df, "label", F.array("a", "b"), [lambda values: values[:, 0]]
        ) == [None]


def test_blend_search_computes_exact_auc_for_each_candidate(spark, scored, any_size):
    actual = blending.search_blend_weights(
        spark.createDataFrame(scored), "label", ["a", "b"], step=10
    ).toPandas()
    blends = [
        ((weight * scored.a + (100 - weight) * scored.b) / 100).round(9)
        for weight in actual.percent_1
    ]
    np.testing.assert_allclose(
        actual.auc, [pairwise_auc(scored.label, blend) for blend in blends], atol=1e-12
    )
    assert list(actual.index[actual.is_best]) == [actual.auc.idxmax()]


def test_blend_search_supports_non_negative_weight_constraint(spark, scored):
    actual = blending.search_blend_weights(
        spark.createDataFrame(scored), "label", ["a", "b", "b"], 50, non_negative=True
    )
    assert [row[:3] for row in actual.collect()] == [
        (0, 0, 100),
        (0, 50, 50),
        (0, 100, 0),
        (50, 0, 50),
        (50, 50, 0),
        (100, 0, 0),
    ]


@pytest.mark.parametrize(
    "ids, complaint",
    [([0, 1, 1], "repeats id 1"), ([0], "incomplete"), ([0, 1, 2], "unexpected")],
)
def test_rejects_duplicate_missing_or_unexpected_prediction_ids(spark, ids, complaint):
    expected = spark.range(2).withColumn("label", F.lit(None).cast("int"))
    predictions = {"good": spark.range(2).withColumn("score", F.lit(0.5))}
    assert (
        blending.require_complete(
            blending.align_predictions(expected, predictions, "id", "label")
        ).count()
        == 2
    )
    predictions["bad"] = spark.createDataFrame(
        [(key, 0.5) for key in ids], "id long, score double"
    )
    with pytest.raises(blending.ScoreMismatch, match=complaint):
        blending.require_complete(
            blending.align_predictions(expected, predictions, "id", "label")
        )


def test_tree_aggregation_sums_correctly_when_partitions_exceed_fan_in(spark):
    def count_and_sum(record_batches):
        return sum(
            (
                np.array([len(batch), batch["id"].to_numpy().sum()])
                for batch in record_batches
            ),
            np.zeros(2),
        )

    total = batches.sum_over_partitions(
        spark.range(0, 50, 1, 2 * batches.FAN_IN + 1), count_and_sum
    )
    assert total.tolist() == [50, sum(range(50))]


POINT_CLOUDS = {
    "smooth": lambda rng: rng.normal(size=(1500, 3)),
    "full of ties": lambda rng: rng.integers(0, 3, (1500, 6)).astype(float),
    "one crowded spot": lambda rng: rng.standard_cauchy((1500, 2))
    * (rng.random((1500, 1)) > 0.4),
    "far-off queries": lambda rng: rng.random((1500, 2))
    + 50 * (np.arange(1500) >= 1200)[:, None],
}


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_nearest_neighbours_match_brute_force(spark, cloud, any_size):
    points = POINT_CLOUDS[cloud](np.random.default_rng(3))
    df = spark.createDataFrame(
        enumerate(points.tolist()), "n long, point array<double>"
    ).withColumn("y", F.lit(1))
    neighbours_df = nearest_neighbours(
        df.where("n >= 1200"), df.where("n < 1200"), "n", "y"
    )
    actual = neighbours_df.sort("n").select("neighbours.id")
    distances = ((points[1200:, None] - points[:1200]) ** 2).sum(axis=2)
    assert [row.id for row in actual.collect()] == np.argsort(
        distances, axis=1, kind="stable"
    )[:, :3].tolist()


def test_nearest_neighbours_handle_fewer_than_k_rows_and_empty_inputs(spark):
    df = spark.range(4).selectExpr("id", "1 AS y", "array(double(id)) AS point")
    actual = nearest_neighbours(df.where("id = 3"), df.where("id < 2"), "id", "y")
    assert actual.first().neighbours == [(4, 1, 1), (9, 0, 1)]
    assert nearest_neighbours(df, df.limit(0), "id", "y").isEmpty()
    assert nearest_neighbours(df.limit(0), df, "id", "y").isEmpty()


def test_auc_is_correct_when_candidates_are_evaluated_in_batches(
    spark, scored, cluster_sized, monkeypatch
):
    monkeypatch.setattr(metrics, "RANGES_AT_ONCE", 1)
    scorers = [lambda values: values[:, 0], lambda values: values[:, 1]]
    actual = metrics.auc_per_candidate(
        spark.createDataFrame(scored), "label", F.array("a", "b"), scorers
    )
    assert actual == pytest.approx(
        [pairwise_auc(scored.label, scored[name]) for name in "ab"]
    )
