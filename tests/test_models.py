"""Tests for learners and model validation, using synthetic data with a known signal."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from foldsmith.batches import create_local_dataframe
from foldsmith.functions.geo import Point
from foldsmith.models import boosting
from foldsmith.models.compression import Autoencoder
from foldsmith.models.examples import (
    DeduplicatingLearner,
    filter_labelled,
    training_examples,
)
from foldsmith.models.linear import KernelSvm, Logistic
from foldsmith.models.trees import DecisionTree, Forest, prune_tree
from foldsmith.models.validation import (
    cross_validate,
    predicted_label,
    rank_feature_importances,
    repeated_holdout,
)
from foldsmith.models.voting import NearestNeighbours
from foldsmith.models.zones import Zones, fit_zones
from foldsmith.operators.features import FeatureTable
from tests.support import fit_logistic_regression, pairwise_auc


@pytest.fixture(scope="module")
def planted(spark):
    """Return rows labelled by whether `a` is in [1, 2], with about 10% label noise and 20% null labels."""
    columns = (
        "id",
        "pmod(hash(id), 8) / 2 AS a",
        "pmod(hash(-id), 4) AS noise",
        "1 AS constant",
    )
    df = spark.range(1500).selectExpr(*columns)
    return df.withColumn(
        "y", F.expr("if(id % 5 = 0, NULL, int((a BETWEEN 1 AND 2) != (id % 11 = 0)))")
    )


@pytest.fixture
def examples(planted):
    with training_examples(
        FeatureTable.pack(planted, ["noise", "a", "constant"]), "id", "y"
    ) as df:
        yield df


def test_nonlinear_learners_exceed_accuracy_threshold(examples):
    learners = {
        "tree": DeduplicatingLearner(DecisionTree()),
        "forest": Forest(10),
        "boosted": boosting.BoostedClassifier(rounds=3, rate=0.3, max_depth=3),
        "kernel": DeduplicatingLearner(KernelSvm()),
        "neighbours": NearestNeighbours(k=7),
    }
    accuracies = repeated_holdout(
        examples, {name: (learner, 2) for name, learner in learners.items()}
    )
    assert all(
        len(values) == 2 and min(values) > 80 for values in accuracies.values()
    ), accuracies


@pytest.mark.parametrize("learner", [Logistic(), DeduplicatingLearner(Logistic())])
def test_logistic_regression_converges_to_regularised_optimum(
    planted, examples, learner
):
    labelled_pdf = planted.dropna().toPandas()
    weights, intercept = fit_logistic_regression(
        labelled_pdf[["noise", "a", "constant"]], labelled_pdf.y
    )
    model = learner.fit(filter_labelled(examples))
    assert [*model.weights, model.intercept] == pytest.approx(
        [*weights, intercept], abs=1e-6
    )


@pytest.mark.parametrize("learner", [Logistic(), KernelSvm(), DecisionTree()])
@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_gives_constant_prediction(examples, learner, label):
    scored_df = learner.fit(examples.where(f"label = {label}")).transform(examples)
    assert scored_df.select(predicted_label()).distinct().collect() == [(label,)]


def test_cross_validation_does_not_leak_labels(examples):
    before = (
        cross_validate(examples, Logistic(), 3)
        .scores.toPandas()
        .set_index("id")
        .sort_index()
    )
    in_fold_zero = F.col("id").isin(before.index[before.fold == 0].tolist())
    flipped_df = examples.withColumn(
        "label", F.when(in_fold_zero, 1 - F.col("label")).otherwise(F.col("label"))
    )
    after = (
        cross_validate(flipped_df, Logistic(), 3)
        .scores.toPandas()
        .set_index("id")
        .sort_index()
    )
    np.testing.assert_array_equal(
        np.isclose(before.score, after.score, rtol=1e-9), before.fold == 0
    )


def test_stratified_folds_distribute_each_class_evenly(examples):
    scores = cross_validate(examples, Logistic(), 3, stratified=True).scores.toPandas()
    assert scores.fold.isna().equals(scores.label.isna())
    assert all(
        np.ptp(folds.value_counts()) <= 1 for _, folds in scores.groupby("label").fold
    )


def test_unlabelled_rows_get_mean_score_of_fold_models(examples):
    cv_result = cross_validate(examples, Forest(5, max_depth=3, feature_share=0.7), 3)
    unlabelled_df = examples.where("label IS NULL")
    scores_by_model = [
        model.transform(unlabelled_df).sort("id").select("score").collect()
        for model in cv_result.models
    ]
    actual = cv_result.scores.where("fold IS NULL").sort("id").select("score").collect()
    np.testing.assert_allclose(actual, np.mean(scores_by_model, axis=0))
    assert cv_result.scores.count() == examples.count()
    assert list(cv_result.auc_report()) == ["pooled", "fold 0", "fold 1", "fold 2"]

    most_important, _, least_important = rank_feature_importances(
        cv_result.models, ["noise", "a", "constant"]
    )
    assert (most_important.feature, most_important.n_models_used) == ("a", 3)
    assert least_important == ("constant", 0, 0)


@pytest.mark.parametrize(
    "errors, expected",
    [
        ([3, 2, 2, 2, 1], (2, 4)),
        ([3, 4, 2, 5, 1], (5, 5)),
        ([1, 2], (1, 2)),
        ([None, None, None], (3, 3)),
    ],
)
def test_early_stopping_respects_patience(errors, expected):
    assert boosting.early_stop(errors, patience=2) == expected


def test_boosted_classifier_uses_best_auc_round_and_respects_max_leaves(examples):
    train_df = filter_labelled(examples).where("id % 2 = 0")
    validation_df = filter_labelled(examples).where("id % 2 = 1")
    learner = boosting.BoostedClassifier(
        rounds=6, rate=0.9, max_depth=8, patience=9, max_leaves=8, row_share=0.5
    )
    model = learner.fit(train_df, validation_df)
    scored_pdf = model.transform(validation_df).select("label", "score").toPandas()
    assert model.best_round == 1 + np.argmin(model.errors)
    assert 1 - min(model.errors) == pytest.approx(
        pairwise_auc(scored_pdf.label, scored_pdf.score)
    )
    assert max(len(tree.leaves) for tree in model.grown) == 8


def test_boosting_stops_early_and_fits_each_round_once(examples, monkeypatch):
    fitted_rounds = []
    original_grow = boosting.Booster._grow
    monkeypatch.setattr(
        boosting.Booster,
        "_grow",
        lambda self, df, n: fitted_rounds.append(n) or original_grow(self, df, n),
    )
    train_df = filter_labelled(examples).where("id % 2 = 0")
    validation_df = filter_labelled(examples).where("id % 2 = 1")
    model = boosting.BoostedClassifier(
        rounds=10_000, rate=0.5, max_depth=5, patience=2
    ).fit(train_df, validation_df)
    assert fitted_rounds == list(range(1, model.best_round + 3))


def test_margins_persist_across_checkpoints_and_match_reported_errors(
    examples, monkeypatch
):
    train_df = filter_labelled(examples).where("id % 2 = 0")
    validation_df = filter_labelled(examples).where("id % 2 = 1")
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 2)
    model = boosting.BoostedRegressor(
        rounds=5, rate=0.5, max_depth=1, patience=1, row_share=0.9
    ).fit(train_df, validation_df)
    assert model.errors == sorted(model.errors, reverse=True)
    assert model.errors == pytest.approx(boosting.rmse_by_round(model, validation_df))
    rmse = (
        model.transform(validation_df)
        .agg(F.expr("sqrt(avg(pow(score - label, 2)))"))
        .first()[0]
    )
    assert rmse == pytest.approx(model.errors[4])


def test_pruning_unused_features_preserves_trees_and_scores(examples, monkeypatch):
    def fit_and_score():
        model = boosting.BoostedClassifier(rounds=3, rate=0.5, max_depth=1).fit(
            filter_labelled(examples)
        )
        return model.grown, model.transform(examples).sort("id").collect()

    trees, scored_rows = fit_and_score()
    assert {feature for tree in trees for feature, _, _ in tree.splits.values()} == {1}
    monkeypatch.setattr(boosting, "NARROW", 0)
    assert fit_and_score() == (trees, scored_rows)


def test_boosting_without_any_split_predicts_the_mean(examples):
    model = boosting.BoostedRegressor(
        rounds=2, rate=0.5, max_depth=3, min_leaf_rows=10**6
    ).fit(filter_labelled(examples))
    [(score,)] = model.transform(examples).select("score").distinct().collect()
    assert score == pytest.approx(examples.agg(F.avg("label")).first()[0])


def test_boosted_scores_are_calibrated_and_identify_rare_high_risk_segment(spark):
    columns = (
        "id",
        "int(id < 100) AS rare",
        "pmod(hash(id), 9) AS noise",
        "int(id % 20 < if(id < 100, 16, 1)) AS y",
    )
    table = FeatureTable.pack(
        spark.range(10_000).selectExpr(*columns), ["noise", "rare"]
    )
    learner = boosting.BoostedClassifier(
        rounds=4, rate=0.2, max_depth=8, max_leaves=2, min_leaf_rows=60
    )
    with training_examples(table, "id", "y") as train_df:
        scored_pdf = (
            learner.fit(train_df)
            .transform(train_df)
            .select("id", "label", "score")
            .toPandas()
        )
    assert scored_pdf.score.mean() == pytest.approx(scored_pdf.label.mean(), abs=0.01)
    assert (scored_pdf.score > 0.5).equals(scored_pdf.id < 100)


def test_fit_raises_when_not_converged_within_max_iterations(
    spark, examples, monkeypatch
):
    with pytest.raises(RuntimeError, match="not converged"):
        DeduplicatingLearner(KernelSvm(max_iterations=2)).fit(filter_labelled(examples))
    monkeypatch.setattr("foldsmith.models.zones.MAX_REFINEMENTS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        fit_zones(
            spark.range(9).selectExpr(
                "40 + id * 1e-5 AS latitude", "-74D AS longitude"
            ),
            3,
        )


def test_prune_tree_collapses_nodes_below_min_split():
    structure = {
        "leftChild": [1, 2, -1, -1, -1],
        "rightChild": [4, 3, -1, -1, -1],
        "featureIndex": [0, 1, -1, -1, -1],
    }
    node_stats = {
        "rawCount": [20, 9, 4, 5, 11],
        "prediction": [0.0, 0.1, 0.2, 0.3, 0.4],
        "gain": [0.9, 2, 0, 0, 0],
    }
    actual = [
        [
            array.tolist()
            for array in prune_tree(pa.table(structure | node_stats), min_split, 2)
        ]
        for min_split in (9, 10, 21)
    ]
    assert actual == [
        [[0.2, 0.3, 0.4], [0.5, 0.5]],
        [[0.1, 0.1, 0.4], [1, 0]],
        [[0, 0, 0], [0, 0]],
    ]


def test_min_split_allows_small_leaves_but_does_not_split_them(spark):
    df = spark.range(100).selectExpr(
        "id", "least(id, 4) AS x", "int(id IN (0, 2, 3)) AS y"
    )
    with training_examples(FeatureTable.pack(df, ["x"]), "id", "y") as train_df:
        scored_df = (
            Forest(2, min_split=10, resample=False).fit(train_df).transform(train_df)
        )
        assert [row.score for row in scored_df.sort("id").collect()] == [0.75] * 4 + [
            0
        ] * 96


def test_autoencoder_is_lossless_when_code_size_equals_data_rank(spark):
    rng = np.random.default_rng(5)
    values = rng.normal(size=(50, 2)) @ rng.normal(size=(2, 6)) + 3
    df = create_local_dataframe(
        spark, [(row,) for row in values.tolist()], "x array<double>"
    )
    autoencoder = Autoencoder.from_bytes(
        Autoencoder.fit(df, "x", width=6, code_size=2, scale=10).to_bytes()
    )
    np.testing.assert_allclose(
        autoencoder.decode(autoencoder.encode(values)), values / 10, atol=1e-8
    )


@pytest.mark.parametrize("distinct, expected", [(0, 0), (1, 1), (4, 4), (40, 6)])
def test_points_in_single_grid_cell_yield_expected_zone_count(
    spark, distinct, expected
):
    points_df = spark.range(3 * distinct).selectExpr(
        "40 + id div 3 * 1e-5 AS latitude", "-74D AS longitude"
    )
    zones, zone_stats = fit_zones(points_df, 6)
    assert len(zones.centres) == expected
    assert sum(stats.n_points for stats in zone_stats) == 3 * distinct


def test_equidistant_centroids_resolve_to_lowest_zone_id(spark):
    zones = Zones(np.array([[0.3, 0.0], [0.1, 0.0]]))
    df = spark.createDataFrame([(0.2,), (0.19,), (None,)], "north double")
    assert df.select(
        zones.locate(Point(F.col("north"), F.lit(0.0)))["zone"]
    ).collect() == [(0,), (1,), (None,)]
