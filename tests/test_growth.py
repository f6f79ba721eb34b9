"""Tests that compare trees trained on binned examples with an exhaustive split search, across partition counts."""

import numpy as np
import pytest

from foldsmith import settings
from foldsmith.models import binned, boosting
from foldsmith.models.examples import as_examples
from foldsmith.models.validation import binned_folds, cross_validate
from foldsmith.operators.features import FeatureTable

FEATURE_NAMES = ["a", "b", "rare"]


@pytest.fixture(scope="module")
def rows(spark):
    feature_exprs = (
        "pmod(hash(id), 20) AS a",
        "pmod(hash(-id), 5) AS b",
        "if(id % 13 = 0, id % 3, 0) AS rare",
    )
    label_expr = (
        "if(id % 10 = 0, NULL, int(pmod(hash(id, 7), 40) < a + b * rare * 3)) AS y"
    )
    return (
        spark.range(0, 900, 1, 3)
        .selectExpr("id", *feature_exprs)
        .selectExpr("*", label_expr)
    )


@pytest.fixture(params=[10**9, 3_000], ids=["one_partition", "three_partitions"])
def table(request, spark, rows):
    spark.conf.set(settings.VALUES_PER_PARTITION.key, request.param)
    try:
        with binned_folds(
            as_examples(FeatureTable.pack(rows, FEATURE_NAMES), "id", "y"),
            2,
            max_bins=32,
        ) as examples:
            yield examples
    finally:
        spark.conf.unset(settings.VALUES_PER_PARTITION.key)


def predict_with_exact_tree(train, test, depth, min_leaf=1, min_split=2):
    """Fit a regression tree by exhaustive split search and return the weighted leaf mean for each test row."""

    def weighted_sse(pdf):
        return (pdf.w * (pdf.y - np.average(pdf.y, weights=pdf.w)) ** 2).sum()

    predictions = test.a * 0 + np.average(train.y, weights=train.w)
    splits = []
    for feature in FEATURE_NAMES if depth and len(train) >= min_split else []:
        for threshold in train[feature].unique():
            children = (
                train[train[feature] <= threshold],
                train[train[feature] > threshold],
            )
            if min(map(len, children)) >= min_leaf:
                splits.append(
                    (round(sum(map(weighted_sse, children)), 9), feature, threshold)
                )
    if splits and min(splits)[0] < weighted_sse(train) - 1e-9:
        _, feature, threshold = min(splits)
        for is_left in (True, False):
            child_train, child_test = (
                pdf[(pdf[feature] <= threshold) == is_left] for pdf in (train, test)
            )
            predictions[child_test.index] = predict_with_exact_tree(
                child_train, child_test, depth - 1, min_leaf, min_split
            )
    return predictions


def scored(rows, table, learner):
    return (
        cross_validate(table, learner, 2)
        .scores.toPandas()
        .merge(rows.toPandas(), on="id")
    )


def test_boosting_trains_folds_together_and_matches_exact_newton_step(
    rows, table, monkeypatch
):
    tree_counts, grow = [], boosting.grow
    monkeypatch.setattr(
        boosting,
        "grow",
        lambda examples, specs: tree_counts.append(len(specs)) or grow(examples, specs),
    )
    learner = boosting.BoostedClassifier(
        rounds=1, rate=0.5, max_depth=2, min_leaf_rows=20, positive_weight=5.0
    )
    actual = scored(rows, table, learner).assign(w=lambda pdf: 1 + 4 * pdf.y)

    def predict_out_of_fold(fold):
        train = actual[actual.fold == 1 - fold]
        mean = np.average(train.y, weights=train.w)
        newton_steps = (
            predict_with_exact_tree(train, actual, 2, min_leaf=20) - mean
        ) / (mean * (1 - mean))
        return (1 / (1 + (1 - mean) / mean * np.exp(-0.5 * newton_steps))).where(
            actual.fold != 1 - fold
        )

    assert (tree_counts, len(actual)) == ([2], 900)
    np.testing.assert_allclose(
        actual.score,
        np.nanmean([predict_out_of_fold(0), predict_out_of_fold(1)], axis=0),
        rtol=1e-5,
    )


def test_dominant_value_gets_its_own_bin():
    edges = binned._compute_bin_edges(
        np.concatenate([np.zeros(10_000), np.arange(-50, 51)]), 32
    )
    assert edges.tolist() == [-0.5, 0.5, np.inf]
