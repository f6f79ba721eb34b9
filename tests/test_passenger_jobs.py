"""Tests for the passenger jobs that have no reference SQL query."""

import numpy as np
import pandas as pd
import pytest

from foldsmith.operators.cleaning import with_expressions
from foldsmith.plans.passengers import exploration, features, survival
from foldsmith.plans.passengers.features import BAND_COLUMNS, KEY
from tests.support import (
    read_pandas_df,
    fit_logistic_regression,
    read_csv_output,
    read_json_report,
)

MIN_ACCURACY_PERCENT = 74


@pytest.mark.parametrize(
    "job",
    [
        survival.survival_household_prediction,
        survival.survival_banded_prediction,
        survival.survival_decision_tree,
        survival.survival_kernel_classifier,
    ],
)
def test_predictions_cover_all_passengers_and_exceed_min_accuracy(
    spark, large, tmp_path, job
):
    job_kwargs = {"rounds": 20} if job is survival.survival_household_prediction else {}
    predictions = job(spark, large, str(tmp_path), **job_kwargs).toPandas()
    labelled_pdf = predictions.dropna(subset="survived")
    assert sorted(predictions[KEY]) == sorted(read_pandas_df(large, "passengers")[KEY])
    assert predictions.predicted.isin([0, 1]).all()
    accuracy = 100 * (labelled_pdf.predicted == labelled_pdf.survived).mean()
    assert accuracy > MIN_ACCURACY_PERCENT
    assert read_json_report(tmp_path / job.__name__ / "accuracy.json") == {
        "percent_correct": round(accuracy, 2)
    }

    if job.__name__.endswith("_prediction"):
        submission = (
            read_csv_output(tmp_path / job.__name__ / "submission")
            .set_index("PassengerId")
            .Survived
        )
        assert (
            submission.to_dict()
            == predictions[predictions.survived.isna()]
            .set_index(KEY)
            .predicted.to_dict()
        )


def test_decision_tree_grows_until_no_split_reduces_impurity(spark, awkward):
    predictions_df = survival.survival_decision_tree(spark, awkward).join(
        features.banded_features(spark, awkward), KEY
    )
    pdf = predictions_df.fillna(-1, BAND_COLUMNS).toPandas()
    assert (pdf.groupby(BAND_COLUMNS).leaf.nunique() == 1).all()
    assert pdf.predicted.eq(pdf.probability > 0.5).all()
    for _, leaf in pdf.dropna(subset="survived").groupby("leaf"):
        np.testing.assert_allclose(leaf.probability, leaf.survived.mean())
        for band_col in BAND_COLUMNS:
            np.testing.assert_allclose(
                leaf.groupby(band_col).survived.mean(), leaf.survived.mean()
            )


def test_kernel_classifier_gives_equal_margins_for_identical_features(spark, awkward):
    predictions_df = survival.survival_kernel_classifier(spark, awkward).join(
        features.banded_features(spark, awkward), KEY
    )
    pdf = predictions_df.fillna(-1, BAND_COLUMNS).toPandas()
    assert (pdf.groupby(BAND_COLUMNS).margin.nunique() == 1).all()
    assert pdf.predicted.eq(pdf.margin > 0).all()


def test_model_comparison_evaluates_six_models(spark, large):
    comparison_df = survival.survival_model_comparison(
        spark, large, repeats=2, rounds=15, trees=20
    )
    actual = comparison_df.toPandas().set_index("model")
    assert list(actual.index) == [
        "logistic",
        "kernel_svm",
        "knn",
        "tree",
        "forest",
        "boosted",
    ]
    assert (actual.repeats == 2).all()
    assert actual.mean_accuracy.between(68, 100).all()


def test_banded_comparison_evaluates_five_models(spark, small):
    actual = (
        survival.survival_banded_comparison(spark, small, repeats=3, trees=20)
        .toPandas()
        .set_index("model")
    )
    assert list(actual.index) == ["logistic", "kernel_svm", "knn", "tree", "forest"]
    assert (actual.repeats == 3).all()
    survival_rate = 100 * read_pandas_df(small, "passengers").survived.mean()
    assert (actual.mean_accuracy > max(survival_rate, 100 - survival_rate)).all()


def test_predictive_title_has_highest_feature_importance(spark, small, tmp_path):
    # Use synthetic names so that the title alone determines the label.
    overrides = {
        "name": f"concat('S', {KEY}, ', T', {KEY} % 40, '. G')",
        "survived": f"int({KEY} % 40 = 9)",
    }
    passengers_df = with_expressions(
        spark.read.parquet(f"{small}/passengers.parquet"), overrides
    )
    passengers_df.write.parquet(f"{tmp_path}/passengers.parquet")
    actual = survival.survival_feature_importance(
        spark, str(tmp_path), trees=20
    ).toPandas()
    assert actual.feature[0] == "title_t9"
    assert actual.feature.str.startswith("title_").sum() == 40


def test_household_features_are_ranked_by_importance(spark, awkward):
    actual = survival.survival_feature_importance(spark, awkward, trees=20).toPandas()
    assert actual.importance.is_monotonic_decreasing
    assert actual.importance.sum() == pytest.approx(1)
    assert {
        "sex_female",
        "title_mr",
        "pclass_1",
        "family_size_big",
        "no_lost_woman",
        "name_bin",
    } <= set(actual.feature)


def test_coefficients_match_newtons_method(spark, awkward):
    pdf = read_pandas_df(awkward, "passengers").dropna(subset="survived")
    flags = pd.DataFrame(
        {
            "female": pdf.sex == "female",
            "first_class": pdf.pclass == 1,
            "third_class": pdf.pclass == 3,
            "is_child": pdf.age <= 12,
            "is_alone": pdf.sibsp + pdf.parch == 0,
            "big_family": pdf.sibsp + pdf.parch > 3,
            "has_cabin": pdf.cabin.notna(),
            "low_fare": pdf.fare <= 8.662,
            "high_fare": pdf.fare >= 26,
        }
    )
    weights, intercept = fit_logistic_regression(flags, pdf.survived)
    actual = (
        survival.survival_logistic_coefficients(spark, awkward)
        .toPandas()
        .sort_values("place")
    )
    expected = dict(zip(flags, weights), intercept=intercept)
    assert dict(zip(actual.feature, actual.coefficient)) == pytest.approx(
        expected, abs=1e-4
    )
    assert actual.coefficient.is_monotonic_decreasing


def test_fare_bands_approximate_quintiles_with_exact_counts(spark, awkward):
    bands = exploration.approximate_fare_quantiles(spark, awkward).toPandas()
    fares = (
        read_pandas_df(awkward, "passengers").dropna(subset="survived").fare.dropna()
    )
    assert list(bands.n_passengers.cumsum()) == [
        (fares <= edge).sum() for edge in bands.high_edge
    ]
    assert bands.high_edge.iloc[-1] == fares.max()
    for band, edge in zip(bands.band, bands.high_edge):
        assert (
            (fares < edge).mean() - 0.002
            <= (band + 1) / 5
            <= (fares <= edge).mean() + 0.002
        )
