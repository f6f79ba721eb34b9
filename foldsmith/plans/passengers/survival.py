"""Passenger survival prediction jobs.

The features have few distinct combinations, so most learners train on deduplicated examples.
Random forests sample and count individual rows. Jobs use the full-size presets unless `rounds`,
`trees` or `repeats` is overridden.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.batches import create_local_dataframe
from foldsmith.functions.scalar import flag
from foldsmith.models.boosting import BoostedClassifier
from foldsmith.models.examples import (
    SCORE,
    Learner,
    Model,
    DeduplicatingLearner,
    as_examples,
    training_examples,
    with_feature_vectors,
)
from foldsmith.models.linear import KernelSvm, Logistic
from foldsmith.models.trees import DecisionTree, Forest
from foldsmith.models.validation import (
    percent_correct,
    predicted_label,
    rank_feature_importances,
    repeated_holdout,
)
from foldsmith.models.voting import NearestNeighbours
from foldsmith.operators.features import FeatureTable
from foldsmith.operators.joins import Lookup, left_join_lookups
from foldsmith.operators.neighbours import RANGE_COLUMN, nearest_neighbours
from foldsmith.operators.reshaping import split_labelled
from foldsmith.plans.passengers import features
from foldsmith.plans.passengers.features import KEY, LABEL
from foldsmith.sources.outputs import JobOutput
from foldsmith.sources.tables import load_table

MISSING_CODE = -1.0

HOUSEHOLD_BOOSTER = BoostedClassifier(rounds=300, rate=0.05, max_depth=3)
HOUSEHOLD_FOREST = Forest(trees=300, min_leaf_rows=4, class_weights=(0.745, 0.255))
BANDED_FOREST = Forest(trees=100)
BASELINE_LEARNERS = {
    "logistic": DeduplicatingLearner(Logistic(tolerance=1e-6)),
    "kernel_svm": DeduplicatingLearner(KernelSvm()),
    "knn": NearestNeighbours(),
    "tree": DeduplicatingLearner(DecisionTree()),
}


def _load_household_features(spark: SparkSession, data_dir: str) -> FeatureTable:
    return features.build_household_table(load_table(spark, data_dir, "passengers"))


def _load_banded_features(spark: SparkSession, data_dir: str) -> FeatureTable:
    banded_df = features.with_bands(load_table(spark, data_dir, "passengers"))
    return FeatureTable.pack(
        banded_df.select(KEY, LABEL, *features.BAND_COLUMNS), features.BAND_COLUMNS
    )


def _build_forest(preset: Forest, trees: int | None = None) -> Learner:
    return replace(preset, trees=trees or preset.trees)


def _build_household_booster(rounds: int | None) -> Learner:
    return DeduplicatingLearner(
        replace(HOUSEHOLD_BOOSTER, rounds=rounds or HOUSEHOLD_BOOSTER.rounds)
    )


def _fit(table: FeatureTable, learner: Learner) -> Model:
    labelled_table = table.with_rows(split_labelled(table.rows, LABEL)[0])
    if isinstance(learner, DeduplicatingLearner):
        return learner.fit(as_examples(labelled_table, KEY, LABEL, MISSING_CODE))
    with training_examples(labelled_table, KEY, LABEL, MISSING_CODE) as examples:
        return learner.fit(examples)


def _fit_and_predict(
    table: FeatureTable, learner: Learner, output: JobOutput
) -> DataFrame:
    """Fit on labelled passengers, report training accuracy, and return scores and predictions for all rows."""
    table = table.materialized()
    model = _fit(table, learner)
    # Score each distinct feature combination once, then join the scores back to the passengers.
    df = table.rows.select(
        KEY, LABEL, F.struct(*table.feature_columns).alias("combination")
    )
    combinations = (
        df.select("combination").distinct().select("combination", "combination.*")
    )
    scores = model.transform(
        with_feature_vectors(table.with_rows(combinations), MISSING_CODE)
    ).drop(*table.feature_columns)
    scored_df = left_join_lookups(df, Lookup.of(scores, ["combination"]))
    output.report("accuracy", {"percent_correct": percent_correct(scored_df, LABEL)})
    return scored_df.withColumn("predicted", predicted_label())


def _write_submission(predictions: DataFrame, output: JobOutput) -> DataFrame:
    _, unlabelled_df = split_labelled(predictions, LABEL)
    output.write_csv(
        "submission", unlabelled_df, {KEY: "PassengerId", "predicted": "Survived"}
    )
    return predictions.select(KEY, LABEL, "predicted")


def _compare_learners(
    table: FeatureTable, learners: Mapping[str, tuple[Learner, int]]
) -> DataFrame:
    with training_examples(
        table, KEY, LABEL, MISSING_CODE, fits=len(learners)
    ) as examples:
        accuracies = repeated_holdout(examples, learners)
    rows = [
        (name, len(scores), fmean(scores) if scores else None)
        for name, scores in accuracies.items()
    ]
    return create_local_dataframe(
        table.rows.sparkSession, rows, "model string, repeats int, mean_accuracy double"
    )


def survival_household_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rounds: int | None = None,
) -> DataFrame:
    """Predict survival with boosted trees on the household features, and write a submission."""
    output = JobOutput(spark, "survival_household_prediction", output_dir)
    return _write_submission(
        _fit_and_predict(
            _load_household_features(spark, data_dir),
            _build_household_booster(rounds),
            output,
        ),
        output,
    )


def survival_banded_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict survival with a random forest on the ordinal bands, and write a submission."""
    output = JobOutput(spark, "survival_banded_prediction", output_dir)
    return _write_submission(
        _fit_and_predict(
            _load_banded_features(spark, data_dir), _build_forest(BANDED_FOREST), output
        ),
        output,
    )


def survival_decision_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each passenger's leaf and survival probability from a fully grown tree on the ordinal bands.

    Its training accuracy is an approximate upper bound for these features.
    """
    output = JobOutput(spark, "survival_decision_tree", output_dir)
    predictions = _fit_and_predict(
        _load_banded_features(spark, data_dir), BASELINE_LEARNERS["tree"], output
    )
    return predictions.selectExpr(
        KEY, LABEL, "bigint(leaf) AS leaf", f"{SCORE} AS probability", "predicted"
    )


def survival_kernel_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each passenger's margin and prediction from an RBF-kernel SVM on the ordinal bands.

    Unlike a tree, its decision function is smooth, so adjacent bands get similar margins.
    """
    output = JobOutput(spark, "survival_kernel_classifier", output_dir)
    predictions = _fit_and_predict(
        _load_banded_features(spark, data_dir), BASELINE_LEARNERS["kernel_svm"], output
    )
    return predictions.select(KEY, LABEL, "margin", "predicted")


def survival_model_comparison(
    spark: SparkSession,
    data_dir: str,
    repeats: int | None = None,
    rounds: int | None = None,
    trees: int | None = None,
) -> DataFrame:
    """Compare the holdout accuracy of six learners on the household features, for model selection.

    Accuracies are averaged over repeated random holdouts, since a single split is noisy.
    """
    learners = {
        **{
            name: (learner, repeats or 10)
            for name, learner in BASELINE_LEARNERS.items()
        },
        "forest": (_build_forest(HOUSEHOLD_FOREST, trees), repeats or 50),
        "boosted": (_build_household_booster(rounds), repeats or 50),
    }
    return _compare_learners(_load_household_features(spark, data_dir), learners)


def survival_banded_comparison(
    spark: SparkSession, data_dir: str, repeats: int = 10, trees: int | None = None
) -> DataFrame:
    """Compare the holdout accuracy of five learners on the ordinal bands, for model selection."""
    learners = {**BASELINE_LEARNERS, "forest": _build_forest(BANDED_FOREST, trees)}
    return _compare_learners(
        _load_banded_features(spark, data_dir),
        {name: (learner, repeats) for name, learner in learners.items()},
    )


def survival_feature_importance(
    spark: SparkSession, data_dir: str, trees: int | None = None
) -> DataFrame:
    """Rank the household features by their importance in the class-weighted random forest."""
    table = _load_household_features(spark, data_dir)
    forest = _fit(table, _build_forest(HOUSEHOLD_FOREST, trees))
    ranking = enumerate(rank_feature_importances([forest], table.names), start=1)
    rows = [(entry.feature, entry.importance, rank) for rank, entry in ranking]
    return create_local_dataframe(
        spark, rows, "feature string, importance double, place int"
    )


def survival_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on nine binary features and rank its log-odds coefficients, highest first."""
    household_flags = features.household_flags()
    flags = {
        "female": flag(F.col("sex") == "female"),
        "first_class": flag(F.col("pclass") == 1),
        "third_class": flag(F.col("pclass") == 3),
        "is_alone": flag(features.count_relatives() == 0),
        "big_family": flag(
            features.count_relatives() > features.SMALL_FAMILY_THRESHOLD
        ),
        **{
            name: household_flags[name]
            for name in ("is_child", "has_cabin", "low_fare", "high_fare")
        },
    }
    table = FeatureTable.pack(
        load_table(spark, data_dir, "passengers").withColumns(flags), list(flags)
    )
    model = _fit(table, DeduplicatingLearner(Logistic()))
    coefficients = {**dict(zip(flags, model.weights)), "intercept": model.intercept}
    ranked_names = sorted(coefficients, key=lambda name: (-coefficients[name], name))
    rows = [
        (name, coefficients[name], rank)
        for rank, name in enumerate(ranked_names, start=1)
    ]
    return create_local_dataframe(
        spark, rows, "feature string, coefficient double, place int"
    )


def survival_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unlabelled passenger by majority vote of the three nearest labelled neighbours.

    Neighbour ids are included to make each prediction easy to explain.
    """
    age_fare_bins = (F.floor(F.zeroifnull(name) / 10) for name in ("age", "fare"))
    feature_vector = F.array(
        "pclass", flag(F.col("sex") == "female"), "sibsp", "parch", *age_fare_bins
    ).cast("array<double>")
    passengers = load_table(spark, data_dir, "passengers").select(
        KEY, LABEL, feature_vector.alias("point")
    )
    labelled_df, unlabelled_df = split_labelled(passengers, LABEL)
    return nearest_neighbours(unlabelled_df, labelled_df, KEY, LABEL).select(
        KEY,
        F.col("neighbours.id").alias("neighbour_ids"),
        F.array_max("neighbours.squared_distance")
        .cast("long")
        .alias("squared_distance"),
        RANGE_COLUMN().alias("predicted"),
    )
