"""Fold assignment, baselines, feature selection and model persistence, using only the application table."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.batches import create_local_dataframe
from foldsmith.functions.randomness import DEFAULT_SEED, labelled_fold
from foldsmith.models.boosting import BoostedClassifier
from foldsmith.models.examples import ID, SCORE, training_examples, with_feature_vectors
from foldsmith.models.linear import Logistic, LogisticModel
from foldsmith.models.validation import (
    FOLD,
    CrossValidationResult,
    cross_validate,
    fit_fold_models,
    rank_feature_importances,
)
from foldsmith.operators.cleaning import numeric_columns
from foldsmith.operators.encoding import OneHotEncoding
from foldsmith.operators.features import FEATURES, FeatureTable
from foldsmith.operators.metrics import roc_auc, with_overall_group
from foldsmith.operators.neighbours import RANGE_COLUMN, nearest_neighbours
from foldsmith.operators.reshaping import melt, split_labelled
from foldsmith.operators.splits import assign_folds
from foldsmith.operators.target_statistics import cross_validated_group_mean
from foldsmith.plans.credit import scoring
from foldsmith.plans.credit.applicants import KEY, LABEL, EXTERNAL_SCORES
from foldsmith.plans.credit.score_files import write_scores
from foldsmith.session import map_concurrently, run_concurrently
from foldsmith.sources import storage
from foldsmith.sources.outputs import JobOutput
from foldsmith.sources.tables import load_table

FOLDS = 5
SELECTION_MODEL = BoostedClassifier(
    rounds=10, rate=0.1, max_depth=4, min_leaf_rows=60, row_share=0.87
)


def _load_labelled_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_labelled(load_table(spark, data_dir, "applications"), LABEL)[0]


def _pack_numeric_features(applications: DataFrame) -> FeatureTable:
    return FeatureTable.pack(
        applications, numeric_columns(applications, excluding=[KEY, LABEL])
    )


def fold_assignment(
    spark: SparkSession, data_dir: str, folds: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each labelled application a random and a stratified fold, for reuse across models.

    Fold sizes differ by at most one. For `stratified_fold`, this also holds within each class.
    """
    folds_df = assign_folds(
        _load_labelled_applications(spark, data_dir).select(KEY, LABEL),
        KEY,
        folds,
        FOLD,
        seed,
    )
    return assign_folds(folds_df, KEY, folds, "stratified_fold", seed, strata=[LABEL])


def out_of_fold_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline scores: the out-of-fold default rate for each applicant's organization type.

    Uses the same folds as the other five-fold models, so their AUCs are comparable.
    """
    applications = load_table(spark, data_dir, "applications").select(
        KEY, LABEL, "organization_type", labelled_fold(KEY, LABEL, FOLDS).alias(FOLD)
    )
    return cross_validated_group_mean(
        applications, ["organization_type"], LABEL, FOLDS, SCORE
    ).select(KEY, FOLD, SCORE)


def score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each external score, per fold and overall (fold -1).

    The variation across folds shows how much of a difference in AUC is noise.
    """
    applications = _load_labelled_applications(spark, data_dir).withColumn(
        FOLD, labelled_fold(KEY, LABEL, FOLDS)
    )
    scores = melt(
        applications, EXTERNAL_SCORES, "double", keep=[LABEL, FOLD]
    ).withColumnRenamed("column_name", "model")
    return roc_auc(with_overall_group(scores, FOLD), LABEL, "value", ["model", FOLD])


def feature_importance_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int | None = None,
) -> DataFrame:
    """Rank the numeric application columns by feature importance across five forests, one per fold.

    `n_folds_used` distinguishes consistently useful features from those a single forest selected by chance.
    """
    feature_table = _pack_numeric_features(_load_labelled_applications(spark, data_dir))
    with training_examples(feature_table, KEY, LABEL, fits=FOLDS) as examples:
        forests = fit_fold_models(
            examples, scoring.FOREST.limited(trees).learner, FOLDS
        )
    output = JobOutput(spark, "feature_importance_report", output_dir)
    ranking = scoring.write_importances(output, forests, feature_table.names)
    ranked_rows = [(*entry, rank) for rank, entry in enumerate(ranking, start=1)]
    return create_local_dataframe(
        spark,
        ranked_rows,
        "feature string, importance double, n_folds_used int, place int",
    )


def feature_selection_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rounds: int = SELECTION_MODEL.rounds,
) -> DataFrame:
    """Compare cross-validated AUC using all features, those with positive importance, and the top half.

    Also writes a submission for each of the two reduced feature sets.
    """
    output = JobOutput(spark, "feature_selection_refit", output_dir)
    feature_table = _pack_numeric_features(load_table(spark, data_dir, "applications"))

    def run_cross_validation(features: FeatureTable) -> CrossValidationResult:
        with training_examples(features, KEY, LABEL, fits=FOLDS) as examples:
            return cross_validate(
                examples, replace(SELECTION_MODEL, rounds=rounds), FOLDS
            )

    full_cv_result = run_cross_validation(feature_table)
    ranking = rank_feature_importances(full_cv_result.models, feature_table.names)
    ranked_features = [entry.feature for entry in ranking]
    feature_subsets = {
        "all": ranked_features,
        "positive": [entry.feature for entry in ranking if entry.importance > 0],
        "top_half": ranked_features[: len(ranked_features) // 2],
    }

    def evaluate_subset(subset_name: str) -> tuple:
        feature_names = feature_subsets[subset_name]
        cv_result = full_cv_result
        if subset_name != "all":
            # If no feature is useful, the full models already predict a constant, so reuse their result.
            cv_result = (
                run_cross_validation(feature_table.only(feature_names))
                if feature_names
                else full_cv_result
            )
            unlabelled_scores = cv_result.scores.filter(
                f"{FOLD} IS NULL"
            ).withColumnRenamed(ID, KEY)
            write_scores(output, f"{subset_name}_submission", unlabelled_scores)
        return subset_name, len(feature_names), feature_names, cv_result.pooled_auc()

    results = map_concurrently(spark, evaluate_subset, feature_subsets)
    return create_local_dataframe(
        spark,
        results,
        "selection string, n_features int, features array<string>, auc double",
    )


def credit_boosted_tree_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rounds: int | None = None,
    max_leaves: int = scoring.BOOSTED.learner.max_leaves,
    min_leaf_rows: int = scoring.BOOSTED.learner.min_leaf_rows,
) -> DataFrame:
    """Export a boosted credit default model as a rules table for auditing or in-database scoring.

    Node k of a tree routes an application to node 2k if its `feature` (0 if missing) is at most `threshold`,
    and otherwise to 2k + 1. The predicted probability is the sigmoid of the sum of `base` and the leaf `value`
    from every tree. `n_rows` counts the labelled applications that reach a node.
    """
    learner = replace(
        scoring.BOOSTED.limited(rounds).learner,
        max_leaves=max_leaves,
        min_leaf_rows=min_leaf_rows,
    )
    feature_table = _pack_numeric_features(_load_labelled_applications(spark, data_dir))
    with training_examples(feature_table, KEY, LABEL) as examples:
        model = learner.fit(examples)
        leaf_counts = (
            examples.select(F.posexplode(model.leaves()).alias("tree", "leaf"))
            .groupBy("tree", "leaf")
            .count()
        )
        ancestors_expr = "explode(transform(sequence(0, length(bin(leaf)) - 1), up -> shiftright(leaf, up))) AS node"
        path_nodes = leaf_counts.selectExpr("tree + 1 AS tree", ancestors_expr, "count")
        node_counts = path_nodes.groupBy("tree", "node").agg(
            F.sum("count").alias("n_rows")
        )
        rules = model.rules(spark, feature_table.names).join(
            node_counts, ["tree", "node"]
        )
        result = rules.select(
            "tree", "node", "feature", "threshold", "value", "n_rows", "base"
        )
        return JobOutput(spark, "credit_boosted_tree_table", output_dir).write_table(
            "rules", result
        )


@dataclass(frozen=True)
class Scorecard:
    """A logistic regression model bundled with its imputation values and one-hot encoder."""

    fills: Mapping[str, float]
    encoder: OneHotEncoding
    model: LogisticModel

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
    ) -> Scorecard:
        means, encoder = run_concurrently(
            labelled_df.sparkSession,
            lambda: labelled_df.agg(
                *(F.zeroifnull(F.avg(name)).alias(name) for name in numeric_cols)
            )
            .first()
            .asDict(),
            lambda: OneHotEncoding.fit(labelled_df, categorical_cols),
        )
        with training_examples(
            cls._features(labelled_df, means, encoder), KEY, LABEL
        ) as examples:
            return cls(means, encoder, Logistic().fit(examples))

    @staticmethod
    def _features(
        df: DataFrame, fill_values: Mapping[str, float], encoder: OneHotEncoding
    ) -> FeatureTable:
        imputed_df = df.withColumn(
            FEATURES,
            F.array(
                *(F.coalesce(name, F.lit(fill_values[name])) for name in fill_values)
            ),
        )
        return encoder.append_sparsely_to(
            FeatureTable(imputed_df, dict.fromkeys(fill_values, "double"))
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a `score` column with the predicted probability."""
        return self.model.transform(
            with_feature_vectors(self._features(df, self.fills, self.encoder))
        ).drop(FEATURES)

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_bytes(spark, path, json.dumps(asdict(self), indent=1).encode())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorecard:
        payload = json.loads(storage.read_bytes(spark, path))
        return cls(
            payload["fills"],
            OneHotEncoding(**payload["encoder"]),
            LogisticModel(**payload["model"]),
        )


def saved_model_rescoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every application with a newly fitted scorecard and with its saved and reloaded copy.

    Matching scores confirm that the saved file contains everything needed to score elsewhere.
    """
    applications = load_table(spark, data_dir, "applications")
    model_path = JobOutput(spark, "saved_model_rescoring", output_dir).path(
        "scorecard.json"
    )
    scorecard = Scorecard.fit(
        split_labelled(applications, LABEL)[0], EXTERNAL_SCORES, ["name_education_type"]
    )
    scorecard.save(spark, model_path)
    reloaded_scorecard = Scorecard.load(spark, model_path)
    rescored_df = reloaded_scorecard.transform(applications).withColumnRenamed(
        SCORE, "reloaded_score"
    )
    return scorecard.transform(rescored_df).select(KEY, SCORE, "reloaded_score")


def approximate_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unlabelled application by a vote of its three nearest labelled neighbours on external scores.

    Approximate neighbours would be sufficient, but an exact search costs no more in three dimensions.
    """
    applications = load_table(spark, data_dir, "applications").dropna(
        subset=EXTERNAL_SCORES
    )
    labelled_df, unlabelled_df = split_labelled(
        applications.select(KEY, LABEL, F.array(*EXTERNAL_SCORES).alias("point")), LABEL
    )
    return nearest_neighbours(unlabelled_df, labelled_df, KEY, LABEL).select(
        KEY,
        F.col("neighbours.id").alias("neighbour_ids"),
        F.sqrt(F.array_max("neighbours.squared_distance")).alias("distance"),
        RANGE_COLUMN().alias("predicted"),
    )
