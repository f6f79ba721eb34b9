"""Cross-validation and repeated holdout validation. All splits are fitted concurrently on the cluster."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.randomness import DEFAULT_SEED, labelled_fold
from foldsmith.functions.scalar import flag
from foldsmith.models.binned import BinnedExamples, FeatureBins, binned
from foldsmith.models.examples import (
    FOLD,
    ID,
    LABEL,
    SCORE,
    Learner,
    Model,
    filter_labelled,
)
from foldsmith.operators.joins import Lookup, left_join_lookups
from foldsmith.operators.metrics import (
    OVERALL_GROUP,
    accuracy,
    to_percent,
    roc_auc,
    with_overall_group,
)
from foldsmith.operators.reshaping import union_all
from foldsmith.operators.splits import assign_folds, is_held_out
from foldsmith.session import map_concurrently
from foldsmith.workspace import ScratchDirectory, materialize


class FeatureImportance(NamedTuple):
    feature: str
    importance: float
    n_models_used: int


def rank_feature_importances(
    models: Sequence[Model], feature_names: Sequence[str]
) -> list[FeatureImportance]:
    """Rank features by descending mean importance across tree models, breaking ties by name."""
    importances = np.array([model.importances for model in models])
    ranking = map(
        FeatureImportance,
        feature_names,
        importances.mean(axis=0).tolist(),
        (importances > 0).sum(axis=0).tolist(),
    )
    return sorted(ranking, key=lambda entry: (-entry.importance, entry.feature))


def predicted_label() -> Column:
    return flag(F.col(SCORE) > 0.5)


@dataclass(frozen=True)
class CrossValidationResult:
    """The per-fold models, and the `id`, `label`, `fold` and `score` of every example.

    Labelled examples get their out-of-fold score. Unlabelled examples have no fold and get the mean
    score of all models.
    """

    models: Sequence[Model]
    scores: DataFrame

    def pooled_auc(self) -> float | None:
        return roc_auc(self.scores, LABEL, SCORE).first().auc

    def auc_report(self) -> dict[str, float | None]:
        """Return the AUC of each fold and the pooled AUC of all out-of-fold scores."""
        aucs = roc_auc(
            with_overall_group(self.scores, FOLD), LABEL, SCORE, [FOLD]
        ).collect()
        return {
            "pooled" if row.fold == OVERALL_GROUP else f"fold {row.fold}": row.auc
            for row in sorted(aucs)
        }


def _with_folds(
    examples: DataFrame, folds: int, stratified: bool, seed: int
) -> DataFrame:
    if not stratified:
        return examples.withColumn(FOLD, labelled_fold(ID, LABEL, folds, seed))
    assignments_df = assign_folds(
        filter_labelled(examples).select(ID, LABEL),
        ID,
        folds,
        FOLD,
        seed,
        strata=[LABEL],
    )
    return left_join_lookups(examples, Lookup.of(assignments_df.drop(LABEL), [ID]))


def _fit_fold(folds_df: DataFrame, learner: Learner, fold: int) -> Model:
    return learner.fit(
        folds_df.filter(f"{FOLD} != {fold}"), folds_df.filter(f"{FOLD} = {fold}")
    )


def fit_fold_models(
    examples: DataFrame, learner: Learner, folds: int, seed: int = DEFAULT_SEED
) -> list[Model]:
    """Fit the same per-fold models as `cross_validate`, without scoring the examples."""
    folds_df = _with_folds(examples, folds, stratified=False, seed=seed)
    return map_concurrently(
        examples.sparkSession,
        lambda fold: _fit_fold(folds_df, learner, fold),
        range(folds),
    )


@contextmanager
def binned_folds(
    examples: DataFrame,
    folds: int,
    max_bins: int,
    stratified: bool = False,
    seed: int = DEFAULT_SEED,
) -> Iterator[BinnedExamples]:
    """Materialize the examples, assign folds and bin the features for reuse across `cross_validate` calls.

    All folds share the same bin edges, which don't depend on label values.
    """
    with ScratchDirectory(examples.sparkSession, "examples") as scratch:
        folds_df = _with_folds(
            scratch.table("examples", examples), folds, stratified, seed
        )
        with binned(
            folds_df, FeatureBins.fit(filter_labelled(folds_df), max_bins, seed), folds
        ) as binned_examples:
            yield binned_examples


def cross_validate(
    examples: DataFrame | BinnedExamples,
    learner: Learner,
    folds: int,
    stratified: bool = False,
    seed: int = DEFAULT_SEED,
) -> CrossValidationResult:
    """Run k-fold cross-validation. `stratified` folds preserve the class balance, at the cost of a join.

    Examples from `binned_folds` already have folds assigned and require a learner with `fit_folds`.
    """
    if isinstance(examples, BinnedExamples):
        models = learner.fit_folds(examples, folds)
        fold_scores = [
            _score_out_of_fold(examples, model, fold)
            for fold, model in enumerate(models)
        ]
        return CrossValidationResult(models, materialize(_average_scores(fold_scores)))
    examples = _with_folds(examples, folds, stratified, seed)

    def fit_and_score(fold: int) -> tuple[Model, DataFrame]:
        model = _fit_fold(examples, learner, fold)
        unseen_df = examples.filter(f"coalesce({FOLD}, {fold}) = {fold}")
        return model, materialize(
            model.transform(unseen_df).select(ID, LABEL, FOLD, SCORE)
        )

    models, fold_scores = zip(
        *map_concurrently(examples.sparkSession, fit_and_score, range(folds))
    )
    return CrossValidationResult(models, _average_scores(fold_scores))


def _score_out_of_fold(examples: BinnedExamples, model: Model, fold: int) -> DataFrame:
    return examples.scored(
        lambda partition: ~partition.is_train(fold), model.predictor()
    )


def _average_scores(fold_scores: Sequence[DataFrame]) -> DataFrame:
    return (
        union_all(fold_scores).groupBy(ID, LABEL, FOLD).agg(F.avg(SCORE).alias(SCORE))
    )


def percent_correct(scored_df: DataFrame, label_col: str = LABEL) -> float | None:
    """Return the accuracy on labelled examples as a percentage, rounded to two decimal places."""
    return scored_df.agg(to_percent(accuracy(label_col, predicted_label()))).first()[0]


def repeated_holdout(
    examples: DataFrame,
    learners: Mapping[str, tuple[Learner, int]],
    seed: int = DEFAULT_SEED,
) -> dict[str, list[float]]:
    """Return each learner's `percent_correct` on repeated random holdout splits.

    `learners` maps each name to a learner and its number of repeats. All learners use the same splits.
    """

    def evaluate_split(task: tuple[str, int]) -> float | None:
        name, repeat = task
        held_out = is_held_out(ID, seed=seed + repeat)
        model = learners[name][0].fit(filter_labelled(examples).filter(~held_out))
        return percent_correct(
            model.transform(filter_labelled(examples).filter(held_out))
        )

    tasks = [
        (name, repeat)
        for name, (_, n_repeats) in learners.items()
        for repeat in range(n_repeats)
    ]
    results = {name: [] for name in learners}
    for (name, _), accuracy_pct in zip(
        tasks, map_concurrently(examples.sparkSession, evaluate_split, tasks)
    ):
        if accuracy_pct is not None:
            results[name].append(accuracy_pct)
    return results
