"""Ensemble blending of scores from multiple models."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.batches import create_local_dataframe
from foldsmith.functions.scalar import ratio, weighted_sum
from foldsmith.functions.sqltext import literal, quoted
from foldsmith.operators.joins import left_join_lookups
from foldsmith.operators.metrics import auc_per_candidate
from foldsmith.operators.ordering import find_best_index, rank_min
from foldsmith.operators.reshaping import union_all
from foldsmith.session import map_concurrently
from foldsmith.workspace import materialize, materialize_with_size

# Blended scores are rounded before ranking, so that sums differing only by floating-point error tie.
BLEND_DECIMALS = 9


class ScoreMismatch(ValueError):
    """Raised when a model's scores don't match the expected rows one-to-one."""


def align_predictions(
    expected_df: DataFrame,
    predictions: Mapping[str, DataFrame],
    key: str,
    label_col: str,
) -> DataFrame:
    """Align each model's `score` with the labels by key, in a single shuffle.

    Returns one row per key found in any input, with one column per model. `state` is `unexpected` if
    the key is missing from `expected_df`, `complete` if all models scored it, and `incomplete` otherwise.
    Raises `ScoreMismatch` if a model has duplicate keys.
    """
    score_dfs = [
        df.select(key, "score", F.lit(name).alias("model"))
        for name, df in predictions.items()
    ]
    predicates = [f"model = {literal(name)}" for name in predictions]
    duplicate_checks = ", ".join(
        f"if(count_if({predicate}) > 1, {literal(name)}, NULL)"
        for name, predicate in zip(predictions, predicates)
    )
    state_sql = f"""CASE WHEN count(model) = count(1) THEN 'unexpected'
                     WHEN count(score) = {len(predictions)} THEN 'complete' ELSE 'incomplete' END"""
    aligned_df = materialize(
        union_all([expected_df.select(key, label_col), *score_dfs])
        .groupBy(key)
        .agg(
            F.max(label_col).alias(label_col),
            *(
                F.expr(f"max(score) FILTER (WHERE {predicate}) AS {quoted(name)}")
                for name, predicate in zip(predictions, predicates)
            ),
            F.expr(f"{state_sql} AS state"),
            F.expr(f"coalesce({duplicate_checks}) AS repeated_by"),
        )
    )
    if duplicate_row := aligned_df.filter("repeated_by IS NOT NULL").first():
        raise ScoreMismatch(
            f"{duplicate_row.repeated_by} repeats {key} {duplicate_row[key]}"
        )
    return aligned_df.drop("repeated_by")


def require_complete(aligned_df: DataFrame) -> DataFrame:
    """Validate the output of `align_predictions` and drop its `state` column.

    Raises `ScoreMismatch` unless every row is `complete`.
    """
    if unmatched_row := aligned_df.filter("state != 'complete'").first():
        raise ScoreMismatch(
            f"The scores don't match the expected rows: {unmatched_row.asDict()}"
        )
    return aligned_df.drop("state")


def search_blend_weights(
    df: DataFrame,
    label_col: str,
    score_cols: Sequence[str],
    step: int = 5,
    non_negative: bool = False,
) -> DataFrame:
    """Grid-search blend weights, returning each combination's `auc` with `is_best` set on the first maximum.

    Each weight `percent_<n>` except the last ranges from 0 to 100 in increments of `step`. The last brings
    the sum to 100, and may be negative unless `non_negative` is set. Rows with a missing score are skipped.
    """
    free_weights = itertools.product(range(0, 101, step), repeat=len(score_cols) - 1)
    grid = [
        (*weights, 100 - sum(weights))
        for weights in free_weights
        if sum(weights) <= 100 or not non_negative
    ]

    def blend(percents: Sequence[int], scores: np.ndarray) -> np.ndarray:
        # Sum term by term, because a matrix product may round a row differently from one batch to the next.
        return np.round(
            sum(percent * column for percent, column in zip(percents, scores.T)) / 100,
            BLEND_DECIMALS,
        )

    candidates = [partial(blend, percents) for percents in grid]
    aucs = auc_per_candidate(
        df.dropna(subset=list(score_cols)), label_col, F.array(*score_cols), candidates
    )
    best_index = find_best_index(aucs)
    results = [
        (*grid[index], auc, index == best_index and auc is not None)
        for index, auc in enumerate(aucs)
    ]
    weight_schema = "".join(
        f"percent_{index + 1} int, " for index in range(len(score_cols))
    )
    return create_local_dataframe(
        df.sparkSession, results, f"{weight_schema}auc double, is_best boolean"
    )


def blend_ranks(df: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Blend scores by their global ranks, making the result independent of their scales.

    Appends `rank_<n>` per score, the weighted sum of ranks divided by the row count as `score`, and the
    unweighted mean rank scaled to [0, 1] as `scaled_rank`. Rows with a missing score are dropped.
    """
    scored_df = df.dropna(subset=list(weights))
    rank_cols = {column: f"rank_{index + 1}" for index, column in enumerate(weights)}
    rank_lookups = map_concurrently(
        df.sparkSession,
        lambda column: rank_min(scored_df, column, rank_cols[column]),
        rank_cols,
    )
    ranked = materialize_with_size(left_join_lookups(scored_df, *rank_lookups))
    score = ratio(
        weighted_sum({rank_cols[column]: weights[column] for column in weights}),
        F.lit(ranked.n_rows),
    )
    blended_df = ranked.rows.withColumns(
        {
            "score": score,
            "scaled_rank": weighted_sum(dict.fromkeys(rank_cols.values(), 1)),
        }
    )
    return min_max_scale(blended_df, "scaled_rank")


def min_max_scale(df: DataFrame, column: str) -> DataFrame:
    """Scale a column to [0, 1]. A constant column becomes all null."""
    min_value, max_value = (
        F.lit(bound).cast("double")
        for bound in df.agg(F.min(column), F.max(column)).first()
    )
    return df.withColumn(
        column, ratio(F.col(column) - min_value, max_value - min_value)
    )
