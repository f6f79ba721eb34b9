"""Target encoding: features computed from the labels in each row's group."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.sqltext import quoted
from foldsmith.operators.joins import Lookup, left_join_lookups
from foldsmith.operators.rowstats import with_row_statistics
from foldsmith.settings import BROADCAST_BYTES
from foldsmith.workspace import estimate_row_bytes, materialize_with_size

GROUPING_SET_COLUMN = "key_set"


@dataclass(frozen=True)
class GroupingSet:
    """Grouping keys, the columns to average, and the minimum row count required to keep a group."""

    name: str
    keys: Sequence[str]
    means: Sequence[str]
    min_rows: int = 1


def group_statistics(
    labelled_df: DataFrame, grouping_sets: Sequence[GroupingSet], count_col: str
) -> DataFrame:
    """Compute the row count and means for every group of every grouping set in one scan.

    The `key_set` column indexes into `grouping_sets`. Keys and means that are not in that set are null.
    """
    keys = list(dict.fromkeys(key for spec in grouping_sets for key in spec.keys))
    mean_cols = list(
        dict.fromkeys(name for spec in grouping_sets for name in spec.means)
    )
    grouping_ids = [
        sum(1 << bit for bit, key in enumerate(reversed(keys)) if key not in s.keys)
        for s in grouping_sets
    ]
    if len(set(grouping_ids)) < len(grouping_ids):
        raise ValueError("Two key sets have the same keys")
    stats_df = labelled_df.groupingSets(
        [list(spec.keys) for spec in grouping_sets], *keys
    ).agg(
        (F.array_position(F.lit(grouping_ids), F.grouping_id()) - 1)
        .cast("int")
        .alias(GROUPING_SET_COLUMN),
        F.count("*").alias(count_col),
        *(F.avg(name).alias(name) for name in mean_cols),
    )
    has_min_rows = F.col(count_col) >= F.get(
        F.lit([s.min_rows for s in grouping_sets]), F.col(GROUPING_SET_COLUMN)
    )
    masked_means = {
        name: F.when(
            F.col(GROUPING_SET_COLUMN).isin(
                [i for i, s in enumerate(grouping_sets) if name in s.means]
            ),
            F.col(name),
        )
        for name in mean_cols
    }
    return stats_df.filter(has_min_rows).withColumns(masked_means)


def attach_group_statistics(
    df: DataFrame,
    labelled_df: DataFrame,
    grouping_sets: Sequence[GroupingSet],
    count_col: str,
) -> DataFrame:
    """Add `<set>_<count_col>` and `<set>_<mean>`, computed from `labelled_df`. Groups below `min_rows` get nulls."""
    stats = materialize_with_size(
        group_statistics(labelled_df, grouping_sets, count_col)
    )
    bytes_by_set = dict.fromkeys(range(len(grouping_sets)), stats.n_bytes)
    if stats.n_bytes > BROADCAST_BYTES.get(df.sparkSession):
        # Size each grouping set separately, since low-cardinality sets may still be small enough to broadcast.
        bytes_by_set = dict(
            stats.rows.groupBy(GROUPING_SET_COLUMN)
            .agg(F.sum(estimate_row_bytes(stats.rows)))
            .collect()
        )
    lookups = []
    for index, spec in enumerate(grouping_sets):
        exprs = (
            f"{quoted(name)} AS {quoted(f'{spec.name}_{name}')}"
            for name in [count_col, *spec.means]
        )
        lookup_df = stats.rows.filter(f"{GROUPING_SET_COLUMN} = {index}").selectExpr(
            *map(quoted, spec.keys), *exprs
        )
        lookups.append(Lookup(lookup_df, spec.keys, bytes_by_set.get(index, 0)))
    return left_join_lookups(df, *lookups)


def _out_of_fold_aggregate(value_col: str, n_folds: int) -> Column:
    """Build an array aggregate of each fold's out-of-fold count `n` and `mean`, plus a final entry over all folds.

    Each entry sums the other folds instead of subtracting its own from the total, which prevents
    target leakage even through floating-point rounding.
    """

    def build_stats_sql(included_folds: Sequence[int]) -> str:
        fold_exprs = [
            f"if(fold = {fold}, {quoted(value_col)}, NULL)" for fold in included_folds
        ]
        n = " + ".join(f"count({expr})" for expr in fold_exprs)
        total = " + ".join(f"coalesce(sum({expr}), 0)" for expr in fold_exprs)
        return f"struct({n} AS n, try_divide({total}, {n}) AS mean)"

    structs = (
        build_stats_sql([fold for fold in range(n_folds) if fold != holdout])
        for holdout in range(n_folds + 1)
    )
    return F.expr(f"array({', '.join(structs)})")


def _join_fold_statistics(
    df: DataFrame, keys: Sequence[str], value_col: str, n_folds: int
) -> DataFrame:
    grouped = df.dropna(subset=["fold", *keys]).groupBy(*keys)
    return left_join_lookups(
        df,
        Lookup.of(
            grouped.agg(_out_of_fold_aggregate(value_col, n_folds).alias("_outside")),
            keys,
        ),
    )


def out_of_fold_statistics(
    df: DataFrame, keys: Sequence[str], value_col: str, n_folds: int
) -> DataFrame:
    """Add `n_peers` and `peer_<value_col>`, the out-of-fold count and mean for each row's group.

    Rows with a null `fold` are unlabelled and use all labelled rows in their group.
    """
    oof_stats = F.get("_outside", F.coalesce("fold", F.lit(n_folds)))
    output_cols = {
        "n_peers": F.zeroifnull(oof_stats.getField("n")),
        f"peer_{value_col}": oof_stats.getField("mean"),
    }
    return (
        _join_fold_statistics(df, keys, value_col, n_folds)
        .withColumns(output_cols)
        .drop("_outside")
    )


def cross_validated_group_mean(
    df: DataFrame, keys: Sequence[str], value_col: str, n_folds: int, output_col: str
) -> DataFrame:
    """Add out-of-fold predictions from a model that predicts each group's mean.

    Groups unseen by a fold's model fall back to that model's global mean. Rows with a null `fold` get
    the mean of all fold models' predictions.
    """
    global_stats = df.agg(_out_of_fold_aggregate(value_col, n_folds)).first()[0][
        :n_folds
    ]
    fold_preds = {
        f"_model_{fold}": F.coalesce(F.col("_outside")[fold]["mean"], F.lit(stats.mean))
        for fold, stats in enumerate(global_stats)
    }
    predictions_df = _join_fold_statistics(df, keys, value_col, n_folds).withColumns(
        fold_preds
    )
    averaged_df = with_row_statistics(
        predictions_df, list(fold_preds), "_models", ["mean"]
    )
    prediction = F.when(F.col("fold").isNull(), F.col("_models_mean")).otherwise(
        F.get(F.array(*fold_preds), "fold")
    )
    return averaged_df.select(*df.columns, prediction.alias(output_col))


def target_rate(
    df: DataFrame, keys: Sequence[str], label_col: str, output_col: str
) -> DataFrame:
    """Return each group's `n_rows`, `n_unlabelled` and mean label (as `output_col`), excluding null keys."""
    grouped = df.dropna(subset=list(keys)).groupBy(*keys)
    n_unlabelled = F.count_if(F.col(label_col).isNull())
    return grouped.agg(
        F.count("*").alias("n_rows"),
        n_unlabelled.alias("n_unlabelled"),
        F.avg(label_col).alias(output_col),
    )
