"""Deterministic holdout, fold and batch assignment, based only on a seed and the row keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.randomness import DEFAULT_SEED, random_sort_key, uniform
from foldsmith.operators.ordering import with_sequential_ids

HOLDOUT_FRACTION = 0.2


def is_held_out(
    *keys: str, share: float = HOLDOUT_FRACTION, seed: int = DEFAULT_SEED
) -> Column:
    """Return a predicate that selects a random fraction (`share`) of the rows for the holdout set."""
    if not 0 <= share <= 1:
        raise ValueError(f"The held-out share must lie between 0 and 1, not {share}")
    return uniform(seed, *keys) < share


def assign_folds(
    df: DataFrame,
    key: str,
    n_folds: int,
    output_col: str,
    seed: int = DEFAULT_SEED,
    strata: Sequence[str] = (),
) -> DataFrame:
    """Assign randomly ordered rows to folds round-robin, so fold sizes differ by at most one.

    With `strata`, rows are assigned one stratum at a time, so this also holds within each stratum.
    """
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}")
    keyed_df = df.withColumn("_draw", random_sort_key(seed, key))
    indexed_df = with_sequential_ids(keyed_df, [*strata, "_draw", key], output_col)
    return indexed_df.withColumn(
        output_col, (F.col(output_col) % n_folds).cast("int")
    ).drop("_draw")


def assign_batches(
    df: DataFrame,
    key: str,
    batch_size: int,
    shuffled: Column,
    by: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each row's zero-based position in its group (`place`) and zero-based `batch` of `batch_size` rows.

    Groups where `shuffled` is true are ordered randomly; the others are ordered by key.
    """
    if batch_size < 1:
        raise ValueError(f"A batch needs at least one row, not {batch_size}")
    keyed_df = df.withColumn(
        "_draw", F.when(shuffled, random_sort_key(seed, key)).otherwise(0)
    )
    indexed_df = with_sequential_ids(keyed_df, ["_draw", key], "place", by)
    return indexed_df.withColumn("batch", F.expr(f"place div {batch_size}")).drop(
        "_draw"
    )
