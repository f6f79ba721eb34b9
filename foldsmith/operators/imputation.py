"""Missing-value imputation using statistics computed from the data."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.operators.joins import Lookup, left_join_lookups
from foldsmith.operators.quantiles import HALF, exact_quantiles, group_medians

FILL_COLUMN = "_fill"


def compute_fill_value(
    df: DataFrame, column: str, strategy: Literal["mean", "median", "mode"]
) -> Any:
    """Return a column's mean, exact median or mode (the smallest on ties), or `None` if it has no values."""
    if strategy == "mean":
        stats = df.agg(F.avg(column))
    elif strategy == "median":
        stats = exact_quantiles(df, column, {"median": HALF})
    elif strategy == "mode":
        stats = (
            df.dropna(subset=column)
            .groupBy(column)
            .count()
            .orderBy(F.desc("count"), column)
        )
    else:
        raise ValueError(f"Unknown strategy {strategy!r}")
    first_row = stats.first()
    return None if first_row is None else first_row[0]


def fill_with(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Fill nulls in a column with a value from `compute_fill_value`; `None` leaves them null."""
    return df.withColumn(column, F.coalesce(column, F.lit(value)))


def compute_group_medians(df: DataFrame, column: str, by: Sequence[str]) -> Lookup:
    """Build a lookup of each group's exact median, for use with `fill_by_group`."""
    return group_medians(df, column, by, FILL_COLUMN)


def fill_by_group(
    df: DataFrame, column: str, fill_lookup: Lookup, truncate: bool = False
) -> DataFrame:
    """Fill nulls in a column with values from `compute_group_medians`, optionally truncated towards zero."""
    fill_value = (
        F.col(FILL_COLUMN) - F.col(FILL_COLUMN) % 1 if truncate else F.col(FILL_COLUMN)
    )
    return (
        left_join_lookups(df, fill_lookup)
        .withColumn(column, F.coalesce(column, fill_value))
        .drop(FILL_COLUMN)
    )


def regression_estimate(df: DataFrame, column: str, predictor: str) -> Column:
    """Fit a least-squares regression of `column` on `predictor` and return the prediction expression.

    The result is null unless the rows with both columns present have at least two distinct predictor values.
    """
    complete_rows = df.dropna(subset=[column, predictor])
    has_variance = F.min(predictor) < F.max(predictor)
    slope, intercept = complete_rows.agg(
        F.when(has_variance, F.regr_slope(column, predictor)),
        F.when(has_variance, F.regr_intercept(column, predictor)),
    ).first()
    return F.col(predictor) * F.lit(slope).cast("double") + F.lit(intercept).cast(
        "double"
    )
