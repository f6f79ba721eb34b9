"""Exact quantiles and bin edges for groups of any size.

Spark's built-in `median` and `percentile` hold all values of a group in one task. These operators
count each distinct value first, then use a distributed running total to find the target ranks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.operators.joins import Lookup
from foldsmith.operators.ordering import QUANTILE_ACCURACY, with_running_totals

HALF = Fraction(1, 2)


def cumulative_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's distinct non-null `value`s with their counts `n`, `n_before` and `n_total`."""
    values_df = df.select(*by, F.col(column).cast("double").alias("value")).filter(
        "value IS NOT NULL"
    )
    return with_running_totals(
        values_df.groupBy(*by, "value").agg(F.count("*").alias("n")), ["value"], "n", by
    )


def quantile_of_counts(probability: Fraction) -> Column:
    """Build an aggregate over `cumulative_counts` that interpolates the value at position `probability * (n - 1)`.

    The position uses integer arithmetic, so a quantile that falls on an observed value equals it exactly.
    """
    numerator = f"(n_total - 1) * {probability.numerator}"
    denominator = probability.denominator
    low = f"max(if(n_before <= {numerator} div {denominator}, value, NULL))"
    high = f"max(if(n_before <= ({numerator} + {denominator - 1}) div {denominator}, value, NULL))"
    weight = f"(max({numerator} % {denominator}) / {denominator})"
    return F.expr(
        f"if({low} = {high}, {low}, (1 - {weight}) * {low} + {weight} * {high})"
    )


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, Fraction],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group that has non-null values, with one named column per quantile."""
    quantiles = (
        quantile_of_counts(probability).alias(name)
        for name, probability in probabilities.items()
    )
    return cumulative_counts(df, column, by).groupBy(*by).agg(*quantiles)


def group_medians(
    df: DataFrame, column: str, by: Sequence[str], output_col: str
) -> Lookup:
    """Build a lookup from each group to its exact median, excluding null keys."""
    return Lookup.of(
        exact_quantiles(df.dropna(subset=list(by)), column, {output_col: HALF}, by), by
    )


def approximate_quantiles(
    column: str, probabilities: float | Sequence[float]
) -> Column:
    """Build a single-pass quantile aggregate that needs no sort. Rank error is at most 0.01% of the row count."""
    return F.percentile_approx(column, probabilities, QUANTILE_ACCURACY)


def quantile_edges(df: DataFrame, column: str, n_bins: int) -> list[float]:
    """Return the inner edges of `n_bins` equal-frequency bins, or an empty list if the column has no values."""
    probabilities = {
        f"edge_{index}": Fraction(index, n_bins) for index in range(1, n_bins)
    }
    return [
        edge
        for edge in exact_quantiles(df, column, probabilities).first()
        if edge is not None
    ]


def equal_width_edges(df: DataFrame, column: str, n_bins: int) -> list[float]:
    """Return the inner edges of `n_bins` equal-width bins, or an empty list if the column has no values."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    return (
        []
        if low is None
        else [low + index * (high - low) / n_bins for index in range(1, n_bins)]
    )
