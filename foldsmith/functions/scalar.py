"""Arithmetic, indicator, recoding and binning expressions with explicit null handling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldsmith.functions.sqltext import quoted

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, offset: float = 0
) -> Column:
    """Return `numerator / (denominator + offset)`. Division by zero gives null rather than infinity."""
    return F.try_divide(
        numerator, as_column(denominator) + offset if offset else denominator
    )


def differences(pairs: Mapping[str, tuple[str, str]]) -> dict[str, Column]:
    """Return the difference of each column pair as a double, keyed by output name for `withColumns`."""
    return {
        name: F.expr(f"double({quoted(left)}) - {quoted(right)}")
        for name, (left, right) in pairs.items()
    }


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the columns, or null if any of them is null."""
    return reduce(add, (F.col(name) * weight for name, weight in weights.items()))


def positive_part(value: ColumnOrName) -> Column:
    """Replace negative and null values with 0."""
    return F.greatest(as_column(value), F.lit(0))


def log_target(value: ColumnOrName, inverse: bool = False) -> Column:
    """Apply the `ln(1 + value)` transform used to train on skewed targets, or its inverse."""
    return F.expm1(value) if inverse else F.log1p(value)


def sigmoid(margin: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-margin))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def case_label(rules: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the label of the first matching rule."""
    (condition, label), *rest = rules
    return reduce(
        lambda acc, rule: acc.when(*rule), rest, F.when(condition, label)
    ).otherwise(default)


def map_values(
    value: ColumnOrName, groups: Mapping[Any, Sequence[Any]], default: Any = None
) -> Column:
    """Map a value to the key of the first group containing it. Unmatched and null values map to `default`."""
    column = as_column(value)
    return case_label(
        [(column.isin(*members), code) for code, members in groups.items()], default
    )


def recode(value: ColumnOrName, groups: Mapping[Any, Sequence[Any]]) -> Column:
    """Replace the members of each group with the group's key, leaving other values unchanged."""
    return map_values(value, groups, default=as_column(value))


def count_edges_below(value: ColumnOrName, edges: Sequence[float]) -> Column:
    """Count the edges strictly below the value (its right-closed bin index). Return null if `edges` is empty."""
    if not edges:
        return F.lit(None).cast("int")
    column = as_column(value)
    return reduce(add, ((column > edge).cast("int") for edge in edges))


def bin_fixed(value: ColumnOrName, edges: Sequence[float]) -> Column:
    """Return the zero-based, right-closed bin index for ascending `edges`, or null if out of range."""
    column = as_column(value)
    return case_label(
        [
            (column <= edge, index - 1 if index else None)
            for index, edge in enumerate(edges)
        ]
    )
