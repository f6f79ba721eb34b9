"""Column selection, row filtering and replacement of invalid values with null.

Throughout this module, a condition that evaluates to null neither drops nor modifies a row.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from foldsmith.functions.sqltext import literal, quoted

Bounds = tuple[float | None, float | None]


def columns_matching(
    df: DataFrame,
    data_type: type[DataType] | tuple[type[DataType], ...] = DataType,
    containing: str = "",
    excluding: Collection[str] = (),
) -> list[str]:
    """Return the names of columns that match a data type and name substring, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type)
        and containing in field.name
        and field.name not in excluding
    ]


def numeric_columns(
    df: DataFrame, containing: str = "", excluding: Collection[str] = ()
) -> list[str]:
    return columns_matching(df, NumericType, containing, excluding)


def string_columns(df: DataFrame, excluding: Collection[str] = ()) -> list[str]:
    return columns_matching(df, StringType, excluding=excluding)


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or append columns in a single projection, like `withColumns` but with SQL expression strings."""
    projection = {name: quoted(name) for name in df.columns}
    projection.update(
        {name: f"{sql} AS {quoted(name)}" for name, sql in expressions.items()}
    )
    return df.selectExpr(*projection.values())


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark treats NaN as greater than any other number."""
    float_cols = columns_matching(df, (DoubleType, FloatType))
    return with_expressions(
        df, {name: f"nanvl({quoted(name)}, NULL)" for name in float_cols}
    )


def drop_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where the condition is true, keeping those where it is false or null."""
    return df.filter(~condition.eqNullSafe(True))


def exclude_values(df: DataFrame, excluded: Mapping[str, Sequence[Any]]) -> DataFrame:
    """Drop rows where any column equals one of its excluded values."""
    predicates = [
        f"NOT {quoted(name)} <=> {literal(value)}"
        for name in excluded
        for value in excluded[name]
    ]
    return df.filter(" AND ".join(predicates) or "true")


def set_where(df: DataFrame, column: str, condition: Column, value: Any) -> DataFrame:
    """Set a column to `value` where the condition is true."""
    return df.withColumn(column, F.when(condition, value).otherwise(F.col(column)))


def sentinel_to_null(
    df: DataFrame, columns: Sequence[str], sentinel: float | str
) -> DataFrame:
    """Replace a missing-value sentinel with null in the given columns."""
    return with_expressions(
        df, {name: f"nullif({quoted(name)}, {literal(sentinel)})" for name in columns}
    )


def null_outliers(df: DataFrame, bounds: Mapping[str, Bounds]) -> DataFrame:
    """Replace values outside the inclusive bounds with null, keeping all rows. Either bound may be `None`."""

    def null_if_outside(column: str, lower: float | None, upper: float | None) -> str:
        return f"if({column} < {literal(lower)} OR {column} > {literal(upper)}, NULL, {column})"

    return with_expressions(
        df, {name: null_if_outside(quoted(name), *bounds[name]) for name in bounds}
    )


def fill_non_finite(array_col: str, fill_value: float = 0.0) -> Column:
    """Replace null, NaN and infinite elements of an array of doubles with `fill_value`."""
    return F.expr(
        f"transform({quoted(array_col)}, x -> if(abs(x) < double('inf'), x, {literal(float(fill_value))}))"
    )
