"""Union, split and unpivot DataFrames. Data is matched by column name and key, never by position."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.sqltext import literal, quoted


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )


def union_with_source(
    parts: Mapping[str, DataFrame], source_col: str = "origin"
) -> DataFrame:
    """Apply `union_all`, recording the name of each row's source DataFrame in `source_col`."""
    return union_all(
        df.withColumn(source_col, F.lit(name)) for name, df in parts.items()
    )


def train_test_origin(label_col: str) -> Column:
    """Return a column that is `train` for labelled rows and `test` for unlabelled rows."""
    return F.when(F.col(label_col).isNull(), "test").otherwise("train")


def split_labelled(df: DataFrame, label_col: str) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into labelled and unlabelled rows."""
    return df.filter(F.col(label_col).isNotNull()), df.filter(F.col(label_col).isNull())


def stack_columns(
    df: DataFrame,
    groups: Mapping[str, Sequence[str]],
    group_col: str,
    value_cols: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot each column group into its own row, with its name in `group_col` and its values in `value_cols`."""
    args_sql = ", ".join(
        ", ".join([literal(group), *map(quoted, groups[group])]) for group in groups
    )
    stack_sql = f"stack({len(groups)}, {args_sql}) AS ({', '.join(map(quoted, [group_col, *value_cols]))})"
    return df.selectExpr(*map(quoted, keep), stack_sql)


def melt(
    df: DataFrame, columns: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` to long format: the `keep` columns, `column_name`, and `value` cast to `value_type`."""
    values_sql = ", ".join(f"cast({quoted(name)} AS {value_type})" for name in columns)
    names_sql = ", ".join(map(literal, columns))
    id_cols = [quoted(name) for name in keep]
    exploded_df = df.selectExpr(
        *id_cols, f"posexplode(array({values_sql})) AS (_position, value)"
    )
    return exploded_df.selectExpr(
        *id_cols, f"array({names_sql})[_position] AS column_name", "value"
    )
