"""Feature tables that pack hundreds of features into a single array column.

Spark generates code for every column of every operator. Beyond about a hundred columns it disables
whole-stage code generation, and each join or projection costs tens of microseconds per row. An array
is copied as one block of bytes, and is also the format that models expect. Features are expanded
into columns only when a table is written for downstream consumers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.sqltext import double_array_sql, quoted
from foldsmith.workspace import materialize

FEATURES = "features"


@dataclass(frozen=True)
class FeatureTable:
    """A DataFrame with a `features` array of doubles, plus the name and SQL type of each element."""

    rows: DataFrame
    types: Mapping[str, str]

    @classmethod
    def pack(cls, df: DataFrame, columns: Sequence[str]) -> FeatureTable:
        """Move the given numeric columns into the feature array, leaving other columns unchanged."""
        dtypes = dict(df.dtypes)
        packed_df = df.withColumn(FEATURES, F.expr(double_array_sql(columns))).drop(
            *columns
        )
        return cls(packed_df, {name: dtypes[name] for name in columns})

    @property
    def names(self) -> list[str]:
        return list(self.types)

    @property
    def feature_columns(self) -> list[str]:
        """The columns that a row's features are derived from."""
        return [FEATURES]

    def sparse_parts(self) -> tuple[DataFrame, list[str]]:
        """Return the DataFrame with any features outside the array as MLlib vectors, and the vector column names."""
        return self.rows, []

    @cached_property
    def positions(self) -> dict[str, int]:
        return {name: position for position, name in enumerate(self.types)}

    def with_rows(self, df: DataFrame) -> FeatureTable:
        return replace(self, rows=df)

    def materialized(self) -> FeatureTable:
        return self.with_rows(materialize(self.rows))

    def append(self, values: Column, types: Mapping[str, str]) -> FeatureTable:
        """Append an array of doubles as new features."""
        if duplicates := [name for name in types if name in self.types]:
            raise ValueError(f"The table already has the features {duplicates}")
        return FeatureTable(
            self.rows.withColumn(FEATURES, F.concat(FEATURES, values)),
            {**self.types, **types},
        )

    def absorb(self, columns: Sequence[str]) -> FeatureTable:
        """Move additional columns into the feature array."""
        dtypes = dict(self.rows.dtypes)
        extended = self.append(
            F.expr(double_array_sql(columns)), {name: dtypes[name] for name in columns}
        )
        return extended.with_rows(extended.rows.drop(*columns))

    def feature(self, name: str) -> Column:
        return F.col(FEATURES)[self.positions[name]].cast(self.types[name])

    def with_columns_of(self, names: Sequence[str]) -> FeatureTable:
        """Copy the named features from the array into separate columns."""
        return self.with_rows(
            self.rows.withColumns({name: self.feature(name) for name in names})
        )

    def only(self, names: Sequence[str]) -> FeatureTable:
        """Select the named features, in the given order."""
        indices_sql = ", ".join(str(self.positions[name]) for name in names)
        values = F.expr(
            f"transform(cast(array({indices_sql}) AS array<int>), position -> {FEATURES}[position])"
        )
        return FeatureTable(
            self.rows.withColumn(FEATURES, values),
            {name: self.types[name] for name in names},
        )

    def wide(self) -> DataFrame:
        """Return a wide DataFrame with one typed column per feature."""
        other_cols = (quoted(name) for name in self.rows.columns if name != FEATURES)
        feature_exprs = (
            f"cast(get({FEATURES}, {position}) AS {self.types[name]}) AS {quoted(name)}"
            for name, position in self.positions.items()
        )
        return self.rows.selectExpr(*other_cols, *feature_exprs)
