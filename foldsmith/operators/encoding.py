"""Categorical encoding: one-hot indicator columns, sparse one-hot indices and integer codes.

Fitting an encoder runs a Spark job; applying it to a DataFrame is lazy. Categories are matched
exactly, and a category not seen during fitting sets no indicator.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.sqltext import literal, quoted
from foldsmith.operators.cleaning import with_expressions
from foldsmith.operators.features import FeatureTable
from foldsmith.operators.joins import Lookup, left_join_lookups
from foldsmith.operators.ordering import with_sequential_ids
from foldsmith.operators.reshaping import melt
from foldsmith.workspace import MaterializedFrame, materialize_with_size

# Models store a weight and a name per indicator. Exceeding this limit raises an error; categories are never merged.
MAX_INDICATORS = 2_000_000
MAX_CLASSES = 10_000


@dataclass(frozen=True)
class OneHotEncoding:
    """One 0/1 indicator per category, named `<column>_<category>` in lower snake case."""

    categories: Mapping[str, Sequence[str]]
    null_category: bool = False

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], null_category: bool = False
    ) -> OneHotEncoding:
        """Collect the categories of all `columns` in one pass. `null_category` adds a `<column>_nan` indicator."""
        category_rows = (
            melt(df, columns, "string").dropna().distinct().take(MAX_INDICATORS + 1)
        )
        if len(category_rows) > MAX_INDICATORS:
            raise ValueError(
                f"{list(columns)} have more than {MAX_INDICATORS} categories; use CategoryCodes"
            )
        categories = {
            name: sorted(row.value for row in category_rows if row.column_name == name)
            for name in columns
        }
        return cls(categories, null_category)

    def _cells(self) -> list[tuple[str, str | None]]:
        """Return the (column, category) pair for each indicator."""
        nulls = [None] * self.null_category
        return [
            (column, value)
            for column, values in self.categories.items()
            for value in [*values, *nulls]
        ]

    @property
    def names(self) -> list[str]:
        """The indicator names, in order. Names that collide after normalisation get a numeric suffix."""
        names, counts = [], Counter()
        for column, value in self._cells():
            label = (
                "nan"
                if value is None
                else re.sub("[^a-z0-9]+", "_", value.lower()).strip("_")
            )
            counts[base_name := f"{column}_{label}"] += 1
            names.append(
                base_name
                if counts[base_name] == 1
                else f"{base_name}__{counts[base_name]}"
            )
        return names

    def with_indicator_columns(self, df: DataFrame) -> DataFrame:
        """Append an int column for each indicator."""
        expressions = (
            f"int(string({quoted(column)}) <=> {literal(value)})"
            for column, value in self._cells()
        )
        return with_expressions(df, dict(zip(self.names, expressions)))

    def indicators(self) -> Column:
        """Return each row's indicators as an array of doubles."""
        array_exprs = ["cast(array() AS array<double>)"]
        for column, values in self.categories.items():
            if n := len(values) + self.null_category:
                values_sql = (
                    f"cast(array({', '.join(map(literal, values))}) AS array<string>)"
                )
                position = f"coalesce(array_position({values_sql}, string({quoted(column)})), {n * self.null_category})"
                # Slice a zero-padded array: the offset determines which element of the result is 1, if any.
                padded_sql = f"concat(array_repeat(0D, {n - 1}), array(1D), array_repeat(0D, {n}))"
                array_exprs.append(
                    f"slice({padded_sql}, int({n + 1} - {position}), {n})"
                )
        return F.expr(f"concat({', '.join(array_exprs)})")

    def append_to(self, table: FeatureTable) -> FeatureTable:
        """Replace the table's categorical columns with indicator features."""
        encoded = table.append(self.indicators(), dict.fromkeys(self.names, "int"))
        return encoded.with_rows(encoded.rows.drop(*self.categories))

    def append_sparsely_to(self, table: FeatureTable) -> FeatureTable:
        """Like `append_to`, but sparse and for model input only. Row size doesn't grow with cardinality."""
        if self.null_category:
            raise ValueError("Sparse indicators have no category for null")
        return _SparseIndicatorTable(table.rows, table.types, self)


@dataclass(frozen=True)
class _SparseIndicatorTable(FeatureTable):
    """A feature table that defers one-hot encoding until vector assembly, where the indicators come last."""

    encoder: OneHotEncoding

    @property
    def names(self) -> list[str]:
        return [*self.types, *self.encoder.names]

    @property
    def feature_columns(self) -> list[str]:
        return [*super().feature_columns, *self.encoder.categories]

    def sparse_parts(self) -> tuple[DataFrame, list[str]]:
        df, vector_cols = self.rows, []
        for column, values in self.encoder.categories.items():
            if values:
                vector_cols.append(f"_indicators_{len(vector_cols)}")
                # Add a prefix because MLlib rejects empty labels.
                labelled_df = df.withColumn(
                    "_label", F.expr(f"concat('=', string({quoted(column)}))")
                )
                # Null and unseen values map to the last index, which the encoder drops.
                indexer = StringIndexerModel.from_labels(
                    [f"={value}" for value in values], "_label", "_code", "keep"
                )
                indexed_df = indexer.transform(labelled_df)
                encoder = OneHotEncoder(
                    inputCol="_code", outputCol=vector_cols[-1], dropLast=True
                ).fit(indexed_df)
                df = encoder.transform(indexed_df).drop("_label", "_code")
        return df, vector_cols


@dataclass(frozen=True)
class CategoryCodes:
    """An ordinal encoder backed by a lookup table of `column_name`, `value` and `code`, with no size limit."""

    columns: Sequence[str]
    table: MaterializedFrame

    @classmethod
    def by_first_appearance(
        cls, df: DataFrame, columns: Sequence[str], order_by: Column
    ) -> CategoryCodes:
        """Assign each column's values codes from 0, in order of first appearance when sorted by `order_by`."""
        melted_df = melt(
            df.withColumn("seen", order_by), columns, "string", keep=["seen"]
        ).dropna(subset="value")
        first_seen_df = melted_df.groupBy("column_name", "value").agg(
            F.min("seen").alias("seen")
        )
        return cls._stored(
            columns,
            with_sequential_ids(
                first_seen_df, ["seen", "value"], "code", by=["column_name"]
            ),
        )

    @classmethod
    def by_sort_order(cls, df: DataFrame, columns: Sequence[str]) -> CategoryCodes:
        """Assign codes in lexicographic (code point) order, continuing the sequence across columns."""
        values_df = melt(df, columns, "string").dropna().distinct()
        indexed_df = values_df.withColumn(
            "place", F.array_position(F.lit(list(columns)), F.col("column_name"))
        )
        return cls._stored(
            columns, with_sequential_ids(indexed_df, ["place", "value"], "code")
        )

    @classmethod
    def _stored(cls, columns: Sequence[str], codes_df: DataFrame) -> CategoryCodes:
        return cls(
            columns,
            materialize_with_size(
                codes_df.selectExpr("column_name", "value", "int(code) AS code")
            ),
        )

    def transform(self, df: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
        """Append each column's code under its name in `output_cols`. Null and unseen values map to null."""
        join_keys = {
            f"_text_{name}": f"string({quoted(column)})"
            for column, name in output_cols.items()
        }
        lookups = []
        for (column, name), join_key in zip(output_cols.items(), join_keys):
            codes_df = self.table.rows.filter(F.col("column_name") == column)
            codes_df = codes_df.selectExpr(
                f"value AS {quoted(join_key)}", f"code AS {quoted(name)}"
            )
            lookups.append(Lookup(codes_df, [join_key], self.table.n_bytes))
        return left_join_lookups(with_expressions(df, join_keys), *lookups).drop(
            *join_keys
        )

    def hot_positions(self, df: DataFrame) -> DataFrame:
        """Append a sparse one-hot encoding: each row's active indices and their `<column>_<value>` names."""
        code_cols = {
            column: f"_code_{index}" for index, column in enumerate(self.columns)
        }
        name_exprs = (
            f"if({code_col} IS NULL, NULL, concat({literal(column + '_')}, {quoted(column)}))"
            for column, code_col in code_cols.items()
        )
        sparse_exprs = {
            "hot_positions": f"array_compact(array({', '.join(code_cols.values())}))",
            "hot_names": f"array_compact(array({', '.join(name_exprs)}))",
        }
        return with_expressions(self.transform(df, code_cols), sparse_exprs).drop(
            *code_cols.values()
        )


def class_labels(df: DataFrame, label_col: str) -> list:
    """Return the distinct non-null labels, sorted lexicographically like class directories (10 before 2)."""
    labels = [
        row[0] for row in df.select(label_col).dropna().distinct().take(MAX_CLASSES + 1)
    ]
    if len(labels) > MAX_CLASSES:
        raise ValueError(
            f"{label_col} has more than {MAX_CLASSES} values, too many for a class label"
        )
    return sorted(labels, key=str)
