"""Data profiling: non-null counts, central tendency, histograms, confidence intervals and correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from foldsmith.functions.sqltext import literal, quoted
from foldsmith.operators.features import FEATURES, FeatureTable
from foldsmith.operators.joins import Lookup, left_join_lookups
from foldsmith.operators.quantiles import HALF, cumulative_counts, quantile_of_counts
from foldsmith.operators.reshaping import melt

TYPE_KINDS = {
    "integer": IntegralType,
    "float": FractionalType,
    "timestamp": (TimestampType, TimestampNTZType),
}
# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def _classify_type(data_type: DataType) -> str:
    return next(
        (kind for kind, types in TYPE_KINDS.items() if isinstance(data_type, types)),
        data_type.typeName(),
    )


def _aggregate_per_column(df: DataFrame, agg_exprs: dict[str, str]) -> DataFrame:
    """Evaluate the SQL aggregates for all columns in one pass and return one row per column."""
    structs_sql = ", ".join(
        f"struct({literal(name)} AS column_name, {sql})"
        for name, sql in agg_exprs.items()
    )
    return df.selectExpr(f"array({structs_sql}) AS entries").selectExpr(
        "inline(entries)"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type category (`kind`), total row count (`n_rows`) and non-null count (`n_filled`)."""
    agg_exprs = {
        field.name: f"{literal(_classify_type(field.dataType))} AS kind, count(1) AS n_rows, "
        f"count({quoted(field.name)}) AS n_filled"
        for field in df.schema
    }
    return _aggregate_per_column(df, agg_exprs)


def control_totals(df: DataFrame) -> DataFrame:
    """Return `n_rows`, `n_filled` and `total` (the sum of numeric values or string lengths) for each column.

    Reconcile the totals before and after a transfer to check for data loss. Empty strings count as null.
    """
    agg_exprs = {}
    for field in df.schema:
        column = quoted(field.name)
        value_sql = (
            f"nullif(length({column}), 0)"
            if isinstance(field.dataType, StringType)
            else column
        )
        agg_exprs[field.name] = (
            f"count(1) AS n_rows, count({value_sql}) AS n_filled, coalesce(sum(double({value_sql})), 0) AS total"
        )
    return _aggregate_per_column(df, agg_exprs)


def summarize_central_tendency(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each numeric column's non-null count, mean, exact median and mode (the smallest on ties)."""
    counts_df = cumulative_counts(melt(df, columns, "double"), "value", ["column_name"])
    summary_df = counts_df.groupBy("column_name").agg(
        F.expr("sum(n) AS n_filled"),
        F.expr("sum(value * n) / sum(n) AS mean_value"),
        quantile_of_counts(HALF).alias("median_value"),
        F.expr("min_by(value, struct(-n, value)) AS mode_value"),
    )
    return _include_empty_columns(summary_df, columns).fillna(0, ["n_filled"])


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's non-null count, distinct count and most frequent value (the smallest on ties)."""
    counts_df = (
        melt(df, columns, "string").dropna().groupBy("column_name", "value").count()
    )
    summary_df = counts_df.groupBy("column_name").agg(
        F.expr("sum(count) AS n_filled"),
        F.expr("count(1) AS n_distinct"),
        F.expr("min_by(value, struct(-count, value)) AS top_value"),
        F.expr("max(count) AS top_count"),
    )
    return _include_empty_columns(summary_df, columns).fillna(
        0, ["n_filled", "n_distinct"]
    )


def _include_empty_columns(summary_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add rows for all-null columns to a summary that has at most one row per column."""
    names_df = summary_df.sparkSession.sql(
        f"SELECT explode(array({', '.join(map(literal, columns))})) column_name"
    )
    return names_df.join(F.broadcast(summary_df), "column_name", "left")


def crosstab(
    df: DataFrame, key: str, column: str, values: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count each of `values` in `column` per non-null key as `n_<value>`, along with any extra aggregates."""
    count_exprs = (
        F.count_if(F.col(column) == value).alias(f"n_{value}") for value in values
    )
    return df.dropna(subset=key).groupBy(key).agg(*count_exprs, *extra_aggs)


def histogram(df: DataFrame, column: str, n_bins: int, by: Sequence[str]) -> DataFrame:
    """Return the edges and count `n` of `n_bins` equal-width bins spanning each group's value range.

    Bins include their lower edge, and the last bin also includes the maximum. Empty bins are kept.
    A group with a single distinct value uses a range of width 1 centred on that value.
    """
    values_df = df.select(*by, F.col(column).cast("double").alias("value")).dropna()
    margin = "if(min(value) = max(value), 0.5D, 0D)"
    ranges = values_df.groupBy(*by).agg(
        F.expr(f"min(value) - {margin} AS low"),
        F.expr(
            f"((max(value) + {margin}) - (min(value) - {margin})) / {n_bins} AS width"
        ),
    )
    ranges = Lookup.of(ranges, by)
    # Estimate the bin by division, then compare with the bin edges to correct for rounding error.
    estimated_df = left_join_lookups(values_df, ranges).withColumn(
        "bin", F.expr("int(try_divide(value - low, width))")
    )
    corrected_bin = (
        "bin - int(value < low + bin * width) + int(value >= low + (bin + 1) * width)"
    )
    binned_df = estimated_df.selectExpr(
        *by, "low", "width", f"least({corrected_bin}, {n_bins - 1}) AS bin", "1 AS n"
    )
    all_bins_df = ranges.rows.selectExpr(
        *by, "low", "width", f"explode(sequence(0, {n_bins - 1})) AS bin", "0 AS n"
    )
    counts_df = (
        binned_df.unionByName(all_bins_df)
        .groupBy(*by, "low", "width", "bin")
        .agg(F.sum("n").alias("n"))
    )
    edges = "low + bin * width AS low_edge", "low + (bin + 1) * width AS high_edge"
    return counts_df.selectExpr(*by, "bin", *edges, "n")


def mean_with_confidence_interval(
    df: DataFrame, column: str, by: Sequence[str]
) -> DataFrame:
    """Return each group's count `n`, `mean` and 95% confidence interval (`low`, `high`), excluding null keys."""
    grouped = df.dropna(subset=[*by, column]).groupBy(*by)
    n, mean = F.count(column), F.avg(column)
    margin = F.stddev_samp(column) * Z_95 / F.sqrt(n)
    return grouped.agg(
        n.alias("n"),
        mean.alias("mean"),
        (mean - margin).alias("low"),
        (mean + margin).alias("high"),
    )


def correlate_with(table: FeatureTable, targets: Sequence[str]) -> DataFrame:
    """Compute the Pearson `correlation` of each `target` with each feature, over their `n_pairs` non-null pairs.

    Self-correlations and pairs in which either column is constant are omitted.
    """
    structs = []
    for target in targets:
        x = quoted(target)
        y = f"if({quoted(target)} IS NULL, NULL, value)"
        has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
        pearson = (
            f"try_divide(covar_pop({x}, value), stddev_pop({x}) * stddev_pop({y}))"
        )
        structs.append(
            f"struct({literal(target)} AS target, count({x}) AS n_pairs, "
            f"if({has_variance}, {pearson}, NULL) AS correlation)"
        )
    # Use an outer explode. For a plain explode, Spark infers a filter on the whole array expression
    # and derives a variant of it for every subset of the packed columns until it runs out of memory.
    long_df = table.rows.select(
        *targets, F.posexplode_outer(FEATURES).alias("position", "value")
    )
    pairs_df = (
        long_df.dropna(subset="value")
        .groupBy("position")
        .agg(F.expr(f"array({', '.join(structs)}) AS pairs"))
    )
    result = pairs_df.selectExpr(
        f"array({', '.join(map(literal, table.names))})[position] AS column_name",
        "inline(pairs)",
    )
    return result.filter("correlation IS NOT NULL AND column_name != target")
