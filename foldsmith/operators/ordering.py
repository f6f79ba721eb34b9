"""Scalable row numbers, running totals and lag/lead over a total ordering, for groups of any size.

A window function processes each group in one task, and an ungrouped table in a single task. These
operators instead range-partition rows by sort key, so a large group spans many ranges. Windows run
within each range, and results are then adjusted for the few groups that cross a range boundary.

Sorting is ascending with nulls first, and `order_by` must be unique within a group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from foldsmith.operators.joins import Lookup
from foldsmith.settings import SPLITS_PER_PARTITION, ROWS_PER_RANGE
from foldsmith.workspace import (
    MaterializedFrame,
    get_shuffle_partitions,
    materialize_with_size,
)

RANGE = "_range"
MAX_RANGES = 32_768
SAMPLES_PER_RANGE = 16
QUANTILE_ACCURACY = 10_000


@dataclass(frozen=True)
class _RangePartitions:
    """Materialized rows with a `RANGE` ID, and a predicate for groups on a range boundary (None for a single range)."""

    rows: DataFrame
    by: Sequence[str]
    is_on_cut: Column | None

    @classmethod
    def cut(
        cls, df: DataFrame, by: Sequence[str], order_by: Sequence[str]
    ) -> _RangePartitions:
        materialized = materialize_with_size(df)
        key = F.struct(*by, *order_by)
        group_hash = F.xxhash64(F.lit(0), *by)
        bounds = _compute_range_bounds(
            materialized, key, F.to_json(key).alias("key"), group_hash.alias("group")
        )
        bounds_json = F.lit(f"[{','.join(bound.key for bound in bounds)}]")
        bound_keys = F.from_json(
            bounds_json, ArrayType(df.select(key).schema[0].dataType)
        )
        # Binary search for the number of bounds less than or equal to the key.
        range_id = F.aggregate(
            F.lit([1 << power for power in range(len(bounds).bit_length(), -1, -1)]),
            F.lit(0),
            lambda low, stride: F.when(
                F.get(bound_keys, low + stride - 1) <= key, low + stride
            ).otherwise(low),
        )
        is_on_boundary = (
            group_hash.isin({bound.group for bound in bounds}) if bounds else None
        )
        return cls(materialized.rows.withColumn(RANGE, range_id), by, is_on_boundary)

    def stitch(
        self, df: DataFrame, agg_exprs: list[Column], window_exprs: dict[str, Column]
    ) -> DataFrame:
        """Join cross-range window results onto the rows of groups on a range boundary.

        `agg_exprs` summarize each group within a range, and `window_exprs` run over those summaries.
        There are at most two summary rows per range, which bounds both the window and broadcast sizes.
        """
        join_key = F.struct(RANGE, *self.by)
        summary_df = (
            self.rows.filter(self.is_on_cut).groupBy(RANGE, *self.by).agg(*agg_exprs)
        )
        boundary_df = summary_df.withColumns(window_exprs).select(
            join_key.alias("_piece"), *window_exprs
        )
        return df.join(
            F.broadcast(boundary_df), join_key == F.col("_piece"), "left"
        ).drop("_piece")


def _compute_range_bounds(
    materialized: MaterializedFrame, key: Column, *columns: Column
) -> list[Row]:
    """Return `columns` of the sorted rows that split `key` into roughly equal ranges. Bounds only affect balance."""
    spark = materialized.rows.sparkSession
    min_ranges = math.ceil(materialized.n_rows / ROWS_PER_RANGE.get(spark))
    if min_ranges <= 1:
        return []
    n_samples = SAMPLES_PER_RANGE * min(
        max(min_ranges, SPLITS_PER_PARTITION * get_shuffle_partitions(spark)),
        MAX_RANGES,
    )
    sample = materialized.sample(n_samples).orderBy(key).select(*columns).collect()
    return sample[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], count_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add `<count_col>_before`, the sum over the group's preceding rows, and `<count_col>_total`, the group sum."""
    ranges = _RangePartitions.cut(df, by, order_by)
    before_col = f"{count_col}_before"
    total_col = f"{count_col}_total"

    def build_totals(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> tuple[Column, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        running_total = F.sum(count_col).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        group_total = F.sum(count_col).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        return running_total - F.col(count_col), group_total

    result = ranges.rows.withColumns(
        dict(zip((before_col, total_col), build_totals([RANGE, *by], order_by)))
    )
    if ranges.is_on_cut is not None:
        window_exprs = dict(zip(("_carried", "_overall"), build_totals(by, [RANGE])))
        result = ranges.stitch(
            result, [F.sum(count_col).alias(count_col)], window_exprs
        ).withColumns(
            {
                before_col: F.col(before_col) + F.zeroifnull("_carried"),
                total_col: F.coalesce("_overall", total_col),
            }
        )
    return result.drop(RANGE, "_carried", "_overall")


def with_sequential_ids(
    df: DataFrame, order_by: Sequence[str], output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group as the bigint column `output_col`."""
    totals_df = with_running_totals(
        df.withColumn("_one", F.lit(1)), order_by, "_one", by
    )
    return totals_df.withColumnRenamed("_one_before", output_col).drop(
        "_one", "_one_total"
    )


def rank_min(df: DataFrame, column: str, output_col: str) -> Lookup:
    """Build a lookup from each non-null value to its one-based rank. Ties share the lowest rank."""
    counts_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("n"))
    )
    ranks_df = with_running_totals(counts_df, [column], "n").select(
        column, (F.col("n_before") + 1).alias(output_col)
    )
    return Lookup.of(ranks_df, [column])


def with_lag_and_lead(
    df: DataFrame, order_by: Sequence[str], column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add `<column>_before` and `<column>_after`, the values from the previous and next rows in the group."""
    ranges = _RangePartitions.cut(df, by, order_by)
    lag_col = f"{column}_before"
    lead_col = f"{column}_after"
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    wrapped = F.struct(column)
    sort_key = F.struct(*order_by)
    window = Window.partitionBy(RANGE, *by).orderBy(*order_by)
    result = ranges.rows.withColumns(
        {lag_col: F.lag(wrapped).over(window), lead_col: F.lead(wrapped).over(window)}
    )
    if ranges.is_on_cut is not None:
        group_window = Window.partitionBy(*by).orderBy(RANGE)
        agg_exprs = [
            F.min_by(wrapped, sort_key).alias("_first"),
            F.max_by(wrapped, sort_key).alias("_last"),
        ]
        window_exprs = {
            "_entering": F.lag("_last").over(group_window),
            "_leaving": F.lead("_first").over(group_window),
        }
        result = ranges.stitch(result, agg_exprs, window_exprs).withColumns(
            {
                lag_col: F.coalesce(lag_col, "_entering"),
                lead_col: F.coalesce(lead_col, "_leaving"),
            }
        )
    unwrapped = {name: F.col(name).getField(column) for name in (lag_col, lead_col)}
    return result.withColumns(unwrapped).drop(RANGE, "_entering", "_leaving")


def take_ordered(df: DataFrame, limit: int, n_rows: int) -> DataFrame:
    """Return the first `limit` of `n_rows` rows, sorted by all columns from left to right with nulls last.

    A top-k collects `limit` rows from every partition into one task. For tables much larger than the
    limit, prefiltering on a quantile of the first (numeric) column eliminates most partitions.
    """
    if n_rows > 100 * limit:
        first_col = F.col(df.columns[0])
        # The margin covers the sketch's worst-case rank error, so no top-k row is filtered out.
        fraction = 2 * (limit + 1) / n_rows + 2 / QUANTILE_ACCURACY
        quantile = F.percentile_approx(first_col, min(fraction, 1.0), QUANTILE_ACCURACY)
        cutoff, n_non_null = df.agg(quantile, F.count(first_col)).first()
        if 2 * n_non_null >= n_rows:
            df = df.filter(first_col <= math.ceil(math.nextafter(cutoff, math.inf)))
    return df.orderBy(*(F.asc_nulls_last(name) for name in df.columns)).limit(limit)


def find_best_index(values: Sequence[float | None], maximize: bool = True) -> int:
    """Return the argmax or argmin of a short sequence: the first on ties, or 0 if there are no non-null values."""
    valid_indices = [index for index, value in enumerate(values) if value is not None]
    return (max if maximize else min)(valid_indices, key=values.__getitem__, default=0)
