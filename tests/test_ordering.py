"""Tests that ordering operators return the same results regardless of range partition boundaries."""

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from foldsmith.batches import create_local_dataframe
from foldsmith.operators import ordering
from foldsmith.operators.joins import left_join_lookups
from foldsmith.operators.quantiles import (
    equal_width_edges,
    exact_quantiles,
    quantile_edges,
)
from foldsmith.settings import ROWS_PER_RANGE

HYPOTHESIS_SETTINGS = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with half of the rows in one group, a null-key group and many small groups."""
    return spark.range(300).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 5 != 0 THEN concat('é\"', id % 23) END AS team",
        "nullif(hash(id) % 7 / 3, 0) AS time",
        "id",
        "nullif(id % 4, 3) AS value",
        "id % 3 AS n",
    )


@pytest.mark.parametrize("by", [[], ["team"]])
def test_running_totals_match_plain_window(rows, by, any_size):
    window = Window.partitionBy(*by)
    expected = rows.select(
        "*",
        F.sum("n").over(window.orderBy("time", "id")) - F.col("n"),
        F.sum("n").over(window),
    )
    assert (
        ordering.with_running_totals(rows, ["time", "id"], "n", by).sort("id").collect()
        == expected.sort("id").collect()
    )


@pytest.mark.parametrize("by", [[], ["team"]])
def test_lag_and_lead_match_plain_window_and_preserve_nulls(rows, by, any_size):
    window = Window.partitionBy(*by).orderBy("time", "id")
    expected = rows.select(
        "*", F.lag("value").over(window), F.lead("value").over(window)
    )
    actual = ordering.with_lag_and_lead(rows, ["time", "id"], "value", by)
    assert actual.sort("id").collect() == expected.sort("id").collect()


def test_sequential_ids_split_large_group_across_partitions(spark):
    spark.conf.set(ROWS_PER_RANGE.key, 500)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        numbered_df = ordering.with_sequential_ids(
            spark.range(20_000).withColumn("team", F.lit(1)), ["id"], "n", ["team"]
        )
        partition_sizes = (
            numbered_df.where("n = id")
            .groupBy(F.spark_partition_id())
            .count()
            .toPandas()["count"]
        )
    finally:
        spark.conf.unset(ROWS_PER_RANGE.key)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert partition_sizes.sum() == 20_000
    assert partition_sizes.max() < 20_000 / 3


def test_ties_share_the_lowest_rank(rows, any_size):
    actual = left_join_lookups(
        rows, ordering.rank_min(rows, "time", "place")
    ).toPandas()
    np.testing.assert_array_equal(actual.place, actual.time.rank(method="min"))


def test_empty_input_returns_empty_result(rows, any_size):
    assert ordering.with_sequential_ids(rows.limit(0), ["id"], "place").isEmpty()
    assert (
        quantile_edges(rows.limit(0), "time", 4)
        == equal_width_edges(rows.limit(0), "time", 4)
        == []
    )


@pytest.mark.parametrize(
    "lead", ["hash(id) % 900", "0L", "if(id < 2, id, NULL)", "id + (1L << 60)"]
)
def test_take_ordered_with_quantile_filter_matches_full_sort(spark, lead):
    df = spark.range(5000).selectExpr(f"{lead} AS lead", "id")
    expected = df.orderBy(F.asc_nulls_last("lead"), "id").take(7)
    assert ordering.take_ordered(df, 7, 5000).collect() == expected


def test_find_best_index_returns_first_on_ties():
    assert ordering.find_best_index([None, 2, 3, 3]) == 2
    assert ordering.find_best_index([None, 2, 2, 3], maximize=False) == 1
    assert ordering.find_best_index([None, None]) == 0


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(-30, 30).map(lambda n: n / 4), min_size=1, max_size=120))
def test_exact_quantiles_match_numpy(spark, cluster_sized, values):
    probabilities = {f"q{decile}": Fraction(decile, 10) for decile in (0, 2, 5, 6, 10)}
    df = create_local_dataframe(
        spark, [(value,) for value in [*values, None]], "x double"
    )
    expected = tuple(np.quantile(values, [0, 0.2, 0.5, 0.6, 1]))
    assert exact_quantiles(df, "x", probabilities).first() == pytest.approx(expected)


def test_quantile_edges_on_data_points_have_no_rounding_error(spark):
    values = [0.1 * step for step in range(16)]
    assert (
        quantile_edges(
            create_local_dataframe(spark, [(value,) for value in values], "x double"),
            "x",
            5,
        )
        == values[3:15:3]
    )
