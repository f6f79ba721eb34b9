"""Tests for cleaning, encoding and rollups on small datasets, checked against hand-computed values or pandas."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldsmith.models.examples import with_feature_vectors
from foldsmith.operators import cleaning, imputation, profiling
from foldsmith.operators.encoding import CategoryCodes, OneHotEncoding, class_labels
from foldsmith.operators.features import FeatureTable
from foldsmith.operators.rollups import (
    Segment,
    assemble_features,
    merge_rollups,
    roll_up,
    roll_up_with_categories,
)
from foldsmith.operators.rowstats import row_null_count, with_row_statistics
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import get_physical_plan


def column(spark, values, sql_type="double"):
    return spark.createDataFrame([(value,) for value in values], f"x {sql_type}")


def collect_column(df, col="x"):
    return [row[0] for row in df.select(col).collect()]


def test_filters_keep_rows_when_condition_is_null(spark):
    assert collect_column(
        cleaning.exclude_values(column(spark, ["a", "b", None], "string"), {"x": ["a"]})
    ) == ["b", None]
    assert collect_column(
        cleaning.drop_where(column(spark, [1.0, 5.0, None]), F.col("x") < 2)
    ) == [5, None]


def test_boundary_values_are_not_outliers(spark):
    df = column(spark, [-1.0, 0.0, 9.0, 10.0])
    assert collect_column(cleaning.null_outliers(df, {"x": (0, 9)})) == [
        None,
        0,
        9,
        None,
    ]
    assert collect_column(cleaning.null_outliers(df, {"x": (None, 9)})) == [
        -1,
        0,
        9,
        None,
    ]


def test_fill_non_finite_replaces_null_nan_and_infinity(spark):
    df = column(spark, [[1.5, None, math.nan, math.inf, -math.inf]], "array<double>")
    assert collect_column(df, cleaning.fill_non_finite("x", -1)) == [
        [1.5, -1, -1, -1, -1]
    ]


def test_row_statistics_match_pandas(spark):
    rng = np.random.default_rng(0)
    samples = np.where(rng.random((40, 5)) < 0.4, np.nan, rng.normal(size=(40, 5)))
    pdf = pd.DataFrame(
        [*samples, [np.nan] * 5, [0.1] * 5, [0, 0, 0, 1, 0]], columns=list("abcde")
    )
    expected = {
        name: pdf.agg(name, axis=1)
        for name in ("sum", "mean", "min", "max", "median", "std", "kurt")
    }
    expected["prod"] = pdf.prod(axis=1, min_count=1)
    expected["mad"] = pdf.sub(expected["mean"], axis=0).abs().mean(axis=1)

    df = cleaning.nan_to_null(spark.createDataFrame(pdf)).withColumn(
        "gaps", row_null_count(list(pdf))
    )
    actual = with_row_statistics(df, list(pdf), "row", list(expected)).toPandas()
    np.testing.assert_array_equal(actual.gaps, pdf.isna().sum(axis=1))
    for name, values in expected.items():
        np.testing.assert_allclose(
            actual[f"row_{name}"], values, atol=1e-9, err_msg=name
        )


def test_computes_fill_value_for_each_strategy(spark):
    df = column(spark, [4.0, 4.0, 1.0, 1.0, 2.0, 6.0, None])
    for strategy, expected in {"mean": 3, "median": 3, "mode": 1}.items():
        assert imputation.compute_fill_value(df, "x", strategy) == expected
        assert imputation.compute_fill_value(df.limit(0), "x", strategy) is None


def test_regression_estimate_requires_two_distinct_predictor_values(spark):
    df = spark.createDataFrame(
        [(0.1, 3.0), (0.1, 5.0), (0.1, 4.0), (1.1, 6.0), (7.0, None)],
        "x double, y double",
    )
    assert collect_column(df, imputation.regression_estimate(df, "y", "x"))[
        -1
    ] == pytest.approx(17.8)
    assert (
        collect_column(
            df, imputation.regression_estimate(df.where("x != 1.1"), "y", "x")
        )
        == [None] * 5
    )


def test_histogram_of_constant_column_is_centred_on_its_value(spark):
    actual = profiling.histogram(
        column(spark, [3.0, 3.0]).withColumn("g", F.lit(0)), "x", 2, ["g"]
    )
    assert actual.sort("bin").collect() == [(0, 0, 2.5, 3, 0), (0, 1, 3, 3.5, 2)]


def test_profiling_includes_all_null_and_empty_columns(spark):
    assert profiling.summarize_central_tendency(
        column(spark, [None]), ["x"]
    ).collect() == [("x", 0, None, None, None)]
    assert profiling.describe_categorical(
        column(spark, [], "string"), ["x"]
    ).collect() == [("x", 0, 0, None, None)]


def test_similar_categories_get_distinct_indicators_and_names(spark):
    categories = sorted([*EDGE_CASE_STRINGS, "A B", "a-b"])
    df = column(spark, [*categories, None], "string")
    encoder = OneHotEncoding.fit(df, ["x"], null_category=True)
    assert len(set(encoder.names)) == len(categories) + 1
    assert all(name.isidentifier() and name.islower() for name in encoder.names)
    np.testing.assert_array_equal(
        collect_column(df, encoder.indicators()), np.eye(len(categories) + 1)
    )
    assert not any(
        collect_column(column(spark, ["unseen"], "string"), encoder.indicators())[0]
    )


def test_dense_and_sparse_one_hot_encoding_handle_high_cardinality(spark):
    categories = [f"c{i:03}" for i in range(300)]
    encoder = OneHotEncoding.fit(column(spark, categories, "string"), ["x"])
    table = FeatureTable.pack(
        column(spark, [*categories, "unseen", None], "string").withColumn(
            "n", F.lit(0)
        ),
        ["n"],
    )
    for encoded in (encoder.append_to(table), encoder.append_sparsely_to(table)):
        assert encoded.names == ["n", *(f"x_{category}" for category in categories)]
        vectors = [
            vector.toArray()
            for vector in collect_column(with_feature_vectors(encoded), "features")
        ]
        np.testing.assert_array_equal(vectors, np.eye(302, 301, k=1))


def test_fitted_category_codes_encode_new_data(spark, any_size):
    train_df = spark.createDataFrame([("b", "q"), ("B", None)], "y string, x string")
    codes = CategoryCodes.by_sort_order(train_df, ["y", "x"])
    test_df = spark.createDataFrame(
        [(1, "b", "q"), (2, "new", None)], "id int, y string, x string"
    )
    actual = (
        codes.hot_positions(test_df).sort("id").select("hot_positions", "hot_names")
    )
    assert actual.collect() == [([1, 2], ["y_b", "x_q"]), ([], [])]


def test_class_labels_sort_lexicographically(spark):
    assert class_labels(column(spark, [2, 10, None, 2], "int"), "x") == [10, 2]


def test_packed_features_preserve_names_and_types(spark):
    table = FeatureTable.pack(
        spark.sql("SELECT 7 AS id, 1 AS a, double(NULL) AS b, 3L AS c"), ["a", "b"]
    ).absorb(["c"])
    reordered_df = table.only(["c", "b", "a"]).wide()
    assert reordered_df.dtypes == [
        ("id", "int"),
        ("c", "bigint"),
        ("b", "double"),
        ("a", "int"),
    ]
    assert reordered_df.collect() == [(7, 3, None, 1)]


@pytest.fixture
def children():
    """Return child rows with enough measures and categories to split a rollup into chunks. Key 1 has a single row."""
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        np.where(rng.random((200, 20)) < 0.5, np.nan, rng.normal(size=(200, 20)))
    ).add_prefix("m")
    return pdf.assign(
        key=[1, *rng.integers(2, 30, 199)],
        kind=[f"k{n:02}" for n in rng.integers(0, 70, 200)],
    )


def test_wide_rollup_matches_pandas_and_scans_once(spark, children):
    measures = dict.fromkeys(
        children.columns[:20], ("min", "max", "mean", "sum", "var", "count")
    )
    segments = [
        Segment("all", measures, counted=True),
        Segment("low", {"m3": measures["m3"]}, where="kind < 'k10'"),
    ]
    wide_df = merge_rollups(
        [
            roll_up(
                cleaning.nan_to_null(spark.createDataFrame(children)), "key", segments
            )
        ],
        "key",
    ).wide()
    assert get_physical_plan(wide_df).count("Scan") == 1

    actual = wide_df.toPandas().set_index("key").sort_index()
    np.testing.assert_array_equal(
        actual.pop("all_count"), children.groupby("key").size()
    )
    for name in actual:
        segment, measure, statistic = name.split("_")
        segment_pdf = children if segment == "all" else children[children.kind < "k10"]
        expected = (
            segment_pdf.groupby("key")[measure].agg(statistic).reindex(actual.index)
        )
        np.testing.assert_allclose(actual[name], expected, atol=1e-12, err_msg=name)


def test_category_statistics_match_pandas_and_unmatched_entities_get_nulls(
    spark, children
):
    df = spark.createDataFrame(children)
    statistics = ["max", "mean", "sum", "var"]
    rollup = roll_up_with_categories(
        df, "key", [Segment("c", {})], OneHotEncoding.fit(df, ["kind"]), statistics
    )
    entities = FeatureTable.pack(
        spark.range(20).selectExpr("id AS key", "id AS own"), ["own"]
    )
    actual = (
        assemble_features(entities, merge_rollups([rollup], "key"), "key")
        .wide()
        .toPandas()
        .set_index("key")
        .sort_index()
    )

    expected = (
        pd.get_dummies(children.kind, dtype=float)
        .groupby(children.key)
        .agg(statistics)
        .reindex(range(20))
    )
    expected.columns = [
        f"c_kind_{category}_{statistic}" for category, statistic in expected.columns
    ]
    assert set(actual) == {"own", *expected}
    np.testing.assert_allclose(actual[expected.columns], expected, atol=1e-12)
