import time
from collections import Counter

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from foldsmith.operators.joins import (
    SkewedKeys,
    Lookup,
    left_join_lookups,
    build_exists_lookup,
)
from foldsmith.operators.target_statistics import (
    GroupingSet,
    attach_group_statistics,
    out_of_fold_statistics,
)
from foldsmith.workspace import materialize_with_size
from tests.support import get_physical_plan


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the rows share one key and another third have a null key."""
    return spark.range(9000).selectExpr(
        "id", "int(CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END) AS key"
    )


@pytest.fixture
def lookup(spark):
    return Lookup.of(
        spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value"), ["key"]
    )


def test_lookup_join_matches_plain_left_join(rows, lookup, any_size):
    expected = rows.join(lookup.rows, "key", "left").select("id", "key", "value")
    assert (
        left_join_lookups(rows, lookup).sort("id").collect()
        == expected.sort("id").collect()
    )


def test_small_lookup_is_broadcast(rows, lookup):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        left_join_lookups(rows, lookup)
    )


def test_large_lookup_uses_shuffle_join_and_salts_skewed_and_null_keys(
    spark, rows, lookup, cluster_sized
):
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        joined_df = left_join_lookups(rows, lookup)
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert (
            joined_df.groupBy(F.spark_partition_id()).count().toPandas()["count"].max()
            < 9000 / 4
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_skewed_keys_get_salt_buckets_proportional_to_row_count(spark, cluster_sized):
    counts_df = spark.range(5000).selectExpr(
        "id AS key", "if(id = 0, 4000, if(id < 2000, 60, 20)) AS n"
    )
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 4000)
    try:
        assert Counter(
            SkewedKeys.from_counts(counts_df, ["key"], "n").lanes.values()
        ) == {256: 1, 4: 1999}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_salted_inner_join_supports_renamed_join_keys(rows, lookup, cluster_sized):
    left_df, right_df = (
        df.withColumnRenamed("key", "other") for df in (rows, lookup.rows)
    )
    joined_df = SkewedKeys.of(rows, ["key"]).join(left_df, right_df, ["other"])
    assert (
        joined_df.sort("id").collect()
        == left_df.join(right_df, "other").sort("id").collect()
    )


def test_materialized_size_includes_strings_and_nested_values(spark):
    materialized = materialize_with_size(
        spark.range(10).selectExpr(
            "array(named_struct('text', repeat('x', 1000)), NULL) AS nested"
        )
    )
    assert materialized.n_rows == 10
    assert 10_000 < materialized.n_bytes < 12_000


def test_materialize_falls_back_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(Observation, "get", property(lambda _: time.sleep(60) or {}))
    monkeypatch.setattr("foldsmith.workspace.OBSERVATION_WAIT_SECONDS", 0.1)
    assert materialize_with_size(spark.range(7)).n_rows == 7


def test_exists_lookup_does_not_duplicate_rows(rows, any_size):
    flagged_df = left_join_lookups(
        rows, build_exists_lookup(rows, "key", {"early": F.col("id") < 7})
    )
    assert flagged_df.agg(F.count("*"), F.count_if("early")).first() == (9000, 3000 + 2)


def test_group_statistics_use_labelled_rows_and_respect_min_rows(spark, any_size):
    df = spark.createDataFrame(
        [
            (1, "a", "x", 1.0),
            (2, "a", "x", 3.0),
            (3, "a", "y", 8.0),
            (4, "a", "x", None),
            (5, None, "x", 5.0),
        ],
        "id int, outer string, inner string, y double",
    )
    grouping_sets = [
        GroupingSet("coarse", ["outer"], ["y"]),
        GroupingSet("fine", ["outer", "inner"], ["y"], min_rows=2),
    ]
    actual = (
        attach_group_statistics(df, df.dropna(subset="y"), grouping_sets, "n")
        .sort("id")
        .drop(*df.columns)
    )
    assert actual.collect() == [
        (3, 4, 2, 2),
        (3, 4, 2, 2),
        (3, 4, None, None),
        (3, 4, 2, 2),
        (None,) * 4,
    ]


def test_out_of_fold_statistics_do_not_leak_labels_through_rounding(spark):
    def collect_fold_zero_statistics(label_sql):
        columns = (
            "id",
            "id % 2 AS key",
            "int(id % 3) AS fold",
            f"if(id = 0, {label_sql}, id / 7) AS y",
        )
        df = spark.range(60).selectExpr(*columns)
        return (
            out_of_fold_statistics(df, ["key"], "y", 3)
            .where("fold = 0")
            .sort("id")
            .drop("y")
            .collect()
        )

    assert collect_fold_zero_statistics("0.1D") == collect_fold_zero_statistics("1e30")
