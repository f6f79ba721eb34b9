"""Tests for shuffle and sort behaviour when building the feature matrix."""

import re

import pytest

from foldsmith.operators.rollups import (
    Segment,
    merge_rollups,
    roll_up,
    roll_up_partitioned,
)
from foldsmith.plans.credit.applicants import KEY
from foldsmith.plans.credit.ingest import load_credit_tables
from foldsmith.plans.credit.matrix import build_child_rollups, load_feature_matrix
from foldsmith.settings import VALUES_PER_PARTITION
from tests.support import assert_tables_equal, get_physical_plan


@pytest.fixture(scope="module")
def blocks(spark, tiny):
    return build_child_rollups(load_credit_tables(spark, tiny))


@pytest.mark.parametrize("block", ["previous", "pos", "payments", "cards"])
def test_child_rollups_shuffle_once_before_aggregating(blocks, block):
    plan = get_physical_plan(blocks[block].rows)
    assert plan.count("Exchange") == 1
    assert plan.rindex("Aggregate") < plan.index("Exchange")


def test_rollup_partition_count_scales_with_applicant_count(spark, tiny):
    session = spark.newSession()
    parallelism = spark.sparkContext.defaultParallelism
    session.conf.set(VALUES_PER_PARTITION.key, 40_000)
    tables = load_credit_tables(session, tiny)

    def count_partitions(n_applicants):
        return build_child_rollups(
            tables | {"applications": session.range(n_applicants)}
        )["pos"].rows.rdd.getNumPartitions()

    assert [
        count_partitions(40 * parallelism),
        count_partitions(120 * parallelism),
    ] == [parallelism, 3 * parallelism]


@pytest.mark.parametrize(("crowded", "rare"), [("-1", "NULL"), ("NULL", "-1")])
def test_partitioned_rollup_preaggregates_only_skewed_keys_without_losing_rows(
    spark, cluster_sized, crowded, rare
):
    key_expr = f"CASE WHEN id < 200 THEN {crowded} WHEN id < 204 THEN {rare} ELSE id % 24 END AS key"
    df = spark.range(300).selectExpr(key_expr, "double(nullif(id % 7, 0)) AS amount")
    subsets = []
    segments = [
        Segment("all", {"amount": ("min", "mean", "var", "distinct")}, counted=True)
    ]
    segments.append(Segment("high", {"amount": ("sum",)}, where="amount > 4"))

    rollup = roll_up_partitioned(
        df,
        "key",
        5,
        lambda subset: subsets.append(subset) or roll_up(subset, "key", segments),
    )

    assert [
        (subset.count(), "Exchange" in get_physical_plan(subset)) for subset in subsets
    ] == [(100, True), (200, False)]
    actual, expected = (
        merge_rollups([result], "key").wide().toArrow()
        for result in (rollup, roll_up(df, "key", segments))
    )
    assert len(actual) == 26
    assert_tables_equal(actual, expected)


def test_aggregates_are_sorted_once_and_joined_without_extra_shuffle(spark, tiny):
    plan = get_physical_plan(load_feature_matrix(spark, tiny).rows)
    merge_subplan = plan[
        plan.rindex("Scan", 0, plan.index("Union")) : plan.index("Union")
    ]
    operators = re.findall(r"\w+Aggregate|Sort|Exchange", merge_subplan)
    assert f"SortMergeJoin [{KEY}" in plan
    assert operators == ["SortAggregate", "SortAggregate", "Sort"]
