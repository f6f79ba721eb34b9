"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from foldsmith.catalog import discover_jobs
from foldsmith.plans.credit.ingest import CREDIT_TABLES
from foldsmith.plans.credit.matrix import load_feature_matrix
from tests.support import get_physical_plan


def parse_scanned_columns(plan):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "applicant_cleaning",
        "applicant_ratio_features",
        "trip_geometry_calendar",
        "trip_traffic_lookup",
    ],
)
def test_row_level_features_avoid_shuffles_and_python_udfs(spark, tiny, name):
    plan = get_physical_plan(discover_jobs()[name](spark, tiny))
    assert not re.search("hashpartitioning|SinglePartition|Python|InArrow", plan)


def test_rollup_partially_aggregates_before_single_shuffle(spark, tiny):
    plan = get_physical_plan(discover_jobs()["pos_balance_features"](spark, tiny))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_")


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny):
    plan = get_physical_plan(
        discover_jobs()["route_time_error"](spark, tiny), "formatted"
    )
    assert parse_scanned_columns(plan) == [
        ["id", "pickup_datetime", "trip_duration"],
        ["id", "total_travel_time"],
    ]
    assert "GreaterThanOrEqual(trip_duration,0)" in plan
    assert "GreaterThanOrEqual(total_travel_time,0.0)" in plan


@pytest.mark.parametrize("estimate_employment", [False, True])
def test_feature_matrix_scans_each_table_once(spark, tiny, estimate_employment):
    plan = get_physical_plan(
        load_feature_matrix(spark, tiny, estimate_employment).rows, "formatted"
    )
    assert sorted(re.findall(r"Location: .*/(\w+)\.parquet", plan)) == sorted(
        CREDIT_TABLES
    )
