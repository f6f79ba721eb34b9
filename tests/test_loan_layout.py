"""Tests for shuffle behaviour when aggregating loans by applicant."""

import pytest

from foldsmith.operators.rollups import merge_rollups, roll_up
from foldsmith.plans.credit import bureau
from foldsmith.plans.credit.applicants import KEY
from foldsmith.sources.schemas import SCHEMAS
from tests.support import get_physical_plan


@pytest.mark.parametrize(("n_applicants", "combines_first"), [(50, False), (1, True)])
def test_loans_are_aggregated_before_shuffle_only_when_applicant_key_is_skewed(
    spark, cluster_sized, n_applicants, combines_first
):
    loans = [
        {KEY: loan_id % n_applicants, bureau.LOAN_KEY: loan_id}
        for loan_id in range(100)
    ]
    balances = [
        {bureau.LOAN_KEY: loan_id, "months_balance": -1, "status": "C"}
        for loan_id in range(100)
    ]
    joined_df = bureau.join_loan_histories(
        spark.createDataFrame(loans, SCHEMAS["bureau_loans"]),
        spark.createDataFrame(balances, SCHEMAS["bureau_balances"]),
    )
    rollup = roll_up(joined_df, KEY, bureau.HISTORY_SEGMENTS)
    plan = get_physical_plan(rollup.rows)
    table = merge_rollups([rollup], KEY)
    assert (plan.index("Exchange") < plan.index("partial_")) == combines_first
    month_counts = table.rows.select(table.feature("buro_months_size_sum")).collect()
    assert month_counts == [(100 // n_applicants,)] * n_applicants
