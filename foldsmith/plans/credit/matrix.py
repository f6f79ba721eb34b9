"""The wide feature matrix: one row per application, with aggregates from all child tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.operators.cleaning import string_columns
from foldsmith.operators.encoding import OneHotEncoding
from foldsmith.operators.features import FeatureTable
from foldsmith.operators.reshaping import union_with_source
from foldsmith.operators.rollups import (
    Rollup,
    Segment,
    assemble_features,
    category_shares,
    merge_rollups,
    roll_up,
    roll_up_partitioned,
    roll_up_with_categories,
)
from foldsmith.plans.credit import accounts, bureau
from foldsmith.plans.credit.applicants import (
    KEY,
    LABEL,
    build_applicant_features,
    filter_eligible,
)
from foldsmith.plans.credit.ingest import load_credit_tables
from foldsmith.plans.credit.repeats import (
    build_repeat_outcome_lookup,
    with_repeat_outcomes,
)
from foldsmith.session import map_concurrently, run_concurrently
from foldsmith.settings import VALUES_PER_PARTITION
from foldsmith.sources.outputs import JobOutput
from foldsmith.sources.tables import load_table

# A few columns from each feature block, for sanity-checking a build.
OVERVIEW_COLUMNS = [
    KEY,
    LABEL,
    "credit_to_annuity",
    "buro_days_credit_mean",
    "buro_months_size_sum",
    "prev_amt_application_mean",
    "refused_amt_application_mean",
    "pos_count",
    "instal_count",
    "cc_count",
    "instal_amt_payment_mean",
    "cc_amt_balance_max",
]
# For each block, a feature that is null if and only if the block has no rows for an application.
BLOCK_MARKERS = {
    "applications": "num_missing",
    "bureau": bureau.LOAN_SEGMENTS[0].marker,
    "previous": accounts.PREVIOUS_SEGMENTS[0].marker,
    "pos": accounts.POS_SEGMENTS[0].marker,
    "payments": accounts.PAYMENT_SEGMENTS[0].marker,
    "cards": accounts.CARD_SEGMENTS[0].marker,
}
# Approximate number of values held in memory per applicant while aggregating the child tables.
VALUES_PER_APPLICANT = 1_000


def estimate_partition_count(applications: DataFrame) -> int:
    """Estimate the partitions needed for the aggregates to fit in memory, rounded up to a multiple of the core count."""
    spark = applications.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    min_partitions = (
        applications.count() * VALUES_PER_APPLICANT / VALUES_PER_PARTITION.get(spark)
    )
    return n_cores * max(math.ceil(min_partitions / n_cores), 1)


def build_child_rollups(tables: Mapping[str, DataFrame]) -> dict[str, Rollup]:
    """Build each child table's aggregates and category shares, keyed by block and partitioned by applicant."""
    n_partitions = estimate_partition_count(tables["applications"])

    def roll_up_by_applicant(
        name: str, rollup_fn: Callable[[DataFrame], Rollup]
    ) -> Rollup:
        return roll_up_partitioned(tables[name], KEY, n_partitions, rollup_fn)

    def roll_up_with_shares(
        name: str,
        prepare: Callable[[DataFrame], DataFrame],
        segments: Sequence[Segment],
        statistics: Sequence[str] = ("mean",),
    ) -> Rollup:
        prepared = prepare(tables[name])
        encoder = OneHotEncoding.fit(
            prepared, string_columns(prepared), null_category=True
        )
        rollup_fn = partial(
            roll_up_with_categories,
            key=KEY,
            segments=segments,
            encoder=encoder,
            statistics=statistics,
        )
        return roll_up_by_applicant(name, lambda df: rollup_fn(prepare(df)))

    def roll_up_bureau() -> Rollup:
        encoder = OneHotEncoding.fit(
            bureau.prepare_loans(tables["bureau_loans"]), bureau.LOAN_CATEGORIES
        )
        loans = bureau.join_loan_histories(
            tables["bureau_loans"], tables["bureau_balances"], n_partitions
        )
        return roll_up_with_categories(loans, KEY, bureau.ALL_SEGMENTS, encoder)

    def roll_up_previous() -> Rollup:
        return roll_up_with_shares(
            "previous_applications",
            accounts.prepared_applications,
            accounts.PREVIOUS_SEGMENTS,
        )

    def roll_up_pos() -> Rollup:
        return roll_up_with_shares(
            "pos_balances", accounts.prepared_pos_balances, accounts.POS_SEGMENTS
        )

    def roll_up_payments() -> Rollup:
        rollup_fn = partial(roll_up, key=KEY, segments=accounts.PAYMENT_SEGMENTS)
        return roll_up_by_applicant(
            "installment_payments", lambda df: rollup_fn(accounts.prepare_payments(df))
        )

    def roll_up_cards() -> Rollup:
        statistics = "max", "mean", "sum", "var"
        return roll_up_with_shares(
            "card_balances",
            accounts.prepared_card_balances,
            accounts.CARD_SEGMENTS,
            statistics,
        )

    builders = {
        "bureau": roll_up_bureau,
        "previous": roll_up_previous,
        "pos": roll_up_pos,
        "payments": roll_up_payments,
        "cards": roll_up_cards,
    }
    return dict(
        zip(
            builders,
            run_concurrently(tables["applications"].sparkSession, *builders.values()),
        )
    )


def build_feature_matrix(
    tables: Mapping[str, DataFrame], estimate_employment: bool = False
) -> tuple[FeatureTable, dict[str, int]]:
    """Return the key, label and features of every eligible application, and the feature count per block."""
    applicant_features, rollups = run_concurrently(
        tables["applications"].sparkSession,
        lambda: build_applicant_features(
            filter_eligible(tables["applications"]), estimate_employment
        ),
        lambda: build_child_rollups(tables),
    )
    feature_counts = {"applications": len(applicant_features.names)} | {
        name: sum(map(len, rollup.pieces)) for name, rollup in rollups.items()
    }
    return (
        assemble_features(
            applicant_features, merge_rollups(list(rollups.values()), KEY), KEY
        ),
        feature_counts,
    )


def load_feature_matrix(
    spark: SparkSession, data_dir: str, estimate_employment: bool = False
) -> FeatureTable:
    return build_feature_matrix(
        load_credit_tables(spark, data_dir), estimate_employment
    )[0]


def credit_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    row_limit: int | None = None,
    link_repeats: bool = False,
) -> DataFrame:
    """Write the feature matrix used to train all credit models, with one row per eligible application.

    Returns only `OVERVIEW_COLUMNS`, read back from the written table. `row_limit` limits every input
    table for a quick debug run. `link_repeats` adds the outcomes of the same person's previous and next
    application; the latter leaks information that is unavailable at decision time.
    """
    output = JobOutput(spark, "credit_feature_matrix", output_dir)
    tables = load_credit_tables(spark, data_dir, row_limit)
    features, feature_counts = build_feature_matrix(tables)
    if link_repeats:
        features = with_repeat_outcomes(
            features, build_repeat_outcome_lookup(tables["applications"])
        )
    matrix = output.write_table("matrix", features.wide())
    row_counts = matrix.agg(
        *(F.count(marker).alias(block) for block, marker in BLOCK_MARKERS.items())
    ).first()
    output.report(
        "blocks",
        {
            block: {"rows": row_counts[block], "columns": feature_counts[block]}
            for block in feature_counts
        },
    )
    return matrix.select(*OVERVIEW_COLUMNS)


def credit_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the category shares of each applicant's loans, previous applications and balances.

    This is the long format of the matrix's share columns, and supports any number of categories. Null
    is a separate category, except in bureau data, where it only counts towards the denominator.
    """
    loans = bureau.prepare_loans(load_table(spark, data_dir, "bureau_loans"))
    blocks = {
        "buro": loans.select(KEY, *bureau.LOAN_CATEGORIES),
        "prev": load_table(spark, data_dir, "previous_applications"),
        "pos": load_table(spark, data_dir, "pos_balances"),
        "cc": load_table(spark, data_dir, "card_balances"),
    }
    shares = map_concurrently(
        spark, lambda df: category_shares(df, KEY, string_columns(df)), blocks.values()
    )
    combined = union_with_source(dict(zip(blocks, shares)), "block").filter(
        "block != 'buro' OR category IS NOT NULL"
    )
    return combined.select(KEY, "block", "attribute", "category", "n_rows", "share")
