"""Record linkage for applicants who applied more than once under different IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldsmith.functions.scalar import differences
from foldsmith.operators.features import FeatureTable
from foldsmith.operators.joins import Lookup, left_join_lookups
from foldsmith.operators.linking import find_duplicate_clusters
from foldsmith.operators.ordering import with_lag_and_lead
from foldsmith.operators.reshaping import stack_columns
from foldsmith.operators.target_statistics import target_rate
from foldsmith.plans.credit.applicants import KEY, LABEL
from foldsmith.session import run_concurrently
from foldsmith.sources.tables import load_table

# Day columns are relative to the application date, but their differences are constant for a person.
AGES = {
    "age_at_registration": ("days_registration", "days_birth"),
    "age_at_id_issue": ("days_id_publish", "days_birth"),
}
FINGERPRINT_COLUMNS = [*AGES, "code_gender", "region_population_relative"]
OUTCOME_COLUMNS = ["prev_target", "succ_target"]


def fingerprint_applications(applications: DataFrame) -> DataFrame:
    """Compute the fingerprint columns, keeping only applications with a positive age at registration."""
    df = applications.withColumns(differences(AGES)).filter("age_at_registration > 0")
    return df.select(KEY, LABEL, "days_birth", *FINGERPRINT_COLUMNS)


def with_adjacent_targets(df: DataFrame) -> DataFrame:
    """Add the labels of the previous (`prev_`) and next (`succ_`) application with the same fingerprint."""
    # Ascending `days_birth` sorts the newest application first, so the lead row is the previous application.
    linked = with_lag_and_lead(df, ["days_birth", KEY], LABEL, by=FINGERPRINT_COLUMNS)
    has_fingerprint = " AND ".join(
        f"{column} IS NOT NULL" for column in FINGERPRINT_COLUMNS
    )
    return linked.selectExpr(
        *df.columns,
        f"if({has_fingerprint}, {LABEL}_after, NULL) AS prev_target",
        f"if({has_fingerprint}, {LABEL}_before, NULL) AS succ_target",
    )


def build_repeat_outcome_lookup(applications: DataFrame) -> Lookup:
    """Build a lookup of `OUTCOME_COLUMNS` for every application that can be fingerprinted."""
    return Lookup.of(
        with_adjacent_targets(fingerprint_applications(applications)).select(
            KEY, *OUTCOME_COLUMNS
        ),
        [KEY],
    )


def with_repeat_outcomes(table: FeatureTable, outcomes: Lookup) -> FeatureTable:
    """Add `OUTCOME_COLUMNS` to the features of each application."""
    return table.with_rows(left_join_lookups(table.rows, outcomes)).absorb(
        OUTCOME_COLUMNS
    )


def repeat_applicant_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster applications by person and add the outcomes of the previous and next application.

    IDs are issued per application, so applicants are matched on a time-invariant fingerprint.
    """
    df = fingerprint_applications(load_table(spark, data_dir, "applications"))
    linked, clusters = run_concurrently(
        spark,
        lambda: with_adjacent_targets(df),
        lambda: find_duplicate_clusters(df, FINGERPRINT_COLUMNS),
    )
    return left_join_lookups(linked, clusters).select(
        KEY, LABEL, "cluster_id", "cluster_size", "prev_target", "succ_target"
    )


def repeat_applicant_label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by the outcome of the same person's previous (`prev`) or next (`succ`) application.

    The difference between the rates indicates the predictive value of linking applications.
    """
    linked = with_adjacent_targets(
        fingerprint_applications(load_table(spark, data_dir, "applications"))
    )
    directions = {"prev": ["prev_target"], "succ": ["succ_target"]}
    stacked = stack_columns(
        linked, directions, "direction", ["neighbour_target"], keep=[LABEL]
    )
    return target_rate(
        stacked, ["direction", "neighbour_target"], LABEL, "default_rate"
    )
