"""Exploratory analysis of the applications and their features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldsmith.operators.cleaning import numeric_columns, sentinel_to_null
from foldsmith.operators.features import FeatureTable
from foldsmith.operators.profiling import summarize_central_tendency, correlate_with
from foldsmith.plans.credit.applicants import (
    KEY,
    LABEL,
    MISSING_DATE_SENTINEL,
    EXTERNAL_SCORES,
)
from foldsmith.plans.credit.matrix import load_feature_matrix
from foldsmith.sources.tables import load_table

# Number of highest and lowest correlations to report per external score.
CORRELATION_LIMITS = {"ext_source_1": 20, "ext_source_2": 15, "ext_source_3": 15}


def numeric_column_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and mode of each numeric application column as candidate imputation values."""
    applications = load_table(spark, data_dir, "applications")
    return summarize_central_tendency(
        applications, numeric_columns(applications, excluding=[KEY])
    )


def score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank application columns by highest (`top`) and lowest (`bottom`) correlation with each external score.

    The results suggest what drives the agencies' scores, and which columns could proxy for a missing score.
    """
    applications = sentinel_to_null(
        load_table(spark, data_dir, "applications"),
        ["days_employed"],
        MISSING_DATE_SENTINEL,
    )
    candidates = FeatureTable.pack(
        applications, numeric_columns(applications, excluding=[KEY, LABEL])
    )
    correlations = correlate_with(
        candidates.with_columns_of(EXTERNAL_SCORES), EXTERNAL_SCORES
    )
    stacked = correlations.selectExpr(
        "*", "stack(2, 'top', -1, 'bottom', 1) AS (side, sign)"
    )
    # Round so that correlations differing only by floating-point summation order are treated as ties.
    window = Window.partitionBy("target", "side").orderBy(
        F.expr("sign * round(correlation, 12)"), "column_name"
    )
    limits = F.create_map(
        *(F.lit(item) for entry in CORRELATION_LIMITS.items() for item in entry)
    )
    ranked = stacked.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= limits[F.col("target")]
    )
    return ranked.selectExpr(
        "target AS score_name", "side", "place", "column_name", "n_pairs", "correlation"
    )


def credit_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every feature in the credit matrix with the default label and each external score.

    A quick screen for predictive features, redundancy and possible target leakage.
    """
    matrix = load_feature_matrix(spark, data_dir).with_columns_of(EXTERNAL_SCORES)
    correlations = correlate_with(matrix, [LABEL, *EXTERNAL_SCORES])
    return correlations.selectExpr(
        "target AS against", "column_name AS feature", "n_pairs", "correlation"
    )
