"""Summary tables for exploratory charts of passenger survival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.batches import create_local_dataframe
from foldsmith.functions.scalar import count_edges_below
from foldsmith.operators import profiling
from foldsmith.operators.cleaning import string_columns
from foldsmith.operators.quantiles import approximate_quantiles
from foldsmith.operators.reshaping import split_labelled
from foldsmith.plans.passengers.features import LABEL, N_BINS, extract_title
from foldsmith.sources.tables import load_table


def _load_labelled_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_labelled(load_table(spark, data_dir, "passengers"), LABEL)[0]


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completeness, cardinality and mode of each string column for labelled passengers.

    Shows which columns can be encoded directly and which need parsing first.
    """
    passengers = _load_labelled_passengers(spark, data_dir)
    return profiling.describe_categorical(passengers, string_columns(passengers))


def title_sex_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate passengers by title and sex, with the survival rate for each title.

    Used to decide which rare titles to merge.
    """
    passengers = _load_labelled_passengers(spark, data_dir).withColumn(
        "title", extract_title()
    )
    return profiling.crosstab(
        passengers,
        "title",
        "sex",
        ["female", "male"],
        F.avg(LABEL).alias("survival_rate"),
    )


def age_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Compute age histograms with equal-width bins for survivors and non-survivors."""
    counts = profiling.histogram(
        _load_labelled_passengers(spark, data_dir), "age", bins, by=[LABEL]
    )
    return counts.withColumnRenamed("n", "n_passengers")


def survival_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate and its 95% confidence interval by embarkation port, class and sex."""
    group_cols = ["embarked", "pclass", "sex"]
    rates = profiling.mean_with_confidence_interval(
        _load_labelled_passengers(spark, data_dir), LABEL, group_cols
    )
    return rates.toDF(
        *group_cols, "n_passengers", "survival_rate", "rate_low", "rate_high"
    )


def approximate_fare_quantiles(
    spark: SparkSession, data_dir: str, bands: int = N_BINS
) -> DataFrame:
    """Compute approximately equal-frequency fare bins for labelled passengers without sorting.

    Bin edges come from a quantile sketch; the count in each bin is exact.
    """
    passengers = _load_labelled_passengers(spark, data_dir).dropna(subset="fare")
    probabilities = [band / bands for band in range(1, bands)]
    inner_edges, max_fare = passengers.agg(
        approximate_quantiles("fare", probabilities), F.max("fare")
    ).first()
    edges = [*inner_edges, max_fare] if inner_edges else []
    counts = dict(
        passengers.groupBy(count_edges_below("fare", edges)).count().collect()
    )
    rows = [(band, edge, counts.get(band, 0)) for band, edge in enumerate(edges)]
    return create_local_dataframe(
        spark, rows, "band int, high_edge double, n_passengers long"
    )
