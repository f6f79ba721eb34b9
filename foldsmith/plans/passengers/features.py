"""Passenger feature engineering: household flags and ordinal bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.functions.scalar import (
    bin_fixed,
    case_label,
    count_edges_below,
    flag,
    map_values,
    recode,
)
from foldsmith.functions.strings import extract_pattern, first_char, split_token
from foldsmith.operators.encoding import OneHotEncoding
from foldsmith.operators.features import FeatureTable
from foldsmith.operators.imputation import (
    fill_by_group,
    compute_fill_value,
    fill_with,
    compute_group_medians,
)
from foldsmith.operators.joins import Lookup, left_join_lookups, build_exists_lookup
from foldsmith.operators.quantiles import equal_width_edges, quantile_edges
from foldsmith.operators.reshaping import train_test_origin, split_labelled
from foldsmith.session import run_concurrently
from foldsmith.sources.tables import load_table

KEY = "passenger_id"
LABEL = "survived"

# Maps each common title to the rare titles merged into it.
MERGED_TITLES = {
    "Mr": ["Don", "Dona", "Major", "Capt", "Jonkheer", "Rev", "Col", "Sir", "Dr"],
    "Miss": ["Mlle", "Ms"],
    "Mrs": ["the Countess", "Mme", "Lady"],
}
# Maps each ordinal code to the raw values it encodes.
TITLE_CODES = {
    1: ["Mr"],
    2: ["Miss", "Mlle", "Ms"],
    3: ["Mrs", "Mme"],
    4: ["Master"],
    5: [
        "Lady",
        "Countess",
        "Capt",
        "Col",
        "Don",
        "Dr",
        "Major",
        "Rev",
        "Sir",
        "Jonkheer",
        "Dona",
    ],
}
SEX_CODES = {0: ["male"], 1: ["female"]}
PORT_CODES = {0: ["S"], 1: ["C"], 2: ["Q"]}
# Bin edges for the age and fare bands.
AGE_EDGES = (0, 6, 12, 18, 25, 35, 60, 100)
FARE_EDGES = (-0.05, 7.854, 10.5, 21.679, 39.688, 512.33)
# Ticket prefixes with the highest and lowest survival rates.
HIGH_TICKET_PREFIXES = ("1", "2", "P")
LOW_TICKET_PREFIXES = ("A", "W", "3", "7")

CHILD_AGE_THRESHOLD = 12
SMALL_FAMILY_THRESHOLD = 3
LOW_FARE, HIGH_FARE = 8.662, 26
N_BINS = 5

HOUSEHOLD_FLAGS = [
    "is_child",
    "high_ticket",
    "low_ticket",
    "has_cabin",
    "low_fare",
    "high_fare",
]
FAMILY_FLAGS = ["no_lost_woman", "no_saved_man"]
BAND_COLUMNS = [
    "pclass",
    "sex_code",
    "title_code",
    "age_band",
    "fare_band",
    "port_code",
    "is_alone",
]


def count_relatives() -> Column:
    return F.col("sibsp").cast("long") + F.col("parch")


def extract_title() -> Column:
    """Extract the title: the first word in the name between a space and a dot."""
    return extract_pattern("name", r" ([A-Za-z]+)\.")


def household_flags() -> dict[str, Column]:
    conditions = (
        F.col("age") <= CHILD_AGE_THRESHOLD,
        first_char("ticket").isin(*HIGH_TICKET_PREFIXES),
        first_char("ticket").isin(*LOW_TICKET_PREFIXES),
        F.col("cabin").isNotNull(),
        F.col("fare") <= LOW_FARE,
        F.col("fare") >= HIGH_FARE,
    )
    return dict(zip(HOUSEHOLD_FLAGS, map(flag, conditions), strict=True))


def _with_title_and_family_size(passengers: DataFrame) -> DataFrame:
    title = recode(split_token("name", [(", ", 1), (".", 0)]), MERGED_TITLES)
    family_size = case_label(
        [
            (count_relatives() == 0, "Alone"),
            (count_relatives() <= SMALL_FAMILY_THRESHOLD, "Small"),
        ],
        "Big",
    )
    return passengers.withColumns({"title": title, "family_size": family_size})


def with_household_features(passengers: DataFrame) -> DataFrame:
    """Impute age and fare with medians, and add `title`, `family_size` and the `HOUSEHOLD_FLAGS`."""
    titled_df = _with_title_and_family_size(passengers)
    age_medians, fare_median = run_concurrently(
        passengers.sparkSession,
        lambda: compute_group_medians(titled_df, "age", ["title", "pclass"]),
        lambda: compute_fill_value(passengers, "fare", "median"),
    )
    return fill_with(
        fill_by_group(titled_df, "age", age_medians), "fare", fare_median
    ).withColumns(household_flags())


def _with_surname(passengers: DataFrame) -> DataFrame:
    return passengers.withColumn("surname", split_token("name", [(",", 0)]))


def build_atypical_outcome_lookup(passengers: DataFrame) -> Lookup:
    """Build a surname lookup of women who died and men who survived.

    Only passengers aged `CHILD_AGE_THRESHOLD` or over with family aboard are considered. The lookup
    is built from labels, including each passenger's own, so target leakage inflates any accuracy
    measured on the same labelled rows.
    """
    is_eligible = (F.col("age") >= CHILD_AGE_THRESHOLD) & (
        (F.col("sibsp") > 0) | (F.col("parch") > 0)
    )
    conditions = {
        "lost_woman": is_eligible & (F.col("sex") == "female") & (F.col(LABEL) == 0),
        "saved_man": is_eligible & (F.col("sex") == "male") & (F.col(LABEL) == 1),
    }
    return build_exists_lookup(_with_surname(passengers), "surname", conditions)


def with_family_outcomes(passengers: DataFrame, outcome_lookup: Lookup) -> DataFrame:
    """Add `surname` and the `FAMILY_FLAGS`, each set to 1 if the surname has no such atypical outcome."""
    flags = {name: 1 - flag(F.col(name.removeprefix("no_"))) for name in FAMILY_FLAGS}
    return left_join_lookups(_with_surname(passengers), outcome_lookup).withColumns(
        flags
    )


def build_household_table(passengers: DataFrame) -> FeatureTable:
    """Build the household feature table, fitting encodings on both labelled and unlabelled passengers."""
    df = passengers.withColumn("name_length", F.length("name"))
    household_df, outcome_lookup, name_edges, encoder = run_concurrently(
        passengers.sparkSession,
        lambda: with_household_features(df),
        lambda: build_atypical_outcome_lookup(df),
        lambda: quantile_edges(df, "name_length", N_BINS),
        lambda: OneHotEncoding.fit(
            _with_title_and_family_size(df), ["pclass", "sex", "title", "family_size"]
        ),
    )
    numeric_columns = [*HOUSEHOLD_FLAGS, *FAMILY_FLAGS, "name_bin"]
    features_df = with_family_outcomes(household_df, outcome_lookup).withColumn(
        "name_bin", count_edges_below("name_length", name_edges)
    )
    table = FeatureTable.pack(
        features_df.select(KEY, LABEL, *encoder.categories, *numeric_columns),
        numeric_columns,
    )
    # Encode sparsely: a name without a title yields a given name instead, so title cardinality grows with the data.
    return encoder.append_sparsely_to(table)


def with_bands(passengers: DataFrame) -> DataFrame:
    """Add the `BAND_COLUMNS`, imputing age and fare with separate medians for labelled and unlabelled rows."""
    df = passengers.withColumn("origin", train_test_origin(LABEL))
    age_medians, fare_medians, port_mode = run_concurrently(
        passengers.sparkSession,
        lambda: compute_group_medians(df, "age", ["origin", "sex", "pclass"]),
        lambda: compute_group_medians(df, "fare", ["origin"]),
        lambda: compute_fill_value(split_labelled(df, LABEL)[0], "embarked", "mode"),
    )
    imputed_df = fill_by_group(
        fill_by_group(df, "age", age_medians, truncate=True), "fare", fare_medians
    )
    return fill_with(imputed_df, "embarked", port_mode).withColumns(
        {
            "sex_code": map_values("sex", SEX_CODES),
            "title_code": map_values(extract_title(), TITLE_CODES, default=0),
            "age_band": bin_fixed("age", AGE_EDGES),
            "fare_band": bin_fixed("fare", FARE_EDGES),
            "port_code": map_values("embarked", PORT_CODES),
            "is_alone": flag((F.col("sibsp") == 0) & (F.col("parch") == 0)),
        }
    )


def household_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive socioeconomic features from each passenger's name, ticket, cabin, fare and family size.

    Missing ages are imputed with the median for the same title and class, since title correlates
    with age.
    """
    household_df = with_household_features(load_table(spark, data_dir, "passengers"))
    return household_df.select(
        KEY, "title", "age", "fare", "family_size", *HOUSEHOLD_FLAGS
    )


def family_outcome_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each passenger's surname has no women who died, and whether it has no men who survived.

    Outcomes are correlated within families, so one atypical outcome is a signal for the whole family.
    """
    passengers = load_table(spark, data_dir, "passengers")
    return with_family_outcomes(
        passengers, build_atypical_outcome_lookup(passengers)
    ).select(KEY, "surname", *FAMILY_FLAGS)


def banded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each passenger as seven low-cardinality ordinal features suitable for simple classifiers."""
    return with_bands(load_table(spark, data_dir, "passengers")).select(
        KEY, *BAND_COLUMNS
    )


def passenger_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket name length, fare and age into five bins each, with edges learned from the data.

    Name length and fare are skewed, so they use quantile bins. Age uses equal-width bins.
    """
    df = load_table(spark, data_dir, "passengers").withColumn(
        "name_length", F.length("name")
    )
    name_edges, fare_edges, age_edges = run_concurrently(
        spark,
        lambda: quantile_edges(df, "name_length", N_BINS),
        lambda: quantile_edges(split_labelled(df, LABEL)[0], "fare", N_BINS),
        lambda: equal_width_edges(df, "age", N_BINS),
    )
    return df.select(
        KEY,
        "name_length",
        count_edges_below("name_length", name_edges).alias("name_bin"),
        count_edges_below("fare", fare_edges).alias("fare_bin"),
        count_edges_below("age", age_edges).alias("age_bin"),
    )
