"""Features from the applications table, the root of the credit data model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.functions.scalar import flag, ratio
from foldsmith.operators import cleaning
from foldsmith.operators.encoding import CategoryCodes, OneHotEncoding
from foldsmith.operators.features import FEATURES, FeatureTable
from foldsmith.operators.imputation import (
    compute_fill_value,
    fill_with,
    regression_estimate,
)
from foldsmith.operators.joins import Lookup, left_join_lookups
from foldsmith.operators.quantiles import approximate_quantiles, group_medians
from foldsmith.operators.reshaping import train_test_origin
from foldsmith.operators.rowstats import row_null_count, with_row_statistics
from foldsmith.session import run_concurrently
from foldsmith.sources.outputs import JobOutput
from foldsmith.sources.tables import load_table

KEY = "sk_id_curr"
LABEL = "target"
EXTERNAL_SCORES = ["ext_source_1", "ext_source_2", "ext_source_3"]

# Sentinel that the source systems use for "never" in day columns.
MISSING_DATE_SENTINEL = 365243
# Categories too rare to learn from.
EXCLUDED_CATEGORIES = {
    "code_gender": ["XNA"],
    "name_income_type": ["Maternity leave"],
    "name_family_status": ["Unknown"],
}
# Values outside these ranges are data entry errors.
VALID_RANGES = {
    "own_car_age": (None, 80),
    "region_rating_client_w_city": (0, None),
    "amt_income_total": (None, 100_000_000),
    "amt_req_credit_bureau_qrt": (None, 10),
    "obs_30_cnt_social_circle": (None, 40),
}
# (education levels, occupations) per social class; an applicant must match both lists.
SOCIAL_CLASSES = {
    "high_class": (
        ["Academic degree", "Higher education"],
        [
            "Accountants",
            "Core staff",
            "HR staff",
            "High skill tech staff",
            "IT staff",
            "Managers",
            "Medicine staff",
            "Private service staff",
        ],
    ),
    "low_class": (
        ["Lower secondary", "Secondary / secondary special"],
        [
            "Cleaning staff",
            "Cooking staff",
            "Drivers",
            "Laborers",
            "Low-skill Laborers",
            "Security staff",
            "Waiters/barmen staff",
        ],
    ),
}
# Flags for documents that are rarely submitted.
RARE_DOCUMENTS = [
    f"flag_document_{number}"
    for number in (2, 4, 5, 7, 9, 10, 12, 13, 14, 15, 17, 19, 20, 21)
]

# (numerator, denominator, optional denominator offset)
RATIOS = {
    "employed_to_birth": ("days_employed", "days_birth"),
    "income_per_member": ("amt_income_total", "cnt_fam_members"),
    "income_per_child": ("amt_income_total", "cnt_children", 1),
    "credit_to_income": ("amt_credit", "amt_income_total"),
    "annuity_to_income": ("amt_annuity", "amt_income_total"),
    "credit_to_annuity": ("amt_credit", "amt_annuity"),
    "credit_to_goods": ("amt_credit", "amt_goods_price"),
    "car_to_birth": ("own_car_age", "days_birth"),
    "car_to_employed": ("own_car_age", "days_employed"),
    "phone_to_birth": ("days_last_phone_change", "days_birth"),
    "phone_to_employed": ("days_last_phone_change", "days_employed"),
}
BINARY_CODE_COLUMNS = {
    "code_gender": "gender_code",
    "flag_own_car": "car_code",
    "flag_own_realty": "realty_code",
}


def filter_eligible(applications: DataFrame) -> DataFrame:
    """Return the applications eligible for modelling, dropping those in `EXCLUDED_CATEGORIES`."""
    return cleaning.exclude_values(applications, EXCLUDED_CATEGORIES)


def load_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_eligible(load_table(spark, data_dir, "applications"))


def clean_applicants(
    applicants: DataFrame, days_employed: Column | None = None
) -> DataFrame:
    """Add a per-row null count, override `days_employed` if given, then null out sentinels and outliers."""
    df = cleaning.set_where(
        applicants, "own_car_age", F.col("flag_own_car") == "N", 0.0
    )
    df = df.withColumn("num_missing", row_null_count(df.drop(LABEL).columns))
    if days_employed is not None:
        df = df.withColumn("days_employed", days_employed)
    return cleaning.null_outliers(
        cleaning.sentinel_to_null(df, ["days_employed"], MISSING_DATE_SENTINEL),
        VALID_RANGES,
    )


def _median_income_by_organization(cleaned: DataFrame) -> Lookup:
    return group_medians(
        cleaned, "amt_income_total", ["organization_type"], "income_by_org"
    )


def _ratio_columns() -> dict[str, Column]:
    return {name: ratio(*operands) for name, operands in RATIOS.items()}


def _with_row_statistics(applicants: DataFrame) -> DataFrame:
    """Add row-wise statistics of flags and scores. `ext_std` is mean-imputed for rows with too few scores."""
    document_columns = cleaning.numeric_columns(applicants, "flag_document_")
    contact_columns = cleaning.numeric_columns(
        applicants, "flag_", excluding=document_columns
    )
    df = with_row_statistics(applicants, document_columns, "doc", ["mean", "kurt"])
    df = with_row_statistics(df, contact_columns, "contact", ["sum", "kurt"])
    df = with_row_statistics(
        df,
        EXTERNAL_SCORES,
        "ext",
        ["mean", "prod", "min", "max", "std", "median", "mad"],
    )
    return fill_with(df, "ext_std", compute_fill_value(df, "ext_std", "mean"))


def _fit_binary_codes(applicants: DataFrame) -> CategoryCodes:
    labelled_first = F.struct(F.col(LABEL).isNull().alias("unlabelled"), KEY)
    return CategoryCodes.by_first_appearance(
        applicants, list(BINARY_CODE_COLUMNS), labelled_first
    )


def _encode_binary_columns(df: DataFrame, codes: CategoryCodes) -> DataFrame:
    return codes.transform(df, BINARY_CODE_COLUMNS).fillna(
        -1, list(BINARY_CODE_COLUMNS.values())
    )


def _social_class_flags() -> dict[str, Column]:
    return {
        name: flag(
            F.col("name_education_type").isin(education_levels)
            & F.col("occupation_type").isin(occupations)
        )
        for name, (education_levels, occupations) in SOCIAL_CLASSES.items()
    }


def _lacks_past_employment() -> Column:
    return (F.col("days_employed") >= 0).eqNullSafe(True)


def _impute_days_employed(applicants: DataFrame) -> Column:
    """Return `days_employed` with non-negative values imputed by regression on age."""
    estimate = regression_estimate(
        applicants.filter("days_employed < 0"), "days_employed", "days_birth"
    )
    return F.when(_lacks_past_employment(), estimate).otherwise(F.col("days_employed"))


def build_applicant_features(
    applicants: DataFrame, estimate_employment: bool = False
) -> FeatureTable:
    """Build a feature table with the key, label and all application-level features.

    With `estimate_employment`, invalid `days_employed` values are imputed before ratios are computed.
    """
    cleaned = clean_applicants(
        applicants, _impute_days_employed(applicants) if estimate_employment else None
    )
    medians, stats_df, codes, encoder = run_concurrently(
        applicants.sparkSession,
        lambda: _median_income_by_organization(cleaned),
        lambda: _with_row_statistics(cleaned),
        lambda: _fit_binary_codes(applicants),
        lambda: OneHotEncoding.fit(
            applicants,
            cleaning.string_columns(applicants, excluding=BINARY_CODE_COLUMNS),
        ),
    )
    df = stats_df.withColumns(_ratio_columns() | _social_class_flags()).drop(
        *RARE_DOCUMENTS
    )
    table = FeatureTable.pack(df, cleaning.numeric_columns(df, excluding=[KEY, LABEL]))
    table = table.with_rows(
        _encode_binary_columns(left_join_lookups(table.rows, medians), codes).drop(
            *BINARY_CODE_COLUMNS
        )
    )
    return encoder.append_to(
        table.absorb(["income_by_org", *BINARY_CODE_COLUMNS.values()])
    )


def applicant_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values of each eligible application and null out its data entry errors.

    Sentinels and typos would otherwise dominate ratios and means. The number of fields an applicant
    left empty is itself a risk signal.
    """
    return clean_applicants(load_applicants(spark, data_dir)).select(
        KEY,
        LABEL,
        train_test_origin(LABEL).alias("origin"),
        "num_missing",
        "own_car_age",
        "days_employed",
        "region_rating_client_w_city",
        "amt_income_total",
        "amt_req_credit_bureau_qrt",
        "obs_30_cnt_social_circle",
    )


def applicant_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount and duration ratios for each eligible application.

    A credit amount is only meaningful relative to income, and tree models can't derive ratios
    themselves. `income_by_org` is the median income for the applicant's organization type.
    """
    cleaned = clean_applicants(load_applicants(spark, data_dir))
    ratios = cleaned.withColumns(_ratio_columns()).select(
        KEY, "organization_type", *RATIOS
    )
    return left_join_lookups(ratios, _median_income_by_organization(cleaned)).select(
        KEY, "income_by_org", *RATIOS
    )


def applicant_row_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-wise statistics of each eligible application's document flags, contact flags and external scores.

    Most individual flags are too sparse to learn from, and any score may be missing. Summary statistics
    mitigate both problems.
    """
    applicants = load_applicants(spark, data_dir)
    return _with_row_statistics(applicants).drop(*applicants.drop(KEY).columns)


def applicant_codes_and_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode gender, car ownership and home ownership, and add two social class flags.

    Codes are assigned in order of first appearance, labelled rows first, so that new unlabelled rows
    never change a code. Null is encoded as -1.
    """
    applicants = load_applicants(spark, data_dir)
    encoded = _encode_binary_columns(
        applicants, _fit_binary_codes(applicants)
    ).withColumns(_social_class_flags())
    return encoded.select(KEY, *BINARY_CODE_COLUMNS.values(), *SOCIAL_CLASSES)


def applicant_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the non-binary string columns of each eligible application.

    The sparse format supports any number of categories. The `indicators` table maps positions to names.
    """
    applicants = load_applicants(spark, data_dir)
    columns = cleaning.string_columns(applicants, excluding=BINARY_CODE_COLUMNS)
    codes = CategoryCodes.by_sort_order(applicants, columns)
    indicator_names = codes.table.rows.selectExpr(
        "code AS position", "concat(column_name, '_', value) AS name"
    )
    JobOutput(spark, "applicant_one_hot", output_dir).write_table(
        "indicators", indicator_names
    )
    encoded = codes.hot_positions(applicants.select(KEY, *columns))
    return encoded.select(
        KEY,
        F.lit(codes.table.n_rows).alias("n_indicators"),
        "hot_positions",
        "hot_names",
    )


def employment_regression_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute non-negative `days_employed` values of eligible applications by regression on age.

    Models that can't handle nulls would otherwise interpret the sentinel as a thousand years of
    employment.
    """
    applicants = load_applicants(spark, data_dir)
    imputed = _impute_days_employed(applicants).alias("days_employed")
    return applicants.select(KEY, _lacks_past_employment().alias("replaced"), imputed)


def applicant_feature_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble each application's numeric columns into a feature array for external models.

    Missing values are filled with 0. `positions.json` maps array positions to column names.
    """
    applications = load_table(spark, data_dir, "applications")
    columns = cleaning.numeric_columns(
        applications, excluding=[KEY, LABEL, *RARE_DOCUMENTS]
    )
    JobOutput(spark, "applicant_feature_vectors", output_dir).report(
        "positions", dict(enumerate(columns))
    )
    packed = FeatureTable.pack(applications, columns).rows.withColumn(
        FEATURES, cleaning.fill_non_finite(FEATURES)
    )
    return packed.select(KEY, LABEL, train_test_origin(LABEL).alias("origin"), FEATURES)


def approximate_income_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each application to the approximate median income for its organization type.

    Takes a single pass and no sort. Use it when the exact median from `applicant_ratio_features` isn't needed.
    """
    applications = cleaning.null_outliers(
        load_table(spark, data_dir, "applications"), VALID_RANGES
    )
    medians = (
        applications.dropna(subset="organization_type")
        .groupBy("organization_type")
        .agg(
            F.count("amt_income_total").alias("n_incomes"),
            approximate_quantiles("amt_income_total", 0.5).alias("median_income"),
        )
    )
    employers = applications.select(KEY, "organization_type")
    return left_join_lookups(
        employers, Lookup.of(medians, ["organization_type"])
    ).fillna(0, ["n_incomes"])
