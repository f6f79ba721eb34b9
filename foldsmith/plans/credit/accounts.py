"""Features from the applicant's history with this lender: applications, POS/cash loans, payments and cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.functions.scalar import differences, flag, positive_part, ratio
from foldsmith.operators.cleaning import (
    null_outliers,
    numeric_columns,
    sentinel_to_null,
)
from foldsmith.operators.rollups import (
    Segment,
    merge_rollups,
    roll_up,
    unpivot_by_measure,
)
from foldsmith.operators.rowstats import row_null_count
from foldsmith.plans.credit.applicants import KEY, MISSING_DATE_SENTINEL
from foldsmith.sources.outputs import JobOutput
from foldsmith.sources.schemas import SCHEMAS, drop_fields
from foldsmith.sources.tables import load_table

PREVIOUS_DATE_COLUMNS = [
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
]
# Values outside these ranges are data entry errors.
PREVIOUS_VALID_RANGES = {
    "amt_credit": (None, 6_000_000),
    "sellerplace_area": (None, 3_500_000),
}
POS_VALID_RANGES = {"cnt_instalment_future": (None, 60)}
PAYMENT_VALID_RANGES = {
    "num_instalment_version": (None, 70),
    "days_entry_payment": (-4000, None),
}
CARD_VALID_RANGES = {
    "amt_payment_current": (None, 4_000_000),
    "amt_credit_limit_actual": (None, 1_000_000),
}

PREVIOUS_DIFFERENCES = {
    "prev2": ("amt_application", "amt_credit"),
    "prev3": ("amt_application", "amt_goods_price"),
    "prev4": ("amt_goods_price", "amt_credit"),
    "prev5": ("days_first_drawing", "days_first_due"),
}
CARD_DIFFERENCES = {
    "cc2": ("sk_dpd", "months_balance"),
    "cc3": ("sk_dpd_def", "months_balance"),
    "cc4": ("sk_dpd", "sk_dpd_def"),
    "cc5": ("amt_total_receivable", "amt_recivable"),
    "cc6": ("amt_total_receivable", "amt_receivable_principal"),
    "cc7": ("amt_recivable", "amt_receivable_principal"),
    "cc8": ("amt_balance", "amt_recivable"),
    "cc9": ("amt_balance", "amt_receivable_principal"),
    "cc10": ("amt_balance", "amt_total_receivable"),
    "cc11": ("amt_drawings_current", "amt_drawings_atm_current"),
    "cc12": ("amt_drawings_current", "amt_drawings_other_current"),
    "cc13": ("amt_drawings_current", "amt_drawings_pos_current"),
}

PREVIOUS_MEASURES = {
    "app_credit_perc": ("min", "max", "mean", "var"),
    "cnt_payment": ("mean", "sum"),
    **dict.fromkeys(
        [
            "amt_annuity",
            "amt_application",
            "amt_credit",
            "amt_down_payment",
            "amt_goods_price",
            "hour_appr_process_start",
            "rate_down_payment",
            "days_decision",
            "prev1",
            *PREVIOUS_DIFFERENCES,
            "prev6",
        ],
        ("max", "mean"),
    ),
}
POS_MEASURES = dict.fromkeys(
    ["months_balance", "sk_dpd", "sk_dpd_def", "progressed"], ("max", "mean")
)
PAYMENT_MEASURES = {
    "num_instalment_version": ("distinct",),
    **dict.fromkeys(["dpd", "dbd"], ("max", "mean", "sum")),
    **dict.fromkeys(["payment_perc", "payment_diff"], ("mean", "var")),
    "amt_instalment": ("max", "mean", "sum"),
    "amt_payment": ("min", "max", "mean", "sum"),
    "days_entry_payment": ("max", "mean", "sum"),
    **dict.fromkeys(["ins1", "ins2", "ins3"], ("max", "mean")),
}
CARD_NUMERIC_COLUMNS = drop_fields(
    SCHEMAS["card_balances"], KEY, "sk_id_prev", "name_contract_status"
).names
CARD_MEASURES = dict.fromkeys(
    [*CARD_NUMERIC_COLUMNS, "cc1", *CARD_DIFFERENCES], ("max", "mean", "sum", "var")
)

PREVIOUS_SEGMENTS = [
    Segment("prev", PREVIOUS_MEASURES),
    Segment("approved", PREVIOUS_MEASURES, where="name_contract_status = 'Approved'"),
    Segment("refused", PREVIOUS_MEASURES, where="name_contract_status = 'Refused'"),
]
POS_SEGMENTS = [Segment("pos", POS_MEASURES, counted=True)]
PAYMENT_SEGMENTS = [
    Segment(
        "instal",
        PAYMENT_MEASURES,
        counted=True,
        renamed={"instal_num_instalment_version_distinct": "instal_versions"},
    )
]
CARD_SEGMENTS = [Segment("cc", CARD_MEASURES, counted=True)]


def prepared_applications(previous: DataFrame) -> DataFrame:
    """Clean previous applications and add derived columns.

    Adds the requested-to-offered credit ratio, the numeric null count (`prev1`), `PREVIOUS_DIFFERENCES`
    and a flag for loans terminated over 500 days before the current application (`prev6`).
    """
    df = null_outliers(
        sentinel_to_null(previous, PREVIOUS_DATE_COLUMNS, MISSING_DATE_SENTINEL),
        PREVIOUS_VALID_RANGES,
    )
    df = df.withColumn("app_credit_perc", ratio("amt_application", "amt_credit"))
    return df.withColumns(
        {
            "prev1": row_null_count(numeric_columns(df)),
            **differences(PREVIOUS_DIFFERENCES),
            "prev6": flag(F.col("days_termination") < -500),
        }
    )


def prepared_pos_balances(balances: DataFrame) -> DataFrame:
    """Null out outliers and add `progressed`, which flags loans with at least one instalment paid."""
    has_paid_instalment = F.col("cnt_instalment") > F.col("cnt_instalment_future")
    return null_outliers(balances, POS_VALID_RANGES).withColumn(
        "progressed", flag(has_paid_instalment)
    )


def prepare_payments(payments: DataFrame) -> DataFrame:
    """Null out outliers and add derived payment columns.

    Adds the payment ratio, shortfall, signed delay (`ins1`), days past due (`dpd`) and days before due (`dbd`).
    `ins2` flags the 100th instalment, and `ins3` flags instalments due later than their number suggests.
    """
    instalment_number = F.col("num_instalment_number")
    due_day = F.col("days_instalment")
    delay = F.col("days_entry_payment") - due_day
    return null_outliers(payments, PAYMENT_VALID_RANGES).withColumns(
        {
            "payment_perc": ratio("amt_payment", "amt_instalment"),
            "payment_diff": F.col("amt_instalment") - F.col("amt_payment"),
            "dpd": positive_part(delay),
            "dbd": positive_part(due_day - F.col("days_entry_payment")),
            "ins1": delay,
            "ins2": flag(instalment_number == 100).cast("double"),
            "ins3": flag(3 * due_day > 50 * instalment_number - 11500).cast("double"),
        }
    )


def prepared_card_balances(balances: DataFrame) -> DataFrame:
    """Null out outliers and add the numeric null count (`cc1`) and `CARD_DIFFERENCES`."""
    df = null_outliers(balances, CARD_VALID_RANGES)
    return df.withColumns(
        {"cc1": row_null_count(numeric_columns(df)), **differences(CARD_DIFFERENCES)}
    )


def previous_application_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate previous applications per applicant, in three segments: all, approved and refused.

    Writes a wide table with one row per applicant for modelling, and returns it unpivoted by segment and measure.
    """
    previous = prepared_applications(
        load_table(spark, data_dir, "previous_applications")
    )
    table = merge_rollups(
        [roll_up(previous, KEY, PREVIOUS_SEGMENTS)], KEY
    ).materialized()
    JobOutput(spark, "previous_application_features", output_dir).write_table(
        "wide", table.wide()
    )
    return unpivot_by_measure(
        table, PREVIOUS_SEGMENTS, ["min", "max", "mean", "sum", "var"]
    )


def pos_balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the recency, days past due and repayment progress of POS and cash loans per applicant.

    Delinquency on a previous loan from this lender is a risk signal for a new one.
    """
    balances = prepared_pos_balances(load_table(spark, data_dir, "pos_balances"))
    return merge_rollups([roll_up(balances, KEY, POS_SEGMENTS)], KEY).wide()


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the timeliness and completeness of instalment payments per applicant.

    Payment rows are treated independently, so an instalment paid in parts appears as multiple
    underpayments.
    """
    payments = prepare_payments(load_table(spark, data_dir, "installment_payments"))
    return merge_rollups([roll_up(payments, KEY, PAYMENT_SEGMENTS)], KEY).wide()


def card_balance_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the max, mean, sum and variance of each credit card measure per applicant.

    Writes a wide table with one row per applicant for modelling, and returns it unpivoted by measure.
    """
    balances = prepared_card_balances(load_table(spark, data_dir, "card_balances"))
    table = merge_rollups([roll_up(balances, KEY, CARD_SEGMENTS)], KEY).materialized()
    JobOutput(spark, "card_balance_features", output_dir).write_table(
        "wide", table.wide()
    )
    long_df = unpivot_by_measure(
        table.with_columns_of(["cc_count"]),
        CARD_SEGMENTS,
        ["max", "mean", "sum", "var"],
    )
    return long_df.select(
        KEY, "measure", "stat_max", "stat_mean", "stat_sum", "stat_var", "cc_count"
    )
