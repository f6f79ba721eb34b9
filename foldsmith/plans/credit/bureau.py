"""Credit bureau features for loans with other lenders, aggregated from month to loan to applicant level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.functions.scalar import differences
from foldsmith.operators.cleaning import drop_where, null_outliers, with_expressions
from foldsmith.operators.joins import SkewedKeys
from foldsmith.operators.rollups import (
    Measures,
    Segment,
    merge_rollups,
    roll_up,
    unpivot_by_measure,
    unpivot_by_segment,
)
from foldsmith.plans.credit.applicants import KEY
from foldsmith.sources.outputs import JobOutput
from foldsmith.sources.tables import load_table
from foldsmith.workspace import get_shuffle_partitions

LOAN_KEY = "sk_id_bureau"
LOAN_CATEGORIES = ["credit_active", "credit_type"]

# Monthly statuses: on time (0), five arrears buckets (1-5), closed (C), unknown (X).
STATUSES = ("0", "1", "2", "3", "4", "5", "C", "X")
ARREARS_STATUSES = ("1", "2", "3", "4", "5")

# Values outside these ranges are data entry errors.
VALID_RANGES = {
    "amt_annuity": (None, 80_000_000),
    "amt_credit_max_overdue": (None, 80_000_000),
    "amt_credit_sum": (None, 300_000_000),
    "amt_credit_sum_debt": (None, 100_000_000),
    "days_enddate_fact": (-10_000, None),
    "days_credit_enddate": (-10_000, None),
    "days_credit_update": (-40_000, 0),
}
DIFFERENCES = {
    "bureau1": ("amt_credit_sum", "amt_credit_sum_debt"),
    "bureau2": ("amt_credit_sum", "amt_credit_sum_limit"),
    "bureau3": ("amt_credit_sum", "amt_credit_sum_overdue"),
    "bureau4": ("days_credit", "credit_day_overdue"),
    "bureau5": ("days_credit", "days_credit_enddate"),
    "bureau6": ("days_credit", "days_enddate_fact"),
    "bureau7": ("days_credit_enddate", "days_enddate_fact"),
    "bureau8": ("days_credit_update", "days_credit_enddate"),
}
LOAN_MEASURES = {
    "days_credit": ("min", "max", "mean", "var"),
    "days_credit_enddate": ("min", "max", "mean"),
    "days_credit_update": ("mean",),
    **dict.fromkeys(["amt_credit_sum", "amt_credit_sum_limit"], ("mean", "sum")),
    "amt_credit_sum_debt": ("max", "mean", "sum"),
    "cnt_credit_prolong": ("sum",),
    **dict.fromkeys(
        [
            "credit_day_overdue",
            "amt_credit_max_overdue",
            "amt_credit_sum_overdue",
            "amt_annuity",
            *DIFFERENCES,
        ],
        ("max", "mean"),
    ),
}
HISTORY_MEASURES = {
    "months_min": ("min", "max", "mean"),
    "months_max": ("max",),
    "months_size": ("mean", "sum"),
    "closed_month": ("min", "max", "mean"),
    "closed_to_end": ("min", "max", "mean"),
    "arrears_count": ("sum",),
    "arrears_ratio": ("mean",),
}
# Maps each per-loan status metric to its applicant-level aggregation.
STATUS_AGGREGATIONS = {"count": "sum", "share": "mean", "latest": "mean"}


def _status_column(status: str, metric: str) -> str:
    return f"status_{status.lower()}_{metric}"


STATUS_MEASURES = {
    _status_column(status, metric): (statistic,)
    for metric, statistic in STATUS_AGGREGATIONS.items()
    for status in STATUSES
}


def _build_segments(
    measures: Measures, overall_only: Measures | None = None
) -> list[Segment]:
    return [
        Segment("buro", {**measures, **(overall_only or {})}),
        Segment("active", measures, where="credit_active = 'Active'"),
        Segment("closed", measures, where="credit_active = 'Closed'"),
    ]


LOAN_SEGMENTS = _build_segments(LOAN_MEASURES)
HISTORY_SEGMENTS = _build_segments(HISTORY_MEASURES, STATUS_MEASURES)
ALL_SEGMENTS = _build_segments(LOAN_MEASURES | HISTORY_MEASURES, STATUS_MEASURES)


def prepare_loans(loans: DataFrame) -> DataFrame:
    """Null out outliers, drop loans that end before they start, and add the `DIFFERENCES` columns."""
    cleaned = null_outliers(loans, VALID_RANGES)
    valid_loans = drop_where(cleaned, F.col("days_enddate_fact") < F.col("days_credit"))
    return valid_loans.withColumns(differences(DIFFERENCES))


def aggregate_loan_histories(balances: DataFrame) -> DataFrame:
    """Aggregate monthly balances per loan: month range, latest status, closing month, arrears and status metrics."""
    # Aggregating a string value forces a sort aggregate, so reduce the rows with a hash aggregate first.
    status_counts = balances.groupBy(LOAN_KEY, "status").agg(
        F.count("*").alias("n"),
        F.min("months_balance").alias("oldest"),
        F.max("months_balance").alias("newest"),
    )
    aggregates = [
        "min(oldest) AS months_min",
        "max(newest) AS months_max",
        "sum(n) AS months_size",
        "min(if(status IS NULL, NULL, struct(-bigint(newest), status))).status AS latest_status",
        "min(if(status = 'C', oldest, NULL)) AS closed_month",
        *(
            f"sum(if(status = '{status}', n, 0)) AS {_status_column(status, 'count')}"
            for status in STATUSES
        ),
    ]
    arrears_count_expr = " + ".join(
        _status_column(status, "count") for status in ARREARS_STATUSES
    )
    derived = {
        "closed_to_end": "months_min - closed_month",
        "arrears_count": arrears_count_expr,
        "arrears_ratio": f"({arrears_count_expr}) / ({len(ARREARS_STATUSES)} * months_size)",
    }
    for status in STATUSES:
        derived[_status_column(status, "share")] = (
            f"{_status_column(status, 'count')} / months_size"
        )
        derived[_status_column(status, "latest")] = f"int(latest_status <=> '{status}')"
    return with_expressions(
        status_counts.groupBy(LOAN_KEY).agg(*map(F.expr, aggregates)), derived
    )


def join_loan_histories(
    loans: DataFrame, balances: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    """Left join the output of `prepare_loans` to the loan histories, which are null for loans without balances.

    The join spreads an applicant's loans across partitions, so a rollup would shuffle hundreds of partial
    aggregates for each. The much narrower loan rows are repartitioned by applicant instead, unless that
    key is skewed.
    """
    joined = prepare_loans(loans).join(
        aggregate_loan_histories(balances), LOAN_KEY, "left"
    )
    n_partitions = n_partitions or get_shuffle_partitions(loans.sparkSession)
    return (
        joined
        if SkewedKeys.of(loans, [KEY]).lanes
        else joined.repartition(n_partitions, KEY)
    )


def bureau_loan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reported loan with its duration, latest status and arrears frequency.

    This is the intermediate grain between monthly balances and applicants, useful for debugging
    bureau features.
    """
    status_exprs = (
        f"{_status_column(status, metric)} AS {_status_column(status, suffix)}"
        for status in STATUSES
        for metric, suffix in (("count", "sum"), ("share", "mean"))
    )
    return aggregate_loan_histories(
        load_table(spark, data_dir, "bureau_balances")
    ).selectExpr(
        LOAN_KEY,
        "months_min",
        "months_max",
        "months_size",
        "latest_status",
        "closed_month",
        "closed_to_end",
        *status_exprs,
        "arrears_count",
        "arrears_ratio",
    )


def bureau_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate bureau loan amounts and dates per applicant, in three segments: all, active and closed.

    Writes a wide table with one row per applicant for modelling, and returns it unpivoted by segment and measure.
    """
    loans = prepare_loans(load_table(spark, data_dir, "bureau_loans"))
    table = merge_rollups([roll_up(loans, KEY, LOAN_SEGMENTS)], KEY).materialized()
    JobOutput(spark, "bureau_features", output_dir).write_table("wide", table.wide())
    return unpivot_by_measure(
        table, LOAN_SEGMENTS, ["min", "max", "mean", "sum", "var"]
    )


def bureau_history_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each applicant's monthly repayment history with other lenders, weighting loans equally.

    Writes a wide table with one row per applicant for modelling, and returns it unpivoted by segment.
    """
    loans, balances = (
        load_table(spark, data_dir, name)
        for name in ("bureau_loans", "bureau_balances")
    )
    table = merge_rollups(
        [roll_up(join_loan_histories(loans, balances), KEY, HISTORY_SEGMENTS)], KEY
    ).materialized()
    JobOutput(spark, "bureau_history_features", output_dir).write_table(
        "wide", table.wide()
    )

    overall_segment = HISTORY_SEGMENTS[0]
    status_arrays = {}
    for metric, statistic in STATUS_AGGREGATIONS.items():
        names = (
            overall_segment.column(_status_column(status, metric), statistic)
            for status in STATUSES
        )
        status_arrays[f"status_{metric}_{statistic}"] = F.array(
            *map(table.feature, names)
        )
    long_df = unpivot_by_segment(
        table.with_rows(table.rows.withColumns(status_arrays)),
        HISTORY_SEGMENTS,
        HISTORY_MEASURES,
    )
    overall_only_exprs = (
        f"if(segment = '{overall_segment.name}', {name}, NULL) AS {name}"
        for name in status_arrays
    )
    return long_df.selectExpr(
        *long_df.drop(*status_arrays).columns, *overall_only_exprs
    )
