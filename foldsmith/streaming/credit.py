"""Streaming jobs for payment features and application scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.operators.joins import Lookup
from foldsmith.plans.credit.accounts import prepare_payments
from foldsmith.plans.credit.applicants import KEY, EXTERNAL_SCORES, filter_eligible
from foldsmith.plans.credit.ensembles import blend
from foldsmith.session import run_concurrently
from foldsmith.sources.outputs import JobOutput
from foldsmith.streaming.tables import UpsertTable, run_available_now
from foldsmith.workspace import ScratchDirectory, materialize

VERSION_COLUMN = "num_instalment_version"

# Per-applicant state. Each column maps to its SQL type, its per-batch aggregate, and the expression that merges
# the `new` value with the `old` one. The mean and sum of squared deviations of `payment_diff` are merged as in
# Chan, Golub and LeVeque (1983), which avoids the precision loss of raw sums of squares.
_MEAN_DELTA = "(new.diff_mean - old.diff_mean)"
_BATCH_WEIGHT = "coalesce(try_divide(new.n_diffs, old.n_diffs + new.n_diffs), 0)"
PAYMENT_STATE = {
    "n_payments": ("long", "count(1)", "old.n_payments + new.n_payments"),
    "dpd_max": ("double", "max(dpd)", "greatest(old.dpd_max, new.dpd_max)"),
    "dpd_sum": ("double", "sum(dpd)", "old.dpd_sum + new.dpd_sum"),
    "amt_payment_sum": (
        "double",
        "coalesce(sum(amt_payment), 0)",
        "old.amt_payment_sum + new.amt_payment_sum",
    ),
    "n_diffs": ("long", "count(payment_diff)", "old.n_diffs + new.n_diffs"),
    "diff_mean": (
        "double",
        "coalesce(avg(payment_diff), 0)",
        f"old.diff_mean + {_MEAN_DELTA} * {_BATCH_WEIGHT}",
    ),
    "diff_squares": (
        "double",
        "coalesce(var_pop(payment_diff) * count(payment_diff), 0)",
        f"old.diff_squares + new.diff_squares + {_MEAN_DELTA} * {_MEAN_DELTA} * old.n_diffs * {_BATCH_WEIGHT}",
    ),
}


class PaymentFeatureStore:
    """Persistent per-applicant payment features, updated incrementally from batches of payments.

    Schedule versions are tracked in a separate table with one row per applicant and version, which
    gives an exact distinct count while keeping each applicant's state row a fixed size.
    """

    def __init__(self, output: JobOutput, n_buckets: int):
        def make_table(name: str, keys: list[str], columns: list[str]) -> UpsertTable:
            return UpsertTable(
                output.spark,
                output.path(name),
                ", ".join([f"{KEY} long", *columns]),
                keys,
                n_buckets,
            )

        state_columns = [
            f"{name} {sql_type}" for name, (sql_type, _, _) in PAYMENT_STATE.items()
        ]
        self.state = make_table(
            "applicants", [KEY], ["n_versions long", *state_columns]
        )
        self.versions = make_table(
            "versions", [KEY, VERSION_COLUMN], [f"{VERSION_COLUMN} double"]
        )

    def merge(self, payments: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the state. Replays are idempotent because only earlier batches are read."""
        prepared_df = prepare_payments(payments)
        aggregates = (
            F.expr(f"{sql} AS {name}") for name, (_, sql, _) in PAYMENT_STATE.items()
        )
        batch_stats = Lookup.of(prepared_df.groupBy(KEY).agg(*aggregates), [KEY])
        batch_versions = prepared_df.select(KEY, VERSION_COLUMN).dropna().distinct()
        new_versions = materialize(
            batch_versions.join(
                self.versions.read(batch_id, batch_stats),
                [KEY, VERSION_COLUMN],
                "left_anti",
            )
        )
        joined_df = batch_stats.rows.alias("new").join(
            self.state.read(batch_id, batch_stats).alias("old"), KEY, "left"
        )
        merged_df = joined_df.join(
            new_versions.groupBy(KEY).agg(F.count("*").alias("n_unseen")), KEY, "left"
        ).selectExpr(
            KEY,
            "zeroifnull(old.n_versions) + zeroifnull(n_unseen) AS n_versions",
            *(
                f"coalesce({sql}, new.{name}) AS {name}"
                for name, (_, _, sql) in PAYMENT_STATE.items()
            ),
        )
        run_concurrently(
            payments.sparkSession,
            lambda: self.versions.upsert(new_versions, batch_id),
            lambda: self.state.upsert(merged_df, batch_id),
        )

    def read(self) -> DataFrame:
        return self.state.read().selectExpr(
            KEY,
            "n_payments",
            "n_versions",
            "dpd_max",
            "dpd_sum / n_payments AS dpd_mean",
            "amt_payment_sum",
            "if(n_diffs > 1, diff_squares / (n_diffs - 1), NULL) AS payment_diff_var",
        )


def track_payment_features(
    payments: DataFrame, output: JobOutput, n_buckets: int = UpsertTable.n_buckets
) -> DataFrame:
    """Merge a payment stream into a per-applicant feature table. `n_buckets` cannot change after the first run."""
    feature_store = PaymentFeatureStore(output, n_buckets)
    run_available_now(payments.writeStream.foreachBatch(feature_store.merge), output)
    return feature_store.read()


def score_arriving_applications(
    applications: DataFrame,
    payments: DataFrame,
    output: JobOutput,
    n_buckets: int = UpsertTable.n_buckets,
) -> DataFrame:
    """Score eligible applications from a stream, join their payment statistics, and upsert each exactly once.

    Payments are aggregated once per run. Each micro-batch reads the statistics for its own applicants only.
    """
    spark = output.spark
    stats_ddl = "instal_count long, instal_amt_payment_mean double"
    scores = UpsertTable(
        spark,
        output.path("scores"),
        f"{KEY} long, blend double, {stats_ddl}",
        [KEY],
        n_buckets,
    )
    with ScratchDirectory(spark, "payment-records") as scratch:
        payment_stats = UpsertTable(
            spark, scratch.path("table"), f"{KEY} long, {stats_ddl}", [KEY], n_buckets
        )
        aggregates = F.count("*").alias("instal_count"), F.avg("amt_payment").alias(
            "instal_amt_payment_mean"
        )
        payment_stats.upsert(payments.groupBy(KEY).agg(*aggregates), 0)

        def score_batch(df: DataFrame, batch_id: int) -> None:
            batch_scores = Lookup.of(
                filter_eligible(df).select(KEY, blend(EXTERNAL_SCORES).alias("blend")),
                [KEY],
            )
            scores.upsert(
                batch_scores.rows.join(
                    payment_stats.read(among=batch_scores), KEY, "left"
                ),
                batch_id,
            )

        run_available_now(applications.writeStream.foreachBatch(score_batch), output)
    return scores.read()
