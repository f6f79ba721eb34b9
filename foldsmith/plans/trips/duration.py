"""Trip duration prediction jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.batches import create_local_dataframe
from foldsmith.functions.randomness import DEFAULT_SEED
from foldsmith.functions.scalar import case_label, log_target
from foldsmith.models.boosting import BoostedModel, BoostedRegressor, rmse_by_round
from foldsmith.models.examples import (
    ID,
    MISSING_SENTINEL,
    SCORE,
    as_examples,
    filter_labelled,
    training_examples,
    with_feature_vectors,
)
from foldsmith.models.validation import rank_feature_importances
from foldsmith.models.zones import fit_zones
from foldsmith.operators.features import FeatureTable
from foldsmith.operators.reshaping import split_labelled
from foldsmith.operators.splits import HOLDOUT_FRACTION, is_held_out
from foldsmith.operators.target_statistics import attach_group_statistics
from foldsmith.plans.trips import geometry
from foldsmith.plans.trips.geometry import (
    DURATION,
    KEY,
    LABEL,
    ZONE_COLUMNS,
    filter_labelled_trips,
    load_trips,
)
from foldsmith.plans.trips.routes import ROUTE_COLUMNS, with_routes
from foldsmith.plans.trips.traffic import GROUPING_SETS
from foldsmith.sources.outputs import JobOutput
from foldsmith.sources.tables import load_table
from foldsmith.workspace import materialize

BASE_FEATURES = [
    "vendor_id",
    "passenger_count",
    "store_and_fwd",
    "haversine_km",
    "manhattan_km",
    "bearing",
    *geometry.CALENDAR_COLUMNS,
    *ZONE_COLUMNS,
    *ROUTE_COLUMNS,
]
CURVE_FEATURES = ["haversine_km", "bearing", "pickup_hour", "pickup_weekday"]
DURATION_MODEL = BoostedRegressor(
    rounds=30,
    rate=0.5,
    max_depth=6,
    row_share=0.9,
    column_share=0.9,
    patience=2,
    max_bins=128,
)


def build_trip_features(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Return each trip's key, duration, label and the features available before pickup.

    `trips` must include the columns added by `with_derived_columns`.
    """
    zones, _ = fit_zones(
        geometry.unpivot_endpoints(filter_labelled_trips(trips)), geometry.N_ZONES
    )
    lookup_keys = ["pickup_date", "pickup_cell", "dropoff_cell"]
    base_columns = [KEY, DURATION, LABEL, *BASE_FEATURES, *lookup_keys]
    # Join routes while the rows are still narrow; this is the only join that requires a shuffle.
    enriched_df = materialize(
        with_routes(geometry.with_zones(trips, zones), routes).select(
            *base_columns, "speed_h", "speed_m"
        )
    )
    return attach_group_statistics(
        enriched_df.select(*base_columns),
        filter_labelled_trips(enriched_df),
        GROUPING_SETS,
        "trips",
    ).drop(*lookup_keys)


def _split_label(share: float = HOLDOUT_FRACTION, seed: int = DEFAULT_SEED) -> Column:
    return case_label([(is_held_out(KEY, share=share, seed=seed), "valid")], "fit")


def _split_train_validation(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    return filter_labelled(examples).filter(~is_held_out(ID)), filter_labelled(
        examples
    ).filter(is_held_out(ID))


def _save_and_report_model(
    output: JobOutput, model: BoostedModel, table: FeatureTable
) -> None:
    """Save the trees up to the best round as rules, and report validation RMSE and feature importances."""
    output.write_table("model", model.rules(output.spark, table.names))
    output.report(
        "best",
        {"round": model.best_round, "valid_rmse": model.errors[model.best_round - 1]},
    )
    output.report(
        "importance",
        dict(entry[:2] for entry in rank_feature_importances([model], table.names)),
    )


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    share: float = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each trip with a duration to the `fit` or `valid` split, using a seeded hash of its id.

    The defaults reproduce the split used by the duration models.
    """
    labelled_df, _ = split_labelled(load_table(spark, data_dir, "trips"), DURATION)
    return labelled_df.select(KEY, _split_label(share, seed).alias("usage"))


def trip_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the features available before pickup for all trips, labelled and unlabelled.

    Returns a subset of the columns, read back from the written table.
    """
    features_df = build_trip_features(
        load_trips(spark, data_dir), load_table(spark, data_dir, "trip_routes")
    )
    written_df = JobOutput(spark, "trip_feature_table", output_dir).write_table(
        "features", features_df.drop(DURATION)
    )
    return written_df.selectExpr(
        KEY,
        LABEL,
        "haversine_km",
        "pickup_hour",
        "hour_speed_h AS hour_speed",
        "total_distance",
        *ZONE_COLUMNS,
        "pickup_dropoff_trips AS pair_trips",
        "pickup_dropoff_speed_h AS pair_speed",
    )


def trip_duration_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each trip's duration in seconds from the raw trip and route tables.

    Boosted trees are trained on log duration, so the loss reflects relative error. The job writes the
    model, its validation error and feature importances, and the submission.
    """
    output = JobOutput(spark, "trip_duration_prediction", output_dir)
    features_df = build_trip_features(
        load_trips(spark, data_dir), load_table(spark, data_dir, "trip_routes")
    )
    table = FeatureTable.pack(
        features_df, features_df.drop(KEY, DURATION, LABEL).columns
    ).materialized()
    model = DURATION_MODEL.fit(
        *_split_train_validation(as_examples(table, KEY, LABEL, MISSING_SENTINEL))
    )
    _save_and_report_model(output, model, table)

    split_column = (
        F.when(F.col(LABEL).isNull(), "test").otherwise(_split_label()).alias("usage")
    )
    scored_df = model.transform(with_feature_vectors(table, MISSING_SENTINEL))
    predictions = materialize(
        scored_df.select(
            KEY,
            DURATION,
            split_column,
            log_target(SCORE, inverse=True).alias("predicted"),
        )
    )
    output.write_csv(
        "submission",
        predictions.filter("usage = 'test'"),
        {KEY: KEY, "predicted": DURATION},
    )
    return predictions


def early_stopping_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the training and validation RMSE after each boosting round of a small duration model.

    The curve shows where overfitting begins. The saved model is truncated at the round with the lowest
    validation RMSE.
    """
    table = FeatureTable.pack(
        filter_labelled_trips(load_trips(spark, data_dir)), CURVE_FEATURES
    )
    with training_examples(table, KEY, LABEL) as examples:
        train_df, validation_df = _split_train_validation(examples)
        model = DURATION_MODEL.fit(train_df, validation_df)
        train_errors = rmse_by_round(model, train_df)
    _save_and_report_model(
        JobOutput(spark, "early_stopping_curve", output_dir), model, table
    )
    errors = enumerate(zip(train_errors, model.errors), start=1)
    curve = [
        (round_number, *rmse_pair, round_number == model.best_round)
        for round_number, rmse_pair in errors
    ]
    return create_local_dataframe(
        spark,
        curve,
        "round_number int, fit_rmse double, valid_rmse double, is_best boolean",
    )
