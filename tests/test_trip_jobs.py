"""Tests for trip jobs whose results are not covered by a reference SQL query."""

import numpy as np
import pandas as pd
import pytest

from foldsmith.plans.trips import duration, geometry
from foldsmith.plans.trips.traffic import GROUPING_SETS
from tests.support import read_pandas_df, read_csv_output, read_json_report

# Model RMSE must be below this fraction of the best constant baseline's RMSE.
MAX_PREDICTION_ERROR = 0.75


def test_zone_clustering_converges_and_assigns_every_point(spark, awkward):
    zones = geometry.trip_zones(spark, awkward).toPandas()
    trips = read_pandas_df(awkward, "trips").dropna(subset="trip_duration")
    points = np.vstack(
        [
            trips[[f"{prefix}_latitude", f"{prefix}_longitude"]]
            for prefix in ("pickup", "dropoff")
        ]
    )
    centroids = zones[["latitude", "longitude"]].to_numpy()
    np.testing.assert_array_equal(centroids, np.unique(centroids, axis=0))
    assert list(zones.zone) == list(range(100))

    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    zone_ids = sq_distances.argmin(axis=1)
    np.testing.assert_array_equal(zones.n_points, np.bincount(zone_ids, minlength=100))
    np.testing.assert_allclose(
        zones.squared_error,
        np.bincount(zone_ids, sq_distances.min(axis=1), 100),
        atol=1e-12,
    )
    zone_means = pd.DataFrame(points).groupby(zone_ids).transform("mean").to_numpy()
    assert ((points - zone_means) ** 2).sum() >= 0.98 * zones.squared_error.sum()


def test_feature_table_has_all_aggregates_and_no_target_leakage(
    spark, awkward, tmp_path, any_size
):
    trips = read_pandas_df(awkward, "trips")
    features = (
        duration.trip_feature_table(spark, awkward, str(tmp_path))
        .toPandas()
        .merge(trips, on="id")
    )
    assert len(features) == len(trips)
    speed = (
        1000
        * features.haversine_km
        / features.trip_duration.where(features.trip_duration > 0)
    )
    zone_pair = [features.pickup_zone, features.dropoff_zone]
    n_trips = (
        features.log_duration.groupby(zone_pair)
        .transform("count")
        .where(lambda n: n >= 100)
    )
    assert n_trips.notna().any()
    np.testing.assert_allclose(features.pair_trips, n_trips)
    np.testing.assert_allclose(
        features.pair_speed,
        speed.groupby(zone_pair).transform("mean").where(n_trips.notna()),
    )
    np.testing.assert_allclose(
        features.hour_speed, speed.groupby(features.pickup_hour).transform("mean")
    )

    columns = set(pd.read_parquet(tmp_path / "trip_feature_table" / "features.parquet"))
    assert len(GROUPING_SETS) == 14
    assert {f"{grouping_set.name}_speed_h" for grouping_set in GROUPING_SETS} <= columns
    assert not columns & {
        "trip_duration",
        "dropoff_datetime",
        "speed_h",
        "speed_m",
        "pickup_latitude",
        "pickup_cell",
    }


def test_duration_model_outperforms_constant_baseline(spark, large, tmp_path):
    predictions = duration.trip_duration_prediction(
        spark, large, str(tmp_path)
    ).toPandas()
    assert np.isfinite(predictions.predicted).all()
    assert (predictions.usage == "test").equals(~(predictions.trip_duration >= 0))
    log_validation = np.log1p(
        predictions.loc[predictions.usage == "valid", ["trip_duration", "predicted"]]
    )
    rmse = np.sqrt(
        ((log_validation.predicted - log_validation.trip_duration) ** 2).mean()
    )
    assert rmse < MAX_PREDICTION_ERROR * log_validation.trip_duration.std()

    output_dir = tmp_path / "trip_duration_prediction"
    assert read_json_report(output_dir / "best.json")["valid_rmse"] == pytest.approx(
        rmse
    )
    submission = read_csv_output(output_dir / "submission")
    assert list(submission) == ["id", "trip_duration"]
    assert sorted(submission.id) == sorted(predictions.id[predictions.usage == "test"])


def test_early_stopping_triggers_two_rounds_after_best_round(spark, large, tmp_path):
    curve = duration.early_stopping_curve(spark, large, str(tmp_path)).toPandas()
    best_round = curve.valid_rmse.idxmin() + 1
    assert list(curve.round_number) == list(range(1, min(best_round + 2, 30) + 1))
    assert list(curve.round_number[curve.is_best]) == [best_round]
    assert (
        pd.read_parquet(tmp_path / "early_stopping_curve" / "model.parquet").tree.max()
        == best_round
    )
    assert curve.fit_rmse.is_monotonic_decreasing
    assert (
        curve.valid_rmse.min()
        < MAX_PREDICTION_ERROR
        * np.log1p(read_pandas_df(large, "trips").trip_duration).std()
    )


def test_holdout_samples_20_percent_per_day_and_is_deterministic_by_id(
    spark, small, awkward
):
    split = (
        duration.holdout_split(spark, small)
        .toPandas()
        .merge(read_pandas_df(small, "trips"), on="id")
    )
    for _, is_holdout in (split.usage == "valid").groupby(
        split.pickup_datetime.dt.date
    ):
        assert abs(is_holdout.sum() - len(is_holdout) / 5) <= 1 + 2 * np.sqrt(
            len(is_holdout)
        )
    joined_splits = split.merge(
        duration.holdout_split(spark, awkward).toPandas(), on="id"
    )
    assert joined_splits.usage_x.equals(joined_splits.usage_y)
    assert (
        duration.holdout_split(spark, small, share=0.0)
        .where("usage = 'valid'")
        .isEmpty()
    )
