"""Geographic zones: k-means clustering on unprojected degrees, and nearest-centroid assignment."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.batches import apply_arrow_udf
from foldsmith.functions.geo import Point, grid_cell
from foldsmith.functions.randomness import DEFAULT_SEED
from foldsmith.models.examples import cached_for_training
from foldsmith.workspace import materialize_with_size

# Squared distances within this tolerance of the minimum are ties, broken by the lowest zone index.
TIE_TOLERANCE = 1e-12
# The fit has converged once updating the centroids would reduce the squared error by less than this fraction.
CONVERGENCE_TOLERANCE = 0.01
MAX_REFINEMENTS = 1_000
POINTS_PER_BLOCK = 512

COORDINATE_COLUMNS = "latitude", "longitude"


class ZoneStats(NamedTuple):
    """The count and mean of a zone's points, and the sum of their squared distances to its centroid."""

    n_points: int
    mean: tuple[float, float]
    squared_error: float


@dataclass(frozen=True)
class Zones:
    """Zone centroids, stored as one (latitude, longitude) pair per zone."""

    centres: np.ndarray

    def locate(self, point: Point, tie: float = TIE_TOLERANCE) -> Column:
        """Return a struct of the nearest `zone` and the `squared_distance` to it, or null if there are no zones."""
        result_type = "struct<zone: int, squared_distance: double>"
        if not len(self.centres):
            return F.lit(None).cast(result_type)

        def find_nearest_zone(latitudes: pa.Array, longitudes: pa.Array) -> pa.Array:
            lats = latitudes.to_numpy(zero_copy_only=False)
            lons = longitudes.to_numpy(zero_copy_only=False)
            zone_ids = np.empty(len(lats), np.int32)
            min_sq_dists = np.empty(len(lats))
            for start in range(0, len(lats), POINTS_PER_BLOCK):
                block = slice(start, start + POINTS_PER_BLOCK)
                sq_dists = (lats[block] - self.centres[:, :1]) ** 2 + (
                    lons[block] - self.centres[:, 1:]
                ) ** 2
                min_sq_dists[block] = sq_dists.min(axis=0)
                zone_ids[block] = (sq_dists <= min_sq_dists[block] + tie).argmax(axis=0)
            null_mask = pa.array(np.isnan(min_sq_dists))
            return pa.StructArray.from_arrays(
                [zone_ids, min_sq_dists], ["zone", "squared_distance"], mask=null_mask
            )

        return apply_arrow_udf(find_nearest_zone, result_type, *point)

    def measure(self, points: DataFrame) -> list[ZoneStats]:
        """Compute per-zone statistics for a DataFrame of `latitude` and `longitude` in a single pass."""
        assigned_df = points.select(
            *COORDINATE_COLUMNS,
            self.locate(Point(*map(F.col, COORDINATE_COLUMNS)), tie=0.0).alias("at"),
        )
        stats_df = assigned_df.groupBy("at.zone").agg(
            F.count("*"), *map(F.avg, COORDINATE_COLUMNS), F.sum("at.squared_distance")
        )
        stats = {
            zone: ZoneStats(n, (lat, lon), error)
            for zone, n, lat, lon, error in stats_df.collect()
        }
        return [
            stats.get(zone, ZoneStats(0, tuple(centroid), 0.0))
            for zone, centroid in enumerate(self.centres)
        ]


def _fit_coarse_centres(points: DataFrame, n_zones: int, seed: int) -> np.ndarray:
    """Run k-means on grid cells of about 100 metres. The cell count scales with area, not with row count."""
    cells = points.groupBy(
        grid_cell(Point(*map(F.col, COORDINATE_COLUMNS))).alias("cell")
    )
    cell_mean = array_to_vector(F.array(*map(F.avg, COORDINATE_COLUMNS)))
    materialized = materialize_with_size(
        cells.agg(cell_mean.alias("features"), F.count("*").alias("weight"))
    )
    if min(materialized.n_rows, n_zones) < 2:
        return np.array(
            [row.features.toArray() for row in materialized.rows.take(1)]
        ).reshape(-1, 2)
    with cached_for_training(
        materialized, materialized.n_rows * n_zones, "cell"
    ) as weighted_df:
        k_means = KMeans(
            k=n_zones, weightCol="weight", initSteps=4, maxIter=12, tol=1e-5, seed=seed
        )
        return np.array(k_means.fit(weighted_df).clusterCenters())


def fit_zones(
    points: DataFrame, n_zones: int, seed: int = DEFAULT_SEED
) -> tuple[Zones, list[ZoneStats]]:
    """Fit k-means zones to all points until convergence, numbering them by latitude and then longitude.

    Most iterations run on grid cells. The final iterations, often just one, run on the individual points.
    Returns fewer than `n_zones` zones only if there are fewer distinct points.
    """
    centroids = _fit_coarse_centres(points, n_zones, seed)
    for _ in range(MAX_REFINEMENTS):
        zones = Zones(np.unique(centroids, axis=0))
        zone_stats = zones.measure(points)
        error = sum(stats.squared_error for stats in zone_stats)
        means = np.array([stats.mean for stats in zone_stats]).reshape(-1, 2)
        improvement = ((means - zones.centres) ** 2).sum(axis=1) @ [
            stats.n_points for stats in zone_stats
        ]
        centroids = means[[stats.n_points > 0 for stats in zone_stats]]
        extra_centroids = (
            _find_farthest_points(points, zones, n_zones - len(centroids))
            if len(centroids) < n_zones
            else []
        )
        if (
            not extra_centroids
            and len(centroids) == len(zone_stats)
            and improvement <= CONVERGENCE_TOLERANCE * error + TIE_TOLERANCE**2
        ):
            return zones, zone_stats
        centroids = np.vstack([centroids, *extra_centroids])
    raise RuntimeError(
        f"The zones have not settled after {MAX_REFINEMENTS} refinements"
    )


def _find_farthest_points(
    points: DataFrame, zones: Zones, limit: int
) -> list[tuple[float, float]]:
    """Return up to `limit` distinct points farthest from their nearest centroid, to seed additional zones."""
    distance = zones.locate(Point(*map(F.col, COORDINATE_COLUMNS))).getField(
        "squared_distance"
    )
    distinct_df = (
        points.select(*COORDINATE_COLUMNS).distinct().withColumn("distance", distance)
    )
    return [
        row[:2]
        for row in distinct_df.orderBy(F.desc("distance"), *COORDINATE_COLUMNS).take(
            limit
        )
        if row.distance > TIE_TOLERANCE**2
    ]
