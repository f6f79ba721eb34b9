"""Per-trip location, distance, calendar and speed features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.batches import create_local_dataframe
from foldsmith.functions import geo
from foldsmith.functions.dates import calendar_parts
from foldsmith.functions.geo import Point
from foldsmith.functions.scalar import log_target
from foldsmith.models.zones import COORDINATE_COLUMNS, Zones, fit_zones
from foldsmith.operators.reshaping import split_labelled, stack_columns
from foldsmith.sources.tables import load_table

KEY = "id"
DURATION = "trip_duration"
LABEL = "log_duration"
N_ZONES = 100

PLACES = ("pickup", "center", "dropoff")
ZONE_COLUMNS = [f"{place}_zone" for place in PLACES]
CALENDAR_COLUMNS = [
    "pickup_month",
    "pickup_week",
    "pickup_day",
    "pickup_weekday",
    "pickup_hour",
]
# Bounding box of the city.
CITY_LATITUDES = (40.63, 40.85)
CITY_LONGITUDES = (-74.03, -73.75)


def with_derived_columns(trips: DataFrame) -> DataFrame:
    """Add distances, bearing, midpoint, grid cells, calendar parts, speeds and the label.

    The label, `log_duration`, is null if the trip duration is null or negative.
    """
    pickup = Point.named("pickup")
    dropoff = Point.named("dropoff")
    center = geo.midpoint(pickup, dropoff)
    enriched_df = trips.withColumns(
        {
            "haversine_km": geo.haversine_km(pickup, dropoff),
            "manhattan_km": geo.manhattan_km(pickup, dropoff),
            "bearing": geo.bearing_deg(pickup, dropoff),
            "center_latitude": center.latitude,
            "center_longitude": center.longitude,
            "pickup_cell": geo.grid_cell(pickup),
            "dropoff_cell": geo.grid_cell(dropoff),
            "pickup_date": F.to_date("pickup_datetime"),
            **calendar_parts("pickup_datetime", "pickup"),
            "store_and_fwd": F.col("store_and_fwd_flag").eqNullSafe("Y"),
            LABEL: F.when(F.col(DURATION) >= 0, log_target(DURATION)),
        }
    )
    return enriched_df.withColumns(
        {
            "speed_h": geo.speed_mps("haversine_km", DURATION),
            "speed_m": geo.speed_mps("manhattan_km", DURATION),
        }
    )


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_derived_columns(load_table(spark, data_dir, "trips"))


def filter_labelled_trips(trips: DataFrame) -> DataFrame:
    return trips.filter(F.col(DURATION) >= 0)


def unpivot_endpoints(trips: DataFrame) -> DataFrame:
    """Unpivot each trip into two rows of `end` (`pickup` or `dropoff`), `latitude` and `longitude`."""
    endpoint_columns = {
        endpoint: [f"{endpoint}_{axis}" for axis in COORDINATE_COLUMNS]
        for endpoint in ("pickup", "dropoff")
    }
    return stack_columns(trips, endpoint_columns, "end", COORDINATE_COLUMNS)


def with_zones(trips: DataFrame, zones: Zones) -> DataFrame:
    """Add the zone with the nearest centroid for each trip's pickup, midpoint and drop-off.

    `trips` must include the columns added by `with_derived_columns`.
    """
    return trips.withColumns(
        {f"{place}_zone": zones.locate(Point.named(place))["zone"] for place in PLACES}
    )


def trip_geometry_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's distance, bearing, midpoint, speed and calendar features.

    All downstream trip features build on these.
    """
    return load_trips(spark, data_dir).select(
        KEY,
        "haversine_km",
        "manhattan_km",
        "bearing",
        "center_latitude",
        "center_longitude",
        "speed_h",
        "speed_m",
        *CALENDAR_COLUMNS,
    )


def trip_point_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and drop-offs per grid cell of about 100 metres, for plotting a city density map."""
    in_bounds = F.col("latitude").between(*CITY_LATITUDES) & F.col("longitude").between(
        *CITY_LONGITUDES
    )
    points = unpivot_endpoints(load_table(spark, data_dir, "trips")).filter(in_bounds)
    points_by_cell = points.groupBy(
        geo.grid_bin("latitude").alias("lat_cell"),
        geo.grid_bin("longitude").alias("lng_cell"),
    )
    return points_by_cell.agg(
        F.count_if(F.col("end") == "pickup").alias("n_pickups"),
        F.count_if(F.col("end") == "dropoff").alias("n_dropoffs"),
        F.count("*").alias("n_points"),
    )


def trip_zones(spark: SparkSession, data_dir: str, n_zones: int = N_ZONES) -> DataFrame:
    """Cluster trip endpoints into zones and return each zone's centroid, point count and squared error.

    Unlike grid cells, k-means zones adapt to traffic density, so each has enough trips for a reliable mean.
    """
    labelled_df, _ = split_labelled(load_table(spark, data_dir, "trips"), DURATION)
    zones, zone_stats = fit_zones(unpivot_endpoints(labelled_df), n_zones)
    rows = [
        (zone, *zones.centres[zone], stats.n_points, stats.squared_error)
        for zone, stats in enumerate(zone_stats)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "zone int, latitude double, longitude double, n_points long, squared_error double",
    )
