"""Road route features from an external routing engine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.operators.metrics import rmsle, with_overall_group
from foldsmith.plans.trips.geometry import (
    DURATION,
    KEY,
    filter_labelled_trips,
    load_trips,
)
from foldsmith.sources.delimited import read_csv_columns
from foldsmith.sources.schemas import SCHEMAS
from foldsmith.sources.tables import load_table

ROUTE_COLUMNS = ["total_distance", "total_travel_time", "number_of_steps"]


def with_routes(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Deduplicate routes by trip id and left join them to add `has_route` and the `ROUTE_COLUMNS`."""
    deduplicated_routes = routes.dropDuplicates([KEY]).select(
        KEY, F.lit(True).alias("has_route"), *ROUTE_COLUMNS
    )
    return trips.join(deduplicated_routes, KEY, "left").fillna(False, ["has_route"])


def attach_route_files(
    trips: DataFrame, paths: Sequence[str], multiline: bool | None = None
) -> DataFrame:
    """Read only the required columns from the routing engine's wide CSV files and apply `with_routes`."""
    return with_routes(
        trips,
        read_csv_columns(trips.sparkSession, paths, SCHEMAS["trip_routes"], multiline),
    )


def route_time_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSLE of route travel time against actual duration, per pickup hour and overall (-1).

    This is the baseline that a duration model has to beat.
    """
    routes = load_table(spark, data_dir, "trip_routes", where="total_travel_time >= 0")
    matched_df = with_routes(
        filter_labelled_trips(load_trips(spark, data_dir)), routes
    ).filter("has_route")
    trips_by_hour = with_overall_group(matched_df, "pickup_hour").groupBy("pickup_hour")
    return trips_by_hour.agg(
        F.count("*").alias("n_trips"),
        rmsle(DURATION, "total_travel_time").alias("rmsle"),
    )
