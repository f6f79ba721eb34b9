"""Traffic features aggregated from trips by time and location."""

from __future__ import annotations

from dataclasses import replace
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.functions.geo import format_grid_cell
from foldsmith.functions.randomness import labelled_fold
from foldsmith.operators.cleaning import set_where
from foldsmith.operators.target_statistics import (
    GroupingSet,
    attach_group_statistics,
    group_statistics,
    out_of_fold_statistics,
)
from foldsmith.plans.trips.geometry import (
    KEY,
    LABEL,
    PLACES,
    ZONE_COLUMNS,
    filter_labelled_trips,
    load_trips,
)

# Minimum group size; means over fewer trips are too noisy to represent traffic conditions.
MIN_TRIPS = 100
FOLDS = 5

TIME_SLOT_COLUMNS = ("pickup_date", "pickup_hour")
SPEED_COLUMNS = ("speed_h", "speed_m")
TIME_AND_CELL_SETS = [
    GroupingSet("date", ["pickup_date"], ["speed_h"]),
    GroupingSet("hour", ["pickup_hour"], ["speed_h"]),
    GroupingSet("slot", TIME_SLOT_COLUMNS, SPEED_COLUMNS, MIN_TRIPS),
    GroupingSet("pickup_cell", ["pickup_cell"], SPEED_COLUMNS, MIN_TRIPS),
    GroupingSet("dropoff_cell", ["dropoff_cell"], SPEED_COLUMNS, MIN_TRIPS),
]
ZONE_SETS = [
    *(
        GroupingSet(
            f"hour_{place}", ["pickup_hour", f"{place}_zone"], SPEED_COLUMNS, MIN_TRIPS
        )
        for place in PLACES
    ),
    *(
        GroupingSet(
            f"slot_{place}",
            [*TIME_SLOT_COLUMNS, f"{place}_zone"],
            SPEED_COLUMNS,
            MIN_TRIPS,
        )
        for place in PLACES
    ),
    *(
        GroupingSet(
            f"{start}_{end}",
            [f"{start}_zone", f"{end}_zone"],
            ["speed_h", LABEL],
            MIN_TRIPS,
        )
        for start, end in combinations(PLACES, 2)
    ),
]
GROUPING_SETS = TIME_AND_CELL_SETS + ZONE_SETS


def traffic_statistics(trips: DataFrame) -> DataFrame:
    """Compute trip counts and mean speeds for every group in `GROUPING_SETS`.

    `trips` must include the columns added by `with_derived_columns` and `with_zones`.
    """
    stats_df = group_statistics(filter_labelled_trips(trips), GROUPING_SETS, "n_trips")
    cell_columns = (
        format_grid_cell(name).alias(name) for name in ("pickup_cell", "dropoff_cell")
    )
    return stats_df.select(
        *TIME_SLOT_COLUMNS,
        *ZONE_COLUMNS,
        *cell_columns,
        "n_trips",
        *SPEED_COLUMNS,
        LABEL,
    )


def trip_traffic_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to the mean speeds of labelled trips with the same time, pickup cell or drop-off cell.

    These features give a model an estimate of congestion before the trip starts.
    """
    trips = load_trips(spark, data_dir).withColumnRenamed("speed_h", "speed")
    grouping_sets = [
        replace(grouping_set, means=["speed"]) for grouping_set in TIME_AND_CELL_SETS
    ]
    join_keys = [*TIME_SLOT_COLUMNS, "pickup_cell", "dropoff_cell"]
    enriched_df = attach_group_statistics(
        trips.select(KEY, *join_keys),
        filter_labelled_trips(trips),
        grouping_sets,
        "trips",
    )
    return enriched_df.drop(*join_keys, "date_trips", "hour_trips")


def trip_out_of_fold_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each trip's pickup cell with the out-of-fold mean log duration.

    Including the trip's own label in the mean would leak the target and inflate validation performance.
    """
    fold = labelled_fold(KEY, LABEL, FOLDS).alias("fold")
    trips = load_trips(spark, data_dir).select(KEY, "pickup_cell", LABEL, fold)
    stats_df = out_of_fold_statistics(trips, ["pickup_cell"], LABEL, FOLDS)
    masked_df = set_where(stats_df, f"peer_{LABEL}", F.col("n_peers") < MIN_TRIPS, None)
    return masked_df.select(KEY, "fold", "n_peers", f"peer_{LABEL}")
