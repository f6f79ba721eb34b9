"""Hourly traffic statistics from a stream of trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.plans.trips.geometry import (
    LABEL,
    with_derived_columns,
    filter_labelled_trips,
)
from foldsmith.plans.trips.traffic import MIN_TRIPS, TIME_SLOT_COLUMNS
from foldsmith.sources.outputs import JobOutput
from foldsmith.streaming.tables import UpsertTable, run_available_now


def track_hourly_traffic(trips: DataFrame, output: JobOutput) -> DataFrame:
    """Incrementally update the trip count, mean speed and mean log duration for each hour.

    There is no watermark, so late-arriving trips are never dropped. The state holds one row per hour.
    """
    hourly_df = (
        with_derived_columns(filter_labelled_trips(trips))
        .groupBy(*TIME_SLOT_COLUMNS)
        .agg(
            F.count("*").alias("n_trips"),
            F.avg("speed_h").alias("mean_speed"),
            F.avg(LABEL).alias("mean_log_duration"),
            (F.count("*") >= MIN_TRIPS).alias("reliable"),
        )
    )
    table = UpsertTable(
        output.spark,
        output.path("hours"),
        hourly_df.schema.toDDL(),
        TIME_SLOT_COLUMNS,
        n_buckets=1,
    )
    run_available_now(
        hourly_df.writeStream.outputMode("update").foreachBatch(table.upsert), output
    )
    return table.read()
