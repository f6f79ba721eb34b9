"""Ingest trip CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldsmith.operators.reshaping import union_with_source
from foldsmith.plans.trips.geometry import DURATION, with_derived_columns
from foldsmith.sources.delimited import read_csv
from foldsmith.sources.outputs import JobOutput
from foldsmith.sources.schemas import SCHEMAS, drop_fields

FILE_SCHEMAS = {
    "train": SCHEMAS["trips"],
    "test": drop_fields(SCHEMAS["trips"], "dropoff_datetime", DURATION),
}


def ingest_trip_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Load `trips_train.csv` and `trips_test.csv` into one typed table, parsing times and flags."""
    split_dfs = {
        origin: read_csv(spark, f"{data_dir}/trips_{origin}.csv", schema, multiline)
        for origin, schema in FILE_SCHEMAS.items()
    }
    trips = with_derived_columns(union_with_source(split_dfs)).select(
        "id",
        "origin",
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_date",
        "passenger_count",
        "pickup_longitude",
        "pickup_latitude",
        "dropoff_longitude",
        "dropoff_latitude",
        "store_and_fwd_flag",
        "store_and_fwd",
        DURATION,
    )
    # Keep the raw flag in the written table because downstream trip jobs read it.
    return (
        JobOutput(spark, "ingest_trip_files", output_dir)
        .write_table("trips", trips)
        .drop("store_and_fwd_flag")
    )
