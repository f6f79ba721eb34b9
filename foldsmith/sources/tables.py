"""Readers for the Parquet input tables, each a file or directory at `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldsmith.operators.cleaning import nan_to_null
from foldsmith.sources import storage
from foldsmith.sources.schemas import SCHEMAS


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def get_table_versions(spark: SparkSession, data_dir: str, *names: str) -> list[tuple]:
    """Return a fingerprint per table, so that a resumed job can detect changed inputs."""
    return [
        storage.get_path_fingerprint(spark, _table_path(data_dir, name))
        for name in names
    ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, without any cleaning."""
    return spark.read.schema(SCHEMAS[name]).parquet(_table_path(data_dir, name))


def load_table(
    spark: SparkSession, data_dir: str, name: str, where: str = "true"
) -> DataFrame:
    """Read a table and replace NaN with null, as the operators expect.

    `where` must be a predicate that never matches null. It is also applied before the replacement,
    because only filters on the raw values are pushed down to the Parquet scan.
    """
    return nan_to_null(read_table(spark, data_dir, name).filter(where)).filter(where)


def stream_table(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, with the same schema and cleaning as `load_table`."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return nan_to_null(reader.parquet(source_dir))
