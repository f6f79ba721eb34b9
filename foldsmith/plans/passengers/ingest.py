"""Ingest passenger CSV files with schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from foldsmith.operators.reshaping import union_with_source
from foldsmith.plans.passengers.features import KEY
from foldsmith.session import map_concurrently
from foldsmith.sources.delimited import infer_csv_schema, read_csv
from foldsmith.sources.outputs import JobOutput
from foldsmith.sources.schemas import SCHEMAS, drop_fields

ORIGINS = ("train", "test")


def ingest_passenger_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Unite `passengers_train.csv` and `passengers_test.csv`, and report the column types found.

    Text columns are never taken for numbers, so a ticket keeps its leading zeros.
    """
    schema = SCHEMAS["passengers"]
    string_columns = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]

    def read_split(origin: str) -> DataFrame:
        path = f"{data_dir}/passengers_{origin}.csv"
        return read_csv(
            spark,
            path,
            infer_csv_schema(spark, path, string_columns, multiline),
            multiline,
        )

    split_dfs = dict(zip(ORIGINS, map_concurrently(spark, read_split, ORIGINS)))
    inferred_types = {origin: dict(df.dtypes) for origin, df in split_dfs.items()}
    JobOutput(spark, "ingest_passenger_files", output_dir).report(
        "column_types", inferred_types
    )
    typed_dfs = {
        origin: df.select(
            *(F.col(name).cast(schema[name].dataType) for name in df.columns)
        )
        for origin, df in split_dfs.items()
    }
    return union_with_source(typed_dfs).select(
        KEY, "origin", *drop_fields(schema, KEY).names
    )
