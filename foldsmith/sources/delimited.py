"""Readers and writers for CSV and delimited text. A path is a file or a directory of files, each with a header."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from foldsmith.functions.dates import TIMESTAMP_FORMAT
from foldsmith.functions.strings import escape_regex
from foldsmith.operators.cleaning import nan_to_null
from foldsmith.operators.reshaping import union_all
from foldsmith.session import map_concurrently

# Follow RFC 4180. By default, Spark escapes quotes with a backslash and trims whitespace on write.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer whose output round-trips through `read_csv`. Nulls are written as empty fields."""
    return df.write.format("csv").options(**CSV_OPTIONS)


def _csv_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    return spark.read.options(
        **CSV_OPTIONS, multiLine=multiline, enforceSchema=False, mode="FAILFAST"
    )


def has_multiline_records(spark: SparkSession, path: str) -> bool:
    """Check for line breaks in quoted fields by looking for lines with an odd number of quotes."""
    n_quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    return spark.read.text(path).filter(n_quotes % 2 == 1).count() > 0


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool | None = None
) -> DataFrame:
    """Read CSV with `schema`, converting empty fields and NaN to null.

    A header mismatch or a malformed row fails the job. Files are splittable unless they are `multiline`,
    i.e. have line breaks in quoted fields. If `multiline` is None, it is detected with a quick parallel scan.
    """
    if multiline is None:
        multiline = any(
            isinstance(field.dataType, StringType) for field in schema
        ) and has_multiline_records(spark, path)
    return nan_to_null(_csv_reader(spark, multiline).schema(schema).csv(path))


def infer_csv_schema(
    spark: SparkSession,
    path: str,
    text_columns: Collection[str] = (),
    multiline: bool | None = None,
) -> StructType:
    """Infer the schema from the data, keeping `text_columns` as strings even if they look numeric."""
    multiline = has_multiline_records(spark, path) if multiline is None else multiline
    inferred = (
        _csv_reader(spark, multiline).option("inferSchema", True).csv(path).schema
    )
    return StructType(
        [
            (
                StructField(field.name, StringType())
                if field.name in text_columns
                else field
            )
            for field in inferred
        ]
    )


def read_csv_columns(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    multiline: bool | None = None,
) -> DataFrame:
    """Read and union the `schema` columns from several inputs, ignoring column order and extra columns."""

    def read_path(path: str) -> DataFrame:
        header = _csv_reader(spark, bool(multiline)).csv(path).schema
        if missing := [name for name in schema.names if name not in header.names]:
            raise ValueError(f"{path} lacks the columns {missing}")
        file_schema = StructType(
            [
                schema[field.name] if field.name in schema.names else field
                for field in header
            ]
        )
        return read_csv(spark, path, file_schema, multiline).select(*schema.names)

    return union_all(map_concurrently(spark, read_path, paths))


def read_delimited_text(
    spark: SparkSession, path: str, separator: str, header: str
) -> DataFrame:
    """Split each line at the first separator into a numeric `id` and a free-form `text`.

    The header is filtered out by value rather than position, so files remain splittable.
    """
    lines = spark.read.text(path).filter(~F.col("value").isin(header, ""))
    parts = lines.select(F.split("value", escape_regex(separator), 2).alias("parts"))
    return parts.selectExpr("bigint(parts[0]) AS id", "get(parts, 1) AS text")
