"""Read, write and reconcile the risk score CSV files shared by models, ensembles and downstream consumers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from foldsmith.models.examples import SCORE
from foldsmith.operators.blending import align_predictions
from foldsmith.plans.credit.applicants import KEY, LABEL
from foldsmith.sources.delimited import read_csv
from foldsmith.sources.outputs import JobOutput

SCORE_FILE_SCHEMA = StructType(
    [StructField("SK_ID_CURR", LongType()), StructField("TARGET", DoubleType())]
)


def write_scores(
    output: JobOutput, name: str, df: DataFrame, score_column: str = SCORE
) -> str:
    """Write one score per application to a CSV file and return its path."""
    return output.write_csv(
        name, df, dict(zip([KEY, score_column], SCORE_FILE_SCHEMA.names))
    )


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, SCORE_FILE_SCHEMA).toDF(KEY, SCORE)


def reconcile_score_files(
    expected: DataFrame, score_paths: Mapping[str, str], output: JobOutput
) -> DataFrame:
    """Join score files to the expected applications by ID and flag unmatched IDs.

    `score_paths` maps each score column name to its file path. The result is also written partitioned by
    `state`, which separates `complete` rows from the rest. Duplicate IDs fail the job.
    """
    predictions = {
        name: read_scores(output.spark, path) for name, path in score_paths.items()
    }
    return output.write_table(
        "aligned", align_predictions(expected, predictions, KEY, LABEL), ["state"]
    )
