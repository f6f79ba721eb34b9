"""Data profiling for the input tables of all domains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foldsmith.operators.profiling import profile_columns
from foldsmith.operators.reshaping import union_with_source
from foldsmith.sources.tables import load_table

ENTITY_TABLES = ("applications", "trips", "passengers", "gene_variants")


def column_profile(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = ENTITY_TABLES
) -> DataFrame:
    """Return one row per column of the main input tables, with its type and completeness.

    Use this as the first check on newly received data.
    """
    profiles = {
        name: profile_columns(load_table(spark, data_dir, name)) for name in tables
    }
    return union_with_source(profiles, "table_name").select(
        "table_name", "column_name", "kind", "n_rows", "n_filled"
    )
