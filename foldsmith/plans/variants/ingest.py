"""Ingest gene variants and their evidence text from separate files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.operators.cleaning import set_where
from foldsmith.operators.reshaping import union_with_source
from foldsmith.sources.delimited import read_csv, read_delimited_text
from foldsmith.sources.outputs import JobOutput
from foldsmith.sources.schemas import SCHEMAS, drop_fields

TEXT_HEADER = "ID,Text"
TEXT_SEPARATOR = "||"
# Placeholder values in the text files for variants without evidence.
NULL_TEXT_VALUES = ("", "null")
VARIANT_FILE_SCHEMAS = {
    "train": drop_fields(SCHEMAS["gene_variants"], "split", "text"),
    "test": drop_fields(SCHEMAS["gene_variants"], "split", "text", "variant_class"),
}


def ingest_variant_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Left join `<split>_variants.csv` with `<split>_text.txt` on id, and write both splits as one table."""
    split_dfs = {}
    for split, schema in VARIANT_FILE_SCHEMAS.items():
        variants = read_csv(
            spark, f"{data_dir}/{split}_variants.csv", schema, multiline
        )
        texts = read_delimited_text(
            spark, f"{data_dir}/{split}_text.txt", TEXT_SEPARATOR, TEXT_HEADER
        )
        split_dfs[split] = variants.join(
            set_where(texts, "text", F.col("text").isin(*NULL_TEXT_VALUES), None),
            "id",
            "left",
        )
    combined_df = union_with_source(split_dfs, "split").select(
        "split", "id", "gene", "variation", "variant_class", "text"
    )
    return JobOutput(spark, "ingest_variant_files", output_dir).write_table(
        "gene_variants", combined_df
    )
