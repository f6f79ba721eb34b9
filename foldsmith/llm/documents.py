"""The document schema shared by the corpus operators, and helpers for joining their results back to the input.

A document table has a bigint `doc_id`, a string `text` and any number of other columns. Unless an
operator states otherwise:

- A null text is treated as empty, and an empty input produces an empty result.
- A document is identified by both its id and its text, so ids may be null or duplicated. Documents
  are ordered by id, with nulls last and ties broken by a hash of the text.
- Rows with the same id and text each produce an output row.
- A pass-through column with the same name as a result column is overwritten.
- Each text is processed in full by a single task, so task memory scales with the longest text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.workspace import broadcast_if_small, get_shuffle_partitions

DOC_KEY = "document"
DOC_KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"
# Maximum number of copies of a heavily duplicated row that one task emits at a time.
COPIES_PER_LANE = 1024


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Build the non-null `DOC_KEY` column, which identifies and orders documents."""
    doc_id = F.col("doc_id").cast("long")
    fields = (
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    return F.struct(*fields).alias(DOC_KEY)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_on_document_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results` onto `docs`. `results` must have at most one row per `DOC_KEY`."""
    join_key = unique_column_name(docs, DOC_KEY)
    result_cols = [name for name in results.columns if name != DOC_KEY]
    keyed = docs.drop(*result_cols).withColumn(join_key, document_key())
    return keyed.join(
        results.withColumnRenamed(DOC_KEY, join_key), join_key, "left"
    ).drop(join_key)


def explode_copies(counts: DataFrame) -> DataFrame:
    """Explode each `DOC_KEY` into `n_rows` rows with a zero-based `copy` index, spreading large counts across tasks."""
    n_rows = F.col("n_rows")
    starts = F.explode(F.sequence(F.lit(0), n_rows - 1, F.lit(COPIES_PER_LANE)))
    chunks = counts.withColumn("first", starts).repartition(
        get_shuffle_partitions(counts.sparkSession), DOC_KEY, "first"
    )
    copy_indices = F.explode(
        F.sequence("first", F.least(F.col("first") + COPIES_PER_LANE, n_rows) - 1)
    )
    return chunks.withColumn("copy", copy_indices).drop("first", "n_rows")


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row per retained document. `decisions` must have each document's `DOC_KEY`, `kept` and `n_rows`.

    Only dropped or duplicated documents are joined back, so no text is shuffled if they are few enough to broadcast.
    """
    kept_col = unique_column_name(docs, "kept")
    keep_flags = decisions.select(DOC_KEY, F.col("kept").alias(kept_col), "n_rows")
    affected = broadcast_if_small(
        keep_flags.filter(~F.col(kept_col) | (F.col("n_rows") > 1)).drop("n_rows")
    )
    flagged = join_on_document_key(docs, affected)
    unaffected = flagged.filter(F.isnull(kept_col)).drop(kept_col)
    if affected.filter(kept_col).isEmpty():
        return unaffected
    deduplicated = (
        flagged.filter(kept_col)
        .withColumn(kept_col, document_key())
        .dropDuplicates([kept_col])
    )
    return unaffected.union(deduplicated.drop(kept_col))
