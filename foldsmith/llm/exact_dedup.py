"""Incremental exact deduplication of a corpus against immutable snapshots of earlier batches.

Duplicates within a batch are grouped by content, and the distinct texts are written as a snapshot with one
binary fuse filter per digest bucket. The batch's digests are prefiltered with the filters of earlier snapshots,
so only the few candidates that pass are joined to those snapshots' texts and compared byte by byte.

Text comparison is case-insensitive for ASCII letters only. A null text equals the empty string.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from foldsmith.batches import apply_arrow_udf, configure_arrow_batch_size
from foldsmith.llm.documents import (
    DOC_KEY,
    document_key,
    apply_dedup_decisions,
    text_or_empty,
    explode_copies,
)
from foldsmith.llm.fuse import FuseFilter
from foldsmith.operators.joins import SkewedKeys
from foldsmith.settings import Setting
from foldsmith.sources import storage
from foldsmith.workspace import (
    ScratchDirectory,
    broadcast_if_small,
    materialize,
    get_shuffle_partitions,
    write_once,
)

KEYS_PER_FILTER = Setting("spark.foldsmith.llm.keysPerFilter", 1_000_000)

FILTER_SCHEMA = "bucket long, seed long, segment_bits long, cells binary"


def _normalised_text() -> Column:
    """Lowercase the text's ASCII letters. `lower` is much faster, but would also change non-ASCII letters."""
    text = text_or_empty()
    ascii_fast_path = F.when(F.length(text) == F.octet_length(text), F.lower(text))
    return ascii_fast_path.otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    ).alias("content")


def _normalised_text_sha256() -> Column:
    """Compute the SHA-256 of `_normalised_text`. The Python worker returns only digests, never texts."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(text.as_buffer()).hexdigest()
                for text in pc.ascii_lower(texts)
            ],
            pa.string(),
        )

    return apply_arrow_udf(hash_texts, "string", text_or_empty())


def _digest(content: str) -> Column:
    return F.xxhash64(content)


def _group_by_bucket(texts: DataFrame, n_buckets: int) -> GroupedData:
    return texts.select(
        "digest", F.pmod("digest", F.lit(n_buckets)).alias("bucket")
    ).groupBy("bucket")


@dataclass(frozen=True)
class Snapshot:
    """The distinct texts of one batch, and the binary fuse filters over their digests.

    `texts` has the normalised `content`, its 64-bit `digest` and `text_sha256`, the number of rows with
    that content (`copies`), and their maximum id (`keep_id`).
    """

    texts: DataFrame
    filters: DataFrame
    n_buckets: int

    @classmethod
    def write(cls, batch: DataFrame, folder: str) -> Snapshot:
        """Deduplicate a batch of documents and write it to a new folder as an immutable snapshot."""
        spark = batch.sparkSession
        configure_arrow_batch_size(spark)

        def build_filter(bucket: pa.Table) -> pa.Table:
            fuse = FuseFilter.build(bucket["digest"].to_numpy())
            row = {
                "seed": [fuse.seed],
                "segment_bits": [fuse.segment_bits],
                "cells": [fuse.cells.tobytes()],
            }
            return pa.table({"bucket": bucket["bucket"][:1], **row})

        groups = batch.select(F.col("doc_id").cast("long"), _normalised_text()).groupBy(
            "content"
        )
        distinct = groups.agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("copies")
        )
        digests = {"digest": _digest("content"), "text_sha256": F.sha2("content", 256)}
        texts = write_once(distinct.withColumns(digests), f"{folder}/texts")
        n_buckets = max(
            get_shuffle_partitions(spark),
            math.ceil(texts.count() / KEYS_PER_FILTER.get(spark)),
        )
        write_once(
            _group_by_bucket(texts, n_buckets).applyInArrow(
                build_filter, FILTER_SCHEMA
            ),
            f"{folder}/filters",
        )
        # Write this file last as a commit marker, so a partially written snapshot can't be opened.
        storage.write_bytes(spark, f"{folder}/n_buckets", str(n_buckets).encode())
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Snapshot:
        n_buckets = int(storage.read_bytes(spark, f"{folder}/n_buckets"))
        return cls(
            spark.read.parquet(f"{folder}/texts"),
            spark.read.parquet(f"{folder}/filters"),
            n_buckets,
        )

    def screen(self, incoming: Snapshot) -> DataFrame:
        """Return each incoming `digest` that passes this snapshot's filters. May include false positives."""

        def probe_filter(bucket: pa.Table, filter_rows: pa.Table) -> pa.Table:
            digests = np.unique(bucket["digest"].to_numpy())
            for row in filter_rows.to_pylist():
                fuse = FuseFilter(
                    row["seed"],
                    row["segment_bits"],
                    np.frombuffer(row["cells"], np.uint8),
                )
                return pa.table({"digest": digests[fuse.may_contain(digests)]})
            return pa.table({"digest": digests[:0]})

        # If the batch is larger than the snapshot, split it into sub-buckets and replicate the filters to match.
        n_sub_buckets = self.n_buckets * math.ceil(incoming.n_buckets / self.n_buckets)
        sub_buckets = F.explode(
            F.sequence("bucket", F.lit(n_sub_buckets - 1), F.lit(self.n_buckets))
        )
        filters = self.filters.withColumn("bucket", sub_buckets).groupBy("bucket")
        return (
            _group_by_bucket(incoming.texts, n_sub_buckets)
            .cogroup(filters)
            .applyInArrow(probe_filter, "digest long")
        )

    def holds(self, incoming: Snapshot) -> DataFrame:
        """Return the incoming text rows that have a byte-for-byte match in this snapshot, without `content`."""
        positives = broadcast_if_small(self.screen(incoming))
        candidates, stored = (
            snapshot.texts.join(positives, "digest", "left_semi")
            for snapshot in (incoming, self)
        )
        return candidates.join(stored, ["digest", "content"], "left_semi").drop(
            "content"
        )


def find_seen_texts(incoming: Snapshot, earlier: Sequence[Snapshot]) -> DataFrame:
    """Return the incoming text rows that already exist in any earlier snapshot, without `content`."""
    empty_df = incoming.texts.drop("content").limit(0)
    return reduce(
        DataFrame.unionByName,
        (snapshot.holds(incoming) for snapshot in earlier),
        empty_df,
    ).distinct()


def _merge_snapshot_groups(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return one row per distinct text, merging its first occurrence with duplicates from later snapshots."""
    first_seen, duplicates = [], []
    for index, snapshot in enumerate(snapshots):
        duplicates.append(materialize(find_seen_texts(snapshot, snapshots[:index])))
        first_seen.append(
            snapshot.texts.join(duplicates[-1], "text_sha256", "left_anti")
        )
    duplicate_groups = reduce(DataFrame.unionByName, duplicates).groupBy("text_sha256")
    duplicate_stats = duplicate_groups.agg(
        F.max("keep_id").alias("later_id"), F.sum("copies").alias("later_copies")
    )
    return (
        reduce(DataFrame.unionByName, first_seen)
        .join(duplicate_stats, "text_sha256", "left")
        .select(
            "text_sha256",
            F.greatest("keep_id", "later_id").alias("keep_id"),
            (F.col("copies") + F.zeroifnull("later_copies")).alias("group_size"),
        )
    )


def _build_dedup_decisions(docs: DataFrame, n_batches: int) -> DataFrame:
    """Return one row per distinct document, with its `n_rows`, its duplicate group and a `kept` flag."""
    batch_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_batches))
    with ScratchDirectory(docs.sparkSession, "snapshots") as scratch:
        snapshots = [
            Snapshot.write(docs.filter(batch_id == n), scratch.path(f"batch-{n}"))
            for n in range(n_batches)
        ]
        groups = materialize(_merge_snapshot_groups(snapshots))
    hashed = docs.select(document_key(), _normalised_text_sha256().alias("text_sha256"))
    counts = hashed.groupBy(DOC_KEY, "text_sha256").agg(F.count("*").alias("n_rows"))
    # Every row has a group, but an inner join would add a null check on the digest, using a second Python worker per task.
    joined = SkewedKeys.from_counts(groups, ["text_sha256"], "group_size").join(
        counts, groups, ["text_sha256"], "left"
    )
    # Partitioning by a struct of both columns forces a separate shuffle, which spreads a large group by id.
    is_first = (
        F.row_number().over(
            Window.partitionBy(F.struct("doc_id", "text_sha256")).orderBy(DOC_KEY)
        )
        == 1
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & is_first
    return joined.withColumn("doc_id", F.col(DOC_KEY)["doc_id"]).withColumn(
        "kept", is_kept
    )


def exact_duplicate_groups(docs: DataFrame, n_batches: int = 2) -> DataFrame:
    """Group exact duplicates across a corpus, processing it in `n_batches` sequential batches.

    More batches mean smaller shuffles but more scans; the result is the same. Returns one row per input row,
    with `DOC_KEY`, `doc_id`, `keep_id` (the maximum id with that text, null if all are null), `group_size`, `kept`
    and `text_sha256`. Exactly one row per group is kept, even if several rows have its `keep_id`. See the
    `documents` module for other edge cases.
    """
    is_kept = (F.col("kept") & (F.col("copy") == 0)).alias("kept")
    decisions = explode_copies(_build_dedup_decisions(docs, n_batches))
    return decisions.select(
        DOC_KEY, "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, n_batches: int = 2) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id and preserving all columns."""
    return apply_dedup_decisions(docs, _build_dedup_decisions(docs, n_batches))
