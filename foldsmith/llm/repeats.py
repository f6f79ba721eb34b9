"""Find the spans covered by duplicate windows. Both passage deduplication methods share this Spark job.

A window is a fixed number of consecutive units (words or bytes) of one text.

1. Fingerprint counts rule out the windows that can't be duplicates. Every other window is a
   candidate and gets an anchor that depends only on its content, so identical windows share an anchor.
2. Consecutive candidates with the same anchor form a passage. Identical passages are aggregated before
   the shuffle, so a text with a million copies is compared once.
3. The passages are partitioned into shards by anchor. Comparing their content within each shard
   identifies the candidates that are originals.
4. The remaining candidates are duplicates, and are merged into maximal spans.

An anchor inside boilerplate would cause skew by sending a passage from every document containing it to
one shard. Passages with such hot anchors are exploded into single windows and grouped by content instead.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.batches import apply_arrow_udf
from foldsmith.llm.arrays import (
    TextBuffer,
    find_nonzero_runs,
    ragged_range,
    find_run_starts,
)
from foldsmith.llm.census import Frequency, map_with_fingerprint_counts
from foldsmith.llm.documents import DOC_KEY, DOC_KEY_TYPE, join_on_document_key
from foldsmith.settings import Setting
from foldsmith.workspace import ScratchDirectory, broadcast_if_small

# An anchor that occurs more often than this is treated as a hot key.
ANCHOR_LIMIT = Setting("spark.foldsmith.llm.anchorLimit", 256)
# Bytes of passage content compared at once. A task needs about a hundred times as much memory.
SHARD_BYTES = Setting("spark.foldsmith.llm.shardBytes", 2 << 20)

MAX_WINDOWS_PER_PASSAGE = 256
HOT_ANCHOR_BIT = 62
PASSAGE_SCHEMA = "start long, n_windows long, anchor long, content binary"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class RepeatFinder(ABC):
    """Base class for the steps that depend on the text unit and deduplication method."""

    width: int

    @abstractmethod
    def fingerprints(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray | bool]:
        """Return the fingerprints to count, and a mask of those to index."""

    @abstractmethod
    def passages(
        self, texts: TextBuffer, frequency: Frequency, anchor_limit: int
    ) -> tuple[np.ndarray, dict]:
        """Return each passage's source text index and the `PASSAGE_SCHEMA` columns."""

    @abstractmethod
    def originals(self, passages: TextBuffer, copy_counts: np.ndarray) -> np.ndarray:
        """Flag a shard's windows to keep in each passage's first copy. Input is sorted by anchor, then corpus order."""

    @abstractmethod
    def window(self, content: Column, offset: Column) -> Column:
        """Extract the window at `offset` from a passage."""

    @abstractmethod
    def first_copy_stays(self, copy_count: Column) -> Column:
        """Return whether to keep the first copy of a window, given its number of copies."""


def rank_anchors(
    fingerprints: np.ndarray, counts: np.ndarray, anchor_limit: int
) -> np.ndarray:
    """Convert fingerprints to positive anchors, with hot anchors sorting after all others."""
    return (fingerprints >> (64 - HOT_ANCHOR_BIT) | 1).astype(np.int64) | (
        counts > anchor_limit
    ) << np.int64(HOT_ANCHOR_BIT)


def group_windows_by_anchor(
    anchors: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, dict]:
    """Group windows into passages by anchor (0: not a candidate). Return their positions, text indices and columns."""
    starts, lengths = find_nonzero_runs(anchors)
    n_passages = -(-lengths // MAX_WINDOWS_PER_PASSAGE)
    run_offsets = MAX_WINDOWS_PER_PASSAGE * ragged_range(n_passages)
    starts = np.repeat(starts, n_passages) + run_offsets
    lengths = np.minimum(
        np.repeat(lengths, n_passages) - run_offsets, MAX_WINDOWS_PER_PASSAGE
    )
    doc_indices = np.searchsorted(bounds, starts, "right") - 1
    return (
        starts,
        doc_indices,
        {
            "start": starts - bounds[doc_indices],
            "n_windows": lengths,
            "anchor": anchors[starts],
        },
    )


def with_repeated_spans(docs: DataFrame, finder: RepeatFinder) -> DataFrame:
    """Add `spans`: the maximal ranges covered by duplicate windows, as 0-based unit offsets, end exclusive."""
    spark = docs.sparkSession
    extract_passages = partial(finder.passages, anchor_limit=ANCHOR_LIMIT.get(spark))
    with ScratchDirectory(spark, "repeats") as scratch:
        passages = scratch.table(
            "passages",
            map_with_fingerprint_counts(
                docs, finder.fingerprints, extract_passages, PASSAGE_SCHEMA
            ),
        )
        occurrences = passages.withColumns(
            {"first": F.struct(DOC_KEY, "start"), "copies": F.lit(1)}
        )
        distinct = _aggregate_occurrences(occurrences, "anchor", "n_windows", "content")
        is_hot = F.col("anchor") >= 1 << HOT_ANCHOR_BIT
        originals = _compare_in_shards(distinct.filter(~is_hot), finder).union(
            _compare_single_windows(distinct.filter(is_hot), finder)
        )
        spans = broadcast_if_small(
            _subtract_originals(passages, originals, finder.width)
        )
    return join_on_document_key(docs, spans).withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPANS_TYPE))
    )


def gaps_between(spans: Column, n_units: Column) -> Column:
    """Return the ranges not covered by `spans`, as structs of 1-based `position` and `length`."""
    starts = F.concat(F.array(F.lit(0)), spans.getField("end"))
    ends = F.concat(spans.getField("start"), F.array(n_units))

    def build_gap(start: Column, end: Column) -> Column:
        return F.struct(
            (start + 1).cast("int").alias("position"),
            (end - start).cast("int").alias("length"),
        )

    return F.zip_with(starts, ends, build_gap)


def total_length(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def _aggregate_occurrences(occurrences: DataFrame, *keys: str) -> DataFrame:
    return occurrences.groupBy(*keys).agg(
        F.min("first").alias("first"), F.sum("copies").alias("copies")
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch passages sorted by anchor into shards, never splitting an anchor across shards."""
    pending = []
    for batch in batches:
        passages = pa.concat_batches([*pending, batch])
        starts = find_run_starts(passages["anchor"].to_numpy())
        shard_starts = starts[
            find_run_starts(
                TextBuffer.of(passages["content"]).bounds[starts] // shard_bytes
            )
        ].tolist()
        yield from (passages[start:stop] for start, stop in pairwise(shard_starts))
        pending = [passages[start:] for start in shard_starts[-1:]]
    yield from pending


def _compare_in_shards(passages: DataFrame, finder: RepeatFinder) -> DataFrame:
    shard_bytes = SHARD_BYTES.get(passages.sparkSession)

    def find_originals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, shard_bytes):
            n_windows = shard["n_windows"].to_numpy()
            passage_indices = np.repeat(np.arange(len(shard)), n_windows)
            is_original = finder.originals(
                TextBuffer.of(shard["content"]), shard["copies"].to_numpy()
            )
            starts, lengths = find_nonzero_runs((passage_indices + 1) * is_original)
            keys, passage_starts = (
                shard["first"].take(passage_indices[starts]).flatten()
            )
            doc_offsets = passage_starts.to_numpy() + ragged_range(n_windows)[starts]
            yield pa.record_batch(
                {DOC_KEY: keys, "start": doc_offsets, "n_windows": lengths}
            )

    partitioned = passages.repartition("anchor").sortWithinPartitions("anchor", "first")
    return partitioned.mapInArrow(
        find_originals, f"{DOC_KEY} {DOC_KEY_TYPE}, start long, n_windows long"
    )


def _compare_single_windows(passages: DataFrame, finder: RepeatFinder) -> DataFrame:
    exploded = passages.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("n_windows").cast("int") - 1))
    )
    first = F.struct(
        F.col("first")[DOC_KEY].alias(DOC_KEY),
        (F.col("first.start") + F.col("offset")).alias("start"),
    )
    windows = exploded.withColumns(
        {"content": finder.window(F.col("content"), F.col("offset")), "first": first}
    )
    originals = _aggregate_occurrences(windows, "content").filter(
        finder.first_copy_stays(F.col("copies"))
    )
    return originals.select("first.*", F.lit(1).alias("n_windows"))


def _subtract_originals(
    candidates: DataFrame, originals: DataFrame, width: int
) -> DataFrame:
    """Return spans for documents with duplicates. Duplicate runs start where candidates start or originals end."""
    start = F.col("start")
    end = F.col("start") + F.col("n_windows")

    def select_boundaries(runs: DataFrame, starts: Column, ends: Column) -> DataFrame:
        return runs.select(
            DOC_KEY, F.struct(starts.alias("opens"), ends.alias("closes")).alias("edge")
        )

    def build_spans(starts: pa.Array, ends: pa.Array) -> pa.Array:
        spans = [
            _merge_runs_into_spans(zip(*pair), width)
            for pair in zip(starts.to_pylist(), ends.to_pylist())
        ]
        return pa.array(
            spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        )

    boundaries = select_boundaries(candidates, start, end).union(
        select_boundaries(originals, end, start)
    )
    collected = boundaries.groupBy(DOC_KEY).agg(F.collect_set("edge").alias("edges"))
    spans = apply_arrow_udf(
        build_spans,
        SPANS_TYPE,
        F.sort_array("edges.opens"),
        F.sort_array("edges.closes"),
    )
    has_duplicates = F.sort_array("edges.opens") != F.sort_array("edges.closes")
    return collected.filter(has_duplicates).select(DOC_KEY, spans.alias("spans"))


def _merge_runs_into_spans(
    runs: Iterator[tuple[int, int]], width: int
) -> list[tuple[int, int]]:
    """Merge ascending runs of window start offsets into the maximal spans they cover."""
    spans = []
    for start, stop in runs:
        if start < stop:
            should_merge = spans and start <= spans[-1][1]
            spans.append((spans.pop()[0] if should_merge else start, stop + width - 1))
    return spans
