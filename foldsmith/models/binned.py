"""Examples quantized to one byte per feature, for learners that make hundreds of passes over the data.

Features are binned once. All folds, rounds and trees then share one cached DataFrame, in which each row
is a compressed block of examples.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.batches import from_matrix, to_matrix, configure_arrow_batch_size
from foldsmith.functions.randomness import DEFAULT_SEED, random_sort_key, uniform
from foldsmith.models.examples import (
    FOLD,
    ID,
    LABEL,
    ROW_OVERHEAD,
    SCORE,
    WEIGHT,
    n_features,
    with_weights,
)
from foldsmith.operators.features import FEATURES
from foldsmith.settings import VALUES_PER_PARTITION

MAX_BINS = 256
# Bin edges are quantiles of a sample of about this many rows, or the bin count squared if larger, as in MLlib.
EDGE_SAMPLE_ROWS = 10_000
# Number of binned values that fit in the space of one double, used to size partitions.
BINS_PER_VALUE = 8
VALUES_PER_BLOCK = 1 << 20
# A task decompresses about this many values at a time, regardless of its total input size.
VALUES_PER_PART = 1 << 25
# Up to this many tasks read the same partition for different trees before a small table is partitioned further.
NUM_READERS = 4
NO_FOLD = -1
BLOCK_SCHEMA = "block binary"


def pack(value: object) -> bytes:
    """Pickle and compress built-in, NumPy and Arrow values. Tasks cannot resolve this package's classes by name."""
    serialized = pickle.dumps(value, pickle.HIGHEST_PROTOCOL)
    return len(serialized).to_bytes(8) + pa.compress(serialized, "zstd", asbytes=True)


def unpack(packed: bytes) -> Any:
    return pickle.loads(pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd"))


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return ascending upper edges of roughly equal-frequency bins. Low-cardinality features get one bin per value."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) > max_bins:
        midpoints = midpoints[
            np.diff((counts.cumsum() - counts / 2) * max_bins // len(values)) > 0
        ]
    return np.append(midpoints, np.inf)


@dataclass(frozen=True)
class FeatureBins:
    """The upper bin edges and the index of the most frequent bin for each feature."""

    edges: Sequence[np.ndarray]
    fullest: np.ndarray

    @classmethod
    def fit(
        cls, train_df: DataFrame, max_bins: int, seed: int = DEFAULT_SEED
    ) -> FeatureBins:
        """Compute the bins of each feature from its values, without using labels."""

        def transpose_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for columns in (to_matrix(batch[FEATURES]).T for batch in batches):
                yield pa.record_batch(
                    {"feature": np.arange(len(columns)), "values": from_matrix(columns)}
                )

        def compute_feature_bins(group: pa.Table) -> pa.Table:
            values = group["values"].combine_chunks().flatten().to_numpy()
            edges = _compute_bin_edges(values, max_bins)
            most_frequent_bin = np.bincount(edges.searchsorted(values)).argmax()
            return pa.table(
                {
                    "feature": group["feature"][:1],
                    "edges": [edges],
                    "fullest": [most_frequent_bin],
                }
            )

        if not 2 <= max_bins <= MAX_BINS:
            raise ValueError(f"A feature can have 2 to {MAX_BINS} bins, not {max_bins}")
        if not (n_rows := train_df.count()):
            raise ValueError("There are no labelled rows to learn from")
        configure_arrow_batch_size(train_df.sparkSession)
        sample_df = train_df.filter(
            uniform(seed, ID, F.lit("edges"))
            < max(EDGE_SAMPLE_ROWS, max_bins**2) / n_rows
        )
        arrays_df = sample_df.select(vector_to_array(F.col(FEATURES)).alias(FEATURES))
        by_feature = arrays_df.mapInArrow(
            transpose_batches, "feature long, values array<double>"
        ).groupBy("feature")
        bin_rows = sorted(
            by_feature.applyInArrow(
                compute_feature_bins, "feature long, edges array<double>, fullest long"
            ).collect()
        )
        return cls(
            [np.array(row.edges) for row in bin_rows],
            np.array([row.fullest for row in bin_rows], np.uint8),
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.array([len(edges) for edges in self.edges])

    def encode(self, values: np.ndarray) -> np.ndarray:
        codes = np.empty(values.shape, np.uint8)
        for feature, edges in enumerate(self.edges):
            codes[:, feature] = edges[:-1].searchsorted(values[:, feature])
        return codes


@dataclass(frozen=True)
class ExampleBatch:
    """An in-memory batch of examples: metadata columns, a margin for each fold's model, and feature bin indices."""

    bins: FeatureBins
    rows: pa.Table
    margins: np.ndarray
    codes: np.ndarray

    @classmethod
    def read(
        cls,
        bins: FeatureBins,
        batches: Iterable[pa.RecordBatch],
        n_values: float = VALUES_PER_PART,
    ) -> Iterator[ExampleBatch]:
        """Decompress blocks and combine them into batches of about `n_values` values each."""
        blocks = (
            unpack(block.as_py()) for batch in batches for block in batch["block"]
        )
        feature_count = len(bins.edges)
        while True:
            tables, margins, codes = [], [], bytearray()
            for block_rows, block_margins, block_codes in blocks:
                tables.append(block_rows)
                margins.append(block_margins)
                codes += block_codes.data
                if (
                    len(codes) // feature_count * (feature_count + ROW_OVERHEAD)
                    >= n_values
                ):
                    break
            if not tables:
                return
            matrix = np.frombuffer(codes, np.uint8).reshape(-1, feature_count)
            yield cls(
                bins,
                pa.concat_tables(tables).combine_chunks(),
                np.concatenate(margins),
                matrix,
            )

    def pieces(self) -> list[np.ndarray]:
        """Split the row indices into block-sized chunks."""
        n_blocks = min(math.ceil(self.codes.size / VALUES_PER_BLOCK), len(self.codes))
        return np.array_split(np.arange(len(self.codes)), n_blocks)

    def blocks(self) -> Iterator[pa.RecordBatch]:
        for indices in self.pieces():
            yield pa.record_batch(
                {
                    "block": [
                        pack(
                            (
                                self.rows.take(indices),
                                self.margins[indices],
                                self.codes[indices],
                            )
                        )
                    ]
                }
            )

    def __getitem__(self, place: tuple[np.ndarray, int]) -> np.ndarray:
        """Return a feature's values for the given rows, rounded up to a bin edge. Splits at bin edges are unaffected."""
        row_indices, feature = place
        return self.bins.edges[feature].take(self.codes[:, feature][row_indices])

    @cached_property
    def labels(self) -> np.ndarray:
        return self.rows[LABEL].fill_null(0).to_numpy().astype(np.float64)

    @cached_property
    def folds(self) -> np.ndarray:
        return self.rows[FOLD].fill_null(NO_FOLD).to_numpy()

    def is_train(self, fold: int) -> np.ndarray:
        return (self.folds != fold) & (self.folds != NO_FOLD)

    def weights(self, class_weights: tuple[float, float]) -> np.ndarray:
        negative_weight, positive_weight = class_weights
        return self.rows[WEIGHT].to_numpy() * np.where(
            self.labels == 1, positive_weight, negative_weight
        )

    def draws(self, *seeds: int) -> np.ndarray:
        """Return a pseudorandom number in [0, 1) for each example, determined by the seeds and its id."""
        hashes = self.rows["hash"].to_numpy().astype(np.uint64)
        for multiplier in np.random.SeedSequence(seeds).generate_state(3, np.uint64):
            hashes = (hashes ^ hashes >> 32) * (multiplier | 1)
        return (hashes >> 11) / 2**53


@dataclass(frozen=True)
class BinnedExamples:
    """A DataFrame of blocks with `BLOCK_SCHEMA`. `columns` is the DDL schema of their id, label, weight and fold."""

    blocks: DataFrame
    n_partitions: int
    bins: FeatureBins
    columns: str

    def _map(
        self, func: Callable[[ExampleBatch], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        bins = self.bins

        def map_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in ExampleBatch.read(bins, record_batches):
                yield from func(batch)

        return self.blocks.mapInArrow(map_partition, schema)

    def with_margins(
        self, margin_fn: Callable[[ExampleBatch], np.ndarray]
    ) -> BinnedExamples:
        return replace(
            self,
            blocks=self._map(
                lambda batch: replace(batch, margins=margin_fn(batch)).blocks(),
                BLOCK_SCHEMA,
            ),
        )

    def scored(
        self,
        predicate: Callable[[ExampleBatch], np.ndarray],
        score_fn: Callable[[ExampleBatch, np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Return the metadata columns of examples matching `predicate`, with a `score` from `score_fn(batch, indices)`."""

        def score_batch(batch: ExampleBatch) -> list[pa.RecordBatch]:
            indices = np.flatnonzero(predicate(batch))
            rows = batch.rows.drop_columns("hash").take(indices)
            return rows.append_column(
                SCORE, pa.array(score_fn(batch, indices), pa.float64())
            ).to_batches()

        return self._map(score_batch, f"{self.columns}, {SCORE} double")


@contextmanager
def binned(
    examples: DataFrame, bins: FeatureBins, folds: int
) -> Iterator[BinnedExamples]:
    """Bin examples that have a `fold` column and cache them for the duration of the context.

    The result is shared by `folds` models, each holding out one of the first `folds` folds. Examples with a
    null fold are never used for training.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = pa.table(batch.drop_columns([FEATURES]))
            codes = bins.encode(to_matrix(batch[FEATURES]))
            yield from ExampleBatch(
                bins, rows, np.zeros((len(batch), folds)), codes
            ).blocks()

    spark = examples.sparkSession
    configure_arrow_batch_size(spark)
    unbinned_partitions = (
        examples.count()
        * (n_features(examples) + ROW_OVERHEAD)
        / VALUES_PER_PARTITION.get(spark)
    )
    target_parallelism = math.ceil(
        spark.sparkContext.defaultParallelism / min(folds, NUM_READERS)
    )
    n_partitions = max(
        math.ceil(unbinned_partitions / BINS_PER_VALUE),
        min(target_parallelism, math.ceil(unbinned_partitions)),
        1,
    )

    metadata_cols = [F.col(ID), F.col(LABEL), F.col(WEIGHT).cast("double"), F.col(FOLD)]
    hash_and_feature_cols = random_sort_key(DEFAULT_SEED, ID).alias(
        "hash"
    ), vector_to_array(F.col(FEATURES)).alias(FEATURES)
    input_df = with_weights(examples).select(*metadata_cols, *hash_and_feature_cols)
    metadata_schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in input_df.dtypes[: len(metadata_cols)]
    )
    blocks_df = input_df.mapInArrow(encode_partition, BLOCK_SCHEMA).repartition(
        n_partitions
    )
    # Hide the partitioning via the RDD: Spark would run a union of known single-partition DataFrames as one task.
    blocks_df = (
        spark.createDataFrame(blocks_df.rdd, BLOCK_SCHEMA)
        if n_partitions == 1
        else blocks_df
    ).persist()
    try:
        blocks_df.count()
        yield BinnedExamples(blocks_df, n_partitions, bins, metadata_schema)
    finally:
        blocks_df.unpersist()
