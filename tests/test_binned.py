"""Tests for per-task memory usage when scoring binned examples."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from foldsmith.models.binned import BinnedExamples, FeatureBins, ExampleBatch


def test_large_partition_is_scored_in_batches(spark):
    bins = FeatureBins([np.array([np.inf])] * 1000, np.zeros(1000, np.uint8))
    rows = pa.table({"id": np.arange(1000), "hash": np.arange(1000)})
    (block,) = ExampleBatch(
        bins, rows, np.zeros((1000, 1)), np.zeros((1000, 1000), np.uint8)
    ).blocks()
    blocks_df = spark.range(0, 100, 1, 1).select(
        F.lit(block["block"][0].as_py()).alias("block")
    )
    batch_sizes_df = BinnedExamples(blocks_df, 1, bins, "id long").scored(
        lambda batch: np.ones(len(batch.codes)),
        lambda batch, selected: np.full(len(selected), batch.codes.nbytes),
    )
    n_rows, max_batch_bytes = batch_sizes_df.agg(F.count("*"), F.max("score")).first()
    assert n_rows == 100_000
    assert max_batch_bytes < 35 << 20
