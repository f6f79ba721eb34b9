"""Store a corpus as numbered shards and reshard it with minimal data movement.

A manifest lists the Parquet files in each shard. Resharding solves a minimum-cost flow from the old
shard sizes to the new capacities and applies it in blocks. A block is a whole file if the file is small
relative to a shard, and otherwise a slice of the file, partitioned by text hash. Only files whose blocks
go to different shards are rewritten. Existing files are never modified or deleted, so the old manifest
remains valid.

Planning uses only metadata: one entry per file and `BLOCKS_PER_SHARD` entries per shard.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldsmith.batches import create_local_dataframe
from foldsmith.llm.documents import text_or_empty
from foldsmith.llm.flow import min_cost_flow
from foldsmith.settings import BROADCAST_BYTES
from foldsmith.sources import storage
from foldsmith.workspace import write_once

ROW_OVERHEAD_BYTES = 16
BLOCKS_PER_SHARD = 256
BYTES_PER_PLAN_ENTRY = 160
BLOCK_KEY_COLUMNS = ["file", "slice", "lane"]


@dataclass(frozen=True)
class ShardFile:
    folder: str
    name: str
    shard: int
    n_rows: int
    n_bytes: int


@dataclass(frozen=True)
class ShardedCorpus:
    """A corpus manifest. Its files store the document columns, `size` (text bytes plus 16) and `text_hash`."""

    spark: SparkSession
    schema: StructType
    n_shards: int
    files: Sequence[ShardFile]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> ShardedCorpus:
        manifest = json.loads(storage.read_bytes(spark, f"{folder}/manifest.json"))
        files = [ShardFile(*fields) for fields in manifest["files"]]
        return cls(
            spark, StructType.fromJson(manifest["schema"]), manifest["n_shards"], files
        )

    def save(self, folder: str) -> ShardedCorpus:
        manifest = {
            "schema": self.schema.jsonValue(),
            "n_shards": self.n_shards,
            "files": list(map(astuple, self.files)),
        }
        storage.write_bytes(
            self.spark, f"{folder}/manifest.json", json.dumps(manifest).encode()
        )
        return self

    def sizes(self) -> np.ndarray:
        sizes = np.zeros(self.n_shards, np.int64)
        for file in self.files:
            sizes[file.shard] += file.n_bytes
        return sizes

    def even_capacities(self, n_shards: int) -> list[int]:
        return [-(-int(self.sizes().sum()) // n_shards)] * n_shards

    def rows(self) -> DataFrame:
        """Return all documents with their `shard` and `slot`, without a shuffle or sort.

        `slot` is a contiguous, zero-based row index within the shard.
        """
        next_slot, file_offsets = [0] * self.n_shards, []
        for file in self.files:
            file_offsets.append((file.name, file.shard, next_slot[file.shard]))
            next_slot[file.shard] += file.n_rows
        joined_df = self._scan(self.files).join(
            self._plan(file_offsets, "file string, shard int, first_slot long"), "file"
        )
        return joined_df.select(
            "row.*", "shard", (F.col("first_slot") + F.col("position")).alias("slot")
        )

    def _scan(self, files: Sequence[ShardFile]) -> DataFrame:
        return _with_file_positions(
            self.spark.read.schema(self.schema).parquet(
                *(f"{file.folder}/{file.name}" for file in files)
            )
        )

    def _plan(self, entries: Sequence[Sequence], schema: str) -> DataFrame:
        lookup_df = create_local_dataframe(self.spark, entries, schema)
        return (
            F.broadcast(lookup_df)
            if len(entries) * BYTES_PER_PLAN_ENTRY <= BROADCAST_BYTES.get(self.spark)
            else lookup_df
        )


@dataclass(frozen=True)
class ReshardResult:
    """The new corpus, the bytes transferred from each old shard to each new shard, and the files that were split."""

    corpus: ShardedCorpus
    transfers: np.ndarray
    rewritten: Sequence[ShardFile]

    @property
    def moved_bytes(self) -> int:
        return int(self.transfers.sum() - self.transfers.trace())


def write_shards(docs: DataFrame, n_shards: int, folder: str) -> ShardedCorpus:
    """Write documents to a new folder, partitioned by text hash so that identical texts share a shard.

    Every row is written regardless of its id. Null text counts as zero bytes, and empty input produces
    empty shards. Existing `size`, `text_hash`, `shard` and `slot` columns are replaced.
    """
    size = F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES
    text_hash = F.xxhash64(text_or_empty())
    shard = F.pmod(text_hash, F.lit(n_shards)).cast("int")
    sharded_df = docs.drop("slot").withColumns(
        {"size": size, "text_hash": text_hash, "shard": shard}
    )
    files = _write_files(sharded_df.hint("rebalance", "shard"), folder)
    return ShardedCorpus(
        docs.sparkSession, sharded_df.drop("shard").schema, n_shards, files
    ).save(folder)


def reshard(
    corpus: ShardedCorpus,
    capacities: Sequence[int],
    folder: str,
    costs: np.ndarray | None = None,
) -> ReshardResult:
    """Redistribute a corpus into shards with the given byte capacities, writing changes to a new folder.

    `costs[i, j]` is the integer cost of moving one byte from old shard i to new shard j. It defaults to 0
    if i == j and 1 otherwise. Blocks are indivisible, so a shard may exceed its capacity by less than one
    block. Identical texts in a file stay colocated unless they would fill half of the smallest shard.
    """
    costs = 1 - np.eye(corpus.n_shards, len(capacities)) if costs is None else costs
    flow = min_cost_flow(corpus.sizes(), np.asarray(capacities), costs)
    layout = _BlockLayout.cut(corpus, min(filter(None, capacities), default=1))
    targets = _assign_blocks_to_shards(layout, flow, capacities)

    transfers = np.zeros_like(flow)
    targets_by_file = defaultdict(set)
    for block, target in zip(layout.measured, targets):
        transfers[block.shard, target] += block.n_bytes
        targets_by_file[block.file].add(target)
    split_files = [file for file in corpus.files if len(targets_by_file[file.name]) > 1]
    reused_files = [
        file for file in corpus.files if len(targets_by_file[file.name]) == 1
    ]
    files = [
        replace(file, shard=targets_by_file[file.name].pop()) for file in reused_files
    ]
    if split_files:
        entries = [
            (block.file, block.slice, block.lane, target)
            for block, target in zip(layout.measured, targets)
        ]
        targets_df = corpus._plan(
            entries, "file string, slice long, lane long, target int"
        )
        files += _write_files(
            layout.rows(split_files)
            .join(targets_df, BLOCK_KEY_COLUMNS)
            .selectExpr("row.*", "target AS shard"),
            folder,
        )
    return ReshardResult(
        replace(corpus, n_shards=len(capacities), files=files).save(folder),
        transfers,
        split_files,
    )


def _with_file_positions(scan_df: DataFrame) -> DataFrame:
    """Return each record as a `row` struct with its source `file` and its `position` in that file."""
    metadata = scan_df.metadataColumn("_metadata")
    file_name = F.substring_index(metadata["file_path"], "/", -2)
    return scan_df.select(
        F.struct("*").alias("row"),
        file_name.alias("file"),
        metadata["row_index"].alias("position"),
    )


def _write_files(df: DataFrame, folder: str) -> list[ShardFile]:
    written_df = _with_file_positions(write_once(df, f"{folder}/files", "shard"))
    stats_df = written_df.groupBy("file", "row.shard").agg(
        F.count("*"), F.sum("row.size")
    )
    return [ShardFile(f"{folder}/files", *row) for row in sorted(stats_df.collect())]


@dataclass(frozen=True)
class _BlockLayout:
    """Files partitioned into slices by text hash, with oversized slices salted by row position (`lane`)."""

    corpus: ShardedCorpus
    block_bytes: int
    oversized: Sequence[Row] = ()
    measured: Sequence[Row] = ()

    @classmethod
    def cut(cls, corpus: ShardedCorpus, min_capacity: int) -> _BlockLayout:
        layout = cls(corpus, math.ceil(min_capacity / BLOCKS_PER_SHARD))._measure()
        oversized = [
            block
            for block in layout.measured
            if block.n_rows > 1 and 2 * block.n_bytes > min_capacity
        ]
        return replace(layout, oversized=oversized)._measure() if oversized else layout

    def rows(self, files: Sequence[ShardFile]) -> DataFrame:
        def count_splits(file_or_block: ShardFile | Row) -> int:
            return math.ceil(file_or_block.n_bytes / self.block_bytes)

        slice_counts = [(file.name, file.shard, count_splits(file)) for file in files]
        salt_counts = [
            (block.file, block.slice, count_splits(block)) for block in self.oversized
        ]
        return (
            self.corpus._scan(files)
            .join(
                self.corpus._plan(
                    slice_counts, "file string, shard int, n_slices long"
                ),
                "file",
            )
            .withColumn(
                "slice",
                F.pmod(
                    F.xxhash64("row.text_hash", F.lit(self.block_bytes)), "n_slices"
                ),
            )
            .join(
                self.corpus._plan(salt_counts, "file string, slice long, n_lanes long"),
                ["file", "slice"],
                "left",
            )
            .withColumn("lane", F.zeroifnull(F.pmod(F.xxhash64("position"), "n_lanes")))
        )

    def _measure(self) -> _BlockLayout:
        by_block = self.rows(self.corpus.files).groupBy(*BLOCK_KEY_COLUMNS, "shard")
        stats_df = by_block.agg(
            F.count("*").alias("n_rows"), F.sum("row.size").alias("n_bytes")
        )
        return replace(self, measured=stats_df.collect())


def _assign_blocks_to_shards(
    layout: _BlockLayout, flow: np.ndarray, capacities: Sequence[int]
) -> list[int]:
    """Return each block's target shard, assigning the largest first so that smaller blocks can balance the load."""
    remaining_flow = flow.copy()
    free_bytes = np.array(capacities, np.int64)
    targets = {}
    for block in sorted(
        layout.measured,
        key=lambda block: (-block.n_bytes, block.shard, block.slice, block.lane),
    ):
        quota = np.minimum(remaining_flow[block.shard], free_bytes)
        shard_exists = block.shard < len(free_bytes)
        if shard_exists and quota[block.shard] >= block.n_bytes:
            target = block.shard
        elif quota.max() >= block.n_bytes:
            target = quota.argmax()
        else:
            target = (
                block.shard
                if shard_exists and free_bytes[block.shard] >= block.n_bytes
                else free_bytes.argmax()
            )
        remaining_flow[block.shard, target] -= block.n_bytes
        free_bytes[target] -= block.n_bytes
        targets[block] = int(target)
    return [targets[block] for block in layout.measured]
