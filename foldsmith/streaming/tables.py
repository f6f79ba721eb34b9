"""A Parquet table that supports upserts from micro-batches."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from foldsmith.batches import create_local_dataframe
from foldsmith.operators.joins import Lookup, semi_join_lookup
from foldsmith.sources import storage
from foldsmith.sources.outputs import JobOutput
from foldsmith.workspace import materialize


def run_available_now(writer: DataStreamWriter, output: JobOutput) -> None:
    """Process all available input, resuming from the checkpoint in `output`, then stop."""
    writer.option("checkpointLocation", output.path("progress")).trigger(
        availableNow=True
    ).start().awaitTermination()


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with changes partitioned by batch and bucket. Reads return the latest row per key.

    Rows are bucketed by a hash of the first key column. Each batch writes only its changes and reads only the
    buckets containing its keys. A bucket that would span more than `compact_every` directories is compacted,
    but only a few buckets are compacted per batch to avoid rewriting the whole table. Superseded directories
    are no longer read and can be left to the storage retention policy.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    n_buckets: int = 16
    compact_every: int = 16

    def read(self, before: int | None = None, among: Lookup | None = None) -> DataFrame:
        """Read the latest committed snapshot, or the last one `before` the given batch ID.

        If `among` is given, only matching rows are returned, and the rest are filtered out before any shuffle.
        """
        manifest = self._logs(before)
        if among and any(manifest):
            return self._newest(
                manifest,
                (
                    row[0]
                    for row in among.rows.select(self._bucket()).distinct().collect()
                ),
                among,
            )
        return self._newest(manifest, range(self.n_buckets))

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Write and commit a batch's inserts and updates. Replaying a committed batch leaves the table unchanged."""
        if storage.exists(self.spark, self._marker(batch_id)):
            # A stateful query commits its state only once the batch is fully evaluated, so force a no-op write.
            updates_df.write.format("noop").mode("append").save()
            return
        manifest = self._logs(batch_id)
        candidates = sorted(
            range(self.n_buckets), key=lambda bucket: -len(manifest[bucket])
        )
        max_compactions = math.ceil(self.n_buckets / self.compact_every)
        if to_compact := [
            bucket
            for bucket in candidates[:max_compactions]
            if len(manifest[bucket]) >= self.compact_every
        ]:
            updates_df = materialize(updates_df)
            updates_df = updates_df.unionByName(
                self._newest(manifest, to_compact).join(
                    updates_df, list(self.keys), "left_anti"
                )
            )
        bucketed_df = updates_df.withColumn("bucket", self._bucket())
        rebalanced_df = (
            bucketed_df.hint("rebalance", "bucket")
            if self.n_buckets > 1
            else bucketed_df
        )
        rebalanced_df.write.mode("overwrite").partitionBy("bucket").parquet(
            self._path(batch_id)
        )
        for bucket in self._numbers(self._path(batch_id), "bucket="):
            manifest[bucket] = (
                [batch_id] if bucket in to_compact else [*manifest[bucket], batch_id]
            )
        storage.write_atomically(
            self.spark, self._marker(batch_id), json.dumps(manifest).encode()
        )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(self.n_buckets))

    def _logs(self, before: int | None) -> list[list[int]]:
        """Load the manifest (batch IDs per bucket) from the latest commit, or the last one `before` a batch ID."""
        for batch_id in sorted(self._numbers(self.folder, "batch="), reverse=True):
            if (before is None or batch_id < before) and storage.exists(
                self.spark, self._marker(batch_id)
            ):
                manifest = json.loads(
                    storage.read_bytes(self.spark, self._marker(batch_id))
                )
                if len(manifest) != self.n_buckets:
                    raise ValueError(
                        f"{self.folder} was written with {len(manifest)} buckets"
                    )
                return manifest
        return [[] for _ in range(self.n_buckets)]

    def _newest(
        self,
        manifest: list[list[int]],
        buckets: Iterable[int],
        among: Lookup | None = None,
    ) -> DataFrame:
        paths = [
            f"{self._path(batch_id)}/bucket={bucket}"
            for bucket in buckets
            for batch_id in manifest[bucket]
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(
            f"{self.schema}, batch long, bucket long"
        ).option("basePath", self.folder)
        versions = reader.parquet(*paths).drop("bucket")
        versions, columns = (
            semi_join_lookup(versions, among) if among else versions
        ), versions.drop("batch").columns
        if max(map(len, manifest)) > 1:
            latest_values = (
                F.max_by(name, "batch").alias(name)
                for name in versions.columns
                if name not in self.keys
            )
            versions = versions.groupBy(*self.keys).agg(*latest_values)
        return versions.select(*columns)

    def _numbers(self, directory: str, prefix: str) -> list[int]:
        names = storage.list_child_names(self.spark, directory)
        return [
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        ]

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch={batch_id}"

    def _marker(self, batch_id: int) -> str:
        return f"{self._path(batch_id)}/_COMPLETE"
