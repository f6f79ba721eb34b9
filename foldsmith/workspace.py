"""Utilities for persisting intermediate results to shared storage, so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self
from urllib.parse import urlparse
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
)

from foldsmith.functions.sqltext import quoted
from foldsmith.settings import BROADCAST_BYTES
from foldsmith.sources.storage import locate

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PARQUET_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
OBSERVATION_WAIT_SECONDS = 5
# Assumed size of a map or MLlib vector, set high so that tables containing them aren't treated as small.
FALLBACK_SIZE_BYTES = 1 << 16

_folder_lock = threading.Lock()
_cleanup_lock = threading.Lock()
# Per-session stack of config values to restore, one per active `releasing_shuffles` context, oldest first.
_previous_cleanup_settings: WeakKeyDictionary[SparkSession, list[str]] = (
    WeakKeyDictionary()
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        current_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="foldsmith-")
        if (
            current_dir is None
            or urlparse(checkpoint_dir).path.rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/foldsmith/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate the lineage with a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame, with the row count and estimated size collected while writing it."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    def sample(self, target_rows: int) -> DataFrame:
        """Sample about `target_rows` rows, capped at twice that, for deciding how to partition work."""
        return self.rows.sample(
            min(1.0, target_rows / max(self.n_rows, 1)), seed=0
        ).limit(2 * target_rows)


def _variable_size_sql(expr: str, data_type: DataType) -> str | None:
    """Build SQL that estimates a value's size beyond its 8-byte slot. Return `None` for fixed-size types."""
    if isinstance(data_type, StringType | BinaryType):
        return f"(8L + coalesce(octet_length({expr}), 0))"
    if isinstance(data_type, StructType):
        return _struct_size_sql(f"{expr}.", data_type)
    if isinstance(data_type, ArrayType):
        element_size = _variable_size_sql("element", data_type.elementType)
        payload_size = (
            f"aggregate({expr}, 0L, (total, element) -> total + {element_size})"
            if element_size
            else "0"
        )
        return f"coalesce(16 + 8L * array_size({expr}) + {payload_size}, 0)"
    return (
        f"{FALLBACK_SIZE_BYTES}L"
        if isinstance(data_type, MapType | UserDefinedType)
        else None
    )


def _struct_size_sql(prefix: str, schema: StructType) -> str:
    field_sizes = (
        _variable_size_sql(prefix + quoted(field.name), field.dataType)
        for field in schema
    )
    return f"({' + '.join([f'{8 * (len(schema) + 1)}L', *filter(None, field_sizes)])})"


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's in-memory size: 8 bytes per value, plus variable-length data such as strings and arrays."""
    return F.expr(_struct_size_sql("", rows.schema))


def materialize_with_size(rows: DataFrame) -> MaterializedFrame:
    """Materialize `rows`, collecting the row count and estimated size in the same pass."""
    observation, metrics = Observation(), {}
    aggregates = F.count("*").alias("n_rows"), F.zeroifnull(
        F.sum(estimate_row_bytes(rows))
    ).alias("n_bytes")
    materialized_df = materialize(rows.observe(observation, *aggregates))
    # Observed metrics arrive over Spark's listener bus, which drops events under load. Waiting for a dropped
    # event would block forever, so time out and recompute the metrics from the checkpoint instead.
    metrics_thread = threading.Thread(
        target=lambda: metrics.update(observation.get), daemon=True
    )
    metrics_thread.start()
    metrics_thread.join(OBSERVATION_WAIT_SECONDS)
    return MaterializedFrame(
        materialized_df,
        **(metrics or materialized_df.agg(*aggregates).first().asDict()),
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join, and add a broadcast hint if its size is within the broadcast threshold."""
    frame = materialize_with_size(rows)
    return (
        F.broadcast(frame.rows)
        if frame.n_bytes <= BROADCAST_BYTES.get(rows.sparkSession)
        else frame.rows
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends, rather than on garbage collection."""
    with _cleanup_lock:
        _previous_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP_SETTING, "false")
        )
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(
                SHUFFLE_CLEANUP_SETTING, _previous_cleanup_settings[spark].pop()
            )


def write_once(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a large table to a new Parquet directory, clean up its shuffle files, and read it back."""
    spark = rows.sparkSession
    with releasing_shuffles(spark):
        rows.write.options(**PARQUET_COMPRESSION_OPTIONS).partitionBy(
            *partition_by
        ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class ScratchDirectory:
    """Context manager for a temporary directory under the checkpoint directory, deleted on exit.

    Materialize any result that is needed after the `with` block.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = new_checkpoint_path(spark, prefix)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        filesystem, hadoop_path = locate(self._spark, self._folder)
        filesystem.delete(hadoop_path, True)

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def table(self, name: str, rows: DataFrame) -> DataFrame:
        """Persist `rows` as Parquet. Unlike `materialize`, the result is compressed and supports column pruning."""
        return write_once(rows, self.path(name))


def ensure_min_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with few input splits across all cores, ahead of expensive per-row work.

    A DataFrame that already has more partitions than cores is returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() > parallelism
        else rows.repartition(parallelism, *keys)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for steps that cost far more than their input size suggests."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
