"""Distributed listing and reading of large file collections.

Spark's `binaryFile` source holds the entire listing on the driver, and skips empty files and names
that start with `_` or `.`. These readers have neither limitation.
"""

from __future__ import annotations

import posixpath
import shutil
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.batches import apply_arrow_udf, create_local_dataframe
from foldsmith.functions.scalar import ColumnOrName
from foldsmith.operators.reshaping import union_all
from foldsmith.sources.storage import qualify_path
from foldsmith.workspace import materialize, get_shuffle_partitions

CONTENT_BYTES_PER_BATCH = 32 << 20
NAMES_PER_BATCH = 10_000


class Folder:
    """A serializable handle to a directory on shared storage. Paths within it are relative and slash-separated."""

    def __init__(self, spark: SparkSession, path: str):
        self.scheme, self.authority, self.root = qualify_path(spark, path)

    def connect(self) -> fs.FileSystem:
        """Return a PyArrow file system rooted at this directory."""
        scheme = "s3" if self.scheme == "s3a" else self.scheme
        filesystem, base_path = fs.FileSystem.from_uri(f"{scheme}://{self.authority}/")
        return fs.SubTreeFileSystem(base_path.rstrip("/") + self.root, filesystem)


def inside_folder(path: str) -> str:
    """Normalize a path from a manifest or archive, rejecting absolute paths and path traversal."""
    normalized = posixpath.normpath(path)
    if posixpath.isabs(normalized) or normalized.split("/")[0] == "..":
        raise ValueError(f"{path!r} points outside its folder")
    return normalized


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list each file's relative `file_path` and `n_bytes`, using one Spark job per directory level.

    Listing a directory is sequential, so each is handled by a single task. For a very large flat directory,
    take the file names from a manifest or archive instead, if one is available.
    """
    folder = Folder(spark, root)

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = folder.connect()
        for batch in batches:
            for directory in batch["file_path"].to_pylist():
                listing = filesystem.get_file_info(
                    fs.FileSelector(directory, allow_not_found=True)
                )
                for entries in batched(listing, NAMES_PER_BATCH):
                    sizes = pa.array([entry.size for entry in entries], pa.int64())
                    yield pa.record_batch(
                        {
                            "file_path": [entry.path for entry in entries],
                            "n_bytes": sizes,
                        }
                    )

    dirs_df = create_local_dataframe(spark, [("",)], "file_path string")
    file_dfs = []
    while not file_dfs or not dirs_df.isEmpty():
        repartitioned_df = (
            dirs_df.repartition(get_shuffle_partitions(spark), "file_path")
            if file_dfs
            else dirs_df
        )
        entries_df = materialize(
            repartitioned_df.mapInArrow(
                list_directories, "file_path string, n_bytes long"
            )
        )
        file_dfs.append(entries_df.filter("n_bytes IS NOT NULL"))
        dirs_df = entries_df.filter("n_bytes IS NULL").select("file_path")
    return union_all(file_dfs)


def with_file_content(df: DataFrame, root: str, path: str = "file_path") -> DataFrame:
    """Add a `content` column with the bytes of the file in the `path` column, or null if the file is missing."""
    folder = Folder(df.sparkSession, root)

    def read_file(filesystem: fs.FileSystem, file_path: str | None) -> bytes | None:
        if file_path is None:
            return None
        try:
            with filesystem.open_input_file(inside_folder(file_path)) as file:
                return file.read()
        except FileNotFoundError:
            return None

    def load_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = folder.connect()
        for batch in batches:
            contents, n_bytes = [], 0
            for n_read, file_path in enumerate(batch[path].to_pylist(), start=1):
                contents.append(read_file(filesystem, file_path))
                n_bytes += len(contents[-1] or b"")
                if n_bytes >= CONTENT_BYTES_PER_BATCH or n_read == len(batch):
                    chunk = batch.slice(n_read - len(contents), len(contents))
                    yield chunk.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, n_bytes = [], 0

    # The rows are much smaller than the files they reference, so Spark would choose far too few partitions.
    repartitioned_df = df.repartition(
        get_shuffle_partitions(df.sparkSession), F.col(path)
    )
    return repartitioned_df.mapInArrow(
        load_contents, f"{df.schema.toDDL()}, content binary"
    )


def copy_files(df: DataFrame, source_root: str, target_root: str) -> dict[str, int]:
    """Copy each row's relative `source` path to `target` and return `copied`, `present` and `missing` counts.

    Targets that already match their source's size are skipped, so reruns and task retries copy only
    the remaining files.
    """
    source_dir = Folder(df.sparkSession, source_root)
    target_dir = Folder(df.sparkSession, target_root)

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source_fs = source_dir.connect()
        target_fs = target_dir.connect()

        def copy_file(source: str, target: str) -> str:
            if (size := source_fs.get_file_info(source).size) is None:
                return "missing"
            if target_fs.get_file_info(target).size == size:
                return "present"
            target_fs.create_dir(posixpath.dirname(target) or ".")
            with source_fs.open_input_file(source) as src, target_fs.open_output_stream(
                target, None
            ) as dst:
                shutil.copyfileobj(src, dst)
            return "copied"

        for batch in batches:
            paths = (
                map(inside_folder, batch[name].to_pylist())
                for name in ("source", "target")
            )
            yield pa.record_batch({"outcome": list(map(copy_file, *paths))})

    repartitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), "target")
    return dict(
        repartitioned_df.mapInArrow(copy_partition, "outcome string")
        .groupBy("outcome")
        .count()
        .collect()
    )


def read_labelled_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read each file's `file_path` and `content`, with its parent directory name as `label` (null at the root)."""
    label = F.try_element_at(F.split("file_path", "/"), F.lit(-2))
    return with_file_content(
        list_files(spark, root).select("file_path", label.alias("label")), root
    )


def byte_sum(content: ColumnOrName) -> Column:
    """Sum a file's bytes to get a checksum that can be compared against its decoded values."""

    def sum_bytes(files: pa.Array) -> pa.Array:
        sums = [
            np.frombuffer(file.as_buffer(), np.uint8).sum() if file.is_valid else None
            for file in files
        ]
        return pa.array(sums, pa.int64())

    return apply_arrow_udf(sum_bytes, "long", content)
