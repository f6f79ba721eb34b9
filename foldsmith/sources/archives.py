"""Distributed extraction of zip archives on the executors."""

from __future__ import annotations

import posixpath
import shutil
import struct
import zipfile
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from foldsmith.sources.files import NAMES_PER_BATCH, Folder, inside_folder, list_files
from foldsmith.workspace import materialize, get_shuffle_partitions

# Member metadata from the zip central directory, named after the `zipfile.ZipInfo` attributes.
MEMBER_FIELDS = ("header_offset", "compress_type", "compress_size", "file_size", "CRC")
# The zip local file header, which ends with the lengths of the file name and extra field that follow it.
LOCAL_HEADER_FORMAT = "<26xHH"
BYTES_PER_BATCH = 16 << 20
MEMBERS_PER_BATCH = 256


def extract_archives(
    spark: SparkSession, archive_root: str, target_root: str
) -> DataFrame:
    """Extract every `.zip` under `archive_root` into `target_root`.

    Returns each member's `file_path` and whether it was `extracted` by this run.

    Each archive's central directory is read once, and its members are distributed across tasks in
    small contiguous batches. Members whose target file already has the expected size are skipped, and
    partially written files are overwritten, so restarts and task retries are idempotent.
    """
    source = Folder(spark, archive_root)
    target = Folder(spark, target_root)

    def list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source_fs = source.connect()
        for archive_path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            with source_fs.open_input_file(archive_path) as file, zipfile.ZipFile(
                file
            ) as archive:
                members = (
                    _get_member_metadata(archive_path, *entry)
                    for entry in enumerate(archive.infolist())
                    if not entry[1].is_dir()
                )
                yield from (
                    pa.RecordBatch.from_pylist(list(chunk))
                    for chunk in batched(members, NAMES_PER_BATCH)
                )

    def extract_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source_fs = source.connect()
        target_fs = target.connect()
        for batch in batches:
            paths, sizes = (
                batch["file_path"].to_pylist(),
                batch["file_size"].to_pylist(),
            )
            for parent in {posixpath.dirname(path) for path in paths}:
                target_fs.create_dir(parent or ".")
            needs_extraction = [
                file_info.size != size
                for file_info, size in zip(target_fs.get_file_info(paths), sizes)
            ]
            for archive_path, members in groupby(
                batch.filter(needs_extraction).to_pylist(), itemgetter("archive")
            ):
                with source_fs.open_input_file(archive_path) as archive:
                    for member in members:
                        with target_fs.open_output_stream(
                            member["file_path"], compression=None
                        ) as file:
                            shutil.copyfileobj(_open_member(archive, member), file)
            yield pa.record_batch({"file_path": paths, "extracted": needs_extraction})

    n_partitions = get_shuffle_partitions(spark)
    archives_df = (
        list_files(spark, archive_root)
        .filter("endswith(file_path, '.zip')")
        .repartition(n_partitions, "file_path")
    )
    schema = ", ".join(
        [
            "archive string",
            "file_path string",
            "run long",
            *(f"{name} long" for name in MEMBER_FIELDS),
        ]
    )
    members_df = archives_df.mapInArrow(list_members, schema).repartition(
        n_partitions, "archive", "run"
    )
    sorted_df = members_df.sortWithinPartitions("archive", "header_offset")
    return materialize(
        sorted_df.mapInArrow(extract_members, "file_path string, extracted boolean")
    )


def _get_member_metadata(
    archive_path: str, member_index: int, member: zipfile.ZipInfo
) -> dict:
    batch_id = (
        member_index // MEMBERS_PER_BATCH + member.header_offset // BYTES_PER_BATCH
    )
    metadata = {
        "archive": archive_path,
        "file_path": inside_folder(member.filename),
        "run": batch_id,
    }
    return metadata | {name: getattr(member, name) for name in MEMBER_FIELDS}


def _open_member(archive: pa.NativeFile, metadata: dict) -> zipfile.ZipExtFile:
    member = zipfile.ZipInfo(metadata["file_path"])
    for name in MEMBER_FIELDS:
        setattr(member, name, metadata[name])
    header = archive.read_at(struct.calcsize(LOCAL_HEADER_FORMAT), member.header_offset)
    archive.seek(
        member.header_offset
        + len(header)
        + sum(struct.unpack(LOCAL_HEADER_FORMAT, header))
    )
    return zipfile.ZipExtFile(archive, "r", member)
