"""I/O helpers for small files, such as reports and fitted models, on any Hadoop-compatible file system."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`, using the session's credentials."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> tuple[str, str, str]:
    """Return the scheme, authority and absolute path that Spark resolves `path` to."""
    filesystem, hadoop_path = locate(spark, path)
    uri = filesystem.makeQualified(hadoop_path).toUri()
    return uri.getScheme(), uri.getAuthority() or "", uri.getPath()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = locate(spark, path)
    return filesystem.exists(hadoop_path)


def get_path_fingerprint(spark: SparkSession, path: str) -> tuple:
    """Return a metadata-only fingerprint for detecting when a file or directory has been replaced."""
    filesystem, hadoop_path = locate(spark, path)
    status = filesystem.getFileStatus(hadoop_path)
    summary = filesystem.getContentSummary(hadoop_path)
    # Use the modification time for files only, since object stores report synthetic times for directories.
    return (
        path,
        summary.getFileCount(),
        summary.getLength(),
        status.isFile() and status.getModificationTime(),
    )


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a small directory's immediate children, or an empty list if it doesn't exist."""
    filesystem, hadoop_path = locate(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in filesystem.listStatus(hadoop_path)]


def read_bytes(spark: SparkSession, path: str) -> bytes:
    filesystem, hadoop_path = locate(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a file. Not atomic: write a marker afterwards if readers must know it is complete."""
    filesystem, hadoop_path = locate(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file by renaming a temporary one, so readers never see a partial write."""
    temp_path = f"{path}.draft"
    write_bytes(spark, temp_path, content)
    filesystem, hadoop_path = locate(spark, path)
    if not filesystem.rename(locate(spark, temp_path)[1], hadoop_path):
        raise OSError(f"Could not create {path}")
