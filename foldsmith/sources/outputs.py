"""Output paths and writers for a job's tables, submission files, models and reports."""

from __future__ import annotations

import csv
import io
import json
import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.sources import storage
from foldsmith.sources.delimited import csv_writer
from foldsmith.workspace import new_checkpoint_path

log = logging.getLogger("foldsmith")


class JobOutput:
    """A job's output directory, `<output_dir>/<job>`. Rerunning the job overwrites each of its outputs.

    If `output_dir` is omitted, a unique path under the session's checkpoint directory is used.
    """

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None = None):
        self.spark = spark
        self.job = job
        self.folder = (
            f"{output_dir}/{job}" if output_dir else new_checkpoint_path(spark, job)
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def part(self, name: str) -> JobOutput:
        """Return a `JobOutput` in a subdirectory for one step of this job."""
        return JobOutput(self.spark, name, self.folder)

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `<name>.parquet` in the same layout as the input tables, and read it back."""
        path = self.path(f"{name}.parquet")
        # Rebalancing keeps the file count per partition low while still splitting oversized partitions.
        rebalanced_df = df.hint("rebalance", *partition_by) if partition_by else df
        rebalanced_df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_csv(self, name: str, df: DataFrame, header: Mapping[str, str]) -> str:
        """Write a directory of CSV files and return its path. `header` maps columns to their output names."""
        renamed_df = df.select(
            *(F.col(column).alias(alias) for column, alias in header.items())
        )
        csv_writer(renamed_df).mode("overwrite").save(self.path(name))
        return self.path(name)

    def write_listing(
        self, name: str, header: Sequence[str], rows: Iterable[Sequence]
    ) -> None:
        """Write a small, ordered list of rows, such as one per feature, to a single `<name>.csv` file."""
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerows([header, *rows])
        storage.write_bytes(
            self.spark, self.path(f"{name}.csv"), buffer.getvalue().encode()
        )

    def report(self, name: str, metrics: Any) -> None:
        """Log `metrics` and save them to `<name>.json`."""
        log.info("%s %s: %s", self.job, name, metrics)
        storage.write_bytes(
            self.spark,
            self.path(f"{name}.json"),
            json.dumps(metrics, indent=1).encode(),
        )

    def is_finished(self, step: str, settings: Any) -> bool:
        """Return whether a previous run completed the step with the same settings."""
        marker = self.path(f"{step}.finished")
        return storage.exists(self.spark, marker) and storage.read_bytes(
            self.spark, marker
        ) == _serialize_settings(settings)

    @contextmanager
    def step(self, step: str, settings: Any) -> Iterator[None]:
        """Invalidate the step's completion marker on entry, and write it when the block succeeds."""
        marker = self.path(f"{step}.finished")
        if storage.exists(self.spark, marker):
            storage.write_bytes(self.spark, marker, b"")
        yield
        storage.write_bytes(self.spark, marker, _serialize_settings(settings))


def _serialize_settings(settings: Any) -> bytes:
    return repr(settings).encode()
