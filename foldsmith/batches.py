"""Utilities for running NumPy code on the Arrow batches of a DataFrame."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldsmith.functions.scalar import ColumnOrName
from foldsmith.settings import BROADCAST_BYTES
from foldsmith.workspace import releasing_shuffles

# Maximum number of partial sums combined by a single task or the driver.
FAN_IN = 32
MAX_VALUES_PER_SLICE = 1 << 15
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Both the JVM and the Python worker hold several copies of a batch and retain those buffers for reuse.
    The setting is not restored, because results are evaluated lazily after an operator returns.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, BATCH_BYTES)


def to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length, non-null arrays to a matrix with one row per array."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(arrays), len(values) // max(len(arrays), 1))


def to_ragged(arrays: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a column of non-null arrays to flattened values and the offsets that delimit each array."""
    offsets = arrays.offsets.to_numpy()
    return arrays.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def from_ragged(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    return from_ragged(np.ravel(matrix), np.full(len(matrix), matrix.shape[1]))


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: ColumnOrName
) -> Column:
    """Apply `func` as an Arrow UDF. It must return an array of the same length as its inputs."""

    def apply(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return F.arrow_udf(apply, return_type)(*columns)


def apply_matrix_udf(
    func: Callable[[np.ndarray], np.ndarray], array_col: ColumnOrName
) -> Column:
    """Apply a matrix-to-matrix function, such as a fitted model, to an array column."""

    def apply(batch: pa.Array) -> pa.Array:
        return from_matrix(np.asarray(func(to_matrix(batch)), dtype=np.float64))

    return apply_arrow_udf(apply, "array<double>", array_col)


def sum_over_partitions(
    df: DataFrame, aggregate_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> np.ndarray:
    """Compute a fixed-size 1-D array per partition of a cached or materialized DataFrame and sum the arrays.

    Uses tree aggregation, so neither a task nor the driver receives more than `FAN_IN` arrays. They
    are summed in partition order to keep the result deterministic.
    """
    schema = "place long, total binary"

    def serialize_sum(index: int, total: np.ndarray) -> dict[str, list]:
        return {"place": [index], "total": [total.astype(np.float64).tobytes()]}

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            serialize_sum(TaskContext.get().partitionId(), aggregate_fn(batches))
        )

    def merge_partials(partials: pa.Table) -> pa.Table:
        return pa.table(
            serialize_sum(
                partials["place"][0].as_py() // FAN_IN, _concat_slice_totals(partials)
            )
        )

    partials_df, n_partials = (
        df.mapInArrow(aggregate_partition, schema),
        df.rdd.getNumPartitions(),
    )
    while n_partials > FAN_IN:
        partials_df = partials_df.groupBy(F.expr(f"place div {FAN_IN}")).applyInArrow(
            merge_partials, schema
        )
        n_partials = math.ceil(n_partials / FAN_IN)
    partials = [row.asDict() for row in partials_df.collect()]
    return (
        _concat_slice_totals(pa.Table.from_pylist(partials))
        if partials
        else aggregate_fn(iter(()))
    )


def sum_large_arrays(
    df: DataFrame,
    aggregate_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    length: int,
) -> np.ndarray:
    """Like `sum_over_partitions`, but for arrays so large that only a few fit in driver memory.

    If their total size exceeds the broadcast limit, executors sum them by slice and only the result is collected.
    """
    spark = df.sparkSession
    schema = "start long, place long, total binary"
    slice_size = MAX_VALUES_PER_SLICE
    if 8 * length * df.rdd.getNumPartitions() <= BROADCAST_BYTES.get(spark):
        return sum_over_partitions(df, aggregate_fn)

    def emit_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        partial_sum = np.asarray(aggregate_fn(batches), np.float64)
        for start in range(0, length, slice_size):
            slice_bytes = partial_sum[start : start + slice_size].tobytes()
            yield pa.record_batch(
                {"start": [start], "place": [partition_id], "total": [slice_bytes]}
            )

    def sum_slices(slices: pa.Table) -> pa.Table:
        return pa.table(
            {
                "start": slices["start"][:1],
                "place": [0],
                "total": [_concat_slice_totals(slices).tobytes()],
            }
        )

    total = np.empty(length)
    with releasing_shuffles(spark):
        for row in (
            df.mapInArrow(emit_slices, schema)
            .groupBy("start")
            .applyInArrow(sum_slices, schema)
            .collect()
        ):
            total[row.start : row.start + slice_size] = np.frombuffer(row.total)
    return total


def _concat_slice_totals(partials: pa.Table) -> np.ndarray:
    """Add the partial sums element-wise in `place` order, without copying their buffers."""
    order = np.argsort(partials["place"].to_numpy(), kind="stable").tolist()
    return sum(np.frombuffer(partials["total"][index].as_buffer()) for index in order)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a table of fitted values, that can be read without a Spark job."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)
