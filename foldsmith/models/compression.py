"""A linear autoencoder fitted with PCA, the closed-form optimum for squared reconstruction error."""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from foldsmith.batches import (
    from_matrix,
    apply_arrow_udf,
    sum_over_partitions,
    to_matrix,
)
from foldsmith.functions.scalar import ColumnOrName

# The width x width covariance matrix must fit in a single task's memory.
MAX_WIDTH = 4096
# Round the codes, because the last digits of a matrix product depend on a row's position in its batch.
CODE_DECIMALS = 9


@dataclass(frozen=True)
class Autoencoder:
    """Encodes `values / scale - mean` with `basis`, and decodes with its transpose."""

    mean: np.ndarray
    basis: np.ndarray
    scale: float

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, width: int, code_size: int, scale: float = 1.0
    ) -> Autoencoder:
        """Fit on a column of arrays of length `width` in a single pass."""
        if not code_size <= width <= MAX_WIDTH:
            raise ValueError(
                f"The width must lie between the code size and {MAX_WIDTH}, not at {width}"
            )

        def compute_moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            gram_matrix = np.zeros((width + 1, width + 1))
            for batch in batches:
                values = np.hstack([to_matrix(batch[column]), np.ones((len(batch), 1))])
                gram_matrix += values.T @ values
            return gram_matrix.ravel()

        moments = sum_over_partitions(df.select(column), compute_moments).reshape(
            width + 1, width + 1
        )
        if not moments[-1, -1]:
            raise ValueError("There are no rows to learn from")
        moments /= moments[-1, -1]
        mean = moments[-1, :-1]
        _, eigenvectors = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
        return cls(mean / scale, eigenvectors[:, ::-1][:, :code_size].copy(), scale)

    def encode(self, values: np.ndarray) -> np.ndarray:
        return np.round((values / self.scale - self.mean) @ self.basis, CODE_DECIMALS)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Reconstruct the scaled values from their codes."""
        return codes @ self.basis.T + self.mean

    def round_trip(self, column: ColumnOrName) -> Column:
        """Return a struct of each array's `code`, reconstruction `mse`, and `baseline_mse` from predicting the mean."""

        def encode_and_evaluate(batch: pa.Array) -> pa.Array:
            values = to_matrix(batch)
            codes = self.encode(values)
            errors = [
                ((values / self.scale - estimate) ** 2).mean(axis=1)
                for estimate in (self.decode(codes), self.mean)
            ]
            return pa.StructArray.from_arrays(
                [from_matrix(codes), *errors], ["code", "mse", "baseline_mse"]
            )

        return apply_arrow_udf(
            encode_and_evaluate,
            "struct<code: array<double>, mse: double, baseline_mse: double>",
            column,
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **asdict(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> Autoencoder:
        arrays = np.load(io.BytesIO(content))
        return cls(arrays["mean"], arrays["basis"], float(arrays["scale"]))
