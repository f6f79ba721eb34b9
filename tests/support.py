"""Single-machine reference implementations and helpers for comparing Spark results against them."""

import contextlib
import io
import json
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from foldsmith.sources.schemas import SCHEMAS


def read_arrow_table(data_dir, name) -> pa.Table:
    """Read an input table from Parquet, replacing NaN with null."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    columns = [
        pc.if_else(pc.is_nan(col), None, col) if col.type == pa.float64() else col
        for col in table
    ]
    return pa.table(columns, names=table.column_names)


def read_pandas_df(data_dir, name) -> pd.DataFrame:
    return read_arrow_table(data_dir, name).to_pandas()


def run_sql(sql, data_dir) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            if name in sql:
                conn.register(name, read_arrow_table(data_dir, name))
        return conn.sql(sql).to_arrow_table()


def is_close(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_tables_equal(actual: pa.Table, expected: pa.Table):
    """Assert that column names, types and rows match, ignoring row order.

    The non-nested, non-double columns are used as sort keys and must uniquely identify each row.
    """

    def get_column_types(table):
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected)
    assert len(actual) == len(expected)
    key_fields = (
        field
        for field in actual.schema
        if field.type.num_fields == 0 and field.type != pa.float64()
    )
    sort_keys = [(field.name, "ascending") for field in key_fields]
    for row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        if row != expected_row:
            diff = {
                name: (row[name], expected_row[name])
                for name in row
                if not is_close(row[name], expected_row[name])
            }
            assert not diff, f"{diff} in {[row[name] for name, _ in sort_keys]}"


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean() + 1
    ) / 2


def fit_logistic_regression(features, labels):
    """Return the weights and intercept that minimise total log loss plus an L2 penalty of 0.5 * ||weights||^2."""
    design = np.column_stack([np.asarray(features, float), np.ones(len(features))])
    penalty = np.diag([1.0] * (design.shape[1] - 1) + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = (design.T * probs * (1 - probs)) @ design + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - np.asarray(labels)) + penalty @ weights
        )
    return weights[:-1], weights[-1]


def fit_predict_logistic(train_features, train_labels, features):
    weights, intercept = fit_logistic_regression(train_features, train_labels)
    return 1 / (1 + np.exp(-(np.asarray(features, float) @ weights + intercept)))


def read_csv_output(output_dir) -> pd.DataFrame:
    parts = [
        pd.read_csv(file, float_precision="round_trip")
        for file in sorted(Path(output_dir).glob("*.csv"))
    ]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def read_json_report(path):
    return json.loads(Path(path).read_text())


def get_physical_plan(df, mode="simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()
