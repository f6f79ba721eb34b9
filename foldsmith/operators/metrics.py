"""Exact model evaluation metrics, optionally grouped by columns such as model or fold."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldsmith.batches import apply_arrow_udf, to_matrix, to_ragged
from foldsmith.functions.scalar import ColumnOrName, as_column
from foldsmith.operators.ordering import SAMPLES_PER_RANGE, with_running_totals
from foldsmith.settings import ROWS_PER_RANGE
from foldsmith.workspace import (
    MaterializedFrame,
    get_shuffle_partitions,
    ensure_min_parallelism,
    materialize_with_size,
)

OVERALL_GROUP = -1
PROBABILITY_FLOOR = 1e-7

# One record per distinct score in a batch, with its positive and negative label counts.
SCORE_COUNTS_DTYPE = np.dtype(
    [("score", "f8"), ("positives", "i4"), ("negatives", "i4")]
)
# Number of packed score-count records a range can hold for the memory and time cost of one regular row.
SCORE_COUNTS_PER_ROW = 10
RANGES_AT_ONCE = 1 << 16
BATCHES_PER_AGGREGATION = 200
SCORES_PER_TASK = 250_000

# Maps an input matrix to one score per row.
Scorer = Callable[[np.ndarray], np.ndarray]


def with_overall_group(rows: DataFrame, group: str) -> DataFrame:
    """Emit every row twice: once with its own numeric group ID and once with `OVERALL_GROUP`."""
    return rows.withColumn(group, F.explode(F.array(group, F.lit(OVERALL_GROUP))))


def accuracy(label: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return an aggregate for the fraction of correct predictions, ignoring null labels and predictions."""
    return F.avg((as_column(label) == as_column(predicted)).cast("int"))


def top_k_accuracy(label: ColumnOrName, best_labels: ColumnOrName) -> Column:
    """Return an aggregate for the fraction of labelled rows whose label is in `best_labels`."""
    return F.avg(F.array_contains(best_labels, as_column(label)).cast("int"))


def to_percent(share: Column) -> Column:
    return F.round(share * 100, 2)


def rmsle(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return an aggregate for the root mean squared error on the `ln(1 + x)` scale."""
    return F.sqrt(F.avg(F.pow(F.log1p(predicted) - F.log1p(actual), 2.0)))


def roc_auc(
    rows: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_positive`, `n_negative` and the exact `auc` per group, counting tied pairs as 0.5.

    Rows without a label or a score are skipped, and `auc` is null unless both classes are present.
    """
    counts = (
        rows.dropna(subset=[label, score])
        .groupBy(*by, score)
        .agg(
            F.count_if(F.col(label) == 1).alias("positives"),
            F.count_if(F.col(label) == 0).alias("negatives"),
        )
    )
    concordant_pairs = "sum(positives * (negatives_before + negatives / 2))"
    return (
        with_running_totals(counts, [score], "negatives", by)
        .groupBy(*by)
        .agg(
            F.expr("sum(positives) AS n_positive"),
            F.expr("sum(negatives) AS n_negative"),
            F.expr(
                f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives)) AS auc"
            ),
        )
    )


def auc_per_candidate(
    rows: DataFrame, label: str, inputs: Column, scorers: Sequence[Scorer]
) -> list[float | None]:
    """Compute the exact AUC of many candidate scorers, such as model blends, on the same rows.

    To avoid shuffling one record per row and candidate, each task sorts and pre-aggregates its scores
    into packed slices, one per candidate and score range. The slices of each range are merged after
    the shuffle. Ranges have a bounded size, so candidates are evaluated in batches on large tables.
    """
    materialized = materialize_with_size(
        rows.dropna(subset=label).select(
            F.col(label).alias("label"), inputs.alias("inputs")
        )
    )
    n_ranges = math.ceil(
        materialized.n_rows
        / (SCORE_COUNTS_PER_ROW * ROWS_PER_RANGE.get(rows.sparkSession))
    )
    sample = (
        to_matrix(materialized.sample(n_ranges * SAMPLES_PER_RANGE).toArrow()["inputs"])
        if n_ranges > 1
        else None
    )
    scorer_batches = batched(scorers, math.ceil(RANGES_AT_ONCE / max(n_ranges, 1)))
    return [
        auc
        for batch in scorer_batches
        for auc in _compute_aucs(materialized, batch, sample)
    ]


def _compute_aucs(
    frame: MaterializedFrame, scorers: Sequence[Scorer], sample: np.ndarray | None
) -> list[float | None]:
    bounds = [
        (
            []
            if sample is None
            else np.sort(scorer(sample))[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
        )
        for scorer in scorers
    ]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in map(
            pa.Table.from_batches, batched(batches, BATCHES_PER_AGGREGATION)
        ):
            labels, inputs = table["label"].to_numpy(), np.asfortranarray(
                to_matrix(table["inputs"])
            )
            score_counts = (
                _aggregate_score_counts(scorer(inputs), labels == 1, labels == 0)
                for scorer in scorers
            )
            slices = (
                _split_by_score_range(index, counts, bounds[index])
                for index, counts in enumerate(score_counts)
            )
            for slice_batch in batched(slices, math.ceil(SCORES_PER_TASK / len(table))):
                yield from pa.concat_tables(slice_batch).combine_chunks().to_batches()

    # Cost scales with the number of scores, which Spark can't see, so set the task count explicitly.
    n_tasks = min(
        frame.n_rows * len(scorers) // SCORES_PER_TASK + 1,
        get_shuffle_partitions(frame.rows.sparkSession),
    )
    partitioned = (
        ensure_min_parallelism(frame.rows) if n_tasks > 1 else frame.rows.coalesce(1)
    )
    slices = partitioned.mapInArrow(
        aggregate_batches, "candidate long, range long, tallies binary"
    )
    range_stats = (
        slices.repartition(n_tasks, "candidate", "range")
        .groupBy("candidate", "range")
        .applyInArrow(
            _count_concordant_pairs,
            "candidate long, range long, positives double, negatives double, wins double",
        )
    )
    negatives_below = F.sum("negatives").over(
        Window.partitionBy("candidate").orderBy("range")
    ) - F.col("negatives")
    auc = F.expr(
        "try_divide(sum(wins + positives * below), sum(positives) * sum(negatives))"
    )
    auc_by_candidate = dict(
        range_stats.withColumn("below", negatives_below)
        .groupBy("candidate")
        .agg(auc)
        .collect()
    )
    return [auc_by_candidate.get(index) for index in range(len(scorers))]


def _aggregate_score_counts(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> list[np.ndarray]:
    """Return the distinct scores in ascending order, with the positive and negative counts of each."""
    order = np.argsort(scores)
    sorted_scores = scores[order]
    starts = np.flatnonzero(
        np.concatenate([[True], sorted_scores[1:] != sorted_scores[:-1]])
    )
    sums = (
        np.add.reduceat(counts[order], starts, dtype=np.int64)
        for counts in (positives, negatives)
    )
    return [sorted_scores[starts], *sums]


def _split_by_score_range(
    candidate: int, score_counts: list[np.ndarray], bounds: np.ndarray
) -> pa.Table:
    """Return one row per non-empty score range, with its score counts packed as bytes."""
    records = np.rec.fromarrays(score_counts, dtype=SCORE_COUNTS_DTYPE)
    split_indices = np.concatenate(
        [[0], np.searchsorted(score_counts[0], bounds), [len(records)]]
    )
    range_ids = np.flatnonzero(np.diff(split_indices))
    offsets = (np.unique(split_indices) * SCORE_COUNTS_DTYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
    packed = pa.Array.from_buffers(pa.binary(), len(range_ids), buffers)
    return pa.table(
        {
            "candidate": np.full(len(range_ids), candidate),
            "range": range_ids,
            "tallies": packed,
        }
    )


def _count_concordant_pairs(slices: pa.Table) -> pa.Table:
    """Count the positives, negatives and concordant pairs in one score range. Tied pairs count as 0.5."""
    records = np.frombuffer(b"".join(slices["tallies"].to_pylist()), SCORE_COUNTS_DTYPE)
    _, positives, negatives = _aggregate_score_counts(
        *(np.ascontiguousarray(records[name]) for name in SCORE_COUNTS_DTYPE.names)
    )
    concordant_pairs = positives @ (np.cumsum(negatives) - negatives / 2)
    counts = {
        "positives": positives.sum(),
        "negatives": negatives.sum(),
        "wins": concordant_pairs,
    }
    group_key = slices.select(["candidate", "range"]).slice(0, 1).to_pydict()
    return pa.table(
        group_key | {name: [float(count)] for name, count in counts.items()}
    )


def class_score_losses(
    label: ColumnOrName, scores: ColumnOrName, smoothing: float = 0.1
) -> Column:
    """Return a struct of the true class's zero-based `rank` and three losses on the softmax of a row's scores.

    The losses are `cross_entropy`, label-smoothed `smoothed_entropy` and `hinge`. The struct is null
    if the label is not a valid index into the scores, or if any score is missing or infinite.
    """

    def compute_losses(labels: pa.Array, score_arrays: pa.Array) -> pa.Array:
        classes, sizes = (
            column.fill_null(-1).to_numpy()
            for column in (labels, score_arrays.value_lengths())
        )
        metrics = np.full((4, len(classes)), np.nan)
        for size in np.unique(sizes[sizes > 0]):
            rows = np.flatnonzero((sizes == size) & (classes >= 0) & (classes < size))
            logits = (
                to_matrix(score_arrays.take(rows))
                .astype(np.float64)
                .reshape(len(rows), size)
            )
            is_finite = np.isfinite(logits).all(axis=1)
            rows, logits = rows[is_finite], logits[is_finite]
            true_logits = np.take_along_axis(logits, classes[rows, None], axis=1)
            ranks_higher = np.where(
                np.arange(size) < classes[rows, None],
                logits >= true_logits,
                logits > true_logits,
            )
            neg_log_probs = -log_softmax(logits)
            loss = neg_log_probs[np.arange(len(rows)), classes[rows]]
            smoothed_loss = (1 - smoothing) * loss + smoothing * neg_log_probs.mean(
                axis=1
            )
            metrics[:, rows] = (
                ranks_higher.sum(axis=1),
                loss,
                smoothed_loss,
                (size + 1 - 2 * np.exp(-loss)) / size,
            )
        return pa.StructArray.from_arrays(
            list(metrics), fields, mask=pa.array(np.isnan(metrics[0]))
        )

    fields = ["rank", "cross_entropy", "smoothed_entropy", "hinge"]
    return apply_arrow_udf(
        compute_losses,
        f"struct<{', '.join(f'{name}: double' for name in fields)}>",
        label,
        scores,
    )


def log_softmax(scores: np.ndarray) -> np.ndarray:
    """Return log probabilities per row, subtracting the row maximum first to avoid overflow."""
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def reconstruction_errors(
    original: ColumnOrName, reconstructed: ColumnOrName, scale: float = 1.0
) -> Column:
    """Return a struct of the `mse` and binary `cross_entropy` between two non-empty arrays of equal length.

    Both arrays are first divided by `scale`, which must bring them into the range [0, 1].
    """

    def compute_errors(originals: pa.Array, reconstructions: pa.Array) -> pa.Array:
        (x, offsets), (y, other_offsets) = to_ragged(originals), to_ragged(
            reconstructions
        )
        if not np.array_equal(offsets, other_offsets):
            raise ValueError("A reconstruction differs in length from its original")
        x, y = x / scale, y / scale
        clipped = np.clip(y, PROBABILITY_FLOOR, 1 - PROBABILITY_FLOOR)
        losses = (x - y) ** 2, -(x * np.log(clipped) + (1 - x) * np.log(1 - clipped))
        means = [
            np.add.reduceat(loss, offsets[:-1]) / np.diff(offsets) for loss in losses
        ]
        return pa.StructArray.from_arrays(means, ["mse", "cross_entropy"])

    return apply_arrow_udf(
        compute_errors,
        "struct<mse: double, cross_entropy: double>",
        original,
        reconstructed,
    )
