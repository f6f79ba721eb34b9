"""Pack tokenised documents into fixed-length sequences, with little padding and no unnecessary splits.

Only documents longer than a sequence are split. Packing patterns are planned from the histogram of
piece lengths (see `cutting_stock`). The pieces in each length class are then ranked globally, and a
piece's rank alone determines its pattern and sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldsmith.batches import (
    apply_arrow_udf,
    create_local_dataframe,
    configure_arrow_batch_size,
)
from foldsmith.llm.arrays import iter_chunk_slices, ragged_range
from foldsmith.llm.cutting_stock import quantize_lengths, plan_patterns
from foldsmith.llm.memory import release_memory
from foldsmith.llm.tokens import Encoder
from foldsmith.operators.ordering import with_sequential_ids
from foldsmith.workspace import ensure_min_parallelism, write_once

TEXT_BYTES_PER_CHUNK = 5 << 20
TOKEN_ID_DTYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
SLOT_SCHEMA = "length_class int, first_rank long, end_rank long, per_sequence long, first_sequence long"


@dataclass(frozen=True)
class PackingResult:
    """The stored `pieces`, with token `ids` as little-endian 32-bit integers, and their sequence assignments.

    Both tables have `piece_id`, `doc_id`, `start` (the token offset in the document), `length`,
    `doc_tokens` and the checksum `ids_crc32`. `placements` adds `sequence_id` and the `offset` in that sequence.
    """

    pieces: DataFrame
    placements: DataFrame
    capacity: int

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Build the training rows: `sequence_id`, the padded `ids`, and the `doc_ids` and `offsets` of the pieces."""
        capacity = self.capacity

        def concat_and_pad(parts: pa.Array) -> pa.Array:
            unpadded = (
                np.frombuffer(b"".join(pieces), TOKEN_ID_DTYPE).astype(np.int32)
                for pieces in parts.to_pylist()
            )
            padded = [
                np.pad(ids, (0, capacity - len(ids)), constant_values=pad_id)
                for ids in unpadded
            ]
            return pa.array(padded, pa.list_(pa.int32()))

        grouped = self.placements.join(
            self.pieces.select("piece_id", "ids"), "piece_id"
        ).groupBy("sequence_id")
        collected = grouped.agg(
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "parts"
            )
        )
        ids = apply_arrow_udf(concat_and_pad, "array<int>", "parts.ids").alias("ids")
        return collected.select(
            "sequence_id",
            ids,
            F.expr("parts.doc_id AS doc_ids"),
            F.expr("parts.offset AS offsets"),
        )


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    eos_id: int,
    output_dir: str,
    capacity: int = 4096,
    max_classes: int = 256,
) -> PackingResult:
    """Tokenise each text, append `eos_id`, and assign every token to exactly one sequence of length `capacity`.

    Pieces are written to `output_dir`, which must be new. Planning rounds their lengths up into `max_classes`
    classes. Every row is packed, including duplicates and rows with a null ID. A null or empty text yields
    only the EOS token, other columns are ignored, and empty input produces no sequences.
    """
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    # Writing the table keeps the generated IDs stable across task retries and recomputation.
    metadata_columns = {
        "piece_id": F.monotonically_increasing_id(),
        "ids_crc32": F.crc32("ids"),
    }
    pieces = write_once(
        _cut(docs, encoder, eos_id, capacity).withColumns(metadata_columns), output_dir
    )
    lengths, counts = quantize_lengths(
        dict(pieces.groupBy("length").count().collect()), max_classes
    )
    class_by_length = F.expr(
        f"array({', '.join(map(str, np.searchsorted(lengths, np.arange(capacity + 1))))})"
    )
    classified = pieces.drop("ids").withColumn(
        "length_class", F.get(class_by_length, F.col("length").cast("int"))
    )
    ranked = with_sequential_ids(
        classified,
        ["doc_id", "start", "ids_crc32", "piece_id"],
        "rank",
        by=["length_class"],
    )
    slots = F.broadcast(
        create_local_dataframe(
            spark,
            list(_iter_slots(plan_patterns(lengths, counts, capacity))),
            SLOT_SCHEMA,
        )
    )
    with_slots = ranked.join(slots, "length_class").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    assigned = with_slots.withColumn(
        "sequence_id", F.expr("first_sequence + (rank - first_rank) div per_sequence")
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("length_class"), "rank")
    )
    offset = (end_offset - F.col("length")).alias("offset")
    return PackingResult(
        pieces,
        assigned.select(*pieces.drop("ids").columns, "sequence_id", offset),
        capacity,
    )


def _cut(docs: DataFrame, encoder: Encoder, eos_id: int, capacity: int) -> DataFrame:
    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, bounds = encoder.encode(batch["text"])
        with_eos = np.insert(ids, bounds[1:], eos_id).astype(TOKEN_ID_DTYPE)
        n_tokens = np.diff(bounds).astype(np.int64) + 1
        n_pieces = -(-n_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
        starts = capacity * ragged_range(n_pieces)
        lengths = np.minimum(n_tokens[doc_indices] - starts, capacity)
        offsets = (np.append(0, np.cumsum(lengths)) * TOKEN_ID_DTYPE.itemsize).astype(
            np.int32
        )
        packed = pa.Array.from_buffers(
            pa.binary(),
            len(lengths),
            [None, pa.py_buffer(offsets), pa.py_buffer(with_eos)],
        )
        span_columns = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
        }
        return pa.record_batch(
            {**span_columns, "doc_tokens": n_tokens[doc_indices], "ids": packed}
        )

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            split_batch(batch[chunk])
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"], TEXT_BYTES_PER_CHUNK)
        )
        release_memory()

    return ensure_min_parallelism(
        docs.select(F.col("doc_id").cast("long"), "text")
    ).mapInArrow(split_partition, PIECE_SCHEMA)


def _iter_slots(plan: list[tuple[np.ndarray, int]]) -> Iterator[tuple[int, ...]]:
    """Yield `SLOT_SCHEMA` rows: the range of ranks in each length class assigned to each pattern."""
    next_rank, next_sequence = {}, 0
    for pattern, n_sequences in plan:
        for length_class in np.flatnonzero(pattern).tolist():
            first_rank = next_rank.get(length_class, 0)
            per_sequence = int(pattern[length_class])
            next_rank[length_class] = first_rank + per_sequence * n_sequences
            yield length_class, first_rank, next_rank[
                length_class
            ], per_sequence, next_sequence
        next_sequence += n_sequences
