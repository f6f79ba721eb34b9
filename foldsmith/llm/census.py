"""Distributed counting of the fingerprints that repeat in a corpus, with per-document lookup.

A corpus has about as many fingerprints as words, and most are unique, so one row per fingerprint would
be many times larger than the text. Instead, documents are hash-partitioned into groups. Each group
pre-aggregates its fingerprints and sends them, packed at four bytes each and without positions, to the
tasks that own their hash ranges. Those tasks respond with the fingerprints that repeat. Even a very
frequent fingerprint costs only one entry per group.

With more groups than `FAN_OUT`, packets would be too small to pack efficiently, so they are routed
through multiple stages and merged at each one. Responses follow the same route in reverse.

Fingerprints are truncated, so hash collisions overcount about one in a thousand. None is
undercounted, and all documents see the same count for a given fingerprint.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldsmith.batches import configure_arrow_batch_size
from foldsmith.llm.arrays import TextBuffer, iter_chunk_slices, find_run_starts
from foldsmith.llm.documents import DOC_KEY, DOC_KEY_TYPE, document_key, explode_copies
from foldsmith.llm.memory import release_memory
from foldsmith.settings import Setting
from foldsmith.workspace import broadcast_if_small, get_shuffle_partitions

# Target text size per document group. A task needs about ten times this much memory.
GROUP_BYTES = Setting("spark.foldsmith.llm.groupBytes", 16 << 20)
# Maximum number of packets sent by a single group or intermediate task.
FAN_OUT = Setting("spark.foldsmith.llm.fanOut", 4096)

MAX_COUNT = np.iinfo(np.uint16).max
CODE_BITS = 32
# Per-row overhead added to the text size, so that groups of empty texts are bounded too.
ROW_BYTES = 32
PACKET_SCHEMA = "receiver long, sender long, codes binary, counts binary"

# Maps fingerprints to their counts, capped at MAX_COUNT. Unique or unindexed fingerprints map to 0.
type Frequency = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class _FingerprintCounts:
    """Truncated fingerprints and their counts. The lowest bit of a code marks it as indexed."""

    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_sorted(cls, codes: np.ndarray, counts: np.ndarray) -> _FingerprintCounts:
        starts = find_run_starts(codes >> 1)
        last_indices = starts + np.diff(starts, append=len(codes)) - 1
        totals = np.diff(np.cumsum(counts, dtype=np.int64)[last_indices], prepend=0)
        return cls(codes[last_indices], np.minimum(totals, MAX_COUNT).astype(np.uint16))

    def merged(self) -> _FingerprintCounts:
        order = np.argsort(self.codes, kind="stable")
        return _FingerprintCounts.of_sorted(self.codes[order], self.counts[order])

    def recurring(self) -> _FingerprintCounts:
        mask = (self.counts > 1) & (self.codes & 1 == 1)
        return _FingerprintCounts(self.codes[mask], self.counts[mask])

    def lookup(self) -> Frequency:
        index = pd.Index(self.codes)
        counts = np.append(self.counts, np.uint16(0))
        return lambda codes: counts[index.get_indexer(codes | 1)]


@dataclass(frozen=True)
class _RoutingStage:
    """A shuffle stage that routes each code by its leading base-`fan_out` digit and strips that digit."""

    fan_out: int
    n_nodes: int
    n_later_hops: int

    @classmethod
    def first(cls, n_groups: int, max_fan_out: int) -> _RoutingStage:
        n_hops = max(1, math.ceil(math.log(n_groups, max_fan_out)))
        fan_out = math.ceil(n_groups ** (1 / n_hops))
        return cls(fan_out, fan_out**n_hops, n_hops - 1)

    @property
    def digit_value(self) -> np.uint64:
        return np.uint64(self.fan_out**self.n_later_hops << CODE_BITS)

    @property
    def code_type(self) -> type:
        return np.uint64 if self.n_later_hops else np.uint32

    def shorten(self, fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints % np.uint64(self.n_nodes << (CODE_BITS - 1)) << 1

    def pack(
        self,
        sender: int,
        receivers: np.ndarray,
        payload: _FingerprintCounts,
        offsets: np.ndarray,
    ) -> pa.Table:
        def to_binary_array(values: np.ndarray) -> pa.Array:
            buffers = [
                None,
                pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
                pa.py_buffer(values),
            ]
            return pa.Array.from_buffers(pa.binary(), len(receivers), buffers)

        routing_columns = {
            "receiver": receivers,
            "sender": np.full(len(receivers), sender),
        }
        payload_columns = {
            "codes": to_binary_array(payload.codes.astype(self.code_type)),
            "counts": to_binary_array(payload.counts),
        }
        return pa.table(routing_columns | payload_columns).filter(np.diff(offsets) > 0)

    def unpack(self, packets: pa.Table) -> tuple[_FingerprintCounts, np.ndarray]:
        codes, counts = (
            TextBuffer.of(packets[name].combine_chunks())
            for name in ("codes", "counts")
        )
        return (
            _FingerprintCounts(
                codes.data.view(self.code_type), counts.data.view(np.uint16)
            ),
            counts.bounds // 2,
        )

    def ask(self, sender: int, payload: _FingerprintCounts) -> pa.Table:
        digits, remainders = np.divmod(payload.codes, self.digit_value)
        receivers = (sender * self.fan_out + np.arange(self.fan_out)) % self.n_nodes
        offsets = np.searchsorted(digits, np.arange(self.fan_out + 1, dtype=np.uint64))
        return self.pack(
            sender, receivers, _FingerprintCounts(remainders, payload.counts), offsets
        )

    def reply(self, requests: pa.Table, recurring: _FingerprintCounts) -> pa.Table:
        requested, offsets = self.unpack(requests)
        counts = recurring.lookup()(requested.codes)
        hits = np.flatnonzero(counts)
        payload = _FingerprintCounts(requested.codes[hits] | 1, counts[hits])
        return self.pack(
            _get_receiver_id(requests),
            requests["sender"].to_numpy(),
            payload,
            np.searchsorted(hits, offsets),
        )

    def read_replies(self, responses: pa.Table) -> _FingerprintCounts:
        payload, offsets = self.unpack(responses)
        digits = np.repeat(
            responses["sender"].to_numpy() % self.fan_out, np.diff(offsets)
        ).astype(np.uint64)
        return _FingerprintCounts(
            digits * self.digit_value + payload.codes, payload.counts
        )

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return the responses to the request packets sent through this stage."""
        grouped_requests = requests_df.groupBy("receiver")
        next_stage = _RoutingStage(self.fan_out, self.n_nodes, self.n_later_hops - 1)

        def resolve_requests(requests: pa.Table) -> pa.Table:
            release_memory()
            return self.reply(requests, self.unpack(requests)[0].merged().recurring())

        def forward_requests(requests: pa.Table) -> pa.Table:
            return next_stage.ask(
                _get_receiver_id(requests), self.unpack(requests)[0].merged()
            )

        def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            return self.reply(requests, next_stage.read_replies(responses))

        if not self.n_later_hops:
            return grouped_requests.applyInArrow(resolve_requests, PACKET_SCHEMA)
        responses_df = next_stage.answer(
            grouped_requests.applyInArrow(forward_requests, PACKET_SCHEMA)
        )
        return _cogroup_with_replies(
            requests_df, responses_df, relay_responses, PACKET_SCHEMA
        )


def _get_receiver_id(table: pa.Table) -> int:
    return table["receiver"][0].as_py()


def _cogroup_with_replies(
    df: DataFrame, responses_df: DataFrame, func: Callable, schema: str
) -> DataFrame:
    # `responses_df` is derived from `df`, so re-alias the columns to avoid ambiguous self-join references.
    grouped = df.toDF(*df.columns).groupBy("receiver")
    return grouped.cogroup(responses_df.groupBy("receiver")).applyInArrow(func, schema)


def _iter_text_chunks(group: pa.Table) -> Iterator[tuple[pa.Array, TextBuffer]]:
    for batch in group.to_batches():
        for row_slice in iter_chunk_slices(batch["text"]):
            yield batch[DOC_KEY][row_slice], TextBuffer.of(batch["text"][row_slice])


def _with_grouping_keys(docs: DataFrame, group_bytes: int) -> tuple[DataFrame, int]:
    """Return a DataFrame of `DOC_KEY`, `text` and `ticket` (the grouping hash), and its total size in bytes.

    Rows with the same id and text hash to the same group. If they would exceed `group_bytes`, they are
    counted, exploded again and salted with their copy index, which is deterministic across task retries.
    """
    keyed_df = docs.select(document_key(), "text")
    n_rows = F.count("*").alias("n_rows")
    sizes_df = keyed_df.groupBy(DOC_KEY).agg(
        n_rows, F.sum(F.zeroifnull(F.octet_length("text")) + ROW_BYTES).alias("n_bytes")
    )
    is_skewed = (F.col("n_rows") > 1) & (F.col("n_bytes") > group_bytes)
    n_bytes, n_skewed_keys = sizes_df.agg(
        F.zeroifnull(F.sum("n_bytes")), F.count_if(is_skewed)
    ).first()
    hashed_df = keyed_df.withColumn("ticket", F.xxhash64(DOC_KEY))
    if not n_skewed_keys:
        return hashed_df, n_bytes
    skewed_keys_df = broadcast_if_small(sizes_df.where(is_skewed).select(DOC_KEY))
    skewed_counts_df = (
        keyed_df.join(skewed_keys_df, DOC_KEY, "left_semi")
        .groupBy(DOC_KEY, "text")
        .agg(n_rows)
    )
    salted_df = explode_copies(skewed_counts_df).select(
        DOC_KEY, "text", F.xxhash64(DOC_KEY, "copy").alias("ticket")
    )
    return (
        hashed_df.join(skewed_keys_df, DOC_KEY, "left_anti").unionByName(salted_df),
        n_bytes,
    )


def map_with_fingerprint_counts(
    docs: DataFrame,
    fingerprint_fn: Callable[[TextBuffer], tuple[np.ndarray, np.ndarray | bool]],
    map_fn: Callable[[TextBuffer, Frequency], tuple[np.ndarray, dict]],
    columns_ddl: str,
) -> DataFrame:
    """Count fingerprints across the corpus, then map over the documents with access to those counts.

    `fingerprint_fn` returns the 64-bit fingerprints of a batch of texts and a mask of those to index; the rest
    are only probes. `map_fn` returns any number of output rows, as each row's text index and its values for
    `columns_ddl`. The output also includes `DOC_KEY`. The texts are shuffled once and read twice.
    """
    spark = docs.sparkSession
    schema = f"{DOC_KEY} {DOC_KEY_TYPE}, {columns_ddl}"
    configure_arrow_batch_size(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    keyed_df, n_bytes = _with_grouping_keys(docs, GROUP_BYTES.get(spark))
    stage = _RoutingStage.first(
        max(get_shuffle_partitions(spark), math.ceil(n_bytes / GROUP_BYTES.get(spark))),
        FAN_OUT.get(spark),
    )

    def build_requests(group: pa.Table) -> pa.Table:
        release_memory()
        chunk_fingerprints = (
            fingerprint_fn(texts) for _, texts in _iter_text_chunks(group)
        )
        codes = np.concatenate(
            [
                stage.shorten(fingerprints) | is_indexed
                for fingerprints, is_indexed in chunk_fingerprints
            ]
        )
        codes.sort()
        return stage.ask(
            _get_receiver_id(group),
            _FingerprintCounts.of_sorted(codes, np.ones(len(codes), np.uint8)),
        )

    def map_group(group: pa.Table, responses: pa.Table) -> pa.Table:
        lookup_counts = stage.read_replies(responses).lookup()
        results = []
        for keys, texts in _iter_text_chunks(group):
            doc_indices, values = map_fn(
                texts, lambda fingerprints: lookup_counts(stage.shorten(fingerprints))
            )
            results.append(
                pa.table({DOC_KEY: keys.take(doc_indices), **values}, arrow_schema)
            )
        release_memory()
        return pa.concat_tables(results).combine_chunks()

    groups_df = keyed_df.select(
        DOC_KEY, "text", F.pmod("ticket", F.lit(stage.n_nodes)).alias("receiver")
    )
    return _cogroup_with_replies(
        groups_df,
        stage.answer(
            groups_df.groupBy("receiver").applyInArrow(build_requests, PACKET_SCHEMA)
        ),
        map_group,
        schema,
    )
