"""Detect benchmark items in training documents using size-partitioned MinHash containment search.

Containment is the fraction of an item's distinct shingles that appear in a document. Unlike Jaccard
similarity, it doesn't decrease as the document gets longer.

Each item is indexed by a bottom-k MinHash sketch: its k smallest shingle hashes. The required k depends on
the item's size, so items are partitioned by size in powers of two, and each partition uses the k of its largest
possible item: the number of shingles a match may be missing, plus `MIN_SKETCH_HITS`. Every match therefore
hits at least that many sketch hashes, so there are no false negatives. Document hashes are probed against
the sketches, and candidate pairs with enough hits are verified against the actual shingles.

This module uses only built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.llm.documents import (
    DOC_KEY,
    join_on_document_key,
    document_key,
    unique_column_name,
    text_or_empty,
)
from foldsmith.settings import BROADCAST_BYTES
from foldsmith.workspace import broadcast_if_small, materialize, materialize_with_size

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Require multiple hits so that a common phrase in a sketch doesn't make every document a candidate.
MIN_SKETCH_HITS = 3
# If the index is too large to broadcast, probes are prefiltered with a bitmap of 2 ** PREFILTER_BITS 64-bit words.
PREFILTER_BITS = 20


@dataclass(frozen=True)
class ContainmentRule:
    """Match rule: a document leaks an item if it contains at least `threshold` of the item's `width`-word shingles.

    Words are lowercased runs of letters and digits, so matching ignores case, whitespace and punctuation.
    An item that is null or has fewer than `width` words has no shingles and never matches.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and self.width > 0):
            raise ValueError("The threshold must be in (0, 1], and the width positive")

    def starts(self) -> Column:
        """Return the start index of each shingle in `words`, or null if there are none."""
        return F.when(
            F.size("words") >= self.width,
            F.sequence(F.lit(0), F.size("words") - self.width),
        )

    def hash_at(self, start: Column) -> Column:
        return F.xxhash64(
            *(F.get("words", start + offset) for offset in range(self.width))
        )

    def shingles(self) -> Column:
        return F.transform(
            self.starts(),
            lambda start: F.array_join(F.slice("words", start + 1, self.width), " "),
        )

    def may_lack(self, size_col: str) -> Column:
        """Return how many shingles a matching document may be missing, given the shingle count in `size_col`."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()
        )
        return F.expr(
            f"{size_col} * {denominator - numerator}L div {denominator}"
        ).cast("int")


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(WORD_PATTERN), 0).alias(
        "words"
    )


def _build_sketches(benchmark: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return each `item` with its `shingles`, its `sketch`, and the minimum sketch hits `needed` for a match."""
    distinct = benchmark.select("item_id", "text").distinct()
    items = distinct.select(
        F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("item"),
        _extract_words(),
    )
    hashes = F.sort_array(F.array_distinct(F.transform(rule.starts(), rule.hash_at)))
    shingled = items.select(
        "item",
        F.array_distinct(rule.shingles()).alias("shingles"),
        hashes.alias("hashes"),
    )
    shingled = shingled.filter("shingles IS NOT NULL").withColumn(
        "size", F.size("shingles")
    )
    partitioned = shingled.withColumn(
        "partition_limit", F.expr("shiftleft(1L, length(bin(size))) - 1")
    )
    sketch = F.slice("hashes", 1, rule.may_lack("partition_limit") + MIN_SKETCH_HITS)
    min_hits = F.size(sketch) - rule.may_lack("size")
    return materialize(
        partitioned.select(
            "item", "shingles", sketch.alias("sketch"), min_hits.alias("needed")
        )
    )


def _probe_index(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Join document hashes to the index, using a broadcast or a bitmap prefilter to avoid shuffling them all."""
    stored_index = materialize_with_size(index)
    if stored_index.n_bytes <= BROADCAST_BYTES.get(index.sparkSession):
        return probes.join(F.broadcast(stored_index.rows), "hash")
    word = F.shiftrightunsigned("hash", 64 - PREFILTER_BITS).alias("word")
    bit = F.expr("shiftleft(1L, int(hash & 63))")
    bitmap = F.broadcast(
        stored_index.rows.groupBy(word).agg(F.bit_or(bit).alias("bits"))
    )
    prefiltered = (
        probes.select("*", word)
        .join(bitmap, "word")
        .filter(bit.bitwiseAND(F.col("bits")) != 0)
    )
    return prefiltered.join(stored_index.rows, "hash")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return one row per document and leaked item, with `DOC_KEY`, `doc_id`, `item_id` and `containment`.

    `benchmark` must have `item_id` and `text`. In both inputs, rows with the same id and text count once.
    """
    items = _build_sketches(benchmark, rule)
    keyed = docs.select(document_key(), "text")
    positions = keyed.select(DOC_KEY, _extract_words()).withColumn(
        "start", F.explode(rule.starts())
    )
    probes = positions.select(DOC_KEY, rule.hash_at(F.col("start")).alias("hash"))
    hits = _probe_index(
        probes, items.select("item", "needed", F.explode("sketch").alias("hash"))
    )
    hit_counts = hits.groupBy(DOC_KEY, "item", "needed").agg(
        F.size(F.collect_set("hash")).alias("n_hits")
    )
    candidates = (
        hit_counts.filter("n_hits >= needed")
        .groupBy(DOC_KEY)
        .agg(F.collect_list("item").alias("items"))
    )
    tokenized = keyed.join(broadcast_if_small(candidates), DOC_KEY).select(
        DOC_KEY, "items", _extract_words()
    )
    pairs = tokenized.select(
        DOC_KEY, "items", rule.shingles().alias("found")
    ).withColumn("item", F.explode("items"))
    overlaps = pairs.join(
        broadcast_if_small(items.select("item", "shingles")), "item"
    ).select(
        DOC_KEY,
        "item",
        F.size("shingles").alias("size"),
        F.size(F.array_intersect("found", "shingles")).alias("n_found"),
    )
    leaks = overlaps.filter(
        F.col("size") - F.col("n_found") <= rule.may_lack("size")
    ).distinct()
    return leaks.select(
        DOC_KEY,
        f"{DOC_KEY}.doc_id",
        "item.item_id",
        (F.col("n_found") / F.col("size")).alias("containment"),
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Add `contaminated`, the number of leaked items `n_items`, and their highest `containment` (0 if none).

    Null or short texts are never flagged. See the `documents` module for other edge cases.
    """
    leaks_by_doc = find_leaks(docs, benchmark, rule).groupBy(DOC_KEY)
    summary = leaks_by_doc.agg(
        F.count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    filled = {name: F.zeroifnull(name) for name in ("n_items", "containment")}
    return join_on_document_key(docs, broadcast_if_small(summary)).withColumns(
        {"contaminated": F.isnotnull("n_items"), **filled}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop rows that leak any benchmark item, preserving the input columns."""
    join_key = unique_column_name(docs, DOC_KEY)
    contaminated = broadcast_if_small(
        find_leaks(docs, benchmark, rule)
        .select(F.col(DOC_KEY).alias(join_key))
        .distinct()
    )
    return (
        docs.withColumn(join_key, document_key())
        .join(contaminated, join_key, "left_anti")
        .drop(join_key)
    )
