"""An exact Jaccard self-join on word shingles, using prefix filtering under several global orderings.

When every document's shingles are sorted in the same global order, two documents with enough overlap
must share a shingle in their prefixes. This holds for any ordering, so candidate pairs are generated
from the prefixes of one ordering, filtered by prefix overlap under each of the others, and only then
verified against the full sets.

All orderings put rare shingles first, based on corpus-wide counts, which keeps boilerplate out of
the prefixes. Shingles that occur once can't be shared, so they are counted but not stored, and a
document whose prefix contains only such shingles is pruned. Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.llm.arrays import TextBuffer, mix64, rolling_hashes, find_run_starts
from foldsmith.llm.census import Frequency, map_with_fingerprint_counts
from foldsmith.llm.components import connected_components
from foldsmith.llm.documents import DOC_KEY, apply_dedup_decisions
from foldsmith.operators.joins import SkewedKeys
from foldsmith.settings import Setting
from foldsmith.workspace import ScratchDirectory, materialize

# Approximate number of sets per salt bucket in the self-join on a prefix shingle.
SETS_PER_SALT = Setting("spark.foldsmith.llm.setsPerLane", 256)

PROFILE_SCHEMA = (
    "n_shingles long, digest binary, shared array<long>, prefixes array<array<long>>"
)


@dataclass(frozen=True)
class SimilarityRule:
    """Two documents match when the Jaccard similarity of their `width`-word shingles is at least `threshold`.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than `width` words has a
    single shingle containing all of them. A null or blank text has no shingles and matches nothing.
    `n_orders` only affects how many candidates need full verification.
    """

    width: int = 5
    threshold: float = 0.8
    n_orders: int = 3

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and self.width > 0 and self.n_orders > 0):
            raise ValueError(
                "The threshold must be in (0, 1], and width and n_orders positive"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def shingle_sets(self, texts: TextBuffer) -> list[np.ndarray]:
        words = texts.words()
        hashes = texts.lowered().word_hashes(words)
        shingles = rolling_hashes(hashes, self.width)
        sets = []
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start < self.width:
                sets.append(rolling_hashes(hashes[start:stop], self.width)[:1])
            else:
                sorted_shingles = np.sort(shingles[start : stop - self.width + 1])
                sets.append(sorted_shingles[find_run_starts(sorted_shingles)])
        return sets

    def fingerprints(self, texts: TextBuffer) -> tuple[np.ndarray, bool]:
        return np.concatenate(self.shingle_sets(texts)), True

    def profiles(
        self, texts: TextBuffer, frequency: Frequency
    ) -> tuple[np.ndarray, dict]:
        """Build each text's `PROFILE_SCHEMA` columns; all but `n_shingles` are null if no match is possible."""
        (numerator, denominator), sets = self.ratio, self.shingle_sets(texts)
        sizes = [len(shingles) for shingles in sets]
        rows = []
        for shingles, counts in zip(
            sets, np.split(frequency(np.concatenate(sets)), np.cumsum(sizes)[:-1])
        ):
            min_overlap = -(-len(shingles) * numerator // denominator)
            prefix_len = np.count_nonzero(counts) - min_overlap + 1
            if not len(shingles) or prefix_len < 1:
                rows.append((None, None, None))
                continue
            shared, counts = shingles[counts > 0], counts[counts > 0]
            prefixes = [
                _order_shingles(shared, counts, order)[:prefix_len].view(np.int64)
                for order in range(self.n_orders)
            ]
            rows.append(
                (
                    hashlib.sha256(shingles).digest()[:16],
                    shared.view(np.int64),
                    prefixes,
                )
            )
        digests, shared, prefixes = zip(*rows)
        columns = {
            "digest": pa.array(digests, pa.binary()),
            "shared": list(shared),
            "prefixes": list(prefixes),
        }
        return np.arange(len(sets)), {"n_shingles": sizes, **columns}


def _order_shingles(shingles: np.ndarray, counts: np.ndarray, order: int) -> np.ndarray:
    """Sort shingles by frequency. Each order after 0 uses coarser frequency buckets and a new hash tiebreaker."""
    frequency_buckets = np.log2(counts) // (2 * order) if order else counts
    return shingles[np.lexsort((mix64(shingles + np.uint64(order)), frequency_buckets))]


@dataclass(frozen=True)
class _ShingleSets:
    """The `profiles` of all rows, and the `distinct` shingle sets of the rows that may have a match."""

    similarity: SimilarityRule
    profiles: DataFrame
    distinct: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, similarity: SimilarityRule, scratch: ScratchDirectory
    ) -> _ShingleSets:
        profiled = map_with_fingerprint_counts(
            docs, similarity.fingerprints, similarity.profiles, PROFILE_SCHEMA
        )
        profiles = scratch.table("profiles", profiled)
        first_values = [
            F.first(name).alias(name) for name in ("n_shingles", "shared", "prefixes")
        ]
        by_digest = profiles.filter("digest IS NOT NULL").groupBy("digest")
        distinct = by_digest.agg(
            F.min(DOC_KEY).alias("leader"), F.count("*").alias("n_rows"), *first_values
        )
        # Writing the table keeps the generated IDs stable across task retries and recomputation.
        with_ids = distinct.withColumns(
            {"node": F.monotonically_increasing_id(), "n_shared": F.size("shared")}
        )
        return cls(similarity, profiles, scratch.table("sets", with_ids))

    def rows_with(self, leaders: DataFrame) -> DataFrame:
        """Return each row's `DOC_KEY`, `n_shingles` and `leader` (joined on `digest`, or its own key if that is null)."""
        rows = self.profiles.select(DOC_KEY, "n_shingles", "digest")
        skewed_digests = SkewedKeys.from_counts(self.distinct, ["digest"], "n_rows")
        joined = skewed_digests.join(
            rows.filter("digest IS NOT NULL"),
            leaders.select("digest", "leader"),
            ["digest"],
        )
        return joined.unionByName(
            rows.filter("digest IS NULL").withColumn("leader", F.col(DOC_KEY))
        ).drop("digest")

    def postings(self) -> DataFrame:
        """Build an inverted index of each set's first prefix, with each shingle's `hub` and `n_sets`.

        `reach` is the positional filter bound: the size of the largest set that can still match if this is
        the first shared shingle, since the remaining shingles must supply the rest of the overlap. The hub is
        the set with the highest reach for its size, which among near duplicates is the least modified one.
        """
        numerator, denominator = self.similarity.ratio
        exploded = self.distinct.select(
            "*", F.posexplode(F.col("prefixes")[0]).alias("position", "shingle")
        )
        max_match_size = F.expr(
            f"(n_shared - position) * {numerator + denominator}L div {numerator} - n_shingles"
        )
        postings = exploded.select(
            "shingle", "node", "n_shingles", max_match_size.alias("reach")
        )
        size_ratio = F.col("reach") / F.col("n_shingles")
        shingle_stats = postings.groupBy("shingle").agg(
            F.max(F.struct(size_ratio, "node", "n_shingles", "reach")).alias("hub"),
            F.min("n_shingles").alias("smallest"),
            F.count("*").alias("n_sets"),
        )
        shared = _join_summaries(
            postings, shingle_stats.filter("n_sets > 1"), "shingle"
        )
        return materialize(
            shared.filter("reach >= smallest AND node != hub.node").drop("smallest")
        )

    def verify(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs (`a`, `b`) that meet the threshold, with their `similarity`."""
        numerator, denominator = self.similarity.ratio
        candidates = materialize(candidates.distinct())
        hubs = _find_hubs(candidates)

        def join_set_columns(pairs: DataFrame, **columns: Column) -> DataFrame:
            for side in "ab":
                aliased = (
                    column.alias(f"{name}_{side}") for name, column in columns.items()
                )
                pairs = hubs.join(
                    pairs,
                    self.distinct.select(F.col("node").alias(side), *aliased),
                    [side],
                )
            return pairs

        def slice_prefix(side: str, order: int) -> Column:
            length = F.greatest(
                F.col(f"n_shared_{side}") - F.col("needed") + 1, F.lit(0)
            )
            return F.slice(F.col(f"prefixes_{side}")[order], 1, length.cast("int"))

        n_extra = self.similarity.n_orders - 1
        extra_prefixes = F.slice("prefixes", 2, n_extra)
        pairs = join_set_columns(
            candidates,
            size=F.col("n_shingles"),
            n_shared=F.col("n_shared"),
            prefixes=extra_prefixes,
        )
        min_overlap = F.expr(
            f"((size_a + size_b) * {numerator} - 1) div {numerator + denominator} + 1"
        )
        filters = (
            F.arrays_overlap(slice_prefix("a", order), slice_prefix("b", order))
            for order in range(n_extra)
        )
        filtered_pairs = pairs.withColumn("needed", min_overlap).filter(
            reduce(and_, filters, F.lit(True))
        )
        with_shingles = join_set_columns(filtered_pairs, shared=F.col("shared"))
        overlap = F.size(F.array_intersect("shared_a", "shared_b"))
        similarity = overlap / (F.col("size_a") + F.col("size_b") - overlap)
        return with_shingles.filter(overlap >= F.col("needed")).select(
            "a", "b", similarity.alias("similarity")
        )


def _find_hubs(pairs: DataFrame) -> SkewedKeys:
    """Find the sets that appear in enough pairs to skew a join."""
    return SkewedKeys.of(
        pairs.select(F.explode(F.array("a", "b")).alias("node")), ["node"]
    )


def _join_summaries(df: DataFrame, summaries: DataFrame, key: str) -> DataFrame:
    """Inner join rows to their per-key summaries, using the row count `n_sets` to detect skewed keys."""
    materialized = materialize(summaries)
    return SkewedKeys.from_counts(materialized, [key], "n_sets").join(
        df, materialized, [key]
    )


def _passes_length_filter(a: Column, b: Column) -> Column:
    return (a["n_shingles"] <= b["reach"]) & (b["n_shingles"] <= a["reach"])


def _find_hub_pairs(postings: DataFrame) -> DataFrame:
    candidates = postings.filter(
        _passes_length_filter(F.col("hub"), F.struct("n_shingles", "reach"))
    )
    return candidates.select(F.col("hub.node").alias("a"), F.col("node").alias("b"))


def _find_cross_component_pairs(postings: DataFrame) -> DataFrame:
    """Generate candidate pairs of non-hub sets that are not already in the same `component`.

    Every such pair has a set outside its shingle's largest component, so one side of the join is limited
    to those sets. This avoids enumerating all pairs within a cluster of near duplicates.
    """
    sizes = postings.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    n_salts = F.ceil(
        (F.sum("n") - F.max("n")) / SETS_PER_SALT.get(postings.sparkSession)
    )
    largest = F.max(F.struct("n", "component"))["component"]
    stats = sizes.groupBy("shingle").agg(
        largest.alias("largest"), n_salts.alias("n_lanes"), F.sum("n").alias("n_sets")
    )
    members = _join_summaries(postings, stats.filter("n_lanes > 0"), "shingle")
    is_outside_largest = F.col("component") != F.col("largest")
    member = F.struct(
        "node",
        "n_shingles",
        "reach",
        "component",
        is_outside_largest.alias("is_outside"),
    )
    salt = F.pmod(F.xxhash64("node"), "n_lanes")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1))
    salted = members.filter(is_outside_largest).select(
        "shingle", salt.alias("lane"), member.alias("a")
    )
    replicated = members.select("shingle", all_salts.alias("lane"), member.alias("b"))
    is_canonical = ~F.col("b.is_outside") | (
        F.col("a.component") < F.col("b.component")
    )
    pairs = salted.join(replicated, ["shingle", "lane"]).filter(
        is_canonical & _passes_length_filter(F.col("a"), F.col("b"))
    )
    return pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def _find_components(sets: _ShingleSets) -> DataFrame:
    """Match sets to their hubs first, which connects most of each cluster, then check cross-component pairs."""
    postings = sets.postings()
    labels = connected_components(
        materialize(sets.verify(_find_hub_pairs(postings)).select("a", "b"))
    )
    remaining = (
        postings.filter("n_sets > 2").drop("hub", "n_sets").join(labels, "node", "left")
    )
    labelled = materialize(
        remaining.withColumn("component", F.coalesce("component", "node"))
    )
    cross_edges = materialize(
        sets.verify(_find_cross_component_pairs(labelled)).select("a", "b")
    )
    return (
        labels
        if cross_edges.isEmpty()
        else connected_components(materialize(labels.union(cross_edges)))
    )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Group documents into the exact connected components of the similarity graph.

    Returns one row per input row: `DOC_KEY`, `doc_id`, `n_shingles`, `component_id` (the smallest ID in its
    group, null if all are null) and `kept` (whether it is the group's first document). Cost scales with the
    documents and false-positive candidates, not with the pairs within a group. See `documents` for edge cases.
    """
    with ScratchDirectory(docs.sparkSession, "jaccard") as scratch:
        sets = _ShingleSets.of(docs, similarity, scratch)
        labelled = sets.distinct.join(_find_components(sets), "node", "left")
        members = labelled.select(
            "digest", "leader", F.coalesce("component", "node").alias("component")
        )
        leaders = members.groupBy("component").agg(
            F.min("leader").alias("leader"), F.count("*").alias("n_sets")
        )
        rows = sets.rows_with(
            _join_summaries(members.drop("leader"), leaders, "component")
        )
        leader = F.col("leader")
        group_columns = leader["doc_id"].alias("component_id"), (
            leader == F.col(DOC_KEY)
        ).alias("kept")
        return materialize(
            rows.select(DOC_KEY, f"{DOC_KEY}.doc_id", "n_shingles", *group_columns)
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Deduplicate each near-duplicate group to one row of its first document, preserving all columns."""
    grouped = near_duplicate_groups(docs, similarity).groupBy(DOC_KEY, "kept")
    return apply_dedup_decisions(docs, grouped.agg(F.count("*").alias("n_rows")))


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityRule = SimilarityRule()
) -> tuple[DataFrame, DataFrame]:
    """Find all matching pairs, representing documents with identical shingle sets by the first of them.

    Returns the pairs of representatives (`doc_id`, `other_id`, `similarity`), and a mapping from each row's
    `doc_id` to its `representative_id`. The number of pairs is quadratic in cluster size, so prefer
    `near_duplicate_groups` when only the groups are needed.
    """
    with ScratchDirectory(docs.sparkSession, "jaccard") as scratch:
        sets = _ShingleSets.of(docs, similarity, scratch)
        postings = sets.postings().withColumn("component", F.col("node"))
        candidates = _find_hub_pairs(postings).union(
            _find_cross_component_pairs(postings.drop("hub", "n_sets"))
        )
        edges = materialize(
            sets.verify(
                candidates.select(
                    F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
                )
            )
        )
        hubs = _find_hubs(edges)
        for side in "ab":
            edges = hubs.join(
                edges,
                sets.distinct.select("node", "leader").toDF(side, f"leader_{side}"),
                [side],
            )
        ids = (func("leader_a", "leader_b")["doc_id"] for func in (F.least, F.greatest))
        members = sets.rows_with(sets.distinct).selectExpr(
            f"{DOC_KEY}.doc_id", "leader.doc_id AS representative_id"
        )
        pairs = edges.select(*ids, "similarity").toDF(
            "doc_id", "other_id", "similarity"
        )
        return materialize(pairs), materialize(members)
