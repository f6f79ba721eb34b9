"""Many-to-one lookup joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.sqltext import quoted
from foldsmith.settings import BROADCAST_BYTES, SPLITS_PER_PARTITION, ROWS_PER_RANGE
from foldsmith.workspace import get_shuffle_partitions, materialize_with_size

SALT_COLUMN = "_lane"


@dataclass(frozen=True)
class Lookup:
    """A materialized table with at most one row per join key, and a measured upper bound on its size."""

    rows: DataFrame
    keys: Sequence[str]
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Lookup:
        materialized = materialize_with_size(df)
        return cls(materialized.rows, keys, materialized.n_bytes)

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= BROADCAST_BYTES.get(self.rows.sparkSession)


@dataclass(frozen=True)
class SkewedKeys:
    """Join keys, including null, with too many rows for one task. `lanes` maps key hashes to salt bucket counts.

    A join is divided into a few splits per shuffle partition. The number of splits bounds how many keys can
    exceed one split, so the mapping scales with the cluster rather than the data without missing a skewed key.
    """

    types: Sequence[str]
    lanes: Mapping[int, int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> SkewedKeys:
        types = _key_types(df, keys)
        return cls._largest(
            df.groupBy(F.expr(_digest(keys, types))).agg(F.count("*").alias("n")), types
        )

    @classmethod
    def from_counts(
        cls, counts: DataFrame, keys: Sequence[str], count_column: str
    ) -> SkewedKeys:
        """Detect skewed keys from precomputed row counts per key, avoiding a shuffle."""
        types = _key_types(counts, keys)
        return cls._largest(
            counts.select(F.expr(_digest(keys, types)), F.col(count_column).alias("n")),
            types,
        )

    @classmethod
    def _largest(cls, counts: DataFrame, types: Sequence[str]) -> SkewedKeys:
        spark = counts.sparkSession
        n_splits = SPLITS_PER_PARTITION * get_shuffle_partitions(spark)
        min_rows = ROWS_PER_RANGE.get(spark)
        top_counts = dict(
            counts.filter(F.col("n") > min_rows).orderBy(F.desc("n")).take(n_splits)
        )
        bucket_size = max(min_rows, sum(top_counts.values()) / n_splits)
        salt_counts = {
            key: 2 ** math.ceil(math.log2(n / bucket_size))
            for key, n in top_counts.items()
            if n > bucket_size
        }
        return cls(types, salt_counts)

    def _n_lanes(self, keys: Sequence[str]) -> Column:
        """Return each row's salt bucket count. Counts are powers of two, so only a few set lookups are needed."""
        hash_sql = _digest(keys, self.types)
        hashes_by_count = defaultdict(list)
        for key_hash, n_salts in self.lanes.items():
            hashes_by_count[n_salts].append(f"{key_hash}L")
        cases = (
            f"WHEN {hash_sql} IN ({', '.join(hashes)}) THEN {n_salts}L"
            for n_salts, hashes in hashes_by_count.items()
        )
        return F.expr(f"CASE {' '.join(cases)} ELSE 1L END")

    def holds(self, keys: Sequence[str]) -> Column:
        """Return whether a row's key is skewed. The result is never null."""
        return self._n_lanes(keys) > 1 if self.lanes else F.lit(False)

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Shuffle-join, salting the skewed keys in `df` and replicating their `lookup_df` rows to every salt."""
        if not self.lanes:
            return df.join(lookup_df, list(keys), how)
        # The salt depends only on the row's content, so a retried task sends the row to the same partition.
        salted = df.withColumn(
            SALT_COLUMN, F.pmod(F.expr("xxhash64(*)"), self._n_lanes(keys))
        )
        replicated = lookup_df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._n_lanes(keys) - 1))
        )
        return salted.join(replicated.hint("merge"), [*keys, SALT_COLUMN], how).drop(
            SALT_COLUMN
        )


def _key_types(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [dict(df.dtypes)[key] for key in keys]


def _digest(keys: Sequence[str], types: Sequence[str]) -> str:
    """Build SQL for a join key hash that matches on both sides, even if their key types differ."""
    casts = (
        f"try_cast({quoted(key)} AS {data_type})"
        for key, data_type in zip(keys, types, strict=True)
    )
    return f"xxhash64({', '.join(casts)})"


def left_join_lookups(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left-join each lookup on its keys. Rows without a match, or with a null key, get nulls.

    A lookup within the broadcast threshold is broadcast to avoid shuffling `df`. A larger one uses
    a sort-merge join, with skewed keys salted to spread their rows over several tasks.
    """
    enriched = df
    for lookup in lookups:
        if lookup.fits_broadcast:
            enriched = enriched.join(
                F.broadcast(lookup.rows), list(lookup.keys), "left"
            )
        else:
            enriched = SkewedKeys.of(df, lookup.keys).join(
                enriched, lookup.rows.hint("merge"), lookup.keys, "left"
            )
    value_columns = [
        name
        for lookup in lookups
        for name in lookup.rows.columns
        if name not in lookup.keys
    ]
    return enriched.selectExpr(*map(quoted, [*df.columns, *value_columns]))


def semi_join_lookup(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Return the rows whose join key exists in the lookup."""
    flagged = replace(
        lookup, rows=lookup.rows.select(*lookup.keys, F.lit(True).alias("_matched"))
    )
    return left_join_lookups(df, flagged).filter("_matched").drop("_matched")


def build_exists_lookup(
    df: DataFrame, key: str, conditions: Mapping[str, Column]
) -> Lookup:
    """Build a lookup flagging whether any row of a key meets each condition. Keys that meet none are omitted."""
    grouped = df.filter(reduce(or_, conditions.values())).groupBy(key)
    return Lookup.of(
        grouped.agg(
            *(
                F.bool_or(condition).alias(name)
                for name, condition in conditions.items()
            )
        ),
        [key],
    )
