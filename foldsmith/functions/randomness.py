"""Repeatable random draws.

`rand()` depends on how rows fall into partitions, so it changes with the file layout and even
between attempts of one task. These draws are hashes of a seed and a row's key instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldsmith.functions.scalar import ColumnOrName, as_column

DEFAULT_SEED = 1001


def random_sort_key(seed: int, *keys: ColumnOrName) -> Column:
    """A 64-bit value that puts rows in random order when they are sorted by it."""
    return F.xxhash64(F.lit(seed), *keys)


def uniform(
    seed: int, *keys: ColumnOrName, low: float = 0.0, high: float = 1.0
) -> Column:
    """A draw from `low` up to `high`."""
    return (
        F.shiftrightunsigned(random_sort_key(seed, *keys), 11) * ((high - low) / 2**53)
        + low
    )


def hashed_fold(key: ColumnOrName, folds: int, seed: int = DEFAULT_SEED) -> Column:
    """The fold of a row, from 0. Folds are of about equal size and need no shuffle.

    It is the first eight hex digits of the MD5 of `<seed>:<key>`, modulo `folds`, which any other
    tool can reproduce.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), as_column(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % folds).cast("int")


def labelled_fold(
    key: ColumnOrName, label: ColumnOrName, folds: int, seed: int = DEFAULT_SEED
) -> Column:
    """`hashed_fold` for a row with a label; null for the others."""
    return F.when(as_column(label).isNotNull(), hashed_fold(key, folds, seed))
