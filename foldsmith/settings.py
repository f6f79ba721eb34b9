"""Size thresholds that control operator execution strategies, read from the Spark session config.

They do not affect exact results, only whether work runs in a single task, via a broadcast or via a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Lookup tables up to this measured size are broadcast; larger ones use a salted shuffle join.
BROADCAST_BYTES = Setting("spark.foldsmith.broadcastBytes", 32 << 20)

# Maximum number of rows that must be co-located. Above this, ordered operations (ranks, running totals,
# medians) are split into key ranges, and skewed join keys are salted.
ROWS_PER_RANGE = Setting("spark.foldsmith.rowsPerRange", 50_000)

# Target number of distinct points per spatial cell in nearest-neighbour search.
POINTS_PER_CELL = Setting("spark.foldsmith.pointsPerCell", 20_000)

# Target number of feature values per partition for feature matrices and training tables.
VALUES_PER_PARTITION = Setting("spark.foldsmith.valuesPerPartition", 16_000_000)

# Key ranges and salted keys are hash partitioned, so using several per partition reduces skew from collisions.
SPLITS_PER_PARTITION = 4
