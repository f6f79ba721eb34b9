"""Record linkage by exact match on fingerprint columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.operators.joins import Lookup
from foldsmith.operators.ordering import with_sequential_ids


def find_duplicate_clusters(df: DataFrame, fingerprint: Sequence[str]) -> Lookup:
    """Build a lookup of `cluster_size` and `cluster_id` for each fingerprint shared by two or more rows.

    Clusters are numbered from 0 in fingerprint order. Rows with a null in any fingerprint column are ignored.
    """
    sizes = (
        df.dropna(subset=list(fingerprint))
        .groupBy(*fingerprint)
        .agg(F.count("*").alias("cluster_size"))
    )
    return Lookup.of(
        with_sequential_ids(
            sizes.filter("cluster_size > 1"), fingerprint, "cluster_id"
        ),
        fingerprint,
    )
