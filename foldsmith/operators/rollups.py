"""Aggregate child tables into one row of features per entity.

`roll_up` partially aggregates an entity's rows before the shuffle, regardless of their number. A single
aggregate with hundreds of outputs would be too wide for efficient Spark code generation. Each row is
therefore exploded into a few narrow chunks, identified by `piece`, that share one small aggregate, and
`merge_rollups` concatenates each entity's chunks.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.sqltext import double_array_sql, literal, quoted
from foldsmith.operators.encoding import OneHotEncoding
from foldsmith.operators.features import FEATURES, FeatureTable
from foldsmith.operators.joins import SkewedKeys, Lookup, left_join_lookups
from foldsmith.operators.reshaping import melt, union_all

Measures = Mapping[str, Sequence[str]]

# SQL template and number of aggregation buffer fields for each statistic. All of them ignore nulls,
# and a sum of only nulls is 0.
STATISTICS = {
    "min": ("min({})", 1),
    "max": ("max({})", 1),
    "mean": ("avg({})", 2),
    "sum": ("coalesce(sum({}), 0)", 1),
    "var": ("var_samp({})", 3),
    "count": ("count({})", 1),
    "distinct": ("count(DISTINCT {})", 1),
}
AGG_BUFFERS_PER_CHUNK = 64


@dataclass(frozen=True)
class Segment:
    """Column statistics to compute over the rows that match a SQL predicate.

    Output columns are named `<name>_<column>_<statistic>`, unless overridden in `renamed`.
    `counted` adds the row count, `<name>_count`.
    """

    name: str
    measures: Measures
    where: str = "true"
    counted: bool = False
    renamed: Mapping[str, str] = field(default_factory=dict)

    def column(self, measure: str, statistic: str) -> str:
        name = f"{self.name}_{measure}_{statistic}"
        return self.renamed.get(name, name)

    @property
    def marker(self) -> str:
        """The name of an output column that is null if and only if the entity has no rows in the segment."""
        if self.counted:
            return f"{self.name}_count"
        for measure, statistics in self.measures.items():
            if "sum" in statistics:
                return self.column(measure, "sum")
        raise ValueError(
            f"Segment {self.name} needs a count or a sum to tell whether it is empty"
        )


@dataclass(frozen=True)
class Rollup:
    """Aggregated `features` per key and chunk ID (`piece`), with each chunk's feature names and types."""

    rows: DataFrame
    pieces: Sequence[Mapping[str, str]]


def _result_type(statistic: str, column_type: str) -> str:
    if statistic in ("min", "max"):
        return column_type
    is_integral = (
        statistic in ("count", "distinct")
        or statistic == "sum"
        and column_type.endswith("int")
    )
    return "bigint" if is_integral else "double"


def _chunk_measures(measures: Measures) -> list[tuple[str, ...]]:
    """Split the measures into chunks of roughly equal length, each narrow enough for one aggregate."""
    n_buffers = sum(
        STATISTICS[statistic][1]
        for statistics in measures.values()
        for statistic in statistics
    )
    n_chunks = math.ceil(n_buffers / AGG_BUFFERS_PER_CHUNK)
    return list(itertools.batched(measures, math.ceil(len(measures) / n_chunks)))


def _explode_chunks(
    rows: DataFrame,
    key: str,
    conditions: Sequence[str],
    chunks: Sequence[Sequence[str]],
) -> DataFrame:
    """Emit one row per matching condition, with the chunk ID in `piece` and the chunk's values in `slot_<n>`."""
    measures = dict.fromkeys(measure for chunk in chunks for measure in chunk)
    ids_sql = ", ".join(
        f"if({condition}, {chunk_id}, NULL)"
        for chunk_id, condition in enumerate(conditions)
    )
    offsets = ", ".join(str(list(measures).index(chunk[0])) for chunk in chunks)
    packed_df = rows.selectExpr(
        quoted(key),
        f"{double_array_sql(measures)} AS measures",
        f"array({ids_sql}) AS pieces",
    )
    long_df = packed_df.selectExpr("*", "explode(pieces) AS piece").filter(
        "piece IS NOT NULL"
    )
    slots = (
        f"get(measures, start + {slot}) AS slot_{slot}"
        for slot in range(max(map(len, chunks)))
    )
    return long_df.selectExpr("*", f"get(array({offsets}), piece) AS start").selectExpr(
        quoted(key), "piece", *slots
    )


def roll_up(rows: DataFrame, key: str, segments: Sequence[Segment]) -> Rollup:
    """Compute the statistics for all segments in one scan. All statistics of an empty segment are null."""
    chunks = _chunk_measures(
        {
            measure: stats
            for segment in segments
            for measure, stats in segment.measures.items()
        }
    )
    column_types = dict(rows.dtypes)
    schemas = []
    chunk_specs = []
    chunk_ids_by_sql = defaultdict(list)
    for segment in segments:
        segment_chunks = [
            chunk for chunk in chunks if not segment.measures.keys().isdisjoint(chunk)
        ] or chunks[:1]
        for chunk in segment_chunks:
            schema, agg_exprs = {}, []
            for slot, measure in enumerate(chunk):
                for statistic in segment.measures.get(measure, ()):
                    schema[segment.column(measure, statistic)] = _result_type(
                        statistic, column_types[measure]
                    )
                    agg_exprs.append(STATISTICS[statistic][0].format(f"slot_{slot}"))
            if segment.counted and chunk is segment_chunks[-1]:
                schema[segment.marker] = "bigint"
                agg_exprs.append("count(1)")
            chunk_ids_by_sql[", ".join(agg_exprs)].append(str(len(schemas)))
            schemas.append(schema)
            chunk_specs.append((segment.where, chunk))

    cases = (
        f"WHEN piece IN ({', '.join(chunk_ids)}) THEN array({sql})"
        for sql, chunk_ids in chunk_ids_by_sql.items()
    )
    features = F.expr(
        f"cast(CASE {' '.join(cases)} END AS array<double>) AS {FEATURES}"
    )
    return Rollup(
        _explode_chunks(rows, key, *zip(*chunk_specs))
        .groupBy(key, "piece")
        .agg(features),
        schemas,
    )


def roll_up_with_categories(
    rows: DataFrame,
    key: str,
    segments: Sequence[Segment],
    encoder: OneHotEncoding,
    statistics: Sequence[str] = ("mean",),
) -> Rollup:
    """Apply `roll_up`, adding `statistics` of every one-hot indicator column to the first segment.

    The mean of an indicator is the fraction of the entity's rows in that category.
    """
    first, *others = segments
    extended_segment = replace(
        first, measures={**first.measures, **dict.fromkeys(encoder.names, statistics)}
    )
    return roll_up(
        encoder.with_indicator_columns(rows), key, [extended_segment, *others]
    )


def roll_up_partitioned(
    rows: DataFrame, key: str, n_partitions: int, agg_fn: Callable[[DataFrame], Rollup]
) -> Rollup:
    """Repartition by key before `agg_fn`, to shuffle input rows instead of their much wider aggregation buffers.

    Skewed keys with too many rows for one task are scanned separately and partially aggregated before the shuffle.
    """
    skewed_keys = SkewedKeys.of(rows, [key])
    if not skewed_keys.lanes:
        return agg_fn(rows.repartition(n_partitions, key))
    is_skewed = skewed_keys.holds([key])
    regular = agg_fn(rows.filter(~is_skewed).repartition(n_partitions, key))
    skewed = agg_fn(rows.filter(is_skewed))
    return replace(
        regular, rows=regular.rows.union(skewed.rows.repartition(n_partitions, key))
    )


def merge_rollups(rollups: Sequence[Rollup], key: str) -> FeatureTable:
    """Merge the features of all rollups into one row per key, filling missing chunks with nulls.

    No shuffle is needed if all rollups are co-partitioned by the key.
    """
    schemas, chunk_dfs = [], []
    for rollup in rollups:
        chunk_dfs.append(
            rollup.rows.selectExpr(
                quoted(key), f"piece + {len(schemas)} AS piece", FEATURES
            )
        )
        schemas += rollup.pieces
    types = {name: sql_type for schema in schemas for name, sql_type in schema.items()}
    if len(types) < sum(map(len, schemas)):
        raise ValueError("Two statistics have the same name")
    if len(schemas) == 1:
        return FeatureTable(chunk_dfs[0].drop("piece"), types)
    # Each chunk occurs at most once per key. Pivoting with `first` needs one sort, which a join on the key reuses.
    # Collecting the chunks into a list would sort in both aggregation phases, and again for the join.
    agg_exprs = (
        F.expr(f"first(if(piece = {n}, {FEATURES}, NULL), true) AS piece_{n}")
        for n in range(len(schemas))
    )
    arrays_sql = ", ".join(
        f"coalesce(piece_{n}, {_null_array_sql(schema)})"
        for n, schema in enumerate(schemas)
    )
    pivoted_df = union_all(chunk_dfs).groupBy(key).agg(*agg_exprs)
    return FeatureTable(
        pivoted_df.selectExpr(quoted(key), f"concat({arrays_sql}) AS {FEATURES}"), types
    )


def _null_array_sql(types: Mapping[str, str]) -> str:
    return f"array_repeat(double(NULL), {len(types)})"


def assemble_features(
    entities: FeatureTable, children: FeatureTable, key: str
) -> FeatureTable:
    """Append merged rollups to each entity's features. Entities without child rows get nulls, even for counts."""
    # The join key is unique on both sides, so there is no skew, and the join reuses the shuffle from `merge_rollups`.
    joined_df = entities.rows.join(
        children.rows.withColumnRenamed(FEATURES, "_rolled").hint("merge"), key, "left"
    )
    table = entities.with_rows(joined_df).append(
        F.expr(f"coalesce(_rolled, {_null_array_sql(children.types)})"), children.types
    )
    return table.with_rows(table.rows.drop("_rolled"))


def unpivot_by_measure(
    table: FeatureTable, segments: Sequence[Segment], statistics: Sequence[str]
) -> DataFrame:
    """Unpivot merged rollups to one row per non-empty `segment` and `measure`, with `stat_<statistic>` columns."""
    row_specs = [
        (
            segment,
            {"segment": segment.name, "measure": measure},
            {
                f"stat_{name}": (
                    segment.column(measure, name) if name in computed_stats else None
                )
                for name in statistics
            },
        )
        for segment in segments
        for measure, computed_stats in segment.measures.items()
    ]
    return _unpivot(table, row_specs, {f"stat_{name}": "double" for name in statistics})


def unpivot_by_segment(
    table: FeatureTable, segments: Sequence[Segment], measures: Measures
) -> DataFrame:
    """Unpivot merged rollups to one row per non-empty `segment`, with `<column>_<statistic>` columns."""
    output_cols = {
        f"{measure}_{name}": (measure, name)
        for measure in measures
        for name in measures[measure]
    }
    row_specs = [
        (
            segment,
            {"segment": segment.name},
            {name: segment.column(*pair) for name, pair in output_cols.items()},
        )
        for segment in segments
    ]
    return _unpivot(
        table,
        row_specs,
        {name: table.types[source] for name, source in row_specs[0][2].items()},
    )


def _unpivot(
    table: FeatureTable, row_specs: Sequence[tuple], types: Mapping[str, str]
) -> DataFrame:
    """Emit one row per spec of (segment, string labels, source feature per column), skipping empty segments."""
    structs = []
    for segment, labels, sources in row_specs:
        positions_sql = ", ".join(
            str(table.positions.get(name, -1))
            for name in [segment.marker, *sources.values()]
        )
        labels_sql = ", ".join(
            f"{literal(label)} AS {name}" for name, label in labels.items()
        )
        structs.append(f"struct({labels_sql}, array({positions_sql}) AS places)")
    exploded_df = table.rows.selectExpr("*", f"inline(array({', '.join(structs)}))")
    value_exprs = (
        f"cast(get({FEATURES}, places[{index}]) AS {sql_type}) AS {name}"
        for index, (name, sql_type) in enumerate(types.items(), start=1)
    )
    non_empty_df = exploded_df.filter(f"get({FEATURES}, places[0]) IS NOT NULL")
    return non_empty_df.selectExpr("*", *value_exprs).drop(FEATURES, "places")


def category_shares(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return `n_rows` and its `share` of the key's rows per key, `attribute` (column) and `category` (null included)."""
    totals = Lookup.of(rows.groupBy(key).agg(F.count("*").alias("n_all")), [key])
    long_df = melt(rows, columns, "string", keep=[key]).toDF(
        key, "attribute", "category"
    )
    counts_df = long_df.groupBy(key, "attribute", "category").agg(
        F.count("*").alias("n_rows")
    )
    return (
        left_join_lookups(counts_df, totals)
        .withColumn("share", F.expr("n_rows / n_all"))
        .drop("n_all")
    )
