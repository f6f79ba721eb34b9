"""Test exact deduplication, snapshots and fuse filters."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldsmith.llm import exact_dedup
from foldsmith.llm.exact_dedup import (
    Snapshot,
    find_seen_texts,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from foldsmith.llm.fuse import FuseFilter
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    make_overlapping_passage_rows,
    generate_text,
)
from tests.support import get_physical_plan


def expected_groups(rows):
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[hashlib.sha256((text or "").encode().lower()).hexdigest()].append(
            doc_id
        )
    for digest, doc_ids in ids_by_digest.items():
        max_id = max(set(doc_ids) - {None}, default=None)
        for position, doc_id in enumerate(doc_ids):
            yield doc_id, max_id, len(doc_ids), position == doc_ids.index(
                max_id
            ), digest


def test_keeps_max_id_per_text(spark, any_limits):
    rows = [
        *make_overlapping_passage_rows(),
        (600, "École"),
        (601, "école"),
        (602, "ÉCOLE"),
        (603, "Tie"),
        (603, "tie"),
    ]
    assert to_multiset(
        exact_duplicate_groups(documents(spark, rows), 3).drop("document")
    ) == to_multiset(expected_groups(rows))


def test_skewed_duplicates_are_grouped_correctly_and_spread_across_partitions(
    spark, any_limits, monkeypatch
):
    monkeypatch.setattr("foldsmith.llm.documents.COPIES_PER_LANE", 16)
    rows = [
        *((n, "Hot") for n in range(500)),
        *[(500, "hot")] * 700,
        *[(None, "unnamed")] * 33,
        (501, "cold"),
    ]
    groups_df = exact_duplicate_groups(documents(spark, rows)).drop("document")
    result_rows = groups_df.select("*", F.spark_partition_id()).collect()
    assert to_multiset(row[:-1] for row in result_rows) == to_multiset(
        expected_groups(rows)
    )
    assert (
        max(Counter(row[-1] for row in result_rows if row.doc_id == 500).values())
        < 700 / 3
    )


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda content: F.xxhash64(content) % 2)
    groups_df = exact_duplicate_groups(documents(spark, make_edge_case_rows()))
    assert get_physical_plan(groups_df).count("ArrowEvalPython") == 1
    assert to_multiset(groups_df.drop("document")) == to_multiset(
        expected_groups(make_edge_case_rows())
    )


def test_finds_previously_seen_texts_in_reopened_snapshot(spark, tmp_path):
    def write_snapshot(name, seeds):
        return Snapshot.write(
            documents(spark, [(seed, generate_text(seed, 5)) for seed in seeds]),
            f"{tmp_path}/{name}",
        )

    write_snapshot("monday", range(100))
    previous = Snapshot.open(spark, f"{tmp_path}/monday")
    incoming = write_snapshot("tuesday", [95, *range(95, 600)])
    seen_df = find_seen_texts(incoming, [previous])
    assert to_multiset(seen_df.select("keep_id", "copies")) == to_multiset(
        zip(range(95, 100), [2, 1, 1, 1, 1])
    )
    assert 5 <= previous.screen(incoming).count() < 20


def test_snapshots_lowercase_only_ascii_without_python_udfs(
    spark, tmp_path, monkeypatch
):
    plans, original_write = [], exact_dedup.write_once
    monkeypatch.setattr(
        exact_dedup,
        "write_once",
        lambda *args: plans.append(get_physical_plan(args[0])) or original_write(*args),
    )
    docs_df = documents(spark, list(enumerate(["PLAIN I", "ÉCOLE İ \u212a 😀Z", None])))
    texts_df = Snapshot.write(docs_df, f"{tmp_path}/snapshot").texts
    assert {row.content for row in texts_df.collect()} == {
        "plain i",
        "École İ \u212a 😀z",
        "",
    }
    assert "Python" not in plans[0]


def test_drop_exact_duplicates_preserves_all_columns(spark):
    docs_df = documents(
        spark, [(1, "a"), (2, "A"), (2, "A"), (None, "b"), (3, None), (4, "")]
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [(2, "A"), (None, "b"), (4, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("n_keys", [0, 1, 2, 7, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(n_keys):
    keys = np.random.default_rng(n_keys).integers(-(2**63), 2**63, n_keys + 100_000)
    fuse_filter = FuseFilter.build(keys[:n_keys])
    assert fuse_filter.may_contain(keys[:n_keys]).all()
    assert fuse_filter.may_contain(keys[n_keys:]).mean() < 0.006
    assert len(fuse_filter.cells) < 1.2 * n_keys + 1000
