"""Test fingerprint counting on skewed data, where duplicates of one row make up most of the table."""

from collections import Counter

import numpy as np
import pytest

from foldsmith.llm import census
from foldsmith.llm.jaccard import drop_near_duplicates
from foldsmith.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import to_multiset, documents, generate_text


@pytest.fixture(autouse=True)
def small_groups(spark, monkeypatch):
    monkeypatch.setattr("foldsmith.llm.documents.COPIES_PER_LANE", 64)
    spark.conf.set(census.GROUP_BYTES.key, 10_000)
    yield
    spark.conf.unset(census.GROUP_BYTES.key)


def test_heavily_duplicated_rows_are_split_across_groups_and_fully_counted(spark):
    def compute_fingerprints(texts):
        return texts.word_hashes(texts.words()), True

    def compute_stats(texts, get_counts):
        counts = get_counts(texts.word_hashes(texts.words())).astype(np.int64)
        return np.arange(len(counts)), {
            "seen": counts,
            "group_rows": np.full(len(counts), len(counts)),
        }

    rows = (
        [(1, "often")] * 640
        + [(None, "unnamed")] * 449
        + [(2, "often"), (3, "once"), *[(4, "twice")] * 2]
    )
    docs_df = documents(spark, rows)
    counts = Counter(text for _, text in rows) - Counter(["once"])
    result_rows = census.map_with_fingerprint_counts(
        docs_df, compute_fingerprints, compute_stats, "seen long, group_rows long"
    ).collect()
    expected = [(doc_id, counts[text]) for doc_id, text in rows]
    assert to_multiset(
        (row.document.doc_id, row.seen) for row in result_rows
    ) == to_multiset(expected)
    assert max(row.group_rows for row in result_rows) < len(rows) / 5


def test_dedup_operators_handle_heavily_duplicated_row(spark):
    text = generate_text("repeated", 60)
    docs_df = documents(
        spark,
        [(5, text)] * 100 + [(6, text + " more"), (7, generate_text("alone", 60))],
    )
    assert to_multiset(drop_near_duplicates(docs_df).select("doc_id")) == to_multiset(
        [(5,), (7,)]
    )
    removed_counts_df = remove_repeated_bytes(docs_df).select("doc_id", "n_removed")
    assert to_multiset(removed_counts_df) == to_multiset(
        [(5, len(text.encode()))] * 100 + [(6, len(text.encode())), (7, 0)]
    )
