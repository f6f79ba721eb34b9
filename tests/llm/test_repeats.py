"""Test word- and byte-level passage deduplication against brute-force sliding-window implementations."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldsmith.llm.block_anchors import remove_repeated_words
from foldsmith.llm.induced_sorting import compute_permuted_lcp, build_suffix_array
from foldsmith.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    to_multiset,
    by_id,
    documents,
    make_overlapping_passage_rows,
    find_true_runs,
)


def remove_repeated_word_spans(rows, width):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=by_id):
        words_with_whitespace = re.findall(r"\S+\s*", text or "", re.ASCII)
        words, removal_mask = re.findall(r"\S+", text or "", re.ASCII), [False] * len(
            words_with_whitespace
        )
        for start in range(len(words) - width + 1):
            if (window := tuple(words[start : start + width])) in seen:
                removal_mask[start : start + width] = [True] * width
            seen.add(window)
        deduped_text = "".join(
            word
            for word, is_removed in zip(words_with_whitespace, removal_mask)
            if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            sum(removal_mask),
            find_true_runs(removal_mask),
            deduped_text,
        )
    return [results[row] for row in rows]


def remove_repeated_byte_spans(rows, width):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[start : start + width]
        for _, data in encoded
        for start in range(len(data) - width + 1)
    )
    for doc_id, data in encoded:
        removal_mask = [False] * len(data)
        for start in range(len(data) - width + 1):
            if counts[data[start : start + width]] > 1:
                removal_mask[start : start + width] = [True] * width
        yield doc_id, len(data), sum(removal_mask), find_true_runs(removal_mask), bytes(
            b for b, is_removed in zip(data, removal_mask) if not is_removed
        )


def outcome(deduped_df, size_col):
    rows = deduped_df.select("doc_id", size_col, "n_removed", "spans", "kept").collect()
    return to_multiset(
        (*row[:3], tuple(map(tuple, row.spans)), row.kept) for row in rows
    )


def test_removes_repeated_word_spans_after_first_occurrence(spark, any_limits):
    deduped_df = remove_repeated_words(
        documents(spark, make_overlapping_passage_rows())
    )
    assert outcome(deduped_df, "n_words") == to_multiset(
        remove_repeated_word_spans(make_overlapping_passage_rows(), 20)
    )
    assert {"text", "document", "a.b"} < set(deduped_df.columns)


def test_removes_all_occurrences_of_repeated_byte_spans(spark, any_limits):
    deduped_df = remove_repeated_bytes(
        documents(spark, make_overlapping_passage_rows())
    )
    assert outcome(deduped_df, "n_bytes") == to_multiset(
        remove_repeated_byte_spans(make_overlapping_passage_rows(), 200)
    )


def test_supports_custom_window_widths(spark):
    rows = [*make_overlapping_passage_rows(), (500, "z" * 51), (501, "q" * 50)]
    docs_df = documents(spark, rows)
    assert outcome(remove_repeated_words(docs_df, 7), "n_words") == to_multiset(
        remove_repeated_word_spans(rows, 7)
    )
    assert outcome(remove_repeated_bytes(docs_df, 50), "n_bytes") == to_multiset(
        remove_repeated_byte_spans(rows, 50)
    )


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
@pytest.mark.parametrize("rows", [[], [(None, None)]], ids=["empty", "all_null"])
def test_removes_nothing_from_empty_or_null_input(spark, remove, rows):
    assert [row.n_removed for row in remove(documents(spark, rows)).collect()] == [
        0
    ] * len(rows)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=30), st.integers(1, 5))
def test_suffix_array_and_lcp_match_brute_force(symbols, n_repeats):
    text = symbols * n_repeats + [0]
    suffix_array = build_suffix_array(np.array(text, np.int16))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    predecessors, lcp = compute_permuted_lcp(np.array(text, np.int16), suffix_array)
    assert lcp.tolist() == [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in enumerate(predecessors)
    ]
