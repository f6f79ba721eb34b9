"""Test the containment search against a brute-force comparison of all benchmark items and documents."""

import random
import re

import pytest

from foldsmith.batches import create_local_dataframe
from foldsmith.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import get_physical_plan

BENCHMARK_ITEMS = [
    (n, generate_text(f"item {n}", size))
    for n, size in enumerate([5, 6, 9, 14, 19, 20, 36, 69, 300])
]
EDGE_CASE_ITEMS = [
    (50, None),
    (51, ""),
    (52, "just two"),
    (None, generate_text("twice", 12)),
    BENCHMARK_ITEMS[3],
    (4, generate_text("one id", 12)),
]


def make_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def make_contaminated_rows():
    """Return rows with truncated, edited or split items, so many containment scores are near the threshold."""
    rng = random.Random(3)
    texts = [
        generate_text("long", 30_000) + " " + BENCHMARK_ITEMS[0][1] + ".",
        BENCHMARK_ITEMS[6][1].upper().replace(" ", ",\n"),
    ]
    for _ in range(150):
        tokens = rng.choice(BENCHMARK_ITEMS)[1].split()
        tokens = tokens[: len(tokens) - rng.randrange(len(tokens) // 3 + 1)]
        split_at = rng.randrange(len(tokens))
        parts = (
            [tokens]
            if rng.random() < 0.6
            else [tokens[max(split_at - 4, 0) :], ["then"], tokens[:split_at]]
        )
        texts.append(
            " ".join(
                [*words(rng.random(), 30), *(word for part in parts for word in part)]
            )
        )
    return [
        *enumerate(texts),
        (800, " ".join(text for _, text in BENCHMARK_ITEMS)),
        *make_edge_case_rows(),
    ]


def shingles(text):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)}


def test_find_leaks_matches_brute_force_containment(spark, any_limits):
    items = [
        (item_id, shingles(text))
        for item_id, text in set(BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
        if shingles(text)
    ]
    docs = [(doc_id, shingles(text)) for doc_id, text in set(make_contaminated_rows())]
    scored_pairs = [
        (doc_id, item_id, len(item & doc) / len(item))
        for doc_id, doc in docs
        for item_id, item in items
    ]
    leaks_df = find_leaks(
        documents(spark, make_contaminated_rows()),
        make_benchmark_df(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS),
    )
    assert to_multiset(leaks_df.drop("document")) == to_multiset(
        pair for pair in scored_pairs if pair[2] >= 0.8
    )
    assert any(containment == 0.8 for *_, containment in scored_pairs)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(leaks_df)
    )


def test_flags_or_drops_entire_contaminated_rows(spark):
    docs_df = documents(
        spark,
        [
            (1, BENCHMARK_ITEMS[2][1]),
            (1, BENCHMARK_ITEMS[2][1]),
            (1, "clean"),
            (None, BENCHMARK_ITEMS[0][1]),
            (None, None),
        ],
    )
    flagged_df = flag_contaminated(
        docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS)
    ).select("contaminated", "n_items", "containment")
    assert to_multiset(flagged_df) == to_multiset(
        [(True, 1, 1.0)] * 3 + [(False, 0, 0.0)] * 2
    )
    assert to_multiset(
        drop_contaminated(docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS))
    ) == to_multiset(docs_df.filter("text IS NULL OR text = 'clean'"))


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ITEMS), (BENCHMARK_ITEMS, [])]
)
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    assert drop_contaminated(
        documents(spark, rows), make_benchmark_df(spark, items)
    ).count() == len(rows)
