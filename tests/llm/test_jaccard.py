"""Test the Jaccard similarity join and connected components against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from foldsmith.batches import create_local_dataframe
from foldsmith.llm.components import connected_components
from foldsmith.llm.jaccard import (
    SimilarityRule,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    words,
)


def make_near_duplicate_rows():
    """Return clusters near the similarity threshold: edited copies, a sliding-window chain and shared boilerplate."""
    rng, texts = random.Random(2), []
    for cluster_id, size in enumerate([60, 12, 12, 5, 2]):
        for _ in range(size):
            tokens = words(f"family {cluster_id}", 130)
            for _ in range(rng.randrange(1, 5)):
                tokens[rng.randrange(0, 130, 5)] = rng.choice(["this", "that"])
            texts.append(" ".join(tokens))
    texts += [
        " ".join(words("chain", 400)[start : start + 100]) for start in range(0, 240, 6)
    ]
    texts += [
        generate_text("boilerplate", 100) + " " + generate_text(n, 3 + n)
        for n in range(20)
    ]
    # These pairs share 17 and 16 of their 20 four-word shingles, so the first has a similarity of exactly 0.85.
    texts += [
        generate_text("edge", 23),
        generate_text("edge", 20),
        generate_text("other edge", 23),
        generate_text("other edge", 19),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (700, generate_text("long", 30_000)),
        (701, generate_text("long", 29_000)),
    ]


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, 1))
        if tokens
    )


def links(shingle_sets, threshold):
    pairs = (
        (i, j, a, b)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if not a.isdisjoint(b)
    )
    return {
        (i, j): similarity
        for i, j, a, b in pairs
        if (similarity := Fraction(len(a & b), len(a | b))) >= threshold
    }


def find_connected_components(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        for node in (merged := components[a] | components[b]):
            components[node] = merged
    return components


def test_groups_match_connected_components_of_similarity_graph(spark, any_limits):
    rows = make_near_duplicate_rows() + make_edge_case_rows()
    shingle_sets = [shingles(text, 4) for _, text in rows]
    components = find_connected_components(
        len(rows), links(shingle_sets, Fraction(85, 100))
    )
    min_ids = [
        min({rows[node][0] for node in component} - {None}, default=None)
        for component in components
    ]
    groups_df = near_duplicate_groups(documents(spark, rows), SimilarityRule(4, 0.85))
    expected = zip((doc_id for doc_id, _ in rows), map(len, shingle_sets), min_ids)
    assert to_multiset(
        groups_df.select("doc_id", "n_shingles", "component_id")
    ) == to_multiset(expected)


@pytest.mark.parametrize("n_orders", [1, 4])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, n_orders):
    rows = make_near_duplicate_rows()[:-2]
    shingle_sets = [shingles(text, 5) for _, text in rows]
    pairs_df, members_df = find_similar_pairs(
        documents(spark, rows), SimilarityRule(n_orders=n_orders)
    )
    canonical_ids = [shingle_sets.index(shingle_set) for shingle_set in shingle_sets]
    expected = [
        (a, b, float(similarity))
        for (a, b), similarity in links(shingle_sets, Fraction(4, 5)).items()
        if {a, b} <= set(canonical_ids)
    ]
    assert to_multiset(pairs_df) == to_multiset(expected)
    assert to_multiset(members_df) == to_multiset(enumerate(canonical_ids))


def test_keeps_one_row_per_group(spark):
    text = generate_text(0, 100)
    docs_df = documents(
        spark,
        [
            (None, text),
            (4, text + " more"),
            (4, text + " more"),
            (7, text),
            (8, None),
            (9, None),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id", "kept")) == to_multiset(
        [(4, "other"), (8, "other"), (9, "other")]
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, -n) for n in range(1, 300)]
        + [(2000, 2000)]
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        labels = dict(
            connected_components(
                create_local_dataframe(spark, edges, "a long, b long")
            ).collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert all(labels[a] == labels[b] for a, b in edges)
    assert len(set(labels.values())) == 3
