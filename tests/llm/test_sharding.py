"""Test sharding and resharding with round trips, and min-cost flow against an exhaustive search."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from foldsmith.llm.flow import min_cost_flow
from foldsmith.llm.sharding import ShardedCorpus, reshard, write_shards
from tests.llm.corpora import to_multiset, documents, make_edge_case_rows, generate_text

ROWS = [
    (n, generate_text(n % 1400, 5 + n % 1400 % 40)) for n in range(1500)
] + make_edge_case_rows()
MAX_ROW_BYTES = max(len((text or "").encode()) + 16 for _, text in ROWS)


def assert_valid_shard_layout(corpus, expected_rows):
    """Assert that rows match exactly, slots are contiguous and manifest sizes are correct. Return shards by text."""
    actual_rows = corpus.rows().collect()
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    assert to_multiset(
        (row.doc_id, row.text, row["a.b"]) for row in actual_rows
    ) == to_multiset((*row, "other") for row in expected_rows)
    for row in actual_rows:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += len((row.text or "").encode()) + 16
        shards_by_text[row.text].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert corpus.sizes().tolist() == [
        shard_sizes[shard] for shard in range(corpus.n_shards)
    ]
    return shards_by_text


@pytest.fixture(scope="module")
def old(spark, tmp_path_factory):
    return write_shards(
        documents(spark, ROWS), 4, f"{tmp_path_factory.mktemp('shards')}/first layout"
    )


def test_adding_a_shard_minimizes_data_movement(spark, old, tmp_path):
    capacities = old.even_capacities(5)
    result = reshard(old, capacities, str(tmp_path))
    before = assert_valid_shard_layout(old, ROWS)
    after = assert_valid_shard_layout(ShardedCorpus.open(spark, str(tmp_path)), ROWS)
    assert all(len(shards) == 1 for shards in after.values())
    assert np.abs(result.corpus.sizes() - capacities).max() < MAX_ROW_BYTES
    assert result.moved_bytes == sum(
        len((text or "").encode()) + 16
        for _, text in ROWS
        if before[text] != after[text]
    )
    assert result.moved_bytes < capacities[0] + MAX_ROW_BYTES


def test_reshard_rewrites_only_split_files(old, tmp_path):
    a, b, c, d = old.sizes()
    costs = 2 - 2 * np.eye(4, 6)
    costs[2, 4] = 1
    result = reshard(old, [a, b, 0, d // 2, c, d - d // 2], str(tmp_path), costs)
    assert_valid_shard_layout(result.corpus, ROWS)
    assert {file.shard for file in result.rewritten} == {3}
    assert result.transfers[2, 4] == c


def test_splits_duplicate_groups_larger_than_a_shard(spark, tmp_path, any_limits):
    rows = ROWS + [(7, generate_text("hot", 40))] * 800
    skewed = write_shards(documents(spark, rows), 12, f"{tmp_path}/old")
    corpus = reshard(skewed, skewed.even_capacities(10), f"{tmp_path}/new").corpus
    assert_valid_shard_layout(corpus, rows)
    assert np.ptp(corpus.sizes()) < MAX_ROW_BYTES


def test_empty_input_produces_empty_shards(spark, tmp_path):
    empty = write_shards(documents(spark, []), 2, f"{tmp_path}/old")
    assert_valid_shard_layout(
        reshard(empty, empty.even_capacities(3), f"{tmp_path}/new").corpus, []
    )


def test_reshard_raises_on_insufficient_capacity(old, tmp_path):
    with pytest.raises(ValueError, match="don't fit"):
        reshard(old, [10, 10], str(tmp_path))


@pytest.mark.parametrize("seed", range(20))
def test_min_cost_flow_is_optimal(seed):
    rng = np.random.default_rng(seed)
    supplies = rng.integers(1, 3, 3)
    capacities = rng.integers(2, 4, 3)
    costs = rng.integers(0, 9, (3, 3))
    sources = np.repeat(np.arange(3), supplies)
    assignments = (
        targets
        for targets in product(range(3), repeat=len(sources))
        if all(np.bincount(targets, minlength=3) <= capacities)
    )
    flow = min_cost_flow(supplies, capacities, costs)
    assert (
        all(flow.sum(axis=1) == supplies)
        and all(flow.sum(axis=0) <= capacities)
        and flow.min() >= 0
    )
    assert np.sum(flow * costs) == min(
        costs[sources, targets].sum() for targets in assignments
    )
