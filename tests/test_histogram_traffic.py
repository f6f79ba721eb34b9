"""Tests that adding partitions produces the same trees without shuffling more histograms."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldsmith.models import growth
from foldsmith.models.boosting import BoostedClassifier
from foldsmith.models.examples import as_examples
from foldsmith.models.forests import BinnedForest
from foldsmith.models.validation import binned_folds
from foldsmith.operators.features import FeatureTable
from tests import test_growth
from tests.test_growth import FEATURE_NAMES

rows = test_growth.rows


@pytest.fixture(scope="module")
def layouts(spark, rows):
    """Yield the same binned examples in two layouts: a single partition, and two partitions per core."""
    n_partitions = 2 * max(spark.sparkContext.defaultParallelism, 2)
    examples = as_examples(
        FeatureTable.pack(rows.repartition(n_partitions), FEATURE_NAMES), "id", "y"
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        with binned_folds(examples, 2, max_bins=32) as single_partition:
            blocks_df = single_partition.blocks.repartition(
                n_partitions
            ).localCheckpoint()
            yield single_partition, replace(
                single_partition, blocks=blocks_df, n_partitions=n_partitions
            )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def assert_same_scores_from_few_histograms(layouts, learner, monkeypatch):
    (single_partition, multi_partition), histogram_dfs, union_all = (
        layouts,
        [],
        growth.union_all,
    )
    expected = learner.fit_folds(single_partition, 2)
    monkeypatch.setattr(
        growth,
        "union_all",
        lambda dfs: histogram_dfs.append(union_all(dfs)) or histogram_dfs[-1],
    )
    actual = learner.fit_folds(multi_partition, 2)

    def predict(model):
        return (
            single_partition.scored(
                lambda batch: np.ones(len(batch.folds)), model.predictor()
            )
            .toPandas()
            .score
        )

    for actual_model, expected_model in zip(actual, expected, strict=True):
        assert actual_model.importances.any()
        np.testing.assert_allclose(
            predict(actual_model), predict(expected_model), rtol=1e-6
        )
    max_histograms_per_node = (
        histogram_dfs[0].groupBy("tree", "node").count().agg(F.max("count")).first()[0]
    )
    assert max_histograms_per_node <= multi_partition.n_partitions / 2


def test_randomised_trees_combine_histograms_before_shuffle(layouts, monkeypatch):
    learner = BinnedForest(2, max_depth=3, feature_share=0.4, resample=False)
    assert_same_scores_from_few_histograms(layouts, learner, monkeypatch)


def test_tree_level_exceeding_memory_limit_is_grown_in_multiple_passes(
    layouts, monkeypatch
):
    monkeypatch.setattr(growth, "SLOTS_PER_TASK", 30)
    assert_same_scores_from_few_histograms(
        layouts, BinnedForest(1, max_depth=2, feature_share=1.0), monkeypatch
    )


@pytest.mark.parametrize("n_partitions", [9, 45, 4500])
def test_wide_tree_level_uses_fewest_shards_that_saturate_cores(n_partitions):
    assert growth._plan_task_layout(
        n_partitions, cores=12, n_trees=40, n_slots=10**8
    ) == (3, 4)


def test_weighted_boosting_combines_histograms_before_shuffle(layouts, monkeypatch):
    learner = BoostedClassifier(
        rounds=2,
        rate=0.5,
        max_depth=2,
        min_leaf_rows=20,
        row_share=0.7,
        positive_weight=5.0,
    )
    assert_same_scores_from_few_histograms(layouts, learner, monkeypatch)


def test_bootstrapped_forests_combine_histograms_before_shuffle(layouts, monkeypatch):
    learner = BinnedForest(2, max_depth=3, feature_share=0.2, min_split=10)
    assert_same_scores_from_few_histograms(layouts, learner, monkeypatch)
