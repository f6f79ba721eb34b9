"""Tests for random forests trained on binned examples."""

import numpy as np
import pytest

from foldsmith.models import forests
from foldsmith.models.forests import BinnedForest
from tests import test_growth
from tests.test_growth import predict_with_exact_tree, scored

rows, table = test_growth.rows, test_growth.table


def test_trees_choose_best_splits_and_respect_min_split(rows, table):
    learner = BinnedForest(
        2, max_depth=3, feature_share=1.0, min_split=100, resample=False
    )
    actual = scored(rows, table, learner).assign(w=1.0)
    for fold in (0, 1):
        train = actual[actual.fold == 1 - fold]
        holdout = actual[actual.fold == fold]
        np.testing.assert_allclose(
            holdout.score, predict_with_exact_tree(train, holdout, 3, min_split=100)
        )


def test_bootstrap_sample_matches_training_size_and_contains_only_training_rows(table):
    draw_sample = forests._draw_training_sample

    def count_draws(batch, selected):
        return np.bincount(
            draw_sample(0, (1, 2), True, (1, 1), batch).rows, minlength=len(selected)
        )

    draw_counts = table.scored(
        lambda batch: np.ones(len(batch.folds)), count_draws
    ).toPandas()
    assert not draw_counts.score[draw_counts.fold != 1].any()
    assert draw_counts.score[draw_counts.fold == 1].mean() == pytest.approx(1, abs=0.15)
    assert (draw_counts.score[draw_counts.fold == 1] == 0).mean() == pytest.approx(
        1 / np.e, abs=0.08
    )
