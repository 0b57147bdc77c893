"""Tests that forests trained one subtree at a time score held-out games like forests trained entirely by MLlib."""

import numpy as np
import pytest

from seesaw.models import binned, deep_forests
from seesaw.models.settings import Forest
from seesaw.models.training import TrainingSet
from seesaw.operators.splits import split_by_time
from tests.planted import FEATURES, make_synthetic_table
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet.of_splits(split_by_time(make_synthetic_table(spark)), FEATURES)


def test_scores_are_independent_of_block_size_and_subtree_threshold(
    training, monkeypatch
):
    hyperparams = [(8, None, 1), (8, 1, 1), (5, 3, 2), (3, 6, 4)]
    settings = [
        Forest(num_trees, max_depth, 2, min_leaf_rows, "all")
        for num_trees, max_depth, min_leaf_rows in hyperparams
    ]
    fold = training.folds(2)[0]
    baseline_df = deep_forests.score_held_out_fold(fold, settings[0], settings)
    monkeypatch.setattr(deep_forests, "BRANCH_GAMES", 40)
    monkeypatch.setattr(binned, "FEWEST_BLOCK_GAMES", 80)
    assert_same_rows(
        deep_forests.score_held_out_fold(fold, settings[0], settings),
        baseline_df,
        tolerance=0,
    )
    assert (
        baseline_df.filter("y_prob between 0 and 1").count()
        == len(settings) * fold.held_out.count()
    )


def test_refitted_model_reproduces_held_out_scores(training, monkeypatch):
    monkeypatch.setattr(deep_forests, "MOST_LEAVES", 0)
    monkeypatch.setattr(deep_forests, "BRANCH_GAMES", 60)
    fold = training.folds(2)[0]
    settings = Forest(trees=6, max_depth=7)
    model = fold.others.fit(settings)
    scores_df = deep_forests.score_held_out_fold(fold, settings, [settings])
    assert_same_rows(
        model.score(fold.held_out).select("y_true", "y_prob"),
        scores_df.drop("place"),
        tolerance=1e-5,
    )
    importances = model.weights()
    assert (
        next(iter(importances)),
        importances["flat"],
        sum(importances.values()),
    ) == ("signal", 0, pytest.approx(1))
