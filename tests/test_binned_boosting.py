"""Tests that gradient boosting on blocks of binned rows produces the same trees as MLlib."""

import gc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from seesaw.jobs.model_choice import train_and_select
from seesaw.models import binned, boosting
from seesaw.models.model import Model
from seesaw.models.settings import Boosting
from seesaw.models.training import TrainingSet
from seesaw.operators.splits import split_by_time
from tests.planted import FEATURES, make_synthetic_table
from tests.support import assert_same_rows

SETTINGS = Boosting(
    rounds=4, max_depth=3, learning_rate=0.3, min_leaf_weight=5, min_split_gain=0.2
)


@pytest.fixture(scope="module")
def games(spark):
    return split_by_time(make_synthetic_table(spark))


@pytest.fixture(scope="module")
def training(games):
    return TrainingSet.of_splits(games, FEATURES)


@pytest.fixture(scope="module")
def by_mllib(training):
    return training.fit(SETTINGS)


@pytest.fixture(autouse=True)
def as_if_many_games(by_mllib, monkeypatch):
    monkeypatch.setattr("seesaw.models.training.MANY_GAMES", 0)
    monkeypatch.setattr("seesaw.models.binned_boosting.CHECKPOINT_ROUNDS", 2)
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda *_: pytest.fail("the games were visited one by one"),
    )


def test_model_matches_mllib_after_save_and_load(
    spark, tmp_path, training, games, by_mllib
):
    training.fit(SETTINGS).save(spark, str(tmp_path))
    assert_same_rows(
        Model.load(spark, str(tmp_path)).score(games),
        by_mllib.score(games),
        tolerance=1e-6,
    )


def test_fit_is_independent_of_block_size_and_other_fits_in_batch(
    training, games, monkeypatch
):
    subsampled_settings = replace(SETTINGS, rounds=2, row_share=0.8, feature_share=0.5)
    standalone_model = training.fit(subsampled_settings)
    monkeypatch.setattr(binned, "FEWEST_BLOCK_GAMES", 150)
    monkeypatch.setattr("seesaw.models.binned_boosting.MOST_COLLECTED_BINS", 0)
    batched_model, stump = replace(training).fit_boosted(
        [subsampled_settings, Boosting(rounds=1, max_depth=1)], 2
    )
    assert_same_rows(
        batched_model.score(games), standalone_model.score(games), tolerance=0
    )
    assert stump.classifier.totalNumNodes == 3


def test_successive_halving_shares_data_passes_on_large_dataset(training):
    result = boosting.race(
        training, [boosting.HalvingStage(3, 1), boosting.HalvingStage(1, 2)]
    )
    assert [trial.rounds_used for trial in result.heats] == [1, 1, 1, 2]
    assert result.best.trees == 2 and result.winner.val_roc_auc > 0.8
    assert (
        len(result.best.classifier.evaluateEachIteration(training.validation_examples))
        == 2
    )


def test_training_job_reports_importances_for_binned_model(spark, tmp_path, by_mllib):
    report_df = train_and_select(
        make_synthetic_table(spark), str(tmp_path), candidates={"own": SETTINGS}
    ).report()
    importances = dict(
        report_df.filter("model = 'own' and section = 'importance'")
        .select("name", "value")
        .collect()
    )
    assert importances == pytest.approx(by_mllib.weights(), abs=1e-6)


def test_importances_match_mllib_and_are_zero_without_splits(
    spark, training, games, by_mllib
):
    assert_same_rows(
        training.fit(SETTINGS).importances(spark),
        by_mllib.importances(spark),
        tolerance=1e-6,
    )
    assert TrainingSet.prepare(games, ["flat"]).fit(SETTINGS).weights() == {"flat": 0}


def test_workers_exclude_loaded_modules_from_garbage_collection(spark, training):
    def is_numpy_scanned_by_gc(_):
        return any(obj is np for obj in gc.get_objects())

    training.fit(SETTINGS)
    assert not all(
        spark.sparkContext.parallelize(range(32), 32)
        .map(is_numpy_scanned_by_gc)
        .collect()
    )


def test_small_trees_route_rows_without_per_level_lookups(monkeypatch):
    rng = np.random.default_rng(1)
    tree = binned.Tree(1)
    for level in range(7):
        nodes = np.flatnonzero(tree.level == level)[level // 3 :]
        features = binned.sample_features(5, 5, len(nodes))
        gains = rng.random((5, 32, len(nodes)))
        tree.split(nodes, features, np.ones((5, 32, 1, len(nodes))), gains)
    bins = rng.integers(0, 32, (5, 2000), np.uint8)
    leaves = np.zeros(2000, int)
    for _ in range(7):
        leaves = tree.descend(leaves, bins, np.arange(2000))
    monkeypatch.setattr(
        binned.Tree,
        "descend",
        lambda *_: pytest.fail("the games were routed level by level"),
    )
    assert tree.route(bins).tolist() == leaves.tolist()
