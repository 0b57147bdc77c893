"""Tests for sub-forest scoring, early stopping and successive halving, checked against direct MLlib fits."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col
from seesaw.defaults import LABEL
from seesaw.jobs.tuning import run_successive_halving
from seesaw.models import boosting, nested
from seesaw.models.boosting import HalvingStage
from seesaw.models.model import positive_probability
from seesaw.models.settings import Boosting, Forest
from seesaw.models.training import TooFewGames, TrainingSet, evaluate_models
from seesaw.operators.splits import TRAIN, VALIDATION, split_by_time
from seesaw.plans import modelling
from seesaw.sources.tables import read_table
from tests.planted import FEATURES, make_synthetic_table
from tests.support import assert_same_rows, column

OVERFITTING_SETTINGS = Boosting(rounds=10, max_depth=3, learning_rate=0.3)
STAGES = (HalvingStage(5, 2), HalvingStage(3, 3), HalvingStage(2))


@pytest.fixture(scope="module")
def games(spark):
    return split_by_time(make_synthetic_table(spark))


@pytest.fixture(scope="module")
def training(games):
    return TrainingSet.of_splits(games, FEATURES)


@pytest.fixture(scope="module")
def boosted(training):
    return training.fit(OVERFITTING_SETTINGS)


@pytest.fixture(scope="module")
def curve(boosted, games):
    return boosting.validation_curve(boosted, games).collect()


@pytest.fixture
def short_settings(monkeypatch):
    monkeypatch.setitem(Boosting.choices, "rounds", (4, 6))
    monkeypatch.setitem(Boosting.choices, "max_depth", (1, 2, 3))


def test_pruned_deep_forest_matches_shallow_forest(training, games):
    settings = [
        Forest(trees=6, max_depth=depth, max_features="all")
        for depth in (1, 3, 5, None)
    ]
    models = training.fit_all(settings)
    scores = nested.score_sub_forests(
        models[-1].classifier, models[-1].vectors(games, "game_id"), settings
    )
    for index, model in enumerate(models):
        actual = scores.where(col("place") == index).drop("place")
        assert_same_rows(
            actual, model.score(games).select(actual.columns), tolerance=1e-12
        )


def test_sub_forest_score_is_mean_of_first_trees(training, games):
    model = training.fit(Forest(trees=5, max_depth=4))
    examples = model.vectors(games, "game_id")
    tree_predictions = (tree.transform(examples) for tree in model.classifier.trees[:2])
    votes = [
        column(df.withColumn("vote", positive_probability(df)), "vote")
        for df in tree_predictions
    ]
    scores = nested.score_sub_forests(
        model.classifier, examples, [Forest(trees=2, max_depth=4)]
    )
    assert column(scores, "y_prob") == pytest.approx(np.mean(votes, axis=0))


def test_pruning_respects_min_leaf_rows(spark, training):
    forest = training.fit(
        Forest(trees=5, max_depth=None, min_split_rows=2, min_leaf_rows=1)
    )
    nodes = nested.Nodes.of(spark, forest.classifier)
    assert [
        nodes.rows[nodes.cut_back(30, leaf_rows)].min() for leaf_rows in (1, 3, 5)
    ] == [1, 3, 5]


def test_validation_curve_matches_models_with_fewer_rounds(
    training, games, boosted, curve
):
    assert [tuple(row)[:3] for row in curve] == [
        (rounds, 420, 90) for rounds in range(1, 11)
    ]
    for model in evaluate_models(
        [training.fit(replace(OVERFITTING_SETTINGS, rounds=3)), boosted], games
    ):
        train = model.metrics[TRAIN]
        validation = model.metrics[VALIDATION]
        expected = train["log_loss"], validation["log_loss"], validation["roc_auc"]
        assert curve[model.trees - 1][3:6] == pytest.approx(expected, abs=1e-9)
    losses = [row["val_log_loss"] for row in curve]
    mllib_losses = boosted.classifier.evaluateEachIteration(
        training.validation_examples
    )
    assert np.multiply(losses, 2) == pytest.approx(mllib_losses)
    assert [row["is_best"] for row in curve] == [
        i == np.argmin(losses) for i in range(10)
    ]


def test_early_stopping_is_opt_in_and_stops_when_loss_stops_improving(
    training, games, boosted, curve
):
    loss_improved = np.diff([row["val_log_loss"] for row in curve]) < 0
    stopped = training.fit(replace(OVERFITTING_SETTINGS, early_stopping=True))
    assert (
        1
        < stopped.trees
        == 1 + np.argmin(loss_improved)
        < boosted.trees
        == OVERFITTING_SETTINGS.rounds
    )
    assert_same_rows(
        stopped.score(games),
        training.fit(replace(OVERFITTING_SETTINGS, rounds=stopped.trees)).score(games),
    )
    assert training.fit(replace(stopped.settings, min_improvement=0.5)).trees == 1
    with pytest.raises(TooFewGames, match="no validation games"):
        replace(training, validation=None).fit(stopped.settings)


def test_patience_tolerates_rounds_without_improvement():
    losses = [0.9, 0.8, 0.85, 0.79, 0.8, 0.8, 0.7, 0.7]
    assert [
        Boosting(patience=rounds).rounds_to_keep(losses) for rounds in (1, 2, 3, 99)
    ] == [2, 4, 7, 7]
    assert Boosting(patience=2, min_improvement=0.05).rounds_to_keep(losses) == 2
    with pytest.raises(ValueError, match="patience"):
        Boosting(patience=0)


def test_fit_with_patience_keeps_best_round_without_fitting_all_rounds(
    training, games, monkeypatch
):
    settings = replace(
        OVERFITTING_SETTINGS, rounds=300, early_stopping=True, patience=3
    )
    reference_model = training.fit(replace(OVERFITTING_SETTINGS, rounds=16))
    losses = reference_model.classifier.evaluateEachIteration(
        training.validation_examples
    )
    best_round = settings.rounds_to_keep(losses)
    assert (
        best_round + settings.patience <= len(losses)
        and (np.diff(losses[:best_round]) > 0).any()
    )
    expected_model = training.fit(replace(OVERFITTING_SETTINGS, rounds=best_round))
    fitted_rounds = []
    original_fit = TrainingSet.fit
    monkeypatch.setattr(
        TrainingSet,
        "fit",
        lambda self, params: fitted_rounds.append(params.rounds)
        or original_fit(self, params),
    )
    stopped = training.fit(settings)
    assert (stopped.trees, stopped.settings) == (best_round, settings) and max(
        fitted_rounds[1:]
    ) < 2 * (best_round + settings.patience)
    assert_same_rows(stopped.score(games), expected_model.score(games))


def test_successive_halving_query_evaluates_fifty_settings_in_three_stages(
    spark, data_root, monkeypatch
):
    monkeypatch.setitem(Boosting.choices, "rounds", (1,))
    monkeypatch.setitem(Boosting.choices, "max_depth", (1, 2))
    results = modelling.race_boosting_settings(
        spark, str(data_root / "sf0.01")
    ).toPandas()
    assert (
        results.groupby("stage")["trial"].nunique().tolist() == [50, 10, 2]
        and len(results) == 62
    )
    (best,) = results[results["is_best"]].itertuples()
    assert (
        best.stage == 3
        and best.val_roc_auc == results["val_roc_auc"].max()
        and best.test_roc_auc > 0.65
    )


def test_successive_halving_default_budget_and_input_validation(training):
    assert (
        boosting.round_budget(boosting.default_stages()) == 50 * 5 + 10 * 25 + 2 * 300
    )
    with pytest.raises(ValueError, match="more settings"):
        boosting.race(training, [HalvingStage(2, 1), HalvingStage(3, 2)])
    with pytest.raises(TooFewGames, match="validation needs both"):
        boosting.race(
            replace(training, validation=training.validation.where("y_true")), STAGES
        )
