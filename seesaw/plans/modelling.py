"""Queries that train, check, tune, explain and use models.

Where the games are too few for that, as when training lacks a class, a query has no rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from functools import reduce, wraps

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from seesaw.defaults import LABEL
from seesaw.jobs import comparison, model_choice, prediction, staleness, tuning
from seesaw.jobs import training as training_jobs
from seesaw.jobs.features import write_training_table
from seesaw.models import attribution, boosting, search, training
from seesaw.models.model import Model
from seesaw.models.settings import (
    BASELINES,
    ENSEMBLES,
    Boosting,
    Forest,
    GaussianBayes,
    Logistic,
    Settings,
)
from seesaw.models.training import TooFewGames, TrainingSet
from seesaw.operators import metrics, selection
from seesaw.operators.matchups import MATCHUP_FEATURES
from seesaw.operators.splits import TRAIN, filter_split
from seesaw.plans import AS_OF
from seesaw.plans.features import build_training_table
from seesaw.plans.labelling import game_labels
from seesaw.plans.preparation import all_games, split_games
from seesaw.sources.feeds import read_feed
from seesaw.sources.schemas import GAME_FEATURES
from seesaw.sources.tables import overwrite_table
from seesaw.workspace import materialize, create_scratch_folder, create_small_table

log = logging.getLogger(__name__)

FIRST_SERVED_MONTH = date(2023, 10, 1)

_SCORED_SPLITS_SCHEMA = (
    "game_id string, split string, y_true boolean, y_prob double, y_pred boolean"
)

type Query = Callable[..., DataFrame]


def _with_result_schema(schema: str) -> Callable[[Query], Query]:
    """Give a query's result these columns, and no rows if the games are too few."""

    def decorate(query: Query) -> Query:
        @wraps(query)
        def guarded(spark: SparkSession, data_dir: str, *args, **options) -> DataFrame:
            nothing = create_small_table(spark, [], schema)
            try:
                return query(spark, data_dir, *args, **options).select(*nothing.columns)
            except TooFewGames as shortage:
                log.warning("%s has no result: %s", query.__name__, shortage)
                return nothing

        return guarded

    return decorate


def _prepare_training_set(games: DataFrame) -> TrainingSet:
    return TrainingSet.prepare(filter_split(TRAIN, games), GAME_FEATURES)


def _score_splits(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    games = split_games(spark, data_dir)
    return _prepare_training_set(games).fit(settings).score(games)


@_with_result_schema(_SCORED_SPLITS_SCHEMA)
def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled game scored by a class-weighted logistic regression."""
    return _score_splits(spark, data_dir, Logistic())


@_with_result_schema(_SCORED_SPLITS_SCHEMA)
def train_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled game scored by Gaussian naive Bayes."""
    return _score_splits(spark, data_dir, GaussianBayes())


@_with_result_schema(_SCORED_SPLITS_SCHEMA)
def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled game scored by a class-weighted random forest."""
    return _score_splits(spark, data_dir, Forest())


@_with_result_schema(_SCORED_SPLITS_SCHEMA)
def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled game scored by gradient-boosted trees with weighted positives."""
    return _score_splits(spark, data_dir, Boosting())


@_with_result_schema("feature string, coefficient double, position int")
def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features ranked by the size of their logistic regression coefficient."""
    return (
        _prepare_training_set(split_games(spark, data_dir))
        .fit(Logistic())
        .coefficients(spark)
    )


@_with_result_schema("model string, feature string, importance double, position int")
def tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most important features of the forest and of the boosted trees."""
    models = _prepare_training_set(split_games(spark, data_dir)).fit_all(ENSEMBLES)
    rankings = (
        model.importances(spark).withColumn("model", lit(model.kind))
        for model in models
    )
    return reduce(DataFrame.unionByName, rankings)


@_with_result_schema("feature string, importance double, kept boolean")
def select_by_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Which features matter to the forest. The three splits, reduced to those, are written to ``output_dir``."""
    games = split_games(spark, data_dir)
    forest = _prepare_training_set(games).fit(Forest())
    importances = forest.importances(spark, top=None)
    selector = selection.Selector("importance").fit(
        filter_split(TRAIN, games), GAME_FEATURES, importances
    )
    reduced = selector.apply(forest.prepare(games))
    overwrite_table(
        reduced,
        output_dir or create_scratch_folder(spark, "selected"),
        partition_by=col("split"),
    )
    return selection.by_importance(importances)


@_with_result_schema(
    "game_id string, feature string, feature_value double, contribution double, base_log_odds double, "
    "log_odds double, y_prob double"
)
def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feature contributes to each game's boosted-tree score, played or not, as exact Shapley values."""
    return attribution.explain(
        _prepare_training_set(split_games(spark, data_dir)).fit(Boosting()),
        all_games(spark, data_dir),
    )


@_with_result_schema(
    "model string, metric string, train_rows bigint, fold_0 double, fold_1 double, fold_2 double, fold_3 double, "
    "fold_4 double, score_mean double, score_std double"
)
def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both baseline models' scores in five-fold stratified cross-validation on the training games."""
    return training.cross_validate(_prepare_training_set(split_games(spark, data_dir)))


def _tune(
    spark: SparkSession,
    data_dir: str,
    family: type,
    trials: int,
    model_path: str | None,
) -> DataFrame:
    result = search.random_search(
        _prepare_training_set(split_games(spark, data_dir)), family, trials
    )
    result.best.save(spark, model_path or create_scratch_folder(spark, "tuned"))
    return result.trials


@_with_result_schema(search.trial_schema(Forest))
def tune_random_forest(
    spark: SparkSession,
    data_dir: str,
    trials: int = search.TRIALS,
    model_path: str | None = None,
) -> DataFrame:
    """Random forest settings scored by cross-validation. The best is refitted and saved to ``model_path``."""
    return _tune(spark, data_dir, Forest, trials, model_path)


@_with_result_schema(search.trial_schema(Boosting))
def tune_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    trials: int = search.TRIALS,
    model_path: str | None = None,
) -> DataFrame:
    """Boosting settings scored by cross-validation. The best is refitted and saved to ``model_path``."""
    return _tune(spark, data_dir, Boosting, trials, model_path)


@_with_result_schema(boosting.HALVING_SCHEMA)
def race_boosting_settings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fifty boosting settings raced on the validation games in three stages. The winner is tested once and saved."""
    table = read_feed(spark, data_dir, "game_features")
    folder = output_dir or create_scratch_folder(spark, "race")
    return tuning.run_successive_halving(table, GAME_FEATURES, folder).table(spark)


@_with_result_schema(boosting.CURVE_SCHEMA)
def boosting_validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted trees' train and validation loss after each round, and the round at which to stop."""
    games = split_games(spark, data_dir)
    return boosting.validation_curve(
        _prepare_training_set(games).fit(Boosting()), games
    )


@_with_result_schema(comparison.LEADERBOARD_SCHEMA)
def compare_named_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """A logistic baseline, two forests and a plain decision tree, each saved and loaded, ranked on validation."""
    candidates = {
        "baseline": Logistic(),
        "forest_deep": Forest(),
        "forest_small": Forest(trees=50, max_depth=5),
        "single_tree": DecisionTreeClassifier(maxDepth=5),
    }
    table = read_feed(spark, data_dir, "game_features")
    folder = create_scratch_folder(spark, "comparison")
    return comparison.compare_models(
        table, GAME_FEATURES, candidates, folder
    ).leaderboard()


@_with_result_schema(
    "model string, split string, games bigint, positives bigint, tn bigint, fp bigint, fn bigint, tp bigint, "
    "accuracy double, f1 double, roc_auc double, log_loss double"
)
def evaluate_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both baseline models compared on the train, validation and test games."""
    games = split_games(spark, data_dir)
    return metrics.evaluate(
        materialize(
            training.predict_with_models(
                _prepare_training_set(games).fit_all(BASELINES), games
            )
        )
    )


@_with_result_schema("game_id string, y_prob double, y_pred boolean")
def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every game, played or not, scored from its raw features by a saved and reloaded model, and exported as CSV."""
    folder = create_scratch_folder(spark, "scoring")
    training_jobs.train_and_save(
        split_games(spark, data_dir), GAME_FEATURES, f"{folder}/model"
    )
    scored = Model.load(spark, f"{folder}/model").score(all_games(spark, data_dir))
    return overwrite_table(
        scored.select("game_id", "y_prob", "y_pred"), f"{folder}/predictions", "csv"
    )


@_with_result_schema(model_choice.COMPARISON_SCHEMA)
def train_and_select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four classifiers compared on the validation games, with the winner's test scores."""
    table = read_feed(spark, data_dir, "game_features")
    return model_choice.train_and_select(
        table, create_scratch_folder(spark, "training")
    ).comparison()


def _train_on_feeds(
    spark: SparkSession, data_dir: str, folder: str
) -> model_choice.Choice:
    table = write_training_table(spark, data_dir, f"{folder}/table", with_context=True)
    return model_choice.train_and_select(table, folder)


@_with_result_schema(model_choice.REPORT_SCHEMA)
def training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the raw feeds: four classifiers on form and context, with their scores by split and feature importances."""
    return _train_on_feeds(
        spark, data_dir, create_scratch_folder(spark, "training")
    ).report()


@_with_result_schema(prediction.SERVING_SCHEMA)
def serve_best_model(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Tomorrow's games with their rest, travel and absences, scored by the saved winner of ``training_report``."""
    folder = create_scratch_folder(spark, "serving")
    _train_on_feeds(spark, data_dir, folder)
    return prediction.serve_tomorrow(
        spark, data_dir, f"{folder}/model", f"{folder}/predictions", as_of
    )


def retrain_monthly(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_SERVED_MONTH,
    last_month: date = AS_OF,
) -> DataFrame:
    """Each month's games scored by a model trained on all games before that month, as it would run in service."""
    table = read_feed(spark, data_dir, "game_features")
    folder = create_scratch_folder(spark, "monthly")
    return training_jobs.retrain_each_month(
        table, GAME_FEATURES, first_month, last_month, folder
    )


@_with_result_schema(
    "game_id string, game_date date, y_true boolean, y_prob double, bet boolean, profit double"
)
def backtest_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the raw feeds to labels, features, a model, and flat-stake bets on the held-out latest games."""
    table = build_training_table(spark, data_dir)
    return training_jobs.backtest_latest_games(
        table, MATCHUP_FEATURES, create_scratch_folder(spark, "backtest")
    )


@_with_result_schema(prediction.PREDICTION_SCHEMA)
def predict_next_day(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Tomorrow's games scored, after a daily update, by a saved model that was trained on all games up to today."""
    played = build_training_table(spark, data_dir).filter(col("game_date") <= as_of)
    model = TrainingSet.prepare(
        played.withColumnRenamed(LABEL, "y_true"), MATCHUP_FEATURES
    ).fit(Logistic())
    folder = create_scratch_folder(spark, "prediction")
    model.save(spark, f"{folder}/model")
    return prediction.predict_tomorrow(
        spark, data_dir, f"{folder}/model", f"{folder}/predictions", as_of
    )


@_with_result_schema(
    "delay_days int, games bigint, accuracy double, roc_auc double, log_loss double, mean_prob_shift double"
)
def stale_form_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the test games' predictions suffer when the form behind them is some days out of date."""
    games, team_games = (
        read_feed(spark, data_dir, feed) for feed in ("games", "team_games")
    )
    return staleness.measure_staleness(games, team_games, game_labels(spark, data_dir))
