"""Queries that evaluate logged predictions from earlier models against the labels in ``game_features``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seesaw.jobs.market import run_market_backtest
from seesaw.operators import betting, leaderboard, metrics
from seesaw.operators.splits import TEST, VALIDATION
from seesaw.sources.feeds import read_feed
from seesaw.workspace import materialize, create_scratch_folder


def _read_predictions_and_games(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_feed(spark, data_dir, "prediction_log"), read_feed(
        spark, data_dir, "game_features"
    )


def _read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.join_ground_truth(*_read_predictions_and_games(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall, F1 and specificity per model and split."""
    return metrics.classification_metrics(_read_labelled_predictions(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus their averages, per model and split."""
    return metrics.classification_report(_read_labelled_predictions(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model and split."""
    score_order = metrics.score_sequences(read_feed(spark, data_dir, "prediction_log"))
    return metrics.roc_auc(
        _read_labelled_predictions(spark, data_dir), order=score_order
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC per model and split, using sketches instead of a full ranking."""
    return metrics.approximate_roc_auc(_read_labelled_predictions(spark, data_dir))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss (mean negative log-likelihood) per model and split."""
    return metrics.log_loss(_read_labelled_predictions(spark, data_dir))


def betting_backtest(
    spark: SparkSession, data_dir: str, wager: betting.Wager = betting.DEFAULT_WAGER
) -> DataFrame:
    """Backtest flat-stake bets on high-confidence predictions and report the return per model and split."""
    return betting.backtest(_read_labelled_predictions(spark, data_dir), wager=wager)


def market_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger of each model's high-confidence bets, placed at the best odds available at prediction time."""
    return run_market_backtest(spark, data_dir, create_scratch_folder(spark, "market"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model and split over a grid of probability thresholds and flag the most accurate one."""
    return metrics.threshold_sweep(_read_labelled_predictions(spark, data_dir))


def tuned_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's best threshold by validation accuracy and report test accuracy at it and at 0.5."""
    holdout_df = _read_labelled_predictions(spark, data_dir).filter(
        col("split").isin(VALIDATION, TEST)
    )
    return leaderboard.select_best_cutoffs(
        materialize(metrics.threshold_sweep(holdout_df))
    )


def bankroll_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily betting profit and drawdown per model and split."""
    return betting.bankroll(
        metrics.join_ground_truth(
            *_read_predictions_and_games(spark, data_dir), "game_date"
        )
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probability with the observed positive rate in ten bins per model and split."""
    return metrics.calibration(_read_labelled_predictions(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all logged models on five validation metrics and rank them by accuracy and by ROC AUC."""
    return leaderboard.leaderboard(
        leaderboard.evaluate_log(
            *_read_predictions_and_games(spark, data_dir), VALIDATION
        )
    )


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best logged model for each validation metric, with its test score."""
    return leaderboard.best_per_metric(
        leaderboard.evaluate_log(
            *_read_predictions_and_games(spark, data_dir), VALIDATION, TEST
        )
    )
