"""Jobs for a single model type: one-off training, monthly retraining and betting backtests."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from seesaw.defaults import LABEL
from seesaw.models.model import Model
from seesaw.models.settings import Logistic, Settings
from seesaw.models.training import TooFewGames, TrainingSet
from seesaw.operators import betting
from seesaw.operators.metrics import evaluate
from seesaw.operators.splits import TEST, deduplicate_games, filter_split, split_by_time
from seesaw.sources.tables import CommitLog, overwrite_table
from seesaw.workspace import map_concurrently, materialize, create_small_table

log = logging.getLogger(__name__)

SERVING_MODEL = Logistic()

MONTHLY_SCHEMA = "game_id string, model_month date, train_rows bigint, y_true boolean, y_prob double, y_pred boolean"


def train_and_save(
    games_df: DataFrame,
    features: Sequence[str],
    path: str,
    settings: Settings = SERVING_MODEL,
) -> Model:
    """Fit a model on the train split of ``games_df`` and save it with its metrics for every split."""
    model = TrainingSet.of_splits(games_df, features).fit(settings)
    metric_rows = evaluate(materialize(model.score(games_df)), by=["split"]).collect()
    model = replace(model, metrics={row["split"]: row.asDict() for row in metric_rows})
    model.save(games_df.sparkSession, path)
    return model


def retrain_each_month(
    df: DataFrame,
    features: Sequence[str],
    first_month: date,
    last_month: date,
    output_dir: str,
    settings: Settings = SERVING_MODEL,
) -> DataFrame:
    """Score each month's games with a preprocessor and model fitted on all labelled games before that month.

    Each model is saved to ``<output_dir>/<YYYY-MM>``. A month is skipped if its training data is missing a class.
    """
    spark = df.sparkSession
    games_df = materialize(
        deduplicate_games(df).select(
            "game_id", "game_date", col(LABEL).alias("y_true"), *features
        )
    )

    def train_and_score(month: date) -> DataFrame:
        train_df = games_df.filter(
            (col("game_date") < month) & col("y_true").isNotNull()
        )
        try:
            training_set = TrainingSet.prepare(train_df, features)
        except TooFewGames as exc:
            log.warning("no model for %s: %s", month, exc)
            return create_small_table(spark, [], MONTHLY_SCHEMA)
        model = training_set.fit(settings)
        model.save(spark, f"{output_dir}/{month:%Y-%m}")
        return model.score(
            games_df.filter(
                (col("game_date") >= month) & (col("game_date") < _next_month(month))
            )
        ).select(
            "game_id",
            lit(month).alias("model_month"),
            lit(training_set.size).cast("bigint").alias("train_rows"),
            "y_true",
            "y_prob",
            "y_pred",
        )

    months = [first_month.replace(day=1)]
    while _next_month(months[-1]) <= last_month:
        months.append(_next_month(months[-1]))
    return reduce(
        DataFrame.unionByName, map_concurrently(spark, train_and_score, months)
    )


def _next_month(month: date) -> date:
    return (month + timedelta(days=31)).replace(day=1)


def backtest_latest_games(
    df: DataFrame,
    features: Sequence[str],
    output_dir: str,
    settings: Settings = SERVING_MODEL,
    wager: betting.Wager = betting.DEFAULT_WAGER,
) -> DataFrame:
    """Backtest bets on the test split with a model fitted on the train split.

    Writes and returns the ``bets`` table, and writes a JSON ``summary`` of the test metrics and the total return.
    """
    games_df = split_by_time(df)
    model = TrainingSet.of_splits(games_df, features).fit(settings)
    bets_df = overwrite_table(
        betting.with_bets(model.score(filter_split(TEST, games_df)), wager),
        f"{output_dir}/bets",
    )
    reports = {
        "test_metrics": evaluate(bets_df, by=()),
        "returns": betting.backtest(bets_df, (), wager),
    }
    summary = {name: report_df.first().asDict() for name, report_df in reports.items()}
    CommitLog(df.sparkSession, f"{output_dir}/summary").add(summary)
    log.info("backtest: %s", summary)
    return bets_df
