"""Measure the impact of missed daily updates by scoring the latest games with stale form features."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_add, lit

from seesaw.jobs.features import build_matchup_form
from seesaw.jobs.training import SERVING_MODEL
from seesaw.models.training import TrainingSet
from seesaw.operators.matchups import (
    MATCHUP_FEATURES,
    matchup_features,
    pregame_form,
    training_table,
)
from seesaw.operators.metrics import evaluate
from seesaw.operators.schedule import join_scheduled_games
from seesaw.operators.splits import TEST, TRAIN, filter_split, split_by_time
from seesaw.workspace import map_concurrently, materialize

DELAY_DAYS = (1, 3, 7, 14)


def measure_staleness(
    games_df: DataFrame,
    team_games_df: DataFrame,
    labels_df: DataFrame,
    delays: Sequence[int] = DELAY_DAYS,
) -> DataFrame:
    """Train one model on fresh features and evaluate it on the test split with results arriving ``delay_days`` late.

    A delay of 0 is always included as the baseline. ``mean_prob_shift`` is the mean absolute difference from the
    baseline probabilities.
    """
    form_df = build_matchup_form(team_games_df)
    splits_df = split_by_time(
        training_table(matchup_features(pregame_form(games_df, form_df)), labels_df)
    )
    model = TrainingSet.prepare(filter_split(TRAIN, splits_df), MATCHUP_FEATURES).fit(
        SERVING_MODEL
    )
    baseline_df = materialize(
        model.score(filter_split(TEST, splits_df)).select(
            "game_id", "y_true", "y_prob", "y_pred"
        )
    )
    test_games_df = materialize(join_scheduled_games(games_df, baseline_df))

    def score_with_delay(delay: int) -> DataFrame:
        delayed_form_df = form_df.withColumn("game_date", date_add("game_date", delay))
        scored_df = (
            model.score(matchup_features(pregame_form(test_games_df, delayed_form_df)))
            if delay
            else baseline_df
        )
        return materialize(
            scored_df.select(
                lit(delay).alias("delay_days"), "game_id", "y_prob", "y_pred"
            )
        )

    scores_df = reduce(
        DataFrame.unionByName,
        map_concurrently(games_df.sparkSession, score_with_delay, sorted({0, *delays})),
    )
    joined_df = materialize(
        scores_df.join(
            baseline_df.select("game_id", "y_true", col("y_prob").alias("fresh_prob")),
            "game_id",
        )
    )
    prob_shift = avg(F.abs(col("y_prob") - col("fresh_prob"))).alias("mean_prob_shift")
    return evaluate(joined_df, by=["delay_days"]).join(
        joined_df.groupBy("delay_days").agg(prob_shift), "delay_days"
    )
