"""Queries that update stores through incremental merges or streaming and return their contents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from seesaw.defaults import LABEL, LIVE_MEAN_WINDOWS
from seesaw.jobs import stores
from seesaw.jobs.compaction import compact_by_season
from seesaw.jobs.feature_store import FeatureStore, run_daily_refresh
from seesaw.jobs.form_store import FormStore
from seesaw.jobs.scorecard import ScorecardStore
from seesaw.operators.fetches import TEAM_GAME_KEY
from seesaw.operators.form import TEAM_SEASON_KEY
from seesaw.operators.matchups import MATCHUP_FEATURES
from seesaw.operators.schedule import narrowed
from seesaw.plans import AS_OF
from seesaw.sources.feeds import read_feed
from seesaw.streaming import monitors
from seesaw.streaming import stores as streams
from seesaw.workspace import create_scratch_folder

# Rows fetched on or after this date form the incremental batch when a store catches up.
CATCH_UP_FROM = date(2024, 1, 1)

_FORM_COLUMNS = (
    *TEAM_GAME_KEY,
    "season",
    *(f"pts_l{window}" for window in LIVE_MEAN_WINDOWS),
    "win_pct",
    "std_point_diff",
    "current_streak",
)


def _split_by_fetch_date(
    df: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("fetched_at") < lit(cutoff_date).cast("timestamp_ntz")
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def merge_label_increment(
    spark: SparkSession, data_dir: str, since: date = CATCH_UP_FROM
) -> DataFrame:
    """Merge labels for plays fetched on or after ``since`` and return the label store with each game's merge action."""
    history_df, increment_df = _split_by_fetch_date(
        read_feed(spark, data_dir, "plays"), since
    )
    store = stores.label_store(spark, create_scratch_folder(spark, "label-store"))
    before_df = stores.merge_labels(store, history_df)
    merged_df = stores.merge_labels(store, increment_df)
    return stores.with_merge_action(
        store.read().drop("fetched_at"),
        before_df,
        merged_df,
        ["game_id"],
        previous_label=LABEL,
    )


def upsert_team_games(
    spark: SparkSession, data_dir: str, since: date = CATCH_UP_FROM
) -> DataFrame:
    """Upsert game logs fetched on or after ``since`` and return the store with each row's merge action."""
    history_df, increment_df = _split_by_fetch_date(
        read_feed(spark, data_dir, "team_games"), since
    )
    store = stores.game_log_store(spark, create_scratch_folder(spark, "log-store"))
    before_df = stores.merge_game_logs(store, history_df)
    merged_df = stores.merge_game_logs(store, increment_df)
    return stores.with_merge_action(store.read(), before_df, merged_df, TEAM_GAME_KEY)


def refresh_form(spark: SparkSession, data_dir: str, since: date = AS_OF) -> DataFrame:
    """Refresh the form store and return the team-seasons whose own game logs were fetched on or after ``since``."""
    team_games_df = read_feed(spark, data_dir, "team_games")
    history_df, increment_df = _split_by_fetch_date(team_games_df, since)
    store = FormStore(spark, create_scratch_folder(spark, "form-store"))
    store.rebuild(history_df)
    store.refresh(team_games_df, increment_df)
    affected_df = narrowed(team_games_df, increment_df).join(
        increment_df.select(*TEAM_GAME_KEY), list(TEAM_GAME_KEY), "left_semi"
    )
    return store.read(affected_df.select(*TEAM_SEASON_KEY)).select(*_FORM_COLUMNS)


def daily_feature_refresh(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the evening refresh on the previous night's feature store and return the stored matchup features.

    ``changed`` flags games whose features were updated by the run, and ``to_predict`` flags tomorrow's games.
    """
    store = FeatureStore(spark, create_scratch_folder(spark, "daily"))
    history_df, _ = _split_by_fetch_date(
        read_feed(spark, data_dir, "team_games"), as_of
    )
    store.merge(read_feed(spark, data_dir, "games"), history_df)
    before_df = store.matchups()
    run_daily_refresh(spark, data_dir, store.folder, as_of, include_today=True)

    after_df = store.matchups()
    to_predict_df = store.tomorrows_matchups(as_of).select(
        "game_id", lit(True).alias("due")
    )
    is_changed = col("action") == "updated"
    flagged_df = stores.with_change_type(
        after_df, before_df, ["game_id"], MATCHUP_FEATURES
    ).join(to_predict_df, "game_id", "left")
    return flagged_df.select(
        *after_df.columns,
        is_changed.alias("changed"),
        col("due").isNotNull().alias("to_predict"),
    )


def compact_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the five raw feeds by season and reconcile row counts as duplicate, superseded or stored."""
    return compact_by_season(spark, data_dir, create_scratch_folder(spark, "compacted"))


def stream_game_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the play-by-play feed into the label store and return its contents."""
    return (
        streams.maintain_labels(
            spark, data_dir, create_scratch_folder(spark, "label-stream")
        )
        .read()
        .drop("fetched_at")
    )


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the game logs into the form store and return its contents."""
    return (
        streams.maintain_form(
            spark, data_dir, create_scratch_folder(spark, "form-stream")
        )
        .read()
        .select(*_FORM_COLUMNS)
    )


def stream_schedule_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the games feed into the schedule store and return its contents."""
    return streams.maintain_schedule(
        spark, data_dir, create_scratch_folder(spark, "schedule-stream")
    ).read()


def stream_complete_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the play-by-play and both box score feeds and return the games that have arrived in all three."""
    return monitors.watch_completion(
        spark, data_dir, create_scratch_folder(spark, "completion-stream")
    ).read()


def stream_prediction_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the predictions and return each model's monthly accuracy and betting profit."""
    return monitors.watch_predictions(
        spark, data_dir, create_scratch_folder(spark, "scorecard-stream")
    ).read()


def stream_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's daily and trailing 30-day accuracy and betting profit from the prediction stream's totals."""
    folder = create_scratch_folder(spark, "scorecard-stream")
    monitors.watch_predictions(spark, data_dir, folder)
    return ScorecardStore(spark, folder).daily()
