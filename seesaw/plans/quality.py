"""Data quality queries. Profiling runs on the raw tables, including duplicates and superseded fetches."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from seesaw.operators import drift, players, profiling
from seesaw.operators.splits import TRAIN, filter_split
from seesaw.plans.preparation import all_games, split_games
from seesaw.sources.feeds import read_feed
from seesaw.sources.schemas import GAME_FEATURES, ROW_KEYS
from seesaw.workspace import map_concurrently


def _profile_feeds(
    spark: SparkSession,
    data_dir: str,
    profile_fn: Callable[[DataFrame, str], DataFrame],
    *feeds: str,
) -> DataFrame:
    def profile_feed(feed: str) -> DataFrame:
        return profile_fn(read_feed(spark, data_dir, feed), feed).select(
            lit(feed).alias("dataset"), "*"
        )

    return reduce(DataFrame.unionByName, map_concurrently(spark, profile_feed, feeds))


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in the training table and the main feeds."""
    feeds = ("game_features", "team_games", "plays")
    return _profile_feeds(
        spark, data_dir, lambda df, _: profiling.missing_values(df), *feeds
    )


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact duplicate rows in the training table and the feeds."""
    feeds = ("game_features", "games", "team_games", "plays", "box_players")
    return _profile_feeds(
        spark,
        data_dir,
        lambda df, feed: profiling.duplicate_rows(df, ROW_KEYS[feed]),
        *feeds,
    )


def profile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values outside the IQR bounds for each numeric column."""
    return _profile_feeds(
        spark,
        data_dir,
        lambda df, _: profiling.outliers(df),
        "game_features",
        "team_games",
    )


def profile_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and standard deviation of each numeric column."""
    feeds = ("game_features", "team_games", "box_players")
    return _profile_feeds(
        spark, data_dir, lambda df, _: profiling.value_ranges(df), *feeds
    )


def profile_report(
    spark: SparkSession, data_dir: str, feed: str = "game_features"
) -> DataFrame:
    """Build a single report of a table's shape, missing values, duplicates, data types, outliers and value ranges."""
    return profiling.quality_report(read_feed(spark, data_dir, feed), feed)


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each feature's median, quartiles and IQR bounds using quantile sketches."""
    return profiling.approximate_fences(
        read_feed(spark, data_dir, "game_features"), GAME_FEATURES
    )


def box_score_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stats where a team's latest box score does not match the sum over its players."""
    return players.box_score_mismatches(
        *(read_feed(spark, data_dir, feed) for feed in ("box_teams", "box_players"))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift from the training split for every subsequent month."""
    train_df = filter_split(TRAIN, split_games(spark, data_dir))
    post_train_df = all_games(spark, data_dir).filter(
        col("game_date") > lit(train_df.agg(F.max("game_date")).first()[0])
    )
    return drift.monthly_drift(train_df, post_train_df, GAME_FEATURES)
