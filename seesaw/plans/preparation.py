"""Queries for splitting, cleaning, scaling and feature selection on the analysts' ``game_features`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seesaw.operators import cleaning, selection, splits
from seesaw.operators.cleaning import Fences, Imputer, Preprocessor, Scaler
from seesaw.operators.splits import TRAIN, filter_split
from seesaw.sources.feeds import read_feed
from seesaw.sources.schemas import GAME_FEATURES
from seesaw.workspace import materialize


def all_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated games, including unlabelled ones."""
    return splits.deduplicate_games(read_feed(spark, data_dir, "game_features"))


def split_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled games with ``y_true`` and ``split`` columns added."""
    return splits.split_by_time(read_feed(spark, data_dir, "game_features"))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled game's chronological position and split."""
    return splits.with_position(split_games(spark, data_dir)).select(
        "game_id", "game_date", "position", "split"
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, date range and class counts, per split and overall."""
    return splits.summarize_splits(split_games(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights for each training game to correct for class imbalance."""
    train_df = filter_split(TRAIN, split_games(spark, data_dir)).select(
        "game_id", "y_true"
    )
    return train_df.withColumns(splits.class_weights(*splits.count_classes(train_df)))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training games to five shuffled folds, stratified by label."""
    return splits.with_stratified_folds(
        filter_split(TRAIN, split_games(spark, data_dir)).select("game_id", "y_true")
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing feature values with the training mean."""
    games_df = split_games(spark, data_dir)
    return (
        Imputer.of_means(filter_split(TRAIN, games_df), GAME_FEATURES)
        .apply(games_df)
        .select("game_id", "split", *GAME_FEATURES)
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing feature values with the exact training median."""
    games_df = split_games(spark, data_dir)
    return (
        Imputer.of_medians(filter_split(TRAIN, games_df), GAME_FEATURES)
        .apply(games_df)
        .select("game_id", "split", *GAME_FEATURES)
    )


def impute_ffill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing feature values across all games."""
    games_df = materialize(
        all_games(spark, data_dir).select("game_id", "game_date", *GAME_FEATURES)
    )
    return cleaning.forward_fill(games_df, GAME_FEATURES)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with any missing value."""
    return cleaning.drop_incomplete(read_feed(spark, data_dir, "game_features"))


def clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip features to the IQR bounds fitted on the training split."""
    games_df = split_games(spark, data_dir)
    return (
        Fences.fit(filter_split(TRAIN, games_df), GAME_FEATURES)
        .clip(games_df)
        .select("game_id", "split", *GAME_FEATURES)
    )


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop games outside the training IQR bounds, which are fitted sequentially, one feature at a time."""
    games_df = split_games(spark, data_dir)
    inliers_df = Fences.fit_in_turn(
        filter_split(TRAIN, games_df), GAME_FEATURES
    ).keep_inside(games_df)
    return inliers_df.select("game_id", "split", "y_true", *GAME_FEATURES)


def preprocess_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute all three splits with the training means, then clip them to the training IQR bounds."""
    games_df = split_games(spark, data_dir)
    preprocessed_df = Preprocessor.fit(
        filter_split(TRAIN, games_df), GAME_FEATURES
    ).apply(games_df)
    return preprocessed_df.select("game_id", "split", "y_true", *GAME_FEATURES)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score the preprocessed features using training statistics. Return no rows if the training split is empty."""
    preprocessed_df = preprocess_splits(spark, data_dir).drop("y_true")
    scaler = Scaler.fit(filter_split(TRAIN, preprocessed_df), GAME_FEATURES)
    return (
        preprocessed_df.limit(0)
        if None in scaler.means.values()
        else scaler.apply(preprocessed_df)
    )


def select_by_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select features by their correlation with the label on the training split."""
    return selection.by_correlation(
        filter_split(TRAIN, split_games(spark, data_dir)), GAME_FEATURES
    )


def select_by_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select features that meet the variance threshold on the training split."""
    return selection.by_variance(
        filter_split(TRAIN, split_games(spark, data_dir)), GAME_FEATURES
    )


def apply_selection(
    spark: SparkSession, data_dir: str, method: str = "correlation"
) -> DataFrame:
    """Select features on the training split and return their values for all games."""
    selector = selection.Selector(method).fit(
        filter_split(TRAIN, split_games(spark, data_dir)), GAME_FEATURES
    )
    return selection.feature_values(
        selector.apply(all_games(spark, data_dir)), selector.kept
    )
