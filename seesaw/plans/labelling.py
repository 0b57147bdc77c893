"""Queries that derive score margins and labels from play-by-play data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seesaw.defaults import LEAD_THRESHOLD
from seesaw.jobs import exports, play_files
from seesaw.operators import labels, margins
from seesaw.operators.schedule import current_schedule
from seesaw.sources.feeds import read_feed
from seesaw.workspace import materialize, create_scratch_folder


def margin_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sparse, dirty score strings into both running scores and the home margin at each play."""
    return margins.score_margins(read_feed(spark, data_dir, "plays"))


def margin_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the signed home margin at each play from text giving the leading team and its lead."""
    return margins.text_margins(read_feed(spark, data_dir, "plays"))


def lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays where a lead change occurred."""
    return margins.lead_changes(read_feed(spark, data_dir, "plays"))


def game_labels(
    spark: SparkSession, data_dir: str, threshold: int = LEAD_THRESHOLD
) -> DataFrame:
    """Label each game by whether both teams led by ``threshold``, with largest leads, lead changes and volatility."""
    return labels.game_labels(read_feed(spark, data_dir, "plays"), threshold)


def labels_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one label row per scheduled game to CSV, with nulls where plays or scores are missing."""
    return exports.export_labels(
        spark, data_dir, create_scratch_folder(spark, "labels")
    )


def label_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive label rate and mean leads, lead changes and volatility, overall and per season."""
    schedule_df = current_schedule(read_feed(spark, data_dir, "games"))
    return labels.label_statistics_by_season(
        materialize(game_labels(spark, data_dir)), schedule_df
    )


def label_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of largest leads, lead changes and volatility."""
    return labels.label_histograms(materialize(game_labels(spark, data_dir)))


def lead_threshold_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive label rate at each lead threshold from 1 to 20, to show the target's sensitivity to it."""
    return labels.rates_by_threshold(game_labels(spark, data_dir))


def label_play_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each raw play-by-play file and export the labels to CSV."""
    return play_files.label_and_export(
        read_feed(spark, data_dir, "play_files"),
        create_scratch_folder(spark, "file-labels"),
    )
