"""CSV exports for consumers that do not read Parquet. CSV does not distinguish empty strings from nulls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seesaw.defaults import LEAD_THRESHOLD, REGULAR_SEASON, SEASONS
from seesaw.operators.fetches import current_rows
from seesaw.operators.labels import game_labels, labels_for_games
from seesaw.operators.schedule import current_schedule, season_games
from seesaw.sources.feeds import read_feed
from seesaw.sources.schemas import FEED_SCHEMAS, GAME_DETAIL_KEYS, LABEL_FIELDS
from seesaw.sources.tables import Table
from seesaw.workspace import map_concurrently


def game_list_table(spark: SparkSession, path: str) -> Table:
    """Return the CSV table of exported game lists, partitioned by season."""
    return Table(spark, path, FEED_SCHEMAS["games"], col("season"), "csv")


def export_game_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    seasons: Sequence[str] = SEASONS,
    season_type: str = REGULAR_SEASON,
) -> DataFrame:
    """Overwrite only the ``seasons`` partitions with their games of ``season_type``, and read them back."""
    table = game_list_table(spark, output_dir)
    schedule_df = current_schedule(read_feed(spark, data_dir, "games", seasons))
    table.replace_partitions(season_games(schedule_df, seasons, season_type), seasons)
    return table.read(seasons)


def export_box_scores(
    spark: SparkSession, data_dir: str, output_dir: str
) -> list[DataFrame]:
    """Write the current player and team box scores to separate CSV tables, and read both back."""

    def export_feed(feed: str) -> DataFrame:
        table = Table(spark, f"{output_dir}/{feed}", FEED_SCHEMAS[feed], format="csv")
        table.overwrite(
            current_rows(read_feed(spark, data_dir, feed), GAME_DETAIL_KEYS[feed])
        )
        return table.read()

    return map_concurrently(spark, export_feed, ("box_players", "box_teams"))


def export_labels(
    spark: SparkSession, data_dir: str, output_dir: str, threshold: int = LEAD_THRESHOLD
) -> DataFrame:
    """Write one label row per scheduled game, with nulls for unlabelled games, and read the table back."""
    labels = game_labels(read_feed(spark, data_dir, "plays"), threshold)
    table = Table(
        spark,
        output_dir,
        f"game_id string, game_date date, {LABEL_FIELDS}",
        format="csv",
    )
    table.overwrite(
        labels_for_games(
            current_schedule(read_feed(spark, data_dir, "games")), labels, threshold
        )
    )
    return table.read()
