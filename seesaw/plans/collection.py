"""Queries for the schedule, the team and player lookup tables, and feed ingestion and storage."""

from __future__ import annotations

from dataclasses import astuple
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    flatten,
    row_number,
    sort_array,
)

from seesaw.defaults import LABEL
from seesaw.jobs import archive, daily, exports, landing, play_files
from seesaw.operators import form, registers, schedule
from seesaw.operators.fetches import TEAM_GAME_KEY
from seesaw.operators.labels import LABEL_COLUMNS, MEASURES, game_labels
from seesaw.plans import AS_OF
from seesaw.sources.feeds import read_feed
from seesaw.sources.schemas import BOX_SCORE_STATS
from seesaw.workspace import create_scratch_folder, create_small_table

TRIAL_SEASON = "2022-23"


def _read_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.current_schedule(read_feed(spark, data_dir, "games"))


def _with_row_count(
    games: DataFrame, feed_df: DataFrame, count_col: str, *extra_aggs: Column
) -> DataFrame:
    counts_df = feed_df.groupBy("game_id").agg(
        F.count("*").alias(count_col), *extra_aggs
    )
    return games.join(counts_df, "game_id", "left").fillna({count_col: 0})


def dedup_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the game list from one row per team and fetch to one row per game."""
    return _read_schedule(spark, data_dir).drop("fetched_at")


def games_on_day(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the current season's games for yesterday, today and tomorrow, relative to ``as_of``."""
    games = schedule.games_around(_read_schedule(spark, data_dir), as_of)
    return games.select("game_id", "relative_day", "game_date", "matchup")


def games_missing_plays(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the games on or before ``as_of`` that have no plays, so they can be refetched."""
    due_games_df = _read_schedule(spark, data_dir).filter(col("game_date") <= as_of)
    return schedule.filter_missing_from_feed(
        due_games_df, read_feed(spark, data_dir, "plays")
    ).select("game_id", "season", "game_date")


def complete_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games that have plays and both team and player box scores, with their label."""
    box_score_feeds = (
        read_feed(spark, data_dir, feed) for feed in ("box_teams", "box_players")
    )
    games_with_box_scores = schedule.filter_present_in_feeds(
        _read_schedule(spark, data_dir), *box_score_feeds
    )
    labelled_df = games_with_box_scores.join(
        game_labels(read_feed(spark, data_dir, "plays")), "game_id"
    )
    return labelled_df.select("game_id", "season", "game_date", LABEL)


def season_calendar(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return every game with season and calendar columns derived from its date."""
    return schedule.with_calendar(
        _read_schedule(spark, data_dir).select("game_id", "game_date"), as_of
    )


def validate_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each game's season string and parse it into start and end years."""
    return schedule.with_season_years(
        _read_schedule(spark, data_dir).select("game_id", "season")
    )


def resolve_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the opponent in each game list row against the team lookup table."""
    return registers.resolve_opponents(
        read_feed(spark, data_dir, "games"), read_feed(spark, data_dir, "teams")
    )


def resolve_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve play-by-play player names against the player lookup table."""
    return registers.resolve_player_names(
        read_feed(spark, data_dir, "plays"), read_feed(spark, data_dir, "players")
    )


def scan_team_games(
    spark: SparkSession,
    data_dir: str,
    season: str = "2023-24",
    team_id: int | None = None,
) -> DataFrame:
    """Return a season's game logs for all teams or a single team, numbered chronologically."""
    return form.season_logs(
        read_feed(spark, data_dir, "team_games", [season]), season, team_id
    ).drop("fetched_at")


def collect_season_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the seasons and return the ingestion counts and failed games for each."""
    summary_df = archive.archive_seasons(
        spark, data_dir, create_scratch_folder(spark, "archive")
    ).summary.read()
    failed_games = array_join(sort_array(flatten(collect_list("failed_games"))), ",")
    return summary_df.groupBy("season", *archive.SUMMARY_COUNTS).agg(
        failed_games.alias("failed_games")
    )


def collect_first_games(
    spark: SparkSession,
    data_dir: str,
    season: str = TRIAL_SEASON,
    count: int = archive.SAMPLE_GAME_COUNT,
) -> DataFrame:
    """Archive a season's first ``count`` games as a trial run and return the number of plays stored for each."""
    sample_archive = archive.archive_first_games(
        spark, data_dir, create_scratch_folder(spark, "trial"), season, count
    )
    games = sample_archive.table("games").read()
    position = (
        row_number()
        .over(Window.partitionBy("season").orderBy("game_id"))
        .cast("bigint")
    )
    sample_df = schedule.first_games(games, count).select(
        "game_id", position.alias("position"), "game_date"
    )
    play_counts_df = _with_row_count(
        sample_df, sample_archive.table("plays").read(), "play_rows"
    )
    return play_counts_df.withColumn("season_games", games.agg(F.count("*")).scalar())


def season_games_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the regular-season game lists to CSV by season and read them back."""
    return exports.export_game_lists(
        spark, data_dir, create_scratch_folder(spark, "game-lists")
    ).drop("fetched_at")


def box_scores_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export player and team box scores to CSV, read them back, and join team points onto the player rows."""
    players, teams = exports.export_box_scores(
        spark, data_dir, create_scratch_folder(spark, "box-scores")
    )
    joined_df = players.join(
        teams.select(*TEAM_GAME_KEY, col("pts").alias("team_pts")),
        list(TEAM_GAME_KEY),
        "left",
    )
    return joined_df.select(
        "game_id", "player_id", "team_id", "remark", *BOX_SCORE_STATS, "team_pts"
    )


def ingest_play_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed play-by-play files and return the stored records, both accepted and rejected."""
    table = play_files.ingest_files(
        read_feed(spark, data_dir, "play_files"), create_scratch_folder(spark, "ingest")
    )
    return table.read().drop("home_abbr", "line")


def import_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the landed game lists, plays and box scores, and return each game's row counts, points and label."""
    file_feeds = (
        read_feed(spark, data_dir, feed) for feed in ("landed_files", "play_files")
    )
    tables = landing.import_tables(*file_feeds, create_scratch_folder(spark, "import"))
    games = _with_row_count(tables["games"], tables["plays"], "play_rows")
    games = _with_row_count(
        games, tables["box_teams"], "box_team_rows", F.sum("pts").alias("team_pts")
    )
    games = _with_row_count(
        games,
        tables["box_players"],
        "box_player_rows",
        F.sum("pts").alias("player_pts"),
    )
    return games.join(tables["labels"].drop("season"), "game_id", "left").select(
        *("game_id", "season", "season_type", "game_date", "home_abbr"),
        *(
            "play_rows",
            "box_team_rows",
            "box_player_rows",
            "team_pts",
            "player_pts",
            LABEL,
            *MEASURES,
        ),
    )


def daily_update(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Run the daily update, including today's games, and return each stored game's label and row counts."""
    output_dir = create_scratch_folder(spark, "daily")
    daily.run_daily_update(spark, data_dir, output_dir, as_of, include_today=True)
    games = (
        daily.daily_table(spark, output_dir, "labels")
        .read()
        .select("game_id", "game_date", *LABEL_COLUMNS)
    )
    for feed, count_col in (
        ("plays", "play_rows"),
        ("box_teams", "box_team_rows"),
        ("box_players", "box_player_rows"),
    ):
        games = _with_row_count(
            games, daily.daily_table(spark, output_dir, feed).read(), count_col
        )
    return games


def update_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the daily update, including today's games, and return the counts of games found per day and stored."""
    summary = daily.run_daily_update(
        spark,
        data_dir,
        create_scratch_folder(spark, "daily"),
        as_of,
        include_today=True,
    )
    schema = "as_of date, yesterday_games bigint, today_games bigint, games_found bigint, games_stored bigint"
    return create_small_table(spark, [(as_of, *astuple(summary))], schema)
