"""Ingest landed CSV files into labelled tables partitioned by season, or into the feeds that other jobs read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from seesaw.defaults import LEAD_THRESHOLD, REGULAR_SEASON
from seesaw.functions.feed_text import parse_home_abbreviation
from seesaw.operators.fetches import first_per_key
from seesaw.operators.labels import label_sequences
from seesaw.operators.landed_files import (
    FILE_NAME_PATTERNS,
    filter_feed_files,
    select_longest_files,
    deduplicate_game_listings,
    parse_feed_lines,
    with_home_abbr,
)
from seesaw.operators.margins import play_sequences
from seesaw.operators.schedule import current_schedule
from seesaw.sources.feeds import read_feed
from seesaw.sources.landing import read_landing_files
from seesaw.sources.schemas import FEED_SCHEMAS, GAME_DETAIL_KEYS, ROW_KEYS
from seesaw.sources.tables import overwrite_table
from seesaw.workspace import (
    map_concurrently,
    materialize,
    ensure_min_parallelism,
    scratch_scope,
    run_concurrently,
)


def read_landing_folder(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return a landing folder's game list and box score files, and its play-by-play files with the home team added."""
    files_by_feed = {
        feed: read_landing_files(spark, folder, feed).drop("fetched_at")
        for feed in FILE_NAME_PATTERNS
    }
    play_files = with_home_abbr(
        files_by_feed.pop("plays"),
        deduplicate_game_listings(parse_feed_lines(files_by_feed["games"], "games")),
    )
    return reduce(DataFrame.union, files_by_feed.values()), play_files


@scratch_scope()
def import_tables(
    landed_files: DataFrame,
    play_files: DataFrame,
    output_dir: str,
    season_types: list[str] | None = None,
    threshold: int = LEAD_THRESHOLD,
) -> dict[str, DataFrame]:
    """Write the listed games of ``season_types`` (default: all) to typed tables partitioned by season, and return them.

    The tables are ``games``, ``plays``, ``box_teams``, ``box_players`` and ``labels``. If a game has files in several
    folders, the one with the most valid lines is used. Malformed lines, and game list or box score lines without a game
    id, go to ``quarantine``; ``unlisted_files`` records the files whose game is not in any game list. Each run
    overwrites the tables.
    """
    spark = landed_files.sparkSession
    files_by_feed = {
        feed: (play_files if feed == "plays" else landed_files).drop("home_abbr")
        for feed in FILE_NAME_PATTERNS
    }

    def write_by_season(name: str, df: DataFrame) -> DataFrame:
        return overwrite_table(df, f"{output_dir}/{name}", partition_by=col("season"))

    def parse_feed(feed: str) -> DataFrame:
        is_rejected = col("rejected") if feed == "plays" else col("game_id").isNull()
        lines = parse_feed_lines(ensure_min_parallelism(files_by_feed[feed]), feed)
        return materialize(
            lines.withColumns(
                {"rejected": is_rejected, "line": when(is_rejected, col("line"))}
            )
        )

    lines_by_feed = dict(
        zip(
            files_by_feed,
            map_concurrently(spark, parse_feed, files_by_feed),
            strict=True,
        )
    )
    listings = materialize(deduplicate_game_listings(lines_by_feed["games"]))
    selected_listings = (
        listings
        if season_types is None
        else listings.filter(col("season_type").isin(season_types))
    )
    games = write_by_season(
        "games", selected_listings.select(*_get_feed_columns("games"), "home_abbr")
    )

    def write_feed(feed: str) -> dict[str, DataFrame]:
        valid_df = (
            lines_by_feed[feed].filter(~col("rejected")).drop("game_id", "season")
        )
        selected_files = (
            select_longest_files(valid_df)
            .toDF("game_id", "path")
            .join(games, "game_id")
        )
        feed_df = valid_df.join(
            materialize(
                selected_files.select("path", "game_id", "season", "home_abbr")
            ),
            "path",
        )
        if feed != "plays":
            return {
                feed: write_by_season(
                    feed, feed_df.select(*_get_feed_columns(feed), "season")
                )
            }
        plays = write_by_season(
            feed, feed_df.select(*_get_feed_columns(feed), "season", "layout")
        )
        labels = label_sequences(
            plays, play_sequences(plays, ["game_id", "season"]), threshold
        )
        return {feed: plays, "labels": write_by_season("labels", labels)}

    def write_reports() -> dict[str, DataFrame]:
        rejected_dfs = (
            df.filter("rejected").select("path", "seq", "line")
            for df in lines_by_feed.values()
        )
        unlisted_dfs = (
            _find_unlisted_games(files_by_feed[feed], feed, listings)
            for feed in GAME_DETAIL_KEYS
        )
        report_dfs = {"quarantine": rejected_dfs, "unlisted_files": unlisted_dfs}
        return {
            name: overwrite_table(reduce(DataFrame.union, dfs), f"{output_dir}/{name}")
            for name, dfs in report_dfs.items()
        }

    detail_tables, reports = run_concurrently(
        spark,
        lambda: map_concurrently(spark, write_feed, GAME_DETAIL_KEYS),
        write_reports,
    )
    return {
        name: df
        for tables in ({"games": games}, *detail_tables, reports)
        for name, df in tables.items()
    }


@scratch_scope()
def append_to_feeds(
    spark: SparkSession, folder: str, data_dir: str, season_type: str = REGULAR_SEASON
) -> None:
    """Append a folder's game lists, plays and box scores to the feeds. Missing season types default to ``season_type``.

    Each file is treated as one fetch, timestamped with its modification time. Re-importing a file therefore only adds
    exact duplicates, which downstream jobs deduplicate. Lines that are malformed or have a null key go to
    ``rejected_lines.parquet``. The home team of each play is looked up in the game lists imported so far. Rows are
    clustered by game to enable data skipping when scanning for a few games.
    """

    def append_feed(feed: str) -> None:
        files = read_landing_files(spark, folder, feed)
        if feed == "plays":
            schedule_df = current_schedule(read_feed(spark, data_dir, "games"))
            files = with_home_abbr(
                files,
                schedule_df.withColumn(
                    "home_abbr", parse_home_abbreviation(col("matchup"))
                ),
            )
        derived_columns = {"game_id": col("file_key")}
        if feed == "games":
            derived_columns = {"season_type": coalesce("season_type", lit(season_type))}
        is_rejected = col("rejected") | array_contains(
            array(*map(isnull, ROW_KEYS[feed])), True
        )
        lines = parse_feed_lines(files, feed).withColumns(derived_columns)
        lines = materialize(
            lines.withColumns(
                {"rejected": is_rejected, "line": when(is_rejected, col("line"))}
            )
        )

        valid_df = first_per_key(
            lines.filter(~col("rejected")), ROW_KEYS[feed], "path", "seq"
        )
        clustered_df = valid_df.repartitionByRange(
            *ROW_KEYS[feed]
        ).sortWithinPartitions(*ROW_KEYS[feed])
        clustered_df.to(StructType.fromDDL(FEED_SCHEMAS[feed])).write.parquet(
            f"{data_dir}/{feed}.parquet", mode="append"
        )
        rejected_df = lines.filter("rejected").select("path", "seq", "line")
        rejected_df.write.parquet(
            f"{data_dir}/rejected_lines.parquet/feed={feed}", mode="append"
        )

    append_feed("games")
    map_concurrently(spark, append_feed, GAME_DETAIL_KEYS)


def _get_feed_columns(feed: str) -> list[str]:
    return [
        name
        for name in StructType.fromDDL(FEED_SCHEMAS[feed]).names
        if name != "fetched_at"
    ]


def _find_unlisted_games(files: DataFrame, feed: str, listings: DataFrame) -> DataFrame:
    game_files = filter_feed_files(files, feed).select(
        "path", col("file_key").alias("game_id")
    )
    return game_files.distinct().join(listings, "game_id", "left_anti")
