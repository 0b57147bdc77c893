"""Archive the latest games, plays and box scores into tables partitioned by season."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from seesaw.defaults import REGULAR_SEASON, SEASONS
from seesaw.operators import schedule
from seesaw.operators.fetches import current_rows_in_bulk, fetch_sizes, latest_fetches
from seesaw.sources.arrivals import TrackedFeed, run_with_quarantine, track_feeds
from seesaw.sources.feeds import read_feed
from seesaw.sources.schemas import FEED_SCHEMAS, GAME_DETAIL_KEYS
from seesaw.sources.tables import Table
from seesaw.workspace import (
    map_concurrently,
    materialize,
    scratch_scope,
    small_scan_partitions,
    create_small_table,
)

log = logging.getLogger(__name__)

SAMPLE_GAME_COUNT = 10
_ARCHIVED_FEEDS = ("games", *GAME_DETAIL_KEYS)

# A season's summary is one JSON line. Above roughly this many failed ids, they are split across lines that repeat the counts.
FAILED_IDS_PER_LINE = 100_000

SUMMARY_COUNTS = (
    "total_games",
    "successful_pbp",
    "successful_boxscores",
    "play_rows",
    "box_team_rows",
    "box_player_rows",
)
_COUNTS_SCHEMA = "season string, " + ", ".join(
    f"{name} bigint" for name in SUMMARY_COUNTS
)


@dataclass(frozen=True)
class Archive:
    """The tables of an archive folder, which holds the games of one season type."""

    spark: SparkSession
    folder: str
    season_type: str = REGULAR_SEASON

    def table(self, feed: str) -> Table:
        """Return the ``games``, ``plays``, ``box_teams`` or ``box_players`` table, partitioned by the game's season."""
        schema = FEED_SCHEMAS[feed] + ("" if feed == "games" else ", season string")
        return Table(
            self.spark, f"{self.folder}/{feed}", schema, col("season"), regroup=False
        )

    @property
    def summary(self) -> Table:
        """Row counts and failed game ids per season. Written last, so it serves as the season's completion marker."""
        schema = f"{_COUNTS_SCHEMA}, failed_games array<string>"
        return Table(
            self.spark, f"{self.folder}/summary", schema, col("season"), "json"
        )


def archive_seasons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    seasons: Sequence[str] = SEASONS,
    redo: bool = False,
    season_type: str = REGULAR_SEASON,
) -> Archive:
    """Archive the games of ``season_type`` in ``seasons``, skipping completed seasons unless ``redo`` is set.

    A game without plays is marked as failed and its box scores are skipped. Box scores are kept only if both team and
    player rows exist. All seasons are processed in a single pass over the feeds. If that fails, each is retried
    separately, and any remaining errors are raised as an ``ExceptionGroup`` after the other seasons complete.

    Unreadable feed files are quarantined and the games are archived from the remaining files; see
    ``arrivals.read_quarantined_files``. Replacing a quarantined file invalidates all completion markers, because it may
    contain rows for any season.
    """
    archive = Archive(spark, output_dir, season_type)
    feeds = track_feeds(spark, data_dir, _ARCHIVED_FEEDS, output_dir)

    def write_seasons(target_seasons: Sequence[str]) -> None:
        run_with_quarantine(
            feeds, lambda: _write_archive(archive, feeds, target_seasons)
        )

    if any(feed.replaced_files() for feed in feeds.values()):
        archive.summary.overwrite(archive.summary.read([]))
    completed = [] if redo else archive.summary.partitions()
    pending = [season for season in seasons if season not in completed]
    if len(pending) > 1:
        try:
            write_seasons(pending)
            return archive
        except Exception:
            log.warning(
                "archiving %s together failed; trying each season alone",
                pending,
                exc_info=True,
            )
    errors = []
    for season in pending:
        try:
            write_seasons([season])
        except Exception as error:
            error.add_note(f"while archiving season {season}")
            errors.append(error)
    if errors:
        raise ExceptionGroup("some seasons could not be archived", errors)
    return archive


def archive_first_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    season: str,
    num_games: int = SAMPLE_GAME_COUNT,
    season_type: str = REGULAR_SEASON,
) -> Archive:
    """Archive a sample: a season's full game list and the plays of its first ``num_games`` games."""
    archive = Archive(spark, output_dir, season_type)
    games_df, plays_df = (
        read_feed(spark, data_dir, feed, [season]) for feed in ("games", "plays")
    )
    sample_df = materialize(
        schedule.first_games(_write_games(archive, games_df, [season]), num_games)
    )
    _write_game_details(
        archive, [season], "plays", schedule.narrowed(plays_df, sample_df), sample_df
    )
    return archive


def _write_archive(
    archive: Archive, feeds: Mapping[str, TrackedFeed], seasons: Sequence[str]
) -> None:
    spark = archive.spark
    box_feeds = ("box_teams", "box_players")
    raw_dfs = {feed: feeds[feed].read(seasons) for feed in feeds}
    games_df = _write_games(archive, raw_dfs["games"], seasons)
    plays_df = _write_game_details(
        archive, seasons, "plays", raw_dfs["plays"], games_df
    )
    played_df = materialize(plays_df.select("game_id", "season").distinct())
    complete_df = materialize(
        schedule.filter_present_in_feeds(
            played_df, *(raw_dfs[feed] for feed in box_feeds)
        )
    )
    box_dfs = map_concurrently(
        spark,
        lambda feed: _write_game_details(
            archive, seasons, feed, raw_dfs[feed], complete_df
        ),
        box_feeds,
    )
    dfs_by_metric = dict(
        zip(
            SUMMARY_COUNTS,
            (games_df, played_df, complete_df, plays_df, *box_dfs),
            strict=True,
        )
    )
    archive.summary.replace_partitions(
        _summarize(
            dfs_by_metric, schedule.filter_missing_from_feed(games_df, played_df)
        ),
        seasons,
    )


def _write_games(
    archive: Archive, games_df: DataFrame, seasons: Sequence[str]
) -> DataFrame:
    schedule_df = schedule.current_schedule(games_df)
    archive.table("games").replace_partitions(
        schedule.season_games(schedule_df, seasons, archive.season_type), seasons
    )
    return archive.table("games").read(seasons)


def _write_game_details(
    archive: Archive,
    seasons: Sequence[str],
    feed: str,
    df: DataFrame,
    games_df: DataFrame,
) -> DataFrame:
    """Write each game's latest fetch. Fetches are selected from row counts alone, so full rows are shuffled only once."""
    row_id_col = GAME_DETAIL_KEYS[feed]
    with scratch_scope(), small_scan_partitions(archive.spark):
        sizes_df = fetch_sizes(df, row_id_col)
        fetches_df = materialize(
            schedule.join_scheduled_games(latest_fetches(sizes_df), games_df, "season")
        )
        archive.table(feed).replace_partitions(
            current_rows_in_bulk(df, row_id_col, fetches_df, sizes_df), seasons
        )
    return archive.table(feed).read(seasons)


def _summarize(dfs_by_metric: dict[str, DataFrame], failed_df: DataFrame) -> DataFrame:
    tagged_dfs = (
        df.select("season", lit(name).alias("counted"))
        for name, df in dfs_by_metric.items()
    )
    counts = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("season")
        .agg(*(count_if(col("counted") == name).alias(name) for name in dfs_by_metric))
        .collect()
    )
    for row in sorted(counts):
        log.info("archived %s", row.asDict())
    max_failed = max(
        (row["total_games"] - row["successful_pbp"] for row in counts), default=0
    )
    bucket = pmod(
        xxhash64("game_id"), lit(max(math.ceil(max_failed / FAILED_IDS_PER_LINE), 1))
    )
    failed_ids_df = failed_df.groupBy("season", bucket).agg(
        sort_array(collect_list("game_id")).alias("failed_games")
    )
    summary_df = create_small_table(
        failed_df.sparkSession, counts, _COUNTS_SCHEMA
    ).join(failed_ids_df, "season", "left")
    return summary_df.withColumn("failed_games", coalesce("failed_games", array()))
