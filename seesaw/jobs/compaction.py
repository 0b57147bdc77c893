"""Compact the five raw feeds into season partitions, dropping duplicates and superseded fetches.

``read_feed`` accepts the output as a data folder and prunes it to the requested seasons. Later runs are incremental:
they process only games that appear in new files or have been reassigned to another season, and rewrite only the
affected partitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, row_number

from seesaw.operators.fetches import (
    FETCH_KEY,
    TEAM_GAME_KEY,
    current_rows_in_bulk,
    fetch_sizes,
    latest_per_key,
)
from seesaw.operators.schedule import listing_precedence, narrowed
from seesaw.sources.arrivals import (
    PendingFiles,
    TrackedFeed,
    run_with_quarantine,
    track_feeds,
)
from seesaw.sources.filed_feeds import (
    COMPACTED_FEEDS,
    SEASON_PARTITION_COLUMN,
    UNKNOWN_SEASON,
    CompactedFeed,
    season_partition_value,
)
from seesaw.sources.schemas import GAME_DETAIL_KEYS
from seesaw.workspace import (
    map_concurrently,
    materialize,
    scratch_scope,
    small_scan_partitions,
)


@scratch_scope()
def compact_by_season(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write each current row of ``COMPACTED_FEEDS`` once, unmodified, and return the result of ``get_row_counts``.

    In the game list and logs, each team-game is partitioned by the season of its latest row. Plays and box scores use
    their game's season from the game list. Unreadable files are quarantined; see ``arrivals.read_quarantined_files``.
    A run with no new files writes nothing, and an interrupted run is safe to retry.
    """
    feeds = track_feeds(spark, data_dir, COMPACTED_FEEDS, output_dir)
    run_with_quarantine(feeds, lambda: _merge_new_files(spark, feeds, output_dir))
    return get_row_counts(spark, output_dir)


def get_row_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the counts of input, duplicate, superseded and stored rows, and stored games, per ``feed`` and ``season``."""

    def count_feed_rows(feed: str) -> DataFrame:
        compacted = CompactedFeed(spark, output_dir, feed)
        input_counts_df = compacted.index.read().select(
            SEASON_PARTITION_COLUMN,
            "rows_read",
            (col("rows_read") - col("distinct_rows")).alias("repeated_rows"),
            (col("distinct_rows") - col("current_rows")).alias("outdated_rows"),
        )
        stored_counts_df = (
            compacted.rows.read()
            .groupBy(SEASON_PARTITION_COLUMN, "game_id")
            .agg(count("*").alias("stored_rows"))
        )
        return input_counts_df.unionByName(
            stored_counts_df, allowMissingColumns=True
        ).withColumn("feed", lit(feed))

    count_cols = ("rows_read", "repeated_rows", "outdated_rows", "stored_rows")
    return (
        reduce(DataFrame.union, map(count_feed_rows, COMPACTED_FEEDS))
        .groupBy("feed", col(SEASON_PARTITION_COLUMN).alias("season"))
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            count("game_id").alias("stored_games"),
        )
    )


def _merge_new_files(
    spark: SparkSession, feeds: Mapping[str, TrackedFeed], output_dir: str
) -> None:
    """Merge new files into the compacted feeds.

    Files are marked as processed only after all feeds finish, because a new game list can also move the other feeds'
    rows between partitions.
    """
    pending_files = dict(
        zip(
            feeds,
            map_concurrently(spark, TrackedFeed.arrivals, feeds.values()),
            strict=True,
        )
    )
    games_feed = CompactedFeed(spark, output_dir, "games")

    def compact_feed(feed: str) -> None:
        def deduplicate(df: DataFrame) -> tuple[DataFrame, DataFrame]:
            return (
                _deduplicate_by_game(
                    df, GAME_DETAIL_KEYS[feed], games_feed.game_seasons()
                )
                if feed in GAME_DETAIL_KEYS
                else _deduplicate_by_side(df)
            )

        compacted = CompactedFeed(spark, output_dir, feed)
        if pending_files[feed].is_first:
            compacted.overwrite(*deduplicate(feeds[feed].read()))
        elif (
            changed_games_df := _find_changed_games(
                compacted, games_feed, pending_files
            )
        ) is not None:
            compacted.replace_games(
                changed_games_df,
                *deduplicate(
                    materialize(narrowed(feeds[feed].read(), changed_games_df))
                ),
            )

    map_concurrently(
        spark, compact_feed, [feed for feed in feeds if feed not in GAME_DETAIL_KEYS]
    )
    with small_scan_partitions(spark):
        map_concurrently(spark, compact_feed, GAME_DETAIL_KEYS)
    map_concurrently(spark, lambda feed: feeds[feed].record(pending_files[feed]), feeds)


def _find_changed_games(
    compacted: CompactedFeed,
    games_feed: CompactedFeed,
    pending_files: Mapping[str, PendingFiles],
) -> DataFrame | None:
    """Return the ids of games that have new rows or whose season no longer matches their partition, or None if none do."""
    changed_dfs = (
        [pending_files[compacted.feed].rows]
        if pending_files[compacted.feed].file_count
        else []
    )
    if compacted.feed in GAME_DETAIL_KEYS and pending_files["games"].file_count:
        updated_seasons_df = (
            games_feed.game_seasons()
            .join(pending_files["games"].rows, "game_id", "left_semi")
            .toDF("game_id", "listed")
        )
        changed_dfs.append(
            compacted.index.read()
            .join(updated_seasons_df, "game_id")
            .filter(col(SEASON_PARTITION_COLUMN) != col("listed"))
        )
    if not changed_dfs:
        return None
    game_ids_df = materialize(
        reduce(DataFrame.union, (df.select("game_id") for df in changed_dfs)).distinct()
    )
    return None if game_ids_df.isEmpty() else game_ids_df


def _deduplicate_by_side(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the latest rows and index entries for a feed in which each fetch has one row per team-game."""
    fetches_df = df.groupBy(*TEAM_GAME_KEY, "fetched_at").count()
    counts_df = fetches_df.groupBy(*TEAM_GAME_KEY).agg(
        F.sum("count").alias("rows_read"), count("*").alias("distinct_rows")
    )
    latest_df = materialize(
        latest_per_key(df).withColumn(
            SEASON_PARTITION_COLUMN, season_partition_value(col("season"))
        )
    )
    precedence_window = Window.partitionBy("game_id").orderBy(
        *(sort_key.desc() for sort_key in listing_precedence())
    )
    index_cols = {
        "current_rows": lit(1),
        "stands_for_game": row_number().over(precedence_window) == 1,
    }
    return latest_df, latest_df.withColumns(index_cols).join(
        counts_df, list(TEAM_GAME_KEY)
    )


def _deduplicate_by_game(
    df: DataFrame, row_id_col: str, game_seasons_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the latest rows and index entries for a feed in which each fetch replaces the whole game.

    Full rows are shuffled only once.
    """
    sizes_df = fetch_sizes(df, row_id_col)
    index_df = sizes_df.groupBy("game_id").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.sum("n_rows").alias("rows_read"),
        F.sum("n_distinct").alias("distinct_rows"),
        max_by("n_distinct", "fetched_at").alias("current_rows"),
        lit(True).alias("stands_for_game"),
    )
    index_df = materialize(
        index_df.join(game_seasons_df, "game_id", "left").fillna(
            {SEASON_PARTITION_COLUMN: UNKNOWN_SEASON}
        )
    )
    return (
        current_rows_in_bulk(
            df,
            row_id_col,
            index_df.select(*FETCH_KEY, SEASON_PARTITION_COLUMN),
            sizes_df,
        ),
        index_df,
    )
