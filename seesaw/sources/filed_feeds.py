"""Compacted feeds: current rows partitioned by season, with a small index that maps games to partitions."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from seesaw.sources import files
from seesaw.sources.schemas import FEED_SCHEMAS, GAME_DETAIL_KEYS, ROW_KEYS
from seesaw.sources.tables import Table

COMPACTED_FEEDS = ("games", "team_games", *GAME_DETAIL_KEYS)
SEASON_PARTITION_COLUMN = "filed_season"
UNKNOWN_SEASON = "unknown"

# The index has one entry per unit that a fetch replaces: a (game, team) pair, or a whole game in the detail feeds.
# In the games feed, one team's row is the canonical row for the game (``stands_for_game``) and determines its season.
_INDEX_SCHEMA = (
    f"game_id string, {SEASON_PARTITION_COLUMN} string, stands_for_game boolean, "
    "rows_read bigint, distinct_rows bigint, current_rows bigint"
)


def season_partition_value(season: Column) -> Column:
    """Return the partition value for a season: the season itself if formatted like 2023-24, else ``UNKNOWN_SEASON``."""
    return when(season.rlike(r"\A[0-9]{4}-[0-9]{2}\z"), season).otherwise(
        UNKNOWN_SEASON
    )


@dataclass(frozen=True)
class CompactedFeed:
    """One of the ``COMPACTED_FEEDS`` in the output folder of ``jobs.compaction``."""

    spark: SparkSession
    folder: str
    feed: str

    @property
    def rows(self) -> Table:
        """The data table. Files are sorted by game, so a scan for a few games skips most Parquet pages."""
        schema = f"{FEED_SCHEMAS[self.feed]}, {SEASON_PARTITION_COLUMN} string"
        sort_columns = ROW_KEYS[self.feed]
        return Table(
            self.spark,
            f"{self.folder}/{self.feed}",
            schema,
            col(SEASON_PARTITION_COLUMN),
            sort_by=sort_columns,
        )

    @property
    def index(self) -> Table:
        return Table(
            self.spark,
            self._index_path,
            _INDEX_SCHEMA,
            col(SEASON_PARTITION_COLUMN),
            sort_by=["game_id"],
        )

    @property
    def exists(self) -> bool:
        return self.feed in COMPACTED_FEEDS and files.exists(
            self.spark, self._index_path
        )

    def read(self, seasons: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only the partitions for ``seasons``, in the feed's original schema.

        In the games feed, a game's two team rows may disagree on the season. A row is excluded if its game's canonical
        season was not requested, so that it cannot be mistaken for the canonical row.
        """
        df = self.rows.scan(SEASON_PARTITION_COLUMN)
        if seasons is not None:
            season_filter = col(SEASON_PARTITION_COLUMN).isin(
                [season_partition_value(lit(season)) for season in seasons]
            )
            df = df.filter(season_filter)
            if self.feed == "games":
                df = df.join(
                    self.game_seasons().filter(season_filter), "game_id", "left_semi"
                )
        return df.drop(SEASON_PARTITION_COLUMN)

    def game_seasons(self) -> DataFrame:
        """Return each game with the season partition of its canonical row. Applies to the games feed only."""
        return (
            self.index.scan(SEASON_PARTITION_COLUMN)
            .filter("stands_for_game")
            .select("game_id", SEASON_PARTITION_COLUMN)
        )

    def overwrite(self, df: DataFrame, index_df: DataFrame) -> None:
        """Overwrite the data and the index. Plays and box scores are written without a shuffle."""
        replace(self.rows, regroup=self.feed not in GAME_DETAIL_KEYS).overwrite(df)
        self.index.overwrite(index_df)

    def replace_games(
        self, game_ids_df: DataFrame, df: DataFrame, index_df: DataFrame
    ) -> None:
        """Replace the rows and index entries of the given games, rewriting only their old and new season partitions.

        Old index entries are removed last, so after a failure at any step the index still lists every season that may
        contain a game.
        """
        self.index.append(index_df)
        seasons = self.index.partitions_of(
            self.index.read().join(game_ids_df, "game_id", "left_semi")
        )
        self.rows.replace_keys(game_ids_df, df, seasons)
        self.index.replace_keys(game_ids_df, index_df, seasons)

    @property
    def _index_path(self) -> str:
        return f"{self.folder}/{self.feed}/index"
