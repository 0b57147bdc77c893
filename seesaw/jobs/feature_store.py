"""Feature store for team form, matchup features and labels, with its incremental daily refresh and backfill jobs.

Incremental updates produce the same result as a full rebuild.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from seesaw.defaults import LABEL, LEAD_THRESHOLD, REGULAR_SEASON
from seesaw.jobs import stores
from seesaw.jobs.daily import UpdateSummary, run_daily_update
from seesaw.jobs.form_store import FormStore
from seesaw.operators import schedule
from seesaw.operators.fetches import FETCH_KEY, filter_to_fetches
from seesaw.operators.form import GAME_ORDER, TEAM_SEASON_KEY
from seesaw.operators.margins import SCORE_COLUMNS
from seesaw.operators.matchups import (
    MATCHUP_FEATURES,
    PREGAME_COLUMNS,
    matchup_features,
    pregame_form,
)
from seesaw.sources.arrivals import PendingFiles, run_with_quarantine, track_feeds
from seesaw.sources.tables import CommitLog, KeyedTable, Table
from seesaw.workspace import (
    map_concurrently,
    materialize,
    scratch_scope,
    run_concurrently,
)

log = logging.getLogger(__name__)

_FEATURE_FEEDS = ("games", "team_games")
_ROW_KEY_SCHEMA = "game_id string, team_id bigint, fetched_at timestamp_ntz"
_MATCHUP_SCHEMA = (
    "game_id string, season string, season_type string, game_date date, features struct<game_date: date, "
    f"home_team_id: bigint, away_team_id: bigint, {', '.join(f'{name}: double' for name in MATCHUP_FEATURES)}>"
)


@dataclass(frozen=True)
class FeatureStore:
    """Stores team form, matchup features for every scheduled game and game labels, and tracks the processed files.

    See ``FormStore`` for ``buckets``.
    """

    spark: SparkSession
    folder: str
    buckets: int | None = None

    @property
    def form(self) -> FormStore:
        return FormStore(self.spark, f"{self.folder}/form", self.buckets)

    @property
    def labels(self) -> KeyedTable:
        return stores.label_store(self.spark, f"{self.folder}/game_labels")

    @property
    def is_filled(self) -> bool:
        return self._merges.latest()[0] > 0

    def matchups(self) -> DataFrame:
        """Return the stored ``matchup_features``."""
        return _flatten_matchup_features(self._games.read())

    def labelled_matchups(self) -> DataFrame:
        """Return the stored ``matchup_features`` left-joined to the stored labels; unlabelled games get null."""
        return self.matchups().join(
            self.labels.read().select("game_id", LABEL), "game_id", "left"
        )

    def tomorrows_matchups(
        self, as_of: date, season_type: str = REGULAR_SEASON
    ) -> DataFrame:
        """Return the prediction input for the day after ``as_of``, reading only from the store."""
        nearby_games = schedule.games_around(self._games.read(), as_of, season_type)
        return _flatten_matchup_features(
            nearby_games.filter(col("relative_day") == "tomorrow")
        )

    def catch_up(self, data_dir: str) -> dict[str, int]:
        """Merge unprocessed game list and game log files via ``merge``, and return the file count per feed."""

        def merge_features(
            feeds: Mapping[str, DataFrame], pending_files: Mapping[str, PendingFiles]
        ) -> None:
            self.merge(
                **feeds,
                arrived={
                    feed: batch.rows
                    for feed, batch in pending_files.items()
                    if not batch.is_first
                },
            )

        return self._with_new_files(data_dir, _FEATURE_FEEDS, merge_features)

    def catch_up_labels(
        self, data_dir: str, threshold: int = LEAD_THRESHOLD
    ) -> dict[str, int]:
        """Update labels from unprocessed play-by-play files, and return the file count per feed.

        A fetch can span several files, so each affected fetch is labelled from all of its rows, not just the new ones.
        """

        def merge_labels(
            feeds: Mapping[str, DataFrame], pending_files: Mapping[str, PendingFiles]
        ) -> None:
            plays = feeds["plays"]
            if not pending_files["plays"].is_first:
                fetch_keys = materialize(
                    pending_files["plays"].rows.select(*FETCH_KEY).distinct()
                )
                scores = plays.select(*FETCH_KEY, "seq", *SCORE_COLUMNS)
                plays = materialize(
                    filter_to_fetches(
                        schedule.filter_by_fetch_dates(scores, fetch_keys), fetch_keys
                    )
                )
            stores.merge_labels(self.labels, plays, threshold)

        return self._with_new_files(data_dir, ["plays"], merge_labels)

    @scratch_scope()
    def merge(
        self,
        games: DataFrame,
        team_games: DataFrame,
        arrived: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Incrementally update form and features from the two full feeds. The first call does a full build.

        A row is new if its key has not been processed, regardless of its age, so a redelivered file triggers no
        recomputation. ``arrived`` limits the search for new rows to a subset of each feed. The result matches a full
        rebuild. Rows are marked as processed last, so an interrupted call is safe to retry.
        """
        feeds = {"games": games, "team_games": team_games}
        is_initial_load = not self.is_filled

        def full_build() -> None:
            self.form.rebuild(team_games)
            self._store_matchups(games, self.form.read())

        key_lookups = [
            partial(self._unseen, feed, df, (arrived or {}).get(feed))
            for feed, df in feeds.items()
        ]
        new_keys = dict(
            zip(
                feeds,
                run_concurrently(
                    self.spark, *key_lookups, *([full_build] if is_initial_load else [])
                ),
                strict=False,
            )
        )
        counts = {feed: df.count() for feed, df in new_keys.items()}
        if not is_initial_load and any(counts.values()):
            affected_team_seasons = self.form.refresh(
                team_games, new_keys["team_games"]
            )
            listings = materialize(
                _get_listings_to_recompute(
                    games, new_keys["games"], affected_team_seasons
                )
            )
            form = self.form.read(
                materialize(listings.select(*TEAM_SEASON_KEY).distinct())
            )
            self._store_matchups(
                listings,
                materialize(
                    form.select(*TEAM_SEASON_KEY, *GAME_ORDER, *PREGAME_COLUMNS)
                ),
            )
        self._merges.add({"new_rows": counts})
        map_concurrently(
            self.spark,
            lambda feed: self._seen(feed).append(new_keys[feed]),
            filter(counts.get, new_keys),
        )

    @scratch_scope()
    def _with_new_files(
        self, data_dir: str, feed_names: Iterable[str], merge_fn: Callable[..., None]
    ) -> dict[str, int]:
        feeds = track_feeds(self.spark, data_dir, feed_names, self.folder)

        def process_pending_files() -> dict[str, int]:
            pending_files = {name: feed.arrivals() for name, feed in feeds.items()}
            if any(batch.file_count for batch in pending_files.values()):
                merge_fn(
                    {name: feed.read() for name, feed in feeds.items()}, pending_files
                )
                map_concurrently(
                    self.spark,
                    lambda name: feeds[name].record(pending_files[name]),
                    feeds,
                )
            return {name: batch.file_count for name, batch in pending_files.items()}

        return run_with_quarantine(feeds, process_pending_files)

    @property
    def _games(self) -> KeyedTable:
        """One schedule row per game. ``features`` is null unless the game has exactly one home and one away team."""
        return KeyedTable(
            self.spark,
            f"{self.folder}/matchups",
            _MATCHUP_SCHEMA,
            ["game_id"],
            col("season"),
        )

    @property
    def _merges(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.folder}/merged")

    def _seen(self, feed: str) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/merged_rows/{feed}",
            _ROW_KEY_SCHEMA,
            sort_by=["game_id"],
        )

    def _unseen(
        self, feed: str, feed_df: DataFrame, arrived: DataFrame | None
    ) -> DataFrame:
        """Return the distinct row keys that have not been processed yet.

        Pre-filtering the processed keys by game only pays off when ``arrived`` limits the search to part of the feed.
        """
        processed_keys = self._seen(feed).read()
        if arrived is None:
            return materialize(
                feed_df.select(processed_keys.columns)
                .join(processed_keys, processed_keys.columns, "left_anti")
                .distinct()
            )
        keys = materialize(arrived.select(processed_keys.columns).distinct())
        if not self._seen(feed).partitions():
            return keys
        return materialize(
            keys.join(
                schedule.narrowed(processed_keys, keys), keys.columns, "left_anti"
            )
        )

    def _store_matchups(self, games: DataFrame, form: DataFrame) -> None:
        matchups = matchup_features(pregame_form(games, form))
        features = matchups.select(
            "game_id", struct(*matchups.drop("game_id").columns).alias("features")
        )
        self._games.upsert(
            schedule.current_schedule(games).join(features, "game_id", "left")
        )


def run_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    as_of: date,
    include_today: bool = False,
    threshold: int = LEAD_THRESHOLD,
    season_type: str = REGULAR_SEASON,
    buckets: int | None = None,
) -> UpdateSummary:
    """Run the daily update and concurrently refresh the form and features stored in the same directory."""
    summary, _ = run_concurrently(
        spark,
        lambda: run_daily_update(
            spark, data_dir, store_dir, as_of, include_today, threshold, season_type
        ),
        lambda: FeatureStore(spark, store_dir, buckets).catch_up(data_dir),
    )
    return summary


def run_backfill(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    threshold: int = LEAD_THRESHOLD,
    buckets: int | None = None,
) -> dict[str, int]:
    """Merge all unprocessed game list, game log and play-by-play files, and return the file count per feed.

    No date range is needed: the latest fetch takes precedence regardless of arrival order. Only the games, teams and
    seasons affected by the new rows are recomputed. Unreadable files are quarantined; see
    ``arrivals.read_quarantined_files``.
    """
    store = FeatureStore(spark, store_dir, buckets)
    feature_file_counts, label_file_counts = run_concurrently(
        spark,
        lambda: store.catch_up(data_dir),
        lambda: store.catch_up_labels(data_dir, threshold),
    )
    log.info("merged files: %s", feature_file_counts | label_file_counts)
    return feature_file_counts | label_file_counts


def _get_listings_to_recompute(
    games: DataFrame, new_listings: DataFrame, team_seasons: DataFrame
) -> DataFrame:
    """Return all game list rows for games that have a new listing or involve one of the affected ``team_seasons``."""
    seasons = [
        season for (season,) in team_seasons.select("season").distinct().collect()
    ]
    affected_games = games.filter(col("season").isin(seasons)).join(
        team_seasons, team_seasons.columns, "left_semi"
    )
    return schedule.narrowed(
        games,
        materialize(
            affected_games.select("game_id").union(new_listings.select("game_id"))
        ),
    )


def _flatten_matchup_features(games: DataFrame) -> DataFrame:
    return games.filter(col("features").isNotNull()).select("game_id", "features.*")
