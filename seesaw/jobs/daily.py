"""Daily update job: label recently finished games and upsert them into a store partitioned by game date."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seesaw.defaults import LEAD_THRESHOLD, REGULAR_SEASON
from seesaw.operators import schedule
from seesaw.operators.fetches import current_rows
from seesaw.operators.labels import game_labels, labels_for_games
from seesaw.sources.arrivals import run_with_quarantine, track_feeds
from seesaw.sources.schemas import FEED_SCHEMAS, GAME_DETAIL_KEYS, LABEL_FIELDS
from seesaw.sources.tables import Table
from seesaw.workspace import map_concurrently, materialize, scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UpdateSummary:
    """Counts of the scheduled games an update found, and of those that had complete data and were stored."""

    yesterday_games: int
    today_games: int
    games_found: int
    games_stored: int


def daily_table(spark: SparkSession, store_dir: str, name: str) -> Table:
    """Return the ``labels``, ``plays``, ``box_teams`` or ``box_players`` table, partitioned by game date."""
    fields = (
        f"game_id string, {LABEL_FIELDS}" if name == "labels" else FEED_SCHEMAS[name]
    )
    return Table(
        spark, f"{store_dir}/{name}", f"{fields}, game_date date", col("game_date")
    )


@scratch_scope()
def run_daily_update(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    as_of: date,
    include_today: bool = False,
    threshold: int = LEAD_THRESHOLD,
    season_type: str = REGULAR_SEASON,
) -> UpdateSummary:
    """Upsert the plays, box scores and labels of yesterday's games of ``season_type``, and optionally today's.

    Games missing plays or either box score are skipped. An existing game is fully replaced, even if its date has
    changed, and all other games are preserved, so the job is safe to rerun for any day. Nothing is written if no game
    qualifies. Unreadable feed files are quarantined; see ``arrivals.read_quarantined_files``.
    """
    feeds = track_feeds(spark, data_dir, ("games", *GAME_DETAIL_KEYS), store_dir)

    def read_inputs() -> tuple[DataFrame, dict[str, DataFrame]]:
        schedule_df = schedule.current_schedule(feeds["games"].read())
        games = materialize(
            schedule.games_to_update(schedule_df, as_of, include_today, season_type)
        )
        dfs = map_concurrently(
            spark,
            lambda feed: materialize(schedule.narrowed(feeds[feed].read(), games)),
            GAME_DETAIL_KEYS,
        )
        return games, dict(zip(GAME_DETAIL_KEYS, dfs, strict=True))

    scheduled_games, detail_dfs = run_with_quarantine(feeds, read_inputs)
    complete_games = schedule.filter_present_in_feeds(
        scheduled_games, *detail_dfs.values()
    )
    labels = materialize(
        labels_for_games(
            complete_games, game_labels(detail_dfs["plays"], threshold), threshold
        )
    )

    day_counts = dict(scheduled_games.groupBy("relative_day").count().collect())
    summary = UpdateSummary(
        day_counts.get("yesterday", 0),
        day_counts.get("today", 0),
        sum(day_counts.values()),
        labels.count(),
    )
    if summary.games_stored:
        _merge(spark, store_dir, labels, detail_dfs)
    log.info("daily update as of %s: %s", as_of, summary)
    return summary


def _merge(
    spark: SparkSession,
    store_dir: str,
    labels: DataFrame,
    detail_dfs: dict[str, DataFrame],
) -> None:
    """Upsert the labelled games into the detail tables and the label table.

    Affected partitions are looked up in the small label table to avoid full scans of the large tables. The label table
    is written last, so a retry after an interrupted run still finds the games' previous partitions.
    """
    game_ids = labels.select("game_id")
    label_table = daily_table(spark, store_dir, "labels")
    partitions = label_table.partitions_of(
        schedule.join_scheduled_games(label_table.read(), game_ids).unionByName(labels)
    )

    def upsert_feed(feed: str) -> None:
        updates = current_rows(
            schedule.join_scheduled_games(detail_dfs[feed], labels, "game_date"),
            GAME_DETAIL_KEYS[feed],
        )
        daily_table(spark, store_dir, feed).replace_keys(game_ids, updates, partitions)

    map_concurrently(spark, upsert_feed, detail_dfs)
    label_table.replace_keys(game_ids, labels, partitions)
