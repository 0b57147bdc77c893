"""Build the schedule (the latest row per game) and filter it for the jobs.

Nothing here reads the system clock. "Today" is always the ``as_of`` argument, so any day's run is reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    date_add,
    date_format,
    date_sub,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from seesaw.defaults import REGULAR_SEASON, SEASONS
from seesaw.functions.feed_text import is_home
from seesaw.functions.seasons import (
    FILE_DATE_FORMAT,
    REQUEST_DATE_FORMAT,
    in_season,
    season_for_date,
    season_start_year,
)
from seesaw.operators.fetches import first_per_key

# Maximum number of ids to push down to the scan as an IN filter.
MAX_PUSHED_IDS = 5_000
# Size, in 64-bit words, of the bitmap filter for larger id sets. The false positive rate is about 1/16 at a million ids.
SIEVE_WORDS = 2**18


def listing_precedence() -> list[Column]:
    """Return the descending sort keys for deduplicating games: latest fetch, then home team, then lowest team id."""
    return [col("fetched_at"), is_home(col("matchup")), bitwise_not("team_id")]


def current_schedule(games: DataFrame) -> DataFrame:
    """Deduplicate the game list to one row per game, using ``listing_precedence``."""
    return first_per_key(
        games, ["game_id"], *(sort_key.desc() for sort_key in listing_precedence())
    )


def season_games(
    schedule: DataFrame,
    seasons: Sequence[str] = SEASONS,
    season_type: str = REGULAR_SEASON,
) -> DataFrame:
    """Filter the schedule to the given seasons and season type."""
    return schedule.filter(
        col("season").isin(*seasons) & (col("season_type") == season_type)
    )


def first_games(schedule: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` games with the smallest ids."""
    return schedule.orderBy("game_id").limit(count)


def games_around(
    schedule: DataFrame, as_of: date, season_type: str = REGULAR_SEASON
) -> DataFrame:
    """Return the current season's ``season_type`` games within one day of ``as_of``, adding ``relative_day``."""
    game_date = col("game_date")
    one_day = timedelta(days=1)
    return schedule.filter(
        (col("season") == season_for_date(lit(as_of)))
        & (col("season_type") == season_type)
        & game_date.between(as_of - one_day, as_of + one_day)
    ).withColumn(
        "relative_day",
        when(game_date < as_of, "yesterday")
        .when(game_date > as_of, "tomorrow")
        .otherwise("today"),
    )


def games_to_update(
    schedule: DataFrame,
    as_of: date,
    include_today: bool = False,
    season_type: str = REGULAR_SEASON,
) -> DataFrame:
    """Return the games for a daily update: yesterday's, plus today's if ``include_today`` is set (evening runs)."""
    relative_days = ["yesterday", "today"] if include_today else ["yesterday"]
    return games_around(schedule, as_of, season_type).filter(
        col("relative_day").isin(relative_days)
    )


def filter_present_in_feeds(schedule: DataFrame, *feeds: DataFrame) -> DataFrame:
    """Return the games that have at least one row in each of ``feeds``."""
    for feed in feeds:
        schedule = schedule.join(_game_ids(feed), "game_id", "left_semi")
    return schedule


def filter_missing_from_feed(schedule: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the games that have no rows in ``feed``."""
    return schedule.join(_game_ids(feed), "game_id", "left_anti")


def join_scheduled_games(
    feed: DataFrame, schedule: DataFrame, *columns: str
) -> DataFrame:
    """Inner join ``feed`` to the schedule on ``game_id``, adding the given schedule ``columns``."""
    return feed.join(schedule.select("game_id", *columns), "game_id")


def narrowed(feed: DataFrame, games: DataFrame) -> DataFrame:
    """Filter a large ``feed`` to a small set of ``games`` using predicate pushdown.

    The game ids are pushed down as an IN filter. If there are too many, a two-column scan finds the games' fetch dates
    and those are pushed down instead. The number of distinct dates is small, and feeds are stored in ingestion order.
    """
    game_ids = [
        game_id for (game_id,) in _game_ids(games).limit(MAX_PUSHED_IDS + 1).collect()
    ]
    if len(game_ids) <= MAX_PUSHED_IDS:
        return feed.filter(col("game_id").isin(game_ids))
    if "fetched_at" not in feed.columns:
        return _prefilter_by_bitmap(feed, games).join(games, "game_id", "left_semi")
    fetches_df = (
        feed.select("game_id", "fetched_at")
        .distinct()
        .join(games, "game_id", "left_semi")
    )
    return _prefilter_by_bitmap(filter_by_fetch_dates(feed, fetches_df), games).join(
        games, "game_id", "left_semi"
    )


def filter_by_fetch_dates(feed: DataFrame, fetches: DataFrame) -> DataFrame:
    """Filter ``feed`` to rows fetched on the same date as any of ``fetches``, using predicate pushdown."""
    fetched_at = col("fetched_at")
    fetch_date = col("fetched_at").cast("date")
    fetch_dates = [
        value for (value,) in fetches.select(fetch_date).dropna().distinct().collect()
    ]
    min_date, max_date = (
        lit(agg_fn(fetch_dates, default=None)).cast("date") for agg_fn in (min, max)
    )
    in_range = (fetched_at >= min_date.cast("timestamp_ntz")) & (
        fetched_at < date_add(max_date, 1).cast("timestamp_ntz")
    )
    return feed.filter(in_range & fetch_date.isin(fetch_dates))


def _prefilter_by_bitmap(feed: DataFrame, games: DataFrame) -> DataFrame:
    """Drop most non-matching rows before the shuffle using a bounded-size bitmap. There are no false negatives."""
    id_hash = xxhash64("game_id")
    word_index = pmod(id_hash, lit(SIEVE_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), shiftrightunsigned(id_hash, 58).cast("int")
    )
    bitmap_df = games.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return feed.join(broadcast(bitmap_df), is_bit_set, "left_semi")


def _game_ids(feed: DataFrame) -> DataFrame:
    return feed.select("game_id").distinct()


def with_calendar(rows: DataFrame, as_of: date) -> DataFrame:
    """Add season and calendar columns derived from ``game_date``. All are null if ``game_date`` is null."""
    game_date = col("game_date")
    return rows.withColumns(
        {
            "date_season": season_for_date(game_date),
            "is_current_season": season_for_date(game_date)
            == season_for_date(lit(as_of)),
            "in_season": in_season(game_date),
            "previous_day": date_sub(game_date, 1),
            "next_day": date_add(game_date, 1),
            "request_date": date_format(game_date, REQUEST_DATE_FORMAT),
            "file_date": date_format(game_date, FILE_DATE_FORMAT),
        }
    )


def with_season_years(rows: DataFrame) -> DataFrame:
    """Parse ``season`` into ``start_year`` and ``end_year``. Invalid values are flagged in ``is_valid``, not rejected."""
    start_year = col("start_year")
    parsed_df = rows.withColumn("start_year", season_start_year(col("season")))
    return parsed_df.withColumns(
        {"end_year": start_year + 1, "is_valid": start_year.isNotNull()}
    )
