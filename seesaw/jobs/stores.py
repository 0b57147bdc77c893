"""Keyed tables for labels, the schedule and game logs, and the incremental upserts that maintain them.

Merges are idempotent, and a stale fetch never overwrites a newer one. Batch and streaming jobs can therefore share
them without tracking what has already been merged. A merge reads the store only when its increments are due for
compaction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col, lit, when, zip_with

from seesaw.defaults import LEAD_THRESHOLD
from seesaw.functions.numeric import differ
from seesaw.functions.seasons import format_month
from seesaw.operators.fetches import TEAM_GAME_KEY
from seesaw.operators.form import get_latest_logs
from seesaw.operators.labels import latest_labels
from seesaw.operators.schedule import current_schedule, listing_precedence
from seesaw.sources.schemas import FEED_SCHEMAS, LABEL_FIELDS
from seesaw.sources.tables import KeyedTable


def label_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return the label table, keyed by game and partitioned by fetch month."""
    schema = f"game_id string, {LABEL_FIELDS}, fetched_at timestamp_ntz"
    return KeyedTable(
        spark,
        path,
        schema,
        ["game_id"],
        format_month("fetched_at"),
        [col("fetched_at")],
    )


def merge_labels(
    store: KeyedTable, plays_df: DataFrame, threshold: int = LEAD_THRESHOLD
) -> DataFrame:
    """Compute, upsert and return the labels of the games in ``plays_df``, which must contain complete fetches."""
    return store.upsert(latest_labels(plays_df, threshold))


def schedule_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return the schedule table, keyed by game and partitioned by the month of the game date."""
    return KeyedTable(
        spark,
        path,
        FEED_SCHEMAS["games"],
        ["game_id"],
        format_month("game_date"),
        listing_precedence(),
    )


def merge_schedule(store: KeyedTable, games_df: DataFrame) -> DataFrame:
    """Upsert game list rows. A rescheduled game no longer appears in its old month's partition."""
    return store.upsert(current_schedule(games_df))


def game_log_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return the game log table, keyed by game and team and partitioned by season."""
    return KeyedTable(
        spark,
        path,
        FEED_SCHEMAS["team_games"],
        TEAM_GAME_KEY,
        col("season"),
        [col("fetched_at")],
    )


def merge_game_logs(store: KeyedTable, team_games_df: DataFrame) -> DataFrame:
    """Upsert game log rows. The latest fetch for each game and team replaces the entire row."""
    return store.upsert(get_latest_logs(team_games_df))


def with_merge_action(
    after_df: DataFrame,
    before_df: DataFrame,
    merged_df: DataFrame,
    key_cols: Sequence[str],
    **previous_cols: str,
) -> DataFrame:
    """Add an ``action`` column marking each row as ``inserted``, ``updated`` or ``kept`` by the merge of ``merged_df``.

    ``previous_cols`` maps output column names to the columns of ``before_df`` to include under those names.
    """
    aliased_cols = (col(column).alias(name) for name, column in previous_cols.items())
    flagged_df = after_df.join(
        before_df.select(*key_cols, lit(True).alias("_stored"), *aliased_cols),
        list(key_cols),
        "left",
    )
    flagged_df = flagged_df.join(
        merged_df.select(*key_cols, lit(True).alias("_merged")), list(key_cols), "left"
    )
    action = (
        when(col("_stored").isNull(), "inserted")
        .when(col("_merged"), "updated")
        .otherwise("kept")
    )
    return flagged_df.select(*after_df.columns, action.alias("action"), *previous_cols)


def with_change_type(
    after_df: DataFrame,
    before_df: DataFrame,
    key_cols: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Add an ``action`` column marking each row as ``inserted``, ``updated`` or ``kept`` relative to ``before_df``.

    A row counts as updated if any of the numeric or boolean ``tracked_cols`` changed to or from null, or changed by
    more than rounding error.
    """
    values = array(*(col(name).cast("double") for name in tracked_cols))
    has_changed = array_contains(zip_with(values, "_before", differ), True)
    action = (
        when(col("_before").isNull(), "inserted")
        .when(has_changed, "updated")
        .otherwise("kept")
    )
    joined_df = after_df.join(
        before_df.select(*key_cols, values.alias("_before")), list(key_cols), "left"
    )
    return joined_df.select(*after_df.columns, action.alias("action"))
