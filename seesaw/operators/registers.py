"""Resolve abbreviations and names against the team and player lookup tables.

Matching is case-insensitive, and ambiguous matches resolve to the lowest id. The lookup tables grow with the feeds, so
there is no broadcast hint; Spark decides based on its auto-broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, min_by, nullif

from seesaw.functions.feed_text import last_word
from seesaw.operators.fetches import (
    FETCH_KEY,
    filter_to_fetches,
    latest_fetches,
    latest_per_key,
    partial_counts,
)


def resolve_opponents(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Resolve the opponent in the matchup text for each team and game. Unmatched opponents get a null id and name."""
    lookup_df = teams.groupBy(lower("abbr")).agg(
        min_by("abbr", "team_id").alias("abbr"),
        F.min("team_id").alias("opponent_id"),
        min_by("full_name", "team_id").alias("opponent_name"),
    )
    team_games_df = latest_per_key(games).withColumn(
        "opponent_abbr", nullif(last_word(col("matchup")), lit(""))
    )
    # Join on the aggregated column rather than the grouping key so that each side gets its own shuffle.
    # AQE needs this to split the skewed partition of a very common opponent.
    joined_df = team_games_df.join(
        lookup_df, lower("opponent_abbr") == lower("abbr"), "left"
    )
    return joined_df.select(
        "game_id", "team_id", "opponent_abbr", "opponent_id", "opponent_name"
    )


def resolve_player_names(plays: DataFrame, players: DataFrame) -> DataFrame:
    """Return the resolved id, candidate count and play count for each distinct player name in the latest plays."""
    named_plays_df = plays.filter(col("player_name").isNotNull())
    latest_counts_df = filter_to_fetches(
        partial_counts(named_plays_df, [*FETCH_KEY, "player_name"], "seq"),
        latest_fetches(plays),
    )
    name_counts_df = latest_counts_df.groupBy("player_name").agg(
        F.sum("n_distinct").alias("play_rows")
    )
    lookup_df = players.groupBy(lower("full_name").alias("name")).agg(
        F.min("player_id").alias("player_id"), count("*").alias("candidates")
    )
    return name_counts_df.join(
        lookup_df, lower("player_name") == col("name"), "left"
    ).select(
        "player_name",
        "player_id",
        coalesce("candidates", lit(0)).alias("candidates"),
        "play_rows",
    )
