"""Compute each team's travel distance between consecutive games."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, first, lead, when

from seesaw.functions.feed_text import is_home
from seesaw.functions.geography import great_circle_km, valid_coordinates
from seesaw.operators.fetches import TEAM_GAME_KEY, latest_per_key
from seesaw.operators.form import team_season_sequences
from seesaw.operators.sequences import TrailingWindow
from seesaw.workspace import materialize

_TEAM_DAY_KEY = ["team_id", "game_date"]


def travel_distance(games: DataFrame, arenas: DataFrame) -> DataFrame:
    """Return ``host_team_id`` and the ``distance_km`` from the previous game's venue for each team and game.

    A game has a host if exactly one team is at home, and its venue is the host's arena on that date. Teams start each
    season at their own arena. The distance is null if either location is unknown, or if the season or date is null.
    """
    team_games_df = latest_per_key(games)
    home_teams_by_game = team_games_df.filter(is_home(col("matchup"))).groupBy(
        "game_id"
    )
    hosts_df = home_teams_by_game.agg(
        when(count("*") == 1, F.min("team_id")).alias("host_team_id")
    )
    team_games_df = materialize(
        team_games_df.join(hosts_df, "game_id", "left").select(
            *TEAM_GAME_KEY, "season", "game_date", "host_team_id"
        )
    )

    has_season_and_date = col("season").isNotNull() & col("game_date").isNotNull()
    team_dates_df = team_games_df.select(
        explode(array("team_id", "host_team_id")).alias("team_id"), "game_date"
    )
    home_arenas_df = materialize(_lookup_arenas(team_dates_df.distinct(), arenas))
    venues_df = home_arenas_df.toDF("host_team_id", "game_date", "site")
    locations_df = (
        team_games_df.filter(has_season_and_date)
        .join(home_arenas_df, _TEAM_DAY_KEY, "left")
        .join(venues_df, ["host_team_id", "game_date"], "left")
    )

    def compute_distance(window: WindowSpec) -> dict[str, Column]:
        origin = when(
            count("*").over(window) == 2, first("site").over(window)
        ).otherwise(col("arena"))
        return {"distance_km": great_circle_km(origin, col("site"))}

    sequences = team_season_sequences(team_games_df.filter(has_season_and_date))
    distances_df = sequences.trailing(
        sequences.pinned(locations_df), TrailingWindow(2, compute_distance)
    )
    result_df = distances_df.unionByName(
        team_games_df.filter(~has_season_and_date), allowMissingColumns=True
    )
    return result_df.select(*TEAM_GAME_KEY, "game_date", "host_team_id", "distance_km")


def _lookup_arenas(team_dates_df: DataFrame, arenas: DataFrame) -> DataFrame:
    """Look up the ``arena`` in effect for each distinct team and date. Rows per team scale with dates, not games."""
    valid_to = lead("valid_from").over(
        Window.partitionBy("team_id").orderBy("valid_from")
    )
    arena_history_df = arenas.dropDuplicates(["team_id", "valid_from"]).withColumn(
        "until", valid_to
    )
    game_date = col("game_date")
    is_effective = (col("valid_from") <= game_date) & (
        col("until").isNull() | (game_date < col("until"))
    )
    coordinates = valid_coordinates(col("latitude"), col("longitude"))
    return (
        team_dates_df.join(arena_history_df, "team_id")
        .filter(is_effective)
        .select(*_TEAM_DAY_KEY, coordinates.alias("arena"))
    )
