"""Point-in-time pregame context features that supplement the two teams' form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, greatest, least

from seesaw.operators.fetches import TEAM_GAME_KEY
from seesaw.operators.lead_history import game_flow, with_prior_meetings
from seesaw.operators.matchups import pair_sides, pregame_form
from seesaw.workspace import materialize

_GAME_FLOW_COLUMNS = ("lead_change_frequency", "avg_largest_lead", "comeback_rate")
_SIDE_COLUMNS = (
    "rest_days",
    "back_to_back",
    *_GAME_FLOW_COLUMNS,
    "distance_km",
    "absent_share",
)
CONTEXT_FEATURES = (
    *(f"{venue}_{name}" for venue in ("home", "away") for name in _SIDE_COLUMNS),
    "meetings",
    "both_led_rate",
)


def pregame_context(
    games_df: DataFrame,
    team_games_df: DataFrame,
    labels_df: DataFrame,
    travel_df: DataFrame,
    absences_df: DataFrame,
) -> DataFrame:
    """Compute ``CONTEXT_FEATURES`` for every listed game that has both a home and an away team, played or not.

    Rest, lead history and comeback features come from each team's latest logged game on an earlier date in the same
    season. ``travel_df`` and ``absences_df`` have one row per game and team. Missing values stay null and never cause
    a game to be dropped.
    """
    flow_df = game_flow(team_games_df, labels_df).withColumn(
        "played_on", col("game_date")
    )
    flow_df = materialize(
        flow_df.select(
            *TEAM_GAME_KEY, "season", "game_date", "played_on", *_GAME_FLOW_COLUMNS
        )
    )
    rest_days = datediff("game_date", "played_on") - 1
    sides_df = (
        pregame_form(games_df, flow_df, ("played_on", *_GAME_FLOW_COLUMNS))
        .withColumns({"rest_days": rest_days, "back_to_back": rest_days.eqNullSafe(0)})
        .join(
            travel_df.select(*TEAM_GAME_KEY, "distance_km"), list(TEAM_GAME_KEY), "left"
        )
        .join(
            absences_df.select(*TEAM_GAME_KEY, "absent_share"),
            list(TEAM_GAME_KEY),
            "left",
        )
    )
    matchups_df = pair_sides(
        sides_df, ["game_date", "team_id", *_SIDE_COLUMNS]
    ).withColumnRenamed("home_game_date", "game_date")
    team_id_cols = "home_team_id", "away_team_id"
    matchups_df = materialize(
        matchups_df.withColumns(
            {
                "low_team_id": least(*team_id_cols),
                "high_team_id": greatest(*team_id_cols),
            }
        )
    )
    return with_prior_meetings(matchups_df, team_games_df, labels_df).select(
        "game_id", "game_date", *team_id_cols, *CONTEXT_FEATURES
    )
