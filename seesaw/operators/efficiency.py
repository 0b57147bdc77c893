"""Per-game efficiency metrics, computed from the box scores of each team and its opponent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    max_by,
    min_by,
    struct,
    when,
)

from seesaw.functions import box_score
from seesaw.operators.fetches import TEAM_GAME_KEY

# Maps columns of the opponent's row to their output names on the team's row.
OPPONENT_COLUMNS = {"team_id": "opp_team_id", "pts": "pts_allowed", "dreb": "dreb_opp"}


def with_opponent(team_games: DataFrame) -> DataFrame:
    """Add the opponent's id, points and defensive rebounds to a table with one row per game and team.

    The new columns are null unless the game has exactly two teams. Existing columns are not overwritten.
    Teams are paired with an aggregation rather than a self-join, which avoids row explosion for games with many teams.
    """
    columns_to_add = {
        source: target
        for source, target in OPPONENT_COLUMNS.items()
        if source in team_games.columns and target not in team_games.columns
    }
    if not columns_to_add:
        return team_games
    opponent_structs = (
        struct(
            team_agg("team_id").alias("team_id"),
            *(
                opponent_agg(source, "team_id").alias(target)
                for source, target in columns_to_add.items()
            ),
        )
        for team_agg, opponent_agg in ((F.min, max_by), (F.max, min_by))
    )
    opponents = (
        team_games.groupBy("game_id")
        .agg(count("*").alias("teams"), array(*opponent_structs).alias("views"))
        .filter(col("teams") == 2)
        .select("game_id", inline("views"))
    )
    return team_games.join(opponents, list(TEAM_GAME_KEY), "left")


def with_efficiency(team_games: DataFrame) -> DataFrame:
    """Add the opponent columns, ``possessions``, ``pace``, ``offensive_rating`` and ``defensive_rating``."""
    paired_df = with_opponent(team_games)
    return paired_df.withColumns(box_score.efficiency(paired_df.columns))


def with_four_factors(team_games: DataFrame) -> DataFrame:
    """Add the opponent columns, ``efg_pct``, ``tov_pct``, ``orb_pct`` (0 if there is no opponent) and ``ftr``."""
    paired_df = with_opponent(team_games)
    factors = box_score.four_factors(paired_df.columns)
    factors["orb_pct"] = when(col("opp_team_id").isNull(), 0.0).otherwise(
        factors["orb_pct"]
    )
    return paired_df.withColumns(factors)
