"""Historical lead statistics per team and per team pair, computed by joining game logs to game labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide, when

from seesaw.defaults import FORM_WINDOW, LABEL
from seesaw.functions.feed_text import is_home
from seesaw.functions.numeric import indicator
from seesaw.operators.days import with_prior_day_totals
from seesaw.operators.form import get_latest_logs, team_season_sequences
from seesaw.operators.sequences import TrailingWindow

TEAM_PAIR_KEY = ("low_team_id", "high_team_id")


def rolling_lead_profile(
    team_games: DataFrame, labels: DataFrame, window: int = FORM_WINDOW
) -> DataFrame:
    """Add the means of lead changes and of the team's largest lead over the labelled games in the window."""
    return _apply_trailing_measures(
        team_games, labels, TrailingWindow(window, _lead_profile_columns)
    )


def comeback_rate(
    team_games: DataFrame, labels: DataFrame, window: int = FORM_WINDOW
) -> DataFrame:
    """Add the rolling count of games where the team trailed by the label threshold, and its win rate in those games."""
    return _apply_trailing_measures(
        team_games, labels, TrailingWindow(window, _comeback_columns)
    )


def game_flow(
    team_games: DataFrame, labels: DataFrame, window: int = FORM_WINDOW
) -> DataFrame:
    """Compute ``rolling_lead_profile`` and ``comeback_rate`` with a single sort."""
    return _apply_trailing_measures(
        team_games,
        labels,
        TrailingWindow(window, _lead_profile_columns),
        TrailingWindow(window, _comeback_columns),
    )


def _lead_profile_columns(frame: WindowSpec) -> dict[str, Column]:
    return {
        "labelled_games": count(LABEL).over(frame),
        "lead_change_frequency": avg("total_lead_changes").over(frame),
        "avg_largest_lead": avg(_by_venue("home_max_lead", "away_max_lead")).over(
            frame
        ),
    }


def _comeback_columns(frame: WindowSpec) -> dict[str, Column]:
    trailed = _by_venue("away_max_lead", "home_max_lead") >= col("threshold")
    trailed_games = F.sum(indicator(trailed)).over(frame)
    comeback_wins = F.sum(indicator(trailed & (col("wl") == "W"))).over(frame)
    return {
        "trailed_games": trailed_games,
        "comeback_wins": comeback_wins,
        "comeback_rate": try_divide(comeback_wins, trailed_games),
    }


def _by_venue(col_if_home: str, col_if_away: str) -> Column:
    return when(is_home(col("matchup")), col(col_if_home)).otherwise(col(col_if_away))


def _apply_trailing_measures(
    team_games: DataFrame, labels: DataFrame, *measures: TrailingWindow
) -> DataFrame:
    sequences = team_season_sequences(team_games)
    return sequences.trailing(
        sequences.pinned(get_latest_logs(team_games).join(labels, "game_id", "left")),
        *measures,
    )


def head_to_head(team_games: DataFrame, labels: DataFrame) -> DataFrame:
    """For each two-team game, return the pair's meeting count on prior days and how often both led in labelled ones."""
    history = with_prior_meetings(meetings(team_games), team_games, labels)
    return history.select(
        "game_id",
        *TEAM_PAIR_KEY,
        "game_date",
        "meetings",
        "labelled_meetings",
        "both_led_rate",
    )


def with_prior_meetings(
    games: DataFrame, team_games: DataFrame, labels: DataFrame
) -> DataFrame:
    """Add ``meetings``, ``labelled_meetings`` and ``both_led_rate`` to games with a ``TEAM_PAIR_KEY`` and a date."""
    meetings_df = meetings(team_games).join(labels, "game_id", "left")
    measures = {
        "meetings": lit(1),
        "labelled_meetings": col(LABEL).isNotNull(),
        "both_led": col(LABEL),
    }
    totals = with_prior_day_totals(games, meetings_df, TEAM_PAIR_KEY, **measures)
    return totals.withColumn(
        "both_led_rate", try_divide("both_led", "labelled_meetings")
    ).drop("both_led")


def meetings(team_games: DataFrame) -> DataFrame:
    """Return the ``TEAM_PAIR_KEY`` and date of each game that has rows for exactly two teams."""
    games = (
        get_latest_logs(team_games)
        .groupBy("game_id")
        .agg(
            F.min("team_id").alias("low_team_id"),
            F.max("team_id").alias("high_team_id"),
            F.min("game_date").alias("game_date"),
            count("*").alias("teams"),
        )
    )
    return games.filter(col("teams") == 2).drop("teams")
