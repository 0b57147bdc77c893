"""Queries that derive efficiency, team form and matchup features from game logs and box scores."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from seesaw.defaults import FORM_WINDOW, MEAN_WINDOWS
from seesaw.functions.box_score import FACTORS, RATINGS
from seesaw.jobs import features
from seesaw.operators import efficiency, form, lead_history, matchups, players, travel
from seesaw.operators.fetches import TEAM_GAME_KEY, current_rows
from seesaw.plans.labelling import game_labels
from seesaw.sources.feeds import read_feed
from seesaw.sources.schemas import BOX_SCORE_STATS
from seesaw.workspace import create_scratch_folder


def _read_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "team_games")


def _rolling_column_names(columns: Iterable[str], *window_sizes: int) -> list[str]:
    return [f"{column}_l{size}" for size in window_sizes for column in columns]


def with_opponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the opponent's ID, points and defensive rebounds to each team's game log."""
    with_opponent_df = efficiency.with_opponent(
        form.get_latest_logs(_read_game_logs(spark, data_dir))
    )
    return with_opponent_df.select(
        *TEAM_GAME_KEY, "pts", "oreb", *efficiency.OPPONENT_COLUMNS.values()
    )


def box_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute possessions, pace, and offensive and defensive ratings per team and game."""
    efficiency_df = efficiency.with_efficiency(
        form.get_latest_logs(_read_game_logs(spark, data_dir))
    )
    return efficiency_df.select(*TEAM_GAME_KEY, "possessions", *RATINGS)


def four_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shooting, turnover, rebounding and free-throw factors for each team box score."""
    box_scores_df = current_rows(read_feed(spark, data_dir, "box_teams"), "team_id")
    return efficiency.with_four_factors(box_scores_df).select(*TEAM_GAME_KEY, *FACTORS)


def game_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the home flag, rest days and back-to-back flag per team and game."""
    return form.game_context(_read_game_logs(spark, data_dir)).select(
        *TEAM_GAME_KEY, "is_home", "rest_days", "back_to_back"
    )


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each team's box score stats over its last 10 and 20 games."""
    return form.rolling_means(_read_game_logs(spark, data_dir)).select(
        *TEAM_GAME_KEY, *_rolling_column_names(BOX_SCORE_STATS, *MEAN_WINDOWS)
    )


def rolling_four_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each team's four factors over its last 10 games."""
    return form.rolling_four_factors(_read_game_logs(spark, data_dir)).select(
        *TEAM_GAME_KEY, *_rolling_column_names(FACTORS, FORM_WINDOW)
    )


def rolling_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each team's pace and ratings over its last 10 games."""
    return form.rolling_efficiency(_read_game_logs(spark, data_dir)).select(
        *TEAM_GAME_KEY, *_rolling_column_names(RATINGS, FORM_WINDOW)
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volatility of each team's point differential over its last 10 games."""
    return form.rolling_volatility(_read_game_logs(spark, data_dir)).select(
        *TEAM_GAME_KEY, "std_point_diff", "cv_point_diff"
    )


def rolling_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's close-game, blowout and win rates over its last 10 games."""
    rates_df = form.rolling_outcome_rates(_read_game_logs(spark, data_dir))
    return rates_df.select(*TEAM_GAME_KEY, "close_game_pct", "blowout_pct", "win_pct")


def streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's current win or loss streak after every game."""
    return form.streaks(_read_game_logs(spark, data_dir)).select(
        *TEAM_GAME_KEY, "current_streak"
    )


def scoring_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of each team's recent scoring and its trend against the season-to-date mean."""
    return form.scoring_trend(_read_game_logs(spark, data_dir)).select(
        *TEAM_GAME_KEY, "std_pts_scored", "pts_trend"
    )


def home_away_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's recent form separately for home and away games."""
    venue_form_df = form.venue_form(_read_game_logs(spark, data_dir))
    return venue_form_df.select(
        *TEAM_GAME_KEY,
        "is_home",
        "venue_games",
        "venue_pts",
        "venue_plus_minus",
        "venue_win_pct",
    )


def rolling_lead_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the lead changes and each team's own largest lead over its last 10 games."""
    profile_df = lead_history.rolling_lead_profile(
        _read_game_logs(spark, data_dir), game_labels(spark, data_dir)
    )
    return profile_df.select(
        *TEAM_GAME_KEY, "labelled_games", "lead_change_frequency", "avg_largest_lead"
    )


def comeback_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's win rate in recent games in which it trailed by five."""
    comebacks_df = lead_history.comeback_rate(
        _read_game_logs(spark, data_dir), game_labels(spark, data_dir)
    )
    return comebacks_df.select(
        *TEAM_GAME_KEY, "trailed_games", "comeback_wins", "comeback_rate"
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the previous meetings of each game's two teams, including how often both led by five."""
    return lead_history.head_to_head(
        _read_game_logs(spark, data_dir), game_labels(spark, data_dir)
    )


def rest_differential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the home and away teams' rest days for each game."""
    return matchups.rest_differential(_read_game_logs(spark, data_dir))


def travel_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance each team travels from its previous venue to each scheduled game."""
    return travel.travel_distance(
        read_feed(spark, data_dir, "games"), read_feed(spark, data_dir, "arenas")
    )


def absence_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each team's points to date scored by players reported out before the game."""
    feeds = ("games", "team_games", "box_players", "injury_reports")
    return players.absence_impact(*(read_feed(spark, data_dir, feed) for feed in feeds))


def missed_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each team's usual scoring comes from players who actually missed each game."""
    feeds = ("games", "team_games", "box_players")
    return players.missed_scoring(*(read_feed(spark, data_dir, feed) for feed in feeds))


def pregame_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each game's context: rest, travel, absences, lead history, comebacks and head-to-head stats."""
    return features.write_context(
        spark, data_dir, create_scratch_folder(spark, "context")
    )


def pregame_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's latest form before the game date for every scheduled game, including unplayed ones."""
    return features.build_pregame_form(
        read_feed(spark, data_dir, "games"), _read_game_logs(spark, data_dir)
    )


def matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine both teams' pre-game form into the 15 matchup features for each game."""
    return matchups.matchup_features(pregame_form(spark, data_dir))


def build_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of rolling form, efficiency, momentum and rest features."""
    team_form_df = features.write_team_form(
        spark, data_dir, create_scratch_folder(spark, "form")
    )
    return team_form_df.select(
        *TEAM_GAME_KEY,
        *("season", "game_date", "is_home", "rest_days", "back_to_back"),
        *_rolling_column_names(BOX_SCORE_STATS, *MEAN_WINDOWS),
        *_rolling_column_names(FACTORS, FORM_WINDOW),
        *(
            "std_point_diff",
            "cv_point_diff",
            "close_game_pct",
            "blowout_pct",
            "win_pct",
            "current_streak",
        ),
        *("std_pts_scored", "pts_trend"),
        *_rolling_column_names(RATINGS, FORM_WINDOW),
    )


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training table: each labelled game's date, label and pre-game matchup features."""
    return features.write_training_table(
        spark, data_dir, create_scratch_folder(spark, "training-table")
    )
