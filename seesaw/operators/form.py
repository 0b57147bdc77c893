"""Team form: rolling statistics over each team's recent games, as of the end of each game.

A team's games are ordered by date, then game id. Windows are row-based rather than time-based, include the current
game, may be partial and reset each season. A missing value occupies a row in the window but is ignored by aggregates.
Because each row includes its own game, use ``matchups.pregame_form`` for point-in-time pregame values.

The public functions take raw game logs and return the deduplicated logs with additional columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from seesaw.defaults import FORM_WINDOW, MEAN_WINDOWS
from seesaw.functions import box_score
from seesaw.functions.feed_text import is_home
from seesaw.functions.numeric import finite_or_null, indicator, ratio_if_positive
from seesaw.operators.efficiency import with_opponent
from seesaw.operators.fetches import TEAM_GAME_KEY, latest_per_key
from seesaw.operators.sequences import (
    Sequences,
    TrailingWindow,
    last_known,
    position,
    running_sum,
)
from seesaw.sources.schemas import BOX_SCORE_STATS

TEAM_SEASON_KEY = ("team_id", "season")
GAME_ORDER = ("game_date", "game_id")

# Inclusive bounds on the final margin: the maximum for a close game and the minimum for a blowout.
CLOSE_MARGIN = 5
BLOWOUT_MARGIN = 15


def get_latest_logs(team_games: DataFrame) -> DataFrame:
    """Return the latest row per game and team, replacing non-finite ``plus_minus`` and ``minutes`` with null."""
    float_cols = [
        name for name in ("plus_minus", "minutes") if name in team_games.columns
    ]
    return latest_per_key(team_games).withColumns(
        {name: finite_or_null(name) for name in float_cols}
    )


def team_season_sequences(
    team_games: DataFrame, keys: Sequence[str] = TEAM_SEASON_KEY
) -> Sequences:
    """Build chronologically ordered game sequences, partitioned by team and season by default."""
    missing_cols = [
        name for name in (*keys, *GAME_ORDER) if name not in team_games.columns
    ]
    if missing_cols:
        raise ValueError(
            f"game logs cannot be put in playing order without the columns {missing_cols}"
        )
    return Sequences.of(team_games, keys, GAME_ORDER)


def season_logs(
    team_games: DataFrame, season: str, team_id: int | None = None
) -> DataFrame:
    """Return one season's logs, optionally filtered to ``team_id``, with each team's games numbered in ``game_no``."""
    if team_id is not None:
        team_games = team_games.filter(col("team_id") == team_id)
    # A correction can move a game to another season, so filter by season after selecting the latest row.
    in_season = col("season") == season
    sequences = team_season_sequences(team_games.filter(in_season))
    return sequences.accumulate(
        get_latest_logs(team_games).filter(in_season), game_no=position()
    )


def game_context(team_games: DataFrame) -> DataFrame:
    """Add ``is_home``, ``rest_days`` (full days since the team's previous game) and ``back_to_back``."""
    return team_season_sequences(team_games).trailing(
        get_latest_logs(team_games), _trailing_context(team_games)
    )


def rolling_means(
    team_games: DataFrame, windows: Sequence[int] = MEAN_WINDOWS
) -> DataFrame:
    """Add the rolling mean of each available box score stat for each window size, e.g. ``pts_l10``."""
    means = _trailing_count_means(team_games, windows)
    return team_season_sequences(team_games).trailing(
        get_latest_logs(team_games), *means
    )


def rolling_four_factors(team_games: DataFrame, window: int = FORM_WINDOW) -> DataFrame:
    """Add rolling means of the per-game four factors. A game without a positive denominator counts as 0."""
    return _rolling_rates(team_games, _trailing_means(box_score.FACTORS, window))


def rolling_efficiency(team_games: DataFrame, window: int = FORM_WINDOW) -> DataFrame:
    """Add rolling means of per-game pace, offensive rating and defensive rating."""
    return _rolling_rates(team_games, _trailing_means(box_score.RATINGS, window))


def rolling_volatility(team_games: DataFrame, window: int = FORM_WINDOW) -> DataFrame:
    """Add the rolling sample standard deviation of the point difference, raw and divided by ``abs(mean) + 1``."""
    volatility = _trailing_volatility(team_games, window)
    return team_season_sequences(team_games).trailing(
        get_latest_logs(team_games), volatility
    )


def rolling_outcome_rates(
    team_games: DataFrame, window: int = FORM_WINDOW
) -> DataFrame:
    """Add close game, blowout and win rates, as fractions of all games in the window."""
    rates = _trailing_outcome_rates(team_games, window)
    return team_season_sequences(team_games).trailing(
        get_latest_logs(team_games), rates
    )


def streaks(team_games: DataFrame) -> DataFrame:
    """Add ``current_streak``: k after k consecutive wins, -k after k losses, and 0 after any other result."""
    return _with_streak(get_latest_logs(team_games), team_season_sequences(team_games))


def scoring_trend(team_games: DataFrame, window: int = FORM_WINDOW) -> DataFrame:
    """Add the rolling sample standard deviation of points, and their rolling mean minus the season-to-date mean."""
    scoring = _trailing_scoring(window)
    sequences = team_season_sequences(team_games)
    return sequences.trailing(
        _with_season_mean(get_latest_logs(team_games), sequences), scoring
    ).drop("_season_pts")


def venue_form(team_games: DataFrame, window: int = FORM_WINDOW) -> DataFrame:
    """Add rolling statistics computed separately over each team's home games and away games."""

    def build_columns(frame: WindowSpec) -> dict[str, Column]:
        return {
            "venue_games": count("*").over(frame),
            "venue_pts": avg(finite_or_null("pts")).over(frame),
            "venue_plus_minus": avg("plus_minus").over(frame),
            "venue_win_pct": _rolling_share(col("wl") == "W", frame),
        }

    measure = TrailingWindow(window, build_columns)
    flagged_df = team_games.withColumn("is_home", _home_flag(team_games))
    return team_season_sequences(flagged_df, (*TEAM_SEASON_KEY, "is_home")).trailing(
        get_latest_logs(flagged_df), measure
    )


def team_form(
    team_games: DataFrame,
    windows: Sequence[int] = MEAN_WINDOWS,
    window: int = FORM_WINDOW,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the full form table with a single sort: keys, season, date and all measures above except ``venue_form``.

    Measures that depend on ``wl`` or ``pts`` are omitted if that column is missing. Input columns listed in ``keep``
    are passed through.
    """
    logs = _with_rates(get_latest_logs(team_games))
    measures = [
        _trailing_context(logs),
        *_trailing_count_means(logs, windows),
        _trailing_volatility(logs, window),
        _trailing_outcome_rates(logs, window),
        *([_trailing_scoring(window)] if "pts" in logs.columns else []),
        _trailing_means((*box_score.FACTORS, *box_score.RATINGS), window),
    ]

    def add_measures(df: DataFrame, sequences: Sequences) -> DataFrame:
        if "pts" in logs.columns:
            df = _with_season_mean(df, sequences)
        if "wl" in logs.columns:
            df = _with_streak(df, sequences)
        return sequences.trailing(sequences.pinned(df), *measures)

    sequences = team_season_sequences(team_games)
    form_df = sequences.separately(sequences.pinned(logs), add_measures)
    input_cols = set(logs.columns) - {"is_home"}
    added_cols = [
        name
        for name in form_df.columns
        if name not in input_cols and not name.startswith("_")
    ]
    return form_df.select(*TEAM_GAME_KEY, "season", "game_date", *added_cols, *keep)


def _rolling_rates(team_games: DataFrame, means: TrailingWindow) -> DataFrame:
    sequences = team_season_sequences(team_games)
    return sequences.trailing(
        sequences.pinned(_with_rates(get_latest_logs(team_games))), means
    )


def _with_rates(logs: DataFrame) -> DataFrame:
    paired_df = with_opponent(logs)
    return paired_df.withColumns(
        box_score.four_factors(paired_df.columns, ratio_if_positive)
        | box_score.efficiency(paired_df.columns)
    )


def _with_season_mean(logs: DataFrame, sequences: Sequences) -> DataFrame:
    pts = finite_or_null("pts")
    totals = sequences.accumulate(
        logs, _points=running_sum(pts), _scored=running_sum(indicator(pts.isNotNull()))
    )
    return totals.withColumn("_season_pts", try_divide("_points", "_scored")).drop(
        "_points", "_scored"
    )


def _with_streak(logs: DataFrame, sequences: Sequences) -> DataFrame:
    """Add the streak as games since the last non-win minus games since the last non-loss; at most one is positive."""
    result, game_no = col("wl"), col("_game_no")
    streak_boundaries = sequences.accumulate(
        sequences.accumulate(sequences.chunked(logs), _game_no=position()),
        _non_win=last_known(when(~result.eqNullSafe("W"), game_no)),
        _non_loss=last_known(when(~result.eqNullSafe("L"), game_no)),
    )
    streak = coalesce("_non_loss", lit(0)) - coalesce("_non_win", lit(0))
    return streak_boundaries.select(*logs.columns, streak.alias("current_streak"))


def _home_flag(logs: DataFrame) -> Column:
    return is_home(col("matchup")).cast("int") if "matchup" in logs.columns else lit(1)


def _point_difference(logs: DataFrame) -> Column:
    return col("plus_minus") if "plus_minus" in logs.columns else lit(0.0)


def _rolling_share(condition: Column, frame: WindowSpec) -> Column:
    return avg(indicator(condition)).over(frame)


def _trailing_means(columns: Iterable[str], window: int) -> TrailingWindow:
    return TrailingWindow(
        window,
        lambda frame: {
            f"{name}_l{window}": avg(finite_or_null(name)).over(frame)
            for name in columns
        },
    )


def _trailing_count_means(
    logs: DataFrame, windows: Sequence[int]
) -> list[TrailingWindow]:
    if not windows:
        raise ValueError("at least one window size is needed")
    return [
        _trailing_means(
            [name for name in BOX_SCORE_STATS if name in logs.columns], window
        )
        for window in windows
    ]


def _trailing_context(logs: DataFrame) -> TrailingWindow:
    def build_columns(frame: WindowSpec) -> dict[str, Column]:
        previous_date = when(
            count("*").over(frame) == 2, F.min("game_date").over(frame)
        )
        rest_days = datediff("game_date", previous_date) - 1
        return {
            "is_home": _home_flag(logs),
            "rest_days": rest_days,
            "back_to_back": indicator(rest_days == 0),
        }

    return TrailingWindow(2, build_columns)


def _trailing_volatility(logs: DataFrame, window: int) -> TrailingWindow:
    def build_columns(frame: WindowSpec) -> dict[str, Column]:
        point_diff = _point_difference(logs)
        stddev = stddev_samp(point_diff).over(frame)
        return {
            "std_point_diff": stddev,
            "cv_point_diff": stddev / (F.abs(avg(point_diff).over(frame)) + 1),
        }

    return TrailingWindow(window, build_columns)


def _trailing_outcome_rates(logs: DataFrame, window: int) -> TrailingWindow:
    abs_margin = F.abs(_point_difference(logs))
    outcomes = {
        "close_game_pct": abs_margin <= CLOSE_MARGIN,
        "blowout_pct": abs_margin >= BLOWOUT_MARGIN,
    }
    if "wl" in logs.columns:
        outcomes["win_pct"] = col("wl") == "W"
    return TrailingWindow(
        window,
        lambda frame: {
            name: _rolling_share(outcome, frame) for name, outcome in outcomes.items()
        },
    )


def _trailing_scoring(window: int) -> TrailingWindow:
    def build_columns(frame: WindowSpec) -> dict[str, Column]:
        pts = finite_or_null("pts")
        return {
            "std_pts_scored": stddev_samp(pts).over(frame),
            "pts_trend": avg(pts).over(frame) - col("_season_pts"),
        }

    return TrailingWindow(window, build_columns)
