"""Combine both teams' pregame statistics into one feature row per game."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, unix_date, when

from seesaw.defaults import LABEL
from seesaw.functions.feed_text import is_home
from seesaw.functions.numeric import indicator, snap_to_zero
from seesaw.operators.fetches import TEAM_GAME_KEY, latest_per_key
from seesaw.operators.form import TEAM_SEASON_KEY, game_context
from seesaw.operators.sequences import Sequences, last_known

PREGAME_COLUMNS = (
    "efg_pct_l10",
    "tov_pct_l10",
    "orb_pct_l10",
    "ftr_l10",
    "pts_l10",
    "win_pct",
    "std_point_diff",
    "close_game_pct",
    "blowout_pct",
    "pace_l10",
    "offensive_rating_l10",
    "defensive_rating_l10",
    "current_streak",
)

# Two teams are evenly matched if their recent win rates differ by less than this.
EVEN_MATCH_GAP = 0.15


def _home_minus_away(home: Column, away: Column) -> Column:
    return home - away


def _away_minus_home(home: Column, away: Column) -> Column:
    return away - home


def _abs_difference(home: Column, away: Column) -> Column:
    return F.abs(home - away)


def _is_even_match(home: Column, away: Column) -> Column:
    return indicator(_abs_difference(home, away) < EVEN_MATCH_GAP)


def _total(home: Column, away: Column) -> Column:
    return home + away


def _mean(home: Column, away: Column) -> Column:
    return (home + away) / 2


# Feature name -> (combining function, home team's form column, away team's form column).
MATCHUP_RULES: dict[str, tuple[Callable[[Column, Column], Column], str, str]] = {
    "efg_pct_l10_diff": (_home_minus_away, "efg_pct_l10", "efg_pct_l10"),
    "tov_pct_l10_diff": (_home_minus_away, "tov_pct_l10", "tov_pct_l10"),
    "orb_pct_l10_diff": (_home_minus_away, "orb_pct_l10", "orb_pct_l10"),
    "ftr_l10_diff": (_home_minus_away, "ftr_l10", "ftr_l10"),
    "competitive_balance": (_abs_difference, "pts_l10", "pts_l10"),
    "win_pct_diff": (_abs_difference, "win_pct", "win_pct"),
    "evenly_matched": (_is_even_match, "win_pct", "win_pct"),
    "combined_volatility": (_total, "std_point_diff", "std_point_diff"),
    "combined_close_game_pct": (_mean, "close_game_pct", "close_game_pct"),
    "combined_pace": (_mean, "pace_l10", "pace_l10"),
    "pace_diff": (_abs_difference, "pace_l10", "pace_l10"),
    "home_off_vs_away_def": (
        _home_minus_away,
        "offensive_rating_l10",
        "defensive_rating_l10",
    ),
    "away_off_vs_home_def": (
        _away_minus_home,
        "defensive_rating_l10",
        "offensive_rating_l10",
    ),
    "combined_blowout_pct": (_mean, "blowout_pct", "blowout_pct"),
    "momentum_diff": (_home_minus_away, "current_streak", "current_streak"),
}
MATCHUP_FEATURES = tuple(MATCHUP_RULES)


def pregame_form(
    games: DataFrame, form: DataFrame, columns: Sequence[str] = PREGAME_COLUMNS
) -> DataFrame:
    """For each team-game in ``games``, return ``columns`` from the team's latest form row on an earlier day that season.

    The as-of join is a union and forward fill: games and form rows share one timeline per team and season, on which a
    day's games sort before its form rows. The form is filled as one struct, so values from different games never mix.
    """
    form_cols = [name for name in columns if name in form.columns]
    game_rows = _add_timeline_order(
        latest_per_key(games),
        False,
        is_home(col("matchup")).cast("int").alias("is_home"),
    )
    form_rows = _add_timeline_order(
        form,
        True,
        struct(col("game_id").alias("form_game_id"), *form_cols).alias("form"),
    )
    timeline_keys = _add_timeline_order(games, False).unionByName(
        form_rows.drop("form")
    )
    timelines = Sequences.of(timeline_keys, TEAM_SEASON_KEY, ["_moment", "game_id"])
    merged = timelines.accumulate(
        game_rows.unionByName(form_rows, allowMissingColumns=True),
        form=last_known(col("form")),
    )
    return merged.filter(col("is_home").isNotNull()).select(
        *TEAM_GAME_KEY, "game_date", "is_home", "form.*"
    )


def _add_timeline_order(
    df: DataFrame, is_postgame: bool, *extra_cols: Column
) -> DataFrame:
    """Add a sort key ordering rows by day, pregame before postgame. Undated rows sort first, so they match no form."""
    half_days = unix_date("game_date").cast("bigint") * 2 + int(is_postgame)
    sort_key = coalesce(half_days, lit(-(2**62))).alias("_moment")
    return df.select(*TEAM_SEASON_KEY, "game_id", "game_date", sort_key, *extra_cols)


def pair_sides(team_games: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot ``columns`` to ``home_...`` and ``away_...``, keeping games with exactly one home and one away row."""
    pivoted_cols = (
        F.max(when(col("is_home") == flag, col(name))).alias(f"{venue}_{name}")
        for name in columns
        for venue, flag in (("home", 1), ("away", 0))
    )
    is_paired = (count("*") == 2) & (F.sum("is_home") == 1)
    return (
        team_games.groupBy("game_id")
        .agg(is_paired.alias("paired"), *pivoted_cols)
        .filter("paired")
        .drop("paired")
    )


def matchup_features(pregame: DataFrame) -> DataFrame:
    """Apply ``MATCHUP_RULES`` to both teams' ``pregame_form``, skipping features whose input columns are missing."""
    available_cols = [name for name in PREGAME_COLUMNS if name in pregame.columns]
    features = (
        snap_to_zero(
            combine(col(f"home_{home}"), col(f"away_{away}")).cast("double")
        ).alias(name)
        for name, (combine, home, away) in MATCHUP_RULES.items()
        if home in available_cols and away in available_cols
    )
    return pair_sides(pregame, ["game_date", "team_id", *available_cols]).select(
        "game_id",
        col("home_game_date").alias("game_date"),
        "home_team_id",
        "away_team_id",
        *features,
    )


def training_table(matchups: DataFrame, labels: DataFrame) -> DataFrame:
    """Return labelled games with their date and features. Excludes team ids, and the leads, which would leak the label."""
    non_null_labels = labels.filter(col(LABEL).isNotNull()).select("game_id", LABEL)
    features = [name for name in MATCHUP_FEATURES if name in matchups.columns]
    return matchups.join(non_null_labels, "game_id").select(
        "game_id", "game_date", LABEL, *features
    )


def rest_differential(team_games: DataFrame) -> DataFrame:
    """Return both teams' rest days before each game, and the home-minus-away difference."""
    pairs = pair_sides(game_context(team_games), ["team_id", "rest_days"])
    return pairs.withColumn("rest_diff", col("home_rest_days") - col("away_rest_days"))
