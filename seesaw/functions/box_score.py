"""Tempo-free metrics from one team's box score. Missing count columns default to 0."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql.functions import lit

from seesaw.functions.numeric import finite_or_null, ratio_or_zero

# Fraction of free throws that end a possession, extra weight of a three-pointer, and regulation game length.
FREE_THROW_WEIGHT = 0.44
THREE_POINT_BONUS = 0.5
REGULATION_MINUTES = 48.0

FACTORS = ("efg_pct", "tov_pct", "orb_pct", "ftr")
RATINGS = ("pace", "offensive_rating", "defensive_rating")


def _counts(available_cols: Collection[str], *names: str) -> list[Column]:
    return [
        finite_or_null(name) if name in available_cols else lit(0.0) for name in names
    ]


def four_factors(
    available_cols: Collection[str],
    divide: Callable[[Column, Column], Column] = ratio_or_zero,
) -> dict[str, Column]:
    """Return shooting, turnover, offensive rebound and free throw rates as fractions, using ``available_cols``."""
    fga, fgm, fg3m, fta, ftm, tov, oreb, dreb_opp = _counts(
        available_cols, "fga", "fgm", "fg3m", "fta", "ftm", "tov", "oreb", "dreb_opp"
    )
    return {
        "efg_pct": divide(fgm + THREE_POINT_BONUS * fg3m, fga),
        "tov_pct": divide(tov, fga + FREE_THROW_WEIGHT * fta + tov),
        "orb_pct": (
            divide(oreb, oreb + dreb_opp) if "dreb_opp" in available_cols else lit(0.0)
        ),
        "ftr": divide(ftm, fga),
    }


def efficiency(available_cols: Collection[str]) -> dict[str, Column]:
    """Return possessions, pace per regulation game, and points scored and allowed per 100 of the team's possessions."""
    fga, fta, tov, oreb, pts, pts_allowed = _counts(
        available_cols, "fga", "fta", "tov", "oreb", "pts", "pts_allowed"
    )
    minutes = (
        finite_or_null("minutes")
        if "minutes" in available_cols
        else lit(REGULATION_MINUTES)
    )
    possessions = fga - oreb + tov + FREE_THROW_WEIGHT * fta
    return {
        "possessions": possessions,
        "pace": ratio_or_zero(possessions, minutes) * REGULATION_MINUTES,
        "offensive_rating": ratio_or_zero(pts, possessions) * 100,
        "defensive_rating": ratio_or_zero(pts_allowed, possessions) * 100,
    }
