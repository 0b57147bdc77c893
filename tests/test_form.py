"""Tests for efficiency, team form and matchup features."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from seesaw.functions.box_score import FACTORS, RATINGS
from seesaw.jobs.features import build_pregame_form
from seesaw.operators import efficiency, form, matchups
from seesaw.sources.feeds import read_feed
from seesaw.sources.schemas import BOX_SCORE_STATS
from tests.support import assert_same_rows, column, make_feed

OPENING_DAY = date(2023, 11, 1)


def season(**columns):
    rows = [
        dict(zip(columns, row, strict=True))
        for row in zip(*columns.values(), strict=True)
    ]
    return [
        {
            "game_id": f"{index:02d}",
            "team_id": 1,
            "season": "2023-24",
            "game_date": OPENING_DAY + timedelta(index),
        }
        | row
        for index, row in enumerate(rows)
    ]


def test_efficiency_and_four_factors_match_expected_values(spark):
    stats = {
        "fgm": 40,
        "fga": 88,
        "fg3m": 12,
        "ftm": 20,
        "fta": 25,
        "oreb": 10,
        "tov": 14,
        "pts": 112,
        "minutes": 48.0,
    }
    rows = [
        {"game_id": "1", "team_id": 1, **stats},
        {"game_id": "1", "team_id": 2, "dreb": 30, "pts": 105},
        {
            "game_id": "2",
            "team_id": 1,
            "minutes": 0.0,
            **dict.fromkeys(BOX_SCORE_STATS, 0),
        },
    ]
    ratings_df = efficiency.with_four_factors(
        efficiency.with_efficiency(make_feed(spark, "team_games", rows))
    )
    played_row, zero_row = (
        ratings_df.filter("team_id = 1")
        .orderBy("game_id")
        .select("possessions", *RATINGS, *FACTORS)
        .collect()
    )
    assert list(played_row) == pytest.approx(
        [103, 103, 108.737864, 101.941748, 46 / 88, 14 / 113, 0.25, 20 / 88]
    )
    assert list(zero_row) == [0.0] * 8


@pytest.mark.usefixtures("any_chunking")
def test_team_form_matches_expected_values(spark):
    logs = season(
        pts=[100, 110, 90, 120, 105],
        plus_minus=[5.0, 15.0, -3.0, -20.0, 1.0],
        wl="WWLLW",
    )
    actual = (
        form.team_form(make_feed(spark, "team_games", logs), windows=[3], window=3)
        .orderBy("game_id")
        .collect()
    )
    expected = {
        "pts_l3": [100, 105, 100, 106.666667, 105],
        "std_point_diff": [None, 7.071068, 9.0185, 17.502381, 11.150486],
        "cv_point_diff": [None, 0.642824, 1.352775, 4.773377, 1.338058],
        "close_game_pct": [1, 1 / 2, 2 / 3, 1 / 3, 2 / 3],
        "blowout_pct": [0, 1 / 2, 1 / 3, 2 / 3, 1 / 3],
        "win_pct": [1, 1, 2 / 3, 1 / 3, 1 / 3],
        "current_streak": [1, 2, -1, -2, 1],
        "std_pts_scored": [None, 7.071068, 10, 15.275252, 15],
        "pts_trend": [0, 0, 0, 1.666667, 0],
        "rest_days": [None, 0, 0, 0, 0],
        "back_to_back": [0, 1, 1, 1, 1],
    }
    for name, values in expected.items():
        assert [row[name] for row in actual] == pytest.approx(values), name


def test_null_or_invalid_result_resets_streak(spark):
    logs_df = make_feed(
        spark, "team_games", season(wl=["W", "W", None, "W", "L", "l", "L"])
    )
    assert column(form.streaks(logs_df), "current_streak") == [1, 2, 0, 1, -1, 0, -1]


@pytest.mark.parametrize("windows", [[], [0], [10, -1], [2.5], ["10"], [True]])
def test_rejects_invalid_window_sizes(spark, windows):
    for operator in (form.rolling_means, form.team_form):
        with pytest.raises(ValueError, match="window size"):
            operator(make_feed(spark, "team_games", season(pts=[1])), windows)


def test_rejects_logs_without_game_date_column(spark):
    for operator in (form.rolling_means, form.team_form):
        with pytest.raises(ValueError, match="game_date"):
            operator(make_feed(spark, "team_games", season(pts=[1])).drop("game_date"))


def test_skips_features_with_missing_input_columns(spark):
    logs_df = make_feed(spark, "team_games", season(fga=[80, 90])).select(
        "game_id", "team_id", "season", "game_date", "fga"
    )
    form_df = form.team_form(logs_df, windows=[2])
    assert column(form_df, "fga_l2") == [80, 85]
    assert not {"pts_l2", "win_pct", "current_streak", "pts_trend"} & set(
        form_df.columns
    )
    features_df = matchups.matchup_features(
        matchups.pregame_form(make_feed(spark, "games", season(matchup=["A"])), form_df)
    )
    skipped_features = set(matchups.MATCHUP_FEATURES) - set(features_df.columns)
    assert skipped_features == {
        "competitive_balance",
        "win_pct_diff",
        "evenly_matched",
        "momentum_diff",
    }


def test_pregame_form_uses_latest_row_before_game_date_in_same_season(spark):
    next_day = OPENING_DAY + timedelta(1)
    logs_df = make_feed(
        spark,
        "team_games",
        season(pts=[100, 110, 150], game_date=[OPENING_DAY, OPENING_DAY, next_day]),
    )
    games = season(
        game_date=[OPENING_DAY, next_day, None, next_day],
        season=["2023-24"] * 3 + ["2023-2024"],
    )
    form_df = (
        build_pregame_form(make_feed(spark, "games", games), logs_df)
        .orderBy("game_id")
        .select("form_game_id", "pts_l10")
    )
    assert list(map(tuple, form_df.collect())) == [
        (None, None),
        ("01", 105),
        (None, None),
        (None, None),
    ]


def test_features_do_not_leak_same_day_or_future_games(spark, data_root):
    games_df, logs_df = (
        read_feed(spark, str(data_root / "sf0.001"), feed)
        for feed in ("games", "team_games")
    )
    dates = sorted(game_date for (game_date,) in logs_df.select("game_date").collect())
    cutoff = dates[len(dates) // 2]
    perturbed_df = logs_df.withColumns(
        {
            name: col(name) + (col("game_date") >= cutoff).cast("int") * 50
            for name in BOX_SCORE_STATS
        }
    )
    before_df, after_df = (
        matchups.matchup_features(build_pregame_form(games_df, df))
        for df in (logs_df, perturbed_df)
    )
    assert_same_rows(
        before_df.filter(col("game_date") <= cutoff),
        after_df.filter(col("game_date") <= cutoff),
    )
    assert before_df.exceptAll(after_df).count() > 0
