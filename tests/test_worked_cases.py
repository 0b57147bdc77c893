"""Query tests on small inputs with hand-calculated expected results. All names are fictional."""

import math
from datetime import date, datetime

import pytest

from seesaw.defaults import LABEL
from seesaw.operators import matchups
from seesaw.plans import collection, evaluation, features, labelling, quality, upkeep
from seesaw.sources.schemas import FEED_SCHEMAS
from seesaw.workspace import create_small_table
from tests.support import LATE, LATEST, write_feed_file

HOME, AWAY = "H vs. A", "A @ H"


@pytest.fixture
def feeds(tmp_path):
    """Return a function that writes the given rows for each feed; unspecified feeds are written empty."""

    def write_feeds(**rows_by_feed):
        for feed in FEED_SCHEMAS:
            write_feed_file(tmp_path, feed, rows_by_feed.get(feed, []))

    return write_feeds


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that collects a query's selected columns as sorted rows, with a 1e-9 tolerance on doubles."""

    def run_query(query, columns, condition="true"):
        rows = (
            query(spark, str(tmp_path))
            .filter(condition)
            .select(columns.split())
            .orderBy(columns.split())
            .collect()
        )
        return [
            tuple(
                pytest.approx(value, abs=1e-9) if isinstance(value, float) else value
                for value in row
            )
            for row in rows
        ]

    return run_query


def march_date(day):
    return date(2024, 3, day)


def make_team_row(game_id, team_id, day=1, matchup=HOME, season="2023-24", **overrides):
    date_fields = {"game_date": day and march_date(day), "season": season}
    return (
        {"game_id": game_id, "team_id": team_id, "matchup": matchup}
        | date_fields
        | overrides
    )


def plays_from_margins(**margins_by_game):
    return [
        {"game_id": game_id, "seq": seq, "score_margin": str(margin)}
        for game_id, margins in margins_by_game.items()
        for seq, margin in enumerate(margins)
    ]


def make_predictions(labels, **models):
    """Build labelled games numbered from 0 on consecutive days, and their prediction log.

    Each ``model__split`` keyword supplies a (y_pred, y_prob) pair per game.
    """
    games = [
        {"game_id": str(i), "game_date": march_date(i + 1), LABEL: label}
        for i, label in enumerate(labels)
    ]
    prediction_log = [
        dict(
            zip(
                ("game_id", "model", "split", "y_pred", "y_prob"),
                (str(i), *model_split.split("__"), *prediction),
                strict=True,
            )
        )
        for model_split, predictions in models.items()
        for i, prediction in enumerate(predictions)
        if prediction
    ]
    return {"game_features": games, "prediction_log": prediction_log}


def test_season_starts_on_october_first(feeds, result):
    days = [
        date(1999, 10, 1),
        date(2023, 9, 30),
        date(2024, 3, 1),
        date(2024, 5, 1),
        None,
    ]
    feeds(games=[make_team_row(str(i), 1, game_date=day) for i, day in enumerate(days)])
    columns = (
        "game_id date_season is_current_season in_season previous_day request_date"
    )
    assert result(collection.season_calendar, columns) == [
        ("0", "1999-00", False, True, date(1999, 9, 30), "10/01/1999"),
        ("1", "2022-23", False, False, date(2023, 9, 29), "09/30/2023"),
        ("2", "2023-24", True, True, date(2024, 2, 29), "03/01/2024"),
        ("3", "2023-24", True, False, date(2024, 4, 30), "05/01/2024"),
        ("4", None, None, None, None, None),
    ]


def test_season_string_requires_two_consecutive_years(feeds, result):
    seasons = [
        "1999-00",
        "2023-2024",
        "2023-25",
        "2023",
        "2023/24",
        " 2023-24",
        "",
        None,
    ]
    feeds(
        games=[
            make_team_row(str(i), 1, season=season) for i, season in enumerate(seasons)
        ]
    )
    valid = [("0", 1999, 2000, True), ("1", 2023, 2024, True)]
    invalid = [(i, None, None, False) for i in "234567"]
    assert (
        result(collection.validate_seasons, "game_id start_year end_year is_valid")
        == valid + invalid
    )


def test_games_on_day_uses_latest_schedule_record(feeds, result):
    regular_season = {"season_type": "Regular Season"}
    games = [make_team_row(str(day), 1, day, **regular_season) for day in range(13, 18)]
    games += [
        make_team_row("15", 1, 20, fetched_at=LATE, **regular_season),
        make_team_row("17", 1, 15, fetched_at=LATE, **regular_season),
    ]
    feeds(
        games=[
            *games,
            make_team_row("cup", 1, 15, season_type="Playoffs"),
            make_team_row("old", 1, 15, season="2022-23", **regular_season),
        ]
    )
    expected = [("14", "yesterday"), ("16", "tomorrow"), ("17", "today")]
    assert result(collection.games_on_day, "game_id relative_day") == expected


def test_names_resolve_case_insensitively_to_lowest_id(feeds, result):
    names = ["ÅSA EK", "ÅSA EK", "Asa Ek", " Bo", None]
    feeds(
        teams=[
            {"team_id": 9, "abbr": "AAA", "full_name": "Nine"},
            {"team_id": 4, "abbr": "aaa", "full_name": "Four"},
        ],
        games=[
            make_team_row("1", 1, matchup=" X @ AaA "),
            make_team_row("2", 1, matchup="X vs. ZZZ"),
            make_team_row("3", 1, matchup="  "),
        ],
        players=[
            {"player_id": i, "full_name": name}
            for i, name in ((8, "Åsa Ek"), (6, "åsa ek"), (1, "Bo"))
        ],
        plays=[
            {"game_id": "1", "seq": i, "player_name": name, "fetched_at": LATE}
            for i, name in enumerate(names)
        ]
        * 2
        + [{"game_id": "1", "seq": 9, "player_name": "Bo"}],
    )
    expected_opponents = [
        ("1", "AaA", 4, "Four"),
        ("2", "ZZZ", None, None),
        ("3", None, None, None),
    ]
    assert (
        result(
            collection.resolve_teams, "game_id opponent_abbr opponent_id opponent_name"
        )
        == expected_opponents
    )
    expected_players = [
        (" Bo", None, 0, 1),
        ("Asa Ek", None, 0, 1),
        ("ÅSA EK", 6, 2, 2),
    ]
    assert (
        result(collection.resolve_players, "player_name player_id candidates play_rows")
        == expected_players
    )


def test_matchup_features_combine_home_and_away_rows(spark):
    def make_pregame_row(game_id, is_home, *form_values):
        return (game_id, 1 + is_home, march_date(1), is_home, *form_values)

    def make_form_with_win_pct(win_pct):
        return (*[None] * 5, win_pct, *[None] * 7)

    rows = [
        make_pregame_row(
            "all",
            1,
            0.5,
            0.1,
            0.3,
            0.2,
            100.0,
            0.6,
            8.0,
            0.2,
            0.1,
            98.0,
            110.0,
            104.0,
            3.0,
        ),
        make_pregame_row(
            "all",
            0,
            0.55,
            0.15,
            0.2,
            0.2,
            107.0,
            0.5,
            5.0,
            0.4,
            0.3,
            102.0,
            108.0,
            111.0,
            -2.0,
        ),
    ]
    # In double precision, 0.35 - 0.2 is just below 0.15 and 0.45 - 0.3 is just above it.
    for game_id, win_pcts in (
        ("even", (0.35, 0.2)),
        ("uneven", (0.45, 0.3)),
        ("unknown", (0.5, None)),
    ):
        rows += [
            make_pregame_row(game_id, is_home, *make_form_with_win_pct(win_pct))
            for is_home, win_pct in enumerate(win_pcts)
        ]
    form_schema = ", ".join(f"{name} double" for name in matchups.PREGAME_COLUMNS)
    pregame_df = create_small_table(
        spark,
        rows,
        f"game_id string, team_id long, game_date date, is_home int, {form_schema}",
    )
    first_row, *other_rows = (
        matchups.matchup_features(pregame_df).orderBy("game_id").collect()
    )
    assert first_row[2:] == pytest.approx(
        (2, 1, -0.05, -0.05, 0.1, 0, 7, 0.1, 1, 13, 0.3, 100, 4, -1, 4, 0.2, 5)
    )
    assert [row["evenly_matched"] for row in other_rows] == [1, 0, 0]


def test_rolling_rates_average_per_game_ratios_including_zeros(feeds, result):
    stats = {
        "pts": 100,
        "fga": 80,
        "fgm": 36,
        "fg3m": 8,
        "fta": 25,
        "ftm": 20,
        "oreb": 20,
        "tov": 9,
        "minutes": 48.0,
    }
    zero_stats = dict.fromkeys(stats, 0) | {"minutes": 0.0}
    feeds(
        team_games=[
            make_team_row("a", 1, 1, **stats),
            make_team_row("a", 2, 1, AWAY, pts=88, dreb=30),
            make_team_row("b", 1, 2, **zero_stats),
        ]
    )
    columns = "game_id efg_pct_l10 tov_pct_l10 orb_pct_l10 ftr_l10"
    factors = result(features.rolling_four_factors, columns, "team_id = 1")
    assert factors == [("a", 0.5, 0.09, 0.4, 0.25), ("b", 0.25, 0.045, 0.2, 0.125)]
    ratings = result(
        features.rolling_efficiency,
        "game_id team_id pace_l10 offensive_rating_l10 defensive_rating_l10",
    )
    assert ratings == [
        ("a", 1, 80, 125, 110),
        ("a", 2, None, None, None),
        ("b", 1, 40, 62.5, 55),
    ]


def test_form_is_split_by_venue_but_rest_days_are_not(feeds, result):
    feeds(
        team_games=[
            make_team_row("a", 1, 1, pts=100, plus_minus=10.0, wl="W"),
            make_team_row("a", 2, 1, AWAY),
            make_team_row("b", 1, 4, AWAY, pts=70, plus_minus=-5.0, wl="L"),
            make_team_row("c", 1, 5, None, pts=90, plus_minus=math.nan, wl="w"),
            make_team_row("c", 2, 5, AWAY),
            make_team_row("d", 3, 5),
            make_team_row("d", 2, 5, AWAY),
        ]
    )
    columns = "game_id venue_games venue_pts venue_plus_minus venue_win_pct"
    venue_splits = result(features.home_away_splits, columns, "team_id = 1")
    assert venue_splits == [
        ("a", 1, 100, 10, 1),
        ("b", 1, 70, -5, 0),
        ("c", 2, 95, 10, 0.5),
    ]
    expected_rest = [("a", None, None, None), ("c", 0, 3, -3), ("d", None, -1, None)]
    assert (
        result(
            features.rest_differential,
            "game_id home_rest_days away_rest_days rest_diff",
        )
        == expected_rest
    )


def test_lead_history_and_head_to_head_with_same_day_games(feeds, result):
    games = [
        ("a", 1, HOME, "W"),
        ("b", 2, AWAY, "L"),
        ("c", 2, HOME, "W"),
        ("d", 3, HOME, "W"),
    ]
    logs = [
        make_team_row(game_id, 1, day, venue, wl=wl)
        for game_id, day, venue, wl in games
    ]
    logs += [
        make_team_row(game_id, 2, day, HOME if venue == AWAY else AWAY)
        for game_id, day, venue, _ in games
    ]
    feeds(
        team_games=logs,
        plays=plays_from_margins(a=[0, -5, 8], b=[0, 6, -2, 1, -1], d=[0, -4, 2]),
    )
    columns = "game_id labelled_games lead_change_frequency avg_largest_lead"
    profile = result(features.rolling_lead_profile, columns, "team_id = 1")
    assert profile == [
        ("a", 1, 1, 8),
        ("b", 2, 2, 5),
        ("c", 2, 2, 5),
        ("d", 3, 5 / 3, 4),
    ]
    comebacks = result(
        features.comeback_rate,
        "game_id trailed_games comeback_wins comeback_rate",
        "team_id = 1",
    )
    assert comebacks == [
        ("a", 1, 1, 1),
        ("b", 2, 1, 0.5),
        ("c", 2, 1, 0.5),
        ("d", 2, 1, 0.5),
    ]
    expected_meetings = [
        ("a", 0, 0, None),
        ("b", 1, 1, 1),
        ("c", 1, 1, 1),
        ("d", 3, 2, 0.5),
    ]
    assert (
        result(
            features.head_to_head, "game_id meetings labelled_meetings both_led_rate"
        )
        == expected_meetings
    )
    columns = "threshold labelled_games both_led_games"
    rates = result(labelling.lead_threshold_rates, columns, "threshold IN (2, 3, 5, 6)")
    assert rates == [(2, 3, 3), (3, 3, 1), (5, 3, 1), (6, 3, 0)]


def test_correcting_game_season_refreshes_both_seasons(feeds, result):
    logs = [
        make_team_row(game_id, 1, day, pts=pts, wl="W")
        for game_id, day, pts in (("a", 1, 10), ("b", 2, 20), ("c", 3, 60))
    ]
    logs += [
        make_team_row("old", 1, 1, season="2022-23", pts=4, wl="L"),
        make_team_row("other", 2, 1, pts=7),
    ]
    feeds(
        team_games=[
            *logs,
            make_team_row(
                "b", 1, 2, season="2022-23", pts=8, wl="L", fetched_at=LATEST
            ),
        ]
    )
    assert result(upkeep.refresh_form, "game_id season pts_l5 current_streak") == [
        ("a", "2023-24", 10, 1),
        ("b", "2022-23", 6, -2),
        ("c", "2023-24", 35, 2),
        ("old", "2022-23", 4, -1),
    ]


def test_pregame_and_postgame_absence_features(feeds, result):
    def make_box_score_rows(game_id, **points_by_player):
        return [
            {"game_id": game_id, "team_id": 1, "player_id": int(name[1:]), "pts": pts}
            for name, pts in points_by_player.items()
        ]

    def make_injury_report(player_id, status, day, hour=12):
        reported_at = datetime(2024, 3, day, hour)
        return {
            "game_id": "c",
            "team_id": 1,
            "player_id": player_id,
            "status": status,
            "reported_at": reported_at,
        }

    prior_box_scores = make_box_score_rows("a", p7=30, p8=10) + make_box_score_rows(
        "b", p7=10, p8=30
    )
    feeds(
        games=[
            make_team_row("a", 1, 1),
            make_team_row("c", 1, 5),
            make_team_row("future", 1, 30),
        ],
        team_games=[make_team_row("b", 1, 3)],
        box_players=prior_box_scores
        + make_box_score_rows("c", p7=None, p8=50)
        + make_box_score_rows("unlisted", p7=None),
        box_teams=[
            {"game_id": "a", "team_id": 1, "pts": 40, "fga": 9},
            {"game_id": "b", "team_id": 1, "pts": 41},
        ],
        injury_reports=[
            make_injury_report(7, " OUT ", 4),
            make_injury_report(7, "Available", 5, 0),
            make_injury_report(8, "Out", 3),
            make_injury_report(8, "Out?", 4),
        ],
    )
    assert result(
        features.absence_impact,
        "game_id players_out absent_pts earlier_pts absent_share",
    ) == [
        ("a", 0, 0, 0, None),
        ("b", 0, 0, 40, 0),
        ("c", 1, 40, 80, 0.5),
        ("future", 0, 0, 130, 0),
        ("unlisted", 0, 0, 0, None),
    ]
    expected_missed_scoring = [
        ("a", 0, 0, None),
        ("b", 0, 0, 0),
        ("c", 1, 20, 0.5),
        ("unlisted", 1, 0, None),
    ]
    assert (
        result(
            features.missed_scoring, "game_id players_out missing_pts missing_pts_share"
        )
        == expected_missed_scoring
    )
    assert result(
        quality.box_score_mismatches, "game_id statistic team_total players_total"
    ) == [("b", "pts", 41, 40)]


def test_travel_distance_handles_date_line_and_arena_relocation(feeds, result):
    def make_arena_row(team_id, day, longitude):
        return {
            "team_id": team_id,
            "valid_from": march_date(day),
            "latitude": 0.0,
            "longitude": longitude,
        }

    away_games = [
        ("a", 2, 2),
        ("b", 3, 2),
        ("c", 5, 2),
        ("d", 6, 3),
        ("e", 7, 2),
        ("undated", None, 2),
    ]
    games = [
        row
        for game_id, day, home_team_id in away_games
        for row in (
            make_team_row(game_id, 1, day, AWAY),
            make_team_row(game_id, home_team_id, day),
        )
    ]
    feeds(
        games=games,
        team_games=games[:2],
        plays=plays_from_margins(a=[5, -6]),
        arenas=[
            make_arena_row(1, 1, 179.0),
            make_arena_row(2, 1, -179.0),
            make_arena_row(2, 5, -178.0),
            make_arena_row(3, 1, 999.0),
        ],
    )
    km_per_degree = 6371 * math.pi / 180
    expected_distances = [
        ("a", 2 * km_per_degree),
        ("b", 0),
        ("c", km_per_degree),
        ("d", None),
        ("e", None),
        ("undated", None),
    ]
    assert (
        result(features.travel_distance, "game_id distance_km", "team_id = 1")
        == expected_distances
    )
    columns = "game_id away_rest_days away_back_to_back away_avg_largest_lead away_distance_km meetings both_led_rate"
    assert result(features.pregame_context, columns, "game_id != 'e'") == [
        ("a", None, False, None, 2 * km_per_degree, 0, None),
        ("b", 0, True, 6, 0, 1, 1),
        ("c", 2, False, 6, km_per_degree, 1, 1),
        ("d", 3, False, 6, None, 0, None),
        ("undated", None, False, None, None, 0, None),
    ]


def test_classification_report_threshold_sweep_and_calibration_bins(feeds, result):
    predictions = [
        (True, 1.0),
        (True, 0.9),
        (False, 0.5),
        (True, 0.55),
        (False, 0.0),
        (None, 1.5),
    ]
    feeds(
        **make_predictions([True, True, True, False, False, True], m__test=predictions)
    )
    assert result(
        evaluation.classification_report, "report_row precision recall f1 support"
    ) == [
        ("false", 1 / 2, 1 / 2, 1 / 2, 2),
        ("macro avg", 7 / 12, 7 / 12, 7 / 12, 5),
        ("true", 2 / 3, 2 / 3, 2 / 3, 3),
        ("weighted avg", 0.6, 0.6, 0.6, 5),
    ]
    columns = "cutoff_pct predicted_true accuracy is_best"
    sweep = result(evaluation.threshold_sweep, columns, "cutoff_pct IN (5, 50, 55, 90)")
    assert sweep == [
        (5, 4, 0.8, True),
        (50, 3, 0.6, False),
        (55, 2, 0.8, False),
        (90, 1, 0.6, False),
    ]
    expected_bins = [(0, 1, 0, 0), (5, 2, 0.525, 0.5), (9, 2, 0.95, 1)]
    assert (
        result(evaluation.calibration_bins, "bin games mean_prob observed_rate")
        == expected_bins
    )


def test_leaderboard_breaks_ties_by_oldest_model_then_name(feeds, result):
    correct_predictions = [(True, 0.3), (False, 0.2)]
    validation_padding = [None, None]
    rows_by_feed = make_predictions(
        [True, False, True],
        **{f"{model}__validation": correct_predictions for model in ("a", "b", "c")},
        b__test=[*validation_padding, (False, 0.3)],
        c__test=[*validation_padding, (True, 0.3)],
        blunt__validation=[(True, None)] * 2,
    )
    prediction_log = [
        row | {"scored_at": LATE} if row["model"] == "a" else row
        for row in rows_by_feed["prediction_log"]
    ]
    feeds(**rows_by_feed | {"prediction_log": prediction_log})
    expected_ranks = [
        ("a", 1, 1, 3, 3),
        ("b", 1, 1, 1, 1),
        ("blunt", 0.5, None, 4, 4),
        ("c", 1, 1, 2, 2),
    ]
    assert (
        result(
            evaluation.model_leaderboard,
            "model accuracy roc_auc accuracy_rank auc_rank",
        )
        == expected_ranks
    )
    columns = "metric model validation_score test_score"
    best_models = result(
        evaluation.best_model, columns, "metric IN ('accuracy', 'roc_auc')"
    )
    assert best_models == [("accuracy", "b", 1, 0), ("roc_auc", "b", 1, None)]
    expected_cutoffs = [("a", 20, None, None), ("b", 20, 1, 0), ("c", 20, 1, 0)]
    assert (
        result(
            evaluation.tuned_cutoffs,
            "model cutoff_pct test_accuracy test_accuracy_at_half",
        )
        == expected_cutoffs
    )


def test_backtests_at_flat_odds_and_best_available_odds(feeds, result):
    def make_quote(game_id, bookmaker, month_day, odds):
        return {
            "game_id": game_id,
            "bookmaker": bookmaker,
            "odds_yes": odds,
            "quoted_at": datetime(2023, *month_day),
        }

    before_scoring = (10, 30)
    at_scoring = (11, 1)
    after_scoring = (11, 2)
    quotes = [
        make_quote("0", "b", at_scoring, -125),
        make_quote("0", "a", before_scoring, -125),
        make_quote("0", "a", after_scoring, 500),
    ]
    quotes += [
        make_quote("0", "c", before_scoring, 900),
        make_quote("0", "c", at_scoring, None),
        make_quote("1", "a", before_scoring, 150),
    ]
    quotes += [
        make_quote("2", "a", before_scoring, 99),
        make_quote("3", "a", before_scoring, -400),
        make_quote("3", "b", before_scoring, 130),
    ]
    predictions = [(True, 0.9)] * 4 + [(True, 0.6)]
    feeds(
        **make_predictions([True, False, False, True, True], m__test=predictions),
        odds_quotes=quotes * 2,
    )
    expected_bets = [
        ("0", 2, "a", -125, 80),
        ("1", 1, "a", 150, -100),
        ("2", 0, None, None, 0),
        ("3", 2, "b", 130, 130),
    ]
    assert (
        result(evaluation.market_backtest, "game_id offers bookmaker odds profit")
        == expected_bets
    )
    win_profit = 10000 / 110
    balances = [
        (win_profit, 0),
        (win_profit - 100, 100),
        (win_profit - 200, 200),
        (2 * win_profit - 200, 200 - win_profit),
    ]
    expected_curve = [
        (march_date(day), *balance) for day, balance in enumerate(balances, 1)
    ]
    assert (
        result(evaluation.bankroll_curve, "game_date cumulative_profit drawdown")
        == expected_curve
    )


def test_drift_is_zero_for_unchanged_feature_and_counts_missing_values(feeds, result):
    def make_game_row(number, game_date, label, spread):
        return {
            "game_id": f"{number:02d}",
            "game_date": game_date,
            LABEL: label,
            "spread_line": spread,
            "total_line": 1.0,
        }

    # Two of the three labelled games form the training set; their spreads (1 and 2) fall in the first and sixth bins.
    labelled_games = [
        make_game_row(1, march_date(1), True, 1.0),
        make_game_row(2, march_date(2), False, 2.0),
        make_game_row(3, march_date(3), True, 0.0),
    ]
    feeds(
        game_features=[
            *labelled_games,
            make_game_row(4, march_date(9), None, 1.5),
            make_game_row(5, date(2024, 4, 2), None, math.inf),
        ]
    )
    expected_psi = 2 * (0.0001 - 0.5) * math.log(0.0001 / 0.5) + (
        1 - 0.0001
    ) * math.log(1 / 0.0001)
    assert result(
        quality.feature_drift,
        "feature month_start games missing psi",
        "feature LIKE '%line'",
    ) == [
        ("spread_line", march_date(1), 2, 0, 0),
        ("spread_line", date(2024, 4, 1), 1, 1, expected_psi),
        ("total_line", march_date(1), 2, 0, 0),
        ("total_line", date(2024, 4, 1), 1, 0, 0),
    ]
