"""Tests that daily form and matchup features match a full rebuild and that prediction reads them from the store."""

from datetime import date, datetime

import numpy as np
import pytest

from seesaw.cli import main
from seesaw.jobs.feature_store import FeatureStore
from seesaw.jobs.prediction import predict_tomorrow
from seesaw.models.settings import GaussianBayes
from seesaw.models.training import TrainingSet
from seesaw.operators.matchups import MATCHUP_FEATURES
from seesaw.plans import AS_OF, upkeep
from seesaw.sources.tables import KeyedTable
from seesaw.workspace import create_small_table
from tests.odd_feeds import write_edge_case_feeds
from tests.support import LATE, assert_same_rows, column, write_feed_file, run_sql


def make_team_rows(game_id, day, home, away, **overrides):
    game_fields = {
        "game_id": game_id,
        "season": "2023-24",
        "season_type": "Playoffs",
        "game_date": date(2024, 3, day),
        **overrides,
    }
    return [
        game_fields | {"team_id": home, "matchup": "H vs. A"},
        game_fields | {"team_id": away, "matchup": "A @ H"},
    ]


def test_game_log_correction_propagates_to_opponent_features_and_prediction(
    spark, tmp_path, monkeypatch
):
    data_dir = tmp_path / "data"
    store = FeatureStore(spark, str(tmp_path / "store"))
    box_score = {"pts": 100, "fga": 100, "fta": 0, "oreb": 0, "tov": 0, "minutes": 48.0}
    write_feed_file(
        data_dir,
        "games",
        make_team_rows("01", 10, 1, 2)
        + make_team_rows("02", 10, 3, 4)
        + make_team_rows("03", 16, 1, 3)
        + make_team_rows("04", 16, 5, 6),
    )
    write_feed_file(
        data_dir,
        "team_games",
        make_team_rows("01", 10, 1, 2, **box_score)
        + make_team_rows("02", 10, 3, 4, **box_score, fetched_at=LATE),
    )
    for feed in ("plays", "box_teams", "box_players"):
        write_feed_file(data_dir, feed, [])
    command = [
        "daily-refresh",
        "--data",
        str(data_dir),
        "--output",
        store.folder,
        "--as-of",
        str(AS_OF),
    ]
    main(command)
    assert column(
        store.tomorrows_matchups(AS_OF, "Playoffs"), "away_off_vs_home_def"
    ) == [0, None]

    # Corrections arrive: team 2 scored 20 more points against team 1, and game 04 now lists a third team.
    new_fetch = {"fetched_at": datetime(2024, 3, 15, 9)}
    write_feed_file(
        data_dir,
        "team_games",
        [make_team_rows("01", 10, 1, 2, **box_score, **new_fetch)[1] | {"pts": 120}],
    )
    write_feed_file(data_dir, "games", make_team_rows("04", 16, 7, 6, **new_fetch)[:1])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "upsert", lambda *_: 1 / 0)
        main(command)
    main(command)
    assert column(
        store.tomorrows_matchups(AS_OF, "Playoffs"), "away_off_vs_home_def"
    ) == [-20]
    assert store.tomorrows_matchups(AS_OF).count() == 0
    expected_form = run_sql("build_team_form", data_dir)
    assert_same_rows(
        store.form.read().select(expected_form.column_names), expected_form
    )
    assert_same_rows(store.matchups(), run_sql("matchup_features", data_dir))

    examples = [(str(value), value < 0, float(value)) for value in (-21, -19, 0, 1)]
    train_df = create_small_table(
        spark, examples, "game_id string, y_true boolean, away_off_vs_home_def double"
    )
    TrainingSet.prepare(train_df, train_df.columns[2:]).fit(GaussianBayes()).save(
        spark, str(tmp_path / "model")
    )
    job_dirs = (
        str(tmp_path / name) for name in ("no feeds here", "model", "predictions")
    )
    predictions_df = predict_tomorrow(
        spark,
        *job_dirs,
        AS_OF,
        update=False,
        store_dir=store.folder,
        season_type="Playoffs"
    )
    assert column(predictions_df, "y_pred") == [True]


def test_daily_refresh_on_edge_case_feeds_matches_full_rebuild_and_flags_changes(
    spark, tmp_path
):
    write_edge_case_feeds(tmp_path)
    actual = (
        upkeep.daily_feature_refresh(spark, str(tmp_path)).toArrow().sort_by("game_id")
    )
    after = run_sql("matchup_features", tmp_path).sort_by("game_id")
    before = run_sql(
        "matchup_features",
        tmp_path,
        team_games="FROM landed WHERE fetched_at < DATE '2024-03-15'",
    )
    assert_same_rows(actual.drop_columns(["changed", "to_predict"]), after)

    new_features, old_features = (
        table.sort_by("game_id").select(MATCHUP_FEATURES).to_pandas()
        for table in (after, before)
    )
    changed = ~np.isclose(
        new_features, old_features, rtol=0, atol=1e-9, equal_nan=True
    ).all(axis=1)
    assert actual[
        "changed"
    ].to_pylist() == changed.tolist() and 0 < changed.sum() < len(changed)
    scheduled_games = run_sql("games_on_day", tmp_path).to_pylist()
    tomorrow_ids = {
        row["game_id"] for row in scheduled_games if row["relative_day"] == "tomorrow"
    }
    assert actual["to_predict"].to_pylist() == [
        game_id in tomorrow_ids for game_id in actual["game_id"].to_pylist()
    ]
