"""Tests that serving builds the features a saved model requires, matching values computed from the full feeds."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, isnull, lit, size

from seesaw.cli import main
from seesaw.defaults import LABEL
from seesaw.jobs import model_choice
from seesaw.jobs.features import build_context_for_games
from seesaw.jobs.prediction import predict_tomorrow, serve_tomorrow
from seesaw.models.settings import Forest, GaussianBayes
from seesaw.models.training import TrainingSet
from seesaw.operators.context import CONTEXT_FEATURES
from seesaw.operators.matchups import MATCHUP_FEATURES
from seesaw.operators.splits import split_by_time
from seesaw.plans import AS_OF, modelling
from seesaw.sources.tables import read_table
from seesaw.workspace import materialize
from tests.odd_feeds import write_edge_case_feeds
from tests.support import assert_same_rows, run_sql

FEATURES = [*MATCHUP_FEATURES, *CONTEXT_FEATURES]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_feeds(folder, seed=3, games=500)
    return str(folder)


@pytest.fixture(scope="module")
def games(spark, data_dir):
    """Return features for every game from the reference SQL, with a synthetic label."""
    query_names = "matchup_features", "pregame_context", "games_on_day"
    matchups_df, context_df, days_df = (
        spark.createDataFrame(run_sql(name, data_dir)) for name in query_names
    )
    features_df = matchups_df.join(
        context_df.select("game_id", *CONTEXT_FEATURES), "game_id"
    )
    features_df = features_df.join(
        days_df.select("game_id", "relative_day"), "game_id", "left"
    )
    return materialize(
        features_df.withColumn(
            "y_true", expr("coalesce(home_rest_days > away_rest_days, false)")
        )
    )


@pytest.fixture(scope="module")
def model(games):
    return TrainingSet.prepare(games, FEATURES).fit(
        Forest(trees=10, max_depth=5), "rested"
    )


def test_context_for_game_subset_matches_full_computation(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected_df = spark.createDataFrame(
        run_sql("pregame_context", data_dir).sort_by("game_id")[::140]
    )
    assert_same_rows(
        build_context_for_games(expected_df.select("game_id"), data_dir), expected_df
    )


def test_scores_tomorrows_games_with_form_and_context_features(
    spark, tmp_path, data_dir, games, model
):
    model.save(spark, f"{tmp_path}/model")
    tomorrow_df = games.filter("relative_day = 'tomorrow'")
    null_count = size(
        F.filter(array(*(col(name).cast("double") for name in FEATURES)), isnull)
    )
    metadata_columns = {
        "model": lit("rested"),
        "features": lit(31),
        "missing_features": null_count,
    }
    expected_df = tomorrow_df.withColumns(metadata_columns).join(
        model.score(tomorrow_df).select("game_id", "y_prob", "y_pred"), "game_id"
    )
    assert expected_df.filter("missing_features > 0").count() > 0

    options = "--data", data_dir, "--model", f"{tmp_path}/model", "--as-of", str(AS_OF)
    main(["serve", *options, "--output", f"{tmp_path}/served"])
    served_df = read_table(spark, f"{tmp_path}/served")
    assert_same_rows(served_df, expected_df.select(served_df.columns), tolerance=1e-6)
    (file,) = tmp_path.glob("served/*/part=2024-03-16/*.csv")
    assert file.read_text().startswith(
        "game_id,game_date,home_team_id,away_team_id,home_rest_days,away_rest_days,"
    )

    predictions_df = predict_tomorrow(
        spark, data_dir, f"{tmp_path}/model", f"{tmp_path}/plain", AS_OF, update=False
    )
    assert_same_rows(predictions_df, expected_df.select(predictions_df.columns))
    assert (
        serve_tomorrow(
            spark, data_dir, f"{tmp_path}/model", f"{tmp_path}/none", date(2024, 8, 1)
        ).count()
        == 0
    )
    assert not Path(tmp_path, "none").exists()


def test_serve_best_model_uses_model_selected_by_training(
    spark, data_dir, games, monkeypatch
):
    train_bayes_only = partial(
        model_choice.train_and_select, candidates=[GaussianBayes()]
    )
    monkeypatch.setattr(model_choice, "train_and_select", train_bayes_only)
    labels_df = spark.createDataFrame(
        run_sql("build_training_table", data_dir).select(["game_id", LABEL])
    )
    best_model = TrainingSet.of_splits(
        split_by_time(games.join(labels_df, "game_id")), FEATURES
    ).fit(GaussianBayes())
    expected_df = best_model.score(
        games.filter("relative_day = 'tomorrow'")
    ).withColumn("model", lit("naive_bayes"))
    served_df = modelling.serve_best_model(spark, data_dir).select(
        "game_id", "model", "y_prob"
    )
    assert_same_rows(served_df, expected_df.select(served_df.columns), tolerance=1e-6)


def test_raises_on_missing_model_or_unknown_feature(spark, tmp_path, data_dir, games):
    with pytest.raises(FileNotFoundError):
        serve_tomorrow(spark, data_dir, str(tmp_path), f"{tmp_path}/served", AS_OF)
    unknown_feature_df = games.withColumnRenamed("meetings", "moon_phase")
    TrainingSet.prepare(unknown_feature_df, ["pace_diff", "moon_phase"]).fit(
        GaussianBayes()
    ).save(spark, str(tmp_path))
    with pytest.raises(ValueError, match="moon_phase"):
        serve_tomorrow(spark, data_dir, str(tmp_path), f"{tmp_path}/served", AS_OF)
