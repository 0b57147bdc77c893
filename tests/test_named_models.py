"""Tests for user-defined model names, custom classifiers and preprocessing as MLlib pipeline stages."""

from pathlib import Path

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
)
from pyspark.ml.feature import PolynomialExpansion
from pyspark.sql.functions import col, desc, lit, when

from seesaw.cli import main
from seesaw.defaults import SEED
from seesaw.jobs.comparison import ModelComparison, compare_models, model_path
from seesaw.jobs.model_choice import train_and_select
from seesaw.models.model import Model, positive_probability
from seesaw.models.settings import (
    Boosting,
    Custom,
    Forest,
    Logistic,
    assign_unique_names,
)
from seesaw.models.stages import ClassWeigher, Cleaner, Vectorizer
from seesaw.models.training import TooFewGames, TrainingSet, evaluate_models
from seesaw.operators.splits import TRAIN, VALIDATION, filter_split, split_by_time
from seesaw.sources.tables import CommitLog, overwrite_table, read_table
from tests.planted import FEATURES, make_synthetic_table
from tests.support import assert_same_rows, column


@pytest.fixture(scope="module")
def table(spark):
    return make_synthetic_table(spark).withColumn(
        "helper", when(~col("game_id").endswith("7"), col("helper"))
    )


@pytest.fixture(scope="module")
def games(table):
    return split_by_time(table)


@pytest.fixture(scope="module")
def candidates(spark):
    quadratic_stages = [
        PolynomialExpansion(inputCol="features", outputCol="terms"),
        LogisticRegression(featuresCol="terms"),
    ]
    return {
        "Deep Forest": Forest(trees=12, max_depth=6),
        "stumps": Forest(trees=3, max_depth=1),
        "tree": DecisionTreeClassifier(maxDepth=2),
        "margin": Custom(
            LinearSVC(maxIter=5, weightCol="balanced_weight"), scaled=True
        ),
        "quadratic": Custom(Pipeline(stages=quadratic_stages), scaled=True),
    }


@pytest.fixture(scope="module")
def folder(table, candidates, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("comparison"))
    compare_models(table, FEATURES, candidates, path)
    return path


def test_saved_models_match_independently_trained_models(
    spark, games, candidates, folder
):
    expected_models = evaluate_models(
        TrainingSet.of_splits(games, FEATURES).fit_all(candidates),
        filter_split(VALIDATION, games),
    )
    leaderboard = (
        read_table(spark, f"{folder}/leaderboard").orderBy("model_order").collect()
    )
    assert [(row["model"], row["trees"]) for row in leaderboard] == list(
        zip(candidates, (12, 3, 1, 0, 0), strict=True)
    )
    for model, row in zip(expected_models, leaderboard, strict=True):
        loaded = Model.load(spark, model_path(folder, model.name))
        metrics = model.metrics[VALIDATION]
        assert (loaded.name, loaded.kind, loaded.preprocessor.features) == (
            model.name,
            model.kind,
            FEATURES,
        )
        assert set(loaded.metrics) == {TRAIN, VALIDATION} and loaded.metrics[
            VALIDATION
        ] == pytest.approx(metrics)
        assert (row["games"], row["tp"], row["roc_auc"]) == (
            90,
            metrics["tp"],
            metrics["roc_auc"],
        )
        assert_same_rows(loaded.score(games), model.score(games), tolerance=1e-6)


def test_best_model_is_selected_by_requested_metric(spark, folder):
    comparison = ModelComparison.load(spark, folder)
    assert (
        CommitLog(spark, f"{folder}/summary").latest()[1]["best_model"]
        == comparison.best().name
    )
    for metric in ("roc_auc", "recall"):
        leaderboard = (
            comparison.leaderboard(metric)
            .orderBy(desc(metric), "model_order")
            .collect()
        )
        assert [row["position"] for row in leaderboard] == [1, 2, 3, 4, 5]
        assert (
            comparison.best(metric).name == leaderboard[0]["model"]
            and leaderboard[0][metric] > 0.8
        )
    assert comparison.models[2].settings.classifier.getMaxDepth() == 2


def test_saved_model_loads_as_mllib_pipeline_model(spark, games, folder):
    (pipeline_path,) = Path(model_path(folder, "tree")).glob("*/pipeline")
    predictions = PipelineModel.load(str(pipeline_path)).transform(games)
    expected = Model.load(spark, model_path(folder, "tree")).score(
        games.withColumn("features", lit("mine"))
    )
    assert column(
        predictions.withColumn("y_prob", positive_probability(predictions)), "y_prob"
    ) == column(expected, "y_prob")


def test_preprocessing_stages_work_in_custom_pipeline(tmp_path, games):
    stages = [
        Cleaner(FEATURES, exempt=["noise"]),
        Vectorizer(FEATURES),
        ClassWeigher(),
        Logistic().estimator(420),
    ]
    Pipeline(stages=stages).save(f"{tmp_path}/untrained")
    predictions = (
        Pipeline.load(f"{tmp_path}/untrained")
        .fit(filter_split(TRAIN, games))
        .transform(games.drop("y_true"))
    )
    expected = (
        TrainingSet.of_splits(games, FEATURES, exempt=["noise"])
        .fit(Logistic())
        .score(games)
    )
    actual = predictions.select(
        "game_id", positive_probability(predictions).alias("y_prob")
    )
    assert_same_rows(actual, expected.select(actual.columns), tolerance=1e-6)


def test_training_job_distinguishes_models_of_same_kind(
    spark, tmp_path, table, monkeypatch
):
    monkeypatch.setitem(Forest.choices, "trees", (2, 3))
    monkeypatch.setitem(Boosting.choices, "rounds", (1, 2))
    candidates = [Logistic(), Logistic(max_iterations=0), Forest(), Boosting()]
    selection = train_and_select(
        table, str(tmp_path), candidates=candidates, tune=True, trials=2
    )
    names = ["logistic", "logistic_2", "random_forest", "boosted_trees"]
    assert column(selection.comparison(), "model", "model_order") == names
    assert all(0 < model.trees <= 3 for model in selection.models[2:])
    _, summary = CommitLog(spark, f"{tmp_path}/summary").latest()
    auc_by_model = {
        entry["model"]: entry["score_mean"]
        for entry in summary["cross_validation"]
        if entry["metric"] == "roc_auc"
    }
    assert auc_by_model["logistic"] > 0.85 and auc_by_model["logistic_2"] == 0.5


def test_compare_command_accepts_built_in_and_mllib_classifiers(spark, tmp_path, table):
    overwrite_table(table, f"{tmp_path}/table")
    models = ['few=random_forest:{"trees": 2}', "tree=DecisionTreeClassifier"]
    main(
        [
            "compare",
            "--table",
            f"{tmp_path}/table",
            "--output",
            str(tmp_path),
            "--metric",
            "f1",
            "--models",
            *models,
        ]
    )
    assert column(read_table(spark, f"{tmp_path}/leaderboard"), "trees", "model") == [
        2,
        1,
    ]


def test_unset_seeds_use_default_and_invalid_arguments_are_rejected(tmp_path, table):
    settings_by_name = assign_unique_names(
        [DecisionTreeClassifier(), DecisionTreeClassifier(seed=7)]
    )
    assert {
        name: settings.estimator(1).getSeed()
        for name, settings in settings_by_name.items()
    } == {"custom": SEED, "custom_2": 7}
    with pytest.raises(ValueError, match="cannot name"):
        compare_models(table, FEATURES, {"../up": Logistic()}, str(tmp_path))
    with pytest.raises(ValueError, match="a metric out of"):
        compare_models(
            table, FEATURES, {"one": Logistic()}, str(tmp_path), metric="luck"
        )
    with pytest.raises(TooFewGames, match="no validation games"):
        compare_models(
            table, FEATURES, {"one": Logistic()}, str(tmp_path), shares=(0.9, 0, 0.1)
        )
