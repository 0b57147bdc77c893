"""Tests for model fitting, evaluation, tuning, attribution and persistence on synthetic games with a known signal."""

import itertools
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from seesaw.defaults import LABEL
from seesaw.jobs.model_choice import select_feature_columns, train_and_select
from seesaw.models import attribution
from seesaw.models.model import Model
from seesaw.models.settings import Boosting, Forest, GaussianBayes, Logistic
from seesaw.models.training import TooFewGames, TrainingSet
from seesaw.operators.metrics import roc_auc
from seesaw.operators.splits import (
    TRAIN,
    count_classes,
    filter_split,
    split_by_time,
    with_stratified_folds,
)
from seesaw.plans import modelling
from seesaw.plans.preparation import split_games
from seesaw.sources.schemas import GAME_FEATURES
from seesaw.sources.tables import CommitLog, read_table
from seesaw.workspace import materialize, create_small_table
from tests.planted import FEATURES, make_synthetic_table
from tests.support import assert_same_rows

FAST_MODEL_SETTINGS = (
    Logistic(),
    GaussianBayes(),
    Forest(trees=15, max_depth=4),
    Boosting(rounds=4, max_depth=3),
)


@pytest.fixture(scope="module")
def table(spark):
    return make_synthetic_table(spark)


@pytest.fixture(scope="module")
def games(table):
    return split_by_time(table)


@pytest.fixture(scope="module")
def training(games):
    return TrainingSet.prepare(filter_split(TRAIN, games), FEATURES)


@pytest.fixture(scope="module")
def models(training):
    return {model.kind: model for model in training.fit_all(FAST_MODEL_SETTINGS)}


@pytest.mark.parametrize("kind", [settings.kind for settings in FAST_MODEL_SETTINGS])
def test_model_learns_signal_and_scores_identically_after_reload(
    spark, tmp_path, games, models, kind
):
    model = replace(models[kind], metrics={"note": 1})
    assert (
        roc_auc(model.score(games.filter(col("split") != TRAIN)), by=()).first()[
            "roc_auc"
        ]
        > 0.85
    )

    model.save(spark, str(tmp_path))
    loaded = Model.load(spark, str(tmp_path))
    assert (loaded.settings, loaded.metrics) == (model.settings, model.metrics)
    raw = games.select(
        "game_id",
        "signal",
        "helper",
        lit(math.nan).alias("noise"),
        lit(1e300).alias("flat"),
    )
    assert_same_rows(
        loaded.score(raw.select(*reversed(raw.columns))), model.score(raw), tolerance=0
    )


def test_loading_missing_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no model"):
        Model.load(spark, str(tmp_path))


def test_forest_is_independent_of_partitioning_and_holdout_labels(table, games, models):
    flipped = table.withColumn(
        LABEL, col(LABEL) == (col("game_id") < "0420")
    ).repartition(7)
    refitted = TrainingSet.prepare(
        filter_split(TRAIN, split_by_time(flipped)).repartition(3), FEATURES
    ).fit(FAST_MODEL_SETTINGS[2])
    assert_same_rows(refitted.score(games), models["random_forest"].score(games))


def test_features_are_ranked(spark, models):
    rankings = [
        models[kind].importances(spark).collect()
        for kind in ("random_forest", "boosted_trees")
    ]
    assert [
        sum(row["importance"] for row in ranking) for ranking in rankings
    ] == pytest.approx([1, 1])
    for ranking in (*rankings, models["logistic"].coefficients(spark).collect()):
        assert [(row["position"], row["feature"]) for row in ranking] == list(
            enumerate(FEATURES, 1)
        )
        assert ranking[-1][1] == 0


def test_training_requires_both_classes_and_folds_require_enough_rows_per_class(
    games, training
):
    with pytest.raises(TooFewGames, match="both classes"):
        TrainingSet.prepare(games.filter("y_true"), FEATURES)
    with pytest.raises(TooFewGames, match="of each class"):
        replace(training, positives=4).folds()


def test_baselines_predict_prior_when_features_are_constant(games):
    training_set = TrainingSet.prepare(games, ["flat"])
    actual = [
        model.score(games).first()["y_prob"]
        for model in training_set.fit_all(FAST_MODEL_SETTINGS[:2])
    ]
    assert actual == pytest.approx([0.5, training_set.positives / training_set.size])


@pytest.mark.parametrize(("family", "size"), [(Forest, "trees"), (Boosting, "rounds")])
def test_hyperparameter_search_refits_and_saves_best_model(
    spark, data_root, tmp_path, monkeypatch, family, size
):
    monkeypatch.setitem(family.choices, size, (2, 3))
    data_dir = str(data_root / "sf0.01")
    tune = getattr(modelling, f"tune_{family.kind}")
    trials = tune(spark, data_dir, trials=3, model_path=str(tmp_path)).collect()
    (best,) = [row for row in trials if row["is_best"]]
    assert [row["trial"] for row in trials] == [1, 2, 3]
    assert best["cv_roc_auc"] == max(row["cv_roc_auc"] for row in trials) > 0.65

    saved = Model.load(spark, str(tmp_path))
    games = split_games(spark, data_dir)
    assert saved.settings == family(**{name: best[name] for name in family.choices})
    assert saved.metrics == {"cv_roc_auc": best["cv_roc_auc"]}
    expected_model = TrainingSet.prepare(filter_split(TRAIN, games), GAME_FEATURES).fit(
        saved.settings
    )
    assert_same_rows(saved.score(games), expected_model.score(games))


def test_attribution_supports_deep_trees(spark):
    values = np.random.default_rng(6).normal(size=(1500, 30))
    names = [f"f{i}" for i in range(30)]
    records = [(f"{i:04d}", i % 5 == 0, *row) for i, row in enumerate(values.tolist())]
    fields = ", ".join(f"{name} double" for name in names)
    noise_df = create_small_table(
        spark, records, f"game_id string, y_true boolean, {fields}"
    )
    model = TrainingSet.prepare(noise_df, names).fit(Boosting(rounds=2, max_depth=30))
    sample_df = noise_df.filter(col("game_id") < "0009")
    sums = (
        attribution.explain(model, sample_df)
        .groupBy("game_id", "base_log_odds")
        .sum("contribution")
        .collect()
    )
    actual = {
        game_id: 1 / (1 + math.exp(-base - contribution))
        for game_id, base, contribution in sums
    }
    assert max(tree.depth for tree in model.classifier.trees) >= 20
    assert actual == pytest.approx(
        dict(model.score(sample_df).select("game_id", "y_prob").collect())
    )


def test_attributions_match_brute_force_shapley_values(spark, tmp_path, games, models):
    model = models["boosted_trees"]
    sample_df = games.filter(col("game_id") >= "0595")
    model.classifier.save(str(tmp_path / "trees"))
    nodes = {
        (tree, node["id"]): node
        for tree, node in spark.read.parquet(str(tmp_path / "trees" / "data")).collect()
    }

    def expected_margin(tree, node_id, known_values):
        node = nodes[tree, node_id]
        if node["leftChild"] < 0:
            return node["prediction"]
        children = (node["leftChild"], node["rightChild"])
        feature = FEATURES[node["split"]["featureIndex"]]
        if feature in known_values:
            goes_right = (
                known_values[feature] > node["split"]["leftCategoriesOrThreshold"][0]
            )
            return expected_margin(tree, children[goes_right], known_values)
        weights = [nodes[tree, child]["impurityStats"][0] for child in children]
        return np.average(
            [expected_margin(tree, child, known_values) for child in children],
            weights=weights,
        )

    def log_odds(game, coalition, weights=tuple(model.classifier.treeWeights)):
        known_values = {name: game[name] for name in coalition}
        return 2 * sum(
            weight * expected_margin(tree, 0, known_values)
            for tree, weight in enumerate(weights)
        )

    prepared = {row["game_id"]: row for row in model.prepare(sample_df).collect()}
    scores = dict(model.score(sample_df).select("game_id", "y_prob").collect())
    attributions = attribution.explain(model, sample_df).collect()
    assert len(attributions) == 5 * len(FEATURES)
    for row in attributions:
        game, feature = prepared[row["game_id"]], row["feature"]
        coalitions = [
            order[: order.index(feature)] for order in itertools.permutations(FEATURES)
        ]
        shapley = np.mean(
            [
                log_odds(game, (*coalition, feature)) - log_odds(game, coalition)
                for coalition in coalitions
            ]
        )
        actual = (
            row["contribution"],
            row["feature_value"],
            row["base_log_odds"],
            row["y_prob"],
        )
        assert actual == pytest.approx(
            (shapley, game[feature], log_odds(game, ()), scores[row["game_id"]])
        )


def test_training_job_selects_on_validation_and_saves_best_model(
    spark, tmp_path, table, games
):
    renamed = table.withColumnsRenamed({LABEL: "swung", "game_date": "day"}).drop(
        "game_id"
    )
    selection = train_and_select(
        renamed.withColumn("home_team_id", lit(7)),
        str(tmp_path),
        "swung",
        "day",
        FAST_MODEL_SETTINGS,
    )
    comparison = selection.comparison().collect()
    (best,) = [row for row in comparison if row["is_best"]]
    assert [tuple(row)[:2] for row in comparison] == [
        (settings.kind, order) for order, settings in enumerate(FAST_MODEL_SETTINGS, 1)
    ]
    assert {tuple(row)[2:5] for row in comparison} == {(420, 90, 90)}
    assert best["val_roc_auc"] == max(row["val_roc_auc"] for row in comparison)
    assert [row for row in comparison if row["test_roc_auc"] is not None] == [best]

    saved, (_, summary) = (
        Model.load(spark, f"{tmp_path}/model"),
        CommitLog(spark, f"{tmp_path}/summary").latest(),
    )
    assert saved.kind == summary["best_model"] == best["model"]
    assert saved.preprocessor.features == FEATURES
    assert saved.metrics["test"]["accuracy"] == best["test_accuracy"]
    assert {entry["model"] for entry in summary["cross_validation"]} == {
        "logistic",
        "naive_bayes",
    }
    assert (
        read_table(spark, f"{tmp_path}/profile")
        .filter("metric = 'n_rows'")
        .first()["value"]
        == 600
    )

    report = {tuple(row)[:3]: row["value"] for row in selection.report().collect()}
    assert len(report) == 4 * 15 + 3 * len(FEATURES)
    assert {
        model
        for (model, section, _), value in report.items()
        if section == "test" and value
    } == {saved.kind}
    for model, entry in zip(selection.models, summary["train_comparison"], strict=True):
        auc = roc_auc(model.score(filter_split(TRAIN, games)), by=()).first()["roc_auc"]
        assert (
            report[model.kind, "train", "roc_auc"]
            == entry["roc_auc"]
            == pytest.approx(auc)
        )
    assert {kind: list(top) for kind, top in summary["top_features"].items()} == {
        settings.kind: FEATURES for settings in FAST_MODEL_SETTINGS[2:]
    }


def test_selects_numeric_and_boolean_features_except_ids_and_exclusions(table):
    extended_df = table.withColumns(
        {"away_team_id": lit(1), "rested": lit(True), "note": lit("text")}
    )
    assert select_feature_columns(extended_df, exclude=["noise"]) == [
        "signal",
        "helper",
        "flat",
        "rested",
    ]
    assert select_feature_columns(extended_df, features=["rested", "away_team_id"]) == [
        "rested",
        "away_team_id",
    ]
    for options in (
        {"features": ["note"]},
        {"features": [LABEL]},
        {"exclude": ["typo"]},
    ):
        with pytest.raises(ValueError, match="no features named"):
            select_feature_columns(extended_df, **options)


def test_training_job_handles_tiny_dataset(tmp_path, table):
    sample_df = table.filter(col("game_id") < "0008")
    comparison = (
        train_and_select(sample_df, str(tmp_path), candidates=FAST_MODEL_SETTINGS)
        .comparison()
        .collect()
    )
    assert [(row["val_roc_auc"], row["is_best"]) for row in comparison] == [
        (None, True),
        *[(None, False)] * 3,
    ]
