"""Tests for queries with no SQL equivalent, checked on edge-case feeds by exact NumPy solutions or holdout metrics."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from seesaw.cli import main
from seesaw.defaults import LABEL
from seesaw.models.model import Model
from seesaw.operators.context import CONTEXT_FEATURES
from seesaw.operators.matchups import MATCHUP_FEATURES
from seesaw.plans import AS_OF, evaluation, modelling, preparation, quality
from seesaw.sources.schemas import GAME_FEATURES
from seesaw.sources.tables import read_table
from tests.odd_feeds import write_edge_case_feeds
from tests.support import run_sql

TOLERANCE = {"rel": 1e-3}


def impute_and_clip(train, games, features):
    train, games = (
        df[list(features)].astype(float).replace([np.inf, -np.inf], np.nan)
        for df in (train, games)
    )
    means = train.mean().fillna(0)
    q1, q3 = (train.fillna(means).quantile(q) for q in (0.25, 0.75))
    return (
        games.fillna(means)
        .clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1), axis=1)
        .to_numpy()
    )


def fit_reference_logistic(x, labels, x_eval):
    """Fit logistic regression by Newton's method and return its coefficients and probabilities for ``x_eval``."""
    mean = x.mean(axis=0)
    scale = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1)
    x, x_eval = (
        np.c_[(matrix - mean) / scale, np.ones(len(matrix))] for matrix in (x, x_eval)
    )
    y = np.asarray(labels, dtype=float)
    weights = 0.5 / np.where(y == 1, y.mean(), 1 - y.mean())
    penalty = np.diag([1.0] * len(mean) + [0.0])
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(
            (x.T * weights * p * (1 - p)) @ x + penalty,
            x.T @ (weights * (p - y)) + penalty @ beta,
        )
    return beta[:-1], 1 / (1 + np.exp(-x_eval @ beta))


def expected_scores(train, games, features=GAME_FEATURES):
    _, scores = fit_reference_logistic(
        impute_and_clip(train, train, features),
        train[LABEL],
        impute_and_clip(train, games, features),
    )
    return dict(zip(games["game_id"], scores, strict=True))


def reference_time_split(games):
    sorted_games = games.dropna(subset=LABEL).sort_values(["game_date", "game_id"])
    n_train = int(len(sorted_games) * 0.7)
    n_validation = int(len(sorted_games) * 0.15)
    return (
        sorted_games[:n_train],
        sorted_games[n_train : n_train + n_validation],
        sorted_games[n_train + n_validation :],
    )


def reference_roc_auc(labels, scores):
    labels = np.asarray(labels, dtype=bool)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def scores_by_game(rows):
    return {row["game_id"]: row["y_prob"] for row in rows}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    feeds_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_feeds(feeds_dir, seed=3, games=500)
    return str(feeds_dir)


@pytest.fixture(scope="module")
def games(data_dir):
    return pd.read_parquet(f"{data_dir}/game_features.parquet").drop_duplicates(
        "game_id"
    )


def test_logistic_scores_and_coefficients(spark, data_dir, games):
    train, _, _ = reference_time_split(games)
    actual = scores_by_game(modelling.train_logistic(spark, data_dir).collect())
    assert actual == pytest.approx(
        expected_scores(train, games.dropna(subset=LABEL)), **TOLERANCE
    )

    x = impute_and_clip(train, train, GAME_FEATURES)
    coefficients = {
        name: value
        for name, value, _ in modelling.logistic_coefficients(spark, data_dir).collect()
    }
    assert [coefficients[name] for name in GAME_FEATURES] == pytest.approx(
        fit_reference_logistic(x, train[LABEL], x)[0], abs=5e-4
    )


def test_saved_model_scores_played_and_unplayed_games(spark, data_dir, games):
    actual = scores_by_game(modelling.score_with_saved_model(spark, data_dir).collect())
    assert actual == pytest.approx(
        expected_scores(reference_time_split(games)[0], games), **TOLERANCE
    )


def test_each_split_is_evaluated(spark, data_dir, games):
    actual = {
        (row["model"], row["split"]): row
        for row in modelling.evaluate_splits(spark, data_dir).collect()
    }
    bayes_scores = scores_by_game(run_sql("train_naive_bayes", data_dir).to_pylist())
    for model, scores in (
        ("logistic", expected_scores(reference_time_split(games)[0], games)),
        ("naive_bayes", bayes_scores),
    ):
        for split, split_games in zip(
            ("train", "validation", "test"), reference_time_split(games), strict=True
        ):
            probabilities = split_games["game_id"].map(scores).to_numpy()
            result = actual[model, split]
            assert (result["games"], result["tp"] + result["fn"]) == (
                len(split_games),
                split_games[LABEL].sum(),
            )
            assert result["roc_auc"] == pytest.approx(
                reference_roc_auc(split_games[LABEL], probabilities), **TOLERANCE
            )


def test_cross_validation_excludes_holdout_fold_from_training(spark, data_dir, games):
    train = reference_time_split(games)[0].merge(
        preparation.stratified_folds(spark, data_dir).toPandas()
    )
    x = impute_and_clip(train, train, GAME_FEATURES)
    y = train["y_true"].to_numpy()
    holdout_masks = [(train["fold"] == fold).to_numpy() for fold in range(5)]
    aucs = [
        reference_roc_auc(
            y[mask], fit_reference_logistic(x[~mask], y[~mask], x[mask])[1]
        )
        for mask in holdout_masks
    ]
    actual = {
        tuple(row)[:2]: tuple(row)[2:]
        for row in modelling.cross_validate(spark, data_dir).collect()
    }
    assert len(actual) == 10
    assert actual["logistic", "roc_auc"] == pytest.approx(
        (len(train), *aucs, np.mean(aucs), np.std(aucs)), abs=1e-3
    )


def test_monthly_retraining_uses_only_earlier_games(spark, data_dir, games):
    predictions = modelling.retrain_monthly(spark, data_dir).collect()
    for month in pd.date_range("2023-10-01", "2024-03-01", freq="MS").date:
        train = games[games["game_date"] < month].dropna(subset=LABEL)
        month_predictions = [row for row in predictions if row["model_month"] == month]
        month_games = games[
            [game_date.replace(day=1) == month for game_date in games["game_date"]]
        ]
        assert scores_by_game(month_predictions) == pytest.approx(
            expected_scores(train, month_games), **TOLERANCE
        )
        assert {row["train_rows"] for row in month_predictions} <= {len(train)}


def test_backtest_bets_on_test_split(spark, data_dir):
    train, _, test = reference_time_split(
        run_sql("build_training_table", data_dir).to_pandas()
    )
    bets = modelling.backtest_from_feeds(spark, data_dir).collect()
    assert scores_by_game(bets) == pytest.approx(
        expected_scores(train, test, MATCHUP_FEATURES), **TOLERANCE
    )
    for row in bets:
        assert row["profit"] == pytest.approx(
            (row["y_prob"] > 0.6) * (10000 / 110 if row["y_true"] else -100)
        )


def test_stale_form_impact_measures_prediction_shift(spark, data_dir):
    train, _, test = reference_time_split(
        run_sql("build_training_table", data_dir).to_pandas()
    )
    fresh_scores = np.array(
        list(expected_scores(train, test, MATCHUP_FEATURES).values())
    )
    delayed_feed_sql = "SELECT * REPLACE (game_date + 7 AS game_date) FROM landed"
    stale_features = test[["game_id"]].merge(
        run_sql("matchup_features", data_dir, team_games=delayed_feed_sql).to_pandas()
    )
    stale_scores = np.array(
        list(expected_scores(train, stale_features, MATCHUP_FEATURES).values())
    )

    impact_by_delay = {
        row["delay_days"]: row
        for row in modelling.stale_form_impact(spark, data_dir).collect()
    }
    for delay, scores in ((0, fresh_scores), (7, stale_scores)):
        expected = [
            len(test),
            reference_roc_auc(test[LABEL], scores),
            np.abs(scores - fresh_scores).mean(),
        ]
        actual = [
            impact_by_delay[delay][name]
            for name in ("games", "roc_auc", "mean_prob_shift")
        ]
        assert actual == pytest.approx(expected, **TOLERANCE)


def test_next_day_predictions_use_matchup_features(spark, data_dir):
    training_table, matchups, schedule = (
        run_sql(name, data_dir).to_pandas()
        for name in ("build_training_table", "matchup_features", "games_on_day")
    )
    next_day_games = matchups[
        matchups["game_id"].isin(
            schedule[schedule["relative_day"] == "tomorrow"]["game_id"]
        )
    ]
    expected = expected_scores(
        training_table[training_table["game_date"] <= AS_OF],
        next_day_games,
        MATCHUP_FEATURES,
    )
    assert expected
    assert scores_by_game(
        modelling.predict_next_day(spark, data_dir).collect()
    ) == pytest.approx(expected, **TOLERANCE)


def test_approximate_roc_auc_and_quartiles_match_exact_values(spark, data_dir):
    exact = sorted(
        tuple(row.values()) for row in run_sql("roc_auc", data_dir).to_pylist()
    )
    approximate = sorted(
        map(tuple, evaluation.approx_roc_auc(spark, data_dir).collect())
    )
    assert approximate == [pytest.approx(row, abs=0.002) for row in exact]

    features = pd.read_parquet(f"{data_dir}/game_features.parquet")
    for profile in quality.approx_outlier_fences(spark, data_dir).collect():
        values = features[profile["feature"]].astype(float).loc[np.isfinite]
        is_outlier = ~values.between(profile["lower_bound"], profile["upper_bound"])
        quartiles = np.quantile(values, [0.25, 0.5, 0.75], method="inverted_cdf")
        assert (*profile[1:5], profile["n_outliers"]) == (
            len(values),
            *quartiles,
            is_outlier.sum(),
        )


@pytest.fixture(scope="module")
def tree_results(spark, data_dir):
    """Return the tree model query results. Queries run concurrently because their many small jobs overlap well."""
    default_queries = (
        "train_random_forest",
        "train_boosted_trees",
        "tree_importances",
        "select_by_importance",
    )
    options = dict.fromkeys(
        (*default_queries, "explain_predictions", "train_and_select_model"), {}
    )
    options |= dict.fromkeys(("compare_named_models", "boosting_validation_curve"), {})
    options |= {"tune_random_forest": {"trials": 4}, "training_report": {}}

    def run_query(name):
        return getattr(modelling, name)(spark, data_dir, **options[name]).toPandas()

    with ThreadPoolExecutor(len(options)) as pool:
        return dict(zip(options, pool.map(run_query, options), strict=True))


@pytest.mark.parametrize("kind", ["random_forest", "boosted_trees"])
def test_tree_holdout_roc_auc_is_comparable_to_logistic_reference(
    tree_results, games, kind
):
    predictions = tree_results[f"train_{kind}"]
    holdout = predictions[predictions["split"] != "train"]
    validation = predictions[predictions["split"] == "validation"]
    logistic_scores = (
        holdout["game_id"]
        .map(expected_scores(reference_time_split(games)[0], games))
        .to_numpy()
    )
    assert (
        reference_roc_auc(holdout["y_true"], holdout["y_prob"].to_numpy())
        > reference_roc_auc(holdout["y_true"], logistic_scores) - 0.15
    )

    selection_results = tree_results["train_and_select_model"].set_index("model")
    assert selection_results["val_roc_auc"][kind] == pytest.approx(
        reference_roc_auc(validation["y_true"], validation["y_prob"].to_numpy())
    )


def test_named_model_comparison_matches_standalone_training(tree_results):
    leaderboard = tree_results["compare_named_models"]
    forest_predictions = tree_results["train_random_forest"]
    forest_predictions = forest_predictions[forest_predictions["split"] == "validation"]
    selection_results = tree_results["train_and_select_model"]
    assert leaderboard["trees"].tolist() == [0, 100, 50, 1] and set(
        leaderboard["games"]
    ) == {len(forest_predictions)}
    expected = [
        selection_results["val_roc_auc"][0],
        reference_roc_auc(
            forest_predictions["y_true"], forest_predictions["y_prob"].to_numpy()
        ),
    ]
    assert leaderboard["roc_auc"][:2].tolist() == pytest.approx(expected)


def test_validation_curve_final_round_matches_boosted_model(tree_results):
    curve = tree_results["boosting_validation_curve"]
    predictions = tree_results["train_boosted_trees"]
    losses = (
        (
            -np.log(
                predictions["y_prob"].where(
                    predictions["y_true"], 1 - predictions["y_prob"]
                )
            )
        )
        .groupby(predictions["split"])
        .mean()
    )
    validation = predictions[predictions["split"] == "validation"]
    final_round = curve.iloc[-1]
    assert (
        curve["boosting_round"].tolist() == list(range(1, 101))
        and curve["is_best"].sum() == 1
    )
    expected = (
        losses["train"],
        losses["validation"],
        reference_roc_auc(validation["y_true"], validation["y_prob"].to_numpy()),
    )
    assert (
        final_round["train_log_loss"],
        final_round["val_log_loss"],
        final_round["val_roc_auc"],
    ) == pytest.approx(expected)


def test_random_forest_tuning_selects_best_trial_above_auc_threshold(tree_results):
    trials = tree_results["tune_random_forest"]
    assert (
        trials[trials["is_best"]]["cv_roc_auc"].item()
        == trials["cv_roc_auc"].max()
        > 0.7
    )


def test_training_report_includes_form_and_context_features_but_not_ids(
    tree_results, data_dir
):
    report = tree_results["training_report"]
    importances = report[report["section"] == "importance"].pivot(
        index="name", columns="model", values="value"
    )
    assert (
        set(importances.index) == {*MATCHUP_FEATURES, *CONTEXT_FEATURES}
        and len(report) == 4 * 15 + 3 * 31
    )
    assert importances[
        ["random_forest", "boosted_trees"]
    ].sum().tolist() == pytest.approx([1, 1])

    aucs = report[report["name"] == "roc_auc"].pivot(
        index="model", columns="section", values="value"
    )
    (best_model,) = set(report[report["is_best"]]["model"])
    assert aucs["validation"][best_model] == aucs["validation"].max() and list(
        aucs["test"].dropna().index
    ) == [best_model]
    split_sizes = report.groupby("section")["games"].first().drop("importance")
    assert split_sizes.sum() == run_sql("build_training_table", data_dir).num_rows


def test_importance_is_highest_for_signal_feature_and_zero_for_constants(tree_results):
    importances = tree_results["tree_importances"].pivot(
        index="feature", columns="model", values="importance"
    )
    feature_selection = tree_results["select_by_importance"].set_index("feature")
    explanations = tree_results["explain_predictions"]
    importances["shapley"] = (
        explanations["contribution"].abs().groupby(explanations["feature"]).mean()
    )
    assert set(importances.idxmax()) == {"swing_index"}
    assert not importances.loc[["total_line", "period_minutes"]].any(axis=None)
    assert feature_selection["importance"].to_dict() == pytest.approx(
        importances["random_forest"].to_dict()
    )
    assert feature_selection["kept"].equals(feature_selection["importance"] > 0.05)

    joined = explanations.merge(tree_results["train_boosted_trees"], on="game_id")
    assert joined["y_prob_x"].to_numpy() == pytest.approx(joined["y_prob_y"].to_numpy())


def test_cli_runs_end_to_end_from_feeds_to_predictions(spark, data_dir, tmp_path):
    table_dir, run_dir, output_dir = (
        str(tmp_path / name) for name in ("table", "run", "predictions")
    )
    predict_command = [
        "predict",
        "--data",
        data_dir,
        "--model",
        f"{run_dir}/model",
        "--output",
        output_dir,
        "--no-update",
        "--as-of",
    ]
    with pytest.raises(FileNotFoundError):
        main([*predict_command, "2024-03-15"])
    main(["training-table", "--data", data_dir, "--output", table_dir])
    main(
        [
            "train",
            "--table",
            table_dir,
            "--output",
            run_dir,
            "--families",
            "baseline",
            "--exclude",
            "pace_diff",
        ]
    )
    assert set(MATCHUP_FEATURES) - set(
        Model.load(spark, f"{run_dir}/model").preprocessor.features
    ) == {"pace_diff"}
    main([*predict_command, "2024-08-01"])
    assert not Path(output_dir).exists()
    main([*predict_command, "2024-03-15"])
    (csv_path,) = Path(output_dir).glob("*/part=2024-03-16/*.csv")
    assert csv_path.read_text().startswith(
        "game_id,game_date,home_team_id,away_team_id,y_prob,y_pred\n0"
    )
    assert (
        read_table(spark, output_dir).where("y_prob between 0 and 1").count()
        == len(csv_path.read_text().splitlines()) - 1
    )
