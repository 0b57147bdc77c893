"""Tests for classification metrics and betting backtests."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rand, when

from seesaw.operators import betting, metrics
from seesaw.workspace import create_small_table


def make_predictions(spark, y_true, y_pred, y_prob):
    records = zip(map(bool, y_true), map(bool, y_pred), y_prob, strict=True)
    return create_small_table(
        spark, records, "y_true boolean, y_pred boolean, y_prob double"
    )


def test_metrics_match_expected_values(spark):
    metrics_df = metrics.evaluate(
        make_predictions(
            spark, [0, 1, 1, 0, 1], [0, 1, 0, 0, 1], [0.2, 0.8, 0.4, 0.1, 0.9]
        ),
        by=(),
    )
    counts = {"games": 5, "positives": 3, "tn": 2, "fp": 0, "fn": 1, "tp": 2}
    scores = {
        "accuracy": 0.8,
        "precision": 1,
        "recall": 2 / 3,
        "f1": 0.8,
        "specificity": 1,
        "roc_auc": 1,
    }
    assert metrics_df.first().asDict() == pytest.approx(
        counts | scores | {"log_loss": 0.31466}
    )


def test_single_class_returns_counts_with_null_roc_auc_and_log_loss(spark):
    actual = metrics.evaluate(
        make_predictions(spark, [0, 0], [0, 0], [0.0, 1.0]), by=()
    ).first()
    assert [
        actual[name] for name in ("tn", "tp", "precision", "roc_auc", "log_loss")
    ] == [2, 0, 0, None, None]


@pytest.mark.usefixtures("any_chunking")
def test_roc_auc_matches_pairwise_reference(spark):
    rng = np.random.default_rng(4)
    y_true = rng.random(200) < 0.4
    scores = np.round((rng.random(200) + y_true * 0.3) / 1.3, 1)
    concordance = (np.sign(scores[y_true][:, None] - scores[~y_true]) + 1) / 2
    actual = metrics.roc_auc(
        make_predictions(spark, [*y_true, 1, 0], [0] * 202, [*scores, np.nan, 1.5]),
        by=(),
    ).first()
    assert tuple(actual) == pytest.approx(
        (y_true.sum(), (~y_true).sum(), concordance.mean()), rel=1e-12
    )


def test_approximate_roc_auc_is_accurate_across_score_distributions(spark):
    games_df = spark.range(0, 40_000, numPartitions=4).withColumns(
        {"y_true": rand(1) < 0.3, "noise": rand(9)}
    )
    score = (col("noise") + col("y_true").cast("int") * 0.4) / 1.4
    scores_by_model = {
        "spread": score,
        "packed": 0.5 + score * 1e-9,
        "tied": F.round(score),
        "rare": when(col("id") < 12, score),
        "silent": lit(None).cast("double"),
    }
    scored_df = games_df.withColumns(scores_by_model).unpivot(
        "y_true", list(scores_by_model), "model", "y_prob"
    )
    exact = sorted(metrics.roc_auc(scored_df, ["model"]).collect())
    approximate = sorted(metrics.approximate_roc_auc(scored_df, ["model"]).collect())
    assert list(map(tuple, approximate)) == [
        pytest.approx(tuple(row), abs=0.002) for row in exact
    ]


@pytest.mark.parametrize(
    ("wager", "expected"),
    [
        (betting.Wager(), (3, 3, 0, 300, 272.727273, 90.909091, 100)),
        (betting.Wager(confidence=0.4, odds=150, stake=10), (5, 4, 1, 50, 50, 100, 80)),
        (betting.Wager(confidence=0.9), (0, 0, 0, 0, 0, 0, 0)),
    ],
)
def test_backtest(spark, wager, expected):
    predictions_df = make_predictions(
        spark, [1, 0, 1, 1, 0], [1, 0, 1, 0, 0], [0.8, 0.7, 0.9, 0.5, 0.6]
    )
    assert tuple(betting.backtest(predictions_df, (), wager).first()) == pytest.approx(
        expected
    )
    assert betting.with_bets(predictions_df, wager).agg(F.sum("profit")).first()[
        0
    ] == pytest.approx(expected[4])
