"""Rank models using evaluation results with one row per model and split.

Models are compared on the validation split only. Ties are broken by ascending ``seniority``, then model name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, min_by, row_number, struct, when

from seesaw.operators.metrics import (
    HEADLINE_METRICS,
    evaluate,
    join_ground_truth,
    score_sequences,
)
from seesaw.operators.splits import TEST, VALIDATION, filter_split


def evaluate_log(
    prediction_log: DataFrame, game_features: DataFrame, *splits: str
) -> DataFrame:
    """Evaluate the logged models on ``splits``. ``seniority`` is a model's earliest ``scored_at`` across all splits."""
    predictions = prediction_log.filter(col("split").isin(*splits))
    first_scored_df = prediction_log.groupBy("model").agg(
        F.min("scored_at").alias("seniority")
    )
    return evaluate(
        join_ground_truth(predictions, game_features),
        order=score_sequences(predictions),
    ).join(first_scored_df, "model")


def leaderboard(evaluations: DataFrame) -> DataFrame:
    """Return each model's validation metrics and its ranks by accuracy and ROC AUC."""
    ranks = {
        name: row_number().over(
            Window.partitionBy("split").orderBy(
                desc_nulls_last(metric), "seniority", "model"
            )
        )
        for name, metric in (("accuracy_rank", "accuracy"), ("auc_rank", "roc_auc"))
    }
    return (
        filter_split(VALIDATION, evaluations)
        .withColumns(ranks)
        .select("model", *HEADLINE_METRICS, *ranks)
    )


def best_per_metric(evaluations: DataFrame) -> DataFrame:
    """Return the best model on the validation split for each metric, with its validation and test scores."""
    scores = (
        evaluations.unpivot(
            ["model", "seniority", "split"], list(HEADLINE_METRICS), "metric", "score"
        )
        .groupBy("metric", "model", "seniority")
        .agg(
            *(
                F.max(when(col("split") == split, col("score"))).alias(f"{split}_score")
                for split in (VALIDATION, TEST)
            )
        )
        .filter(col("validation_score").isNotNull())
    )
    best_model = min_by(
        struct("model", "validation_score", "test_score"),
        struct(-col("validation_score"), "seniority", "model"),
    )
    return (
        scores.groupBy("metric")
        .agg(best_model.alias("winner"))
        .select("metric", "winner.*")
    )


def select_best_cutoffs(sweep: DataFrame) -> DataFrame:
    """Select each model's best validation cutoff from a ``threshold_sweep``, with test accuracy at it and at 50%."""
    best_cutoffs = filter_split(VALIDATION, sweep).filter("is_best")
    best_cutoffs = best_cutoffs.select(
        "model",
        col("cutoff_pct").alias("chosen"),
        col("accuracy").alias("validation_accuracy"),
    )
    cutoff = col("cutoff_pct")
    accuracy = col("accuracy")
    tuned_accuracy = F.max(when(cutoff == col("chosen"), accuracy))
    default_accuracy = F.max(when(cutoff == 50, accuracy))
    return (
        best_cutoffs.join(filter_split(TEST, sweep), "model", "left")
        .groupBy(*best_cutoffs.columns)
        .agg(
            tuned_accuracy.alias("test_accuracy"),
            default_accuracy.alias("test_accuracy_at_half"),
        )
        .withColumnRenamed("chosen", "cutoff_pct")
    )
