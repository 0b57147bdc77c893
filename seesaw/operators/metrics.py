"""Evaluation metrics for rows with a label ``y_true``, a predicted class ``y_pred`` and a probability ``y_prob``.

Every metric groups by the columns in ``by``, so one pass covers any number of models, splits or folds. True is the
positive class. Probabilities outside [0, 1] and null classes are ignored.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    floor,
    inline,
    least,
    lit,
    log,
    percentile_approx,
    posexplode,
    row_number,
    struct,
    try_divide,
    when,
)

from seesaw.defaults import LABEL
from seesaw.functions.numeric import indicator, ratio_or_zero
from seesaw.operators.cuts import CHUNK
from seesaw.operators.sequences import Sequences

MODEL_SPLIT = ("model", "split")
HEADLINE_METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")
CUTOFF_PERCENTS = tuple(range(5, 100, 5))
CALIBRATION_BINS = 10

# Number of quantiles per class in ``approximate_roc_auc``, and the accuracy of the sketch that computes them.
SKETCH_POINTS = 1_000
SKETCH_ACCURACY = 2_000


def get_ground_truth(game_features: DataFrame, *columns: str) -> DataFrame:
    """Return the deduplicated ``game_id``, ``y_true`` and ``columns`` of the labelled games."""
    labelled_games = game_features.filter(col(LABEL).isNotNull())
    return labelled_games.select(
        "game_id", col(LABEL).alias("y_true"), *columns
    ).distinct()


def join_ground_truth(
    prediction_log: DataFrame, game_features: DataFrame, *columns: str
) -> DataFrame:
    """Deduplicate logged predictions and inner join them to their game's label, as ``y_true``, and ``columns``."""
    predictions = prediction_log.select(
        "game_id", *MODEL_SPLIT, "y_pred", "y_prob"
    ).distinct()
    return predictions.join(get_ground_truth(game_features, *columns), "game_id")


def valid_probability() -> Column:
    """Return ``y_prob`` if it is in [0, 1], otherwise null."""
    return when(col("y_prob").between(0, 1), col("y_prob"))


def _confusion_counts() -> list[Column]:
    y_true, y_pred = col("y_true"), col("y_pred")
    cells = {
        "tn": ~y_true & ~y_pred,
        "fp": ~y_true & y_pred,
        "fn": y_true & ~y_pred,
        "tp": y_true & y_pred,
    }
    return [count_if(condition).alias(name) for name, condition in cells.items()]


def _class_scores(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def _confusion_scores() -> dict[str, Column]:
    tn, fp, fn, tp = map(col, ("tn", "fp", "fn", "tp"))
    return {
        "accuracy": ratio_or_zero(tp + tn, tn + fp + fn + tp),
        **_class_scores(tp, fp, fn),
        "specificity": ratio_or_zero(tn, tn + fp),
    }


def confusion_matrix(
    predictions: DataFrame, by: Sequence[str] = MODEL_SPLIT
) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` for each group with at least one non-null ``y_pred``."""
    return (
        predictions.filter(col("y_pred").isNotNull())
        .groupBy(*by)
        .agg(*_confusion_counts())
    )


def classification_metrics(
    predictions: DataFrame, by: Sequence[str] = MODEL_SPLIT
) -> DataFrame:
    """Return the confusion matrix with accuracy, precision, recall, F1 and specificity. Division by zero yields 0."""
    return confusion_matrix(predictions, by).withColumns(_confusion_scores())


def classification_report(
    predictions: DataFrame, by: Sequence[str] = MODEL_SPLIT
) -> DataFrame:
    """Return precision, recall, F1 and support per class, with their macro and support-weighted averages."""
    tn, fp, fn, tp = map(col, ("tn", "fp", "fn", "tp"))
    negatives = tn + fp
    positives = tp + fn
    total = tn + fp + fn + tp
    neg_scores = _class_scores(tn, fn, fp)
    pos_scores = _class_scores(tp, fp, fn)
    report_rows = {
        "false": (neg_scores, negatives),
        "true": (pos_scores, positives),
        "macro avg": (
            {name: (neg_scores[name] + pos_scores[name]) / 2 for name in pos_scores},
            total,
        ),
        "weighted avg": (
            {
                name: (neg_scores[name] * negatives + pos_scores[name] * positives)
                / total
                for name in pos_scores
            },
            total,
        ),
    }
    row_structs = (
        struct(
            lit(row_name).alias("report_row"),
            *(score.alias(name) for name, score in scores.items()),
            support.alias("support"),
        )
        for row_name, (scores, support) in report_rows.items()
    )
    return confusion_matrix(predictions, by).select(*by, inline(array(*row_structs)))


def _scored_class_counts() -> list[Column]:
    has_score = valid_probability().isNotNull()
    y_true = col("y_true")
    return [
        count_if(has_score & y_true).alias("positives"),
        count_if(has_score & ~y_true).alias("negatives"),
    ]


def score_sequences(
    predictions: DataFrame, by: Sequence[str] = MODEL_SPLIT
) -> Sequences:
    """Return one sequence per group, by ascending probability. Needs no labels, so it accepts the raw prediction log."""
    return Sequences.of(
        predictions.withColumn("_score", _sortable_score()), by, ["_score"]
    )


def _sortable_score() -> Column:
    return coalesce(valid_probability(), lit(-1.0))


def roc_auc(
    predictions: DataFrame,
    by: Sequence[str] = MODEL_SPLIT,
    order: Sequences | None = None,
) -> DataFrame:
    """Compute exact ROC AUC: the fraction of positive-negative pairs ranked correctly, with ties counting as half.

    The result is null if there are no pairs. Pairs are counted from the class counts at each distinct probability and
    never materialized. To scan ``predictions`` only once, pass as ``order`` the ``score_sequences`` of a cheaper table
    with the same probabilities.
    """
    counts_by_score = predictions.groupBy(*by, _sortable_score().alias("_score")).agg(
        *_scored_class_counts()
    )
    return _compute_auc(counts_by_score, order or score_sequences(predictions, by))


def _compute_auc(counts_by_score: DataFrame, order: Sequences) -> DataFrame:
    """Compute AUC by counting concordant pairs within each chunk of the score range, then against lower chunks."""
    positives = col("positives").cast("double")
    negatives = col("negatives")
    running_window = order.within_chunk.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = [F.sum(name).alias(name) for name in ("positives", "negatives", "won")]
    lower_chunk_negatives = coalesce(
        F.sum(negatives).over(order.earlier_chunks), lit(0)
    )
    return (
        order.chunked(counts_by_score)
        .withColumn(
            "won", positives * (F.sum(negatives).over(running_window) - negatives / 2)
        )
        .groupBy(*order.keys, CHUNK)
        .agg(*totals)
        .withColumn("won", col("won") + positives * lower_chunk_negatives)
        .groupBy(*order.keys)
        .agg(*totals)
        .select(
            *order.keys,
            "positives",
            "negatives",
            try_divide("won", positives * negatives).alias("roc_auc"),
        )
    )


def approximate_roc_auc(
    predictions: DataFrame, by: Sequence[str] = MODEL_SPLIT
) -> DataFrame:
    """Approximate ``roc_auc`` in a single pass that shuffles only quantile sketches.

    Each class is represented by evenly spaced quantiles of its probabilities. The error in its CDF is at most
    ``1 / (2 * SKETCH_POINTS) + 1 / SKETCH_ACCURACY`` and the error in the AUC at most twice that, 0.002, no matter how
    tightly the probabilities are clustered.
    """
    percentiles = expr(
        f"array({', '.join(f'{(point + 0.5) / SKETCH_POINTS}D' for point in range(SKETCH_POINTS))})"
    )
    keys = [*by, "_positives", "_negatives"]
    sketches = predictions.groupBy(*by).agg(
        *_scored_class_counts(),
        array(
            *(
                percentile_approx(
                    when(col("y_true") == label, valid_probability()),
                    percentiles,
                    SKETCH_ACCURACY,
                )
                for label in (False, True)
            )
        ).alias("classes"),
    )
    quantiles = (
        sketches.withColumnsRenamed(
            {"positives": "_positives", "negatives": "_negatives"}
        )
        .select(*keys, posexplode("classes").alias("class", "points"))
        .select(
            *keys,
            (col("class") == 1).alias("y_true"),
            explode_outer("points").alias("y_prob"),
        )
    )
    aucs = roc_auc(quantiles, keys, Sequences(tuple(keys), ("_score",)))
    return aucs.select(
        *by,
        col("_positives").alias("positives"),
        col("_negatives").alias("negatives"),
        "roc_auc",
    )


def _log_loss() -> Column:
    probability = valid_probability()
    y_true = col("y_true")
    epsilon = sys.float_info.epsilon
    likelihood = when(y_true, probability).otherwise(1 - probability)
    clipped = (
        when(likelihood < epsilon, epsilon)
        .when(likelihood > 1 - epsilon, 1 - epsilon)
        .otherwise(likelihood)
    )
    scored_label = when(probability.isNotNull(), y_true)
    return when(F.min(scored_label) != F.max(scored_label), avg(-log(clipped))).alias(
        "log_loss"
    )


def log_loss(predictions: DataFrame, by: Sequence[str] = MODEL_SPLIT) -> DataFrame:
    """Compute the mean negative log-likelihood, clipping probabilities of 0 and 1. Null unless both classes occur."""
    return predictions.groupBy(*by).agg(
        count(valid_probability()).alias("scored"), _log_loss()
    )


def evaluate(
    predictions: DataFrame,
    by: Sequence[str] = MODEL_SPLIT,
    order: Sequences | None = None,
) -> DataFrame:
    """Return each group's size, confusion matrix, classification metrics, log loss and ROC AUC; null where undefined."""
    aggregates = predictions.groupBy(*by).agg(
        count("*").alias("games"),
        count_if("y_true").alias("positives"),
        *_confusion_counts(),
        _log_loss(),
    )
    has_predictions = col("tn") + col("fp") + col("fn") + col("tp") > 0
    metrics = aggregates.withColumns(
        {
            name: when(has_predictions, score)
            for name, score in _confusion_scores().items()
        }
    )
    aucs = roc_auc(predictions, by, order).select(*by, "roc_auc")
    return (
        metrics.join(aucs, list(by), "left")
        if by
        else metrics.withColumn("roc_auc", aucs.scalar())
    )


def threshold_sweep(
    predictions: DataFrame,
    by: Sequence[str] = MODEL_SPLIT,
    cutoff_percents: Sequence[int] = CUTOFF_PERCENTS,
) -> DataFrame:
    """Compute classification metrics at each cutoff, predicting true for probabilities above it.

    ``is_best`` marks the most accurate cutoff, the lowest one on a tie. Rows are pre-aggregated by the number of
    cutoffs they exceed, so only those counts are exploded per cutoff.
    """
    cutoffs = sorted(set(cutoff_percents))
    cutoffs_exceeded = sum(
        indicator(col("y_prob") > cutoff / 100) for cutoff in cutoffs
    )
    is_above_cutoff = col("cleared") > col("cutoff_no")
    cells = {
        "tn": (~is_above_cutoff, "negatives"),
        "fp": (is_above_cutoff, "negatives"),
        "fn": (~is_above_cutoff, "positives"),
        "tp": (is_above_cutoff, "positives"),
    }
    rank_window = Window.partitionBy(*by).orderBy(
        (col("tp") + col("tn")).desc(), "cutoff_pct"
    )
    return (
        predictions.filter(valid_probability().isNotNull())
        .groupBy(*by, cutoffs_exceeded.alias("cleared"))
        .agg(*_scored_class_counts())
        .select("*", posexplode(lit(cutoffs)).alias("cutoff_no", "cutoff_pct"))
        .groupBy(*by, "cutoff_pct")
        .agg(
            *(
                F.sum(indicator(condition) * col(count_col)).alias(name)
                for name, (condition, count_col) in cells.items()
            )
        )
        .withColumns(_confusion_scores())
        .withColumns(
            {
                "predicted_true": col("tp") + col("fp"),
                "is_best": row_number().over(rank_window) == 1,
            }
        )
        .select(
            *by,
            "cutoff_pct",
            "predicted_true",
            "accuracy",
            "precision",
            "recall",
            "f1",
            "is_best",
        )
    )


def calibration(
    predictions: DataFrame,
    by: Sequence[str] = MODEL_SPLIT,
    bins: int = CALIBRATION_BINS,
) -> DataFrame:
    """Return the mean predicted probability and the observed positive rate for each non-empty equal-width bin."""
    bin_index = least(floor(col("y_prob") * bins), lit(bins - 1)).cast("int")
    return (
        predictions.filter(valid_probability().isNotNull())
        .groupBy(*by, bin_index.alias("bin"))
        .agg(
            count("*").alias("games"),
            avg("y_prob").alias("mean_prob"),
            avg(indicator(col("y_true"))).alias("observed_rate"),
        )
    )
