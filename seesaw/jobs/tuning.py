"""Hyperparameter tuning for tree models: run random search or successive halving, then test and save the best model."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame

from seesaw.defaults import FOLDS, LABEL, SPLIT_RATIOS
from seesaw.models.boosting import (
    HalvingResult,
    HalvingStage,
    race,
    round_budget,
    default_stages,
)
from seesaw.models.progress import Progress
from seesaw.models.search import TRIALS, Search, random_search
from seesaw.models.settings import Boosting, Forest
from seesaw.models.training import TrainingSet, evaluate_models
from seesaw.operators.splits import split_by_time
from seesaw.sources.tables import CommitLog, overwrite_table

log = logging.getLogger(__name__)


def run_random_search(
    df: DataFrame,
    features: Sequence[str],
    output_dir: str,
    model_family: type[Forest | Boosting],
    num_trials: int = TRIALS,
    num_folds: int = FOLDS,
    max_fits: int | None = None,
    share_leaf_sizes: bool = True,
    label_col: str = LABEL,
    split_ratios: Sequence[float] = SPLIT_RATIOS,
) -> Search:
    """Cross-validate random hyperparameters on the train split and refit the best. Later splits are for evaluation only.

    Writes the best ``model``, the ``trials`` and ``fold_scores`` tables, and a JSON ``summary``. Each completed fit is
    checkpointed in ``fits``, so an interrupted run loses only the fits in progress. A run that needs more than
    ``max_fits`` new fits stops at that limit and raises ``SearchPaused``, leaving any previously saved model in place.
    """
    spark = df.sparkSession
    games_df = split_by_time(df, split_ratios, label_col)
    progress = Progress(f"{output_dir}/fits", max_fits)
    result = random_search(
        TrainingSet.of_splits(games_df, features),
        model_family,
        num_trials,
        num_folds,
        share_leaf_sizes,
        progress,
    )
    result = replace(result, best=evaluate_models([result.best], games_df)[0])

    result.best.save(spark, f"{output_dir}/model")
    overwrite_table(result.trials, f"{output_dir}/trials")
    overwrite_table(result.fold_scores, f"{output_dir}/fold_scores")
    summary = {
        "best_parameters": asdict(result.best.settings),
        "best_model_metrics": result.best.metrics,
    }
    CommitLog(spark, f"{output_dir}/summary").add(
        {"kind": model_family.kind, "trials": num_trials, "folds": num_folds} | summary
    )
    return result


def run_successive_halving(
    df: DataFrame,
    features: Sequence[str],
    output_dir: str,
    stages: Sequence[HalvingStage] = default_stages(),
    label_col: str = LABEL,
    split_ratios: Sequence[float] = SPLIT_RATIOS,
) -> HalvingResult:
    """Fit candidates on the train split and rank them on validation. The test split only evaluates the best model.

    Writes the best ``model``, the per-stage results in ``heats``, and a JSON ``summary`` with the boosting rounds
    budgeted and used. The summary also includes the best model's validation loss after each round, which shows whether
    fewer rounds would have been enough.
    """
    spark = df.sparkSession
    budget = round_budget(stages)
    log.info(
        "racing %d settings in at most %d boosting rounds", stages[0].settings, budget
    )
    games_df = split_by_time(df, split_ratios, label_col)
    training_set = TrainingSet.of_splits(games_df, features)
    result = race(training_set, stages)
    result = replace(result, best=evaluate_models([result.best], games_df)[0])

    result.best.save(spark, f"{output_dir}/model")
    overwrite_table(result.table(spark), f"{output_dir}/heats")
    # MLlib's logistic loss is twice the log loss.
    val_losses = [
        loss / 2
        for loss in result.best.classifier.evaluateEachIteration(
            training_set.validation_examples
        )
    ]
    summary = {
        "stages": [asdict(stage) for stage in stages],
        "budget_rounds": budget,
        "rounds_spent": result.rounds_spent,
        "best_trial": result.winner.trial,
        "best_parameters": asdict(result.best.settings),
        "best_model_metrics": result.best.metrics,
        "val_log_loss_by_round": val_losses,
    }
    CommitLog(spark, f"{output_dir}/summary").add(summary)
    log.info(
        "trial %d won after %d of %d rounds",
        result.winner.trial,
        result.rounds_spent,
        budget,
    )
    return result
