"""Per-round validation curves and successive halving hyperparameter search for boosted models.

The search follows Jamieson and Talwalkar, "Non-stochastic Best Arm Identification and Hyperparameter Optimization"
(2016). The budgeted resource is boosting rounds rather than rows, so every model trains on the full training set.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, posexplode

from seesaw.models.model import Model, positive_probability
from seesaw.models.nested import score_boosting_rounds
from seesaw.models.search import (
    CONCURRENT_FITS,
    TRIALS,
    draw_settings,
    drawn_fields,
    drawn_values,
)
from seesaw.models.settings import Boosting
from seesaw.models.training import TrainingSet, require_both_classes
from seesaw.operators.metrics import log_loss, roc_auc
from seesaw.operators.splits import TEST, TRAIN, VALIDATION, filter_split
from seesaw.workspace import materialize, scratch_scope, create_small_table

CURVE_SCHEMA = (
    "boosting_round int, train_rows bigint, validation_rows bigint, train_log_loss double, val_log_loss double, "
    "val_roc_auc double, is_best boolean"
)
HALVING_SCHEMA = (
    f"stage int, trial int, {drawn_fields(Boosting)}, rounds_used int, val_roc_auc double, is_best boolean, "
    "test_roc_auc double"
)
_CLASSIFIER_OUTPUTS = ("rawPrediction", "probability", "prediction")


@scratch_scope()
def validation_curve(model: Model, games: DataFrame) -> DataFrame:
    """Evaluate a boosted model after each round on the train and validation splits of ``games``.

    ``is_best`` marks the earliest round with the lowest validation loss. The model is not refitted, and losses are
    unweighted. Only the validation scores are shuffled, to compute the exact ROC AUC.
    """
    if not isinstance(model.settings, Boosting):
        raise ValueError(f"only boosted trees have rounds, unlike {model.kind}")
    require_both_classes(filter_split(VALIDATION, games), VALIDATION)
    round_scores_df = score_boosting_rounds(
        model.classifier, model.vectors(games, "split", "y_true")
    )
    validation_df = materialize(filter_split(VALIDATION, round_scores_df))
    loss_rows = log_loss(
        filter_split(TRAIN, round_scores_df).unionByName(validation_df),
        by=["split", "boosting_round"],
    ).collect()
    row_counts = {split: row_count for split, _, row_count, _ in loss_rows}
    losses = {(split, round_num): loss for split, round_num, _, loss in loss_rows}
    auc_by_round = dict(
        sorted(
            roc_auc(validation_df, by=["boosting_round"])
            .select("boosting_round", "roc_auc")
            .collect()
        )
    )
    best_round = min(auc_by_round, key=lambda round_num: losses[VALIDATION, round_num])
    records = [
        (
            round_num,
            row_counts[TRAIN],
            row_counts[VALIDATION],
            losses[TRAIN, round_num],
            losses[VALIDATION, round_num],
            auc,
            round_num == best_round,
        )
        for round_num, auc in auc_by_round.items()
    ]
    return create_small_table(games.sparkSession, records, CURVE_SCHEMA)


@dataclass(frozen=True)
class HalvingStage:
    """A stage that trains ``settings`` candidates, capping their configured rounds at ``rounds`` (None for no cap)."""

    settings: int
    rounds: int | None = None

    def __post_init__(self) -> None:
        if self.settings < 1 or self.rounds is not None and self.rounds < 1:
            raise ValueError("a stage needs at least one setting and one round")

    def allowed(self, settings: Boosting) -> Boosting:
        return replace(
            settings, rounds=min(settings.rounds, self.rounds or settings.rounds)
        )


def default_stages(num_trials: int = TRIALS) -> tuple[HalvingStage, ...]:
    """Return the default schedule: 5 rounds for all candidates, 25 for the top 10, and no cap for the top 2."""
    return (
        HalvingStage(num_trials, 5),
        HalvingStage(min(num_trials, 10), 25),
        HalvingStage(min(num_trials, 2)),
    )


@dataclass(frozen=True)
class TrialResult:
    """The result of one candidate in one stage. Stage and trial numbers are 1-based."""

    stage: int
    trial: int
    settings: Boosting
    rounds_used: int
    val_roc_auc: float


@dataclass(frozen=True)
class HalvingResult:
    """All trial results (``heats``), the best result of the final stage (``winner``), and its model (``best``)."""

    heats: list[TrialResult]
    winner: TrialResult
    best: Model

    @property
    def rounds_spent(self) -> int:
        """Total rounds trained. MLlib cannot resume training, so promoted candidates repeat their earlier rounds."""
        return sum(result.rounds_used for result in self.heats)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per trial result. The best row includes the test ROC AUC if the model has recorded one."""
        test_auc = self.best.metrics.get(TEST, {}).get("roc_auc")
        records = []
        for result in self.heats:
            metrics = (
                result.rounds_used,
                result.val_roc_auc,
                result is self.winner,
                test_auc if result is self.winner else None,
            )
            records.append(
                (result.stage, result.trial, *drawn_values(result.settings), *metrics)
            )
        return create_small_table(spark, records, HALVING_SCHEMA)


def round_budget(stages: Sequence[HalvingStage]) -> int:
    """Return the worst-case number of boosting rounds for ``stages``, regardless of which candidates are promoted."""
    longest_first = sorted(
        _sample_candidates(stages), key=lambda settings: -settings.rounds
    )
    return sum(
        stage.allowed(settings).rounds
        for stage in stages
        for settings in longest_first[: stage.settings]
    )


def race(
    training_set: TrainingSet, stages: Sequence[HalvingStage] = default_stages()
) -> HalvingResult:
    """Run successive halving on random candidates, ranked by validation ROC AUC. Ties go to the earlier trial."""
    candidates = dict(enumerate(_sample_candidates(stages), 1))
    if training_set.validation is None:
        raise ValueError("a race needs a training set with validation games")
    require_both_classes(training_set.validation, VALIDATION)
    ranked_trials, all_results = list(candidates), []
    for stage_num, stage in enumerate(stages, 1):
        trials = sorted(ranked_trials[: stage.settings])
        capped_settings = [stage.allowed(candidates[trial]) for trial in trials]
        models = training_set.fit_boosted(capped_settings, CONCURRENT_FITS)
        evaluations = zip(
            trials,
            capped_settings,
            _compute_roc_aucs(models, training_set.validation),
            strict=True,
        )
        stage_results = [
            TrialResult(stage_num, trial, candidates[trial], settings.rounds, auc)
            for trial, settings, auc in evaluations
        ]
        ranked_trials = [
            result.trial
            for result in sorted(stage_results, key=lambda result: -result.val_roc_auc)
        ]
        all_results += stage_results
    best_idx = trials.index(ranked_trials[0])
    return HalvingResult(all_results, stage_results[best_idx], models[best_idx])


def _sample_candidates(stages: Sequence[HalvingStage]) -> list[Boosting]:
    if not stages or any(
        later.settings > earlier.settings for earlier, later in pairwise(stages)
    ):
        raise ValueError(
            "a race needs one or more stages, none with more settings than the one before"
        )
    return draw_settings(Boosting, stages[0].settings)


@scratch_scope()
def _compute_roc_aucs(models: Sequence[Model], games: DataFrame) -> list[float]:
    """Compute each tree model's exact ROC AUC in one pass over ``games``. The models must share their preprocessing."""
    scored_df = models[0].vectors(games, "y_true")
    score_cols = [f"score_{model_idx}" for model_idx in range(len(models))]
    for model, score_col in zip(models, score_cols, strict=True):
        predictions_df = model.classifier.transform(scored_df)
        scored_df = predictions_df.withColumn(
            score_col, positive_probability(predictions_df)
        ).drop(*_CLASSIFIER_OUTPUTS)
    unpivoted_df = materialize(
        scored_df.select(
            "y_true", posexplode(array(*score_cols)).alias("place", "y_prob")
        )
    )
    return [
        row["roc_auc"] for row in sorted(roc_auc(unpivoted_df, by=["place"]).collect())
    ]
