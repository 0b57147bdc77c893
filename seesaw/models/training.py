"""Model training, evaluation and cross-validation."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce
from itertools import batched
from threading import Lock

import numpy as np
from pyspark import RDD
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop, when

from seesaw.defaults import FOLDS
from seesaw.models.binned import Block, Tree, compute_bin_edges, build_blocks
from seesaw.models.binned_boosting import to_gbt_model, fit_boosted_trees
from seesaw.models.deep_forests import should_grow_by_subtree, fit_forest
from seesaw.models.model import Model
from seesaw.models.settings import (
    BASELINES,
    HELD_OUT,
    Boosting,
    Candidates,
    Forest,
    GaussianBayes,
    Settings,
    assign_unique_names,
)
from seesaw.models.stages import (
    ClassWeigherModel,
    CleanerModel,
    Vectorizer,
    VectorizerModel,
)
from seesaw.operators import metrics, splits
from seesaw.operators.cleaning import Preprocessor
from seesaw.operators.splits import TRAIN, VALIDATION, filter_split
from seesaw.workspace import checkpoint_preserving_order, map_concurrently, materialize

# The columns passed to a classifier.
_EXAMPLE_COLUMNS = ("label", "features", "balanced_weight", "boosting_weight")

# MLlib's built-in boosting is faster up to roughly this many games; ``binned_boosting`` is faster above it.
MANY_GAMES = 100_000


class TooFewGames(ValueError):
    """Raised when there is not enough data for an operation, for example when only one class is present."""


def require_both_classes(games: DataFrame, purpose: str) -> tuple[int, int]:
    """Return the negative and positive label counts, raising ``TooFewGames`` if either is 0."""
    negatives, positives = splits.count_classes(games)
    if not (negatives and positives):
        raise TooFewGames(
            f"{purpose} needs both classes, but has {negatives} false and {positives} true labels"
        )
    return negatives, positives


@dataclass(frozen=True)
class TrainingSet:
    """Training games labelled in ``y_true``, imputed and clipped by a preprocessor fitted only on those games.

    The optional raw ``validation`` games are used for early stopping and to rank boosting settings, never to fit trees.
    """

    rows: DataFrame
    preprocessor: Preprocessor
    negatives: int
    positives: int
    validation: DataFrame | None = None
    _preparing: Lock = field(
        default_factory=Lock, init=False, repr=False, compare=False
    )

    @classmethod
    def prepare(
        cls, train_df: DataFrame, features: Sequence[str], exempt: Collection[str] = ()
    ) -> TrainingSet:
        """Fit and apply a preprocessor for ``features``, leaving those in ``exempt`` unclipped."""
        negatives, positives = require_both_classes(train_df, "training")
        preprocessor = Preprocessor.fit(
            train_df, features, exempt=exempt, size=negatives + positives
        )
        return cls(
            preprocessor.apply(train_df.select("game_id", "y_true", *features)),
            preprocessor,
            negatives,
            positives,
        )

    @classmethod
    def of_splits(
        cls, games: DataFrame, features: Sequence[str], exempt: Collection[str] = ()
    ) -> TrainingSet:
        """Run ``prepare`` on the train split of ``games`` and attach the validation split."""
        return replace(
            cls.prepare(filter_split(TRAIN, games), features, exempt),
            validation=filter_split(VALIDATION, games),
        )

    @property
    def size(self) -> int:
        """The number of training games."""
        return self.negatives + self.positives

    def fit(self, settings: Settings, name: str | None = None) -> Model:
        """Fit one MLlib model, named ``settings.kind`` by default. Concurrent fits share the cached examples."""
        use_early_stopping = isinstance(settings, Boosting) and settings.early_stopping
        if use_early_stopping and (settings.patience > 1 or self._is_large):
            return Model(
                name or settings.kind, settings, self._fit_patiently(settings).pipeline
            )
        if isinstance(settings, Boosting) and self._is_large:
            return replace(
                self._boost_in_blocks([settings])[0], name=name or settings.kind
            )
        if (
            isinstance(settings, Forest)
            and self.preprocessor.features
            and should_grow_by_subtree(settings, self.size)
        ):
            with self._preparing:
                bin_edges, blocks = self._binned
            return self._tree_model(
                settings, fit_forest(self, settings, bin_edges, blocks), name
            )
        with self._preparing:
            vectorizer, examples_df = (
                self._scaled if settings.scaled else self._unscaled
            )
            if use_early_stopping:
                validation_df = self.validation_examples.withColumn(HELD_OUT, lit(True))
                examples_df = examples_df.withColumn(HELD_OUT, lit(False)).union(
                    validation_df
                )
        estimator = settings.estimator(self.size)
        if not vectorizer.inputs and isinstance(settings, GaussianBayes):
            # With no features the posterior equals the prior. An intercept-only model fits that; a Gaussian cannot.
            estimator = LogisticRegression()
        stages = [
            CleanerModel.of(self.preprocessor),
            vectorizer,
            estimator.fit(examples_df),
        ]
        return Model(name or settings.kind, settings, PipelineModel(stages))

    def fit_boosted(
        self, candidates: Sequence[Boosting], parallelism: int
    ) -> list[Model]:
        """Fit boosted models, ``parallelism`` at a time. On large datasets, each batch shares its data passes."""
        if not self._is_large or any(
            candidate.early_stopping for candidate in candidates
        ):
            return map_concurrently(
                self.rows.sparkSession, self.fit, candidates, parallelism
            )
        batches = batched(
            sorted(
                candidates,
                key=lambda candidate: (candidate.rounds, candidate.max_depth),
            ),
            parallelism,
        )
        models = {
            model.settings: model
            for batch in batches
            for model in self._boost_in_blocks(batch)
        }
        return [models[candidate] for candidate in candidates]

    @property
    def _is_large(self) -> bool:
        return self.size > MANY_GAMES and bool(self.preprocessor.features)

    def _boost_in_blocks(self, candidates: Sequence[Boosting]) -> list[Model]:
        spark = self.rows.sparkSession
        with self._preparing:
            bin_edges, blocks = self._binned

        def build_model(fit_result: tuple[Boosting, list[Tree]]) -> Model:
            settings, trees = fit_result
            return self._tree_model(
                settings, to_gbt_model(spark, trees, bin_edges, settings, self.size)
            )

        ensembles = fit_boosted_trees(
            blocks, candidates, len(bin_edges), (self.negatives, self.positives)
        )
        return map_concurrently(
            spark, build_model, zip(candidates, ensembles, strict=True)
        )

    def _tree_model(
        self,
        settings: Forest | Boosting,
        classifier: Transformer,
        name: str | None = None,
    ) -> Model:
        stages = [
            CleanerModel.of(self.preprocessor),
            self._plain_vectorizer,
            classifier,
        ]
        return Model(name or settings.kind, settings, PipelineModel(stages))

    @cached_property
    def _binned(self) -> tuple[list[np.ndarray], RDD[Block]]:
        bin_edges = compute_bin_edges(self.rows, self.preprocessor.features, self.size)
        return bin_edges, build_blocks(
            self.rows, self.preprocessor.features, bin_edges, self.size
        )

    def _fit_patiently(self, settings: Boosting) -> Model:
        """Fit with early stopping by refitting with twice as many rounds until the validation loss plateaus.

        MLlib supports neither early-stopping patience nor resuming a fit. Doubling keeps the total cost to a small
        multiple of the rounds needed to reach the stopping point, regardless of the configured maximum.
        """
        validation_df = self.validation_examples
        rounds = settings.patience
        while True:
            rounds = min(2 * rounds, settings.rounds)
            model = self.fit(replace(settings, rounds=rounds, early_stopping=False))
            best_rounds = settings.rounds_to_keep(
                model.classifier.evaluateEachIteration(validation_df)
            )
            if rounds - best_rounds >= settings.patience or rounds == settings.rounds:
                return (
                    model
                    if best_rounds == rounds
                    else self.fit(replace(model.settings, rounds=best_rounds))
                )

    def fit_all(self, candidates: Candidates) -> list[Model]:
        """Fit several models concurrently; see ``assign_unique_names`` for how they are named."""
        settings_by_name = assign_unique_names(candidates)
        return map_concurrently(
            self.rows.sparkSession,
            lambda name: self.fit(settings_by_name[name], name),
            settings_by_name,
        )

    @cached_property
    def validation_examples(self) -> DataFrame:
        """The validation games vectorized for tree models, with unit weights so that the loss is unweighted."""
        if self.validation is None or self.validation.isEmpty():
            raise TooFewGames(
                "there are no validation games; make the training set with TrainingSet.of_splits"
            )
        vectorized_df = self._plain_vectorizer.transform(
            self.preprocessor.apply(self.validation)
        )
        return checkpoint_preserving_order(
            ClassWeigherModel.of(1, 1)
            .transform(vectorized_df)
            .select(*_EXAMPLE_COLUMNS)
        )

    @property
    def _plain_vectorizer(self) -> VectorizerModel:
        return Vectorizer(self.preprocessor.features, scaled=False).fit(self.rows)

    @cached_property
    def _scaled(self) -> tuple[VectorizerModel, DataFrame]:
        vectorizer = Vectorizer(self.preprocessor.features).fit(self.rows)
        return vectorizer, self._examples(vectorizer.transform(self.rows))

    @cached_property
    def _unscaled(self) -> tuple[VectorizerModel, DataFrame]:
        """The unscaled vectorizer and its examples, deterministically partitioned and sorted.

        Trees sample rows by position within a partition, so a seed is only reproducible with a fixed layout. Each
        partition adds a set of histograms to every shuffle; scaling the partition count with the square root of the
        row count balances that cost against the rows per task.
        """
        vectorizer = self._plain_vectorizer
        num_partitions = math.ceil(math.sqrt(self.size) / 32)
        partitioned_df = self.rows.repartition(
            num_partitions, "game_id"
        ).sortWithinPartitions("game_id")
        return vectorizer, self._examples(vectorizer.transform(partitioned_df))

    def _examples(self, vectorized_df: DataFrame) -> DataFrame:
        """Add labels and weights, then checkpoint: MLlib rereads its input and ships its lineage with every job."""
        return checkpoint_preserving_order(
            ClassWeigherModel.of(self.negatives, self.positives)
            .transform(vectorized_df)
            .select(*_EXAMPLE_COLUMNS)
        )

    def folds(self, num_folds: int = FOLDS) -> list[Fold]:
        """Return stratified folds. Each class is assigned round-robin, so fold sizes are known without a count."""
        if min(self.negatives, self.positives) < num_folds:
            raise TooFewGames(
                f"{num_folds} folds need at least {num_folds} games of each class"
            )
        folds_df = materialize(splits.with_stratified_folds(self.rows, num_folds))

        def build_fold(fold_index: int) -> Fold:
            class_counts = (
                count - len(range(fold_index, count, num_folds))
                for count in (self.negatives, self.positives)
            )
            training_set = TrainingSet(
                folds_df.filter(col("fold") != fold_index),
                self.preprocessor,
                *class_counts,
                self.validation,
            )
            return Fold(training_set, folds_df.filter(col("fold") == fold_index))

        return [build_fold(fold_index) for fold_index in range(num_folds)]


@dataclass(frozen=True)
class Fold:
    """A cross-validation fold: its held-out games and the training set built from all other folds."""

    others: TrainingSet
    held_out: DataFrame

    def roc_auc(self, settings: Forest | Boosting) -> float:
        """Fit a tree model on the other folds and return its exact ROC AUC on this fold."""
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", numBins=0
        )
        examples_df = self.examples.withColumn("label", col("y_true").cast("double"))
        return evaluator.evaluate(
            self.others.fit(settings).classifier.transform(examples_df)
        )

    @cached_property
    def examples(self) -> DataFrame:
        """The held-out ``y_true`` labels and unscaled ``features`` vectors for tree models."""
        return checkpoint_preserving_order(
            self.others._plain_vectorizer.transform(self.held_out).select(
                "y_true", "features"
            )
        )


def predict_with_models(
    models: Sequence[Model], games: DataFrame, in_bulk: bool = False
) -> DataFrame:
    """Union all models' predictions for ``games``, tagged with the ``model`` name and 1-based ``model_order``."""
    prediction_dfs = (
        model.score(games, in_bulk).withColumns(
            {"model": lit(model.name), "model_order": lit(order)}
        )
        for order, model in enumerate(models, 1)
    )
    return reduce(DataFrame.unionByName, prediction_dfs)


def evaluate_models(models: Sequence[Model], games: DataFrame) -> list[Model]:
    """Return copies of the models with their scores on each split of ``games`` added to ``metrics``."""
    in_bulk = (
        any(isinstance(model.settings, Forest) for model in models)
        and games.count() > MANY_GAMES
    )
    predictions_df = materialize(predict_with_models(models, games, in_bulk))
    metric_rows = metrics.evaluate(
        predictions_df, by=["model_order", "model", "split"]
    ).collect()

    def get_metrics_by_split(order: int) -> dict[str, dict]:
        return {
            row["split"]: row.asDict()
            for row in metric_rows
            if row["model_order"] == order
        }

    return [
        replace(model, metrics=model.metrics | get_metrics_by_split(order))
        for order, model in enumerate(models, 1)
    ]


def rank_models(models: Sequence[Model], metric: str) -> list[Model]:
    """Sort models from ``evaluate_models`` by descending validation score. The sort is stable, with nulls last."""

    def sort_key(model: Model) -> float:
        score = model.metrics[VALIDATION][metric]
        return math.inf if score is None else -score

    return sorted(models, key=sort_key)


def predict_out_of_fold(
    training_set: TrainingSet, candidates: Candidates, folds: int = FOLDS
) -> DataFrame:
    """Return each candidate's out-of-fold predictions. Weighting, scaling and fitting exclude the held-out fold."""

    def predict_fold(fold: Fold) -> DataFrame:
        models = [
            fold.others.fit(settings, name)
            for name, settings in assign_unique_names(candidates).items()
        ]
        return materialize(predict_with_models(models, fold.held_out))

    return reduce(
        DataFrame.unionByName,
        map_concurrently(
            training_set.rows.sparkSession, predict_fold, training_set.folds(folds)
        ),
    )


def cross_validate(
    training_set: TrainingSet, candidates: Candidates = BASELINES, folds: int = FOLDS
) -> DataFrame:
    """Return one row per model and metric with the per-fold scores, their mean and population standard deviation."""
    scores_df = metrics.evaluate(
        predict_out_of_fold(training_set, candidates, folds), by=["model", "fold"]
    )
    score = col("score")
    return (
        scores_df.unpivot(
            ["model", "fold"], list(metrics.HEADLINE_METRICS), "metric", "score"
        )
        .groupBy("model", "metric")
        .agg(
            lit(training_set.size).cast("bigint").alias("train_rows"),
            *(
                F.max(when(col("fold") == fold, score)).alias(f"fold_{fold}")
                for fold in range(folds)
            ),
            avg(score).alias("score_mean"),
            stddev_pop(score).alias("score_std"),
        )
    )
