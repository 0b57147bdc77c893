"""Model selection job: profile a table, train classifiers, select the best on validation, test it once and save it."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, md5, struct, to_json
from pyspark.sql.types import BooleanType, NumericType

from seesaw.defaults import FOLDS, LABEL, SPLIT_RATIOS
from seesaw.models.boosting import race, default_stages
from seesaw.models.model import Model
from seesaw.models.progress import Progress
from seesaw.models.search import TRIALS, random_search
from seesaw.models.settings import (
    BASELINES,
    ENSEMBLES,
    Boosting,
    Candidates,
    Logistic,
    Settings,
    assign_unique_names,
    is_ensemble,
)
from seesaw.models.training import (
    TooFewGames,
    TrainingSet,
    cross_validate,
    evaluate_models,
    rank_models,
)
from seesaw.operators.metrics import HEADLINE_METRICS
from seesaw.operators.profiling import quality_report
from seesaw.operators.splits import TEST, TRAIN, VALIDATION, filter_split, split_by_time
from seesaw.sources.tables import CommitLog, overwrite_table
from seesaw.workspace import (
    map_concurrently,
    limit_codegen_method_size,
    create_small_table,
    run_concurrently,
)

log = logging.getLogger(__name__)

COMPARISON_SCHEMA = (
    "model string, model_order int, train_rows bigint, validation_rows bigint, test_rows bigint, val_accuracy double, "
    "val_precision double, val_recall double, val_f1 double, val_roc_auc double, is_best boolean, "
    "test_accuracy double, test_roc_auc double"
)
REPORT_SCHEMA = "model string, section string, name string, games bigint, value double, is_best boolean"
SUMMARY_TOP_FEATURES = 15


@dataclass(frozen=True)
class Choice:
    """The trained models with their per-split ``metrics``, the selected model, and the row count of each split."""

    spark: SparkSession
    models: list[Model]
    winner: Model
    sizes: dict[str, int]

    def comparison(self) -> DataFrame:
        """Return one row per model with its validation metrics, plus test metrics for the selected model."""
        records = []
        for order, model in enumerate(self.models, 1):
            val_scores = (
                model.metrics[VALIDATION][metric] for metric in HEADLINE_METRICS
            )
            test_scores = (
                model.metrics.get(TEST, {}).get(metric)
                for metric in ("accuracy", "roc_auc")
            )
            records.append(
                (
                    model.name,
                    order,
                    *self.sizes.values(),
                    *val_scores,
                    model is self.winner,
                    *test_scores,
                )
            )
        return create_small_table(self.spark, records, COMPARISON_SCHEMA)

    def report(self) -> DataFrame:
        """Return one row per model, split and metric, plus one per model and feature in the ``importance`` section."""
        records = []
        for model in self.models:
            rows = [
                (split, metric, num_games, model.metrics.get(split, {}).get(metric))
                for split, num_games in self.sizes.items()
                for metric in HEADLINE_METRICS
            ]
            if model.trees or isinstance(model.settings, Logistic):
                rows += [
                    ("importance", name, self.sizes[TRAIN], weight)
                    for name, weight in model.weights().items()
                ]
            records += [(model.name, *row, model is self.winner) for row in rows]
        return create_small_table(self.spark, records, REPORT_SCHEMA)


def select_feature_columns(
    table: DataFrame,
    label: str = LABEL,
    features: Sequence[str] | None = None,
    exclude: Collection[str] = (),
) -> list[str]:
    """Return the feature column names, omitting those in ``exclude``.

    ``features`` defaults to all numeric and boolean columns except the label and id columns (names ending in ``_id``).
    """
    fields = table.drop(label).schema
    eligible_columns = [
        field.name
        for field in fields
        if isinstance(field.dataType, (NumericType, BooleanType))
    ]
    if unknown := (set(features or ()) - set(eligible_columns)) | (
        set(exclude) - set(table.columns)
    ):
        raise ValueError(f"the table has no features named {sorted(unknown)}")
    selected_columns = (
        [name for name in eligible_columns if not name.endswith("_id")]
        if features is None
        else features
    )
    return [name for name in selected_columns if name not in exclude]


def train_and_select(
    table: DataFrame,
    output_dir: str,
    label: str = LABEL,
    date_column: str = "game_date",
    candidates: Candidates = (*BASELINES, *ENSEMBLES),
    tune: bool = False,
    trials: int = TRIALS,
    shares: Sequence[float] = SPLIT_RATIOS,
    metric: str = "roc_auc",
    features: Sequence[str] | None = None,
    exclude: Collection[str] = (),
    full_search: bool = False,
) -> Choice:
    """Fit the candidates on the train split, select the best by ``metric`` on validation, and evaluate it on test.

    Splits are chronological. See ``select_feature_columns`` for ``features`` and ``exclude``. Without a ``game_id``
    column, each distinct row is treated as a game. ``tune`` enables hyperparameter search for tree ensembles: forests
    use cross-validation, and boosting uses ``race`` on the validation split. ``full_search`` also cross-validates
    boosting and fits each forest leaf size separately, which is much slower. Ties go to the first candidate, and the
    selected model is not refitted.

    Writes the table's ``profile``, the selected ``model`` and a JSON ``summary``. Cross-validated searches checkpoint
    their completed ``fits`` and resume from them when the job is rerun.
    """
    if not candidates or metric not in HEADLINE_METRICS:
        raise ValueError(
            f"choosing needs at least one candidate and a metric out of {HEADLINE_METRICS}"
        )
    spark = table.sparkSession
    games = split_by_time(_ensure_game_id(table), shares, label, date_column)
    split_sizes = dict.fromkeys((TRAIN, VALIDATION, TEST), 0) | dict(
        games.groupBy("split").count().collect()
    )
    if not split_sizes[VALIDATION]:
        raise TooFewGames("there are no validation games to choose a model on")
    with limit_codegen_method_size(spark):
        training_set = TrainingSet.of_splits(
            games,
            select_feature_columns(table, label, features, [*exclude, date_column]),
        )
    named_candidates = assign_unique_names(candidates)

    def fit_candidate(name: str) -> Model:
        if not (tune and is_ensemble(named_candidates[name])):
            return training_set.fit(named_candidates[name], name)
        if isinstance(named_candidates[name], Boosting) and not full_search:
            return replace(race(training_set, default_stages(trials)).best, name=name)
        progress = Progress(f"{output_dir}/fits/{list(named_candidates).index(name)}")
        search_result = random_search(
            training_set,
            type(named_candidates[name]),
            trials,
            share_leaf_sizes=not full_search,
            progress=progress,
        )
        return replace(search_result.best, name=name)

    with limit_codegen_method_size(spark):
        models, cv_scores, _ = run_concurrently(
            spark,
            lambda: map_concurrently(spark, fit_candidate, named_candidates),
            lambda: _cross_validate_baselines(training_set, named_candidates),
            lambda: overwrite_table(
                quality_report(table, "training_table"), f"{output_dir}/profile"
            ),
        )
        models = evaluate_models(models, games.filter(col("split") != TEST))
        best_index = list(named_candidates).index(rank_models(models, metric)[0].name)
        best_model = models[best_index] = evaluate_models(
            [models[best_index]], filter_split(TEST, games)
        )[0]
    best_model.save(spark, f"{output_dir}/model")

    summary = {
        "best_model": best_model.name,
        "best_model_metrics": best_model.metrics,
        "models_trained": list(named_candidates),
        "split_rows": split_sizes,
        "train_comparison": [model.metrics[TRAIN] for model in models],
        "validation_comparison": [model.metrics[VALIDATION] for model in models],
        "cross_validation": cv_scores,
        "top_features": {
            model.name: model.weights(SUMMARY_TOP_FEATURES)
            for model in models
            if model.trees
        },
    }
    CommitLog(spark, f"{output_dir}/summary").add(summary)
    log.info(
        "chose %s; on the test games it scores %s",
        best_model.name,
        best_model.metrics.get(TEST),
    )
    return Choice(spark, models, best_model, split_sizes)


def _ensure_game_id(table: DataFrame) -> DataFrame:
    return (
        table
        if "game_id" in table.columns
        else table.withColumn("game_id", md5(to_json(struct("*"))))
    )


def _cross_validate_baselines(
    training_set: TrainingSet, candidates: dict[str, Settings]
) -> list[dict]:
    """Cross-validate the non-ensemble candidates.

    The scores are informational only, so this returns an empty list instead of raising if a class has fewer rows than
    there are folds.
    """
    baselines = {
        name: settings
        for name, settings in candidates.items()
        if not is_ensemble(settings)
    }
    if not baselines or min(training_set.negatives, training_set.positives) < FOLDS:
        return []
    return [
        row.asDict()
        for row in sorted(cross_validate(training_set, baselines).collect())
    ]
