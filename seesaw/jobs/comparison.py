"""Model comparison job: train classifiers under caller-supplied names, save them, and rank them on validation data."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seesaw.defaults import LABEL, SPLIT_RATIOS
from seesaw.models.model import Model
from seesaw.models.settings import Candidates, assign_unique_names
from seesaw.models.training import (
    TooFewGames,
    TrainingSet,
    evaluate_models,
    rank_models,
)
from seesaw.operators.metrics import HEADLINE_METRICS
from seesaw.operators.splits import TEST, VALIDATION, split_by_time
from seesaw.sources.tables import CommitLog, overwrite_table
from seesaw.workspace import map_concurrently, create_small_table

log = logging.getLogger(__name__)

_COUNT_COLUMNS = ("games", "tn", "fp", "fn", "tp")
LEADERBOARD_SCHEMA = (
    "model string, model_order int, trees int, games bigint, tn bigint, fp bigint, fn bigint, tp bigint, "
    "accuracy double, precision double, recall double, f1 double, roc_auc double, position int"
)


@dataclass(frozen=True)
class ModelComparison:
    """Saved models in candidate order, each with its train and validation metrics, and the metric used to rank them."""

    spark: SparkSession
    models: list[Model]
    metric: str

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ModelComparison:
        """Load the latest completed comparison from ``folder``."""
        _, summary = CommitLog(spark, f"{folder}/summary").latest()
        if "metric" not in summary:
            raise FileNotFoundError(f"no comparison has been finished in {folder}")
        models = map_concurrently(
            spark,
            lambda name: Model.load(spark, model_path(folder, name)),
            summary["models"],
        )
        return cls(spark, models, summary["metric"])

    def best(self, metric: str | None = None) -> Model:
        """Return the top-ranked model by ``metric`` (default: the comparison's metric), without retraining."""
        return rank_models(self.models, metric or self.metric)[0]

    def leaderboard(self, metric: str | None = None) -> DataFrame:
        """Return one row per model with its validation metrics and its rank in ``position``."""
        ranked_names = [
            model.name for model in rank_models(self.models, metric or self.metric)
        ]
        records = []
        for order, model in enumerate(self.models, 1):
            scores = (
                model.metrics[VALIDATION][name]
                for name in (*_COUNT_COLUMNS, *HEADLINE_METRICS)
            )
            records.append(
                (
                    model.name,
                    order,
                    model.trees,
                    *scores,
                    ranked_names.index(model.name) + 1,
                )
            )
        return create_small_table(self.spark, records, LEADERBOARD_SCHEMA)


def model_path(folder: str, name: str) -> str:
    """Validate the model name and return the model's path within a comparison directory."""
    if not re.fullmatch(r"\w[\w .+-]*", name):
        raise ValueError(
            f"{name!r} cannot name a model's folder; use letters, digits, spaces and any of _.+-"
        )
    return f"{folder}/models/{name}"


def compare_models(
    table: DataFrame,
    features: Sequence[str],
    candidates: Candidates,
    output_dir: str,
    metric: str = "roc_auc",
    label: str = LABEL,
    shares: Sequence[float] = SPLIT_RATIOS,
) -> ModelComparison:
    """Fit every candidate on the train split and rank them by ``metric`` on the validation split.

    Splits are chronological, and the test split is held out. Each model is saved to its ``model_path`` and reloaded
    before evaluation, so the metrics reflect the artifact that would be served. Also writes the ``leaderboard`` and a
    JSON ``summary`` that names the best model.
    """
    spark = table.sparkSession
    named_candidates = assign_unique_names(candidates)
    if not named_candidates or metric not in HEADLINE_METRICS:
        raise ValueError(
            f"comparing needs at least one candidate and a metric out of {HEADLINE_METRICS}"
        )
    paths = {name: model_path(output_dir, name) for name in named_candidates}
    games = split_by_time(table, shares, label)
    training_set = TrainingSet.of_splits(games, features)
    if training_set.validation.isEmpty():
        raise TooFewGames("there are no validation games to rank the models on")

    def fit_and_reload(name: str) -> Model:
        training_set.fit(named_candidates[name], name).save(spark, paths[name])
        return Model.load(spark, paths[name])

    models = evaluate_models(
        map_concurrently(spark, fit_and_reload, named_candidates),
        games.filter(col("split") != TEST),
    )
    for model in models:
        model.save_metrics(spark, paths[model.name])
    comparison = ModelComparison(spark, models, metric)
    overwrite_table(comparison.leaderboard(), f"{output_dir}/leaderboard")
    best_name = comparison.best().name
    CommitLog(spark, f"{output_dir}/summary").add(
        {"metric": metric, "best_model": best_name, "models": list(named_candidates)}
    )
    log.info("the best of %s by %s is %s", list(named_candidates), metric, best_name)
    return comparison
