"""Feature selection: fit on the training set, then apply the selection to any table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    var_samp,
    when,
)

from seesaw.functions.numeric import stable_dispersion
from seesaw.operators.column_stats import (
    unpivot_cells,
    lookup_by_column,
    aggregate_per_column,
)

# A feature is selected if the absolute value of its score is strictly greater than this.
SELECTION_THRESHOLD = 0.05


def by_correlation(
    train_df: DataFrame, features: Sequence[str], threshold: float = SELECTION_THRESHOLD
) -> DataFrame:
    """Score features by Pearson correlation with ``y_true``, ignoring missing values; null if either is constant."""
    value = col("value")
    label = when(value.isNotNull(), col("y_true").cast("double"))
    pearson = try_divide(
        covar_pop(value, label),
        stable_dispersion(stddev_pop, value) * stable_dispersion(stddev_pop, label),
    )
    scores_df = aggregate_per_column(
        train_df,
        features,
        ["y_true"],
        key="feature",
        n_values=count(value),
        correlation=pearson,
    )
    return _flag_selected(scores_df, "correlation", threshold)


def by_variance(
    train_df: DataFrame, features: Sequence[str], threshold: float = SELECTION_THRESHOLD
) -> DataFrame:
    """Score features by sample variance, ignoring missing values."""
    value = col("value")
    scores_df = aggregate_per_column(
        train_df,
        features,
        key="feature",
        n_values=count(value),
        variance=stable_dispersion(var_samp, value),
    )
    return _flag_selected(scores_df, "variance", threshold)


def by_importance(
    importances: DataFrame, threshold: float = SELECTION_THRESHOLD
) -> DataFrame:
    """Score features by their ``importance`` in a trained model."""
    return _flag_selected(
        importances.select("feature", "importance"), "importance", threshold
    )


def _flag_selected(scores_df: DataFrame, score_col: str, threshold: float) -> DataFrame:
    return scores_df.withColumn(
        "kept", coalesce(F.abs(score_col) > threshold, lit(False))
    )


@dataclass
class Selector:
    """Selects features by ``correlation``, ``variance`` or ``importance``. Any other method keeps all features."""

    method: str = "correlation"
    threshold: float = SELECTION_THRESHOLD
    kept: list[str] | None = field(default=None, init=False)
    dropped: list[str] = field(default_factory=list, init=False)

    def fit(
        self,
        train_df: DataFrame,
        features: Sequence[str],
        importances: DataFrame | None = None,
    ) -> Selector:
        """Select the features to keep. The ``importance`` method keeps all features if ``importances`` is None."""
        scores_df = None
        if self.method == "correlation":
            scores_df = by_correlation(train_df, features, self.threshold)
        elif self.method == "variance":
            scores_df = by_variance(train_df, features, self.threshold)
        elif self.method == "importance" and importances is not None:
            scores_df = by_importance(importances, self.threshold)
        selected = (
            features
            if scores_df is None
            else {row["feature"] for row in scores_df.collect() if row["kept"]}
        )
        self.kept = [name for name in features if name in selected]
        self.dropped = [name for name in features if name not in selected]
        return self

    def apply(self, df: DataFrame) -> DataFrame:
        """Drop the unselected features. Keys, labels and other columns are preserved."""
        if self.kept is None:
            raise RuntimeError("no features have been chosen yet; call fit first")
        return df.drop(*self.dropped)


def feature_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot to one row per game and feature, with ``game_id``, ``feature`` and finite ``value`` columns."""
    return unpivot_cells(df, features, "game_id").select(
        "game_id", lookup_by_column(features, "string").alias("feature"), "value"
    )
