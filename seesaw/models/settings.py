"""Hyperparameter settings for each classifier type, and the corresponding MLlib estimators."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)

from seesaw.defaults import SEED

MAX_TREE_DEPTH = 30
TREE_BINS = 32
# Indicator column that flags validation rows when fitting with early stopping.
HELD_OUT = "held_out"


@dataclass(frozen=True)
class Logistic:
    """Class-weighted logistic regression that minimises the summed loss plus half the squared L2 coefficient norm."""

    kind: ClassVar[str] = "logistic"

    scaled: bool = True
    max_iterations: int = 1000

    def estimator(self, num_rows: int) -> Estimator:
        """Build the estimator. MLlib divides the loss by the total weight, ``num_rows``, so the penalty is too."""
        return LogisticRegression(
            maxIter=self.max_iterations,
            regParam=1 / num_rows,
            tol=1e-8,
            standardization=False,
            weightCol="balanced_weight",
        )


@dataclass(frozen=True)
class GaussianBayes:
    """Unweighted naive Bayes with a normal distribution per class and feature."""

    kind: ClassVar[str] = "naive_bayes"

    scaled: bool = True

    def estimator(self, num_rows: int) -> Estimator:
        """Build the estimator. MLlib adds 1e-9 times the largest variance to each variance (1e-9 when scaled)."""
        return NaiveBayes(modelType="gaussian", smoothing=0.0)


@dataclass(frozen=True)
class Forest:
    """A class-weighted random forest. A ``max_depth`` of None uses the maximum depth that MLlib supports."""

    kind: ClassVar[str] = "random_forest"
    scaled: ClassVar[bool] = False

    # Hyperparameter search space.
    choices: ClassVar[dict[str, tuple]] = {
        "trees": (50, 100, 200, 300),
        "max_depth": (5, 10, 15, 20, None),
        "min_split_rows": (2, 5, 10),
        "min_leaf_rows": (1, 2, 4),
        "max_features": ("sqrt", "log2", "all"),
    }

    trees: int = 100
    max_depth: int | None = 10
    min_split_rows: int = 5
    min_leaf_rows: int = 2
    max_features: str = "sqrt"

    @property
    def depth(self) -> int:
        """The effective maximum depth passed to MLlib."""
        return MAX_TREE_DEPTH if self.max_depth is None else self.max_depth

    @property
    def leaf_rows(self) -> int:
        """The effective minimum leaf size.

        MLlib has no minimum split size, so ``min_split_rows`` is enforced by requiring half as many rows per leaf.
        """
        return max(self.min_leaf_rows, math.ceil(self.min_split_rows / 2))

    def canonical(self, num_features: int) -> Forest:
        """Return the canonical form shared by all settings that train an identical forest on ``num_features``."""
        same_subset_size = math.ceil(math.log2(max(num_features, 2))) == math.ceil(
            math.sqrt(num_features)
        )
        max_features = (
            "sqrt"
            if self.max_features == "log2" and same_subset_size
            else self.max_features
        )
        return replace(
            self,
            min_split_rows=2,
            min_leaf_rows=self.leaf_rows,
            max_features=max_features,
        )

    def estimator(self, num_rows: int) -> Estimator:
        """Build the estimator. Rows are bootstrapped per tree, and features are sampled per split."""
        return RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.leaf_rows,
            featureSubsetStrategy=self.max_features,
            maxBins=TREE_BINS,
            seed=SEED,
            weightCol="balanced_weight",
        )


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with logistic loss and a weighted positive class.

    With ``early_stopping``, training ends once ``patience`` consecutive rounds fail to reduce the best validation loss
    by the fraction ``min_improvement``. Those rounds are dropped; the rest match a run without early stopping.
    """

    kind: ClassVar[str] = "boosted_trees"
    scaled: ClassVar[bool] = False

    # Hyperparameter search space.
    choices: ClassVar[dict[str, tuple]] = {
        "max_depth": (3, 5, 7, 9),
        "learning_rate": (0.01, 0.05, 0.1, 0.2),
        "rounds": (50, 100, 200, 300),
        "min_leaf_weight": (1, 3, 5),
        "row_share": (0.8, 0.9, 1.0),
        "feature_share": (0.8, 0.9, 1.0),
        "min_split_gain": (0.0, 0.1, 0.2),
    }

    max_depth: int = 6
    learning_rate: float = 0.1
    rounds: int = 100
    min_leaf_weight: int = 1
    row_share: float = 1.0
    feature_share: float = 1.0
    min_split_gain: float = 0.0
    early_stopping: bool = False
    min_improvement: float = 0.0
    patience: int = 1

    def __post_init__(self) -> None:
        if self.patience < 1:
            raise ValueError("patience must be at least one round")

    def rounds_to_keep(self, losses: Sequence[float]) -> int:
        """Return the number of rounds that early stopping keeps, given the validation loss after each round."""
        best_round = 1
        for current_round, loss in enumerate(losses, 1):
            if current_round - best_round > self.patience:
                break
            if loss < losses[best_round - 1] * (1 - self.min_improvement):
                best_round = current_round
        return best_round

    def estimator(self, num_rows: int) -> Estimator:
        """Build the estimator.

        ``min_leaf_weight`` is treated as a row count, and features are sampled per split. MLlib measures gain per row,
        so ``min_split_gain`` is divided by ``num_rows``.
        """
        early_stopping_params = {
            "validationIndicatorCol": HELD_OUT,
            "validationTol": self.min_improvement,
        }
        return GBTClassifier(
            maxIter=self.rounds,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            minInstancesPerNode=self.min_leaf_weight,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            minInfoGain=self.min_split_gain / num_rows,
            maxBins=TREE_BINS,
            seed=SEED,
            weightCol="boosting_weight",
            **(early_stopping_params if self.early_stopping else {}),
        )


@dataclass(frozen=True)
class Custom:
    """Any other MLlib classifier, or a pipeline ending in one, that uses MLlib's default column names.

    It is unweighted unless its ``weightCol`` is ``balanced_weight`` or ``boosting_weight``.
    """

    kind: ClassVar[str] = "custom"

    classifier: Estimator
    scaled: bool = False

    def estimator(self, num_rows: int) -> Estimator:
        """Copy the classifier, pinning its seed if unset because PySpark's default seed varies between processes."""
        needs_seed = self.classifier.hasParam("seed") and not self.classifier.isSet(
            "seed"
        )
        return self.classifier.copy(
            {self.classifier.getParam("seed"): SEED} if needs_seed else {}
        )


type Settings = Logistic | GaussianBayes | Forest | Boosting | Custom
type Candidates = Mapping[str, Settings | Estimator] | Sequence[Settings | Estimator]

BASELINES = (Logistic(), GaussianBayes())
ENSEMBLES = (Forest(), Boosting())
SETTINGS_BY_KIND = {
    cls.kind: cls for cls in (Logistic, GaussianBayes, Forest, Boosting, Custom)
}


def assign_unique_names(candidates: Candidates) -> dict[str, Settings]:
    """Return the candidates' settings keyed by unique name, wrapping plain estimators in ``Custom``.

    Unnamed candidates are named after their ``kind``, with a numeric suffix for repeats, as in ``random_forest_2``.
    """
    if isinstance(candidates, Mapping):
        return {
            name: Custom(value) if isinstance(value, Estimator) else value
            for name, value in candidates.items()
        }
    candidates_by_name, kind_counts = {}, Counter()
    for candidate in candidates:
        kind = Custom.kind if isinstance(candidate, Estimator) else candidate.kind
        kind_counts[kind] += 1
        candidates_by_name[
            kind if kind_counts[kind] == 1 else f"{kind}_{kind_counts[kind]}"
        ] = candidate
    return assign_unique_names(candidates_by_name)


def is_ensemble(settings: Settings) -> bool:
    """Return whether the settings describe a tree ensemble, which supports tuning and feature importances."""
    return isinstance(settings, (Forest, Boosting))
