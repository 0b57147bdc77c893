"""Exact Shapley value (SHAP) feature attributions for boosted models, in log-odds.

Features excluded from a coalition are marginalized using the fraction of training games in each branch (Lundberg,
Erion and Lee, "Consistent Individualized Feature Attribution for Tree Ensembles", 2018). A leaf's contribution to the
features on its path depends only on which path conditions a game satisfies, so it is computed once per bit pattern in
each batch (Yang, "Fast TreeSHAP", 2021). Only the leaves are broadcast, and tasks process them one at a time, so there
is no limit on tree depth or the number of trees. No shuffle is required.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    exp,
    inline_outer,
    lit,
    pandas_udf,
)

from seesaw.models.model import Model
from seesaw.models.settings import Boosting
from seesaw.workspace import create_scratch_folder, ship_library

# Maps each feature on a node's path to (lower bound, upper bound, fraction of training games that passed its splits).
type Conditions = dict[int, tuple[float, float, float]]


def explain(model: Model, games: DataFrame) -> DataFrame:
    """Return one row per game and feature with the preprocessed ``feature_value`` and its ``contribution``.

    A game's contributions sum to its ``log_odds`` minus ``base_log_odds``, the model's weighted mean over the
    training games. ``y_prob`` matches the probability returned by ``Model.score``.
    """
    if not isinstance(model.settings, Boosting):
        raise ValueError(f"only boosted trees can be explained, not {model.kind}")
    spark = games.sparkSession
    ship_library(spark)
    leaves = _extract_leaves(model, spark)
    base_log_odds = sum(
        value * math.prod(fraction for _, _, fraction in path.values())
        for value, path in leaves
    )
    broadcast_leaves = spark.sparkContext.broadcast(
        [leaf for leaf in leaves if leaf[1]]
    )

    @pandas_udf("array<double>")
    def shap_udf(*columns: pd.Series) -> pd.Series:
        return pd.Series(
            list(
                _compute_shapley_values(
                    broadcast_leaves.value,
                    np.stack([column.to_numpy() for column in columns]),
                ).T
            )
        )

    passthrough_cols = [name for name in games.columns if name not in model.inputs]
    shap_df = (
        model.prepare(games)
        .withColumn("_credit", shap_udf(*model.inputs))
        .withColumn(
            "log_odds", aggregate("_credit", lit(base_log_odds), lambda acc, x: acc + x)
        )
    )
    feature_structs = arrays_zip(lit(model.inputs), array(*model.inputs), "_credit")
    return shap_df.select(
        *passthrough_cols,
        inline_outer(feature_structs).alias("feature", "feature_value", "contribution"),
        lit(base_log_odds).alias("base_log_odds"),
        "log_odds",
        (1 / (1 + exp(-col("log_odds")))).alias("y_prob"),
    )


def _compute_shapley_values(
    leaves: list[tuple[float, Conditions]], feature_values: np.ndarray
) -> np.ndarray:
    """Compute Shapley values for a batch. ``feature_values`` and the result both have shape (features, games)."""
    shap_values = np.zeros(feature_values.shape)
    num_games = feature_values.shape[1]
    for leaf_value, path in leaves:
        num_patterns = 2 ** len(path)
        bitmasks = np.zeros(num_games, np.min_scalar_type(num_patterns - 1))
        for feature, (low, high, _) in reversed(path.items()):
            bitmasks += bitmasks
            bitmasks += (
                (feature_values[feature] > low) & (feature_values[feature] <= high)
            ).view(np.uint8)
        # For short paths, enumerating every pattern is cheaper than finding the distinct patterns in the batch.
        is_short_path = num_patterns * len(path) <= num_games
        pattern_indices, patterns = (
            (bitmasks.astype(np.intp), np.arange(num_patterns))
            if is_short_path
            else pd.factorize(bitmasks)
        )
        fractions = np.array([fraction for _, _, fraction in path.values()])
        for feature, shap_by_pattern in zip(
            path, leaf_value * _build_shapley_table(fractions, patterns), strict=True
        ):
            shap_values[feature] += shap_by_pattern.take(pattern_indices)
    return shap_values


def _extract_leaves(
    model: Model, spark: SparkSession
) -> list[tuple[float, Conditions]]:
    """Return each leaf's log-odds and path conditions. MLlib only exposes tree nodes through the saved model."""
    model_path = f"{create_scratch_folder(spark, 'trees')}/model"
    model.classifier.save(model_path)
    trees: dict[int, dict[int, Row]] = defaultdict(dict)
    for tree_id, node in (
        spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData").collect()
    ):
        trees[tree_id][node["id"]] = node
    # MLlib's margin is half the log-odds.
    weights = model.classifier.treeWeights
    return [
        (2 * weights[tree_id] * value, path)
        for tree_id in sorted(trees)
        for value, path in _traverse_leaves(trees[tree_id], 0, {})
    ]


def _traverse_leaves(
    nodes: dict[int, Row], node_id: int, conditions: Conditions
) -> Iterator[tuple[float, Conditions]]:
    node = nodes[node_id]
    if node["leftChild"] < 0:
        yield node["prediction"], conditions
        return
    feature, (threshold,) = (
        node["split"]["featureIndex"],
        node["split"]["leftCategoriesOrThreshold"],
    )
    low, high, fraction = conditions.get(feature, (-math.inf, math.inf, 1.0))
    for child_id, interval in (
        (node["leftChild"], (low, min(high, threshold))),
        (node["rightChild"], (max(low, threshold), high)),
    ):
        child_fraction = nodes[child_id]["impurityStats"][0] / node["impurityStats"][0]
        yield from _traverse_leaves(
            nodes,
            child_id,
            conditions | {feature: (*interval, fraction * child_fraction)},
        )


def _build_shapley_table(fractions: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Return Shapley values for reaching a leaf: one row per feature, one column per bitmask of satisfied conditions.

    A feature's value is its marginal effect when every other feature is present with probability t, integrated over t.
    The integrand is a polynomial, so Gauss-Legendre quadrature is exact with only a few points.
    """
    depth = len(fractions)
    marginal_effects = ((patterns >> np.arange(depth)[:, None]) & 1) - fractions[
        :, None
    ]
    points, weights = _quadrature(depth // 2 + 1)
    pass_probs = fractions[:, None] + marginal_effects * (points[:, None, None] + 1) / 2
    return marginal_effects * np.tensordot(
        weights / 2, pass_probs.prod(axis=1, keepdims=True) / pass_probs, axes=1
    )


@cache
def _quadrature(points: int) -> tuple[np.ndarray, np.ndarray]:
    return np.polynomial.legendre.leggauss(points)
