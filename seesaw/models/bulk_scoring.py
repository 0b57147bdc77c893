"""Vectorized batch scoring for random forests, with probabilities identical to MLlib's.

MLlib evaluates all trees for one game at a time, but the full forest is far larger than the CPU cache. This module
evaluates one tree at a time over a batch of games instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, arrow_udf

from seesaw.workspace import create_scratch_folder, scratch_scope, ship_library

_broadcast_cache: WeakKeyDictionary = WeakKeyDictionary()


@dataclass(frozen=True)
class _ForestNodes:
    """Flattened forest nodes, each with two ``children`` and two class probabilities (``shares``). Leaves self-loop."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    shares: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of ``features``."""
        row_offsets = np.arange(len(features)) * features.shape[1]
        votes = np.zeros((len(features), 2))
        for root in self.roots:
            previous_nodes = None
            nodes = np.full(len(features), root)
            while not np.array_equal(previous_nodes, nodes):
                goes_right = ~(
                    features.take(row_offsets + self.feature.take(nodes))
                    <= self.threshold.take(nodes)
                )
                previous_nodes = nodes
                nodes = self.children.take(2 * nodes + goes_right)
            votes += self.shares.take(nodes, axis=0)
        return votes[:, 1] / votes.sum(axis=1)


def forest_probability(
    spark: SparkSession,
    forest: RandomForestClassificationModel,
    feature_cols: Sequence[str],
) -> Column:
    """Return a column with the forest's positive-class probability, computed from preprocessed ``feature_cols``."""
    ship_library(spark)
    if forest not in _broadcast_cache:
        _broadcast_cache[forest] = spark.sparkContext.broadcast(
            _extract_nodes(spark, forest)
        )
    broadcast_nodes = _broadcast_cache[forest]
    num_features = len(feature_cols)

    @arrow_udf("double")
    def probability(features: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_nodes.value.probabilities(
                features.flatten().to_numpy().reshape(-1, num_features)
            )
        )

    return probability(array(*feature_cols))


@scratch_scope()
def _extract_nodes(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> _ForestNodes:
    """Load the forest's nodes into flat arrays. MLlib only exposes tree nodes through the saved model."""
    model_path = f"{create_scratch_folder(spark, 'trees')}/forest"
    forest.save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    split_exprs = (
        "split.featureIndex",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0)",
        "leftChild",
        "rightChild",
    )
    table = nodes_df.selectExpr(
        "treeID", "id", *split_exprs, "impurityStats[0]", "impurityStats[1]"
    ).toArrow()
    table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
    _, node_id, feature, threshold, left, right, neg_weight, pos_weight = (
        column.to_numpy() for column in table.columns
    )
    global_idx = np.arange(len(node_id))
    total_weight = np.where(neg_weight + pos_weight == 0, 1, neg_weight + pos_weight)
    children = np.column_stack(
        [
            np.where(child < 0, global_idx, global_idx - node_id + child)
            for child in (left, right)
        ]
    )
    class_probs = np.column_stack(
        [neg_weight / total_weight, pos_weight / total_weight]
    )
    return _ForestNodes(
        global_idx[node_id == 0],
        feature.clip(0).astype(np.int64),
        threshold,
        children,
        class_probs,
    )
