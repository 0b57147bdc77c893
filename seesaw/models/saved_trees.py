"""MLlib models of trees that were grown on binned games. Loading a saved form is the only public way to make one."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark import RDD
from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import SparkSession

from seesaw.models.binned import Tree
from seesaw.sources import files
from seesaw.workspace import create_scratch_folder, scratch_scope, create_small_table

_TREE_MODEL_CLASSES = {
    GBTClassificationModel: "regression.DecisionTreeRegressionModel",
    RandomForestClassificationModel: "classification.DecisionTreeClassificationModel",
}
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


def to_node_records(
    tree: Tree, edges: Sequence[np.ndarray], gains: np.ndarray, *figures: np.ndarray
) -> list[tuple]:
    """MLlib's records of a tree's nodes. ``figures`` are their prediction, impurity, statistics and number of games."""
    columns = (tree.is_leaf, tree.feature, tree.cut, tree.left, gains, *figures)
    return [
        (
            (at, *own, -1.0, -1, -1, (-1, [], -1))
            if is_leaf
            else (
                at,
                *own,
                gain,
                left,
                left + 1,
                (feature, [float(edges[feature][cut])], -1),
            )
        )
        for at, (is_leaf, feature, cut, left, gain, *own) in enumerate(
            zip(*(each.tolist() for each in columns))
        )
    ]


def variance_gains(tree: Tree, weights: np.ndarray, means: np.ndarray) -> np.ndarray:
    """By how much each split lowers the variance of a value, given each node's weight and mean of it."""
    left, right = tree.left, tree.left + ~tree.is_leaf
    return (
        weights[left]
        * weights[right]
        * np.square((means[left] - means[right]) / np.where(tree.is_leaf, 1, weights))
    )


@scratch_scope()
def as_ensemble(
    spark: SparkSession,
    kind: type,
    estimator: Estimator,
    nodes: RDD[tuple],
    weights: Sequence[float],
    features: int,
) -> Transformer:
    """A model with the estimator's parameters, from pairs of a tree's number and one of its ``saved_nodes``."""
    path = create_scratch_folder(spark, "trees")

    def described(name: str, parameters: dict) -> str:
        identity = {
            "class": f"org.apache.spark.ml.{name}",
            "uid": estimator.uid,
            "sparkVersion": spark.version,
        }
        sizes = {"numFeatures": features, "numClasses": 2, "numTrees": len(weights)}
        return json.dumps(
            identity
            | sizes
            | {"timestamp": 0, "paramMap": parameters, "defaultParamMap": {}}
        )

    chosen = {
        parameter.name: value
        for parameter, value in estimator.extractParamMap().items()
    }
    files.create_text(
        spark,
        f"{path}/metadata/part-00000",
        described(f"classification.{kind.__name__}", chosen),
    )
    trees = [
        (number, described(_TREE_MODEL_CLASSES[kind], {}), weight)
        for number, weight in enumerate(weights)
    ]
    listed = create_small_table(
        spark, trees, "treeID int, metadata string, weights double"
    )
    listed.coalesce(1).write.parquet(f"{path}/treesMetadata")
    spark.createDataFrame(nodes, _NODE_SCHEMA, verifySchema=False).write.parquet(
        f"{path}/data"
    )
    return kind.load(path)
