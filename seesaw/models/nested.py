"""Score the sub-models nested in a fitted ensemble, using each game's leaf indices.

A smaller forest is a prefix of a larger one, a shallow tree is a pruned deep tree, and an early-stopped boosting run is
a prefix of a longer run. MLlib therefore fits only the largest model and outputs each game's leaf indices. A lookup
table of each leaf's value in each sub-model then gives all scores in one pass without a shuffle. The table holds a
few numbers per leaf, so its size is bounded by that of the ensemble, which MLlib already sends to the same tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    exp,
    posexplode,
    posexplode_outer,
)

from seesaw.models.settings import Forest
from seesaw.workspace import create_scratch_folder, scratch_scope

_SAVED_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurityStats: array<double>, rawCount: bigint, "
    "leftChild: int, rightChild: int>"
)


@dataclass(frozen=True)
class Nodes:
    """An ensemble's nodes as flat arrays, ordered by tree and then in preorder to match MLlib's leaf indices.

    For a forest, ``statistics`` starts with the weights of the two classes. ``children`` is undefined for leaves.
    """

    roots: np.ndarray
    children: np.ndarray
    is_leaf: np.ndarray
    rows: np.ndarray
    prediction: np.ndarray
    statistics: np.ndarray

    @classmethod
    def of(cls, spark: SparkSession, ensemble: Transformer) -> Nodes:
        """Save the ensemble and read its nodes back, since MLlib has no other public way to access them."""
        with scratch_scope():
            path = f"{create_scratch_folder(spark, 'trees')}/model"
            ensemble.save(path)
            table = (
                spark.read.schema(_SAVED_NODE_SCHEMA)
                .parquet(f"{path}/data")
                .select("treeID", "nodeData.*")
                .toArrow()
            )
        table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
        node_ids = table["id"].to_numpy()
        children = np.transpose([table["leftChild"], table["rightChild"]])
        root_offsets = np.arange(len(table)) - node_ids
        return cls(
            roots=np.flatnonzero(node_ids == 0),
            children=root_offsets[:, None] + children,
            is_leaf=children[:, 0] < 0,
            rows=table["rawCount"].to_numpy(),
            prediction=table["prediction"].to_numpy(),
            statistics=table["impurityStats"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1),
        )

    @property
    def first_leaves(self) -> np.ndarray:
        """The leaf offset of each tree: the number of leaves in all preceding trees."""
        return (np.cumsum(self.is_leaf) - self.is_leaf)[self.roots]

    def cut_back(self, max_depth: int, min_leaf_rows: int) -> np.ndarray:
        """Map each leaf of a forest to the node on its path that provides its prediction after pruning.

        A node is not split at ``max_depth`` or if it has too few rows for two leaves, and a child with fewer than
        ``min_leaf_rows`` rows falls back to its parent. As in MLlib, splits whose leaves all predict the same class
        are also pruned.
        """
        return self.answering(np.array([max_depth]), np.array([min_leaf_rows]))[
            self.is_leaf, 0
        ]

    def answering(
        self,
        depths: np.ndarray,
        min_rows: np.ndarray,
        is_mixed: np.ndarray | bool = False,
    ) -> np.ndarray:
        """Vectorized ``cut_back``, returning one row per node and one column per pair of depth and leaf size limits.

        ``is_mixed`` flags leaves that are placeholders for subtrees predicting both classes.
        """
        effective_nodes = np.repeat(
            np.arange(len(self.rows))[:, None], len(depths), axis=1
        )
        for level, parents in enumerate(self._splits_by_level):
            children = self.children[parents]
            can_split = (self.rows[parents, None] >= 2 * min_rows) & (level < depths)
            keep_child = can_split[:, None] & (self.rows[children, None] >= min_rows)
            effective_nodes[children] = np.where(
                keep_child, children[..., None], effective_nodes[parents, None]
            )
        class_bitmask = np.where(
            is_mixed, 0b11, (1 << self.prediction.astype(np.uint8))[effective_nodes]
        )
        for parents in reversed(self._splits_by_level):
            left, right = self.children[parents].T
            class_bitmask[parents] = class_bitmask[left] | class_bitmask[right]
        for parents in self._splits_by_level:
            children = self.children[parents]
            keep_split = class_bitmask[parents, None] == 0b11
            effective_nodes[children] = np.where(
                keep_split, effective_nodes[children], effective_nodes[parents, None]
            )
        return effective_nodes

    @cached_property
    def _splits_by_level(self) -> list[np.ndarray]:
        splits, frontier = [], self.roots
        while len(frontier):
            splits.append(frontier[~self.is_leaf[frontier]])
            frontier = self.children[splits[-1]].ravel()
        return splits


def score_sub_forests(
    forest: Transformer, examples_df: DataFrame, settings: Sequence[Forest]
) -> DataFrame:
    """Score each example under each setting, using the forest's first trees pruned with ``cut_back``.

    Returns one row per example and setting, with the setting's index in ``place`` and the score in ``y_prob``.
    """
    nodes = Nodes.of(examples_df.sparkSession, forest)
    limits = sorted({(setting.depth, setting.leaf_rows) for setting in settings})
    class_probs = nodes.statistics / nodes.statistics.sum(axis=1, keepdims=True)
    votes = np.concatenate([class_probs[nodes.cut_back(*limit)].T for limit in limits])
    lookups = [
        (2 * limits.index((s.depth, s.leaf_rows)) + label, s.trees)
        for s in settings
        for label in (0, 1)
    ]
    sums = col("sums")
    probabilities = (
        sums[i + 1] / (sums[i] + sums[i + 1]) for i in range(0, len(lookups), 2)
    )
    sums_df = _sum_over_trees(forest, nodes, examples_df, votes, lookups)
    return sums_df.select(
        "*", posexplode(array(*probabilities)).alias("place", "y_prob")
    ).drop("sums")


def score_boosting_rounds(gbt_model: Transformer, examples_df: DataFrame) -> DataFrame:
    """Return staged predictions: one row per example and 1-based ``boosting_round``, with ``y_prob`` at that round."""
    nodes = Nodes.of(examples_df.sparkSession, gbt_model)
    tree_weights = gbt_model.treeWeights
    margins = nodes.prediction * np.repeat(
        tree_weights, np.diff([*nodes.roots, len(nodes.prediction)])
    )
    lookups = [(0, num_rounds) for num_rounds in range(1, len(tree_weights) + 1)]
    sums_df = _sum_over_trees(
        gbt_model, nodes, examples_df, margins[None, nodes.is_leaf], lookups
    )
    staged_df = sums_df.select(
        "*", posexplode_outer("sums").alias("boosting_round", "margin")
    )
    # MLlib's margin is half the log-odds.
    score_cols = {
        "boosting_round": col("boosting_round") + 1,
        "y_prob": 1 / (1 + exp(-2 * col("margin"))),
    }
    return staged_df.withColumns(score_cols).drop("sums", "margin")


def _sum_over_trees(
    ensemble: Transformer,
    nodes: Nodes,
    examples_df: DataFrame,
    tables: np.ndarray,
    lookups: Sequence[tuple[int, int]],
) -> DataFrame:
    """Replace ``features`` with a ``sums`` array that has one element per lookup.

    Each lookup is a ``(table index, n)`` pair, and sums that table's leaf values over the first ``n`` trees.
    """
    tables_bc = examples_df.sparkSession.sparkContext.broadcast(
        (tables, nodes.first_leaves)
    )
    table_ids, tree_counts = np.transpose(lookups)

    @arrow_udf("array<double>")
    def sum_leaf_values(leaf_ids: pa.Array) -> pa.Array:
        leaf_tables, leaf_offsets = tables_bc.value
        leaves = (
            leaf_ids.flatten()
            .to_numpy()
            .astype(np.int64)
            .reshape(-1, len(leaf_offsets))
            + leaf_offsets
        )
        sums = np.empty((len(leaves), len(table_ids)))
        for table_id, table in enumerate(leaf_tables):
            sums[:, table_ids == table_id] = table[leaves].cumsum(axis=1)[
                :, tree_counts[table_ids == table_id] - 1
            ]
        return pa.ListArray.from_arrays(
            np.arange(0, sums.size + 1, len(table_ids), np.int32), sums.ravel()
        )

    leaves_df = ensemble.transform(examples_df, {ensemble.leafCol: "leaves"})
    return leaves_df.select(
        *examples_df.drop("features").columns,
        sum_leaf_values(vector_to_array("leaves")).alias("sums"),
    )
