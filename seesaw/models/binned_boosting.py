"""Histogram-based gradient boosting for large datasets that follows MLlib's algorithm and produces an MLlib model.

MLlib processes each game as a separate object and shuffles histograms for every level of every tree of every model.
Here, each level takes one pass over the binned blocks. The pass is shared by several models and only aggregates the
smaller child of each split. The driver collects only histograms, which scale with tree size rather than row count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from seesaw.models.binned import (
    HASH_BUCKETS,
    Block,
    Tree,
    sample_features,
    accumulate_histograms,
)
from seesaw.models.saved_trees import as_ensemble, to_node_records, variance_gains
from seesaw.models.settings import TREE_BINS, Boosting
from seesaw.workspace import settle_worker

CHECKPOINT_ROUNDS = 20
# Above this many bins across all blocks, histograms are reduced with a shuffle before being collected to the driver.
MOST_COLLECTED_BINS = 500_000

# Residuals are rounded to multiples of this step so that their sums are exact.
_QUANTISATION_STEP = 2.0**-24
_GAIN_TOLERANCE = 1e-20
# Per-node statistics: game count, total weight, and weighted sums of residuals and squared residuals.
_TOTALS = _GAMES, _WEIGHT, _SUM, _SQUARES = range(4)

# A block and its per-game margins, keyed by model index, for models that have completed at least one round.
type Scored = tuple[Block, dict[int, np.ndarray]]


def fit_boosted_trees(
    blocks: RDD[Block],
    configs: Sequence[Boosting],
    num_features: int,
    class_counts: tuple[int, int],
) -> list[list[Tree]]:
    """Train an independent tree ensemble for each config. ``class_counts`` is (negatives, positives)."""
    ensembles: list[list[Tree]] = [[] for _ in configs]
    scored_rdd = blocks.map(lambda block: (block, {}))
    previous_rdd = None
    for round_idx in range(max(settings.rounds for settings in configs)):
        active_configs = {
            model_idx: settings
            for model_idx, settings in enumerate(configs)
            if round_idx < settings.rounds
        }
        if round_idx:
            updates = {
                model_idx: (
                    ensembles[model_idx][-1],
                    _tree_weight(settings, round_idx - 1),
                )
                for model_idx, settings in active_configs.items()
            }
            previous_rdd = scored_rdd
            scored_rdd = _update_scores(scored_rdd, updates).persist(
                StorageLevel.MEMORY_AND_DISK
            )
            if round_idx % CHECKPOINT_ROUNDS == 0:
                scored_rdd.checkpoint()
        for model_idx, tree in _grow_round(
            scored_rdd, active_configs, round_idx, num_features, class_counts
        ).items():
            ensembles[model_idx].append(tree)
        if previous_rdd is not None:
            previous_rdd.unpersist()
    scored_rdd.unpersist()
    return ensembles


def _tree_weight(settings: Boosting, round_idx: int) -> float:
    """Return the learning rate, or 1.0 for the first tree, which is fitted directly to the labels."""
    return float(settings.learning_rate) if round_idx else 1.0


def _node_predictions(tree: Tree) -> np.ndarray:
    return _node_means(tree, _SUM)


def _node_means(tree: Tree, stat_idx: int) -> np.ndarray:
    weights = tree.totals[:, _WEIGHT]
    return np.divide(
        tree.totals[:, stat_idx], weights, out=np.zeros(len(weights)), where=weights > 0
    )


def _update_scores(
    scored_rdd: RDD[Scored], updates: Mapping[int, tuple[Tree, float]]
) -> RDD[Scored]:
    def update_margins(scored_block: Scored) -> Scored:
        settle_worker()
        block, margins = scored_block
        deltas = {
            model_idx: (weight * _node_predictions(tree)).take(tree.route(block.bins))
            for model_idx, (tree, weight) in updates.items()
        }
        return block, {
            model_idx: margins.get(model_idx, 0.0) + deltas[model_idx]
            for model_idx in deltas
        }

    return scored_rdd.map(update_margins)


def _grow_round(
    scored_rdd: RDD[Scored],
    configs: Mapping[int, Boosting],
    round_idx: int,
    num_features: int,
    class_counts: tuple[int, int],
) -> dict[int, Tree]:
    trees = {model_idx: Tree(len(_TOTALS)) for model_idx in configs}
    pending_nodes = {model_idx: np.array([0]) for model_idx in configs}
    pending_siblings = {}
    while pending_nodes:
        requests = {
            model_idx: (trees[model_idx], nodes, configs[model_idx].row_share)
            for model_idx, nodes in pending_nodes.items()
        }
        for model_idx, histograms in _compute_histograms(
            scored_rdd, requests, round_idx, num_features
        ).items():
            tree, nodes = trees[model_idx], pending_nodes.pop(model_idx)
            if model_idx in pending_siblings:
                siblings, parent_histograms = pending_siblings.pop(model_idx)
                nodes = np.concatenate([nodes, siblings])
                histograms = np.concatenate(
                    [histograms, parent_histograms - histograms], axis=-1
                )
            split_positions = _split(
                tree, nodes, histograms, configs[model_idx], round_idx, class_counts
            )
            if len(split_positions) and tree.level[-1] < configs[model_idx].max_depth:
                left = tree.left[nodes[split_positions]]
                right_is_smaller = (
                    tree.totals[left + 1, _GAMES] < tree.totals[left, _GAMES]
                )
                pending_nodes[model_idx] = left + right_is_smaller
                pending_siblings[model_idx] = (
                    left + ~right_is_smaller,
                    histograms[..., split_positions],
                )
    return trees


def _compute_histograms(
    scored_rdd: RDD[Scored],
    requests: Mapping[int, tuple[Tree, np.ndarray, float]],
    round_idx: int,
    num_features: int,
) -> dict[int, np.ndarray]:
    """Sum counts, residuals and squared residuals per model, with shape (feature, bin, statistic, label, node)."""

    def aggregate_block(scored_block: Scored) -> Iterator[tuple[int, np.ndarray]]:
        settle_worker()
        block, margins = scored_block
        buckets = (
            block.lots(round_idx)
            if any(subsample_rate < 1 for *_, subsample_rate in requests.values())
            else 0
        )
        for model_idx, (tree, nodes, subsample_rate) in requests.items():
            node_positions = tree.places_in(nodes).take(tree.route(block.bins))
            game_indices = np.flatnonzero(
                (node_positions >= 0) & (buckets < subsample_rate * HASH_BUCKETS)
            )
            labels = block.labels.take(game_indices).astype(np.int64)
            stride = np.int64(2 * len(nodes))
            residuals = (
                2 * (2 * labels - 1 - np.tanh(margins[model_idx].take(game_indices)))
                if round_idx
                else 2.0 * labels - 1
            )
            stat_values = [
                None,
                *(
                    np.rint(values / _QUANTISATION_STEP) * _QUANTISATION_STEP
                    for values in (residuals, residuals**2)
                ),
            ]
            offsets = labels * len(nodes) + node_positions.take(game_indices)
            histograms = np.empty((num_features, TREE_BINS, len(stat_values), stride))
            for feature, bins in enumerate(block.bins):
                flat_indices = bins.take(game_indices) * stride + offsets
                for stat_idx, values in enumerate(stat_values):
                    histograms[feature, :, stat_idx] = np.bincount(
                        flat_indices, values, TREE_BINS * stride
                    ).reshape(TREE_BINS, stride)
            yield model_idx, histograms.reshape(
                num_features, TREE_BINS, len(stat_values), 2, len(nodes)
            )

    bins_per_block = (
        num_features * TREE_BINS * sum(len(nodes) for _, nodes, _ in requests.values())
    )
    if bins_per_block * scored_rdd.getNumPartitions() > MOST_COLLECTED_BINS:
        return (
            scored_rdd.flatMap(aggregate_block)
            .reduceByKey(np.add, len(requests))
            .collectAsMap()
        )
    return scored_rdd.flatMap(aggregate_block).reduceByKeyLocally(np.add)


def _split(
    tree: Tree,
    nodes: np.ndarray,
    histograms: np.ndarray,
    settings: Boosting,
    round_idx: int,
    class_counts: tuple[int, int],
) -> np.ndarray:
    """Split nodes to maximize the reduction in weighted residual variance."""
    (negatives, positives), num_features, level = (
        class_counts,
        len(histograms),
        tree.level[-1],
    )
    neg_hist = histograms[..., 0, :]
    pos_hist = histograms[..., 1, :]
    cumulative = accumulate_histograms(
        np.concatenate(
            [
                (neg_hist + pos_hist)[:, :, :1],
                neg_hist + pos_hist * (negatives / positives),
            ],
            axis=2,
        )
    )
    (left_count, left_weight, left_sum), totals = (
        cumulative[:, :, stat_idx] for stat_idx in (_GAMES, _WEIGHT, _SUM)
    ), cumulative[0, -1]
    is_valid = (
        np.minimum(left_count, totals[_GAMES] - left_count) >= settings.min_leaf_weight
    ) & (level < settings.max_depth)
    numerator = np.square(left_sum * totals[_WEIGHT] - totals[_SUM] * left_weight)
    denominator = left_weight * (totals[_WEIGHT] - left_weight) * totals[_WEIGHT] ** 2
    gains = np.divide(
        numerator,
        denominator,
        out=np.zeros_like(numerator),
        where=is_valid & (denominator > 0),
    )
    gains[gains < max(settings.min_split_gain / sum(class_counts), _GAIN_TOLERANCE)] = 0
    candidate_features = sample_features(
        num_features,
        math.ceil(settings.feature_share * num_features),
        len(nodes),
        round_idx,
        level,
    )
    cumulative, gains = np.take_along_axis(
        cumulative, candidate_features[:, None, None], 0
    ), np.take_along_axis(gains, candidate_features[:, None], 0)
    return tree.split(nodes, candidate_features, cumulative, gains)


def to_gbt_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    edges: Sequence[np.ndarray],
    settings: Boosting,
    num_games: int,
) -> GBTClassificationModel:
    """Convert trained trees to an MLlib ``GBTClassificationModel``."""

    def build_records(tree: Tree) -> list[tuple]:
        means = _node_predictions(tree)
        counts = tree.totals[:, _GAMES].astype(np.int64)
        gains = variance_gains(tree, tree.totals[:, _WEIGHT], means)
        variances = _node_means(tree, _SQUARES) - means**2
        return to_node_records(
            tree,
            edges,
            gains,
            means,
            variances.clip(0),
            tree.totals[:, _WEIGHT:],
            counts,
        )

    nodes_rdd = spark.sparkContext.parallelize(enumerate(trees), 1).flatMapValues(
        build_records
    )
    weights = [_tree_weight(settings, round_idx) for round_idx in range(len(trees))]
    return as_ensemble(
        spark,
        GBTClassificationModel,
        settings.estimator(num_games),
        nodes_rdd,
        weights,
        len(edges),
    )
