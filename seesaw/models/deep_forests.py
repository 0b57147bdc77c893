"""Distributed training and held-out scoring for random forests with many nodes or large training sets.

MLlib sends every node through the driver and scans all games for each batch of nodes, so its cost for deep trees is
quadratic in the number of games. Here only a tree's top levels (the "crown": nodes with more than ``BRANCH_GAMES``
games) are split using histograms aggregated over all blocks. Below that, games are shuffled by subtree ("branch"), and
each subtree is grown in a single task (Panda et al., "PLANET", 2009). During hyperparameter search, that task scores
the held-out games routed to the subtree and then discards it, so the full forest is never collected. Training follows
MLlib: Poisson bootstrap, per-split feature sampling, weighted Gini gain, and pruning of splits whose leaves all predict
the same class.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import TYPE_CHECKING

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from seesaw.models.binned import (
    HASH_BUCKETS,
    Block,
    Tree,
    compute_bin_edges,
    sample_features,
    build_blocks,
    accumulate_histograms,
)
from seesaw.models.nested import Nodes
from seesaw.models.saved_trees import as_ensemble, to_node_records, variance_gains
from seesaw.models.settings import TREE_BINS, Forest
from seesaw.workspace import materialize, settle_worker

if TYPE_CHECKING:
    from seesaw.models.training import Fold, TrainingSet

# MLlib trains forests whose maximum leaf count and total bootstrap sample size are both within these limits.
MOST_LEAVES = 250_000
MAX_BOOTSTRAP_SAMPLES = 10_000_000
BRANCH_GAMES = 50_000
GAMES_PER_TASK = 1_000_000

# Votes are fixed-point integers up to this value, so their sum does not depend on aggregation order.
_VOTE_SCALE = 2**16
# Lookup table from a game's hash bucket to its Poisson bootstrap count.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_BOOTSTRAP_COUNTS = np.searchsorted(
    _POISSON_CDF, (np.arange(HASH_BUCKETS) + 0.5) / HASH_BUCKETS
).astype(np.uint8)
_FEATURE_SUBSET_STRATEGIES = {"sqrt": math.sqrt, "log2": math.log2, "all": int}


def should_grow_by_subtree(forest: Forest, games: int) -> bool:
    """Return whether to train the forest with this module instead of MLlib, given the number of games."""
    is_large = (
        forest.trees * min(games, 2**forest.depth) > MOST_LEAVES
        or forest.trees * games > MAX_BOOTSTRAP_SAMPLES
    )
    return (
        is_large
        and forest.depth > 0
        and forest.max_features in _FEATURE_SUBSET_STRATEGIES
    )


def fit_forest(
    training: TrainingSet,
    forest: Forest,
    bin_edges: Sequence[np.ndarray],
    blocks: RDD[Block],
) -> RandomForestClassificationModel:
    """Fit a random forest on the training set's ``blocks`` and return it as an MLlib model."""
    spark = training.rows.sparkSession
    class_weights = _class_weights(training)
    builder = _TreeBuilder(forest, len(bin_edges), class_weights, BRANCH_GAMES)
    aggregator = _VoteAggregator(builder, builder.crowns(blocks), [forest], 0)

    def build_node_records(entry: tuple[int, tuple]) -> Iterator[tuple]:
        tree_id, ((tree,), subtrees) = entry
        for root, subtree in subtrees:
            tree.graft(root, subtree)
        effective_nodes = _tree_to_nodes(tree, class_weights).answering(
            *aggregator.limits.T
        )[:, 0]
        tree.prune(effective_nodes == np.arange(len(effective_nodes)))
        nodes = _tree_to_nodes(tree, class_weights)
        probs = _positive_probabilities(nodes)
        # Binary Gini impurity is twice the variance of the label.
        gains = 2 * variance_gains(tree, nodes.statistics.sum(axis=1), probs)
        node_stats = (
            nodes.prediction.astype(float),
            2 * probs * (1 - probs),
            nodes.statistics,
            nodes.rows.astype(int),
        )
        return (
            (tree_id, node)
            for node in to_node_records(tree, bin_edges, gains, *node_stats)
        )

    samples = blocks.flatMap(aggregator.deal_training).groupByKey(
        _count_tasks(training, forest)
    )
    tops = spark.sparkContext.parallelize(enumerate(aggregator.crowns))
    node_rdd = tops.cogroup(
        samples.map(lambda kv: aggregator.grow(*kv)), tops.getNumPartitions()
    ).flatMap(build_node_records)
    estimator = forest.estimator(training.size)
    tree_weights = [1.0] * forest.trees
    model = as_ensemble(
        spark,
        RandomForestClassificationModel,
        estimator,
        node_rdd,
        tree_weights,
        len(bin_edges),
    )
    node_rdd.cleanShuffleDependencies()
    return model


def score_held_out_fold(
    fold: Fold, forest: Forest, settings: Sequence[Forest]
) -> DataFrame:
    """Train ``forest`` on the other folds and score the held-out fold under each setting.

    Returns a materialized DataFrame of ``y_true``, ``place`` and ``y_prob``, as in ``nested.score_sub_forests``.
    """
    training = fold.others
    spark = fold.held_out.sparkSession
    features = training.preprocessor.features
    bin_edges = compute_bin_edges(training.rows, features, training.size)
    blocks = build_blocks(training.rows, features, bin_edges, training.size)
    held_out = build_blocks(fold.held_out, features, bin_edges, fold.held_out.count())
    indexed = held_out.mapPartitionsWithIndex(
        lambda number, partition: ((number, block) for block in partition)
    )
    block_sizes = indexed.mapValues(lambda block: len(block.labels)).collectAsMap()

    builder = _TreeBuilder(
        forest, len(features), _class_weights(training), BRANCH_GAMES
    )
    aggregator = _VoteAggregator(
        builder, builder.crowns(blocks), settings, held_out.getNumPartitions()
    )
    num_tasks = _count_tasks(training, forest)
    by_subtree = blocks.flatMap(aggregator.deal_training).cogroup(
        indexed.flatMap(aggregator.deal_held_out), num_tasks
    )
    votes = by_subtree.mapPartitions(aggregator.branch_votes).partitionBy(
        aggregator.blocks + 1
    )
    sums = votes.mapPartitions(
        lambda part: aggregator.add_up(part, block_sizes)
    ).persist(StorageLevel.MEMORY_AND_DISK)
    mixed = dict(sums.filter(lambda kv: kv[0] == aggregator.blocks).values().collect())

    scored = (
        indexed.leftOuterJoin(sums, aggregator.blocks)
        .values()
        .flatMap(lambda pair: aggregator.scores(*pair, mixed))
    )
    wide_df = spark.createDataFrame(
        scored, "y_true boolean, scores array<double>", verifySchema=False
    )
    scores_df = materialize(
        wide_df.select("y_true", posexplode("scores").alias("place", "y_prob"))
    )
    for cached_rdd in (sums, blocks, held_out):
        cached_rdd.unpersist()
    scored.cleanShuffleDependencies()
    return scores_df


def _class_weights(training: TrainingSet) -> tuple[float, float]:
    return training.size / (2 * training.negatives), training.size / (
        2 * training.positives
    )


def _count_tasks(training: TrainingSet, forest: Forest) -> int:
    parallelism = training.rows.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(forest.trees * training.size / GAMES_PER_TASK), parallelism)


def _tree_to_nodes(tree: Tree, class_weights: tuple[float, float]) -> Nodes:
    weights = tree.totals * class_weights
    children = tree.left[:, None] + [0, 1]
    return Nodes(
        np.array([0]),
        children,
        tree.is_leaf,
        tree.totals.sum(axis=1),
        weights.argmax(axis=1),
        weights,
    )


def _positive_probabilities(nodes: Nodes) -> np.ndarray:
    return nodes.statistics[:, 1] / np.where(
        nodes.rows > 0, nodes.statistics.sum(axis=1), 1
    )


@dataclass(frozen=True)
class _TreeBuilder:
    """Grows trees level by level. Node totals are negative and positive counts, to which ``class_weights`` apply."""

    forest: Forest
    features: int
    class_weights: tuple[float, float]
    branch_games: int

    def crowns(self, blocks: RDD[Block]) -> list[Tree]:
        """Grow the top levels of all trees, making one pass over the data per level."""
        frontier = {
            tree_id: (Tree(2), np.array([0])) for tree_id in range(self.forest.trees)
        }
        tops = {}
        while frontier:
            expanded = self._next_level(blocks, frontier)
            frontier = {}
            for tree_id, top, children in expanded:
                tops[tree_id], large_nodes = (
                    top,
                    children[top.totals[children].sum(axis=1) > self.branch_games],
                )
                if len(large_nodes):
                    frontier[tree_id] = top, large_nodes
        return [tops[tree_id] for tree_id in range(self.forest.trees)]

    def _next_level(
        self, blocks: RDD[Block], frontier: dict[int, tuple[Tree, np.ndarray]]
    ) -> list[tuple]:
        candidates = {
            tree_id: self._tried(top, nodes, tree_id, 0)
            for tree_id, (top, nodes) in frontier.items()
        }

        def compute_block_histograms(block: Block) -> Iterator[tuple[int, np.ndarray]]:
            settle_worker()
            for tree_id, (top, nodes) in frontier.items():
                counts = _BOOTSTRAP_COUNTS[block.lots(tree_id)]
                slots = top.places_in(nodes)[top.route(block.bins)]
                rows = np.flatnonzero((counts > 0) & (slots >= 0))
                histograms = _compute_histograms(
                    block.bins,
                    block.labels,
                    counts,
                    rows,
                    slots[rows],
                    candidates[tree_id],
                )
                yield tree_id, histograms.astype(np.float64)

        def split_nodes(
            number: int, histograms: np.ndarray
        ) -> tuple[int, Tree, np.ndarray]:
            top, nodes = frontier[number]
            return number, top, self._split(top, nodes, candidates[number], histograms)

        return (
            blocks.flatMap(compute_block_histograms)
            .reduceByKey(np.add)
            .map(lambda kv: split_nodes(*kv))
            .collect()
        )

    def branch_roots(self, top: Tree) -> np.ndarray:
        """Return the leaves of a tree's top levels whose subtrees are each grown in a single task."""
        is_small = top.totals.sum(axis=1) <= self.branch_games
        return self._growable(
            top, np.flatnonzero(top.is_leaf & is_small & (top.level > 0))
        )

    def branch(self, cells: np.ndarray, number: int, root: int, level: int) -> Tree:
        """Grow the subtree at ``root`` of tree ``number``.

        ``cells`` has one column per game: its feature bins, followed by its label and bootstrap count.
        """
        tree = Tree(2, level)
        nodes = np.array([0])
        bins = cells[:-2]
        rows = np.arange(cells.shape[1])
        slots = np.zeros(cells.shape[1], np.int64)
        while len(nodes):
            candidates = self._tried(tree, nodes, number, root)
            children = self._split(
                tree,
                nodes,
                candidates,
                _compute_histograms(bins, *cells[-2:], rows, slots, candidates),
            )
            slots = tree.places_in(children).take(
                tree.descend(nodes.take(slots), bins, rows)
            )
            nodes = children
            rows = rows[slots >= 0]
            slots = slots[slots >= 0]
        return tree

    def _tried(
        self, tree: Tree, nodes: np.ndarray, number: int, root: int
    ) -> np.ndarray:
        subset_size = max(
            math.ceil(
                _FEATURE_SUBSET_STRATEGIES[self.forest.max_features](self.features)
            ),
            1,
        )
        return sample_features(
            self.features, subset_size, len(nodes), number, root, tree.level[-1]
        )

    def _split(
        self,
        tree: Tree,
        nodes: np.ndarray,
        candidates: np.ndarray,
        histograms: np.ndarray,
    ) -> np.ndarray:
        """Split nodes by Gini gain (up to a constant factor per node) and return the children that can still split."""
        cumulative = accumulate_histograms(histograms)
        first_child = len(tree.left)
        dtype = _count_dtype(cumulative[0, -1].max())
        pos_weight = self.class_weights[1] / self.class_weights[0]
        gains = np.empty(cumulative[:, :, 0].shape, dtype)
        for i, left_counts in enumerate(cumulative):
            left_neg, left_pos = np.ascontiguousarray(left_counts.swapaxes(0, 1), dtype)
            right_neg = left_neg[-1] - left_neg
            right_pos = left_pos[-1] - left_pos
            weight_product = (left_neg + left_pos * pos_weight) * (
                right_neg + right_pos * pos_weight
            )
            gains[i] = np.square(left_pos * right_neg - left_neg * right_pos) / (
                weight_product + 1e-30
            )
            if self.forest.leaf_rows > 1:
                gains[i] *= (
                    np.minimum(left_neg + left_pos, right_neg + right_pos)
                    >= self.forest.leaf_rows
                )
        tree.split(nodes, candidates, cumulative, gains)
        return self._growable(tree, np.arange(first_child, len(tree.left)))

    def _growable(self, tree: Tree, nodes: np.ndarray) -> np.ndarray:
        return nodes[
            tree.totals[nodes].all(axis=1) & (tree.level[nodes] < self.forest.depth)
        ]


def _count_dtype(max_count: float) -> type:
    """Use float32, which halves the work, if it represents the counts exactly; otherwise use float64."""
    return np.float32 if max_count < 2**24 else np.float64


def _compute_histograms(
    bins: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    games: np.ndarray,
    slots: np.ndarray,
    candidates: np.ndarray,
) -> np.ndarray:
    """Sum the bootstrap ``counts`` of ``games`` by candidate feature, bin, label and node.

    ``games`` holds indices into the data, and ``slots`` the position of each game's node among the nodes being split.
    """
    num_nodes = candidates.shape[1]
    weights = counts.take(games).astype(np.float64)
    offsets = labels.take(games) * np.int64(num_nodes) + slots
    stride = np.int64(2 * num_nodes)
    histograms = np.empty(
        (len(candidates), TREE_BINS * stride), _count_dtype(weights.sum())
    )
    for i, features in enumerate(candidates):
        if len(candidates) == len(bins):
            feature_bins = bins[i].take(games)
        else:
            feature_bins = bins.take((features * bins.shape[1]).take(slots) + games)
        histograms[i] = np.bincount(
            feature_bins * stride + offsets, weights, TREE_BINS * stride
        )
    return histograms.reshape(len(candidates), TREE_BINS, 2, num_nodes)


class _VoteAggregator:
    """Aggregates tree votes over ``num_blocks`` blocks of held-out games, for each sub-forest setting.

    A subtree is "mixed" under a setting if its leaves predict both classes, in which case it casts its own vote.
    Otherwise it is pruned, and the vote comes from the top levels of the tree.
    """

    def __init__(
        self,
        builder: _TreeBuilder,
        tops: list[Tree],
        settings: Sequence[Forest],
        num_blocks: int,
    ):
        self.grower = builder
        self.crowns = tops
        self.blocks = num_blocks
        self.roots = [builder.branch_roots(top) for top in tops]
        self.first_branches = [0, *accumulate(map(len, self.roots))]
        self.trees = np.array([setting.trees for setting in settings])
        self.limits = np.array(
            [(setting.depth, setting.leaf_rows) for setting in settings]
        )

    def deal_training(self, block: Block) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the block's bootstrap samples, keyed by subtree ID."""
        for tree_id in range(len(self.crowns)):
            counts = _BOOTSTRAP_COUNTS[block.lots(tree_id)]
            samples = np.vstack([block.bins, block.labels, counts]).take(
                np.flatnonzero(counts), axis=1
            )
            for subtree_id, rows in self._by_branch(tree_id, samples[:-2]):
                yield subtree_id, samples.take(rows, axis=1)

    def deal_held_out(self, numbered: tuple[int, Block]) -> Iterator[tuple[int, tuple]]:
        """Yield a held-out block's games as ``(block ID, row indices, bins)``, keyed by subtree ID."""
        block_id, block = numbered
        for tree_id in range(len(self.crowns)):
            for subtree_id, rows in self._by_branch(tree_id, block.bins):
                yield subtree_id, (
                    block_id,
                    rows.astype(np.int32),
                    block.bins.take(rows, axis=1),
                )

    def _by_branch(
        self, number: int, bins: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        top = self.crowns[number]
        leaves = top.route(bins).astype(np.min_scalar_type(len(top.left)))
        by_node = np.split(
            np.argsort(leaves, kind="stable"),
            np.bincount(leaves, minlength=len(top.left)).cumsum(),
        )
        for subtree_id, root in enumerate(
            self.roots[number], self.first_branches[number]
        ):
            if len(by_node[root]):
                yield subtree_id, by_node[root]

    def grow(
        self, subtree_id: int, samples: Iterable[np.ndarray]
    ) -> tuple[int, tuple[int, Tree]]:
        """Grow a subtree to the maximum depth of any setting using its tree. Returns ``(tree ID, (root, subtree))``."""
        settle_worker()
        tree_id = int(np.searchsorted(self.first_branches, subtree_id, "right")) - 1
        root = self.roots[tree_id][subtree_id - self.first_branches[tree_id]]
        max_depth = int(self.limits[tree_id < self.trees, 0].max(initial=0))
        builder = replace(
            self.grower, forest=replace(self.grower.forest, max_depth=max_depth)
        )
        return tree_id, (
            root,
            builder.branch(
                np.hstack(list(samples)),
                tree_id,
                root,
                self.crowns[tree_id].level[root],
            ),
        )

    def branch_votes(self, partition: Iterable[tuple]) -> Iterator[tuple[int, tuple]]:
        """Grow a partition's subtrees and yield their summed votes, keyed by block ID.

        Each subtree's per-setting mixed flags are yielded under the sentinel key ``self.blocks``.
        """
        votes_by_block = defaultdict(list)
        for subtree_id, (samples, held_out) in partition:
            tree_id, (_, subtree) = self.grow(subtree_id, samples)
            votes, is_mixed = self._votes(subtree, tree_id)
            yield self.blocks, (subtree_id, is_mixed)
            for block_id, rows, bins in held_out:
                votes_by_block[block_id].append(
                    (rows, votes[subtree.route(bins)] * is_mixed)
                )
        for block_id, partial_votes in votes_by_block.items():
            unique_rows = np.unique(np.concatenate([rows for rows, _ in partial_votes]))
            sums = np.zeros((len(unique_rows), len(self.trees)), np.int32)
            for rows, votes in partial_votes:
                sums[np.searchsorted(unique_rows, rows)] += votes
            yield block_id, (unique_rows, sums)

    def add_up(
        self, entries: Iterable[tuple[int, tuple]], block_sizes: dict[int, int]
    ) -> Iterator[tuple]:
        """Sum the output of ``branch_votes`` per block, passing the mixed flags through unchanged."""
        sums = {}
        for block_id, entry in entries:
            if block_id == self.blocks:
                yield block_id, entry
                continue
            if block_id not in sums:
                sums[block_id] = np.zeros(
                    (block_sizes[block_id], len(self.trees)), np.int64
                )
            rows, votes = entry
            sums[block_id][rows] += votes
        yield from sums.items()

    def scores(
        self,
        block: Block,
        subtree_votes: np.ndarray | None,
        mixed: dict[int, np.ndarray],
    ) -> Iterator[tuple]:
        """Add the votes from each tree's top levels, and return each game's label and per-setting probabilities."""
        sums = np.zeros((len(block.labels), len(self.trees)), np.int64)
        sums += 0 if subtree_votes is None else subtree_votes
        for tree_id, top in enumerate(self.crowns):
            is_mixed = np.zeros((len(top.left), len(self.trees)), bool)
            for subtree_id, root in enumerate(
                self.roots[tree_id], self.first_branches[tree_id]
            ):
                is_mixed[root] = mixed[subtree_id]
            sums += (self._votes(top, tree_id, is_mixed)[0] * ~is_mixed)[
                top.route(block.bins)
            ]
        return zip(
            block.labels.astype(bool).tolist(),
            map(np.ndarray.tolist, sums / (self.trees * _VOTE_SCALE)),
        )

    def _votes(
        self, tree: Tree, number: int, is_mixed: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each leaf's vote under each setting that uses this tree, and the tree's per-setting mixed flags."""
        nodes = _tree_to_nodes(tree, self.grower.class_weights)
        uses_tree = number < self.trees
        max_depths, min_leaf_rows = self.limits[uses_tree].T
        mixed_leaves = False if is_mixed is None else is_mixed[:, uses_tree]
        effective_nodes = nodes.answering(
            max_depths - tree.level[0], min_leaf_rows, mixed_leaves
        )
        votes = np.zeros((len(tree.left), len(uses_tree)), np.int32)
        has_splits = np.zeros(len(uses_tree), bool)
        votes[:, uses_tree] = np.rint(_VOTE_SCALE * _positive_probabilities(nodes))[
            effective_nodes
        ]
        has_splits[uses_tree] = effective_nodes.any(axis=0)
        return votes, has_splits
