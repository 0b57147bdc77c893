"""Blocks of binned game features, one per Spark partition, and the decision trees trained on them.

Trees are built from exact sums, and games are sampled by a hash of their ID. Training is therefore deterministic
regardless of partitioning, so the number of blocks can scale with the cluster.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from seesaw.defaults import SEED
from seesaw.models.settings import TREE_BINS
from seesaw.workspace import get_shared_folder, ship_library

# As in MLlib, bin edges are computed from a sample of about this many games, then applied to all games.
EDGE_SAMPLE_SIZE = 10_000
FEWEST_BLOCK_GAMES = 10_000
MAX_GAMES_PER_BLOCK = 400_000
HASH_BUCKETS = 2**16
# Node IDs fit in one byte for trees with up to this many nodes.
MAX_SCANNED_NODES = 2**8

_NODE_FIELDS = ("totals", "level", "left", "feature", "cut")


@dataclass(frozen=True)
class Block:
    """One partition of games: ``bins`` (one row per feature), 0/1 ``labels``, and ``keys`` (hashed game IDs)."""

    bins: np.ndarray
    labels: np.ndarray
    keys: np.ndarray

    def lots(self, draw: int) -> np.ndarray:
        """Assign each game a pseudorandom bucket below ``HASH_BUCKETS``, determined only by its key and ``draw``."""
        mask, multiplier1, multiplier2 = (
            np.random.SeedSequence([SEED, draw]).generate_state(3, np.uint64) | 1
        )
        hashes = (self.keys ^ mask) * multiplier1
        return ((hashes ^ (hashes >> 32)) * multiplier2 >> 48).view(np.int64)


def compute_bin_edges(
    games: DataFrame, features: Sequence[str], size: int
) -> list[np.ndarray]:
    """Return each feature's bin edges as midpoints between sampled values. ``size`` is the row count of ``games``."""
    sample = (
        games.filter(xxhash64("game_id") % math.ceil(size / EDGE_SAMPLE_SIZE) == 0)
        .select(*features)
        .toArrow()
    )

    def compute_column_edges(column: pa.ChunkedArray) -> np.ndarray:
        values, counts = np.unique(column.to_numpy(), return_counts=True)
        bin_starts = np.arange(1, len(values))
        if len(values) > TREE_BINS:
            ranks = np.arange(1, TREE_BINS) * counts.sum() / TREE_BINS
            bin_starts = np.unique(
                np.searchsorted(counts.cumsum() - counts / 2, ranks).clip(
                    1, len(values) - 1
                )
            )
        return values[bin_starts - 1] / 2 + values[bin_starts] / 2

    return [compute_column_edges(column) for column in sample.columns]


def build_blocks(
    games: DataFrame, features: Sequence[str], edges: Sequence[np.ndarray], size: int
) -> RDD[Block]:
    """Bin about ``size`` preprocessed games into blocks balanced across cores. The caller must unpersist the RDD."""
    spark = games.sparkSession
    ship_library(spark)
    get_shared_folder(spark)
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(
        num_cores * math.ceil(size / num_cores / MAX_GAMES_PER_BLOCK),
        math.ceil(size / FEWEST_BLOCK_GAMES),
    )

    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            keys, labels, *values = (
                column.to_numpy()
                for column in pa.Table.from_batches(batch_list).columns
            )
            bins = np.stack(
                [
                    np.searchsorted(*pair).astype(np.uint8)
                    for pair in zip(edges, values, strict=True)
                ]
            )
            yield pa.record_batch(
                {
                    "block": [
                        pickle.dumps(
                            Block(bins, labels.astype(np.uint8), keys.view(np.uint64))
                        )
                    ]
                }
            )

    partitioned_df = games.select(
        xxhash64("game_id").alias("_key"), "y_true", *features
    ).repartition(num_partitions, "_key")
    blocks = partitioned_df.mapInArrow(bin_partition, "block binary").rdd.map(
        lambda row: pickle.loads(row["block"])
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    blocks.count()
    return blocks


def sample_features(
    features: int, subset_size: int, num_nodes: int, *seed: int
) -> np.ndarray:
    """Sample up to ``subset_size`` feature indices without replacement for each node, one column per node."""
    all_features = np.repeat(np.arange(features)[:, None], num_nodes, axis=1)
    return (
        all_features
        if subset_size >= features
        else np.random.default_rng([SEED, *seed]).permuted(all_features, axis=0)[
            :subset_size
        ]
    )


def accumulate_histograms(histograms: np.ndarray) -> np.ndarray:
    """Convert histograms of shape (feature, bin, statistic, node) to cumulative sums over the bins, in place."""
    for bin_idx in range(1, TREE_BINS):
        histograms[:, bin_idx] += histograms[:, bin_idx - 1]
    return histograms


class Tree:
    """A decision tree grown level-wise from a root at depth ``level``, with ``num_stats`` ``totals`` per node.

    A game is routed to node ``left``, or to ``left + 1`` if its bin for ``feature`` exceeds ``cut``. A leaf is its
    own left child, with a cut that no bin exceeds.
    """

    def __init__(self, num_stats: int, level: int = 0):
        self.totals = np.zeros((1, num_stats))
        self.level = np.array([level])
        self.left = np.array([0])
        self.feature = np.array([0])
        self.cut = np.array([TREE_BINS], np.uint8)

    @property
    def is_leaf(self) -> np.ndarray:
        return self.cut == TREE_BINS

    def descend(
        self, nodes: np.ndarray, bins: np.ndarray, games: np.ndarray
    ) -> np.ndarray:
        """Return the next node for each of ``games`` (column indices into ``bins``), given its current node."""
        game_bins = bins.take((self.feature * bins.shape[1]).take(nodes) + games)
        return self.left.take(nodes) + (game_bins > self.cut.take(nodes))

    def route(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf ID for each game."""
        if len(self.left) <= MAX_SCANNED_NODES:
            return self._sweep(bins)
        nodes = self.left[0] + (bins[self.feature[0]] > self.cut[0])
        game_indices = np.arange(bins.shape[1])
        for _ in range(self.level[0] + 1, self.level.max()):
            nodes = self.descend(nodes, bins, game_indices)
        return nodes

    def _sweep(self, bins: np.ndarray) -> np.ndarray:
        """Route games one split at a time. Comparing whole byte rows is much faster than per-game node lookups."""
        nodes = np.zeros(bins.shape[1], np.uint8)
        for node in np.flatnonzero(~self.is_leaf).tolist():
            offsets = (bins[self.feature[node]] > self.cut[node]).view(np.uint8)
            offsets += int(self.left[node]) - node
            offsets *= (nodes == node).view(np.uint8)
            nodes += offsets
        return nodes

    def places_in(self, nodes: np.ndarray) -> np.ndarray:
        """Map every node ID to its position in ``nodes``, or -1 if absent."""
        positions = np.full(len(self.left), -1)
        positions[nodes] = np.arange(len(nodes))
        return positions

    def split(
        self,
        nodes: np.ndarray,
        features: np.ndarray,
        below: np.ndarray,
        gains: np.ndarray,
    ) -> np.ndarray:
        """Apply each node's best split if its gain is positive, and return the split nodes' positions in ``nodes``.

        ``features`` comes from ``sample_features``, ``below`` comes from ``accumulate_histograms``, and ``gains`` has
        shape (feature, bin, node).
        """
        self.totals[nodes] = below[0, -1].T
        positions = np.flatnonzero(gains.max(axis=(0, 1)) > 0)
        best_candidates, best_bins = np.divmod(
            gains.reshape(-1, len(nodes)).argmax(axis=0)[positions], TREE_BINS
        )
        parents = nodes[positions]
        children = len(self.left) + np.arange(2 * len(positions))
        self.feature[parents], self.cut[parents], self.left[parents] = (
            features[best_candidates, positions],
            best_bins,
            children[::2],
        )
        left_totals = below[best_candidates, best_bins, :, positions]
        child_totals = np.hstack(
            [left_totals, self.totals[parents] - left_totals]
        ).reshape(-1, self.totals.shape[1])
        self.totals = np.vstack([self.totals, child_totals])
        self.level = np.concatenate([self.level, np.repeat(self.level[parents] + 1, 2)])
        self.left = np.concatenate([self.left, children])
        self.feature = np.concatenate([self.feature, np.zeros_like(children)])
        self.cut = np.concatenate(
            [self.cut, np.full(len(children), TREE_BINS, np.uint8)]
        )
        return positions

    def graft(self, leaf: int, subtree: Tree) -> None:
        """Replace ``leaf`` with ``subtree``."""
        for name in _NODE_FIELDS:
            values = getattr(self, name)
            subtree_values = getattr(subtree, name)
            if name == "left":
                subtree_values = np.where(
                    subtree_values == 0, leaf, subtree_values + len(values) - 1
                )
            values[leaf] = subtree_values[0]
            setattr(self, name, np.concatenate([values, subtree_values[1:]]))

    def prune(self, kept: np.ndarray) -> None:
        """Drop nodes where the ``kept`` mask is false. Each node must retain both of its children or neither."""
        self.cut[~kept[self.left]] = TREE_BINS
        self.left = (kept.cumsum() - 1)[
            np.where(self.is_leaf, np.arange(len(kept)), self.left)
        ]
        for name in _NODE_FIELDS:
            setattr(self, name, getattr(self, name)[kept])
