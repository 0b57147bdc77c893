"""Exact top-k search using one KD-tree (Friedman, Bentley and Finkel, 1977) per shard of the candidates.

Each query first searches a single shard. The k-th score found there is a lower bound on its final top-k scores, and
the other shards use it to prune bounding boxes that cannot reach it. A task holds one shard and one block of queries,
so nothing is broadcast and both tables can be any size. Candidates are replicated per block and queries per shard, so
shards and blocks are made as large as a task can hold. Pruning is ineffective with many independent dimensions, in
which case the search scans nearly every leaf.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from seesaw.llm.arrays import to_matrix
from seesaw.llm.frames import select_as, store
from seesaw.llm.vectors import is_finite
from seesaw.workspace import ship_library

# Maximum number of queries that traverse a tree together. Limits the memory used by frontiers and scores.
QUERY_BATCH_SIZE = 1024
# Minimum leaf size and maximum number of leaves per tree, used when no leaf size is specified.
LEAF_POINTS = TREE_LEAVES = 128

_INT64_INFO = np.iinfo(np.int64)


class InnerProduct:
    """Scores points by their inner product with the query."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return queries @ points.T

    @staticmethod
    def bounds(queries: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """Return the maximum score within each query's bounding box, which is attained at a corner."""
        return np.maximum(queries * lows, queries * highs).sum(axis=1)


class Euclidean:
    """Scores points by negative squared distance, so the nearest point scores highest."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return np.stack([-((points - query) ** 2).sum(axis=1) for query in queries])

    @staticmethod
    def bounds(queries: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """Return the score of the nearest point within each query's bounding box."""
        return -((np.clip(queries, lows, highs) - queries) ** 2).sum(axis=1)


type Metric = type[InnerProduct] | type[Euclidean]


class KDTree:
    """A balanced KD-tree in which node ``i`` has children ``2 i + 1`` and ``2 i + 2``.

    Each node is split at the median of its widest dimension and stores the tight bounding box of its points.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int):
        self.first_leaf = (
            2 ** max(math.ceil(math.log2(len(points) / max(leaf_size, 2))), 0) - 1
        )
        nodes = [np.arange(len(points))]
        self.lows, self.highs = np.empty(
            (2, 2 * self.first_leaf + 1, points.shape[1]), points.dtype
        )
        for node, rows in enumerate(nodes):
            node_points = points[rows]
            self.lows[node], self.highs[node] = node_points.min(
                axis=0
            ), node_points.max(axis=0)
            if node < self.first_leaf:
                split_dim = np.argmax(self.highs[node] - self.lows[node])
                mid = len(rows) // 2
                nodes += np.split(
                    rows[np.argpartition(node_points[:, split_dim], mid)], [mid]
                )
        self.leaves = [(ids[rows], points[rows]) for rows in nodes[self.first_leaf :]]
        self.leaves_scanned = 0

    def search(
        self,
        queries: np.ndarray,
        k: int,
        metric: Metric,
        min_scores: np.ndarray,
        exclude_ids: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of each query's top ``k`` points that reach its minimum score.

        Unused slots have a score of -inf. All queries run a best-first search in lockstep: in each iteration, a query
        pops the node with the highest upper bound from its frontier, and stops once that bound is below its minimum
        score or its k-th score. A node with an equal bound is still visited, as it may hold a tie with a smaller id.
        """
        best_ids = np.full((len(queries), k), _INT64_INFO.max)
        best_scores = np.full((len(queries), k), -np.inf, queries.dtype)
        frontier = np.full((len(queries), len(self.lows)), -np.inf, queries.dtype)
        frontier[:, 0] = np.inf
        # Rounding can put a computed bound slightly below a computed score. The tolerance exceeds that error.
        magnitude = np.abs(queries) + np.maximum(
            np.abs(self.lows[0]), np.abs(self.highs[0])
        )
        tolerance = (
            (magnitude**2).sum(axis=1) * queries.shape[1] * np.finfo(queries.dtype).eps
        )

        active = np.arange(len(queries))
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            bounds = frontier[active, nodes]
            thresholds = np.maximum(best_scores[:, -1], min_scores)
            still_active = (bounds > -np.inf) & (
                bounds + tolerance[active] >= thresholds[active]
            )
            active = active[still_active]
            nodes = nodes[still_active]
            frontier[active, nodes] = -np.inf

            is_internal = nodes < self.first_leaf
            for children in (2 * nodes[is_internal] + 1, 2 * nodes[is_internal] + 2):
                boxes = self.lows[children], self.highs[children]
                frontier[active[is_internal], children] = metric.bounds(
                    queries[active[is_internal]], *boxes
                )

            scan_rows = active[~is_internal]
            ids, scores = self._scan(
                queries[scan_rows], nodes[~is_internal] - self.first_leaf, metric
            )
            scores[scores < thresholds[scan_rows, None]] = -np.inf
            if exclude_ids is not None:
                scores[ids == exclude_ids[scan_rows, None]] = -np.inf
            has_hits = (scores > -np.inf).any(axis=1)
            rows = scan_rows[has_hits]
            ids = np.hstack([best_ids[rows], ids[has_hits]])
            scores = np.hstack([best_scores[rows], scores[has_hits]])
            order = np.lexsort((ids, -scores))[:, :k]
            best_ids[rows], best_scores[rows] = np.take_along_axis(
                ids, order, 1
            ), np.take_along_axis(scores, order, 1)
        return best_ids, best_scores

    def _scan(
        self, queries: np.ndarray, leaves: np.ndarray, metric: Metric
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the points in each query's leaf, padded to fit the last (largest) leaf."""
        shape = len(queries), len(self.leaves[-1][0])
        ids = np.full(shape, _INT64_INFO.max)
        scores = np.full(shape, -np.inf, queries.dtype)
        for leaf in np.unique(leaves):
            rows, (leaf_ids, points) = np.flatnonzero(leaves == leaf), self.leaves[leaf]
            ids[rows, : len(leaf_ids)], scores[rows, : len(leaf_ids)] = (
                leaf_ids,
                metric.scores(queries[rows], points),
            )
        self.leaves_scanned += len(leaves)
        return ids, scores


def top_k(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    metric: Metric = InnerProduct,
    exclude_self: bool = True,
    tile_bytes: int = 64 << 20,
    shard_rows: int | None = None,
    block_rows: int | None = None,
    leaf_size: int | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, 1-based ``rank``, id and ``score``.

    Both tables need an integer id and a vector. If both have integer vectors, scores are exact longs clamped to that
    type's range; otherwise they are doubles. Ties are broken by the smaller id. With ``exclude_self``, candidates with
    the query's id are skipped. Unless ``shard_rows`` or ``block_rows`` is set, shards and blocks each hold up to
    ``tile_bytes`` of vectors. Shard, block and leaf sizes do not affect the result.

    Rows with a null id or a null, empty or non-finite vector are dropped. Only vectors of equal length are compared.
    Duplicate candidates can occupy several ranks. Queries are deduplicated by id, keeping the greatest vector. Other
    columns are ignored, and the result is empty if either table is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    ship_library(candidates.sparkSession)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    n_shards = _count_partitions(
        candidates, vector_column, shard_rows, tile_bytes, fewest=parallelism
    )
    n_blocks = _count_partitions(
        queries, vector_column, block_rows, tile_bytes, fewest=1
    )
    candidates, queries = (
        _usable(df, id_column, vector_column) for df in (candidates, queries)
    )
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (candidates, queries)
    )
    score_type = "long" if is_integral else "double"

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(
            query_table, candidate_table, k, metric, exclude_self, leaf_size
        )

    def search_shards(sharded_queries: DataFrame, n_blocks: int) -> DataFrame:
        tile_keys = ("shard", "block", "length")
        query_df = sharded_queries.withColumns(
            {"block": _hash_partition_id("block", n_blocks), "length": size("vector")}
        )
        candidate_df = candidates.withColumns(
            {"shard": _hash_partition_id("shard", n_shards), "length": size("vector")}
        )
        candidate_df = candidate_df.withColumn("block", explode(_index_array(n_blocks)))
        tiles = query_df.groupBy(*tile_keys).cogroup(candidate_df.groupBy(*tile_keys))
        return tiles.applyInArrow(
            search_tile, f"query_id long, id long, score {score_type}"
        )

    queries = store(
        queries.groupBy("id").agg(
            F.max("vector").alias("vector"),
            _hash_partition_id("shard", n_shards).alias("shard"),
        )
    )
    first_pass = store(
        search_shards(
            queries.withColumn("floor", lit(None).cast(score_type)),
            math.ceil(n_blocks / n_shards),
        )
    )
    kth_score = when(F.count("*") == k, F.min("score"))
    min_scores = first_pass.groupBy(col("query_id").alias("id")).agg(
        kth_score.alias("floor")
    )
    other_shards = explode(array_remove(_index_array(n_shards), col("shard")))
    second_pass = search_shards(
        queries.join(min_scores, "id", "left").withColumn("shard", other_shards),
        n_blocks,
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked = (
        first_pass.union(second_pass).withColumn("rank", rank).filter(col("rank") <= k)
    )
    return ranked.select("query_id", "rank", col("id").alias(id_column), "score")


def _count_partitions(
    df: DataFrame,
    vector_column: str,
    partition_rows: int | None,
    partition_bytes: int,
    fewest: int,
) -> int:
    if partition_rows:
        return math.ceil(df.count() / partition_rows) or 1
    n_components = df.agg(F.sum(array_size(vector_column))).first()[0] or 0
    return max(math.ceil(8 * n_components / partition_bytes), fewest)


def _usable(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    df = select_as(df, id=col(id_column).cast("long"), vector=vector_column)
    return df.filter(col("id").isNotNull() & is_finite("vector") & (size("vector") > 0))


def _hash_partition_id(salt: str, n_partitions: int) -> Column:
    return pmod(xxhash64("id", lit(salt)), lit(n_partitions)).cast("int")


def _index_array(count: int) -> Column:
    return sequence(lit(0), lit(count - 1))


def _search_tile(
    query_table: pa.Table,
    candidate_table: pa.Table,
    k: int,
    metric: Metric,
    exclude_self: bool,
    leaf_size: int | None,
) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "id": pa.int64(), "score": query_table["floor"].type}
    )
    if not len(query_table) or not len(candidate_table):
        return schema.empty_table()
    is_integral = pa.types.is_integer(query_table["floor"].type)
    queries = to_matrix(query_table["vector"])
    points = to_matrix(candidate_table["vector"])
    query_ids = query_table["id"].to_numpy()
    # Doubles represent integers exactly up to 2^53. Beyond that, use extended precision, which covers every long.
    max_magnitude = sum(
        max(float(matrix.max()), -float(matrix.min())) for matrix in (queries, points)
    )
    dtype = (
        np.longdouble
        if is_integral and max_magnitude**2 * points.shape[1] >= 2**53
        else np.float64
    )
    min_scores = np.where(
        query_table["floor"].is_valid(),
        query_table["floor"].fill_null(0).to_numpy().astype(dtype),
        -np.inf,
    )

    leaf_size = leaf_size or max(math.ceil(len(points) / TREE_LEAVES), LEAF_POINTS)
    tree = KDTree(candidate_table["id"].to_numpy(), points.astype(dtype), leaf_size)
    results = [
        tree.search(
            queries[batch].astype(dtype),
            k,
            metric,
            min_scores[batch],
            query_ids[batch] if exclude_self else None,
        )
        for batch in np.array_split(
            np.arange(len(queries)), math.ceil(len(queries) / QUERY_BATCH_SIZE)
        )
    ]
    ids, scores = map(np.vstack, zip(*results, strict=True))
    rows, cols = np.nonzero(scores > -np.inf)
    scores = scores[rows, cols]
    scores = (
        np.clip(scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        if is_integral
        else scores
    )
    return pa.table([query_ids[rows], ids[rows, cols], scores], schema=schema)
