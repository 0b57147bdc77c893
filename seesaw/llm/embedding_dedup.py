"""Near-duplicate vector detection using p-stable LSH (Datar et al., 2004) and exact cosine verification.

For unit vectors, a cosine similarity of c equals a Euclidean distance of ``sqrt(2 - 2 c)``. Each hash table quantises
several Gaussian projections of the unit vector, and vectors that match on all of them share a bucket. Bucketing
shuffles only ids. Buckets with the same minimum node id are merged into one candidate group (a cell), and vectors are
joined back only for nodes in a cell. Large cells are split into chunks, and each pair of chunks (a tile) is compared in
a task of bounded size. Tasks return neighbour counts and a spanning forest instead of the matching pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from seesaw.llm.arrays import RaggedArray, to_matrix, splitmix64
from seesaw.llm.components import (
    connected_components,
    find_component_roots,
    with_representatives,
)
from seesaw.llm.frames import compute_num_chunks, select_as, store, stored
from seesaw.llm.vectors import is_finite
from seesaw.workspace import ship_library

# Quantisation step width, as a multiple of the maximum distance between near duplicates.
BUCKET_WIDTH_IN_RADII = 5.0


@dataclass(frozen=True)
class PStableLSH:
    """A p-stable locality-sensitive hash family for unit vectors."""

    tables: int
    projections: int
    step: float
    seed: int

    @classmethod
    def sized(
        cls, num_vectors: int, threshold: float, miss_rate: float, seed: int
    ) -> PStableLSH:
        """Choose enough projections to make false collisions rare, and enough tables to meet ``miss_rate``."""
        radius = max(math.sqrt(2 - 2 * threshold), 1e-3)
        bucket_width = BUCKET_WIDTH_IN_RADII * radius
        num_projections = math.ceil(
            math.log(num_vectors + 2)
            / -math.log(_collision_probability(bucket_width / math.sqrt(2)))
        )
        num_tables = math.ceil(
            math.log(miss_rate)
            / math.log1p(
                -(_collision_probability(BUCKET_WIDTH_IN_RADII) ** num_projections)
            )
        )
        return cls(num_tables, num_projections, bucket_width, seed)

    def buckets(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's bucket key in every hash table."""
        rows = RaggedArray.of_lists(vectors)
        keys = np.zeros((len(rows), self.tables), np.int64)
        for dim in np.unique(rows.lengths):
            indices = np.flatnonzero(rows.lengths == dim)
            unit_vectors = _rescale_vectors(rows.take(indices).values.reshape(-1, dim))
            unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
            rng = np.random.default_rng([self.seed, dim])
            for table in range(self.tables):
                directions = rng.normal(size=(dim, self.projections))
                offsets = rng.random(self.projections)
                bins = np.floor(unit_vectors @ directions / self.step + offsets).astype(
                    np.int64
                )
                salts = rng.integers(2**62, size=self.projections)
                keys[indices, table] = (
                    splitmix64(bins + salts).sum(axis=1).view(np.int64)
                )
        return RaggedArray.of_lengths(
            keys.ravel(), np.full(len(rows), self.tables)
        ).to_arrow()


@stored
def near_duplicate_vectors(
    rows: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    miss_rate: float = 1e-6,
    chunk_vectors: int = 1024,
    seed: int = 42,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors and return the id, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if their vectors have the same dimension and a cosine similarity of at least ``threshold`` in
    double precision. If ``within`` names a column, they must also have the same non-null value in it. Pairs below the
    threshold are never linked, and a pair at the threshold is missed with probability at most ``miss_rate``, regardless
    of table size. ``component_id`` is the smallest id in the row's connected component, and rows with that id are kept.
    ``chunk_vectors`` limits the work per task and does not affect the result.

    Null, empty, zero and non-finite vectors have no links. Duplicate rows are treated like any others and link to each
    other. A null id is used as the component id only if the component has no other id. Other columns are ignored, and
    empty input returns an empty result.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and the miss rate between 0 and 1"
        )
    ship_library(rows.sparkSession)
    rows = select_as(rows, id=id_column, scope=within or lit(0), vector=vector_column)
    is_valid = (
        col("scope").isNotNull()
        & is_finite("vector")
        & exists("vector", lambda x: x != 0)
    )
    digest = struct(
        *(
            xxhash64(lit(half), "scope", "vector").alias(half)
            for half in ("low", "high")
        )
    )
    valid_df = rows.filter(is_valid).withColumn("digest", digest)

    first_aggs = [first(name).alias(name) for name in ("scope", "vector")]
    nodes = valid_df.groupBy("digest").agg(
        F.min("id").alias("first"), count("*").alias("copies"), *first_aggs
    )
    nodes = store(nodes.withColumn("node", monotonically_increasing_id()))
    cells_df = _assign_buckets(
        nodes, PStableLSH.sized(nodes.count(), threshold, miss_rate, seed)
    )
    matches_df = store(_verify_buckets(cells_df, nodes, threshold, chunk_vectors))

    components_df = connected_components(
        select_as(matches_df, a="node", b="root").filter("a != b")
    )
    degrees_df = matches_df.groupBy("node").agg(F.sum("partners").alias("partners"))
    clusters_df = with_representatives(
        nodes.drop("scope", "vector"), components_df
    ).join(degrees_df, "node", "left")
    num_links = coalesce("partners", lit(0)) + col("copies") - 1
    result_df = select_as(
        valid_df.join(clusters_df, "digest"),
        id="id",
        n_links=num_links,
        component_id="head",
    )
    result_df = result_df.union(rows.filter(~is_valid).select("id", lit(0), "id"))
    return result_df.withColumn("kept", expr("id <=> component_id")).withColumnRenamed(
        "id", id_column
    )


@stored
def _assign_buckets(nodes: DataFrame, family: PStableLSH) -> DataFrame:
    """Return each ``node`` that shares a bucket with another, along with its ``cells`` (at most one per hash table)."""

    def compute_bucket_keys(vectors: pa.Array) -> pa.Array:
        return family.buckets(vectors)

    hashed_df = nodes.select(
        "node",
        "scope",
        explode(arrow_udf(compute_bucket_keys, "array<long>")("vector")).alias("key"),
    )
    postings_df = select_as(hashed_df, node="node", bucket=xxhash64("scope", "key"))
    buckets_df = postings_df.groupBy("bucket").agg(
        F.min("node").alias("cell"), count("*").alias("members")
    )
    candidates_df = postings_df.join(
        store(buckets_df.filter("members > 1").drop("members")), "bucket"
    )
    return candidates_df.groupBy("node").agg(collect_set("cell").alias("cells"))


def _verify_buckets(
    cells_df: DataFrame, nodes: DataFrame, threshold: float, chunk_vectors: int
) -> DataFrame:
    """Return one row per tile and linked ``node``, with its tile-local ``partners`` count and component ``root``."""

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, threshold)

    members_df = cells_df.select("node", explode("cells").alias("cell"))
    large_cells_df = (
        members_df.groupBy("cell")
        .agg(compute_num_chunks(count("*"), chunk_vectors).alias("chunks"))
        .filter("chunks > 1")
    )
    assignments_df = select_as(
        members_df.join(store(large_cells_df), "cell", "left").fillna(1, "chunks"),
        node="node",
        cell="cell",
        chunk=pmod(xxhash64("node"), "chunks"),
        other=explode(sequence(lit(0), col("chunks") - 1)),
    )
    joined_df = assignments_df.join(cells_df, "node").join(
        nodes.select("node", "copies", "scope", "vector"), "node"
    )
    tiles_df = joined_df.withColumns(
        {"low": least("chunk", "other"), "high": greatest("chunk", "other")}
    )
    grouped = tiles_df.withColumn("length", size("vector")).groupBy(
        "cell", "low", "high", "scope", "length"
    )
    return grouped.applyInArrow(verify, "node long, partners long, root long")


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
    nodes, chunks, copies = (
        tile[name].to_numpy() for name in ("node", "chunk", "copies")
    )
    left = np.flatnonzero(chunks == low)
    right = np.flatnonzero(chunks == high)
    vectors = _rescale_vectors(to_matrix(tile["vector"]))
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    is_linked = (
        vectors[left]
        @ vectors[right].T
        / np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
        >= threshold
    )
    if low == high:
        is_linked = np.triu(is_linked, 1)
    if is_linked.any():
        # A pair can share several cells. Count it only in the one with the lowest id to avoid double counting.
        earlier_cells = _membership_matrix(
            RaggedArray.of_lists(tile["cells"]), below=cell
        )
        is_linked &= earlier_cells[left] @ earlier_cells[right].T == 0

    row_indices, col_indices = np.nonzero(is_linked)
    src, dst = left[row_indices], right[col_indices]
    degrees = (
        np.bincount(src, copies[dst], len(nodes))
        + np.bincount(dst, copies[src], len(nodes))
    ).astype(np.int64)
    roots = nodes[find_component_roots(src, dst, len(nodes))]
    has_links = degrees > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "partners": degrees[has_links],
            "root": roots[has_links],
        }
    )


def _membership_matrix(cells: RaggedArray, below: int) -> np.ndarray:
    """Build a binary node-by-cell matrix for cells with an id less than ``below`` and at least two of these nodes."""
    cell_ids, cell_indices, cell_sizes = np.unique(
        cells.values, return_inverse=True, return_counts=True
    )
    cell_mask = (cell_ids < below) & (cell_sizes > 1)
    entry_mask = cell_mask[cell_indices]
    memberships = np.zeros((len(cells), cell_mask.sum()), np.float32)
    memberships[
        cells.owners[entry_mask], np.cumsum(cell_mask)[cell_indices[entry_mask]] - 1
    ] = 1
    return memberships


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, preserving cosines while avoiding over- or underflow in squares."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points collide in one projection, given the bucket width to distance ratio."""
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )
