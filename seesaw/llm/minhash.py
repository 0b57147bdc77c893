"""Detect near-duplicate documents with an inverted index join on MinHash signature coordinates.

1. Convert each text to a set of word shingles and a signature. Deduplicate identical sets into one node.
2. Index every node by each of its (coordinate, value) pairs and compute the length of each posting list.
3. Apply a prefix filter. Similar nodes collide in at least ``min_matches`` lists, so they share one of each node's
   ``coordinates - min_matches + 1`` shortest lists (its prefix). Most nodes share no prefix list and are pruned here.
4. Merge a node's prefix lists to generate its candidates. Its long lists are not scanned, only probed for those
   candidates to complete the collision count (Li, Lu and Lu, 2008).
5. Verify candidates with enough collisions on their full sets, unless they are already connected. Each task emits
   only the edges of a spanning forest.

Posting lists with the same minimum node ID are grouped into a cell and merged in one task, so each set is shuffled a
few times rather than once per list.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from seesaw.llm.arrays import (
    RaggedArray,
    EncodedTexts,
    to_matrix,
    apply_text_udf,
    splitmix64,
    to_struct_array,
)
from seesaw.llm.components import connected_components, with_representatives
from seesaw.llm.frames import (
    compute_num_chunks,
    select_as,
    place,
    store,
    stored,
    unwrap_rows,
    wrap_rows,
)

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """Similarity and search settings for MinHash near-duplicate detection.

    Texts are split into words on ASCII whitespace, and only A to Z are lowercased. Each text is represented by the set
    of 64-bit hashes of its ``shingle_words``-word shingles; a shorter text forms a single shingle. Two texts are near
    duplicates if the Jaccard similarity of their sets is at least ``threshold``. ``miss_rate`` bounds the false
    negative probability for a pair exactly at the threshold. Cells are split into chunks of about ``chunk_sets`` sets
    or ``chunk_shingles`` shingles; these limits bound task memory and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 128
    miss_rate: float = 1e-6
    chunk_sets: int = 512
    chunk_shingles: int = 1_000_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )
        if not self.min_matches:
            raise ValueError("too few coordinates for this threshold and miss rate")

    @cached_property
    def min_matches(self) -> int:
        """The highest collision count that can be required without exceeding ``miss_rate``, from the binomial CDF."""
        n, p = self.coordinates, self.threshold
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_rate for probability in cdf)

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def similar(self, overlap: np.ndarray, total_sizes: np.ndarray) -> np.ndarray:
        return (
            overlap * self._ratio.denominator
            >= (total_sizes - overlap) * self._ratio.numerator
        )

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return the sorted, distinct shingle hashes of each text."""
        words = EncodedTexts.split(pc.ascii_lower(texts)).hashes()
        remaining_words = np.repeat(words.offsets[1:], words.lengths) - np.arange(
            len(words.values)
        )
        hashes = words.values
        for step in range(1, self.shingle_words):
            hashes = splitmix64(hashes) + np.roll(words.values, -step) * (
                remaining_words > step
            )
        is_complete = remaining_words >= np.repeat(
            np.minimum(words.lengths, self.shingle_words), words.lengths
        )
        shingles = RaggedArray.of_lengths(
            splitmix64(hashes[is_complete]).view(np.int64),
            words.holding(is_complete).sums(),
        )
        for row in shingles:
            row.sort()
        is_first_occurrence = shingles.values != np.roll(shingles.values, 1)
        is_first_occurrence[shingles.offsets[:-1][shingles.lengths > 0]] = True
        return RaggedArray.of_lengths(
            shingles.values[is_first_occurrence],
            shingles.holding(is_first_occurrence).sums(),
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's set size, set digest and signature, with the coordinate hashed into each value."""
        sets = self.shingle_sets(texts)
        multipliers = splitmix64(np.arange(1, self.coordinates + 1)) | 1
        min_hashes = np.full((len(sets), self.coordinates), np.iinfo(np.uint64).max)
        for signature, shingles in zip(
            min_hashes, sets.holding(sets.values.view(np.uint64)), strict=True
        ):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = np.multiply.outer(
                    multipliers, shingles[start : start + _SHINGLE_BATCH_SIZE]
                )
                np.minimum(signature, permuted.min(axis=1), out=signature)
        tokens = splitmix64(min_hashes ^ multipliers).view(np.int64)
        return to_struct_array(
            size=sets.lengths,
            digest=pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
            ),
            signature=RaggedArray.of_lengths(
                tokens.ravel(), np.full(len(sets), self.coordinates)
            ).to_arrow(),
        )


def near_duplicate_groups(
    docs: DataFrame,
    method: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near duplicates and return the ID, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ID in the row's connected component, and ``kept`` is true for rows with that ID.
    Null and blank texts have no shingles and match nothing. Long texts are not truncated. Each row is compared on its
    own text, even if its ID is duplicated. ``component_id`` is null only if the component has no non-null ID. Other
    columns are ignored, and empty input produces an empty result.
    """
    components = _assign_components(
        select_as(docs, doc=place(id_column, text_column), text=text_column), method
    )
    return components.select(
        col("doc.id").alias(id_column),
        col("size").alias("n_shingles"),
        col("head.id").alias("component_id"),
        col("doc.id").eqNullSafe(col("head.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group in ``near_duplicate_groups``: the one with the smallest ID, with all columns."""
    rows = wrap_rows(docs, doc=place(id_column, text_column), text=text_column)
    duplicates = _assign_components(rows.select("doc", "text"), method).filter(
        "doc != head"
    )
    return unwrap_rows(
        rows.drop("text").join(duplicates, "doc", "left_anti").dropDuplicates(["doc"]),
        {},
    )


@stored
def _assign_components(docs: DataFrame, method: MinHash) -> DataFrame:
    """Return each ``doc`` with its shingle set ``size`` and its component's representative (``head``)."""
    spark = docs.sparkSession
    sketch = apply_text_udf(
        spark, method.sketch, "text", "size long, digest binary, signature array<long>"
    )
    sketches = store(
        select_as(docs, doc="doc", sketch=sketch).select("doc", "sketch.*")
    )
    non_empty = sketches.filter("size > 0")
    nodes = non_empty.groupBy("digest", "size").agg(
        F.min("doc").alias("first"), first("signature").alias("signature")
    )
    nodes = store(nodes.withColumn("node", monotonically_increasing_id()))

    candidates = (
        _find_prefix_candidates(nodes, method)
        .join(nodes, "node")
        .join(docs.withColumnRenamed("doc", "first"), "first")
    )
    shingles = apply_text_udf(
        spark,
        lambda texts: method.shingle_sets(texts).to_arrow(),
        "text",
        "array<long>",
    )
    candidates = store(
        candidates.dropDuplicates(["first"])
        .withColumn("shingles", shingles)
        .drop("text")
    )

    representatives = with_representatives(
        nodes.select("node", "digest", "first"), _find_components(candidates, method)
    )
    clustered = non_empty.join(representatives, "digest").select("doc", "size", "head")
    return clustered.union(sketches.filter("size = 0").select("doc", "size", "doc"))


@stored
def _find_prefix_candidates(nodes: DataFrame, method: MinHash) -> DataFrame:
    """Return the nodes that share a posting list in their prefix, with those lists and their ``cells``.

    ``typical`` is a centrality score: the total length of all posting lists that the node shares with other nodes.
    """
    postings = select_as(nodes, node="node", token=explode("signature"))
    list_stats = postings.groupBy("token").agg(
        count("*").alias("length"), F.min("node").alias("cell")
    )
    shared_postings = postings.join(store(list_stats.filter("length > 1")), "token")
    sorted_lists = sort_array(collect_list(struct("length", "token", "cell")))
    lists_by_node = shared_postings.groupBy("node").agg(
        sorted_lists.alias("lists"), F.sum("length").alias("typical")
    )
    # Singleton lists would sort first but are already filtered out, so the prefix is all but the last min_matches - 1.
    prefix_length = F.size("lists") - method.min_matches + 1
    prefix = F.slice("lists", 1, prefix_length)
    candidates = lists_by_node.filter(prefix_length > 0)
    return select_as(
        candidates,
        node="node",
        typical="typical",
        prefix=prefix.token,
        cells=array_distinct(prefix.cell),
    )


def _find_components(candidates: DataFrame, method: MinHash) -> DataFrame:
    """Find edges between the nodes of each cell and return the connected components.

    The first pass searches each chunk independently, together with the cell's most central node (the anchor). This
    connects most of a large near-duplicate group at linear cost. The second pass compares the nodes outside the cell's
    largest component against all other chunks.
    """
    members = candidates.select(
        "node", "size", "typical", explode("cells").alias("cell")
    )
    anchor = max_by("node", struct("typical", "node"))
    num_chunks = greatest(
        _num_chunks(col("size"), method),
        compute_num_chunks(count("*"), method.chunk_sets),
    )
    cells = members.groupBy("cell").agg(
        num_chunks.alias("chunks"), anchor.alias("anchor")
    )
    large_cells = store(cells.filter("chunks > 1"))

    hashed_chunk = array(coalesce(pmod(xxhash64("node"), "chunks"), lit(0)))
    chunks = when(expr("node = anchor"), sequence(lit(0), col("chunks") - 1)).otherwise(
        hashed_chunk
    )
    assignments = members.join(large_cells, "cell", "left")
    assignments = select_as(
        assignments, node="node", component="node", cell="cell", chunk=explode(chunks)
    )
    edges = store(
        _find_edges(assignments.withColumn("other", col("chunk")), candidates, method)
    )
    components = connected_components(edges)
    if large_cells.isEmpty():
        return components

    assignments = _assign_cross_component_tiles(
        members.join(large_cells, "cell", "left_semi"), components, method
    )
    extra_edges = store(_find_edges(assignments, candidates, method))
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(edges.union(extra_edges))
    )


def _num_chunks(size: Column, method: MinHash) -> Column:
    """Return the number of chunks needed for the sets with a non-null ``size``."""
    return ceil(
        greatest(count(size) / method.chunk_sets, F.sum(size) / method.chunk_shingles)
    )


def _assign_cross_component_tiles(
    members: DataFrame, components: DataFrame, method: MinHash
) -> DataFrame:
    """Pair the chunks of nodes outside a cell's largest component with each other and with the chunks inside it."""
    members = store(
        members.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    component_sizes = members.groupBy("cell", "component").count()
    largest_components = store(
        component_sizes.groupBy("cell").agg(
            max_by("component", struct("count", "component")).alias("bulk")
        )
    )
    members = members.join(largest_components, "cell")

    in_largest = col("component") == col("bulk")
    outer_chunks, inner_chunks = (
        _num_chunks(when(condition, col("size")), method)
        for condition in (~in_largest, in_largest)
    )
    cells = store(
        members.groupBy("cell")
        .agg(outer_chunks.alias("outer"), inner_chunks.alias("inner"))
        .filter("outer > 0")
    )
    outer_chunks = col("outer")
    inner_chunks = col("inner")
    node_hash = xxhash64("node")
    return select_as(
        members.join(cells, "cell"),
        node="node",
        component="component",
        cell="cell",
        chunk=when(in_largest, outer_chunks + pmod(node_hash, inner_chunks)).otherwise(
            pmod(node_hash, outer_chunks)
        ),
        other=explode(
            sequence(
                lit(0),
                when(in_largest, outer_chunks).otherwise(outer_chunks + inner_chunks)
                - 1,
            )
        ),
    )


def _find_edges(
    assignments: DataFrame, candidates: DataFrame, method: MinHash
) -> DataFrame:
    """Find the edges in every tile. Each assignment puts a node of ``chunk`` in the (``chunk``, ``other``) tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _Tile(
            tile.sort_by([("chunk", "descending"), ("typical", "descending")]), method
        ).spanning_links()

    rows = assignments.join(
        candidates.select("node", "typical", "prefix", "signature", "shingles"), "node"
    )
    tiles = rows.withColumns(
        {"low": least("chunk", "other"), "high": greatest("chunk", "other")}
    )
    return tiles.groupBy("cell", "low", "high").applyInArrow(
        find_tile_edges, "a long, b long"
    )


class _Tile:
    """In-memory similarity join over one chunk or a pair of chunks.

    With one chunk, each node is compared with the nodes before it. With two, the second chunk probes the first.
    """

    def __init__(self, rows: pa.Table, method: MinHash):
        self.method = method
        self.nodes = rows["node"].to_numpy()
        self.components = rows["component"].to_numpy().copy()
        self.signatures = to_matrix(rows["signature"])
        chunks = rows["chunk"].to_numpy()
        self.first_chunk = int((chunks == chunks[0]).sum())

        prefixes = RaggedArray.of_lists(rows["prefix"])
        _, list_ids, list_lengths = np.unique(
            prefixes.values, return_inverse=True, return_counts=True
        )
        self.prefixes = prefixes.holding(list_ids)
        self.postings = RaggedArray.of_lengths(
            prefixes.owners[np.argsort(list_ids, kind="stable")], list_lengths
        )

        # Drop shingles that occur in only one set of the tile, since they cannot be part of any intersection.
        sets = RaggedArray.of_lists(rows["shingles"])
        _, shingle_ids, shingle_counts = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        is_shared = shingle_counts[shingle_ids] > 1
        self.sizes = sets.lengths
        self.common_sizes = sets.holding(is_shared).sums()
        self.common = RaggedArray.of_lengths(shingle_ids[is_shared], self.common_sizes)
        self.last_holder = np.full(len(shingle_counts), -1, np.int32)

    def spanning_links(self) -> pa.Table:
        edges = []
        for node in range(
            self.first_chunk if self.first_chunk < len(self.nodes) else 1,
            len(self.nodes),
        ):
            pending, batch_size = self._candidates(node), 1
            while len(pending):
                for neighbor in self._confirmed(node, pending[:batch_size]):
                    if self.components[neighbor] != self.components[node]:
                        self.components[self.components == self.components[node]] = (
                            self.components[neighbor]
                        )
                        edges.append((node, neighbor))
                pending = pending[batch_size:]
                batch_size = batch_size * 8
                pending = pending[self.components[pending] != self.components[node]]
        endpoints = self.nodes[np.array(edges, np.int64).reshape(-1, 2)]
        return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})

    def _candidates(self, node: int) -> np.ndarray:
        """Return the nodes in other components that have enough collisions, sorted by descending collision count."""
        prefix_matches = np.flatnonzero(
            np.bincount(self.postings.take(self.prefixes[node]).values)
        )
        candidates = prefix_matches[
            (prefix_matches < min(node, self.first_chunk))
            & (self.components[prefix_matches] != self.components[node])
        ]
        max_overlap = np.minimum(self.common_sizes[candidates], self.common_sizes[node])
        candidates = candidates[
            self.method.similar(max_overlap, self.sizes[candidates] + self.sizes[node])
        ]
        collisions = (self.signatures[candidates] == self.signatures[node]).sum(axis=1)
        return candidates[
            np.argsort(-collisions)[: (collisions >= self.method.min_matches).sum()]
        ]

    def _confirmed(self, node: int, candidates: np.ndarray) -> np.ndarray:
        self.last_holder[self.common[node]] = node
        candidate_shingles = self.common.take(candidates)
        overlap = candidate_shingles.holding(
            self.last_holder[candidate_shingles.values] == node
        ).sums()
        return candidates[
            self.method.similar(overlap, self.sizes[candidates] + self.sizes[node])
        ]
