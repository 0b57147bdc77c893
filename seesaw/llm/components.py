"""Connected components of an edge list, computed by iterative graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, explode, least, lit, xxhash64

from seesaw.llm.frames import select_as, store, stored
from seesaw.workspace import ship_library

EDGES_PER_TASK = 1_000_000


@stored
def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the materialised edges (``a``, ``b``) with the smallest node ID in its ``component``.

    In each round, every task finds the local components of its edges and labels each with its smallest node. A node
    seen by several tasks produces edges between its local components, and those edges are the input to the next round.
    Edges are partitioned by a pseudo-randomly chosen endpoint, so even a long chain shrinks by a constant factor per
    round. The shuffle uses a rebalance hint to handle skew: the edges of a high-degree node are spread over many tasks,
    and a node collects at most one label per task.
    """
    spark = links.sparkSession
    ship_library(spark)
    labels_by_round: list[DataFrame] = []
    num_tasks = max(
        math.ceil(links.count() / links_per_task), spark.sparkContext.defaultParallelism
    )
    while num_tasks:
        partition_key = least(
            *(xxhash64(endpoint, lit(len(labels_by_round))) for endpoint in "ab")
        )
        partitioned_df = (
            select_as(links, a="a", b="b", owner=partition_key)
            .hint("rebalance", "owner")
            .coalesce(num_tasks)
        )
        local_roots_df = partitioned_df.mapInArrow(
            _contract_edges, "node long, root long"
        )
        labels_df = store(
            local_roots_df.groupBy("node").agg(
                F.min("root").alias("component"), collect_set("root").alias("roots")
            )
        )
        labels_by_round.append(labels_df.select("node", "component"))
        links = select_as(labels_df, a="component", b=explode("roots")).filter("a != b")
        num_tasks = math.ceil(links.count() / links_per_task)

    components_df = labels_by_round.pop()
    for previous_df in reversed(labels_by_round):
        joined_df = previous_df.join(
            select_as(components_df, component="node", final="component"),
            "component",
            "left",
        )
        components_df = select_as(
            joined_df, node="node", component=coalesce("final", "component")
        )
    return components_df


def with_representatives(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add a ``head`` column to ``nodes_df`` holding the minimum ``first`` value in each node's component."""
    members_df = store(nodes_df.select("node", "first").join(components_df, "node"))
    representatives_df = store(
        members_df.groupBy("component").agg(F.min("first").alias("head"))
    )
    mapping_df = members_df.join(representatives_df, "component").select("node", "head")
    return nodes_df.join(mapping_df, "node", "left").withColumn(
        "head", coalesce("head", "first")
    )


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the smallest node in its component, given edges (``src``, ``dst``)."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        roots = find_component_roots(*node_indices.reshape(2, -1), len(nodes))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})
