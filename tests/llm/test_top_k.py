"""Test k-d tree top-k search against brute-force scoring of every candidate."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, lit

from seesaw.llm import top_k as search
from seesaw.llm.top_k import Euclidean, InnerProduct, KDTree, top_k
from seesaw.llm.vectors import quantise
from seesaw.workspace import create_small_table
from tests.llm.support import sorted_tuples

SCORE_FUNCTIONS = {
    InnerProduct: lambda a, b: a @ b,
    Euclidean: lambda a, b: -((a - b) ** 2).sum(),
}


@pytest.mark.parametrize("metric", SCORE_FUNCTIONS)
@pytest.mark.parametrize(
    "sizes", [{}, {"shard_rows": 70, "block_rows": 9, "leaf_size": 3}]
)
def test_matches_brute_force_with_many_ties(spark, metric, sizes):
    rng = np.random.default_rng(1)
    points = rng.integers(-3, 4, size=(450, 3))
    points[::3] = points[0]
    vectors = dict(zip(rng.permutation(450).tolist(), points, strict=True))
    expected = []
    for query_id in range(0, 450, 10):
        scored = sorted(
            (-int(SCORE_FUNCTIONS[metric](vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:5], 1)
        ]
    df = create_small_table(
        spark,
        zip(vectors, points.tolist(), strict=True),
        "vec_id long, embedding array<long>",
    )
    assert sorted_tuples(
        top_k(df, df.filter("vec_id % 10 = 0"), 5, metric, **sizes)
    ) == sorted_tuples(expected)


@pytest.mark.parametrize("metric", SCORE_FUNCTIONS)
def test_bounds_and_score_thresholds_prune_most_leaves(metric):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(4096, 3))
    queries = rng.normal(size=(40, 3))
    tree = KDTree(np.arange(4096), points, leaf_size=16)
    ids, scores = tree.search(queries, 4, metric, np.full(40, -np.inf))
    assert np.array_equal(ids, np.argsort(-metric.scores(queries, points))[:, :4])
    baseline_scans = tree.leaves_scanned
    assert baseline_scans < 0.05 * 40 * len(tree.leaves)

    _, thresholded_scores = tree.search(
        queries, 4, metric, (scores[:, 0] + scores[:, 1]) / 2
    )
    assert (
        np.isfinite(thresholded_scores).sum() == 40
        and tree.leaves_scanned - baseline_scans < baseline_scans
    )


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 0.5]),
        (1, [0.5, 0.5]),
        (2, [0.0, 0.0]),
        (3, [1.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [
        (4, None),
        (5, []),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
    ]
    df = create_small_table(spark, rows, "vec_id long, embedding array<float>")
    df = df.withColumns(
        {"embedding": quantise("embedding", 256), "score": lit("extra"), "id": lit(1)}
    )
    actual = top_k(df, df.filter("vec_id IS NULL OR vec_id != 2"), 5)
    assert sorted_tuples(actual) == [
        (0, 1, 1, 32640),
        (0, 2, 1, 32640),
        (0, 3, 2, 0),
        (1, 1, 0, 32640),
        (1, 2, 2, 0),
    ]
    assert (
        top_k(df.limit(0), df, 5).collect() == top_k(df, df.limit(0), 5).collect() == []
    )


def test_scores_are_exact_beyond_double_precision(spark):
    large_value = 2**30
    df = create_small_table(
        spark,
        [(0, [large_value, 1]), (1, [large_value, 1]), (2, [large_value, 2])],
        "vec_id long, embedding array<long>",
    )
    assert sorted_tuples(top_k(df, df.filter("vec_id = 0"), 2)) == [
        (0, 1, 2, large_value**2 + 2),
        (0, 2, 1, large_value**2 + 1),
    ]


def test_handles_multiple_query_batches_with_tiles_sized_by_bytes(spark):
    points = np.random.default_rng(3).integers(-99, 99, size=(2500, 4))
    scores = (points @ points.T).astype(float)
    np.fill_diagonal(scores, -np.inf)
    expected = [
        (query_id, 1, int(row.argmax()), int(row.max()))
        for query_id, row in enumerate(scores)
    ]
    df = create_small_table(
        spark, enumerate(points.tolist()), "vec_id long, embedding array<long>"
    )
    assert sorted_tuples(top_k(df, df, 1, tile_bytes=50_000)) == sorted_tuples(expected)


def test_100k_queries_fit_in_one_block(spark):
    queries = spark.range(100_000).select(array_repeat("id", 64).alias("embedding"))
    assert search._count_partitions(queries, "embedding", None, 64 << 20, fewest=1) == 1
