"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from seesaw.llm.embedding_dedup import PStableLSH, near_duplicate_vectors
from seesaw.workspace import create_small_table
from tests.llm.support import smallest_in_component, sorted_tuples

SCHEMA = "vec_id long, embedding array<double>, label int"


def clustered_rows():
    """Generate clusters with cosines around the threshold. One has a third of the rows; some vectors are duplicates."""
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(40, 24))
    cluster_ids = np.where(rng.random(420) < 1 / 3, 0, rng.integers(40, size=420))
    vectors = centroids[cluster_ids] + rng.normal(size=(420, 24)) * rng.uniform(
        0.05, 0.2, (420, 1)
    )
    vectors = np.vstack(
        [vectors * rng.uniform(0.1, 9, (420, 1)), vectors[:20], vectors[:20]]
    )
    ids = rng.permutation(len(vectors)).tolist()
    return [
        (vec_id, vector.tolist(), int(rng.random() < 0.2))
        for vec_id, vector in zip(ids, vectors, strict=True)
    ]


@pytest.mark.parametrize("chunk_vectors", [512, 25])
def test_matches_brute_force_for_any_chunk_size(spark, chunk_vectors):
    rows = clustered_rows()
    normalized = [
        (vec_id, np.array(vector) / np.linalg.norm(vector), label)
        for vec_id, vector, label in rows
    ]
    edges = [
        (a[0], b[0])
        for a, b in combinations(normalized, 2)
        if a[2] == b[2] and a[1] @ b[1] >= 0.98
    ]
    degrees = Counter(node for edge in edges for node in edge)
    components = smallest_in_component(range(len(rows)), edges)
    result = near_duplicate_vectors(
        create_small_table(spark, rows, SCHEMA),
        within="label",
        chunk_vectors=chunk_vectors,
    )
    assert len(edges) > 2000
    assert sorted_tuples(result) == sorted_tuples(
        (node, degrees[node], min_id, node == min_id)
        for node, min_id in components.items()
    )


def test_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [7.0, None, 0.0],
        [7.0, math.nan, 0.0],
        [math.inf, 1.0, 0.0],
    ]
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    cases = [
        ((2, [7.0, 1.0, 0.0], 1), (2, 2, 1, False)),
        ((1, [7.0, 0.0, 1.0], 1), (1, 2, 1, True)),
        ((1, [7.0, 0.0, 1.0], 1), (1, 2, 1, True)),
        ((3, [7.0, 1.0], 1), (3, 0, 3, True)),
        ((4, [7.0, 1.0, 0.0], 2), (4, 0, 4, True)),
        ((5, [7.0, 1.0, 0.0], None), (5, 0, 5, True)),
        ((6, [7.0, 1.0, 0.0], None), (6, 0, 6, True)),
        ((7, [0.0, 1e300, 0.0], 1), (7, 1, 7, True)),
        ((None, [0.0, 1e-300, 0.0], 1), (None, 1, 7, False)),
    ]
    df = create_small_table(spark, rows + [row for row, _ in cases], SCHEMA)
    result = near_duplicate_vectors(
        df.withColumns({"id": lit(0), "kept": lit("extra")}), within="label"
    )
    assert sorted_tuples(result) == sorted_tuples(
        expected + [expected_row for _, expected_row in cases]
    )


def test_empty_input(spark):
    assert near_duplicate_vectors(create_small_table(spark, [], SCHEMA)).collect() == []


@pytest.mark.parametrize("vectors", [10**3, 10**9])
def test_lsh_collides_at_threshold_and_rarely_for_orthogonal_pairs(vectors):
    rng = np.random.default_rng(0)
    lsh = PStableLSH.sized(vectors, 0.98, 1e-6, seed=1)
    base, orthogonal = np.linalg.qr(rng.normal(size=(2000, 32, 2)))[0].transpose(
        2, 0, 1
    )
    near = 0.98 * base + math.sqrt(1 - 0.98**2) * orthogonal
    base, near, orthogonal = (
        np.array(lsh.buckets(pa.array(list(batch))).to_pylist())
        for batch in (base, near, orthogonal)
    )
    assert (base == near).any(axis=1).all()
    assert (base == orthogonal).mean() < 2 / vectors
