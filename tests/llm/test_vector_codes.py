"""Test ball-tree product quantisation against brute-force k-means. All vectors are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from seesaw.llm import queries
from seesaw.llm.ball_tree import BallTree, Codebook
from seesaw.llm.vector_codes import (
    TreeConfig,
    compress_vectors,
    decode_vectors,
    encode_vectors,
    read_codes,
    write_codes,
)
from seesaw.workspace import create_small_table
from tests.llm.support import sorted_tuples

SCHEMA = "vec_id long, embedding array<double>, label int"


def pairwise_squared_distances(points, entries):
    return ((points[:, None] - entries[None]) ** 2).sum(axis=2)


def reference_codes(rows, parts, entries, rounds, steps):
    """Return (id, label, code, error) rows and the codebooks, comparing every subvector with every centroid."""
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    padded_dim = (
        math.ceil(max(len(vector) for _, vector, _ in valid_rows) / parts) * parts
    )
    valid_rows = [
        (i, [math.floor(steps * x) for x in v] + [0] * (padded_dim - len(v)), label)
        for i, v, label in valid_rows
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    codes, errors, codebooks = [], 0, []
    for points in np.hsplit(np.array([vector for _, vector, _ in valid_rows]), parts):
        centroids = points[:entries].copy()
        for _ in range(rounds):
            assignments = pairwise_squared_distances(points, centroids).argmin(axis=1)
            for cluster in set(assignments):
                centroids[cluster] = (
                    points[assignments == cluster].sum(axis=0)
                    // (assignments == cluster).sum()
                )
        codes.append(
            pairwise_squared_distances(points, centroids).argmin(axis=1).tolist()
        )
        errors += pairwise_squared_distances(points, centroids).min(axis=1)
        codebooks.append(centroids)
    encoded_rows = zip(
        valid_rows, zip(*codes, strict=True), errors.tolist(), strict=True
    )
    return [
        (vec_id, label, bytes(code), error)
        for (vec_id, _, label), code, error in encoded_rows
    ], np.array(codebooks)


@pytest.mark.parametrize(
    "reach", [2, 300, 10**8], ids=["ties", "usual", "beyond_doubles"]
)
@pytest.mark.parametrize("leaf_points", [1, 16])
def test_ball_tree_matches_brute_force(reach, leaf_points):
    rng = np.random.default_rng(reach)
    points = rng.integers(-reach, reach + 1, (900, 4))
    centroids = rng.integers(-reach, reach + 1, (40, 4))
    points[::3], centroids[7] = points[1], centroids[3]
    tree = BallTree.from_bytes(BallTree.build(points, leaf_points).to_bytes())
    assignments, errors = tree.nearest(Codebook(centroids))
    assert (
        assignments == pairwise_squared_distances(points, centroids).argmin(axis=1)
    ).all()
    assert (errors == pairwise_squared_distances(points, centroids).min(axis=1)).all()
    expected_totals = [
        [*points[assignments == cluster].sum(axis=0), (assignments == cluster).sum()]
        for cluster in range(len(centroids))
    ]
    assert tree.totals(Codebook(centroids)).tolist() == expected_totals


def test_clustered_points_are_assigned_by_whole_subtree():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-1000, 1000, (30, 16))
    tree = BallTree.build(
        centroids[rng.integers(0, 30, 6000)] + rng.integers(-20, 20, (6000, 16)), 16
    )
    node_candidates = list(tree.claims(Codebook(centroids)))
    assert all(len(candidates) == 1 for _, candidates in node_candidates)
    assert len(node_candidates) == len(centroids) and len(tree.radii) > 500


def test_ball_tree_handles_equidistant_points():
    assignments, errors = BallTree.build(np.eye(400, dtype=np.int64), 4).nearest(
        Codebook(np.eye(400, dtype=np.int64)[:3])
    )
    assert assignments.tolist() == [0, 1, 2] + [0] * 397 and errors.sum() == 2 * 397


@pytest.mark.parametrize(
    "trees",
    [TreeConfig(), TreeConfig(block_rows=37, leaf_points=2)],
    ids=["one_block", "many_blocks"],
)
def test_edge_case_vectors_match_reference_k_means(spark, trees):
    rng = np.random.default_rng(2)
    rows = [
        (900 - i, (rng.integers(-9, 9, 6) / 7).tolist(), [None, 1, 2][i % 3])
        for i in range(300)
    ]
    rows += [(1000 + i, rows[0][1], 1) for i in range(150)] + rows[:3]
    rows += [
        (1, None, 1),
        (2, [0.5, None], 1),
        (3, [math.nan] * 6, 1),
        (4, [math.inf] * 6, 1),
        (5, [], 2),
    ]
    rows += [(6, [0.0] * 6, None), (6, [-0.001] * 7, 1), (None, [0.3] * 6, 2)]
    vectors = create_small_table(spark, rows, SCHEMA).repartition(3)
    vectors = vectors.withColumns(
        dict.fromkeys(("row", "id", "steps", "code", "error"), lit("extra"))
    )
    codes, codebooks = compress_vectors(
        vectors, parts=2, entries=12, rounds=3, steps=16, carry=["label"], trees=trees
    )
    expected, expected_codebooks = reference_codes(
        rows, parts=2, entries=12, rounds=3, steps=16
    )
    assert sorted_tuples(codes) == sorted_tuples(expected)
    assert (codebooks.entries == expected_codebooks).all()
    assert sorted_tuples(
        encode_vectors(vectors, codebooks, carry=["label"])
    ) == sorted_tuples(expected)


def test_small_input_decodes_within_half_a_quantisation_step(spark):
    rows = [(i, np.random.default_rng(i).normal(size=8).tolist(), 0) for i in range(20)]
    codes, codebooks = compress_vectors(
        create_small_table(spark, rows, SCHEMA), rounds=1
    )
    assert codebooks.entries.shape == (4, 20, 2)
    codes_with_null = codes.withColumn("code", when(col("vec_id") != 7, col("code")))
    for vec_id, _, error, decoded in decode_vectors(
        codes_with_null, codebooks
    ).collect():
        assert error == 0
        assert (
            decoded is None
            if vec_id == 7
            else np.allclose(decoded, rows[vec_id][1], rtol=0, atol=0.5 / 1024)
        )


@pytest.mark.parametrize("count", [0, 30])
def test_codes_and_codebooks_round_trip_with_digest_check(spark, tmp_path, count):
    rows = [
        (i, np.random.default_rng(i).normal(size=8).tolist(), 0) for i in range(count)
    ]
    codes, codebooks = compress_vectors(
        create_small_table(spark, rows, SCHEMA), entries=5, rounds=0, steps=64
    )
    write_codes(codes, codebooks, f"{tmp_path}/codes")
    loaded_codes, loaded_codebooks = read_codes(spark, f"{tmp_path}/codes")
    assert (
        sorted_tuples(loaded_codes) == sorted_tuples(codes)
        and loaded_codebooks.steps == 64
        and np.array_equal(loaded_codebooks.entries, codebooks.entries)
    )

    corrupted_json = (
        (tmp_path / "codes" / "_codebooks.json")
        .read_text()
        .replace(codebooks.sha256(), "another digest")
    )
    (tmp_path / "_codebooks.json").write_text(corrupted_json)
    with pytest.raises(ValueError, match="digest"):
        read_codes(spark, str(tmp_path))


def test_label_error_aggregates_null_labels_as_one_group(spark, tmp_path):
    rows = [
        (i, np.random.default_rng(i).normal(size=4).tolist(), i % 2 or None)
        for i in range(400)
    ]
    create_small_table(spark, rows, SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = queries.vector_compression(spark, str(tmp_path)).collect()
    for parity in (0, 1):
        group_rows = [row for row in actual if row["vec_id"] % 2 == parity]
        assert len(group_rows) == 200 and {
            row["label_error"] for row in group_rows
        } == {sum(row["error"] for row in group_rows)} != {0}


def test_handles_empty_input_and_rejects_invalid_input(spark):
    codes, codebooks = compress_vectors(
        create_small_table(spark, [(1, None, 1)], SCHEMA)
    )
    assert (
        codes.columns == ["vec_id", "code", "error"]
        and codes.count() == 0
        and codebooks.entries.size == 0
    )
    assert compress_vectors(create_small_table(spark, [], SCHEMA))[0].count() == 0
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(create_small_table(spark, [(1, [1e30, -1e30], 1)], SCHEMA))
    with pytest.raises(ValueError, match="0 entries"):
        encode_vectors(create_small_table(spark, [(1, [1.0], 1)], SCHEMA), codebooks)
