"""Test MinHash near-duplicate groups against a brute-force pairwise comparison of the full shingle sets."""

import random

import numpy as np
import pyarrow as pa
import pytest

from seesaw.llm.components import connected_components
from seesaw.llm.minhash import MinHash, drop_near_duplicates, near_duplicate_groups
from seesaw.workspace import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    random_text,
    build_shingles,
    find_similar_pairs,
    smallest_in_component,
    sorted_tuples,
)


def make_corpus():
    """Build a corpus with two overlapping clusters (one large and loose), an edit chain, duplicates and boilerplate."""
    rng = random.Random(3)
    base_text = random_text(rng, 150)
    boilerplate = random_text(rng, 100)
    long_text = random_text(rng, 30_000)
    variant = apply_random_edits(rng, base_text, 7)
    texts = [apply_random_edits(rng, base_text, rng.randint(1, 8)) for _ in range(110)]
    texts += [apply_random_edits(rng, variant, rng.randrange(3)) for _ in range(30)]
    texts += [
        f"{boilerplate} {random_text(rng, rng.choice([4, 9, 12, 60]))}"
        for _ in range(50)
    ]
    texts += [random_text(rng, 40) for _ in range(30)] * 2 + [
        long_text,
        apply_random_edits(rng, long_text, 300),
        long_text[: len(long_text) // 2],
    ]
    texts.append(random_text(rng, 200))
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 4))
    texts += EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(-5000, 5000), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    "method",
    [MinHash(3, 0.85), MinHash(3, 0.85, chunk_sets=12), MinHash(chunk_shingles=3000)],
)
def test_groups_match_brute_force_for_any_chunk_size(spark, method):
    ids, texts = zip(*make_corpus(), strict=True)
    shingle_sets = [build_shingles(text, method.shingle_words) for text in texts]
    edges = [
        (ids[a], ids[b])
        for a, b in find_similar_pairs(shingle_sets, round(method.threshold * 100))
    ]
    component = smallest_in_component(ids, edges)
    expected = [
        (doc_id, len(shingles), component[doc_id], doc_id == component[doc_id])
        for doc_id, shingles in zip(ids, shingle_sets, strict=True)
    ]
    docs = make_documents(spark, make_corpus(), ["size", "doc", "kept"])
    assert sorted_tuples(near_duplicate_groups(docs, method)) == sorted_tuples(expected)


def test_signature_collisions_follow_binomial_distribution():
    rng = random.Random(1)
    method = MinHash(shingle_words=1)
    word_lists = [random_text(rng, 100, 10**9).split() for _ in range(1500)]
    sketches = (
        method.sketch(pa.array([" ".join(words[span]) for words in word_lists]))
        for span in (np.s_[:90], np.s_[10:])
    )
    first, second = (
        np.array(sketch.field("signature").to_pylist()) for sketch in sketches
    )
    collisions = (first == second).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.8, abs=0.5)
    assert collisions.var() == pytest.approx(128 * 0.8 * 0.2, rel=0.15)
    assert collisions.min() >= method.min_matches > 64


def test_threshold_is_inclusive_and_ids_may_be_null_or_duplicated(spark):
    words = [f"w{i}" for i in range(20)]
    full_text = " ".join(words)
    at_threshold = " ".join(words[:17])
    below_threshold = " ".join(words[4:])
    rows = [
        (5, full_text),
        (5, full_text),
        (7, at_threshold),
        (7, below_threshold),
        (None, full_text),
        (None, "alone"),
        (8, None),
        (9, ""),
    ]
    docs = make_documents(spark, rows, ["row", "doc"])
    method = MinHash(1, 0.85)
    assert sorted_tuples(near_duplicate_groups(docs, method)) == sorted_tuples(
        [(5, 20, 5, True)] * 2
        + [
            (7, 17, 5, False),
            (7, 16, 7, True),
            (None, 20, 5, False),
            (None, 1, None, True),
        ]
        + [(8, 0, 8, True), (9, 0, 9, True)]
    )
    expected_rows = [
        (5, full_text),
        (7, below_threshold),
        (None, "alone"),
        (8, None),
        (9, ""),
    ]
    assert sorted_tuples(drop_near_duplicates(docs, method)) == sorted_tuples(
        (*row, "extra", "extra") for row in expected_rows
    )


def test_empty_input(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    shuffled = random.Random(2).sample(range(1000, 2000), 300)
    edges = [
        *zip(range(400), range(1, 401)),
        *zip(shuffled, shuffled[1:]),
        *((5000, -leaf) for leaf in range(1, 350)),
    ]
    actual = connected_components(
        create_small_table(spark, edges + edges[:9], "a long, b long").repartition(6),
        40,
    )
    assert dict(actual.collect()) == smallest_in_component(
        {node for edge in edges for node in edge}, edges
    )
