"""Test that data mixing samples exactly the target budget from each source."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from seesaw.llm import queries
from seesaw.llm.mixing import (
    apply_mix_plan,
    plan_mix,
    weights_by_name,
    round_robin_weights,
    word_count,
)
from seesaw.workspace import create_small_table
from tests.llm.support import EDGE_CASE_TEXTS, random_text, sorted_tuples, split_words

SCHEMA = "doc_id long, source string, text string"
SOURCES = ["", "B", "a", "hot", "é", "\uffff", "😀", None]


def reference_mixing_targets(sizes, weights, scale, max_epochs):
    capped = {}
    while True:
        remaining_budget, total_weight = scale * sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            source: remaining_budget * weights[source] / total_weight
            for source in sizes.keys() - capped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in targets
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    texts = (
        [random_text(rng, rng.randrange(80)) for _ in range(500)]
        + EDGE_CASE_TEXTS
        + [random_text(rng, 9000)]
    )
    rows = [
        (doc_id, rng.choice([*SOURCES, "hot", "hot", "hot"]), text)
        for doc_id, text in enumerate(texts)
    ]
    return [*rows, *rows[:20], (None, "a", "no id")]


@pytest.mark.parametrize("scale", [0.4, 1.5, 3.0])
def test_excess_budget_is_redistributed_and_targets_are_met(spark, rows, scale):
    sizes, sampled_words = Counter(), Counter()
    for _, source, text in rows:
        sizes[source] += len(split_words(text))
    targets = reference_mixing_targets(
        sizes, dict(zip(SOURCES, [5, 2, 1] * 3, strict=False)), scale, 2
    )
    docs = create_small_table(spark, rows, SCHEMA)
    plan = plan_mix(
        docs, round_robin_weights([5, 2, 1]), word_count("text"), scale, max_epochs=2
    ).collect()
    assert sorted_tuples(row[:3] for row in plan) == sorted_tuples(rows)
    for row in plan:
        assert (row.size, row.source_size) == (
            len(split_words(row.text)),
            sizes[row.source],
        )
        assert (
            row.target == pytest.approx(targets[row.source])
            and 0 <= row.taken <= 2 * row.size
        )
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert (
        max(
            Counter(
                row.source for row in plan if row.taken % max(row.size, 1)
            ).values(),
            default=0,
        )
        <= 1
    )


def test_mix_depends_on_seed_but_not_on_ranges_or_partitioning(spark, rows):
    docs = create_small_table(spark, rows, SCHEMA)
    options = (round_robin_weights([1]), word_count("text"), 0.5)
    plan = sorted_tuples(plan_mix(docs, *options))
    assert (
        sorted_tuples(plan_mix(docs.repartition(5), *options, ranges=1))
        == plan
        != sorted_tuples(plan_mix(docs, *options, seed=1))
    )


def test_mix_matches_known_values_without_python_udfs(spark, plans):
    rows = [
        (1, "a", " one two\nthree  four "),
        (2, "b", "five six"),
        (3, "unweighted", "x y z w"),
        (4, None, None),
    ]
    docs = create_small_table(spark, rows, SCHEMA).withColumns(
        {"taken": lit("extra"), "key": lit("extra")}
    )
    mixed = apply_mix_plan(
        plan_mix(
            docs, weights_by_name({"a": 1, "b": 9, None: 3}), word_count("text"), 1.1, 2
        )
    )
    assert sorted_tuples(mixed.select("doc_id", "epoch", "text", "target", "key")) == [
        (1, 0, " one two\nthree  four ", 7.0, "extra"),
        (1, 1, " one two\nthree", 7.0, "extra"),
        (2, 0, "five six", 4.0, "extra"),
        (2, 1, "five six", 4.0, "extra"),
    ]
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans(mixed))


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_or_null_input_gives_empty_mix(spark, rows):
    plan = plan_mix(
        create_small_table(spark, rows, SCHEMA),
        round_robin_weights([1]),
        word_count("text"),
    )
    assert sorted_tuples(plan) == [(*row, 0, 0, 0.0, 0) for row in rows]
    assert apply_mix_plan(plan).collect() == []


def test_ties_on_id_and_size_are_broken_deterministically(spark):
    rows = [(1, "a", f"text {i}") for i in range(40)]
    input_dfs = (
        create_small_table(spark, ordered_rows, SCHEMA).withColumn("epoch", lit("mine"))
        for ordered_rows in (rows, rows[::-1])
    )
    first, second = (
        plan_mix(docs, round_robin_weights([1]), word_count("text"), scale=0.5)
        for docs in input_dfs
    )
    assert sorted_tuples(first) == sorted_tuples(second)
    assert set(
        sorted_tuples(apply_mix_plan(first, epoch_column="use").select("epoch", "use"))
    ) == {("mine", 0)}


def test_source_mix_query_meets_targets_on_sample_corpus(spark, sample_dir):
    sizes, sampled_words = Counter(), Counter()
    for row in queries.read_documents(spark, sample_dir).collect():
        sizes[row.source] += len(split_words(row.text))
    targets = reference_mixing_targets(
        sizes,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))},
        1.5,
        2,
    )
    for row in queries.source_mix(spark, sample_dir).collect():
        assert (
            row.target == pytest.approx(targets[row.source])
            and 0 <= row.taken <= 2 * row.size
        )
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, abs=0.51)
