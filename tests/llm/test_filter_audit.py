"""Test the filter audit against applying every filter permutation to every document. All texts are synthetic."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from seesaw.llm import queries
from seesaw.llm.filter_audit import (
    audit_filters,
    find_cheapest_orders,
    compute_subset_counts,
    count_subset_survivors,
)
from seesaw.llm.filters import compute_document_stats, standard_filters
from seesaw.workspace import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    sorted_tuples,
    split_words,
)


def failed_filters(doc_id, text, rows):
    text, words = text or "", split_words(text)
    earlier_texts = [
        other or ""
        for other_id, other, _ in rows
        if other_id is not None and (doc_id is None or other_id < doc_id)
    ]
    conditions = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": text in earlier_texts,
    }
    return {name for name, fails in conditions.items() if fails}


def reference_audit(rows, good_ids, toxic_ids):
    evaluated = [
        (doc_id, lang or "", failed_filters(doc_id, text, rows))
        for doc_id, text, lang in rows
    ]
    steps, shapley = [], Counter()
    for group in {group for _, group, _ in evaluated}:
        group_docs = [
            (doc_id, failed)
            for doc_id, doc_group, failed in evaluated
            if doc_group == group
        ]
        for order in permutations("ABCDE"):
            remaining = group_docs
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if name not in failed
                ]
                redundant = sum(name in failed for _, failed in group_docs) - len(
                    removed
                )
                unique = sum(failed == {name} for _, failed in group_docs)
                removed_by_label = (
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (good_ids, toxic_ids)
                )
                steps.append(
                    (
                        group,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        *removed_by_label,
                    )
                )
                shapley[group, name] += len(removed)
    return [(*step, shapley[step[0], step[1][step[2] - 1]]) for step in steps]


def test_subset_survivor_counts_match_brute_force():
    rng = np.random.default_rng(0)
    masks = rng.choice(64, 40, replace=False)
    counts = rng.integers(0, 10**12, (40, 3))
    expected = [
        counts[masks & subset == 0].sum(axis=0).tolist() for subset in range(64)
    ]
    assert count_subset_survivors(masks, counts, 6).tolist() == expected


def test_edge_case_documents_match_reference_audit(spark, tmp_path):
    rng = random.Random(3)
    texts = [
        rng.choice([str, str.upper])(
            random_text(rng, rng.choice([20, 199, 200, 260]), rng.choice([8, 5000]))
        )
        + rng.choice(["", "", "", "|", "é$"])
        for _ in range(90)
    ]
    boundary_texts = ["a b a b", "a b a b a", "ABC" + "é" * 97, "ABC" + "é" * 96]
    texts += [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        random_text(rng, 400_000, 10**6),
        *texts[:25],
        *[texts[40]] * 60,
    ]
    rows = [
        (doc_id, text, rng.choice(["en", "de", "", None]))
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[2], rows[2], (None, texts[3], "en"), (None, "only here", "fr")]
    labels = [
        (doc_id, doc_id % 2, int(doc_id % 5 == 0)) for doc_id in range(0, 300, 3)
    ] + [(3, 1, 0), (4, None, 1), (None, 1, 1)]
    docs = create_small_table(
        spark, rows, "doc_id long, text string, lang string"
    ).repartition(3)
    docs.withColumns(
        dict.fromkeys(("part", "id", "digest", "words", "good"), lit(1))
    ).write.parquet(f"{tmp_path}/documents.parquet")
    create_small_table(
        spark, labels, "doc_id long, quality int, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    assert sorted_tuples(
        queries.filter_interactions(spark, str(tmp_path))
    ) == sorted_tuples(reference_audit(rows, good_ids, toxic_ids))


def test_custom_filters_with_explicit_order(spark):
    df = create_small_table(
        spark,
        [(None, 1), (None, 2), (None, 6), (None, 9), (None, None)],
        "subset int, n int",
    )
    filters = {"even": col("n") % 2 == 0, "large": col("n") > 5}
    audit = audit_filters(df, filters, "subset", orders=[["large", "even"]])
    assert sorted_tuples(audit) == [
        (None, ["large", "even"], 1, "large", 3, 2, 0, 1, 3),
        (None, ["large", "even"], 2, "even", 2, 1, 1, 1, 3),
    ]
    with pytest.raises(ValueError, match="every one"):
        audit_filters(df, filters, "subset", orders=[["large"]])


def test_cheapest_order_is_first_minimum_cost_permutation(spark):
    divisors = {"a": 7, "b": 2, "c": 3, "d": 4}
    costs = {"a": 1, "b": 9, "c": 2, "d": 2}
    values_by_group = {None: range(200), "even": range(0, 200, 2), "all pass": [1, 5]}

    def compute_cost(order, remaining):
        total = 0
        for name in order:
            total, remaining = total + costs[name] * len(remaining), [
                n for n in remaining if n % divisors[name]
            ]
        return total

    df = create_small_table(
        spark,
        [(group, n) for group in values_by_group for n in values_by_group[group]],
        "kind string, n int",
    )
    subset_counts = compute_subset_counts(
        df,
        {name: col("n") % divisor == 0 for name, divisor in divisors.items()},
        "kind",
    )
    actual = {
        row["part"]: row[1:]
        for row in find_cheapest_orders(subset_counts, costs).collect()
    }
    for group, values in values_by_group.items():
        min_cost, order = min(
            (compute_cost(order, values), list(order)) for order in permutations(costs)
        )
        assert actual[group] == (order, min_cost, compute_cost(costs, values))
    assert find_cheapest_orders(subset_counts.limit(0), costs).isEmpty()


def test_empty_input_returns_empty_audit(spark):
    audit = audit_filters(
        compute_document_stats(make_documents(spark, []), lit("all")),
        standard_filters(),
        "part",
    )
    assert audit.count() == 0 and "shapley" in audit.columns
