"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
import re
from fractions import Fraction

import pytest

from seesaw.llm import line_dedup, queries
from seesaw.llm.line_dedup import dedup_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    random_text,
    sorted_tuples,
    split_words,
)


def reference_line_dedup(rows, threshold_pct):
    seen_word_sets, result = [], []
    for doc_id, text in sorted(rows):
        output_lines, num_kept, num_removed = [], 0, 0
        for line in (text or "").split("\n"):
            words = set(split_words(line.lower()))
            if words and any(
                100 * len(words & other) >= threshold_pct * len(words | other)
                for other in seen_word_sets
            ):
                num_removed += 1
            else:
                output_lines.append(line)
                num_kept += bool(words)
            seen_word_sets.append(words)
        result.append((doc_id, text and "\n".join(output_lines), num_kept, num_removed))
    return sorted_tuples(result)


def make_corpus(seed):
    """Generate small-vocabulary lines with similarities around the threshold. A third are variants of one line."""
    rng = random.Random(seed)
    originals = [
        random_text(rng, rng.choice([1, 2, 4, 5, 9, 10, 20, 60]), 80) for _ in range(90)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(5), 80)
        for _ in range(600)
    ]
    hot_line = random_text(rng, 30)
    long_line = random_text(rng, 6000, 10**6)
    lines += [apply_random_edits(rng, hot_line, rng.randrange(9)) for _ in range(300)]
    lines += [
        long_line,
        apply_random_edits(rng, long_line, 500, 10**6),
        apply_random_edits(rng, long_line, 2500, 10**6),
    ]
    rng.shuffle(lines)
    texts = [
        "\n".join(lines[i : i + 6]) for i in range(0, len(lines), 6)
    ] + EDGE_CASE_TEXTS
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("percent", "chunk_lines"), [(80, 10**6), (80, 8), (55, 40), (100, 40)]
)
def test_matches_brute_force_for_any_chunk_size(spark, percent, chunk_lines):
    rows = make_corpus(percent + chunk_lines)
    assert sorted_tuples(
        dedup_lines(make_documents(spark, rows), percent / 100, chunk_lines)
    ) == reference_line_dedup(rows, percent)


def test_deduplicates_examples_without_python_udfs(spark, plans):
    first_text = "a b c d\n\nA  b\tC d E\r\nb c d e\nx y z"
    rows = [
        (None, "x y z\nlast"),
        (2, "z y x x\n \nx y"),
        (1, first_text),
        (1, first_text),
        (3, None),
        (4, "a b c d"),
    ]
    result = dedup_lines(make_documents(spark, rows, ["row", "kept", "lines_kept"]))
    assert result.columns == [
        "doc_id",
        "text",
        "row",
        "kept",
        "lines_kept",
        "lines_removed",
    ]
    deduped_text = "a b c d\n\nx y z"
    expected = [(1, deduped_text, 2, 2)] * 2 + [
        (2, " \nx y", 1, 1),
        (3, None, 0, 0),
        (4, "", 0, 1),
        (None, "last", 1, 1),
    ]
    assert sorted_tuples(
        result.where("row = 'extra' AND kept = 'extra'").drop("row", "kept")
    ) == sorted_tuples(expected)
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans(result))


def test_ignores_case_and_whitespace_differences(spark):
    rows = [(1, "Été\n\x01\nOne Two"), (2, " éTÉ\r\n\t\n\x01 \none \t two\none")]
    expected = [(1, rows[0][1], 3, 0), (2, "\t\none", 1, 3)]
    assert sorted_tuples(
        dedup_lines(make_documents(spark, rows), threshold=1)
    ) == sorted_tuples(expected)


def test_empty_input_and_out_of_range_threshold(spark):
    assert dedup_lines(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        dedup_lines(make_documents(spark, []), threshold=0.5)


def test_query_matches_brute_force_on_smallest_sample(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = sorted_tuples(
        queries.read_documents(spark, data_dir).select("doc_id", "text")
    )
    assert sorted_tuples(queries.line_dedup(spark, data_dir)) == reference_line_dedup(
        rows, 80
    )


def test_bitmap_filter_prunes_cross_chunk_replication_of_templated_lines(
    spark, monkeypatch
):
    rng = random.Random(4)
    slots = [[random_text(rng, 4, 10**6) for _ in range(3)] for _ in range(8)]
    rows = [(doc_id, " ".join(map(rng.choice, slots))) for doc_id in range(900)]
    replication_counts = []
    original_promising_chunks = line_dedup._promising_chunks

    def spy_promising_chunks(members, *args):
        candidate_chunks = original_promising_chunks(members, *args)
        replication_counts.extend(
            [candidate_chunks.count(), members.selectExpr("sum(chunks - 1)").first()[0]]
        )
        return candidate_chunks

    monkeypatch.setattr(line_dedup, "_promising_chunks", spy_promising_chunks)
    assert sorted_tuples(
        dedup_lines(make_documents(spark, rows), chunk_lines=8)
    ) == reference_line_dedup(rows, 80)
    with_bitmaps, without_bitmaps = replication_counts
    assert with_bitmaps < 0.05 * without_bitmaps


def test_postings_are_packed_into_two_bigints(spark):
    lines = spark.createDataFrame(
        [(7, "a b c d e f g h i j a")], "line long, content string"
    )
    postings = line_dedup._build_postings(
        lines, line_dedup._sort_tokens_by_frequency({}), Fraction(4, 5)
    )
    assert [dtype for _, dtype in postings.dtypes] == ["bigint", "bigint"]
    assert sorted_tuples(
        postings.select(*line_dedup._unpack_size_and_position())
    ) == sorted_tuples([(10, pos) for pos in range(6)])


def test_lines_around_max_packed_size_are_compared_exactly(spark):
    rows = []
    for size in (510, 511, 512, 635, 640, 2000):
        for num_missing in (size // 5, size // 5 + 1):
            words = [f"w{size}x{num_missing}x{i}" for i in range(size)]
            rows += [
                (len(rows), " ".join(words + words[:9])),
                (len(rows) + 1, " ".join(words[num_missing:])),
            ]
    assert sorted_tuples(
        dedup_lines(make_documents(spark, rows))
    ) == reference_line_dedup(rows, 80)
