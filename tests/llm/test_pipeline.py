"""Test that each corpus pipeline stage correctly transforms the output of the previous stage."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from seesaw.llm import queries
from seesaw.workspace import materialize, create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    build_shingles,
    find_similar_pairs,
    sorted_tuples,
    split_words,
)

CLASHING_COLUMNS = (
    "row",
    "kept",
    "size",
    "taken",
    "epoch",
    "lines_kept",
    "quality_score",
    "ids",
)
# IDs of two synthetic documents: a very long one, and a near-duplicate with a single new line.
VERY_LONG, SCRAP = 10**9, 10**9 + 1


@pytest.fixture(scope="module")
def data_dir(spark, data_root, tmp_path_factory):
    """Write the smallest sample plus edge cases, duplicate rows, extra columns and a copy with different line breaks."""
    docs = queries.read_documents(spark, str(data_root / "sf0.001"))
    high_quality_docs = docs.join(
        spark.read.parquet(str(data_root / "sf0.001" / "labels.parquet")), "doc_id"
    ).filter("quality = 1")
    original = (
        high_quality_docs.filter("size(split(text, '\n')) > 8")
        .orderBy("doc_id")
        .select(docs.columns)
        .first()
    )
    extra_rows = [
        (-1, original.text.replace("\n", " "), None, None, None),
        tuple(original),
    ]
    words = [
        word
        for row in high_quality_docs.orderBy("doc_id").collect()
        for word in split_words(row.text)
    ]
    extra_rows += [
        (
            VERY_LONG,
            " ".join(random.Random(1).choices(words, k=150_000)),
            None,
            None,
            None,
        )
    ]
    extra_rows += [
        (SCRAP, f"{original.text}\nOnly this line is new.", None, None, None)
    ]
    extra_rows += [(None, text, None, None, None) for text in EDGE_CASE_TEXTS]
    docs = docs.union(create_small_table(spark, extra_rows, docs.schema)).withColumns(
        dict.fromkeys(CLASHING_COLUMNS, lit("extra"))
    )
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    return str(corpus_dir)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    docs = queries.read_documents(spark, data_dir)
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        results[name] = docs.collect()
    return results


def test_stages_before_packing_preserve_columns(results):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert list(results[name][0].asDict()) == list(results["input"][0].asDict())
        assert {
            row[column] for row in results[name] for column in CLASHING_COLUMNS
        } == {"extra"}


def test_quality_filter_only_drops_rows(results):
    assert set(results["quality_filter"]) < set(results["input"])
    assert len(results["quality_filter"]) > 0.7 * len(results["input"])
    assert all(split_words(row.text) for row in results["quality_filter"])


def test_line_dedup_removes_duplicate_lines(results):
    line_counts = Counter(
        line
        for row in set(results["line_dedup"])
        for line in row.text.split("\n")
        if split_words(line)
    )
    assert max(line_counts.values()) == 1
    assert all(row.n_chars == len(row.text) > 0 for row in results["line_dedup"])


def test_line_dedup_drops_near_duplicate_instead_of_leaving_a_fragment(results):
    before, after = (
        {row.doc_id for row in results[name]}
        for name in ("quality_filter", "line_dedup")
    )
    assert SCRAP in before - after


def test_very_long_document_passes_through_all_stages_intact(results):
    texts = [
        {row.text for row in results[name] if row.doc_id == VERY_LONG}
        for name in list(results)[:-1]
    ]
    assert texts[0] == texts[1] == texts[2] == texts[3] and all(
        min(texts[0]).startswith(mixed_text) for mixed_text in texts[4]
    )
    pieces = [piece for piece in results["packing"] if piece.doc_id == VERY_LONG]
    assert (
        sum(piece.length for piece in pieces)
        == sum(piece.doc_tokens for piece in pieces if piece.start == 0)
        > 10 * 4096
    )


def test_near_dedup_keeps_one_document_per_group(results):
    before, after = (
        [build_shingles(row.text, 5) for row in results[name]]
        for name in ("line_dedup", "near_dedup")
    )
    assert find_similar_pairs(before, 80) and not find_similar_pairs(after, 80)
    assert set(results["near_dedup"]) < set(results["line_dedup"])
    assert -1 in {row.doc_id for row in results["near_dedup"]}


def test_source_mix_increases_word_count_by_50_percent(results):
    before, after = (
        sum(len(split_words(row.text)) for row in results[name])
        for name in ("near_dedup", "source_mix")
    )
    assert after == pytest.approx(
        1.5 * before, abs=len({row.source for row in results["near_dedup"]})
    )
    assert (
        max(
            Counter(
                row.doc_id for row in results["source_mix"] if row.doc_id is not None
            ).values()
        )
        == 2
    )


def test_all_mixed_rows_are_packed_and_pipeline_is_deterministic(
    spark, data_dir, results
):
    first_piece_counts = Counter(
        piece.doc_id for piece in results["packing"] if piece.start == 0
    )
    assert first_piece_counts == Counter(row.doc_id for row in results["source_mix"])
    assert sorted_tuples(corpus_pipeline.run(spark, data_dir)) == sorted_tuples(
        results["packing"]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_all_null_row(spark, data_dir, name, stage):
    schema = queries.read_documents(spark, data_dir).schema
    assert stage(spark, create_small_table(spark, [], schema), data_dir).collect() == []
    null_row_output = stage(
        spark, create_small_table(spark, [[None] * len(schema)], schema), data_dir
    ).collect()
    assert len(null_row_output) == (name in ("near_dedup", "packing"))
