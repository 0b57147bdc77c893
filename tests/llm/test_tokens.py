"""Test token counts and packed sequences against the tokenizer libraries applied to whole texts."""

import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from seesaw.llm import arrays, queries, tokenizer
from seesaw.llm.packing import (
    assemble_sequences,
    assign_windows,
    balance_windows,
    pack_windows,
    pack_documents,
)
from seesaw.llm.token_counts import count_tokens
from seesaw.llm.tokenizer import Tokenizer, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    sorted_tuples,
)

PIECES = "piece_bpe_32k.model"
WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [*" \t\n\r\x0b\x1c\x85\xa0\u2003\u3000▁.,'!1éÉΣ\u0301日😀"]
FRAGMENTS += [" ", "  ", "the", "s", "ing", "<s>", "<|endoftext|>"]


@cache
def library(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    hf_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids


@cache
def by_pre_tokens(name):
    return Tokenizer.load(tokenizer_path(name))


def edge_case_rows():
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, random_text(rng, 20_000), "x" * 9000]
    texts += [random_text(rng, rng.randrange(60), 300) for _ in range(90)]
    return [*enumerate(texts), (4, texts[4]), (4, "another text"), (None, "no id")]


@pytest.mark.parametrize("name", [PIECES, WORDS, BYTES])
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
        | st.text(max_size=20),
        max_size=6,
    )
)
def test_pre_token_encoding_matches_whole_text_encoding(name, texts):
    actual = by_pre_tokens(name).encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in actual] == [library(name)(text) for text in texts]


def test_full_cache_and_small_batches_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "REMEMBERED_PRE_TOKENS", 50)
    monkeypatch.setattr(arrays, "SLICE_BYTES", 300)
    texts = [text for _, text in edge_case_rows()]
    actual = [
        ids.tolist()
        for batch in arrays.iter_text_batches(pa.array(texts))
        for ids in by_pre_tokens(WORDS).encode(batch)
    ]
    assert actual == [library(WORDS)(text or "") for text in texts]


def test_rejects_vocabulary_with_cross_word_merges(tmp_path):
    cross_word_bpe = tokenizers.models.BPE({"t": 0, " ": 1, "t ": 2}, [("t", " ")])
    tokenizers.Tokenizer(cross_word_bpe).save(str(tmp_path / "joining.json"))
    with pytest.raises(ValueError, match="across words"):
        Tokenizer.load(str(tmp_path / "joining.json"))


@pytest.mark.parametrize(
    ("name", "common"), [(PIECES, 0), (PIECES, 200), (WORDS, 10**6)]
)
def test_token_counts_are_independent_of_common_pre_token_limit(spark, name, common):
    rows = edge_case_rows()
    actual = count_tokens(
        make_documents(spark, rows, ["id", "n_tokens", "number"]),
        tokenizer_path(name),
        common,
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library(name)(text or "")))
        for doc_id, text in rows
    ]
    assert sorted_tuples(actual) == sorted_tuples(expected)


def test_empty_input(spark):
    assert (
        count_tokens(make_documents(spark, []), tokenizer_path(PIECES)).collect() == []
    )
    assert (
        pack_documents(
            make_documents(spark, []), tokenizer_path(WORDS), end_id=2
        ).collect()
        == []
    )


def test_packed_pieces_reconstruct_documents_and_fill_sequences(spark):
    rows = edge_case_rows()
    options = {"end_id": 2, "capacity": 100, "pool_pieces": 400}
    docs = make_documents(spark, rows, ["ids", "start", "pool"])
    packed = pack_documents(docs, tokenizer_path(WORDS), **options)
    pieces = packed.orderBy("sequence_id", "offset").collect()

    expected = []
    for doc_id, text in rows:
        ids = np.array([*library(WORDS)(text or ""), 2], "<u4")
        chunks = [
            (start, ids[start : start + 100]) for start in range(0, len(ids), 100)
        ]
        expected += [
            (doc_id, start, len(chunk), len(ids), chunk.tobytes())
            for start, chunk in chunks
        ]
    assert sorted_tuples(
        (*piece[:4], bytes(piece.ids)) for piece in pieces
    ) == sorted_tuples(expected)

    sequences = defaultdict(bytes)
    for piece in pieces:
        assert (
            piece.offset * 4
            == len(sequences[piece.sequence_id])
            <= 400 - len(piece.ids)
        )
        sequences[piece.sequence_id] += piece.ids
    assert sum(map(len, sequences.values())) > 0.98 * 400 * len(sequences)
    assert sorted_tuples(
        pack_documents(docs.repartition(7), tokenizer_path(WORDS), **options)
    ) == sorted_tuples(pieces)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [
        (1, 1, 2, b"bbbbcccc"),
        (1, 0, 1, b"aaaa"),
        (2, 0, 2, b"ddddeeee"),
        (2, 2, 1, None),
        (None, 0, 1, b"ffff"),
    ]
    pieces = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    expected = [
        (1, 3, [0, 1], b"aaaabbbbcccc" + b"\7\0\0\0" * 2),
        (2, 2, [0], b"ddddeeee"),
    ]
    assert sorted_tuples(assemble_sequences(pieces, pad_id=7, capacity=5)) == expected
    assert assemble_sequences(pieces.limit(0), pad_id=7).collect() == []


def test_karmarkar_karp_differencing_matches_textbook_partitions():
    lengths = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(balance_windows(lengths, 2), lengths)) == [14, 16]
    assert sorted(np.bincount(balance_windows(lengths, 3), lengths)) == [8, 11, 11]
    assert [
        assign_windows(lengths, capacity).max() + 1 for capacity in (30, 16, 15, 8)
    ] == [1, 2, 3, 5]


@pytest.mark.parametrize(
    ("least", "most"),
    [(900, 900), (1400, 1400), (2100, 2100), (2000, 3000), (3000, 3000)],
)
def test_medium_length_texts_are_split_to_limit_padding(least, most):
    lengths = np.random.default_rng(0).integers(least, most + 1, 600)
    items, _, piece_lengths, windows = pack_windows(lengths, 4096, 0.02)
    assert lengths.sum() >= 0.98 * 4096 * (windows.max() + 1) and len(items) < 2 * len(
        lengths
    )
    assert np.bincount(windows, piece_lengths).max() <= 4096


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.integers(1, 40), st.lists(st.integers(0, 39), min_size=1, max_size=60))
def test_pieces_cover_each_item_exactly_and_no_window_overflows(capacity, raw_lengths):
    lengths = np.array(raw_lengths) % capacity + 1
    items, starts, piece_lengths, windows = pack_windows(lengths, capacity, 0.02)
    covered = [
        (item, pos)
        for item, start, piece_length in zip(items, starts, piece_lengths, strict=True)
        for pos in start + range(piece_length)
    ]
    assert sorted(covered) == [
        (item, pos) for item, length in enumerate(lengths) for pos in range(length)
    ]
    assert (
        piece_lengths.min() > 0
        and np.bincount(windows, piece_lengths).max() <= capacity
    )


def test_documents_split_to_limit_padding_round_trip(spark):
    rows = [(doc_id, random_text(random.Random(doc_id), 12)) for doc_id in range(300)]
    pieces = pack_documents(
        make_documents(spark, rows), tokenizer_path(WORDS), end_id=2, capacity=100
    )
    reconstructed = defaultdict(bytes)
    for piece in pieces.orderBy("start").collect():
        assert (piece.start * 4, piece.length * 4) == (
            len(reconstructed[piece.doc_id]),
            len(piece.ids),
        )
        reconstructed[piece.doc_id] += piece.ids
    assert reconstructed == {
        doc_id: np.array([*library(WORDS)(text), 2], "<u4").tobytes()
        for doc_id, text in rows
    }
    sequence_lengths = [
        row.n_tokens
        for row in assemble_sequences(pieces, pad_id=0, capacity=100).collect()
    ]
    assert (
        pieces.count() > len(rows)
        and max(sequence_lengths) <= 100
        and np.mean(sequence_lengths) >= 98
    )


def test_token_counts_query_matches_reference_and_flags_long_texts(spark, sample_dir):
    texts = queries.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    counts = [
        (doc_id, len(text.encode()), len(library(PIECES)(text)))
        for doc_id, text in texts
    ]
    assert sorted_tuples(queries.token_counts(spark, sample_dir)) == sorted_tuples(
        (*row, row[2] > 4096) for row in counts
    )
    assert any(num_tokens > 4096 for _, _, num_tokens in counts)


def test_sequence_packing_query_packs_sample_corpus_with_little_padding(
    spark, sample_dir
):
    texts = dict(
        queries.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    )
    token_ids = {
        doc_id: np.array([*library(WORDS)(text), 2], "<u4")
        for doc_id, text in texts.items()
    }
    pieces = queries.sequence_packing(spark, sample_dir).collect()
    assert all(
        piece.ids_crc32
        == zlib.crc32(token_ids[piece.doc_id][piece.start : piece.start + piece.length])
        for piece in pieces
    )
    total_tokens = sum(piece.length for piece in pieces)
    assert (
        total_tokens
        == sum(map(len, token_ids.values()))
        > 0.98 * 4096 * len({piece.sequence_id for piece in pieces})
    )
