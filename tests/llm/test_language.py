"""Test language identification: held-out accuracy, calibration and edge cases."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from seesaw.llm import language, queries
from seesaw.llm.language import BUCKET_BITS, fit_language_model, identify_languages
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, sorted_tuples


@pytest.fixture(scope="module")
def docs(spark, sample_dir):
    return queries.read_documents(spark, sample_dir)


@pytest.fixture(scope="module")
def model(docs):
    return fit_language_model(docs.filter("doc_id % 2 = 0"), max_passages=4000)


@pytest.fixture(scope="module")
def unseen(docs):
    return docs.filter("doc_id % 2 = 1").orderBy("doc_id").collect()


def test_accuracy_on_held_out_split(spark, sample_dir, docs):
    rows = queries.language_id(spark, sample_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98


def test_scores_are_calibrated_and_rejection_removes_most_errors(model, unseen):
    rng = random.Random(1)
    snippets = [
        (" ".join(rng.choices(row.text.split(), k=2)), row.lang) for row in unseen * 4
    ]
    predictions = model.predict(pa.array([text for text, _ in snippets])).to_pylist()
    correct = np.array(
        [
            pred["lang_pred"] == lang
            for pred, (_, lang) in zip(predictions, snippets, strict=True)
        ]
    )
    scores, accepted = (
        np.array([pred[name] for pred in predictions]) for name in ("score", "accepted")
    )
    assert scores.mean() == pytest.approx(correct.mean(), abs=0.04)
    assert 0.5 < accepted.mean() < 1
    assert (~correct & accepted).sum() < 0.5 * (~correct).sum()


def test_rejects_language_missing_from_training_data(docs):
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("lang != 'es'"), max_passages=4000)
    )
    acceptance_rates = dict(
        predictions.groupBy(col("lang") == "es")
        .agg(avg(col("accepted").cast("int")))
        .collect()
    )
    assert acceptance_rates[True] < 0.1 and acceptance_rates[False] > 0.97


def test_logits_match_reference_mean_over_hashed_subwords(model, unseen):
    def hash_to_bucket(subword):
        value = 0
        for character in subword:
            value = (value ^ (value >> 15) ^ ord(character)) * 0x9E3779B1 % 2**32
        return value >> (32 - BUCKET_BITS)

    texts = [row.text for row in unseen[:25]] + [
        "a",
        "Éé 12 it's",
        "日本語のテキスト 😀",
    ]
    for text, logits in zip(texts, model.logits(pa.array(texts))[0], strict=True):
        words = [
            f"<{word}>" for word in re.findall(r"[a-z\x80-\U0010ffff]+", text.lower())
        ]
        subwords = [
            word[i : i + n]
            for word in words
            for n in (1, 2, 3, 4)
            for i in range(len(word) - n + 1)
        ]
        hidden = model.embeddings[list(map(hash_to_bucket, subwords))].mean(
            axis=0, dtype=float
        )
        assert logits == pytest.approx(hidden @ model.weights, abs=1e-4)


def test_training_sample_limits_are_configurable(docs, monkeypatch):
    training_passages = []
    monkeypatch.setattr(
        language,
        "_bags",
        lambda passages: training_passages.extend(passages.to_pylist()) or [],
    )
    fit_language_model(docs, passages_per_text=1, passage_characters=(5, 9))
    assert (
        docs.count() / 2 < len(training_passages) <= docs.count()
        and max(map(len, training_passages)) <= 9
    )
    with pytest.raises(ValueError, match="one passage per language"):
        fit_language_model(docs, max_passages=3)


def test_prediction_uses_full_text(model, unseen):
    english, german = (
        " ".join(row.text for row in unseen if row.lang == lang)
        for lang in ("en", "de")
    )
    (prediction,) = model.predict(
        pa.array([f"{english[:100_000]} {german * 5}"])
    ).to_pylist()
    assert prediction["lang_pred"] == "de"


def test_model_is_independent_of_partitioning(docs, model):
    refitted = fit_language_model(
        docs.filter("doc_id % 2 = 0").repartition(5), max_passages=4000
    )
    assert (
        np.array_equal(refitted.embeddings, model.embeddings)
        and refitted.min_lead == model.min_lead
    )


def test_edge_case_rows_and_column_name_collisions(spark, model):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] * 2
    result = identify_languages(make_documents(spark, rows, ["score", "label"]), model)
    assert result.columns == [
        "doc_id",
        "text",
        "score",
        "label",
        "lang_pred",
        "accepted",
    ]
    predictions = result.collect()
    assert len(predictions) == len(rows) and len(set(predictions)) == len(
        EDGE_CASE_TEXTS
    )
    for row in predictions:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.accepted) == ("und", 0, False)
    assert (
        identify_languages(make_documents(spark, [(1, None)]), model).first().lang_pred
        == "und"
    )
    assert identify_languages(make_documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("label", "expected"), [(None, ("und", 0.0, False)), ("xx", ("xx", 1.0, True))]
)
def test_training_on_zero_or_one_language(spark, label, expected):
    df = make_documents(spark, [(1, "some words"), (None, None)]).withColumn(
        "lang", lit(label).cast("string")
    )
    result = identify_languages(df.filter("doc_id = 1"), fit_language_model(df))
    assert sorted_tuples(result.select("lang_pred", "score", "accepted")) == [expected]
