"""Test the quality classifier against held-out labels."""

import base64
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from seesaw.llm import quality as classifier
from seesaw.llm import queries
from seesaw.llm.quality import (
    LabelModel,
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from seesaw.llm.text_signals import ABSTAIN, BAD, GOOD, LABELING_FUNCTIONS, TextSignals
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, split_words


@pytest.fixture(scope="module")
def labelled(spark, sample_dir):
    return queries.read_documents(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )


@pytest.fixture(scope="module")
def model(spark, sample_dir, labelled):
    return fit_quality_model(
        queries.read_documents(spark, sample_dir).join(labelled, "doc_id", "left_anti")
    )


def keep_rates_by_quality(scored_df):
    return dict(
        scored_df.selectExpr("quality", "double(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )


def test_predictions_match_labels_on_held_out_documents(labelled, model):
    keep_rates = keep_rates_by_quality(score_quality(labelled, model))
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


@pytest.mark.parametrize("length", [1, 3, 8])
def test_short_clean_texts_are_kept(labelled, model, length):
    prefixes = [
        " ".join(split_words(row.text)[:length])
        for row in labelled.filter("quality = 1").collect()
    ]
    assert np.mean(model.score(pa.array(prefixes)).to_numpy() >= 0.5) > 0.99


def test_separates_junk_from_prose_with_or_without_spaces(model):
    # All of these texts are synthetic.
    rng = random.Random(1)
    junk = [
        base64.b64encode(rng.randbytes(19_500)).decode(),
        rng.randbytes(5000).hex(),
        "#$%^&*" * 2000,
    ]
    junk += [
        "".join(rng.choices("0123456789", k=10_000)),
        "click here to buy now " * 500,
    ]
    chinese = "今天天气很好，我们一起去公园散步。孩子们在草地上玩耍，老人们在树下聊天。"
    prose = [
        chinese,
        "今日は天気がいいので、家族と一緒に公園へ散歩に行きました。",
        "The game ended late, and we walked home.",
    ]
    prose.append(
        "\n".join("".join(rng.choices(chinese, k=60)) + "。" for _ in range(80))
    )
    assert (
        max(model.score(pa.array(junk)).to_pylist()) < 0.2
        and min(model.score(pa.array(prose)).to_pylist()) > 0.8
    )


def test_label_model_matches_reference_expectation_maximisation(labelled):
    signals = [
        TextSignals(pa.array([row.text]))
        for row in labelled.collect()
        if split_words(row.text)
    ]
    label_matrix = [
        [lf.vote(doc_signals).item() for lf in LABELING_FUNCTIONS]
        for doc_signals in signals
    ]
    prior = classifier.PRIOR_ACCURACY.ravel()
    min_accuracy = classifier.MIN_ACCURACY.ravel()
    good_fraction, accuracies = 0.5, [
        [accuracy] * len(LABELING_FUNCTIONS) for accuracy in prior
    ]

    def likelihood(doc_votes, class_idx):
        vote_accuracies = (
            (vote, accuracy)
            for vote, accuracy in zip(doc_votes, accuracies[class_idx], strict=True)
            if vote != ABSTAIN
        )
        return math.prod(
            accuracy if vote == (BAD, GOOD)[class_idx] else 1 - accuracy
            for vote, accuracy in vote_accuracies
        )

    for _ in range(60):
        odds = np.array(
            [
                good_fraction
                * likelihood(doc_votes, 1)
                / ((1 - good_fraction) * likelihood(doc_votes, 0))
                for doc_votes in label_matrix
            ]
        )
        posteriors = 1 / (1 + odds), odds / (1 + odds)
        good_fraction = (posteriors[1].sum() + 1) / (len(label_matrix) + 2)
        for class_idx, label in enumerate((BAD, GOOD)):
            for lf_idx, votes in enumerate(np.transpose(label_matrix)):
                correct_weight = posteriors[class_idx][votes == label].sum()
                total_weight = posteriors[class_idx][votes != ABSTAIN].sum()
                accuracies[class_idx][lf_idx] = max(
                    (correct_weight + 4 * prior[class_idx]) / (total_weight + 4),
                    min_accuracy[class_idx],
                )
    fitted = fit_quality_model(labelled).labels
    assert fitted.good_share == pytest.approx(
        good_fraction
    ) and fitted.accuracies == pytest.approx(np.array(accuracies))


def test_batch_scores_match_per_text_reference(labelled, model):
    texts = [
        text
        for text in (*EDGE_CASE_TEXTS, *(row.text for row in labelled.collect()))
        if split_words(text)
    ]
    for text, score in zip(
        texts, model.score(pa.array(texts)).to_pylist(), strict=True
    ):
        signals = TextSignals(pa.array([text]))
        word_log_odds = math.fsum(model.weights[signals.word_features().values]) / (
            3 * len(split_words(text))
        )
        log_odds = (
            model.bias
            + word_log_odds
            + math.fsum(model.weights[signals.text_features(LABELING_FUNCTIONS)[0]])
        )
        assert score == pytest.approx(1 / (1 + math.exp(-log_odds)), abs=1e-9)


def test_quality_scores_query_matches_labels_on_training_corpus(
    spark, sample_dir, labelled
):
    keep_rates = keep_rates_by_quality(
        queries.quality_scores(spark, sample_dir).join(labelled, "doc_id")
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


@pytest.mark.parametrize("quality", [0, 1])
def test_single_class_corpus_is_not_split(labelled, quality):
    docs = labelled.filter(f"quality = {quality}")
    assert keep_rates_by_quality(score_quality(docs, fit_quality_model(docs)))[
        quality
    ] == pytest.approx(quality, abs=0.03)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(3)
    accuracies = np.array([[0.9, 0.7, 0.5, 0.3, 0.8], [0.92, 0.99, 0.95, 0.97, 0.91]])
    is_good = rng.random(40_000) < 0.7
    is_correct = rng.random((40_000, 5)) < accuracies[is_good.astype(int)]
    votes = np.where(
        rng.random((40_000, 5)) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good[:, None], GOOD, BAD),
    )
    fitted = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert fitted.good_share == pytest.approx(0.7, abs=0.01)
    assert fitted.accuracies == pytest.approx(accuracies, abs=0.02)
    majority_vote = (votes == GOOD).sum(axis=1) > (votes == BAD).sum(axis=1)
    assert ((fitted.posterior(votes) > 0.5) == is_good).mean() > (
        majority_vote == is_good
    ).mean()


def test_labeling_function_metrics_match_known_values():
    signals = TextSignals(pa.array(["go go", "", "go ÉTÉ!! | to to it."]))
    assert {lf.name: lf.measure(signals).tolist() for lf in LABELING_FUNCTIONS} == {
        "plain_words": [1 / 2, 0, 3 / 6],
        "symbols": [0, 0, 3 / 15],
        "capitals": [0, 0, 3 / 11],
        "letterless_words": [0, 0, 1 / 6],
        "echoes": [1 / 2, 0, 1 / 6],
        "distinct_pairs": [1, 0, 1],
        "small_words": [1, 0, 3 / 6],
        "clause_ends": [0, 0, 1 / 6],
        "unbroken_runs": [0, 0, 0],
    }


def test_handles_edge_case_rows_and_column_name_collisions(spark, labelled, model):
    good_text = (
        labelled.filter("quality = 1").orderBy("n_chars", ascending=False).first().text
    )
    rows = [(None, text) for text in EDGE_CASE_TEXTS * 2] + [
        (1, good_text * 9),
        (2, good_text + " BUY!! NOW!!" * 200_000),
    ]
    docs = make_documents(spark, rows, ["kept", "draw"])
    scored = score_quality(docs, model).collect()
    assert len(scored) == len(rows) and len(set(scored)) == len(EDGE_CASE_TEXTS) + 2
    assert all(0 <= row.quality_score <= bool(split_words(row.text)) for row in scored)
    assert {row.doc_id: row.kept for row in scored if row.doc_id} == {1: True, 2: False}
    assert filter_by_quality(docs, fit_quality_model(docs)).columns == docs.columns


def test_empty_input(spark):
    empty_df = make_documents(spark, [])
    untrained_model = fit_quality_model(empty_df)
    assert score_quality(empty_df, untrained_model).collect() == []
    assert untrained_model.score(pa.array(["any text", ""])).to_pylist() == [0.5, 0]
