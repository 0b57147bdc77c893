"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristic labeling functions vote on every document. Expectation-maximization (Dawid and Skene, 1979)
estimates each function's accuracy from their agreement, which converts a document's votes into the probability that it
is good. These soft labels train a linear classifier on hashed features, which can also score texts on which the
labeling functions abstain or disagree.
"""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    length,
    lit,
    make_valid_utf8,
    substring,
)

from seesaw.llm.arrays import (
    RaggedArray,
    apply_text_udf,
    iter_text_batches,
    to_struct_array,
    count_values_per_row,
)
from seesaw.llm.frames import select_as, uniform
from seesaw.llm.text_signals import (
    BAD,
    FEATURE_BITS,
    GOOD,
    LABELING_FUNCTIONS,
    LabelingFunction,
    TextSignals,
)

# Limits the vote patterns collected to the driver to at most 3 ** MAX_LABELING_FUNCTIONS.
MAX_LABELING_FUNCTIONS = 12
# Accuracies on bad and good texts. Each labeling function targets one kind of low-quality text, so it accepts most good
# texts but may also accept most bad ones. The lower bounds prevent label switching, and keep a single-class corpus from
# being split into two classes.
PRIOR_ACCURACY = np.array([[0.6], [0.97]])
MIN_ACCURACY = np.array([[0.15], [0.9]])
PRIOR_DOCUMENTS = 4.0

# Augmentations that corrupt a list of words. They cover kinds of low-quality text that the sample may lack.
_TEXT_CORRUPTIONS = (
    lambda words: " ".join(words[: 2 + len(words) % 5] * 40),
    lambda words: b64encode(" ".join(words).encode()).decode(),
    lambda words: "".join(words),
    lambda words: " ".join(words).upper(),
    lambda words: "".join(
        str(len(word) ** 3) + " " * (len(words) % 2) for word in words
    ),
    lambda words: "".join(
        "#$%^&*|<>="[len(word) % 10] * 3 + " " * (len(words) % 2) for word in words
    ),
)
_EXAMPLE_SCHEMA = (
    "label double, buckets array<int>, shares array<float>, grades array<int>"
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each labeling function's accuracy on bad (row 0) and good (row 1) documents."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, doc_counts: np.ndarray, max_steps: int = 500
    ) -> LabelModel:
        """Fit the model by expectation-maximization from distinct vote patterns and their document counts."""
        model = cls(0.5, np.repeat(PRIOR_ACCURACY, votes.shape[1], axis=1))
        for _ in range(max_steps):
            good_counts = doc_counts * model.posterior(votes)
            bad_counts = doc_counts - good_counts
            correct_votes = np.stack(
                [bad_counts @ (votes == BAD), good_counts @ (votes == GOOD)]
            )
            total_votes = np.stack([bad_counts, good_counts]) @ (
                (votes == BAD) | (votes == GOOD)
            )
            smoothed = (correct_votes + PRIOR_DOCUMENTS * PRIOR_ACCURACY) / (
                total_votes + PRIOR_DOCUMENTS
            )
            accuracies = np.maximum(smoothed, MIN_ACCURACY)
            previous = model
            model = cls((good_counts.sum() + 1) / (doc_counts.sum() + 2), accuracies)
            if np.allclose(previous.accuracies, accuracies, rtol=0, atol=1e-9):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good for each row of votes. Abstentions are ignored."""
        bad_accuracy, good_accuracy = self.accuracies
        evidence = (votes == GOOD) @ np.log(good_accuracy / (1 - bad_accuracy)) + (
            votes == BAD
        ) @ np.log((1 - good_accuracy) / bad_accuracy)
        return _sigmoid(evidence + self.prior_log_odds)

    @property
    def prior_log_odds(self) -> float:
        return np.log(self.good_share / (1 - self.good_share))


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression classifier on hashed features, and the label model that produced its training labels."""

    labellers: Sequence[LabelingFunction]
    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Score each text. The logit is the mean word feature weight plus the text-level feature weights and the bias."""
        signals = TextSignals(texts)
        word_logits = signals.word_features().looked_up(self.weights).means()
        text_logits = self.weights[signals.text_features(self.labellers)].sum(axis=1)
        return pa.array(
            _sigmoid(word_logits + text_logits + self.bias) * (signals.n_words > 0)
        )


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    sample_documents: int = 6000,
    sample_words: int = 3_000_000,
    excerpt_characters: int = 400,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit the label model on all documents, then train the classifier on a sample of full documents.

    The sample is capped at ``sample_documents`` documents and approximately ``sample_words`` words. It depends only on
    the rows and ``seed``, not on row order. Texts that are null or have no words are ignored; if no others remain, the
    model scores every text that has a word as 0.5.

    For data augmentation, an excerpt of ``excerpt_characters`` is taken from the middle of each sampled document. A
    truncated and a corrupted variant of it are added to the training set, labeled by the label model.
    """
    if not 0 < len(labellers) <= MAX_LABELING_FUNCTIONS:
        raise ValueError(f"between 1 and {MAX_LABELING_FUNCTIONS} labellers are needed")
    spark = docs.sparkSession
    docs = select_as(
        docs, draw=uniform(id_column, text_column, lit(seed)), text=text_column
    )

    encoded_votes = docs.select(
        apply_text_udf(
            spark, partial(_encode_votes, labellers), "text", "votes long, words long"
        ).alias("it")
    )
    patterns = encoded_votes.groupBy("it.votes").agg(
        count_if(col("it.words") > 0), F.sum("it.words")
    )
    votes, doc_counts, word_counts = (
        column.to_numpy() for column in patterns.toArrow().sort_by("votes").columns
    )
    labels = LabelModel.fit(
        votes[:, None] // 3 ** np.arange(len(labellers)) % 3, doc_counts
    )

    sample_fraction = min(
        sample_documents / max(doc_counts.sum(), 1),
        sample_words / max(word_counts.sum(), 1),
    )
    build_examples = partial(_examples, labellers, labels)
    excerpt_start = greatest((length("text") - excerpt_characters) / 2, lit(1)).cast(
        "int"
    )
    sample = select_as(
        docs.filter((col("draw") < float(sample_fraction)) & col("text").rlike(r"\S")),
        draw="draw",
        whole=apply_text_udf(spark, build_examples, "text", _EXAMPLE_SCHEMA),
        excerpt=make_valid_utf8(substring("text", excerpt_start, excerpt_characters)),
    )
    _, doc_examples, excerpts = (
        sample.orderBy("draw").limit(sample_documents).toArrow().columns
    )
    examples = [
        *doc_examples.chunks,
        *map(
            build_examples, iter_text_batches(_augment_excerpts(excerpts.to_pylist()))
        ),
    ]
    return QualityModel(
        labellers, labels, *_train_logistic_regression(pa.concat_arrays(examples), seed)
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``quality_score`` from 0 to 1 for each full text, and a ``kept`` flag for scores of at least ``min_score``.

    Texts that are null or have no words score 0. Rows, including duplicates, are scored independently without a shuffle.
    Input columns are preserved unless an output column of the same name replaces them. Empty input returns an empty
    result.
    """
    score = apply_text_udf(docs.sparkSession, model.score, text_column, "double")
    return docs.withColumns({"quality_score": score, "kept": score >= min_score})


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, without adding any columns."""
    return docs.filter(
        apply_text_udf(docs.sparkSession, model.score, text_column, "double")
        >= min_score
    )


def _votes(labellers: Sequence[LabelingFunction], signals: TextSignals) -> np.ndarray:
    return np.stack([labeller.vote(signals) for labeller in labellers], axis=1)


def _encode_votes(
    labellers: Sequence[LabelingFunction], texts: pa.Array
) -> pa.StructArray:
    """Return each text's votes encoded as a base-3 integer, along with its word count."""
    signals = TextSignals(texts)
    return to_struct_array(
        votes=_votes(labellers, signals) @ 3 ** np.arange(len(labellers)),
        words=signals.n_words,
    )


def _examples(
    labellers: Sequence[LabelingFunction], labels: LabelModel, texts: pa.Array
) -> pa.StructArray:
    signals = TextSignals(texts)
    features = signals.word_features()
    buckets, counts = count_values_per_row(features, 1 << FEATURE_BITS)
    return to_struct_array(
        label=labels.posterior(_votes(labellers, signals)),
        buckets=buckets.holding(buckets.values.astype(np.int32)).to_arrow(),
        shares=buckets.holding(
            (counts / features.lengths[buckets.owners]).astype(np.float32)
        ).to_arrow(),
        grades=pa.array(
            list(signals.text_features(labellers).astype(np.int32)),
            pa.list_(pa.int32()),
        ),
    )


def _augment_excerpts(excerpts: Sequence[str]) -> pa.Array:
    variants = []
    for i, words in enumerate(map(str.split, excerpts)):
        variants += [
            " ".join(words[1 : 2 + i % 7 * (i % 4)]),
            _TEXT_CORRUPTIONS[i % len(_TEXT_CORRUPTIONS)](words),
        ]
    return pa.array([text for text in variants if text], pa.string())


def _train_logistic_regression(
    examples: pa.StructArray, seed: int, steps: int = 60_000, learning_rate: float = 4.0
) -> tuple[np.ndarray, float]:
    """Train logistic regression on soft labels using SGD, with the learning rate decaying linearly to 0.

    Word feature updates are scaled down for texts with few distinct words, which would otherwise dominate training.
    """
    weights, bias = np.zeros(1 << FEATURE_BITS), 0.0
    buckets, frequencies, text_features = (
        RaggedArray.of_lists(examples.field(name))
        for name in ("buckets", "shares", "grades")
    )
    labels = examples.field("label").to_numpy()
    order = np.resize(
        np.random.default_rng(seed).permutation(len(labels)),
        steps if len(labels) else 0,
    )
    for step, row in enumerate(order):
        word_indices = buckets[row]
        values = frequencies[row]
        text_indices = text_features[row]
        error = (1 - step / steps) * (
            _sigmoid(
                weights[word_indices] @ values + weights[text_indices].sum() + bias
            )
            - labels[row]
        )
        weights[word_indices] -= (
            learning_rate * error * values / (1 + 30 * (values @ values))
        )
        weights[text_indices] -= 0.1 * error
        bias -= 0.01 * error
    return weights, float(bias)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
