"""Language identification with a linear softmax over averaged hashed-subword embeddings (Joulin et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    make_valid_utf8,
    sequence,
    substring,
    xxhash64,
)

from seesaw.llm.arrays import (
    RaggedArray,
    EncodedTexts,
    code_points,
    from_bytes,
    apply_text_udf,
    to_struct_array,
    count_values_per_row,
    utf8_bytes,
)
from seesaw.llm.frames import select_as, store, uniform

UNDETERMINED = "und"
BUCKET_BITS = 17
EMBEDDING_DIM = 16
MAX_SUBWORD_LENGTH = 4
CALIBRATION_FRACTION = 0.2

# Maps ASCII non-letters to spaces so that they act as word separators; all other bytes are unchanged.
_LETTER_BYTE_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    Averaging discards text length, so the logits of a text with n subwords are scaled by
    ``sharpness * n ** length_power``. A prediction is rejected if its probability is below ``min_score`` or the margin
    between the top two logits is below ``min_lead``, as happens with a long text in an unsupported language.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    min_score: float = 0.0
    min_lead: float = 0.0

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the uncalibrated logits and the subword count of each full text."""
        words, subwords = _hash_subwords(texts)
        subword_counts = np.maximum(words.looked_up(subwords.lengths).sums(), 1)

        def mean_pool(table: np.ndarray) -> np.ndarray:
            word_sums = (
                subwords.looked_up(column).sums().astype(float)
                for column in np.ascontiguousarray(table.T)
            )
            return np.stack(
                [words.looked_up(sums).sums() / subword_counts for sums in word_sums],
                axis=1,
            )

        # Pooling and projection are both linear, so pool whichever matrix has fewer columns.
        if len(self.languages) < EMBEDDING_DIM:
            return mean_pool(self.embeddings @ self.weights), subword_counts
        return mean_pool(self.embeddings) @ self.weights, subword_counts

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        return _softmax(
            logits * (self.sharpness * subword_counts**self.length_power)[:, None]
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        logits, subword_counts = self.logits(texts)
        probabilities = self.probabilities(logits, subword_counts)
        predictions = np.array(self.languages, object)[probabilities.argmax(axis=1)]
        is_identified = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & (predictions != UNDETERMINED)
        scores = np.where(is_identified, probabilities.max(axis=1), 0.0)
        return to_struct_array(
            lang_pred=pa.array(
                np.where(is_identified, predictions, UNDETERMINED), pa.string()
            ),
            score=scores,
            accepted=is_identified
            & (scores >= self.min_score)
            & (_logit_margins(logits) >= self.min_lead),
        )


def fit_language_model(
    labelled_df: DataFrame,
    max_passages: int = 12_000,
    passages_per_text: int = 64,
    passage_characters: tuple[int, int] = (8, 512),
    min_score: float = 0.9,
    false_rejection_rate: float = 0.02,
    epochs: int = 4,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a model with stochastic gradient descent on sampled passages, and calibrate it on a holdout split.

    The sample has at most ``max_passages`` passages, balanced across languages. Passages start at random offsets, with
    at most ``passages_per_text`` per text and lengths in the ``passage_characters`` range. The sample depends only on
    the rows and ``seed``, not on row order. Calibration first fits the logit scaling, so that ``min_score`` is a
    calibrated probability. It then sets the minimum logit margin so that it rejects a fraction
    ``false_rejection_rate`` of the correct predictions that reach ``min_score``.

    Rows with a null label or no letters are ignored. If no rows remain, the model always predicts ``und``.
    Raises ValueError if there are more languages than ``max_passages``.
    """
    rows = select_as(
        labelled_df,
        id=id_column,
        text=text_column,
        label=col(label_column).cast("string"),
    )
    rows = rows.filter(col("label").isNotNull() & col("text").rlike(r"\pL"))
    sample = _sample_passages(
        rows, max_passages, passages_per_text, passage_characters, seed
    )
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    passages = sample["passage"].combine_chunks().cast(pa.string())
    is_holdout = sample["held_back"].to_numpy()
    is_holdout = is_holdout & np.isin(labels, labels[~is_holdout])

    model = _train_sgd(
        tuple(languages) or (UNDETERMINED,),
        passages.filter(~is_holdout),
        labels[~is_holdout],
        epochs,
        seed,
    )
    model = replace(model, min_score=min_score)
    if not is_holdout.any():
        return model
    return _calibrate(
        model, passages.filter(is_holdout), labels[is_holdout], false_rejection_rate
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add each full text's predicted language (``lang_pred``), its probability (``score``) and an ``accepted`` flag.

    Texts that are null or have no letters get ``und`` with a score of 0 and are not accepted. Ties are broken
    alphabetically. Every row, including duplicates, is scored independently without a shuffle. Input columns are
    preserved unless an output column of the same name replaces them. Empty input returns an empty result.
    """
    prediction = apply_text_udf(
        docs_df.sparkSession,
        model.predict,
        text_column,
        "lang_pred string, score double, accepted boolean",
    )
    return docs_df.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "accepted")}
    )


def _hash_subwords(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return each text's word ids and, per distinct word, the hash buckets of the character n-grams of ``<word>``."""
    words = EncodedTexts.split(
        from_bytes(utf8_bytes(pc.utf8_lower(texts)).looked_up(_LETTER_BYTE_TABLE))
    )
    characters = code_points(
        pc.binary_join_element_wise("<", words.vocabulary, ">", "")
    )
    char_codes = characters.values
    buckets = np.empty((len(char_codes), MAX_SUBWORD_LENGTH), np.int32)
    within_word = np.empty(buckets.shape, bool)
    hashes = np.zeros(len(char_codes), np.uint32)
    can_extend = np.ones(len(char_codes), bool)
    for offset in range(MAX_SUBWORD_LENGTH):
        last_chars = np.roll(char_codes, -offset)
        hashes = (hashes ^ (hashes >> 15) ^ last_chars) * 0x9E3779B1
        buckets[:, offset], within_word[:, offset] = (
            hashes >> (32 - BUCKET_BITS),
            can_extend,
        )
        can_extend &= last_chars != ord(">")
    counts = RaggedArray(
        within_word.ravel(), characters.offsets * MAX_SUBWORD_LENGTH
    ).sums()
    return words.codes, RaggedArray.of_lengths(buckets[within_word], counts)


def _sample_passages(
    rows: DataFrame,
    max_passages: int,
    passages_per_text: int,
    passage_characters: tuple[int, int],
    seed: int,
) -> pa.Table:
    label_counts_df = store(rows.groupBy("label").count())
    passages_per_label = max_passages / max(label_counts_df.count(), 1)
    if passages_per_label < 1:
        raise ValueError("max_passages must allow at least one passage per language")
    num_passages = least(
        floor(passages_per_label / col("count") + uniform("key")),
        lit(passages_per_text),
    )
    keyed_df = rows.withColumn("key", xxhash64("id", "text", lit(seed)))
    keyed_df = keyed_df.join(broadcast(label_counts_df), "label")
    draws_df = keyed_df.filter(num_passages > 0).withColumn(
        "draw", explode(sequence(lit(1), num_passages))
    )

    min_length, max_length = passage_characters
    length = (
        min_length
        * F.pow(max_length / min_length, uniform("key", "draw", lit("length")))
    ).cast("int")
    max_start = greatest(F.length("text") - length + 1, lit(1))
    start = (max_start * uniform("key", "draw", lit("start"))).cast("int") + 1
    passages_df = select_as(
        draws_df,
        order=xxhash64("key", "draw"),
        label="label",
        passage=make_valid_utf8(substring("text", start, length)),
        held_back=uniform("text", lit(seed)) < CALIBRATION_FRACTION,
    )
    return passages_df.orderBy("order", "label").limit(max_passages).toArrow()


def _train_sgd(
    languages: tuple[str, ...],
    texts: pa.Array,
    labels: np.ndarray,
    epochs: int,
    seed: int,
) -> LanguageModel:
    """Train with one SGD update per text in each epoch, decaying the learning rate linearly from 1 to 0."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << BUCKET_BITS, EMBEDDING_DIM), np.float32)
    weights = rng.normal(
        0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, len(languages))
    ).astype(np.float32)
    examples = [
        bag
        for start in range(0, len(texts), 1000)
        for bag in _bags(texts[start : start + 1000])
    ]
    order = rng.permutation(np.tile(np.arange(len(examples)), epochs))
    for learning_rate, index in zip(
        np.linspace(1, 0, len(order), endpoint=False).tolist(), order, strict=True
    ):
        buckets, frequencies = examples[index]
        bucket_embeddings = embeddings.take(buckets, axis=0)
        hidden = frequencies @ bucket_embeddings
        error = _softmax(hidden @ weights)
        error[labels[index]] -= 1
        embeddings[buckets] = bucket_embeddings - np.outer(
            frequencies, learning_rate * (weights @ error)
        )
        weights -= np.outer(hidden, learning_rate * error) / max(1.0, hidden @ hidden)
    return LanguageModel(languages, embeddings, weights)


def _bags(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return a bag of subwords for each text: its distinct hash buckets and their relative frequencies."""
    words, subwords = _hash_subwords(texts)
    token_subwords = subwords.take(words.values)
    buckets, counts = count_values_per_row(
        RaggedArray(token_subwords.values, token_subwords.offsets[words.offsets]),
        1 << BUCKET_BITS,
    )
    bags = zip(buckets, buckets.holding(counts), strict=True)
    return [
        (
            bucket_ids.astype(np.int32),
            (bucket_counts / bucket_counts.sum()).astype(np.float32),
        )
        for bucket_ids, bucket_counts in bags
    ]


def _calibrate(
    model: LanguageModel,
    texts: pa.Array,
    labels: np.ndarray,
    false_rejection_rate: float,
) -> LanguageModel:
    logits, subword_counts = model.logits(texts)

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(logits, subword_counts)[
                np.arange(len(labels)), labels
            ]
            + 1e-9
        ).mean()

    param_grid = product(np.geomspace(0.01, 4, 27), (0.0, 0.25, 0.5, 0.75))
    model = min(
        (
            replace(model, sharpness=scale, length_power=power)
            for scale, power in param_grid
        ),
        key=log_loss,
    )

    is_confident = (
        model.probabilities(logits, subword_counts)[np.arange(len(labels)), labels]
        >= model.min_score
    )
    return (
        replace(
            model,
            min_lead=float(
                np.quantile(_logit_margins(logits[is_confident]), false_rejection_rate)
            ),
        )
        if is_confident.any()
        else model
    )


def _logit_margins(logits: np.ndarray) -> np.ndarray:
    return np.ptp(np.sort(logits, axis=1)[:, -2:], axis=1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
