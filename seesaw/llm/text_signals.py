"""Text features for the quality classifier: heuristic labeling function votes and hashed features."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from seesaw.llm.arrays import (
    RaggedArray,
    EncodedTexts,
    code_points,
    splitmix64,
    count_values_per_row,
)

FEATURE_BITS = 16
ABSTAIN, BAD, GOOD = range(3)
_LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL = _KINDS = range(5)
# ASCII punctuation used in ordinary prose. All other ASCII punctuation is classified as a symbol.
_SENTENCE_MARKS = ".,;:?'\"()-"
# Upper bound on word length, in characters, for languages written in ASCII.
_MAX_WORD_LENGTH = 40
# Start and end code points of scripts written without spaces: Thai and Lao, then Chinese and Japanese.
_UNSPACED_SCRIPT_BOUNDS = (0x0E00, 0x0F00, 0x3040, 0xA000)


class TextSignals:
    """Quality signals for a batch of texts, based on statistics computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        self._words = EncodedTexts.split(texts)
        self._codes = codes = self._words.codes
        self.n_words = codes.lengths
        self._opens_text = np.zeros(len(codes.values), bool)
        self._opens_text[codes.offsets[:-1][self.n_words > 0]] = True
        self._echoes = (codes.values == np.roll(codes.values, 1)) & ~self._opens_text

        chars = code_points(self._words.vocabulary)
        char_classes = _lookup_char_classes(chars.values)
        self._lengths = chars.lengths
        self._unspaced = (
            chars.holding(np.digitize(chars.values, _UNSPACED_SCRIPT_BOUNDS) % 2).sums()
            > 0
        )
        ascii_counts = chars.holding(chars.values < 128).sums()
        self._unbroken = ascii_counts > np.maximum(self._lengths / 2, _MAX_WORD_LENGTH)
        self._counts = [
            chars.holding(char_classes == char_class).sums() for char_class in _KINDS
        ]
        self._letters = self._counts[_LOWER] + self._counts[_UPPER]
        self._shouted = (self._counts[_UPPER] > 1) & (self._counts[_LOWER] == 0)
        self._first_kind = char_classes[chars.offsets[:-1]]
        self._last_kind = char_classes[chars.offsets[1:] - 1]
        self._last_mark = np.where(
            self._last_kind >= _PUNCTUATION, chars.values[chars.offsets[1:] - 1], 0
        )

    def plain_words(self) -> np.ndarray:
        """Return the fraction of words with a letter and no symbol, excluding all-caps, overlong and repeated words.

        A word counts as repeated if it equals the previous word.
        """
        is_plain = (
            (self._letters > 0)
            & (self._counts[_SYMBOL] == 0)
            & ~self._shouted
            & ~self._unbroken
        )
        return self._codes.holding(is_plain[self._codes.values] & ~self._echoes).means()

    def symbols(self) -> np.ndarray:
        """Return the fraction of characters in words that are symbols."""
        return self._total(self._counts[_SYMBOL]) / np.maximum(
            self._total(self._lengths), 1
        )

    def capitals(self) -> np.ndarray:
        """Return the fraction of letters that are uppercase."""
        return self._total(self._counts[_UPPER]) / np.maximum(
            self._total(self._letters), 1
        )

    def letterless_words(self) -> np.ndarray:
        return self._codes.looked_up(self._letters == 0).means()

    def echoes(self) -> np.ndarray:
        """Return the fraction of words that repeat the previous word."""
        return self._codes.holding(self._echoes).means()

    def distinct_pairs(self) -> np.ndarray:
        """Return the number of distinct word bigrams divided by the word count."""
        codes = self._codes.values.astype(np.int64)
        bigram_hashes = (
            splitmix64(np.where(self._opens_text, -1, np.roll(codes, 1)) << 32 | codes)
            >> 32
        )
        distinct_bigrams, _ = count_values_per_row(
            self._codes.holding(bigram_hashes.view(np.int64)), 1 << 32
        )
        return distinct_bigrams.lengths / np.maximum(self.n_words, 1)

    def small_words(self) -> np.ndarray:
        """Return the fraction of likely stop words: up to three lowercase letters, or in a script without spaces."""
        is_short_lowercase = (self._lengths <= 3) & (
            self._counts[_LOWER] == self._lengths
        )
        return self._codes.looked_up(is_short_lowercase | self._unspaced).means()

    def clause_ends(self) -> np.ndarray:
        """Return the fraction of words that end in sentence punctuation."""
        return self._codes.looked_up(self._last_kind == _PUNCTUATION).means()

    def unbroken_runs(self) -> np.ndarray:
        """Return the fraction of characters in overlong, mostly ASCII words.

        This detects encoded data without flagging scripts written without spaces.
        """
        return self._total(self._lengths * self._unbroken) / np.maximum(
            self._total(self._lengths), 1
        )

    def word_features(self) -> RaggedArray:
        """Return three hash buckets per word: the word, its shape, and the shape transition from the previous word."""
        shapes = self._last_mark.astype(np.int64) << 3 | self._first_kind
        for counts in self._counts:
            shapes = shapes << 1 | (counts > 0)
        shapes = splitmix64(shapes + 1)[self._codes.values]
        transitions = splitmix64(
            np.where(
                self._echoes, 1, np.roll(shapes, 1) * ~self._opens_text * 3 + shapes
            )
        )
        hashes = np.stack([self._words.hashes().values, shapes, transitions], axis=1)
        return RaggedArray(
            (hashes >> (64 - FEATURE_BITS)).view(np.int64).ravel(),
            self._codes.offsets * 3,
        )

    def text_features(
        self, labeling_functions: Sequence[LabelingFunction]
    ) -> np.ndarray:
        """Return one hash bucket per text and labeling function, derived from the function's binned measure.

        These features do not depend on how the text is split into words.
        """
        bins = np.stack(
            [
                lf.grade(self) * len(labeling_functions) + i
                for i, lf in enumerate(labeling_functions)
            ],
            axis=1,
        )
        return (splitmix64(~bins) >> (64 - FEATURE_BITS)).view(np.int64)

    def _total(self, word_values: np.ndarray) -> np.ndarray:
        return self._codes.looked_up(word_values).sums()


@dataclass(frozen=True)
class LabelingFunction:
    """A threshold heuristic that votes GOOD at or beyond ``good`` and BAD at or beyond ``bad``.

    It abstains between the thresholds and on texts with fewer than ``min_words`` words.
    """

    name: str
    measure: Callable[[TextSignals], np.ndarray]
    good: float
    bad: float
    min_words: int = 1

    def vote(self, signals: TextSignals) -> np.ndarray:
        scaled_measure = self._towards_good(signals)
        conditions = [
            signals.n_words < self.min_words,
            scaled_measure >= 1,
            scaled_measure <= 0,
        ]
        return np.select(conditions, [ABSTAIN, GOOD, BAD], ABSTAIN)

    def grade(self, signals: TextSignals) -> np.ndarray:
        """Bin the measure from 1 (bad) to 5 (good), returning 0 for texts that are too short to measure."""
        bins = 1 + np.digitize(
            self._towards_good(signals), np.linspace(0, 1, 4), right=True
        )
        return np.where(signals.n_words < self.min_words, 0, bins)

    def _towards_good(self, signals: TextSignals) -> np.ndarray:
        return (self.measure(signals) - self.bad) / (self.good - self.bad)


LABELING_FUNCTIONS = (
    LabelingFunction("plain_words", TextSignals.plain_words, good=0.8, bad=0.65),
    LabelingFunction("symbols", TextSignals.symbols, good=0.03, bad=0.07),
    LabelingFunction("capitals", TextSignals.capitals, good=0.2, bad=0.5, min_words=5),
    LabelingFunction(
        "letterless_words", TextSignals.letterless_words, good=0.15, bad=0.3
    ),
    LabelingFunction("echoes", TextSignals.echoes, good=0.1, bad=0.3, min_words=5),
    LabelingFunction(
        "distinct_pairs", TextSignals.distinct_pairs, good=0.6, bad=0.3, min_words=20
    ),
    LabelingFunction(
        "small_words", TextSignals.small_words, good=0.15, bad=0.05, min_words=30
    ),
    LabelingFunction(
        "clause_ends", TextSignals.clause_ends, good=0.04, bad=0.02, min_words=50
    ),
    LabelingFunction("unbroken_runs", TextSignals.unbroken_runs, good=0.2, bad=0.6),
)


def _lookup_char_classes(codepoints: np.ndarray) -> np.ndarray:
    distinct_codepoints = np.flatnonzero(np.bincount(codepoints))
    lookup_table = np.zeros(distinct_codepoints.max(initial=0) + 1, np.int8)
    lookup_table[distinct_codepoints] = [
        _classify_char(chr(codepoint)) for codepoint in distinct_codepoints
    ]
    return lookup_table[codepoints]


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if category[0] == "N":
        return _DIGIT
    return (
        _PUNCTUATION
        if character in _SENTENCE_MARKS
        or category[0] == "P"
        and not character.isascii()
        else _SYMBOL
    )
