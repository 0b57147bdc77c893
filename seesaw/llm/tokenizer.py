"""Apply pretrained tokenizers once per distinct pre-token instead of once per text.

A pre-token is a span of text whose encoding does not depend on its context. Texts are split before each space that
follows a visible character, since no piece in a word-based vocabulary crosses that boundary. They are also split
before newlines, full stops and commas wherever the tokenizer's own rules split, which greatly reduces the number of
distinct pre-tokens.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from seesaw.llm.arrays import RaggedArray, EncodedTexts, from_bytes, utf8_bytes

# Limits for each Python worker's token id cache: the number of pre-tokens and their total size in bytes.
REMEMBERED_PRE_TOKENS = 1_000_000
MAX_CACHE_BYTES = 16 << 20
_PRE_TOKEN_BATCH_SIZE = 8192

# Non-ASCII whitespace, plus the symbol SentencePiece uses to represent a space.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200C),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x2581,
    0x3000,
)
_PROBE_TEXTS = [
    "It is one of the best,  isn't it?\n 12 345 ",
    " in the\u00a0 café \t of a ▁ b",
]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Tokenizer:
    """The contents of a tokenizer file, serialised with each task so that executors need no copy of the file."""

    suffix: str
    content: bytes

    @classmethod
    def load(cls, path: str) -> Tokenizer:
        """Load a ``tokenizers`` file (.json) or a SentencePiece model (.model) whose pieces do not span words."""
        if Path(path).suffix not in _ENGINES:
            raise ValueError(f"{path} is neither a .json nor a .model file")
        tokenizer = cls(Path(path).suffix, Path(path).read_bytes())
        if [
            ids.tolist() for ids in tokenizer.encode(pa.array(_PROBE_TEXTS))
        ] != _engine(tokenizer).whole(_PROBE_TEXTS):
            raise ValueError(f"{path} has pieces that reach across words")
        return tokenizer

    def pre_tokens(self, texts: pa.Array) -> EncodedTexts:
        engine = _engine(self)
        if engine.lead:
            texts = pc.if_else(
                pc.equal(texts, ""),
                "",
                pc.binary_join_element_wise(engine.lead, texts, ""),
            )
        text_bytes = utf8_bytes(texts)
        is_boundary = np.append(_mark_spaces_after_visible(text_bytes.values), True)
        for delimiter, splits_after in engine.marks.items():
            prev_positions = np.flatnonzero(text_bytes.values[1:] == ord(delimiter))
            is_boundary[prev_positions + 1] = splits_after[
                text_bytes.values[prev_positions]
            ]
        is_boundary[text_bytes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return EncodedTexts.of(
            from_bytes(RaggedArray(text_bytes.values, boundaries)),
            np.diff(np.searchsorted(boundaries, text_bytes.offsets)),
        )

    def count_pieces(self, pre_tokens: pa.Array) -> np.ndarray:
        return _encode_pre_tokens(_engine(self), pre_tokens).lengths

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, without BOS, EOS or padding tokens."""
        pre_tokens = self.pre_tokens(texts)
        ids = (
            _get_cache(self).ids_of(pre_tokens.vocabulary).take(pre_tokens.codes.values)
        )
        return RaggedArray(ids.values, ids.offsets[pre_tokens.codes.offsets])


class _JsonEngine:
    lead = ""

    def __init__(self, content: bytes):
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        added_token_chars = "".join(
            token.content for token in self._library.get_added_tokens_decoder().values()
        )
        delimiters = [
            char
            for char in "\n.,"
            if char not in added_token_chars and self._library.pre_tokenizer is not None
        ]
        self.marks = {
            delimiter: self._splits_after(delimiter) for delimiter in delimiters
        }

    def _splits_after(self, delimiter: str) -> np.ndarray:
        """Return a byte mask of the visible ASCII characters that are always split from a following ``delimiter``."""
        always_splits = np.zeros(256, bool)
        always_splits[33:127] = True
        for byte, next_char in product(range(33, 127), "a1 "):
            spans = self._library.pre_tokenizer.pre_tokenize_str(
                chr(byte) + delimiter + next_char
            )
            always_splits[byte] &= any(end == 1 for _, (_, end) in spans)
        return always_splits

    def whole(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._library.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    parts = whole


class _SentencePieceEngine:
    """SentencePiece backend.

    Most models prepend a space to the text. ``lead`` makes it explicit, so the first word is encoded like any other.
    """

    marks: dict[str, np.ndarray] = {}

    def __init__(self, content: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        prefix_pieces = self._library.encode("a", out_type=str)
        self._opening_pieces = len(prefix_pieces)
        self.lead = " " if prefix_pieces[0].startswith("▁") else ""

    def whole(self, texts: list[str]) -> list[list[int]]:
        return self._library.encode(texts, num_threads=1)

    def parts(self, pre_tokens: list[str]) -> list[list[int]]:
        """Encode pre-tokens, treating those with a leading space as if they followed a word."""
        encoded = self.whole(
            [
                "a" + pre_token if pre_token[0] == " " else pre_token
                for pre_token in pre_tokens
            ]
        )
        pairs = zip(pre_tokens, encoded, strict=True)
        return [
            ids[self._opening_pieces :] if pre_token[0] == " " else ids
            for pre_token, ids in pairs
        ]


_ENGINES = {".json": _JsonEngine, ".model": _SentencePieceEngine}
type _Engine = _JsonEngine | _SentencePieceEngine


class _PreTokenCache:
    """A per-worker cache of token ids by pre-token. Evicts the least frequently used entries when full."""

    def __init__(self, engine: _Engine):
        self._engine = engine
        self._known = pa.array([], pa.string())
        self._ids = _encode_pre_tokens(engine, self._known)
        self._uses = np.zeros(0, np.int32)

    def ids_of(self, distinct_pre_tokens: pa.Array) -> RaggedArray:
        input_indices = (
            pc.index_in(self._known, distinct_pre_tokens).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_pre_tokens), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._uses[hits] += 1
        self._learn(distinct_pre_tokens.take(misses))
        token_ids = self._ids.take(cache_indices)
        while (
            len(self._known) > REMEMBERED_PRE_TOKENS
            or self._known.nbytes > MAX_CACHE_BYTES
        ):
            retained = np.argsort(self._uses, kind="stable")[
                len(self._known) // 4 + 1 :
            ]
            self._known, self._ids, self._uses = (
                self._known.take(retained),
                self._ids.take(retained),
                self._uses[retained] // 2,
            )
        return token_ids

    def _learn(self, pre_tokens: pa.Array) -> None:
        old = self._ids
        new = _encode_pre_tokens(self._engine, pre_tokens)
        self._ids = RaggedArray(
            np.append(old.values, new.values),
            np.append(old.offsets, new.offsets[1:] + old.offsets[-1]),
        )
        self._known = pa.concat_arrays([self._known, pre_tokens])
        self._uses = np.append(self._uses, np.zeros(len(pre_tokens), np.int32))


@lru_cache(maxsize=2)
def _engine(tokenizer: Tokenizer) -> _Engine:
    return _ENGINES[tokenizer.suffix](tokenizer.content)


@lru_cache(maxsize=1)
def _get_cache(tokenizer: Tokenizer) -> _PreTokenCache:
    return _PreTokenCache(_engine(tokenizer))


def _encode_pre_tokens(engine: _Engine, pre_tokens: pa.Array) -> RaggedArray:
    ids = [np.zeros(0, "<u4")]
    lengths = [np.zeros(0, np.int64)]
    for start in range(0, len(pre_tokens), _PRE_TOKEN_BATCH_SIZE):
        encoded = engine.parts(
            pre_tokens[start : start + _PRE_TOKEN_BATCH_SIZE]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids.append(np.fromiter(chain.from_iterable(encoded), "<u4"))
        lengths.append(np.fromiter(map(len, encoded), np.int64))
    return RaggedArray.of_lengths(np.concatenate(ids), np.concatenate(lengths))


def _mark_spaces_after_visible(content: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces in UTF-8 bytes that do not follow whitespace or a control character."""
    mask = content == 32
    mask[1:] &= content[:-1] > 32
    after_multibyte = np.flatnonzero(mask[1:] & (content[:-1] > 127)) + 1
    prev_three_bytes = sum(
        content.take(after_multibyte - 1 - i, mode="clip").astype(np.int32) << 8 * i
        for i in range(3)
    )
    encoded_spaces = [int.from_bytes(chr(space).encode()) for space in _UNICODE_SPACES]
    mask[
        after_multibyte[
            np.isin(prev_three_bytes, encoded_spaces)
            | np.isin(prev_three_bytes & 0xFFFF, encoded_spaces)
        ]
    ] = False
    return mask
