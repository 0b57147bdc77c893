"""NumPy and Arrow helpers for vectorised processing of text and list batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from seesaw.workspace import ship_library

# Approximate size of a text batch, which bounds the memory used by temporary arrays. A single text is never split.
SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        return cls.of_lengths(
            pc.list_flatten(lists).to_numpy(),
            pc.list_value_length(lists).fill_null(0).to_numpy(),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self[row] for row in range(len(self)))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return an array with the same offsets and the given ``values``."""
        return RaggedArray(values, self.offsets)

    def looked_up(self, table: np.ndarray) -> RaggedArray:
        """Map each value through the lookup ``table``."""
        return self.holding(table.take(self.values))

    def take(self, rows: np.ndarray) -> RaggedArray:
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        positions = np.repeat(starts - offsets[:-1], lengths)
        positions += np.arange(len(positions))
        return RaggedArray(self.values.take(positions), offsets)

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        sums = np.zeros(
            len(self), self.values.dtype if self.values.dtype.kind == "f" else np.int64
        )
        non_empty_rows = np.flatnonzero(self.lengths)
        sums[non_empty_rows] = np.add.reduceat(
            self.values, self.offsets[non_empty_rows], dtype=sums.dtype
        )
        return sums

    def means(self) -> np.ndarray:
        """Return the mean of each row, or 0 for an empty row."""
        return self.sums() / np.maximum(self.lengths, 1)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


@dataclass(frozen=True)
class EncodedTexts:
    """Dictionary-encoded texts, stored as rows of vocabulary indices so that each distinct word is processed once."""

    vocabulary: pa.Array
    codes: RaggedArray

    @classmethod
    def of(cls, words: pa.Array, lengths: np.ndarray) -> EncodedTexts:
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary,
            RaggedArray.of_lengths(encoded.indices.to_numpy(), lengths),
        )

    @classmethod
    def split(cls, texts: pa.Array) -> EncodedTexts:
        """Tokenise the texts on ASCII whitespace and encode the words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        return cls.of(
            word_lists.flatten(), word_lists.value_lengths().fill_null(0).to_numpy()
        )

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each word in each text."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return self.codes.looked_up(
            np.fromiter(
                map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
            )
        )


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of each string's UTF-8 bytes. ``texts`` must not contain nulls."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ].astype(np.int64)
    return RaggedArray(
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(rows: RaggedArray, kind: pa.DataType = pa.string()) -> pa.Array:
    """Wrap rows of bytes in an Arrow string or binary array without copying the data."""
    buffers = [
        None,
        pa.py_buffer(rows.offsets.astype(np.int32)),
        pa.py_buffer(rows.values),
    ]
    return pa.Array.from_buffers(kind, len(rows), buffers)


def code_points(texts: pa.Array) -> RaggedArray:
    """Return each string's Unicode code points. ``texts`` must not contain nulls."""
    points = np.frombuffer(
        utf8_bytes(texts).values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return RaggedArray.of_lengths(points, pc.utf8_length(texts).to_numpy())


def count_values_per_row(
    rows: RaggedArray, upper_bound: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return each row's distinct values and their counts. Values must be in the range ``[0, upper_bound)``."""
    keys, counts = np.unique(
        rows.owners * upper_bound + rows.values, return_counts=True
    )
    return (
        RaggedArray(
            keys % upper_bound,
            np.searchsorted(keys, np.arange(len(rows) + 1) * upper_bound),
        ),
        counts,
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(lists).to_numpy()
    return values.reshape(len(lists), len(values) // len(lists))


def iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive batches of about ``SLICE_BYTES``, keeping each text whole and replacing nulls with ``""``."""
    texts = texts.cast(pa.string()).fill_null("")
    starts = np.flatnonzero(np.diff(utf8_bytes(texts).offsets[:-1] // SLICE_BYTES)) + 1
    for start, stop in zip([0, *starts], [*starts, len(texts)], strict=True):
        yield texts[start:stop]


def apply_text_udf(
    spark: SparkSession,
    work: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result: str,
) -> Column:
    """Apply ``work`` to batches of ``text`` as an Arrow UDF of return type ``result``. Invalid UTF-8 becomes U+FFFD."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(work, iter_text_batches(texts))
        pa.default_memory_pool().release_unused()

    ship_library(spark)
    return arrow_udf(process_batches, result)(make_valid_utf8(text))


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
