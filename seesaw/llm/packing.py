"""Pack tokenized documents into training sequences using multiway number partitioning (Karmarkar and Karp, 1982)."""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    least,
    lit,
    octet_length,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from seesaw.llm.arrays import RaggedArray, from_bytes, apply_text_udf
from seesaw.llm.frames import select_as
from seesaw.llm.tokenizer import Tokenizer

BYTES_PER_TOKEN_ID = 4
POOLS_PER_TASK = 16


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    max_padding: float = 0.02,
    pool_pieces: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the tokens into sequences of at most ``capacity`` tokens.

    Documents are split every ``capacity`` tokens, and split further only if the padding ratio would otherwise exceed
    ``max_padding``. The result has one row per piece: the document id, ``start`` within the document, ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, and ``ids`` encoded as little-endian unsigned
    32-bit integers. Sequence ids are unique but not consecutive.

    A single shuffle hashes the pieces into pools of up to about ``pool_pieces`` pieces, and each pool is packed
    independently. Ties are broken by hash, so the result does not depend on input order or partitioning.

    A null or empty text yields only ``end_id``. Every row is packed, including duplicates and rows with a null id.
    Other columns are ignored, and empty input returns an empty result.
    """
    if capacity < 1 or not 0 < max_padding < 1:
        raise ValueError("capacity must be positive, and max_padding between 0 and 1")
    docs = select_as(docs, id=id_column, text=text_column)
    # A text rarely has more tokens than bytes, so its byte length bounds the piece count before tokenization.
    max_pieces = docs.agg(
        F.sum(floor(coalesce(octet_length("text"), lit(0)) / capacity) + 1)
    ).first()[0]
    num_pools = math.ceil((max_pieces or 1) / pool_pieces)

    def pack_group(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, capacity, max_padding)

    pieces = _tokenize_and_split(docs, Tokenizer.load(tokenizer_file), end_id, capacity)
    piece_hash = xxhash64("id", "start", "ids")
    pieces = pieces.withColumn("draw", piece_hash).withColumn(
        "pool", pmod("draw", lit(num_pools))
    )
    # Pools are few and large, so assign them to tasks round-robin; hash partitioning would cause skew.
    num_tasks = min(
        num_pools,
        max(
            int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            num_pools // POOLS_PER_TASK,
        ),
    )
    pieces = pieces.withColumn(
        "task", (col("pool") % num_tasks).cast("int")
    ).repartitionById(num_tasks, "task")
    schema = pieces.withColumns(
        dict.fromkeys(("sequence_id", "offset"), lit(None).cast("long"))
    ).schema
    packed = pieces.groupBy("task", "pool").applyInArrow(pack_group, schema)
    return packed.select(
        col("id").alias(id_column),
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with ``n_tokens``, piece ``offsets`` and token ``ids``.

    The ids are padded to ``capacity`` unless the token count is a power of two, which is already a valid batch shape.
    Pieces with a null in any of the four required columns are dropped. Empty input returns an empty result.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    pieces = pieces.dropna(subset=["sequence_id", "offset", "length", "ids"])
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(
        ids,
        capacity * BYTES_PER_TOKEN_ID,
        lit(pad_id.to_bytes(BYTES_PER_TOKEN_ID, "little")),
    )
    ids = when(bit_count("n_tokens") == 1, ids).otherwise(padded)
    return select_as(
        sequences,
        sequence_id="sequence_id",
        n_tokens="n_tokens",
        offsets="pieces.offset",
        ids=ids,
    )


def assign_windows(
    lengths: np.ndarray, capacity: int, max_windows: float = math.inf
) -> np.ndarray:
    """Return each item's window index, starting from the minimum window count and adding windows until none overflows.

    No windows are added beyond ``max_windows``, so some may still overflow when that limit is set.
    """
    num_windows = math.ceil(lengths.sum() / capacity)
    while True:
        windows = balance_windows(lengths, num_windows)
        overflow = np.maximum(np.bincount(windows, lengths) - capacity, 0).sum()
        if not overflow or num_windows >= max_windows:
            return windows
        num_windows = min(num_windows + math.ceil(overflow / capacity), max_windows)


def pack_windows(lengths: np.ndarray, capacity: int, max_padding: float) -> np.ndarray:
    """Split and pack items into windows. Return four rows: each part's item index, start offset, length and window.

    When adding a window would exceed ``max_padding``, the longest part of each overflowing window is split to bring
    that window down to the mean load, and all parts are rebalanced.
    """
    items = np.arange(len(lengths))
    starts = np.zeros_like(lengths)
    windows = assign_windows(
        lengths, capacity, math.floor(lengths.sum() / capacity / (1 - max_padding))
    )
    while (loads := np.bincount(windows, lengths).astype(np.int64)).max() > capacity:
        sort_order = np.lexsort((lengths, windows))
        overflowing = np.flatnonzero(loads > capacity)
        to_split = sort_order[
            np.searchsorted(windows[sort_order], overflowing, "right") - 1
        ]
        # A window of single tokens overflows only when longer parts elsewhere could not be balanced, so split the longest.
        to_split = np.unique(
            np.where(lengths[to_split] > 1, to_split, lengths.argmax())
        )
        tail_lengths = np.clip(
            loads[windows[to_split]] - math.ceil(loads.mean()), 1, lengths[to_split] - 1
        )
        items = np.append(items, items[to_split])
        starts = np.append(starts, starts[to_split] + lengths[to_split] - tail_lengths)
        lengths = np.append(lengths, tail_lengths)
        lengths[to_split] -= tail_lengths
        windows = balance_windows(lengths, len(loads))
    return np.stack([items, starts, lengths, windows])


def balance_windows(lengths: np.ndarray, num_windows: int) -> np.ndarray:
    """Assign one or more items to ``num_windows`` windows of near-equal load using the largest differencing method.

    Each item starts as a partial partition with one non-empty window. The two partitions with the largest spread between
    maximum and minimum load are merged, pairing the heaviest windows with the lightest, until one partition remains.
    Each partition keeps its non-empty windows in a heap, so the cost of a merge scales with the smaller side.
    """
    partitions = [
        (-length, item, length, [(length, [item])])
        for item, length in enumerate(lengths.tolist())
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, partition_id, max_load, larger = heapq.heappop(partitions)
        _, _, other_max_load, smaller = heapq.heappop(partitions)
        if len(smaller) > len(larger):
            larger, smaller, max_load = smaller, larger, other_max_load
        num_empty = min(num_windows - len(larger), len(smaller))
        lightest_windows = [(0, [])] * num_empty + [
            heapq.heappop(larger) for _ in range(len(smaller) - num_empty)
        ]
        for (load, items), (other_load, other_items) in zip(
            lightest_windows, sorted(smaller, reverse=True), strict=True
        ):
            heapq.heappush(larger, (load + other_load, items + other_items))
            max_load = max(max_load, load + other_load)
        min_load = larger[0][0] if len(larger) == num_windows else 0
        heapq.heappush(
            partitions, (min_load - max_load, partition_id, max_load, larger)
        )

    windows = np.empty(len(lengths), np.int64)
    for window, (_, items) in enumerate(partitions[0][-1]):
        windows[items] = window
    return windows


def _tokenize_and_split(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, capacity: int
) -> DataFrame:
    def encode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
        return from_bytes(
            RaggedArray.of_lengths(
                terminated_ids.view(np.uint8), (ids.lengths + 1) * BYTES_PER_TOKEN_ID
            ),
            pa.binary(),
        )

    encoded = select_as(
        docs, id="id", ids=apply_text_udf(docs.sparkSession, encode, "text", "binary")
    )
    num_tokens = (octet_length("ids") / BYTES_PER_TOKEN_ID).cast("long")
    exploded = encoded.withColumn(
        "start", explode(sequence(lit(0), num_tokens - 1, lit(capacity)))
    )
    ids = substring(
        "ids",
        (col("start") * BYTES_PER_TOKEN_ID + 1).cast("int"),
        capacity * BYTES_PER_TOKEN_ID,
    )
    length = least(num_tokens - col("start"), lit(capacity))
    return select_as(
        exploded, id="id", start="start", length=length, doc_tokens=num_tokens, ids=ids
    )


def _pack_pool(pool: pa.Table, capacity: int, max_padding: float) -> pa.Table:
    """Pack one pool, splitting pieces as needed. Add ``sequence_id`` and ``offset``, and return the rows in that order."""
    hash_order = np.argsort(pool["draw"].to_numpy())
    parts = pack_windows(pool["length"].to_numpy()[hash_order], capacity, max_padding)
    items, starts, lengths, windows = parts[:, np.argsort(parts[-1], kind="stable")]
    packed = pool.take(hash_order[items])
    pool_offsets = np.cumsum(lengths) - lengths
    columns = dict(zip(packed.column_names, packed.columns, strict=True))
    if len(packed) > len(pool):
        spans = zip(
            packed["ids"].to_pylist(),
            starts * BYTES_PER_TOKEN_ID,
            (starts + lengths) * BYTES_PER_TOKEN_ID,
            strict=True,
        )
        columns["ids"] = pa.array(
            [ids[start:stop] for ids, start, stop in spans], packed["ids"].type
        )
    return pa.table(
        columns
        | {
            "start": packed["start"].to_numpy() + starts,
            "length": lengths,
            "sequence_id": (packed["pool"].to_numpy() << 32) + windows,
            "offset": pool_offsets - pool_offsets[np.searchsorted(windows, windows)],
        }
    )
