"""Compute game flow statistics for large feeds by packing plays into binary rows before the shuffle.

Shuffling and sorting individual rows dominates the cost of labelling plays. Instead, adjacent plays of the same chunk
are packed into one row, the packs are repartitioned by chunk, and many chunks are aggregated at once with NumPy. Plays
may be in any order and spread over any files; poor locality only results in smaller packs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from seesaw.operators.cuts import CHUNK
from seesaw.operators.margins import (
    SCORES_LAYOUT,
    TEXT_LAYOUT,
    extract_score_values,
    score_accumulations,
)
from seesaw.operators.sequences import Sequences
from seesaw.workspace import (
    checkpoint_preserving_order,
    disable_arrow_byte_limit,
    settle_worker,
    ship_library,
)

# Approximate number of plays to unpack at a time, chosen so that the arrays fit in the CPU cache.
UNPACK_BATCH_SIZE = 50_000

_SCORE_FIELDS = ("home", "away", "stated")
_PLAY_DTYPE = np.dtype(
    [
        ("seq", "i8"),
        ("numbered", "?"),
        ("layout", "i1"),
        *((name, "f8") for name in _SCORE_FIELDS),
    ]
)
_FLOW_SCHEMA = (
    "highest double, lowest double, changes bigint, variance double, plays bigint, mean double, "
    "home_leads_first boolean, home_leads_last boolean"
)


def aggregate_packed_flow(plays: DataFrame, sequences: Sequences) -> DataFrame:
    """Compute each chunk's margin range, mean and variance, its lead change count, and its first and last leader."""
    ship_library(plays.sparkSession)
    keys = [*sequences.keys, CHUNK]
    score_values = sequences.chunked(
        sequences.thinned(extract_score_values(plays, sequences.keys))
    )
    key_fields = score_values.select(keys).schema.fields
    packs = score_values.mapInArrow(
        partial(_pack_plays, keys), StructType([*key_fields]).add("pack", "binary")
    )
    packs = (
        packs.repartition(sequences.tasks, *keys)
        if sequences.tasks
        else packs.repartition(*keys)
    )
    if sequences.cuts:
        packs = packs.join(
            broadcast(sequences.carried(score_values, score_accumulations())),
            CHUNK,
            "left",
        )
    schema = StructType([*key_fields, *StructType.fromDDL(_FLOW_SCHEMA)])
    with disable_arrow_byte_limit(plays.sparkSession):
        return checkpoint_preserving_order(
            packs.sortWithinPartitions(keys).mapInArrow(
                partial(_summarise_packs, keys), schema
            )
        )


def _mark_run_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a mask of the rows that start a run of equal ``keys``. The comparison is null-safe."""
    is_run_start = np.arange(len(batch)) == 0
    for key in keys:
        current = batch[key][1:]
        previous = batch[key][:-1]
        differs = pc.coalesce(
            pc.not_equal(current, previous),
            pc.xor(current.is_null(), previous.is_null()),
        )
        is_run_start[1:] |= differs.to_numpy(zero_copy_only=False)
    return is_run_start


def _pack_plays(
    keys: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each run of plays with equal ``keys`` into one row. Null scores become NaN, which is never a valid score."""
    settle_worker()
    for batch in filter(len, batches):
        plays = np.empty(len(batch), _PLAY_DTYPE)
        seq_fields = {
            "seq": batch["seq"].fill_null(0),
            "numbered": batch["seq"].is_valid(),
        }
        for name, values in (
            seq_fields | {name: batch[name] for name in ("layout", *_SCORE_FIELDS)}
        ).items():
            plays[name] = values.to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(_mark_run_starts(batch, keys))
        offsets = (np.append(starts, len(batch)) * _PLAY_DTYPE.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(plays.view(np.uint8))]
        packs = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
        yield batch.select(keys).take(starts).append_column("pack", packs)


def _summarise_packs(
    keys: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute flow statistics from sorted packs. Each batch's last chunk is buffered, as it may continue in the next."""
    settle_worker()
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        packs = pa.concat_batches([*pending, batch]) if pending else batch
        starts = np.flatnonzero(_mark_run_starts(packs, keys))
        sizes = pc.binary_length(packs["pack"]).to_numpy() // _PLAY_DTYPE.itemsize
        _, first_chunk_indices = np.unique(
            (sizes.cumsum() - sizes)[starts] // UNPACK_BATCH_SIZE, return_index=True
        )
        bounds = np.union1d(starts[first_chunk_indices], starts[-1:]).tolist()
        yield from (
            _compute_flow(packs[start:end], keys)
            for start, end in zip(bounds, bounds[1:], strict=False)
        )
        pending = [packs[bounds[-1] :]]
    yield from (_compute_flow(packs, keys) for packs in pending)


def _compute_flow(packs: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    is_chunk_start = _mark_run_starts(packs, keys)
    chunks = packs.drop_columns("pack").filter(is_chunk_start)
    plays, chunk_ids = _deduplicate_plays(
        packs["pack"].to_pylist(), is_chunk_start.cumsum() - 1
    )
    starts = np.searchsorted(chunk_ids, np.arange(len(chunks)))
    sizes = np.diff(starts, append=len(chunk_ids))

    def get_initial_values(name: str) -> np.ndarray:
        column = f"_carried_{name}"
        return (
            chunks[column].fill_null(0).to_numpy()
            if column in chunks.column_names
            else np.zeros(len(chunks))
        )

    home, away, text_margin = (
        _forward_fill(plays[name], starts, get_initial_values(name))
        for name in _SCORE_FIELDS
    )
    layout = np.maximum(
        np.maximum.reduceat(plays["layout"], starts), get_initial_values("layout")
    )
    has_no_layout = ~np.isin(layout, (SCORES_LAYOUT, TEXT_LAYOUT))
    margin = np.select(
        [(layout == kind)[chunk_ids] for kind in (SCORES_LAYOUT, TEXT_LAYOUT)],
        [home - away, text_margin],
    )
    mean = np.add.reduceat(margin, starts) / sizes

    untied_chunk_ids = chunk_ids[margin != 0]
    home_leads = margin[margin != 0] > 0
    is_lead_change = (untied_chunk_ids[1:] == untied_chunk_ids[:-1]) & (
        home_leads[1:] != home_leads[:-1]
    )
    untied_starts, untied_ends = (
        np.searchsorted(untied_chunk_ids, np.arange(len(chunks)), side)
        for side in ("left", "right")
    )
    padded_home_leads = np.append(home_leads, False)
    stats = {
        "highest": pa.array(np.maximum.reduceat(margin, starts), mask=has_no_layout),
        "lowest": pa.array(np.minimum.reduceat(margin, starts), mask=has_no_layout),
        "changes": np.bincount(
            untied_chunk_ids[1:][is_lead_change], minlength=len(chunks)
        ),
        "variance": pa.array(
            np.add.reduceat(np.square(margin - mean[chunk_ids]), starts) / sizes,
            mask=has_no_layout,
        ),
        "plays": sizes,
        "mean": pa.array(mean, mask=has_no_layout),
        "home_leads_first": pa.array(
            padded_home_leads[untied_starts], mask=untied_starts == untied_ends
        ),
        "home_leads_last": pa.array(
            padded_home_leads[untied_ends - 1], mask=untied_starts == untied_ends
        ),
    }
    return pa.record_batch({key: chunks[key] for key in keys} | stats)


def _deduplicate_plays(
    packs: Sequence[bytes], pack_chunk_ids: np.ndarray
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Unpack, sort and deduplicate plays, returning their score values and chunk ids. A null ``seq`` sorts first."""
    plays = np.frombuffer(b"".join(packs), _PLAY_DTYPE)
    chunk_ids = np.repeat(
        pack_chunk_ids, [len(pack) // _PLAY_DTYPE.itemsize for pack in packs]
    )
    sort_keys = plays["seq"].copy(), 2 * chunk_ids + plays["numbered"]
    order = np.lexsort(sort_keys)
    seq, group = (sort_key[order] for sort_key in sort_keys)
    order = order[np.append(True, (seq[1:] != seq[:-1]) | (group[1:] != group[:-1]))]
    return {name: plays[name][order] for name in ("layout", *_SCORE_FIELDS)}, chunk_ids[
        order
    ]


def _forward_fill(
    values: np.ndarray, starts: np.ndarray, initial_values: np.ndarray
) -> np.ndarray:
    """Forward-fill NaNs within each chunk, using ``initial_values`` for chunks that start with NaN."""
    values[starts] = np.where(np.isnan(values[starts]), initial_values, values[starts])
    return values[np.maximum.accumulate(np.arange(len(values)) * ~np.isnan(values))]
