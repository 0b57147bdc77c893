"""Shuffle a table into training shards using a keyed permutation of its row numbers.

A Feistel network permutes the integers below a power of four, and cycle walking restricts the permutation to valid row
numbers (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). A row's shard and slot can therefore be
computed from its row number, and vice versa, without a lookup table, sampling or a sort key. Rows are shuffled once,
directly into equally sized partitions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    broadcast,
    col,
    length,
    md5,
    monotonically_increasing_id,
    octet_length,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from seesaw.llm.arrays import splitmix64
from seesaw.llm.frames import store, unwrap_rows, wrap_rows
from seesaw.operators.sequences import Sequences, running_sum
from seesaw.sources import files
from seesaw.workspace import ship_library

FEISTEL_ROUNDS = 6
# Broadcast each input file's starting row number if the combined size of the file paths is within this limit.
BROADCAST_PATH_BYTES = 128 << 20

_LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class ShardLayout:
    """A mapping from row numbers to shards and slots. Shuffled positions are assigned to ``shards`` round-robin."""

    rows: int
    shards: int
    seed: int = 42

    def __post_init__(self) -> None:
        if self.shards < 1:
            raise ValueError("at least one shard is needed")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ShardLayout:
        """Load the layout of a completed ``write_shards`` output at ``path``."""
        return cls(**_read_layout_metadata(spark, path)["layout"])

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        """Return the shuffled position of each row number."""
        return self._walk(row_numbers, self._keys)

    def locate(self, row_numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and slot of each row number."""
        slots, shards = np.divmod(self.positions(row_numbers), self.shards)
        return shards, slots

    def numbers_at(self, shards: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the row number at each shard and slot. This is the inverse of ``locate``."""
        return self._walk(np.asarray(slots) * self.shards + shards, self._keys[::-1])

    @property
    def _keys(self) -> np.ndarray:
        return splitmix64(
            splitmix64(np.array([self.seed]))
            + np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64)
        )

    def _walk(self, indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Apply cycle walking: re-encrypt each value until it is in range. At least a quarter of the domain is in range."""
        values = np.array(indices, np.int64, ndmin=1).view(np.uint64)
        if (values >= self.rows).any():
            raise ValueError(f"the layout has only {self.rows} rows")
        encrypt = self._network(keys)
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = encrypt(values[pending])
            pending = pending[values[pending] >= self.rows]
        return values.view(np.int64)

    def _network(self, keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Build the Feistel network. The output halves are swapped so that reversing the keys gives the inverse."""
        half_bits = max(math.ceil((self.rows - 1).bit_length() / 2), 1)

        def encrypt(values: np.ndarray) -> np.ndarray:
            left = values >> half_bits
            right = values & ((1 << half_bits) - 1)
            for key in keys:
                left, right = right, left ^ (
                    splitmix64(right ^ key) >> (64 - half_bits)
                )
            return right << half_bits | left

        return encrypt


@dataclass(frozen=True)
class NumberedRows:
    """Input rows wrapped in a ``row`` struct, each with a ``number`` in ``[0, count)``, and their total size on disk."""

    rows: DataFrame
    count: int
    stored_bytes: int

    @classmethod
    def in_file_order(cls, spark: SparkSession, path: str) -> NumberedRows:
        """Number the rows of a Parquet table by file path and row index, which only requires a row count per file.

        The numbering is deterministic for the same files, regardless of input splits or task retries.
        """
        return cls._of_scan(spark.read.parquet(path))

    @classmethod
    def in_key_order(cls, df: DataFrame, *key_columns: str) -> NumberedRows:
        """Number rows by ``key_columns`` (nulls first) and then by content hash, independent of their physical layout.

        This requires a sort. Exact duplicates are interchangeable and are spread across partitions.
        """
        content_hash = unhex(md5(to_json(struct("*"))))
        keyed = wrap_rows(
            df,
            key=struct(*key_columns),
            content=content_hash,
            copy=monotonically_increasing_id(),
        )
        return cls._of_scan(
            store(store(keyed).orderBy("key", "content", "copy").select("row.*"))
        )

    @classmethod
    def _of_scan(cls, scan: DataFrame) -> NumberedRows:
        metadata = scan.metadataColumn("_metadata")
        rows = wrap_rows(
            scan,
            file=metadata["file_path"],
            bytes=metadata["file_size"],
            index=metadata["row_index"],
        )
        file_stats = store(rows.groupBy("file", "bytes").count())
        totals = file_stats.agg(
            F.count("*"), F.sum(octet_length("file")), F.sum("count"), F.sum("bytes")
        ).first()
        file_count, path_bytes, row_count, stored_bytes = (
            total or 0 for total in totals
        )
        # Sort by path length first so that part files stay in numeric order when the part number gains a digit.
        file_stats = file_stats.withColumn("length", length("file"))
        file_order = Sequences.of(file_stats, [], ["length", "file"], file_count)
        end_offsets = file_order.accumulate(file_stats, end=running_sum(col("count")))
        start_offsets = store(
            end_offsets.select("file", (col("end") - col("count")).alias("start"))
        )
        joined = rows.join(
            (
                broadcast(start_offsets)
                if path_bytes <= BROADCAST_PATH_BYTES
                else start_offsets
            ),
            "file",
        )
        return cls(
            joined.select("row", (col("start") + col("index")).alias("number")),
            row_count,
            stored_bytes,
        )


def assign_shards(numbered: NumberedRows, shards: int, seed: int = 42) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` columns without a shuffle.

    Shard row counts differ by at most one, and each shard's slots are contiguous from 0. The assignment ignores row
    contents, so nulls, very long texts and duplicates get no special handling, and duplicates are spread across shards.
    Input columns with the same name as an output column are replaced. Empty input returns an empty result.
    """
    layout = ShardLayout(numbered.count, shards, seed)
    with_position = numbered.rows.withColumn(
        "position", _shuffled_position(numbered.rows.sparkSession, layout, "number")
    )
    shard = (col("position") % shards).cast("int")
    slot = F.expr(f"position div {shards}")
    return unwrap_rows(
        with_position, {"row_number": col("number"), "shard": shard, "slot": slot}
    )


def write_shards(
    numbered: NumberedRows,
    path: str,
    shards: int,
    seed: int = 42,
    file_bytes: int = 64 << 20,
) -> ShardLayout:
    """Write the output of ``assign_shards`` to a new directory, partitioned by shard and sorted by slot.

    Each shard is split into contiguous slot ranges of up to about ``file_bytes``, with one task and one file per range.
    The layout file is written last and serves as the success marker. Fails if ``path`` already exists.
    """
    spark = numbered.rows.sparkSession
    layout = ShardLayout(numbered.count, shards, seed)
    target_partitions = max(
        numbered.stored_bytes / file_bytes,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    files_per_shard = math.ceil(target_partitions / shards)
    slots_per_file = layout.rows // (shards * files_per_shard) + 1
    partition_id = (
        col("shard") * files_per_shard + F.expr(f"slot div {slots_per_file}")
    ).cast("int")
    sharded = assign_shards(numbered, shards, seed)
    sharded.repartitionById(
        shards * files_per_shard, partition_id
    ).sortWithinPartitions("shard", "slot").write.parquet(path, partitionBy="shard")
    metadata = {"layout": asdict(layout), "schema": sharded.schema.jsonValue()}
    files.create_text(spark, f"{path}/{_LAYOUT_FILE}", json.dumps(metadata, indent=1))
    return layout


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read completed shards. Filters on ``shard`` use partition pruning, and filters on ``slot`` use predicate pushdown."""
    schema = StructType.fromJson(_read_layout_metadata(spark, path)["schema"])
    return spark.read.schema(schema).parquet(path).to(schema.toNullable())


def read_position_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the rows whose shuffled position, ``slot * shards + shard``, is in ``[start, stop)``.

    These are the next rows a training run reads after consuming ``start`` rows. The slot range is pushed down to the
    scan, so earlier rows are skipped. A range that extends past the last row is truncated.
    """
    shards = ShardLayout.load(spark, path).shards
    slot = col("slot")
    candidates = read_shards(spark, path).filter(
        slot.between(start // shards, (stop - 1) // shards)
    )
    return candidates.filter((slot * shards + col("shard")).between(start, stop - 1))


def read_rows_by_number(
    spark: SparkSession, path: str, row_numbers: Sequence[int]
) -> DataFrame:
    """Look up a small set of ``row_numbers``, returning each row once and scanning only the shards that contain them."""
    shards, slots = ShardLayout.load(spark, path).locate(np.array(row_numbers))
    location_filter = col("shard").isin(shards.tolist()) & col("slot").isin(
        slots.tolist()
    )
    return read_shards(spark, path).filter(
        location_filter
        & col("row_number").isin([int(number) for number in row_numbers])
    )


def audit_shards(spark: SparkSession, path: str) -> DataFrame:
    """Count the ``expected``, ``missing``, ``repeated`` and ``misplaced`` rows of each ``shard``.

    This detects files that were lost, duplicated or swapped during a copy. A row is misplaced if the permutation does
    not map its row number to its shard and slot. Only those columns are read, and only a bitmap of the filled slots is
    shuffled.
    """
    layout = ShardLayout.load(spark, path)
    slot = col("slot")
    is_correctly_placed = _shuffled_position(spark, layout, "row_number").eqNullSafe(
        slot * layout.shards + col("shard")
    )
    stored = read_shards(spark, path).select(
        "shard", when(is_correctly_placed, slot).alias("slot")
    )
    distinct_slots = bitmap_count(bitmap_construct_agg(bitmap_bit_position(slot)))
    counts = {"rows": F.count("*"), "placed": F.count(slot), "filled": distinct_slots}
    bucket_counts = stored.groupBy("shard", bitmap_bucket_number(slot)).agg(
        *(expr.alias(name) for name, expr in counts.items())
    )
    shard_size = F.expr(f"({layout.rows + layout.shards - 1} - id) div {layout.shards}")
    expected_counts = spark.range(layout.shards).select(
        col("id").cast("int").alias("shard"), shard_size.alias("expected")
    )
    totals = {name: F.sum(name) for name in ("expected", *counts)}
    return (
        expected_counts.unionByName(bucket_counts, allowMissingColumns=True)
        .fillna(0, list(totals))
        .groupBy("shard")
        .agg(
            totals["expected"].alias("expected"),
            (totals["expected"] - totals["filled"]).alias("missing"),
            (totals["placed"] - totals["filled"]).alias("repeated"),
            (totals["rows"] - totals["placed"]).alias("misplaced"),
        )
    )


def _shuffled_position(
    spark: SparkSession, layout: ShardLayout, row_number_column: str
) -> Column:
    """Return the shuffled position of each row number, or null if the row number is null or out of range."""

    def compute_positions(batch: pa.Array) -> pa.Array:
        row_numbers = batch.fill_null(-1).to_numpy()
        in_range = (row_numbers >= 0) & (row_numbers < layout.rows)
        positions = np.zeros_like(row_numbers)
        positions[in_range] = layout.positions(row_numbers[in_range])
        return pa.array(positions, mask=~in_range)

    ship_library(spark)
    return arrow_udf(compute_positions, "long")(row_number_column)


def _read_layout_metadata(spark: SparkSession, path: str) -> dict:
    return json.loads(files.read_text(spark, f"{path}/{_LAYOUT_FILE}"))
