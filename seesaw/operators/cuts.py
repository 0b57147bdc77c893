"""Skew handling: detect groups that are too large for one task and split them into chunks of consecutive rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DataType, StructType

from seesaw.defaults import SEED

CHUNK = "_chunk"
UNSPLIT_CHUNK = -1

# Split a group only if its estimated size exceeds this many chunks, so sampling noise rarely splits one that fits in a task.
OVERSIZE_FACTOR = 1.5
SAMPLES_PER_CHUNK = 8
FAN_OUT = 8
MAX_FILTER_VALUES = 100


@dataclass(frozen=True)
class ChunkBoundaries:
    """Chunk boundaries for the oversized groups of ``keys``, stored as a tree of ranges over the sort key ``place``.

    The first level splits each group, and each later level splits every parent range, into at most ``FAN_OUT`` ranges.
    Assigning a row to its chunk therefore takes a few joins with few candidates each, regardless of the chunk count.
    Each level has at most one row per chunk, so the caller's chunk limit bounds the broadcast size. Without keys the
    first level has no join key, so it is evaluated as the column expression ``first_range`` instead.
    """

    keys: Sequence[str]
    place: Column
    levels: list[DataFrame]
    scan_filter: Column
    heavy_ties: bool
    first_range: Column | None

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], sort_key: Column, rows_per_chunk: int
    ) -> ChunkBoundaries | None:
        """Estimate boundaries by sampling a few rows per chunk. Return None if no group needs splitting.

        The boundaries are collected to the driver so that retried tasks split at the same points.
        """
        stride = min(SAMPLES_PER_CHUNK, rows_per_chunk)
        chunk_starts = F.filter(
            sort_array(collect_list(sort_key)), lambda _, index: index % stride == 0
        )
        duplicate_starts = F.filter(
            "starts", lambda start, index: start == get("starts", index + 1)
        )
        oversized_df = (
            df.sample(stride / rows_per_chunk, SEED)
            .groupBy(*keys)
            .agg(chunk_starts.alias("starts"), count("*").alias("samples"))
            .filter(col("samples") > OVERSIZE_FACTOR * stride)
            .withColumn("heavy_ties", size(duplicate_starts) > 0)
        )
        oversized_groups = oversized_df.toArrow()
        if oversized_groups.num_rows == 0:
            return None

        schema = StructType.fromDDL(
            "_range int, _parent int, _is_first boolean, _is_last boolean"
        )
        for bound in ("_from", "_until"):
            schema.add(bound, oversized_df.schema["starts"].dataType.elementType)
        for key in keys:
            schema.add(f"_cut_{key}", oversized_df.schema[key].dataType)
        levels = list(_build_range_levels(oversized_groups, keys))
        first_range = (
            None
            if keys
            else _find_range(levels.pop(), sort_key, schema["_from"].dataType)
        )
        level_dfs = [
            df.sparkSession.createDataFrame(ranges, schema)
            for ranges in reversed(levels)
        ]
        return cls(
            keys,
            sort_key,
            level_dfs,
            _pushdown_filter(oversized_groups, keys),
            any(oversized_groups["heavy_ties"].to_pylist()),
            first_range,
        )

    def with_chunk(self, df: DataFrame) -> DataFrame:
        """Add the ``CHUNK`` column to all rows, using ``UNSPLIT_CHUNK`` for groups that are not split."""
        return self._locate(df, "left")

    def cut_rows(self, df: DataFrame) -> DataFrame:
        """Return only the rows of split groups, with their ``CHUNK`` column."""
        return self._locate(df.drop(CHUNK).filter(self.scan_filter), "inner")

    def other_rows(self, df: DataFrame) -> DataFrame:
        """Return only the rows of groups that are not split."""
        return (
            df.join(broadcast(self.levels[0]), self._same_group, "left_anti")
            if self.keys
            else df.limit(0)
        )

    @property
    def _same_group(self) -> list[Column]:
        return [col(key).eqNullSafe(col(f"_cut_{key}")) for key in self.keys]

    def _locate(self, df: DataFrame, join_type: str) -> DataFrame:
        within_lower_bound = col("_is_first") | (col("_from") <= self.place)
        within_upper_bound = col("_is_last") | (self.place < col("_until"))
        parent_conditions = [col(CHUNK) == col("_parent")]
        chunked_df = df if self.keys else df.withColumn(CHUNK, self.first_range)
        join_conditions = self._same_group or parent_conditions
        for ranges_df in self.levels:
            joined_df = chunked_df.join(
                broadcast(ranges_df),
                [*join_conditions, within_lower_bound, within_upper_bound],
                join_type,
            )
            chunked_df = joined_df.select(
                *df.columns, coalesce("_range", lit(UNSPLIT_CHUNK)).alias(CHUNK)
            )
            join_conditions = parent_conditions
        return chunked_df


def _build_range_levels(groups: pa.Table, keys: Sequence[str]) -> Iterator[pa.Table]:
    """Yield each level's ranges bottom-up, starting from single chunks. A range takes the ID of its first chunk."""
    starts_by_group = groups["starts"].combine_chunks()
    chunk_starts = starts_by_group.flatten()
    group_ids = starts_by_group.value_parent_indices().to_numpy()
    index_in_group = np.arange(len(chunk_starts)) - np.searchsorted(
        group_ids, group_ids
    )
    span = 1
    while span <= index_in_group.max():
        range_ids = np.flatnonzero(index_in_group % span == 0)
        next_range_ids = np.roll(range_ids, -1)
        ranges = {
            "_range": range_ids,
            "_parent": range_ids - index_in_group[range_ids] % (span * FAN_OUT),
            "_is_first": index_in_group[range_ids] == 0,
            "_is_last": index_in_group[next_range_ids] == 0,
            "_from": chunk_starts.take(range_ids),
            "_until": chunk_starts.take(next_range_ids),
        }
        yield pa.table(
            ranges
            | {f"_cut_{key}": groups[key].take(group_ids[range_ids]) for key in keys}
        )
        span *= FAN_OUT


def _find_range(ranges: pa.Table, sort_key: Column, data_type: DataType) -> Column:
    """Return the ID of the range containing ``sort_key``. Bounds are string literals to avoid time zone shifts."""

    def to_literal(bound) -> Column:
        return (
            struct(*map(to_literal, bound.values()))
            if isinstance(bound, dict)
            else lit(str(bound))
        )

    *bounded_ranges, last_range = ranges.to_pylist()
    cases = (
        when(sort_key < to_literal(row["_until"]).cast(data_type), row["_range"])
        for row in bounded_ranges
    )
    return coalesce(*cases, lit(last_range["_range"]))


def _pushdown_filter(groups: pa.Table, keys: Sequence[str]) -> Column:
    """Filter on the split groups' first key, if it has few values, so scans can skip other row groups and pages."""
    key_values = groups[keys[0]].unique().to_pylist() if keys else []
    can_push_down = 0 < len(key_values) <= MAX_FILTER_VALUES and all(
        isinstance(value, (str, int)) for value in key_values
    )
    return col(keys[0]).isin(key_values) if can_push_down else lit(True)
