"""Skew-tolerant window functions over ordered groups of any size.

A standard Spark window processes each group in a single task, which fails when one game or team accounts for a large
fraction of the table. ``Sequences`` samples the table once to detect skewed groups and splits them into chunks of
consecutive rows. Windows then run per chunk, and state from preceding chunks is carried over through a summary table
with one row per chunk. The sample only determines the chunk boundaries: every row is processed, and results do not
depend on the boundaries.

Tables without skewed groups are not split and use standard windows.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lag,
    last,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from seesaw.operators.cuts import CHUNK, UNSPLIT_CHUNK, ChunkBoundaries
from seesaw.workspace import materialize, estimate_shuffle_partitions

CHUNK_ROWS_SETTING = "spark.seesaw.chunkRows"
DEFAULT_CHUNK_ROWS = 25_000

# The chunk size increases if a table would exceed this many chunks. This bounds the size of the sample, the boundaries
# and the chunk summaries, which are the only data collected or broadcast.
MAX_CHUNKS = 65_536


def chunk_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks."""
    return int(spark.conf.get(CHUNK_ROWS_SETTING, str(DEFAULT_CHUNK_ROWS)))


@dataclass(frozen=True)
class Accumulation:
    """A window aggregate that can be computed chunk by chunk.

    ``fold`` aggregates ordered values, either a chunk's rows or the chunk summaries. ``summarize`` reduces a chunk
    without sorting it, given each row's sort key. ``merge`` combines a row's within-chunk result with the carry-over.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarize: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def last_known(value: Column) -> Accumulation:
    """Forward fill with the last non-null value up to and including the current row."""
    return Accumulation(
        value,
        fold=lambda values: last(values, ignorenulls=True),
        summarize=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        merge=coalesce,
    )


def running_sum(value: Column) -> Accumulation:
    """Compute the cumulative sum up to and including the current row, treating nulls as 0."""
    value_or_zero = coalesce(value, lit(0))
    return Accumulation(
        value_or_zero,
        fold=F.sum,
        summarize=lambda _: F.sum(value_or_zero),
        merge=lambda chunk_sum, carry_over: chunk_sum + coalesce(carry_over, lit(0)),
    )


def position() -> Accumulation:
    """Compute the 1-based row number within the group."""
    return running_sum(lit(1))


def overall_max(value: Column) -> Accumulation:
    """Compute the maximum value over the entire group."""
    return Accumulation(
        value,
        fold=F.max,
        summarize=lambda _: F.max(value),
        merge=greatest,
        looks_ahead=True,
    )


@dataclass(frozen=True)
class TrailingWindow:
    """Columns computed over a rolling frame of ``size`` rows ending at the current row."""

    size: int
    columns: Callable[[WindowSpec], dict[str, Column]]

    def __post_init__(self) -> None:
        if (
            isinstance(self.size, bool)
            or not isinstance(self.size, int)
            or self.size < 1
        ):
            raise ValueError(
                f"a window size must be a positive integer, not {self.size!r}"
            )


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by ``keys`` and sorted ascending by ``order``. Order columns must not be null."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    rows_per_chunk: int = DEFAULT_CHUNK_ROWS
    cuts: ChunkBoundaries | None = None
    only_cut_groups: bool = False
    tasks: int | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        size: int | None = None,
    ) -> Sequences:
        """Detect the skewed groups in ``rows``. Pass an upper bound on the row count as ``size`` to skip the count.

        The result applies to any table with these columns, so sample the raw feed rather than an expensive derived
        DataFrame. Without keys the whole table is one group, and is split into at least one chunk per core.
        """
        spark = rows.sparkSession
        size = rows.count() if size is None else size
        target_chunk_rows = chunk_rows(spark)
        if not keys:
            target_chunk_rows = min(
                target_chunk_rows, size // spark.sparkContext.defaultParallelism
            )
        unsplit = cls(
            tuple(keys),
            tuple(order),
            max(target_chunk_rows, math.ceil(size / MAX_CHUNKS), 1),
        )
        if size <= unsplit.rows_per_chunk:
            return unsplit
        return replace(
            unsplit,
            cuts=ChunkBoundaries.find(
                rows.select(*keys, *order), keys, unsplit._place, unsplit.rows_per_chunk
            ),
        )

    @classmethod
    def in_bounded_tasks(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Sequences:
        """Like ``of``, but ``accumulate`` derives its partition count from the row count, not the session setting."""
        size = rows.count()
        return replace(
            cls.of(rows, keys, order, size),
            tasks=estimate_shuffle_partitions(rows.sparkSession, size),
        )

    @property
    def chunk_keys(self) -> list[str]:
        """The columns that identify a chunk in ``chunked`` rows."""
        return [*self.keys, CHUNK] if self.cuts or not self.keys else list(self.keys)

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Repartition ``chunked`` rows into ``tasks`` partitions, if set. Co-partitioned tables join without a shuffle."""
        return rows.repartition(self.tasks, *self.chunk_keys) if self.tasks else rows

    @property
    def _place(self) -> Column:
        return col(self.order[0]) if len(self.order) == 1 else struct(*self.order)

    @property
    def within_chunk(self) -> WindowSpec:
        """The ordered window over one chunk of ``chunked`` rows."""
        return Window.partitionBy(*self.keys, CHUNK).orderBy(*self.order)

    @property
    def earlier_chunks(self) -> WindowSpec:
        """The window over a group's preceding chunks, for a table with one row per chunk."""
        return (
            Window.partitionBy(*self.keys)
            .orderBy(CHUNK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def chunked(self, rows: DataFrame) -> DataFrame:
        """Add the ``CHUNK`` column, which is non-decreasing in sort order within a group."""
        if CHUNK in rows.columns:
            return rows
        return (
            self.cuts.with_chunk(rows)
            if self.cuts
            else rows.withColumn(CHUNK, lit(UNSPLIT_CHUNK))
        )

    def thinned(self, rows: DataFrame) -> DataFrame:
        """Deduplicate on the key and order columns if ties could fill a chunk, since tied rows cannot be split.

        Otherwise duplicates are left in place, because ``is_first_copy`` detects them without an extra shuffle.
        """
        return (
            rows.dropDuplicates([*self.keys, *self.order])
            if self.cuts and self.cuts.heavy_ties
            else rows
        )

    @property
    def is_first_copy(self) -> Column:
        """Whether a ``chunked`` row is the first in its group with its sort key."""
        matches_previous = [
            col(name).eqNullSafe(lag(name).over(self.within_chunk))
            for name in self.order
        ]
        return ~reduce(operator.and_, matches_previous)

    def pinned(self, rows: DataFrame) -> DataFrame:
        """Materialize expensive ``rows`` if any group is split, since split groups are read twice."""
        return materialize(rows) if self.cuts else rows

    def separately(
        self, rows: DataFrame, transform: Callable[[DataFrame, Sequences], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to unsplit and split groups separately, so only split groups incur extra shuffles."""
        if not self.cuts or self.only_cut_groups:
            return transform(rows, self)
        unsplit_df = transform(self.cuts.other_rows(rows), replace(self, cuts=None))
        split_df = transform(
            self.cuts.cut_rows(rows), replace(self, only_cut_groups=True)
        )
        return unsplit_df.drop(CHUNK).unionByName(split_df.drop(CHUNK))

    def accumulate(
        self, rows: DataFrame, **columns: Accumulation | Column
    ) -> DataFrame:
        """Add or replace cumulative columns, which depend on all preceding rows in the group.

        Column expressions over ``within_chunk`` are also accepted and are computed in the same pass.
        """
        specs = {
            name: spec
            for name, spec in columns.items()
            if isinstance(spec, Accumulation)
        }
        chunk_aggs = {
            name: _aggregate_over_window(
                spec, spec.value, self.within_chunk, Window.currentRow
            )
            for name, spec in specs.items()
        }
        result_df = self.dealt(self.chunked(rows)).withColumns(columns | chunk_aggs)
        if self.cuts:
            merged_aggs = {
                name: spec.merge(col(name), col(f"_carried_{name}"))
                for name, spec in specs.items()
            }
            result_df = result_df.join(
                broadcast(self.carried(rows, specs)), CHUNK, "left"
            ).withColumns(merged_aggs)
        return result_df.select(*dict.fromkeys([*rows.columns, *columns]))

    def carried(self, rows: DataFrame, columns: dict[str, Accumulation]) -> DataFrame:
        """Compute each chunk's carry-over from the other chunks of its split group, as ``_carried_<name>``."""
        summaries_df = (
            self.cuts.cut_rows(rows)
            .groupBy(*self.keys, CHUNK)
            .agg(
                *(
                    spec.summarize(self._place).alias(name)
                    for name, spec in columns.items()
                )
            )
        )
        carry_over_cols = (
            _aggregate_over_window(spec, col(name), self.earlier_chunks, -1).alias(
                f"_carried_{name}"
            )
            for name, spec in columns.items()
        )
        return summaries_df.select(CHUNK, *carry_over_cols)

    def trailing(self, rows: DataFrame, *specs: TrailingWindow) -> DataFrame:
        """Add rolling window columns, which depend on a fixed number of preceding rows."""
        return self.separately(
            rows, lambda subset_df, sequences: sequences._trail(subset_df, specs)
        )

    def _trail(self, rows: DataFrame, specs: Sequence[TrailingWindow]) -> DataFrame:
        """Compute rolling columns. Split groups are bucketed by row number into equal-sized, overlapping blocks."""
        if not self.cuts:
            return (
                self.chunked(rows)
                .withColumns(_build_trailing_columns(specs, self.within_chunk))
                .drop(CHUNK)
            )
        overlap = max(spec.size for spec in specs) - 1
        block_rows = max(self.rows_per_chunk, overlap)
        primary_block = expr(f"_number div {block_rows}")
        last_block = expr(f"(_number + {overlap}) div {block_rows}")
        return (
            self.accumulate(rows, _number=position())
            .withColumn("_block", explode(sequence(primary_block, last_block)))
            .withColumns(
                _build_trailing_columns(
                    specs, Window.partitionBy(*self.keys, "_block").orderBy("_number")
                )
            )
            .filter(col("_block") == primary_block)
            .drop("_number", "_block", CHUNK)
        )


def _aggregate_over_window(
    spec: Accumulation, values: Column, window: WindowSpec, end: int
) -> Column:
    frame = window.rowsBetween(
        Window.unboundedPreceding,
        Window.unboundedFollowing if spec.looks_ahead else end,
    )
    return spec.fold(values).over(frame)


def _build_trailing_columns(
    specs: Sequence[TrailingWindow], window: WindowSpec
) -> dict[str, Column]:
    columns: dict[str, Column] = {}
    for spec in specs:
        columns |= spec.columns(window.rowsBetween(1 - spec.size, Window.currentRow))
    return columns
