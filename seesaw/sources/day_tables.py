"""Date-partitioned tables that let later batches look up rows by the day of their timestamp."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from seesaw.operators.sequences import chunk_rows
from seesaw.sources.tables import Table

# A batch may always write this many partitions, regardless of how few rows each one gets.
SMALL_PARTITIONS = 32
_DAY, _MONTH, _YEAR = _PERIODS = len("yyyy-mm-dd"), len("yyyy-mm"), len("yyyy")


@dataclass(frozen=True)
class DayPartitionedTable:
    """A table of game rows partitioned by the date of the ``stamp`` column, formatted like ``2024-03-15``.

    A sparse batch that spans many days is partitioned by month or year instead, to avoid small files.
    """

    spark: SparkSession
    path: str
    schema: str
    stamp: str

    def rows_per_day(self, df: DataFrame) -> dict[str, int]:
        """Return the row count per day. The collected result is bounded by the number of calendar days."""
        return dict(df.groupBy(self._day).count().collect())

    def append(self, df: DataFrame, rows_per_day: Mapping[str, int]) -> None:
        """Append ``df`` at the finest partition granularity that ``rows_per_day`` allows."""
        max_partitions = max(
            SMALL_PARTITIONS, sum(rows_per_day.values()) / chunk_rows(self.spark)
        )
        prefix_lengths = (
            length
            for length in (_DAY, _MONTH)
            if len({day[:length] for day in rows_per_day}) <= max_partitions
        )
        self._table(next(prefix_lengths, _YEAR)).append(df)

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return not self._table().partitions()

    def may_hold(self, days: Collection[str]) -> bool:
        """Return whether a day, month or year partition covers any of ``days``."""
        return not _periods_for_days(days).isdisjoint(self._table().partitions())

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only the partitions covering ``days``, which may also contain rows from other days."""
        return self._table().read(None if days is None else _periods_for_days(days))

    @property
    def _day(self) -> Column:
        return col(self.stamp).cast("date").cast("string")

    def _table(self, prefix_length: int = _DAY) -> Table:
        return Table(
            self.spark,
            self.path,
            self.schema,
            self._day.substr(1, prefix_length),
            sort_by=["game_id"],
        )


def _periods_for_days(days: Collection[str]) -> set[str]:
    return {day[:length] for day in days for length in _PERIODS}
