"""Statistics over many numeric columns at once, including exact quantiles for tables of any size."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    get,
    lit,
    percentile,
    posexplode,
)

from seesaw.functions.numeric import finite_or_null, named
from seesaw.operators.cuts import CHUNK
from seesaw.operators.sequences import Sequences, chunk_rows

# Spark's exact percentile buffers its values in memory, so it is only used for up to this many chunks of values in total.
IN_MEMORY_CHUNKS = 20


def unpivot_cells(
    df: DataFrame, columns: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Unpivot to one row per cell, with a 0-based ``column`` index and a double ``value`` (null if not finite)."""
    values = array(*(named(name).cast("double") for name in columns)).cast(
        "array<double>"
    )
    return df.select(
        *passthrough_cols, posexplode(values).alias("column", "value")
    ).withColumn("value", finite_or_null("value"))


def lookup_by_column(constants: Sequence, element_type: str = "double") -> Column:
    """Look up the element of ``constants`` at the ``column`` index produced by ``unpivot_cells``."""
    return get(lit(list(constants)).cast(f"array<{element_type}>"), "column")


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    passthrough_cols: Sequence[str] = (),
    key: str = "column_name",
    **aggregates: Column,
) -> DataFrame:
    """Compute ``aggregates`` over ``unpivot_cells`` in a single scan, returning one row per column, named in ``key``.

    Grouping unpivoted cells keeps the generated code small regardless of the number of columns. Each column gets a
    null placeholder cell so that it has a result even for an empty table; ``count("in_table")`` counts only real cells.
    """
    placeholder_df = df.sparkSession.range(len(columns), numPartitions=1).select(
        col("id").cast("int").alias("column")
    )
    cells_df = unpivot_cells(df, columns, *passthrough_cols).withColumn(
        "in_table", lit(True)
    )
    return (
        cells_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("column")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(lookup_by_column(columns, "string").alias(key), *aggregates)
    )


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    row_count: int | None = None,
) -> dict[str, list[float]]:
    """Compute exact quantiles of each column's finite values, interpolated at position ``p * (n - 1)``.

    Columns with no finite values are omitted. Pass a known upper bound as ``row_count`` to skip counting the rows. It
    only selects between two query plans, whose results are bit-identical.
    """
    cell_count = (df.count() if row_count is None else row_count) * len(columns)
    if cell_count <= IN_MEMORY_CHUNKS * chunk_rows(df.sparkSession):
        stats_by_column = dict(
            aggregate_per_column(
                df, columns, quantiles=percentile("value", list(probabilities))
            ).collect()
        )
        return {
            name: stats_by_column[name]
            for name in columns
            if stats_by_column[name] is not None
        }

    def get_bounding_ranks(total: Column) -> list[Column]:
        return [
            round_fn((total - 1) * p)
            for p in probabilities
            for round_fn in (floor, ceil)
        ]

    stats_by_column = order_statistics(df, columns, get_bounding_ranks, cell_count)
    return {
        name: [_interpolate(values_by_rank, (total - 1) * p) for p in probabilities]
        for name, (total, values_by_rank) in stats_by_column.items()
    }


def _interpolate(values_by_rank: dict[int, float], position: float) -> float:
    """Interpolate linearly between adjacent ranks, with the same order of operations as Spark's ``percentile``."""
    lower_rank = math.floor(position)
    upper_rank = math.ceil(position)
    lower_value = values_by_rank[lower_rank]
    upper_value = values_by_rank[upper_rank]
    return (
        lower_value
        if lower_value == upper_value
        else (upper_rank - position) * lower_value
        + (position - lower_rank) * upper_value
    )


def order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    get_ranks: Callable[[Column], list[Column]],
    cell_count: int | None = None,
) -> dict[str, tuple[int, dict[int, float]]]:
    """For each column with finite values, return their count and the values at the 0-based ranks ``get_ranks(count)``.

    Each column's values are range-partitioned into chunks and counted; only chunks containing a target rank are sorted.
    """
    values_df = unpivot_cells(df, columns).dropna()
    sequences = Sequences.of(values_df, ["column"], ["value"], cell_count)
    values_df = sequences.chunked(values_df)
    target_ranks_df = (
        values_df.groupBy("column", CHUNK)
        .count()
        .withColumn(
            "skipped", coalesce(F.sum("count").over(sequences.earlier_chunks), lit(0))
        )
        .withColumn("total", F.sum("count").over(Window.partitionBy("column")))
        .withColumn("rank", explode(array_distinct(array(*get_ranks(col("total"))))))
        .filter((col("rank") - col("skipped")).between(0, col("count") - 1))
        .drop("count")
    )
    # ``target_ranks_df`` has at most two rows per column and quantile, so it is safe to broadcast.
    # Duplicate values are pre-aggregated before the shuffle.
    cumulative_count = col("skipped") + F.sum("count").over(
        Window.partitionBy("column", "rank").orderBy("value")
    )
    ranked_rows = (
        values_df.join(broadcast(target_ranks_df), ["column", CHUNK])
        .groupBy("column", "rank", "skipped", "total", "value")
        .count()
        .withColumn("reached", cumulative_count)
        .filter((col("reached") - col("rank")).between(1, col("count")))
        .collect()
    )
    stats_by_column: dict[str, tuple[int, dict[int, float]]] = {}
    for row in sorted(ranked_rows):
        stats_by_column.setdefault(columns[row["column"]], (row["total"], {}))[1][
            row["rank"]
        ] = row["value"]
    return stats_by_column
