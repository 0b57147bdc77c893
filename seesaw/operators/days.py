"""Cumulative totals over prior days. Rows are pre-aggregated by day, so window size is bounded by the date range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def with_prior_day_totals(
    rows: DataFrame, events: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Add to ``rows`` the sum of each measure over the ``events`` with the same ``keys`` and an earlier ``game_date``.

    Sums default to 0 when no events match. Events with a null date are ignored, and rows with a null date get 0.
    """
    daily_keys = [*keys, "game_date"]
    event_values = events.select(
        *daily_keys,
        *(expr.cast("bigint").alias(name) for name, expr in measures.items()),
    )
    requested_days = rows.select(*daily_keys, lit(True).alias("_asked"))
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("game_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = (
        event_values.unionByName(requested_days, allowMissingColumns=True)
        .filter(col("game_date").isNotNull())
        .groupBy(*daily_keys)
        .agg(
            F.max("_asked").alias("_asked"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .withColumns({name: F.sum(name).over(prior_days_window) for name in measures})
    )
    return rows.join(totals.filter("_asked").drop("_asked"), daily_keys, "left").fillna(
        0, list(measures)
    )
