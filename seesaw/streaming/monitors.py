"""Streaming monitors for game data completeness and model performance.

Neither stream uses a watermark, because late data must always be counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from seesaw.functions.seasons import format_month
from seesaw.jobs.scorecard import ScorecardStore
from seesaw.sources.arrivals import StreamingFeed, TrackedFeed, run_with_quarantine
from seesaw.sources.schemas import GAME_DETAIL_KEYS
from seesaw.sources.tables import KeyedTable
from seesaw.streaming.runner import consume_feed, consume_aggregate
from seesaw.workspace import scratch_scope

_COMPLETION_SCHEMA = "game_id string, " + ", ".join(
    f"{name}_at timestamp_ntz" for name in (*GAME_DETAIL_KEYS, "complete")
)


def completion_times(feeds: dict[str, DataFrame]) -> DataFrame:
    """Return the first fetch time per feed, and the latest of these, for games in all ``feeds`` (batch or streaming)."""
    fetch_dfs = (
        df.select("game_id", "fetched_at", lit(feed).alias("feed"))
        for feed, df in feeds.items()
    )
    first_fetch_aggs = {
        f"{feed}_at": F.min(when(col("feed") == feed, col("fetched_at")))
        for feed in feeds
    }
    return (
        reduce(DataFrame.unionByName, fetch_dfs)
        .groupBy("game_id")
        .agg(*(expr.alias(name) for name, expr in first_fetch_aggs.items()))
        .dropna()
        .withColumn("complete_at", greatest(*first_fetch_aggs))
    )


def watch_completion(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    files_per_batch: int | None = None,
) -> KeyedTable:
    """Maintain a table of ``completion_times`` for games whose plays and both box scores have arrived.

    This is a stateful aggregation with three timestamps per game; ``session.SETTINGS`` keeps that state on disk.
    """
    feeds = [
        StreamingFeed(spark, data_dir, feed, store_dir, files_per_batch)
        for feed in GAME_DETAIL_KEYS
    ]
    table = KeyedTable(
        spark,
        f"{store_dir}/complete_games",
        _COMPLETION_SCHEMA,
        ["game_id"],
        format_month("complete_at"),
    )
    consume_aggregate(feeds, completion_times, table.upsert)
    return table


def watch_predictions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    files_per_batch: int | None = None,
) -> KeyedTable:
    """Update a ``ScorecardStore`` and return its table of monthly accuracy, bets and profit per model.

    Predictions are stored in a table because streaming state would grow without bound, by one entry per prediction.
    Each micro-batch recomputes only the days it touches and reads only the labels for those days' games. Labels usually
    arrive after their predictions, so each run first re-evaluates predictions for games in new ``game_features`` files.
    """
    store = ScorecardStore(spark, store_dir)
    label_feed = TrackedFeed(spark, data_dir, "game_features", store_dir)
    prediction_feed = StreamingFeed(
        spark, data_dir, "prediction_log", store_dir, files_per_batch
    )

    def update_scorecard() -> None:
        pending = label_feed.arrivals()
        labels_df = label_feed.read()
        if pending.file_count:
            store.judge_again(labels_df, None if pending.is_first else pending.rows)
        label_feed.record(pending)
        consume_feed(prediction_feed, lambda batch_df: store.add(batch_df, labels_df))

    with scratch_scope():
        run_with_quarantine({label_feed.feed: label_feed}, update_scorecard)
    return store.monthly
