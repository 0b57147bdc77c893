"""Run streams into stored tables, quarantining feed files that cannot be read."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from seesaw.sources.arrivals import StreamingFeed, run_with_quarantine
from seesaw.sources.tables import CommitLog
from seesaw.workspace import scratch_scope


def catch_up(
    stream: DataFrame, merge: Callable[[DataFrame], object], store_dir: str
) -> None:
    """Pass all data that has arrived since the last run to ``merge`` in micro-batches, then stop.

    The checkpoint is stored under ``store_dir``. An interrupted batch is reprocessed on the next run, so ``merge``
    must be idempotent. For an aggregation, each batch contains only the updated groups. Scratch data written by a
    batch is deleted when the batch ends.
    """

    def run_batch(batch: DataFrame, _: int) -> None:
        with scratch_scope():
            merge(batch)

    query = (
        stream.writeStream.foreachBatch(run_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{store_dir}/progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def consume_feed(
    feed: StreamingFeed,
    merge: Callable[[DataFrame], object],
    columns: Sequence[Column | str] = ("*",),
) -> None:
    """Run ``catch_up`` on the selected ``columns`` of a feed.

    If a file causes a batch to fail, it is quarantined and the batch is retried without it. Once the file has been
    replaced, its rows are backfilled as a separate batch.
    """

    def run() -> None:
        catch_up(feed.stream().select(*columns), merge, feed.folder)
        feed.make_up(lambda df: merge(df.select(*columns)))

    run_with_quarantine({feed.feed: feed}, run)


def consume_aggregate(
    feeds: Sequence[StreamingFeed],
    aggregate: Callable[[dict[str, DataFrame]], DataFrame],
    merge: Callable[[DataFrame], object],
) -> None:
    """Like ``consume_feed``, but for a stateful ``aggregate`` that receives several streams keyed by feed name.

    Rows can enter Spark's state store only through the stream, so replacing a file triggers a replay that rebuilds the
    state from all files.
    """
    store_dir = feeds[0].folder
    replay_log = CommitLog(feeds[0].spark, f"{store_dir}/replays")

    def run() -> None:
        for feed in feeds:
            feed.make_up(lambda df: replay_log.add({"replaced": df.inputFiles()}))
        replay_version, _ = replay_log.latest()
        updates = aggregate({feed.feed: feed.stream() for feed in feeds})
        catch_up(
            updates,
            merge,
            f"{replay_log.path}/{replay_version}" if replay_version else store_dir,
        )

    run_with_quarantine({feed.feed: feed for feed in feeds}, run)
