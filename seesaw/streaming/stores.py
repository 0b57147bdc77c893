"""Streaming jobs that incrementally update the schedule, label and form tables.

Rows may arrive out of order and years late, so there are no watermarks. The stored tables themselves serve as the
streaming state. A batch reads only the day partitions, or the game and team buckets, that it has rows for. The tables
are compacted automatically on write, so a reader never opens more than a few folders per partition. An unreadable feed
file is quarantined until it has been replaced; see ``runner.consume_feed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seesaw.defaults import LEAD_THRESHOLD
from seesaw.jobs import stores
from seesaw.jobs.form_store import FormStore
from seesaw.operators.fetches import FETCH_KEY, filter_to_fetches
from seesaw.operators.margins import SCORE_COLUMNS
from seesaw.operators.schedule import narrowed
from seesaw.sources.arrivals import StreamingFeed
from seesaw.sources.day_tables import DayPartitionedTable
from seesaw.sources.feeds import source_file
from seesaw.sources.tables import KeyedTable, Table
from seesaw.streaming.runner import consume_feed
from seesaw.workspace import materialize

_PLAY_FILE_INDEX_SCHEMA = "game_id string, fetched_at timestamp_ntz, path string"


def maintain_schedule(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    files_per_batch: int | None = None,
) -> KeyedTable:
    """Upsert the latest schedule row for each game."""
    schedule = stores.schedule_store(spark, f"{store_dir}/schedule")
    games_feed = StreamingFeed(spark, data_dir, "games", store_dir, files_per_batch)
    consume_feed(games_feed, lambda batch: stores.merge_schedule(schedule, batch))
    return schedule


def maintain_labels(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    files_per_batch: int | None = None,
    threshold: int = LEAD_THRESHOLD,
) -> KeyedTable:
    """Upsert one label per game.

    A fetch may span several batches, and its label is recomputed from all its rows whenever a batch adds to it. Rather
    than copying the plays, the stream indexes which files contain each fetch and rereads earlier rows from them. A file
    must therefore stay in the feed for as long as more rows of its fetches may arrive.
    """
    plays_feed = StreamingFeed(spark, data_dir, "plays", store_dir, files_per_batch)
    file_index = DayPartitionedTable(
        spark, f"{store_dir}/fetches", _PLAY_FILE_INDEX_SCHEMA, "fetched_at"
    )
    labels = stores.label_store(spark, f"{store_dir}/labels")

    def read_plays(entries: DataFrame) -> DataFrame:
        paths = [path for (path,) in entries.select("path").distinct().collect()]
        return plays_feed.read_files(paths).select(*FETCH_KEY, "seq", *SCORE_COLUMNS)

    def merge(batch: DataFrame) -> None:
        new_entries = materialize(batch.distinct())
        plays = read_plays(new_entries)
        day_counts = file_index.rows_per_day(new_entries)
        if file_index.may_hold(day_counts):
            prior_entries = materialize(
                file_index.read(day_counts).join(
                    new_entries, list(FETCH_KEY), "left_semi"
                )
            )
            fetches = prior_entries.select(*FETCH_KEY).distinct()
            plays = plays.unionByName(
                materialize(
                    filter_to_fetches(
                        narrowed(read_plays(prior_entries), fetches), fetches
                    )
                )
            )
        stores.merge_labels(labels, plays, threshold)
        # Index the files last: only after the merge are they known to be readable.
        file_index.append(new_entries, day_counts)

    consume_feed(plays_feed, merge, [*FETCH_KEY, source_file()])
    return labels


def maintain_form(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    files_per_batch: int | None = None,
    buckets: int | None = None,
) -> FormStore:
    """Maintain each team's form after each game. A late or corrected game also updates subsequent rows.

    Ingested game logs are bucketed by game, so a batch can look up the other fetches and sides of its games.
    See ``FormStore`` for the number of ``buckets``.
    """
    form = FormStore(spark, f"{store_dir}/form", buckets)

    def merge(batch: DataFrame) -> None:
        form.lay_out(batch)
        game_logs = Table(
            spark,
            f"{store_dir}/logs",
            batch.schema,
            form.bucket_of("game_id"),
            sort_by=["game_id"],
        )
        increment = game_logs.append(batch)
        if form.table.partitions():
            form.refresh(game_logs.read(game_logs.partitions_of(increment)), increment)
        else:
            form.rebuild(game_logs.read())

    consume_feed(
        StreamingFeed(spark, data_dir, "team_games", store_dir, files_per_batch), merge
    )
    return form
