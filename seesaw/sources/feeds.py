"""Feed readers. A feed is either a raw Parquet file or folder named ``<feed>.parquet``, or compacted by season."""

from __future__ import annotations

import re
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from seesaw.sources.filed_feeds import CompactedFeed
from seesaw.sources.schemas import FEED_SCHEMAS
from seesaw.workspace import create_small_table


def feed_path(data_dir: str, feed: str) -> str:
    """Return the landing path of a feed's raw files."""
    return f"{data_dir}/{feed}.parquet"


def read_feed(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    seasons: Collection[str] | None = None,
) -> DataFrame:
    """Read all rows of a raw feed, including duplicates and stale fetches, or the current rows of a compacted feed.

    ``seasons`` enables partition pruning on a compacted feed. Callers must still filter by season: a raw feed returns
    all rows, because it cannot tell which ones a later correction has moved to another season.
    """
    compacted_feed = CompactedFeed(spark, data_dir, feed)
    if compacted_feed.exists:
        return compacted_feed.read(seasons)
    return spark.read.schema(FEED_SCHEMAS[feed]).parquet(feed_path(data_dir, feed))


def source_file() -> Column:
    """Return a ``path`` column with the URI of each raw row's source file."""
    return col("_metadata.file_path").alias("path")


def read_feed_files(
    spark: SparkSession, feed: str, paths: Collection[str]
) -> DataFrame:
    """Read specific files of a feed without listing any others. ``paths`` are URIs as returned by ``source_file``."""
    if not paths:
        return create_small_table(spark, [], FEED_SCHEMAS[feed])
    escaped_paths = (
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(path)) for path in paths
    )
    return spark.read.schema(FEED_SCHEMAS[feed]).parquet(*escaped_paths)


def stream_feed(
    spark: SparkSession, data_dir: str, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed as a file stream, with at most ``files_per_batch`` files per micro-batch (unlimited by default)."""
    reader = spark.readStream.schema(FEED_SCHEMAS[feed])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory; a glob pattern also matches a single-file feed.
    return reader.parquet(f"{data_dir}/{{{feed}}}.parquet")
