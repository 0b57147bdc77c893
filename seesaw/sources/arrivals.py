"""File-level ingestion tracking: which feed files a job has merged, and which are quarantined as unreadable.

New data is detected per file, never by row timestamp, because downloads can arrive out of order. A file is identified
by its path, size and modification time, so a replaced file counts as new. Feed files are never moved or modified:
quarantining a file only records it and excludes it from reads. The driver collects only the paths of the files to read
or exclude, which Spark already holds for any scan.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import bit_xor, count, unix_millis, xxhash64

from seesaw.sources.feeds import (
    feed_path,
    read_feed,
    read_feed_files,
    source_file,
    stream_feed,
)
from seesaw.sources.files import list_names
from seesaw.sources.schemas import FEED_SCHEMAS
from seesaw.sources.tables import Table
from seesaw.workspace import materialize, scratch_scope, create_small_table

log = logging.getLogger(__name__)

_FILE_COLUMNS = ["path", "bytes", "written_ms"]
FILE_SCHEMA = "path string, bytes bigint, written_ms bigint"
CORRUPT_FILE_SCHEMA = f"feed string, {FILE_SCHEMA}, reason string"

# The error class Spark raises when a scan fails to read a file.
_READ_FAILURE_ERROR_CLASS = "FAILED_READ_FILE"
# Concurrent steps of a job may detect the same corrupt file, and a table supports only one writer at a time.
_quarantine_lock = Lock()


@dataclass(frozen=True)
class PendingFiles:
    """Files that have not been merged yet, and their rows. ``is_first`` is true for the initial load."""

    files: DataFrame
    file_count: int
    rows: DataFrame
    is_first: bool


class TrackedFeed:
    """A feed with its processed (``merged``) and quarantined (``damaged``) files tracked in a job's output ``folder``."""

    def __init__(self, spark: SparkSession, data_dir: str, feed: str, folder: str):
        self.spark = spark
        self.data_dir = data_dir
        self.feed = feed
        self.merged = Table(spark, f"{folder}/merged_files/{feed}", FILE_SCHEMA)
        self.damaged = Table(
            spark, f"{folder}/damaged_files/{feed}", CORRUPT_FILE_SCHEMA
        )
        self._aside = self.damaged.read().collect() if self.damaged.partitions() else []

    def read(self, seasons: Collection[str] | None = None) -> DataFrame:
        """Read the feed with ``read_feed``, without opening quarantined files."""
        return self._usable(read_feed(self.spark, self.data_dir, self.feed, seasons))

    def arrivals(self) -> PendingFiles:
        """Return files that are neither merged nor quarantined. Call before ``read`` so that it includes their rows."""
        available_df = _select_file_metadata(self._usable(self._listing()))
        is_first = not self.merged.partitions()
        if is_first:
            files_df = materialize(available_df)
            return PendingFiles(files_df, files_df.count(), self.read(), is_first)
        new_files = available_df.join(
            self.merged.read(), _FILE_COLUMNS, "left_anti"
        ).collect()
        df = read_feed_files(
            self.spark, self.feed, [file["path"] for file in new_files]
        )
        return PendingFiles(
            create_small_table(self.spark, new_files, FILE_SCHEMA),
            len(new_files),
            df,
            is_first,
        )

    def record(self, pending: PendingFiles) -> None:
        """Mark files as merged. Call this last, so that they are reprocessed if the run is interrupted."""
        if pending.file_count:
            self.merged.append(pending.files.hint("rebalance"))

    def replaced_files(self) -> list[Row]:
        """Return the quarantined files that have since been replaced or deleted."""
        if not self._aside:
            return []
        df = create_small_table(self.spark, self._aside, CORRUPT_FILE_SCHEMA)
        return (
            df.join(_select_file_metadata(self._listing()), _FILE_COLUMNS, "left_anti")
            .select(df.columns)
            .collect()
        )

    def readmit(self) -> None:
        """Release the ``replaced_files`` from quarantine so that they are read again."""
        if replaced := set(self.replaced_files()):
            self._report([file for file in self._aside if file not in replaced])

    def set_aside_damaged(self) -> bool:
        """Quarantine unreadable files and return whether any were found.

        Most corruption shows up in the Parquet footers, so those are checked first. Only if that finds nothing are all
        pages decoded, to detect files that return fewer rows than expected.
        """
        reader = self.spark.read.schema(FEED_SCHEMAS[self.feed]).option(
            "ignoreCorruptFiles", True
        )
        by_file = self._usable(
            reader.parquet(feed_path(self.data_dir, self.feed))
        ).groupBy(source_file())
        files_df = _select_file_metadata(self._usable(self._listing()))
        counts_df = materialize(by_file.count())
        corrupt = self._unreadable(
            files_df.join(counts_df, "path", "left_anti").collect()
        )
        if not corrupt:
            decoded_df = materialize(
                by_file.agg(
                    count("*").alias("count"), bit_xor(xxhash64("*")).alias("digest")
                )
            )
            corrupt = self._unreadable(
                files_df.join(
                    counts_df.join(decoded_df, ["path", "count"]), "path", "left_anti"
                ).collect()
            )
        for file in corrupt:
            log.warning("set aside %s: %s", file["path"], file["reason"])
        if corrupt:
            self._report(self._aside + corrupt)
        return bool(corrupt)

    def _unreadable(self, candidates: list[Row]) -> list[Row]:
        """Return the candidates that fail a strict read on their own, ruling out empty files and transient errors."""
        try:
            df = read_feed_files(
                self.spark, self.feed, [file["path"] for file in candidates]
            )
            df.write.save(format="noop", mode="append")
        except Exception as error:
            if _READ_FAILURE_ERROR_CLASS not in str(error):
                raise
            if len(candidates) > 1:
                return self._unreadable(candidates[::2]) + self._unreadable(
                    candidates[1::2]
                )
            *_, reason = re.findall(
                rf"{_READ_FAILURE_ERROR_CLASS}[.\w]*|(?<=Caused by: ).{{1,300}}",
                str(error),
            )
            return [Row(feed=self.feed, **candidates[0].asDict(), reason=reason)]
        return []

    def _report(self, files: list[Row]) -> None:
        with _quarantine_lock:
            self.damaged.overwrite(
                create_small_table(self.spark, files, CORRUPT_FILE_SCHEMA).coalesce(1)
            )
        self._aside = files

    def _listing(self) -> DataFrame:
        return self.spark.read.load(feed_path(self.data_dir, self.feed), "binaryFile")

    def _usable(self, df: DataFrame) -> DataFrame:
        """Exclude quarantined files. Spark applies the path filter during file listing, so they are never opened."""
        return (
            df.filter(~source_file().isin([file["path"] for file in self._aside]))
            if self._aside
            else df
        )


class StreamingFeed(TrackedFeed):
    """A tracked feed for the stream that writes to ``folder``, read ``files_per_batch`` files at a time or all at once.

    Spark's file source processes each path only once. A quarantined file that has been replaced is therefore queued in
    the ``owed`` table until it has been backfilled.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        feed: str,
        folder: str,
        files_per_batch: int | None = None,
    ):
        super().__init__(spark, data_dir, feed, folder)
        self.folder = folder
        self.files_per_batch = files_per_batch
        self.owed = Table(spark, f"{folder}/owed_files/{feed}", CORRUPT_FILE_SCHEMA)

    def stream(self) -> DataFrame:
        """Stream the feed with ``stream_feed``, without opening quarantined files even in a replayed micro-batch."""
        return self._usable(
            stream_feed(self.spark, self.data_dir, self.feed, self.files_per_batch)
        )

    def read_files(self, paths: Iterable[str]) -> DataFrame:
        """Read ``paths`` with ``read_feed_files``, skipping quarantined files."""
        return read_feed_files(
            self.spark,
            self.feed,
            sorted(set(paths) - {file["path"] for file in self._aside}),
        )

    def readmit(self) -> None:
        """Queue replaced files for backfill before releasing them from quarantine, so a crash cannot lose them."""
        if replaced := self.replaced_files():
            self.owed.append(
                create_small_table(self.spark, replaced, CORRUPT_FILE_SCHEMA).coalesce(
                    1
                )
            )
            self._report(sorted(set(self._aside) - set(replaced)))

    def make_up(self, merge: Callable[[DataFrame], object]) -> None:
        """Backfill queued files by passing their rows to ``merge``. Deleted or re-quarantined files are skipped."""
        if not self.owed.partitions():
            return
        backfill_files = (
            _select_file_metadata(self._usable(self._listing()))
            .join(self.owed.read(), "path", "left_semi")
            .collect()
        )
        if backfill_files:
            with scratch_scope():
                merge(self.read_files(file["path"] for file in backfill_files))
        self.owed.overwrite(create_small_table(self.spark, [], CORRUPT_FILE_SCHEMA))


def _select_file_metadata(listing_df: DataFrame) -> DataFrame:
    return listing_df.select(
        source_file(), "length", unix_millis("modificationTime")
    ).toDF(*_FILE_COLUMNS)


def track_feeds(
    spark: SparkSession, data_dir: str, feeds: Iterable[str], folder: str
) -> dict[str, TrackedFeed]:
    """Return a ``TrackedFeed`` for each feed, keyed by name, for the job that writes to ``folder``."""
    return {feed: TrackedFeed(spark, data_dir, feed, folder) for feed in feeds}


def run_with_quarantine[Result](
    feeds: Mapping[str, TrackedFeed], job: Callable[[], Result]
) -> Result:
    """Run an idempotent ``job``. If it fails on a corrupt file in ``feeds``, quarantine the file and retry.

    This avoids a validation scan of healthy feeds, and of files that an earlier run has already quarantined.
    """
    for feed in feeds.values():
        feed.readmit()
    while True:
        try:
            return job()
        except Exception as error:
            failed_feeds = [
                feed
                for name, feed in feeds.items()
                if feed_path("", name) in str(error)
            ]
            if _READ_FAILURE_ERROR_CLASS not in str(error) or not any(
                [feed.set_aside_damaged() for feed in failed_feeds]
            ):
                raise


def read_quarantined_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed files quarantined by the job that writes to ``folder``, each with its failure reason."""
    quarantine_dir = f"{folder}/damaged_files"
    dfs = (
        Table(spark, f"{quarantine_dir}/{feed}", CORRUPT_FILE_SCHEMA).read()
        for feed in list_names(spark, quarantine_dir)
    )
    return reduce(
        DataFrame.union, dfs, create_small_table(spark, [], CORRUPT_FILE_SCHEMA)
    )
