"""Output tables with atomic commits, so an interrupted job cannot corrupt them.

Spark cannot safely overwrite files that it is reading, and a partial overwrite loses rows. Each write therefore goes
to a new folder, followed by a small commit file that lists the folders in the new table version::

    <path>/data-<id>/part=<partition>/part-....parquet
    <path>/commits/00000007.json

Readers see the previous version until the commit file exists. Nothing is ever deleted, so a DataFrame keeps reading
the snapshot it was created from; ``Table.unused_folders`` lists the folders that a retention policy may remove.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby
from urllib.parse import unquote, unquote_plus
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    struct,
    url_decode,
    url_encode,
)
from pyspark.sql.types import StructType

from seesaw.operators.fetches import first_per_key
from seesaw.sources import files
from seesaw.workspace import create_small_table

# Options for lossless CSV round trips: double the quotes, preserve surrounding whitespace and allow multiline fields.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Each append adds a folder to a partition. Folders are compacted so that readers open at most this many per partition.
MAX_FOLDERS = 16

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Keyed tables: the partition for uncompacted increments, and two internal columns (row precedence, target partition).
_INCREMENTS_PARTITION = "increments since compaction"
_RANK, _HOME = "_rank", "_home"

# Maps each partition to its data folders, relative to the table path.
type Folders = dict[str, list[str]]


@dataclass(frozen=True)
class CommitLog:
    """A log of sequentially numbered JSON commit records. The latest record defines the current state."""

    spark: SparkSession
    path: str

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and its record, or ``(0, {})`` if the log is empty.

        Versions are contiguous, so an exponential search finds the latest one without listing the folder.
        """

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        number = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        return number, (
            json.loads(files.read_text(self.spark, self._file(number)))
            if number
            else {}
        )

    def add(self, record: dict, after: int | None = None) -> None:
        """Append a record. If ``after`` is given, fail if another writer has committed since that version."""
        number = 1 + (self.latest()[0] if after is None else after)
        files.create_text(
            self.spark, self._file(number), json.dumps(record, indent=1, default=str)
        )

    def _file(self, number: int) -> str:
        return f"{self.path}/commits/{number:08d}.json"


def new_data_folder_name() -> str:
    """Return a unique folder name for a new write."""
    return f"data-{uuid4().hex}"


@dataclass(frozen=True)
class Table:
    """A Parquet, CSV or JSON table with an explicit schema, partitioned by the string value of ``partition_by``.

    With ``regroup``, rows are rebalanced by partition before writing to avoid small files; Spark splits any partition
    that is too large for one task. Disable it for tables with only a few large partitions. Files are sorted by
    ``sort_by``, so filters on those columns skip most pages. ``key`` is set when the table is the underlying storage
    of a ``KeyedTable``.
    """

    spark: SparkSession
    path: str
    schema: str | StructType
    partition_by: Column | None = None
    format: str = "parquet"
    regroup: bool = True
    sort_by: Sequence[str] = ()
    key: Sequence[str] = ()

    def partitions(self) -> list[str]:
        """Return the non-empty partitions in sorted order."""
        return sorted(self._current()[1])

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of ``partitions`` (all by default). Other partitions are not listed or opened."""
        return self._read(self._current()[1], partitions)

    def scan(self, column: str) -> DataFrame:
        """Read all current rows with their partition value in ``column``. Filters on that column prune partitions."""
        folders = sorted(
            folder for folders in self._current()[1].values() for folder in folders
        )
        schema = StructType([*self._struct]).add(_PARTITION_COLUMN, "string")
        scans = []
        for write_dir, write_folders in groupby(
            folders, key=lambda folder: folder.partition("/")[0]
        ):
            paths = [f"{self.path}/{folder}" for folder in write_folders]
            base_path = f"{self.path}/{write_dir}"
            scans.append(
                self.spark.read.load(
                    paths, self.format, schema, basePath=base_path, **self._options
                )
            )
        rows = reduce(
            DataFrame.union, scans or [create_small_table(self.spark, [], schema)]
        )
        return rows.withColumn(
            column, url_decode(coalesce(_PARTITION_COLUMN, lit("")))
        ).drop(_PARTITION_COLUMN)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``."""
        self._commit(self._write(rows))

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows``, and drop any others listed in ``partitions``."""
        self._replace(*self._current(), rows, partitions)

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` and return them as stored. Partitions that exceed ``MAX_FOLDERS`` are compacted."""
        version, snapshot = self._current()
        written = self._write(rows)
        if written:
            updated = {
                part: snapshot.get(part, []) + new_folders
                for part, new_folders in written.items()
            }
            self._commit(snapshot | updated | self._merge_crowded(updated), version)
        return self._read(written)

    def replace_keys(
        self, keys_df: DataFrame, rows: DataFrame, partitions: Collection[str]
    ) -> None:
        """Rewrite ``partitions``, deleting matches of ``keys_df`` and inserting ``rows``, which must belong to them."""
        if partitions:
            version, snapshot = self._current()
            retained_df = self._read(snapshot, partitions).join(
                keys_df, keys_df.columns, "left_anti"
            )
            self._replace(
                version,
                snapshot,
                retained_df.unionByName(self._conform(rows)),
                partitions,
            )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``."""
        return [part for (part,) in rows.select(self._partition).distinct().collect()]

    def unused_folders(self) -> list[str]:
        """Return folders the current version does not reference: superseded data, and failed or in-progress writes."""
        referenced = {
            folder for folders in self._current()[1].values() for folder in folders
        }
        write_dirs = (
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith("data-")
        )
        folders = (
            folder
            for write_dir in write_dirs
            for (folder,) in self._list(write_dir).values()
        )
        return [
            f"{self.path}/{folder}" for folder in folders if folder not in referenced
        ]

    def _current(self) -> tuple[int, Folders]:
        version, record = CommitLog(self.spark, self.path).latest()
        return version, record.get("partitions", {})

    def _commit(self, folders: Folders, after: int | None = None) -> None:
        record = {
            "format": self.format,
            "schema": self._struct.toDDL(),
            "key": self.key,
            "partitions": folders,
        }
        CommitLog(self.spark, self.path).add(record, after)

    @property
    def _struct(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema.toNullable()
        )

    @property
    def _options(self) -> dict[str, str]:
        return CSV_OPTIONS if self.format == "csv" else {}

    @property
    def _partition(self) -> Column:
        return (
            lit("all")
            if self.partition_by is None
            else coalesce(self.partition_by.cast("string"), lit(""))
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self._struct.names).to(self._struct)

    def _read(
        self, snapshot: Folders, partitions: Collection[str] | None = None
    ) -> DataFrame:
        selected = [
            part for part in snapshot if partitions is None or part in partitions
        ]
        if not selected:
            return create_small_table(self.spark, [], self._struct)
        paths = [
            f"{self.path}/{folder}" for part in selected for folder in snapshot[part]
        ]
        return self.spark.read.load(paths, self.format, self._struct, **self._options)

    def _replace(
        self,
        version: int,
        snapshot: Folders,
        rows: DataFrame,
        partitions: Collection[str],
    ) -> None:
        retained = {
            part: folders
            for part, folders in snapshot.items()
            if part not in partitions
        }
        self._commit(retained | self._write(rows), version)

    def _merge_crowded(self, snapshot: Folders) -> Folders:
        """Compact the partitions that have more than ``MAX_FOLDERS`` folders.

        An old folder is retained while it is larger than all newer ones combined. This limits write amplification: a
        row is rewritten only when its folder at least doubles, and small appends never rewrite the earlier history.
        """
        retained, to_compact = {}, {}
        for part, folders in snapshot.items():
            if len(folders) > MAX_FOLDERS:
                sizes = [
                    files.total_bytes(self.spark, f"{self.path}/{folder}")
                    for folder in folders
                ]
                start = next(
                    (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                    len(sizes) - 2,
                )
                retained[part], to_compact[part] = folders[:start], folders[start:]
        written = (
            self._write(self._read(to_compact), regroup=True) if to_compact else {}
        )
        return {part: retained[part] + written[part] for part in to_compact}

    def _write(self, rows: DataFrame, regroup: bool = False) -> Folders:
        write_dir = new_data_folder_name()
        output_df = self._conform(rows).withColumn(
            _PARTITION_COLUMN, url_encode(self._partition)
        )
        if regroup or self.regroup and self.partition_by is not None:
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        if self.sort_by:
            output_df = output_df.sortWithinPartitions(_PARTITION_COLUMN, *self.sort_by)
        output_df.write.save(
            f"{self.path}/{write_dir}",
            self.format,
            partitionBy=_PARTITION_COLUMN,
            **self._options,
        )
        return self._list(write_dir)

    def _list(self, write_dir: str) -> Folders:
        """List the partition folders of one write. Their names are URL-encoded twice, by ``_write`` and by Spark."""
        folders = {}
        for name in files.list_names(self.spark, f"{self.path}/{write_dir}"):
            column, _, value = name.partition("=")
            if column == _PARTITION_COLUMN:
                folders[
                    "" if value == _DEFAULT_PARTITION else unquote_plus(unquote(value))
                ] = [f"{write_dir}/{name}"]
        return folders


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per non-null ``key``. Upsert cost depends only on the incoming rows.

    The initial load is partitioned by ``partition_by``. Later upserts are appended as increments without reading
    existing data files. Readers select the row with the highest ``precedence`` per key, with ties going to the latest
    write. An upsert triggers compaction when the increments reach ``MAX_FOLDERS``; ``compact`` runs it on demand.
    """

    spark: SparkSession
    path: str
    schema: str | StructType
    key: Sequence[str]
    partition_by: Column | None = None
    precedence: Sequence[Column] = ()

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        return _merge_increments(self._storage(col(_HOME))).drop(_RANK, _HOME)

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and return them as stored."""
        version, _ = CommitLog(self.spark, self.path).latest()
        storage = self._storage(lit(_INCREMENTS_PARTITION) if version else col(_HOME))
        written_df = storage.append(self._stamped(rows, version))
        if len(storage._current()[1].get(_INCREMENTS_PARTITION, ())) >= MAX_FOLDERS:
            compact(self.spark, self.path)
        return written_df.drop(_RANK, _HOME)

    def _stamped(self, rows: DataFrame, version: int) -> DataFrame:
        rank_fields = (
            value.alias(f"by_{i}")
            for i, value in enumerate([*self.precedence, lit(version)])
        )
        target_partition = (
            lit("all")
            if self.partition_by is None
            else self.partition_by.cast("string")
        )
        return rows.withColumns({_RANK: struct(*rank_fields), _HOME: target_partition})

    def _storage(self, partition_by: Column) -> Table:
        schema = self._stamped(
            create_small_table(self.spark, [], self.schema), 0
        ).schema
        return Table(self.spark, self.path, schema, partition_by, key=self.key)


def _merge_increments(
    storage: Table, partitions: Collection[str] | None = None
) -> DataFrame:
    """Merge increments into the base rows. Only keys in the increments are deduplicated, so the rest skip the sort."""
    key, (_, snapshot) = list(storage.key), storage._current()
    base_df = storage._read(
        {part: snapshot[part] for part in snapshot if part != _INCREMENTS_PARTITION},
        partitions,
    )
    if _INCREMENTS_PARTITION not in snapshot:
        return base_df
    increments_df = storage._read(snapshot, [_INCREMENTS_PARTITION])
    candidates_df = base_df.join(increments_df, key, "left_semi").unionByName(
        increments_df
    )
    merged_df = base_df.join(increments_df, key, "left_anti").unionByName(
        first_per_key(candidates_df, key, desc(_RANK))
    )
    return merged_df.select(base_df.columns)


def compact(spark: SparkSession, path: str) -> None:
    """Compact a keyed table's increments, rewriting only partitions that gain or lose rows. Contents are unchanged."""
    storage = replace(_open_table(spark, path), partition_by=col(_HOME))
    if storage.key and _INCREMENTS_PARTITION in storage.partitions():
        affected = storage.partitions_of(
            storage.read().join(
                storage.read([_INCREMENTS_PARTITION]), storage.key, "left_semi"
            )
        )
        storage.replace_partitions(
            _merge_increments(storage, affected), [*affected, _INCREMENTS_PARTITION]
        )


def overwrite_table(
    rows: DataFrame,
    path: str,
    format: str = "parquet",
    partition_by: Column | None = None,
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows``, and return them read back with the same schema."""
    table = Table(rows.sparkSession, path, rows.schema, partition_by, format)
    table.overwrite(rows)
    return table.read()


def read_table(
    spark: SparkSession, path: str, partitions: Collection[str] | None = None
) -> DataFrame:
    """Read the current rows of the table at ``path``, taking its schema, format and key from the commit log."""
    table = _open_table(spark, path)
    if not table.key:
        return table.read(partitions)
    partition_filter = (
        lit(True) if partitions is None else coalesce(_HOME, lit("")).isin(*partitions)
    )
    return _merge_increments(table).filter(partition_filter).drop(_RANK, _HOME)


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Return ``Table.unused_folders`` for the table at ``path``."""
    return _open_table(spark, path).unused_folders()


def _open_table(spark: SparkSession, path: str) -> Table:
    _, record = CommitLog(spark, path).latest()
    if "partitions" not in record:
        raise FileNotFoundError(f"no table has been written at {path}")
    return Table(
        spark,
        path,
        record["schema"],
        format=record["format"],
        key=record.get("key", ()),
    )
