"""Scratch storage for intermediate results that survives executor loss, and related execution helpers."""

from __future__ import annotations

import gc
import io
import math
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from threading import Lock
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary, WeakSet
from zipfile import ZipFile

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seesaw.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 6

# The maximum is how many feed rows a task can sort in memory. Below the minimum, a task is not worth its overhead.
MOST_TASK_ROWS = 800_000
MIN_ROWS_PER_TASK = 25_000

SCAN_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
SMALL_SCAN_PARTITION_BYTES = "8m"
HUGE_METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
MAX_COMPILED_METHOD_BYTES = "8000"
ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
UNLIMITED_BATCH_BYTES = str(2**31 - 1)

_scratch_folders: ContextVar[list[files.TemporaryFolder]] = ContextVar("scratch_scope")
_contexts_with_library: WeakSet = WeakSet()
_previous_settings: WeakKeyDictionary = WeakKeyDictionary()
_settings_lock = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, which is also Spark's checkpoint directory.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only a local session falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(
            configured_dir
            or files.TemporaryFolder(spark, tempfile.gettempdir(), "seesaw").path
        )
    return configured_dir or sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a subfolder of the shared folder that lasts until the enclosing ``scratch_scope`` or application ends."""
    folder = files.TemporaryFolder(spark, get_shared_folder(spark), purpose)
    _scratch_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders and materialized tables created within the block."""
    folders: list[files.TemporaryFolder] = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            folder.remove()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application, so Python workers need not have it installed."""
    package_dir = Path(__file__).parent
    # A package imported from an archive came through --py-files, so the executors already have it.
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = files.TemporaryFolder(spark, get_shared_folder(spark), "library")
    name = f"{package_dir.name}-{uuid4().hex}.zip"
    files.create_file(spark, f"{folder.path}/{name}", buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{name}")
    _contexts_with_library.add(spark.sparkContext)


@cache
def settle_worker() -> None:
    """Exclude existing objects from garbage collection, once per Python worker.

    Call this from tasks that are short and numerous. A worker runs garbage collection after every task, and traversing
    all loaded modules can take longer than the task itself.
    """
    gc.freeze()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and read them back.

    This truncates the lineage reliably, preserves column pruning, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_preserving_order(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike ``materialize``, this preserves the partitioning and row order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def ensure_min_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` if there are fewer partitions than cores. Use this before expensive per-row work."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if rows.rdd.getNumPartitions() < cores else rows


def estimate_shuffle_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the number of shuffle partitions needed to sort the given number of rows.

    Spark sizes partitions by compressed bytes, a poor proxy for in-memory size, and never increases their number.
    """
    usable_cores = min(spark.sparkContext.defaultParallelism, rows // MIN_ROWS_PER_TASK)
    return max(math.ceil(rows / MOST_TASK_ROWS), usable_cores, 1)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. Blocks may overlap; the last to exit restores the original value."""
    with _settings_lock:
        previous_values = _previous_settings.setdefault(spark, {}).setdefault(name, [])
        previous_values.append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(name, previous_values.pop())


def small_scan_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Use small scan partitions to avoid shuffle spill. Full feed rows expand to dozens of times their on-disk size."""
    return session_setting(
        spark, SCAN_PARTITION_BYTES_SETTING, SMALL_SCAN_PARTITION_BYTES
    )


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Skip whole-stage codegen when a stage with many features generates a method too large to JIT-compile."""
    return session_setting(spark, HUGE_METHOD_LIMIT_SETTING, MAX_COMPILED_METHOD_BYTES)


def disable_arrow_byte_limit(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches by row count only. For narrow rows, the per-row size check costs more than the write."""
    return session_setting(spark, ARROW_BATCH_BYTES_SETTING, UNLIMITED_BATCH_BYTES)


def create_small_table(
    spark: SparkSession, records: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, such as one row of fitted values per feature. Reading it starts no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [dict(zip(struct.names, record, strict=True)) for record in records]
    df = spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )
    return df if row_dicts else df.limit(0)


def map_concurrently[Item, Result](
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run an independent Spark action for each item in a thread pool, so the cluster is not idle between stages."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run ``steps`` through ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
