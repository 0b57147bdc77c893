"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import wraps
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    greatest,
    lit,
    shiftrightunsigned,
    sqrt,
    struct,
    xxhash64,
)

from seesaw.workspace import create_scratch_folder, scratch_scope

# Spark settings applied only while a DataFrame is being materialised.
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Use a shuffled hash join, which avoids sorting, when every partition on one side is smaller than this.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
# Maps each session with writes in progress to its number of active writes and its original values for these settings.
_active_conf_overrides: dict[SparkSession, tuple[int, dict[str, str]]] = {}
_conf_overrides_lock = Lock()


def store(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` to the shared scratch folder, clean up the shuffle files, and read the result back.

    The result survives executor loss. Spark also gets size statistics, so it can broadcast the table if it is small and
    split skewed partitions when joining with it, which it cannot do while one side of the join is still an aggregation.
    """
    return _write(rows, create_scratch_folder(rows.sparkSession, "corpus"))


def stored(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialise its result and delete its intermediate tables."""

    @wraps(build)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        folder = create_scratch_folder(rows.sparkSession, "corpus")
        with scratch_scope():
            return _write(build(rows, *args, **kwargs), folder)

    return wrapper


def _write(rows: DataFrame, folder: str) -> DataFrame:
    with _override_materialize_conf(rows.sparkSession):
        rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


@contextmanager
def _override_materialize_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``_MATERIALIZE_CONF`` to the session.

    Concurrent writes are reference-counted: the first applies the overrides and the last restores the original values.
    """

    def update_ref_count(delta: int) -> None:
        with _conf_overrides_lock:
            ref_count, original_conf = _active_conf_overrides.pop(spark, None) or (
                0,
                {name: spark.conf.get(name) for name in _MATERIALIZE_CONF},
            )
            if ref_count + delta:
                _active_conf_overrides[spark] = ref_count + delta, original_conf
            for name, value in (
                _MATERIALIZE_CONF if ref_count + delta else original_conf
            ).items():
                spark.conf.set(name, value)

    update_ref_count(1)
    try:
        yield
    finally:
        update_ref_count(-1)


def select_as(rows: DataFrame, **columns: Column | str) -> DataFrame:
    """Select and alias only the given columns, so other input columns cannot collide with internal column names."""
    return rows.select(
        [
            (col(column) if isinstance(column, str) else column).alias(name)
            for name, column in columns.items()
        ]
    )


def wrap_rows(rows: DataFrame, **columns: Column | str) -> DataFrame:
    """Like ``select_as``, but also preserve the full input row in the struct column ``row``."""
    return select_as(rows, row=struct("*"), **columns)


def unwrap_rows(rows: DataFrame, outputs: Mapping[str, Column]) -> DataFrame:
    """Restore the columns saved by ``wrap_rows`` and append ``outputs``, replacing input columns of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns |= {name.lower(): column.alias(name) for name, column in outputs.items()}
    return rows.select(*columns.values())


def place(identifier: Column | str, content: Column | str) -> Column:
    """Build a row key that sorts by id, nulls last, and breaks ties with a hash of the content."""
    identifier = col(identifier) if isinstance(identifier, str) else identifier
    return struct(
        identifier.isNull().alias("unnamed"),
        identifier.alias("id"),
        xxhash64(content).alias("content"),
    )


def uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a pseudo-random number in [0, 1). It is deterministic, so task retries give the same value."""
    return shiftrightunsigned(xxhash64(*keys), 11) / lit(float(2**53))


def compute_num_chunks(group_size: Column, max_chunk_size: int) -> Column:
    """Return the number of chunks to split a group into for pairwise comparison.

    The count grows with the square root of the group size, so medium groups are still spread across tasks while large
    groups get relatively few, full chunks. Once chunks reach ``max_chunk_size`` members, it grows linearly.
    """
    return greatest(ceil(group_size / max_chunk_size), floor(sqrt(group_size) / 3))
