"""Test helpers for building small feeds and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seesaw.plans import sql
from seesaw.sources.schemas import FEED_SCHEMAS

EARLY = datetime(2023, 11, 1)
LATE = datetime(2024, 2, 1)
LATEST = datetime(2024, 3, 15, 2)


def _make_arrow_feed(feed: str, rows: Iterable[dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(FEED_SCHEMAS[feed]))
    return pa.Table.from_pylist(
        [{"fetched_at": EARLY, "scored_at": EARLY, **row} for row in rows], schema
    )


def make_feed(spark: SparkSession, feed: str, rows: Iterable[dict]) -> DataFrame:
    """Create a feed DataFrame. ``fetched_at`` and ``scored_at`` default to ``EARLY``, and other columns to null."""
    return spark.createDataFrame(
        _make_arrow_feed(feed, rows), StructType.fromDDL(FEED_SCHEMAS[feed])
    )


def write_feed_file(data_dir: Path, feed: str, rows: Iterable[dict] | pa.Table) -> None:
    """Append one Parquet file to a feed in ``data_dir``."""
    feed_dir = data_dir / f"{feed}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"{len(list(feed_dir.iterdir())):03d}.parquet"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else _make_arrow_feed(feed, rows),
        feed_dir / file_name,
    )


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column's values, sorted by ``order_by`` (``game_id`` by default)."""
    return [row[name] for row in df.orderBy(*order_by or ["game_id"]).collect()]


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite one or more files with zeros so that any attempt to read them fails."""
    contents = {file: file.read_bytes() for file in files}
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in contents.items():
            file.write_bytes(content)


def run_sql(name: str, data_dir: Path | str, **feed_queries: str) -> pa.Table:
    """Run a library SQL statement in DuckDB. ``feed_queries`` override feeds with queries on their ``landed`` CTE."""
    with duckdb.connect() as connection:
        for feed in FEED_SCHEMAS:
            path = Path(data_dir) / f"{feed}.parquet"
            if path.exists():
                files, query = (
                    path / "*.parquet" if path.is_dir() else path
                ), feed_queries.get(feed, "FROM landed")
                connection.execute(
                    f"CREATE VIEW {feed} AS WITH landed AS (FROM read_parquet('{files}')) {query}"
                )
        return pa.table(connection.sql(sql.load_statement(name)))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats may differ by ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        for index, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        ):
            both_floats = isinstance(actual_value, float) and isinstance(
                expected_value, float
            )
            matches = (
                actual_value == expected_value
                or both_floats
                and math.isclose(
                    actual_value, expected_value, rel_tol=tolerance, abs_tol=tolerance
                )
            )
            assert (
                matches
            ), f"{name} is {actual_value!r}, not {expected_value!r}, in {actual.slice(index, 1).to_pylist()}"
