"""Tests for table storage and the shared scratch folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from seesaw.sources.tables import (
    MAX_FOLDERS,
    CommitLog,
    KeyedTable,
    Table,
    compact,
    overwrite_table,
    read_table,
    unused_folders,
)
from seesaw.workspace import (
    map_concurrently,
    materialize,
    scratch_scope,
    get_shared_folder,
    create_small_table,
)
from tests.support import unreadable

SCHEMA = "id string, season string, value bigint"


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = Table(spark, str(tmp_path), SCHEMA, col("season"))
    partitioned_table.overwrite(
        create_small_table(
            spark, [("01", "a", 1), ("02", "b", 2), ("03", "c", 3)], SCHEMA
        )
    )
    return partitioned_table


def content(rows):
    return sorted(map(tuple, rows.collect()))


def test_upsert_does_not_read_or_rewrite_existing_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], col("season"))
    rows = {f"{i:03d}": (f"s{i % 20}", i) for i in range(200)}
    table.upsert(
        create_small_table(spark, [(key, *row) for key, row in rows.items()], SCHEMA)
    )
    snapshot_df = table.read()
    existing_files = set(tmp_path.glob("*/*/*.parquet"))

    updates = {f"{i:03d}": ("s0", None) for i in range(195, 205)}
    with unreadable(existing_files):
        for _ in range(2):
            table.upsert(
                create_small_table(
                    spark, [(key, *row) for key, row in updates.items()], SCHEMA
                )
            )
    assert (
        len(existing_files) == 20
        and len(set(tmp_path.glob("*/*/*.parquet")) - existing_files) == 2
    )
    assert content(snapshot_df) == [(key, *row) for key, row in rows.items()]
    assert content(table.read()) == [
        (key, *row) for key, row in (rows | updates).items()
    ]


def test_compaction_moves_rows_and_rewrites_only_affected_partitions(spark, tmp_path):
    path = str(tmp_path)
    table = KeyedTable(
        spark, path, SCHEMA, ["id"], col("season"), precedence=[col("value")]
    )
    batches = [
        [("01", "a", 1), ("02", "b", 2), ("03", "c", 3)],
        [("01", "b", 1), ("04", "d", 4)],
        [("02", "e", 0)],
    ]
    for records in batches:
        table.upsert(create_small_table(spark, records, SCHEMA))
    for _ in range(3):
        assert content(table.read()) == [
            ("01", "b", 1),
            ("02", "b", 2),
            ("03", "c", 3),
            ("04", "d", 4),
        ]
        assert content(read_table(spark, path, ["a", "d", "e"])) == [("04", "d", 4)]
        compact(spark, path)
    assert sorted(Path(file).parent.name for file in table.read().inputFiles()) == [
        "part=b",
        "part=c",
        "part=d",
    ]
    assert "part=c" not in {Path(folder).name for folder in unused_folders(spark, path)}


def get_input_folders(rows):
    return {Path(file).parent for file in rows.inputFiles()}


def test_many_small_upserts_keep_folder_count_bounded(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], col("season"))
    expected = {}
    for i in range(2 * MAX_FOLDERS + 5):
        row = expected[i % 7] = (str(i % 7), "abc"[i % 3], i)
        table.upsert(create_small_table(spark, [row], SCHEMA))
        assert len(get_input_folders(table.read())) < MAX_FOLDERS + 3
    assert content(table.read()) == sorted(expected.values())


def test_many_small_appends_are_compacted_without_rewriting_history(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    rows = [(f"old {i}", "a", i) for i in range(50_000)]
    initial_folders = get_input_folders(
        table.append(create_small_table(spark, rows, SCHEMA))
    )
    for i in range(2 * MAX_FOLDERS + 5):
        rows.append((f"new {i}", "a", i))
        table.append(create_small_table(spark, rows[-1:], SCHEMA))
        assert (
            initial_folders < get_input_folders(table.read())
            and len(get_input_folders(table.read())) <= MAX_FOLDERS
        )
    assert content(table.read()) == sorted(rows)


def test_finds_latest_commit_at_every_log_length(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    for version in range(1, 19):
        commit_log.add({"number": version})
        assert commit_log.latest() == (version, {"number": version})


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    shared_dir = Path(get_shared_folder(spark))
    paths_before = set(shared_dir.iterdir())
    with scratch_scope():
        map_concurrently(spark, materialize, [outer_df, outer_df])
        assert len(set(shared_dir.iterdir()) - paths_before) == 2
    assert set(shared_dir.iterdir()) == paths_before and outer_df.count() == 3


def test_failed_write_leaves_table_unchanged(table):
    rows_before = content(table.read())
    failing_df = table.read().withColumn(
        "value", when(col("id") == "03", raise_error("stopped")).otherwise(0)
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.replace_partitions(failing_df)
    assert content(table.read()) == rows_before


def test_second_commit_from_same_base_version_fails(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    commit_log.add({"writer": "first"}, after=0)
    with pytest.raises(FileExistsError):
        commit_log.add({"writer": "second"}, after=0)
    assert commit_log.latest() == (1, {"writer": "first"})


def test_partition_values_can_be_arbitrary_strings(spark, tmp_path):
    seasons = ["", None, "2023/24", "a b+c", "é%2F*", "{x}"]
    table = Table(spark, str(tmp_path), SCHEMA, col("season"))
    records = [(str(i), season, i) for i, season in enumerate(seasons)]
    table.append(create_small_table(spark, records, SCHEMA))
    assert table.partitions() == sorted({season or "" for season in seasons})
    assert content(table.read()) == records
    assert content(table.scan("filed").select("id", "filed")) == [
        (key, season or "") for key, season, _ in records
    ]


@pytest.mark.parametrize("format", ["parquet", "csv", "json"])
def test_read_table_requires_only_the_path(spark, tmp_path, format):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path))
    for records in ([("9", "old", 9)], [], [("007", ' a,"b"\r\n ', None)]):
        overwrite_table(
            create_small_table(spark, records, SCHEMA), str(tmp_path), format
        )
        assert content(read_table(spark, str(tmp_path))) == records


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
