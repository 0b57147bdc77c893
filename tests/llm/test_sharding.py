"""Test that shards contain each row exactly once, in a deterministic shuffled order. All texts are synthetic."""

import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from seesaw.llm import queries, sharding
from seesaw.llm.sharding import (
    ShardLayout,
    NumberedRows,
    assign_shards,
    read_shards,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, sorted_tuples

ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, "long " * 500_000, *map(str, range(150))]),
    *[(7, "copy")] * 80,
    (None, "no id"),
]


@pytest.mark.parametrize("rows", [1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_invertible(rows):
    layout = ShardLayout(rows, 8)
    row_numbers = np.arange(rows)
    assert (np.sort(layout.positions(row_numbers)) == row_numbers).all()
    assert (layout.numbers_at(*layout.locate(row_numbers)) == row_numbers).all()


def test_layout_supports_random_access_in_huge_table():
    layout = ShardLayout(3 * 10**12 + 1, 4096, seed=-5)
    row_numbers = np.array([0, 1, 10**12, 3 * 10**12])
    assert (layout.numbers_at(*layout.locate(row_numbers)) == row_numbers).all()
    with pytest.raises(ValueError, match="has only"):
        layout.locate(np.array([layout.rows]))


def test_positions_are_uncorrelated_across_adjacent_rows_and_seeds():
    row_numbers = np.arange(80_000)
    positions = ShardLayout(len(row_numbers), 8).positions(row_numbers)
    for other in (
        row_numbers,
        np.roll(positions, 1),
        ShardLayout(len(row_numbers), 8, seed=43).positions(row_numbers),
    ):
        assert abs(np.corrcoef(positions, other)[0, 1]) < 0.02
    assert np.bincount(positions[:8000] % 8).min() > 900


def test_edge_case_rows_are_written_in_slot_order_and_round_trip(spark, tmp_path):
    docs = make_documents(
        spark, ROWS, clashing=["row", "number", "file", "shard", "slot", "_metadata"]
    )
    docs.write.parquet(f"{tmp_path}/table")
    numbered = NumberedRows.in_file_order(spark, f"{tmp_path}/table")
    path = f"{tmp_path}/shards"
    layout = write_shards(numbered, path, shards=3, file_bytes=10_000)
    assert layout == ShardLayout.load(spark, path) == ShardLayout(len(ROWS), 3)

    actual = read_shards(spark, path).orderBy("row_number").toArrow()
    source_rows = [
        row
        for file in sorted(tmp_path.glob("table/*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    preserved_columns = ["doc_id", "text", "row", "number", "file", "_metadata"]
    assert actual.select(preserved_columns).to_pylist() == [
        {name: row[name] for name in preserved_columns} for row in source_rows
    ]
    assert np.array_equal(
        layout.locate(np.arange(len(ROWS))), [actual["shard"], actual["slot"]]
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots_per_file = [pq.ParquetFile(file).read()["slot"] for file in files]
        assert len(slots_per_file) > 1 and np.concatenate(
            slots_per_file
        ).tolist() == list(range(len(ROWS[shard::3])))
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(numbered, path, shards=3)


def test_key_order_is_independent_of_input_order_and_partitioning(spark):
    input_dfs = make_documents(spark, ROWS), make_documents(
        spark, ROWS[::-1]
    ).repartition(5)
    first, second = (
        sorted_tuples(assign_shards(NumberedRows.in_key_order(docs, "doc_id"), 4))
        for docs in input_dfs
    )
    assert first == second
    ids = [row[0] for row in sorted(first, key=lambda row: row[2])]
    assert ids == [None, *sorted(doc_id for doc_id, _ in ROWS[:-1])]


def test_empty_input_gives_empty_shards(spark, tmp_path):
    write_shards(
        NumberedRows.in_key_order(make_documents(spark, []), "doc_id"),
        f"{tmp_path}/shards",
        shards=8,
    )
    actual = read_shards(spark, f"{tmp_path}/shards")
    assert actual.count() == 0 and actual.columns == [
        "doc_id",
        "text",
        "row_number",
        "shard",
        "slot",
    ]
    assert sorted_tuples(sharding.audit_shards(spark, f"{tmp_path}/shards")) == [
        (shard, 0, 0, 0, 0) for shard in range(8)
    ]


@pytest.fixture(scope="module")
def hundred_rows(spark, tmp_path_factory):
    """Write 100 rows whose ``id`` equals their row number to three shards and return the output path."""
    base_dir = tmp_path_factory.mktemp("hundred")
    spark.range(100, numPartitions=2).write.parquet(f"{base_dir}/table")
    write_shards(
        NumberedRows.in_file_order(spark, f"{base_dir}/table"),
        f"{base_dir}/shards",
        shards=3,
    )
    return f"{base_dir}/shards"


def test_reads_rows_by_position_range_and_row_number(spark, hundred_rows):
    shuffled_ids = np.argsort(ShardLayout(100, 3).positions(np.arange(100))).tolist()
    for start, stop in ((0, 1), (31, 65), (50, 50), (98, 500)):
        range_df = sharding.read_position_range(
            spark, hundred_rows, start, stop
        ).orderBy("slot", "shard")
        assert [row["id"] for row in range_df.collect()] == shuffled_ids[start:stop]
    for row_numbers in ([], [99, 0, 41, 41, 7]):
        actual = sharding.read_rows_by_number(
            spark, hundred_rows, row_numbers
        ).collect()
        assert sorted(row["id"] for row in actual) == sorted(set(row_numbers))


def test_audit_counts_missing_duplicate_and_misplaced_rows(
    spark, tmp_path, hundred_rows
):
    assert sorted_tuples(sharding.audit_shards(spark, hundred_rows)) == [
        (0, 34, 0, 0, 0),
        (1, 33, 0, 0, 0),
        (2, 33, 0, 0, 0),
    ]
    corrupted_dir = shutil.copytree(
        hundred_rows, tmp_path / "copy", ignore=shutil.ignore_patterns("shard=0")
    )
    file = min(corrupted_dir.glob("shard=1/*.parquet"))
    for shard in (1, 2):
        shutil.copy(file, corrupted_dir / f"shard={shard}" / "extra.parquet")
    num_extra_rows = pq.read_metadata(file).num_rows
    expected = [
        (0, 34, 34, 0, 0),
        (1, 33, 0, num_extra_rows, 0),
        (2, 33, 0, 0, num_extra_rows),
    ]
    assert sorted_tuples(sharding.audit_shards(spark, str(corrupted_dir))) == expected


def test_training_shards_are_balanced_and_independent_of_file_splits(spark, sample_dir):
    actual = queries.training_shards(spark, sample_dir).collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in queries.read_documents(spark, sample_dir).collect()
    }
    assert sorted_tuples(row[:3] for row in actual) == sorted_tuples(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    shard_sizes = Counter(row["shard"] for row in actual)
    assert (
        set(shard_sizes) == set(range(8))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert {(row["shard"], row["slot"]) for row in actual} == {
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    }

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    other_session.conf.set("spark.sql.shuffle.partitions", "19")
    assert sorted_tuples(
        queries.training_shards(other_session, sample_dir)
    ) == sorted_tuples(actual)
