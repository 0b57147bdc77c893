"""Tests that full feeds are written with one shuffle, even with large or duplicated fetches. All plays are synthetic."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from seesaw import workspace
from seesaw.jobs.archive import archive_seasons
from seesaw.jobs.compaction import compact_by_season
from seesaw.operators import fetches
from tests.support import LATE, assert_same_rows, make_feed, write_feed_file
from tests.test_physical_plans import as_if_large


@pytest.fixture
def data(tmp_path):
    game = {
        "game_id": "01",
        "team_id": 1,
        "player_id": 1,
        "season": "2022-23",
        "season_type": "Regular Season",
    }
    for feed in ("games", "team_games", "box_teams", "box_players"):
        write_feed_file(tmp_path / "data", feed, [game])
    write_feed_file(
        tmp_path / "data", "plays", [{"game_id": "01", "seq": seq} for seq in (1, 2, 2)]
    )
    return str(tmp_path / "data")


@pytest.fixture
def shuffles_of_plays(monkeypatch):
    """Record the number of shuffles between the file scan and each write of full play rows."""
    shuffle_counts = []
    original_save = DataFrameWriter.save

    def save_spy(writer, *args, **kwargs):
        if "description" in writer._df.columns:
            plan_above_scan = (
                writer._df._jdf.queryExecution()
                .executedPlan()
                .toString()
                .partition("FileScan")[0]
            )
            shuffle_counts.append(len(re.findall(r"\bExchange ", plan_above_scan)))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    return shuffle_counts


def test_compaction_shuffles_plays_once(spark, data, tmp_path, shuffles_of_plays):
    row_counts_df = compact_by_season(spark, data, str(tmp_path / "compacted"))
    assert tuple(row_counts_df.filter("feed = 'plays'").first()) == (
        "plays",
        "2022-23",
        3,
        1,
        0,
        2,
        1,
    )
    assert shuffles_of_plays == [1]


def test_large_and_heavily_duplicated_fetches_are_split_across_tasks(
    spark, set_chunk_rows, monkeypatch
):
    set_chunk_rows(100)
    monkeypatch.setattr(workspace, "MOST_TASK_ROWS", 500)
    large_fetch = [
        {"game_id": "01", "seq": seq, "fetched_at": LATE} for seq in range(3000)
    ]
    stale_fetch = [{"game_id": "01", "seq": seq} for seq in range(2500, 3500)]
    duplicated_fetch = [
        {"game_id": "02", "seq": seq} for seq in (None, None, -1, *[7] * 500)
    ]
    plays_df = make_feed(
        spark,
        "plays",
        large_fetch + large_fetch[::100] + stale_fetch + duplicated_fetch,
    )
    sizes = fetches.fetch_sizes(plays_df, "seq")
    current_df = fetches.current_rows_in_bulk(
        plays_df, "seq", fetches.latest_fetches(sizes), sizes
    )
    assert_same_rows(current_df, fetches.current_rows(plays_df, "seq"))
    assert (
        max(
            row_count
            for _, row_count in current_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        < 1000
    )


def test_nested_small_scan_partitions_restore_original_config(spark):
    original_value, inner, outer = spark.conf.get(
        workspace.SCAN_PARTITION_BYTES_SETTING
    ), *(workspace.small_scan_partitions(spark) for _ in range(2))
    with outer:
        with inner:
            pass
        assert (
            spark.conf.get(workspace.SCAN_PARTITION_BYTES_SETTING)
            == workspace.SMALL_SCAN_PARTITION_BYTES
        )
    assert spark.conf.get(workspace.SCAN_PARTITION_BYTES_SETTING) == original_value


def test_archive_shuffles_plays_once(spark, data, tmp_path, shuffles_of_plays):
    with as_if_large(spark):
        archive = archive_seasons(spark, data, str(tmp_path / "archive"), ["2022-23"])
    assert archive.summary.read().first()["play_rows"] == 2
    assert shuffles_of_plays == [1]
