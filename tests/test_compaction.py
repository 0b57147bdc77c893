"""Tests for compacting feeds by season: deduplication, incremental updates and partition pruning."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seesaw.cli import main
from seesaw.jobs.compaction import compact_by_season, get_row_counts
from seesaw.operators.fetches import current_rows, latest_per_key
from seesaw.plans import collection
from seesaw.sources.arrivals import read_quarantined_files
from seesaw.sources.feeds import read_feed
from seesaw.sources.filed_feeds import COMPACTED_FEEDS, CompactedFeed
from seesaw.sources.schemas import GAME_DETAIL_KEYS
from seesaw.sources.tables import Table
from tests.odd_feeds import write_edge_case_feeds
from tests.support import assert_same_rows, column, write_feed_file, run_sql, unreadable


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Write edge-case feeds and compact them in two batches, adding a synthetic corrupt file to the second."""
    full_dir, landing_dir, output_dir = (
        tmp_path_factory.mktemp(name) for name in ("whole", "arrived", "compacted")
    )
    write_edge_case_feeds(full_dir, seed=7, games=120)
    for file_slice in (slice(1), slice(1, None)):
        for feed in COMPACTED_FEEDS:
            for file in sorted((full_dir / f"{feed}.parquet").iterdir())[file_slice]:
                write_feed_file(landing_dir, feed, pq.read_table(file))
        if file_slice.start:
            (landing_dir / "box_teams.parquet" / "broken.parquet").write_bytes(
                b"no table"
            )
        main(["compact-feeds", "--data", str(landing_dir), "--output", str(output_dir)])
    return str(full_dir), str(landing_dir), str(output_dir)


def test_stores_each_current_row_once_and_reconciles_row_counts(spark, folders):
    full_dir, _, output_dir = folders
    assert_same_rows(
        get_row_counts(spark, output_dir), run_sql("compact_feeds", full_dir)
    )
    assert column(read_quarantined_files(spark, output_dir), "feed", "path") == [
        "box_teams"
    ]
    for feed in COMPACTED_FEEDS:
        raw_df, compacted_df = (
            read_feed(spark, folder, feed) for folder in (full_dir, output_dir)
        )
        current_df = (
            current_rows(raw_df, GAME_DETAIL_KEYS[feed])
            if feed in GAME_DETAIL_KEYS
            else latest_per_key(raw_df)
        )
        assert sorted(map(repr, compacted_df.collect())) == sorted(
            map(repr, current_df.collect())
        )


def test_rerun_without_new_files_writes_nothing(spark, folders):
    _, landing_dir, output_dir = folders
    paths_before = set(Path(output_dir).rglob("*"))
    compact_by_season(spark, landing_dir, output_dir)
    assert set(Path(output_dir).rglob("*")) == paths_before


def test_single_season_read_uses_partition_pruning(spark, folders, capsys):
    full_dir, _, output_dir = folders
    game_logs_df = collection.scan_team_games(spark, output_dir)
    game_logs_df.explain("formatted")
    (partition_filters,) = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PartitionFilters")
    ]
    assert "2023-24" in partition_filters
    with unreadable(
        file
        for file in Path(output_dir).rglob("*.parquet")
        if file.parent.name != "part=2023-24"
    ):
        assert_same_rows(game_logs_df, run_sql("scan_team_games", full_dir))


def test_season_correction_moves_entire_game_to_new_partition_after_failed_run(
    spark, tmp_path, monkeypatch
):
    def write_game_season(season, fetch_day):
        write_feed_file(
            data_dir,
            "games",
            [
                {
                    "game_id": "01",
                    "team_id": 1,
                    "season": season,
                    "fetched_at": datetime(2024, 1, fetch_day),
                }
            ],
        )

    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "compacted")
    write_feed_file(
        data_dir, "games", [{"game_id": "01", "team_id": 2, "season": "2020-21"}]
    )
    write_feed_file(
        data_dir, "games", [{"game_id": "02", "team_id": 1, "season": "2018-19"}]
    )
    write_feed_file(
        data_dir,
        "plays",
        [{"game_id": game_id, "seq": 1} for game_id in ("01", "02", "03")],
    )
    for feed in ("team_games", "box_teams", "box_players"):
        write_feed_file(data_dir, feed, [])
    write_game_season("2020-21", 1)
    compact_by_season(spark, str(data_dir), output_dir)
    plays_table = CompactedFeed(spark, output_dir, "plays").rows
    unaffected_files = plays_table.read(["2018-19", "unknown"]).inputFiles()

    original_replace_keys = Table.replace_keys

    def fail_on_index_write(table, *args):
        if table.path.endswith("plays/index"):
            raise OSError("disk full")
        original_replace_keys(table, *args)

    write_game_season("2021-22", 2)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Table, "replace_keys", fail_on_index_write)
        compact_by_season(spark, str(data_dir), output_dir)
    write_game_season("2022-23", 3)
    assert_same_rows(
        compact_by_season(spark, str(data_dir), output_dir),
        run_sql("compact_feeds", data_dir),
    )
    assert (
        plays_table.partitions() == ["2018-19", "2022-23", "unknown"]
        and len(plays_table.read().inputFiles()) == 3
    )
    assert sorted(plays_table.read(["2018-19", "unknown"]).inputFiles()) == sorted(
        unaffected_files
    )
    # The other team's row still has the old season, but the game must no longer appear in that season.
    assert read_feed(spark, output_dir, "games", ["2020-21"]).isEmpty()
