"""Tests for ingesting late-arriving files and quarantining corrupt ones. All corruption is synthetic."""

import os
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seesaw.cli import main
from seesaw.defaults import LABEL
from seesaw.jobs import archive, daily
from seesaw.jobs.feature_store import FeatureStore, run_backfill
from seesaw.jobs.form_store import FormStore
from seesaw.sources.arrivals import (
    TrackedFeed,
    read_quarantined_files,
    run_with_quarantine,
    track_feeds,
)
from tests.odd_feeds import write_edge_case_feeds
from tests.support import (
    EARLY,
    LATE,
    assert_same_rows,
    column,
    write_feed_file,
    run_sql,
)

FEEDS = ("games", "team_games", "plays")


def make_team_rows(game_id, day, home, away, **overrides):
    game_fields = {
        "game_id": game_id,
        "season": "2023-24",
        "season_type": "Regular Season",
        "game_date": date(2023, 10, day),
    }
    return [
        game_fields | overrides | {"team_id": team_id, "matchup": matchup}
        for team_id, matchup in ((home, "H vs. A"), (away, "A @ H"))
    ]


def make_plays(game_id, *margins, first=0, **overrides):
    return [
        {"game_id": game_id, "seq": seq, "score_margin": str(margin), **overrides}
        for seq, margin in enumerate(margins, first)
    ]


def corrupt_parquet_page(file):
    """Zero out the margin column chunk of the second row group, leaving the footer intact."""
    chunk = pq.read_metadata(file).row_group(1).column(7)
    start = chunk.dictionary_page_offset
    content = bytearray(file.read_bytes())
    content[start : start + chunk.total_compressed_size] = bytes(
        chunk.total_compressed_size
    )
    file.write_bytes(content)


def names(df):
    return [Path(path).name for path in column(df, "path", "path")]


def test_late_arriving_rows_refresh_only_affected_teams(spark, tmp_path, monkeypatch):
    data_dir = tmp_path / "data"
    store = FeatureStore(spark, str(tmp_path / "store"))
    write_feed_file(
        data_dir,
        "games",
        make_team_rows("01", 10, 1, 2)
        + make_team_rows("02", 11, 3, 4)
        + make_team_rows("03", 16, 1, 3),
    )
    write_feed_file(
        data_dir, "team_games", make_team_rows("02", 11, 3, 4, pts=100, fetched_at=LATE)
    )
    write_feed_file(data_dir, "plays", make_plays("02", 0, 6, fetched_at=LATE))
    assert run_backfill(spark, str(data_dir), store.folder) == dict.fromkeys(FEEDS, 1)
    assert column(store.labelled_matchups(), "competitive_balance") == [None] * 3

    # An older download arrives late with a new game log, a stale fetch of plays, and the rest of the latest fetch.
    write_feed_file(
        data_dir,
        "team_games",
        make_team_rows("01", 10, 1, 2, pts=120, fetched_at=datetime(2023, 10, 11)),
    )
    write_feed_file(
        data_dir,
        "plays",
        make_plays("02", 1, fetched_at=EARLY)
        + make_plays("02", -7, first=2, fetched_at=LATE)
        + make_plays("01", 0),
    )
    refreshed_teams = []
    original_refresh = FormStore.refresh

    def refresh_spy(*args):
        affected_df = original_refresh(*args)
        refreshed_teams.append(column(affected_df, "team_id", "team_id"))
        return affected_df

    monkeypatch.setattr(FormStore, "refresh", refresh_spy)
    main(["backfill", "--data", str(data_dir), "--output", store.folder])
    assert column(store.labelled_matchups(), "competitive_balance") == [None, None, 20]
    assert column(store.labelled_matchups(), LABEL) == [False, True, None]

    write_feed_file(
        data_dir, "team_games", pq.read_table(data_dir / "team_games.parquet")
    )
    assert run_backfill(spark, str(data_dir), store.folder) == {
        "games": 0,
        "team_games": 1,
        "plays": 0,
    }
    assert refreshed_teams == [[1, 2]]
    paths_before = set(Path(store.folder).rglob("*"))
    assert run_backfill(spark, str(data_dir), store.folder) == dict.fromkeys(FEEDS, 0)
    assert set(Path(store.folder).rglob("*")) == paths_before
    merged_files_df = TrackedFeed(
        spark, str(data_dir), "team_games", store.folder
    ).merged.read()
    assert names(merged_files_df) == ["000.parquet", "001.parquet", "002.parquet"]


def test_out_of_order_import_updates_feature_store(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    store = FeatureStore(spark, str(tmp_path / "store"))
    write_feed_file(
        Path(data_dir), "team_games", make_team_rows("01", 10, 1, 2, pts=100)
    )
    downloads = {
        LATE: {"02": "2023-10-20"},
        EARLY: {"02": "2023-10-05", "03": "2023-10-12"},
    }
    for modified_at, game_dates in downloads.items():
        download_dir = tmp_path / f"{modified_at:%B}"
        (download_dir / "2023-24" / "play_by_play").mkdir(parents=True)
        lines = [
            f"{game_id},{day},{team_fields}"
            for game_id, day in game_dates.items()
            for team_fields in ("1,H vs. A", "2,A @ H")
        ]
        files = {
            f"play_by_play/{game_id}.csv": f"SCOREMARGIN\n{modified_at.month}\n-9\n"
            for game_id in game_dates
        }
        files["games_2023-24.csv"] = "\n".join(
            ["GAME_ID,GAME_DATE,TEAM_ID,MATCHUP", *lines]
        )
        for name, text in files.items():
            (download_dir / "2023-24" / name).write_text(text)
            os.utime(download_dir / "2023-24" / name, (modified_at.timestamp(),) * 2)
        main(["import", "--files", str(download_dir), "--output", data_dir])
        main(["backfill", "--data", data_dir, "--output", store.folder])
    assert column(store.labelled_matchups(), "game_date") == [
        date(2023, 10, 20),
        date(2023, 10, 12),
    ]
    assert column(store.labelled_matchups(), LABEL) == [False, True]
    assert_same_rows(store.matchups(), run_sql("matchup_features", data_dir))


def test_incremental_backfill_matches_full_rebuild_after_failure_and_corrupt_file(
    spark, tmp_path, monkeypatch
):
    full_dir = tmp_path / "whole"
    landing_dir = tmp_path / "arrived"
    store = FeatureStore(spark, str(tmp_path / "store"))
    write_edge_case_feeds(full_dir, seed=5, games=60)

    def land_batch(file_slice):
        for feed in FEEDS:
            for file in sorted((full_dir / f"{feed}.parquet").iterdir())[file_slice]:
                write_feed_file(landing_dir, feed, pq.read_table(file))

    land_batch(slice(1))
    run_backfill(spark, str(landing_dir), store.folder)
    land_batch(slice(1, None))
    (landing_dir / "team_games.parquet" / "cut off.parquet").write_bytes(
        b"PAR1 and no more"
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FeatureStore, "_store_matchups", lambda *_: 1 / 0)
        patch.setattr(TrackedFeed, "record", lambda *_: 1 / 0)
        run_backfill(spark, str(landing_dir), store.folder)
    run_backfill(spark, str(landing_dir), store.folder)

    assert names(read_quarantined_files(spark, store.folder)) == ["cut%20off.parquet"]
    assert_same_rows(store.matchups(), run_sql("matchup_features", full_dir))
    assert_same_rows(
        store.labels.read().drop("fetched_at"), run_sql("game_labels", full_dir)
    )
    expected_form = run_sql("build_team_form", full_dir)
    assert_same_rows(
        store.form.read().select(expected_form.column_names), expected_form
    )


def test_quarantines_files_with_corrupt_footer_or_page_but_not_empty_files(
    spark, tmp_path
):
    feed_dir = tmp_path / "plays.parquet"
    for rows in (
        make_plays("01", 1, 2),
        [],
        make_plays("02", 3),
        make_plays("03", *range(20)),
    ):
        write_feed_file(tmp_path, "plays", rows)
    pq.write_table(
        pq.read_table(feed_dir / "003.parquet"),
        feed_dir / "003.parquet",
        row_group_size=10,
    )
    corrupt_parquet_page(feed_dir / "003.parquet")
    (feed_dir / "002.parquet").write_bytes((feed_dir / "002.parquet").read_bytes()[:-9])

    feeds = track_feeds(spark, str(tmp_path), ["plays"], f"{tmp_path}/job")
    assert run_with_quarantine(
        feeds, lambda: column(feeds["plays"].read(), "score_margin", "seq")
    ) == ["1", "2"]
    quarantined_df = read_quarantined_files(spark, f"{tmp_path}/job")
    assert names(quarantined_df) == ["002.parquet", "003.parquet"] and all(
        column(quarantined_df, "reason", "path")
    )
    assert len(list(feed_dir.iterdir())) == 4
    with pytest.raises(ZeroDivisionError):
        run_with_quarantine(feeds, lambda: 1 / 0)


def test_archive_skips_corrupt_file_and_ingests_its_replacement(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "archive")
    write_feed_file(
        data_dir,
        "games",
        make_team_rows("01", 10, 1, 2) + make_team_rows("02", 11, 3, 4),
    )
    for feed, rows in (
        ("plays", make_plays("01", 1)),
        ("plays", make_plays("02", 2)),
        ("box_teams", []),
        ("box_players", []),
    ):
        write_feed_file(data_dir, feed, rows)
    file = data_dir / "plays.parquet" / "001.parquet"
    original_bytes = file.read_bytes()
    file.write_bytes(original_bytes[: len(original_bytes) // 2])

    season_archive = archive.archive_seasons(
        spark, str(data_dir), output_dir, ["2023-24"]
    )
    assert column(season_archive.summary.read(), "failed_games", "season") == [["02"]]
    assert names(read_quarantined_files(spark, output_dir)) == ["001.parquet"]
    archived_files = season_archive.table("plays").read().inputFiles()
    assert (
        archive.archive_seasons(spark, str(data_dir), output_dir, ["2023-24"])
        .table("plays")
        .read()
        .inputFiles()
        == archived_files
    )

    file.write_bytes(original_bytes)
    archive.archive_seasons(spark, str(data_dir), output_dir, ["2023-24"])
    assert (
        column(season_archive.table("plays").read(), "game_id") == ["01", "02"]
        and read_quarantined_files(spark, output_dir).isEmpty()
    )


def test_daily_update_skips_corrupt_file(spark, tmp_path):
    write_feed_file(tmp_path, "games", make_team_rows("01", 10, 1, 2))
    write_feed_file(tmp_path, "plays", make_plays("01", 1))
    for feed in ("box_teams", "box_players"):
        write_feed_file(
            tmp_path, feed, [{"game_id": "01", "team_id": 1, "player_id": 7}]
        )
    (tmp_path / "games.parquet" / "error page.parquet").write_text(
        "<html>Too many requests</html>"
    )
    assert (
        daily.run_daily_update(
            spark, str(tmp_path), f"{tmp_path}/store", date(2023, 10, 11)
        ).games_stored
        == 1
    )
    assert column(
        read_quarantined_files(spark, f"{tmp_path}/store"), "feed", "path"
    ) == ["games"]
