"""Tests for collection job outputs, failure recovery and reruns."""

import json
from datetime import date
from pathlib import Path

import pytest

from seesaw.cli import main
from seesaw.defaults import LABEL
from seesaw.jobs import archive, daily, exports, stores
from seesaw.sources.tables import CommitLog, Table, read_table
from tests.support import EARLY, LATE, column, make_feed, write_feed_file

TODAY = date(2024, 3, 15)
YESTERDAY = date(2024, 3, 14)


def make_game_row(game_id, game_date, season="2023-24", **overrides):
    return {
        "game_id": game_id,
        "team_id": 1,
        "season": season,
        "season_type": "Regular Season",
        "game_date": game_date,
        **overrides,
    }


def make_lead_swing_plays(game_id, lead, **overrides):
    margins = (str(lead), str(-lead))
    return [
        {"game_id": game_id, "seq": seq, "score_margin": margin, **overrides}
        for seq, margin in enumerate(margins)
    ]


def write_files(base_dir, files):
    for relative_path, content in files.items():
        (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / relative_path).write_bytes(content.encode())
    return str(base_dir)


@pytest.fixture
def data(tmp_path):
    """Write feeds where games 01, 02 and 05 are complete, 03 has no player box score and 04 has no plays."""
    data_dir = tmp_path / "data"
    game_dates = {"01": YESTERDAY, "02": TODAY, "03": YESTERDAY, "04": YESTERDAY}
    write_feed_file(
        data_dir,
        "games",
        [
            *(make_game_row(*game) for game in game_dates.items()),
            make_game_row("05", date(2023, 1, 5), "2022-23"),
        ],
    )
    write_feed_file(
        data_dir,
        "plays",
        [
            play
            for game_id in ("01", "01", "02", "03", "05")
            for play in make_lead_swing_plays(game_id, 6)
        ],
    )
    write_feed_file(
        data_dir,
        "box_teams",
        [
            {"game_id": game_id, "team_id": 1}
            for game_id in ("01", "02", "03", "04", "05")
        ],
    )
    write_feed_file(
        data_dir,
        "box_players",
        [
            {"game_id": game_id, "team_id": 1, "player_id": 7}
            for game_id in ("01", "02", "04", "05")
        ],
    )
    return data_dir


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_archive_continues_after_failure_and_retries_only_failed_season(
    spark, data, output, monkeypatch
):
    replace_partitions = Table.replace_partitions

    def fail_one_season(table, rows, partitions=()):
        if table.path.endswith("plays") and "2022-23" in partitions:
            raise OSError("disk full")
        replace_partitions(table, rows, partitions)

    with monkeypatch.context() as patch, pytest.raises(ExceptionGroup):
        patch.setattr(Table, "replace_partitions", fail_one_season)
        archive.archive_seasons(spark, str(data), output, ["2022-23", "2023-24"])
    season_archive = archive.Archive(spark, output)
    (summary_path,) = Path(output).glob("summary/*/part=2023-24/*.json")
    expected_counts = dict(zip(archive.SUMMARY_COUNTS, (4, 3, 2, 6, 2, 2), strict=True))
    assert json.loads(summary_path.read_text()) == {
        "season": "2023-24",
        **expected_counts,
        "failed_games": ["04"],
    }
    committed_files = season_archive.table("plays").read(["2023-24"]).inputFiles()

    main(
        [
            "archive",
            "--data",
            str(data),
            "--output",
            output,
            "--seasons",
            "2022-23",
            "2023-24",
        ]
    )
    assert season_archive.summary.partitions() == ["2022-23", "2023-24"]
    assert (
        season_archive.table("plays").read(["2023-24"]).inputFiles() == committed_files
    )
    assert column(season_archive.table("games").read(), "game_id") == [
        "01",
        "02",
        "03",
        "04",
        "05",
    ]
    assert column(season_archive.table("box_teams").read(), "game_id") == [
        "01",
        "02",
        "05",
    ]

    write_feed_file(data, "plays", make_lead_swing_plays("04", 1))
    archive.archive_seasons(spark, str(data), output, ["2023-24"], redo=True)
    assert column(season_archive.summary.read(), "play_rows", "season") == [2, 8]


def test_daily_update_upserts_by_game_and_recovers_from_failure(
    spark, data, output, monkeypatch
):
    assert daily.run_daily_update(
        spark, str(data), output, TODAY
    ) == daily.UpdateSummary(3, 0, 3, 1)

    write_feed_file(data, "games", [make_game_row("01", TODAY, fetched_at=LATE)])
    write_feed_file(data, "plays", make_lead_swing_plays("01", 2, fetched_at=LATE))
    replace_keys = Table.replace_keys

    def fail_on_box_teams(table, *args):
        if table.path.endswith("box_teams"):
            raise OSError("disk full")
        replace_keys(table, *args)

    command = [
        "daily-update",
        "--data",
        str(data),
        "--output",
        output,
        "--as-of",
        "2024-03-15",
        "--include-today",
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Table, "replace_keys", fail_on_box_teams)
        main(command)
    main(command)
    daily.run_daily_update(spark, str(data), output, date(2023, 1, 6))

    assert column(daily.daily_table(spark, output, "labels").read(), LABEL) == [
        False,
        True,
        True,
    ]
    for name, expected_count in (
        ("labels", 3),
        ("plays", 6),
        ("box_teams", 3),
        ("box_players", 3),
    ):
        table = daily.daily_table(spark, output, name)
        assert (table.partitions(), table.read().count()) == (
            ["2023-01-05", "2024-03-15"],
            expected_count,
        )


def test_daily_update_without_games_writes_nothing(spark, data, output):
    assert daily.run_daily_update(
        spark, str(data), output, date(2024, 7, 1)
    ) == daily.UpdateSummary(0, 0, 0, 0)
    assert not Path(output).exists()


def test_trial_collects_plays_for_first_n_games(spark, data, output):
    main(
        [
            "trial",
            "--data",
            str(data),
            "--output",
            output,
            "--season",
            "2023-24",
            "--games",
            "2",
        ]
    )
    assert read_table(spark, f"{output}/games").count() == 4
    assert column(read_table(spark, f"{output}/plays"), "game_id") == [
        "01",
        "01",
        "02",
        "02",
    ]


def test_reexport_overwrites_only_requested_season(spark, data, output):
    main(["export", "games", "--data", str(data), "--output", output])
    write_feed_file(
        data,
        "games",
        [make_game_row("06", TODAY), make_game_row("07", None, "2022-23")],
    )
    assert column(
        exports.export_game_lists(spark, str(data), output, ["2022-23"]), "game_id"
    ) == ["05", "07"]
    assert column(read_table(spark, output), "game_id") == [
        "01",
        "02",
        "03",
        "04",
        "05",
        "07",
    ]


def test_stale_fetch_does_not_overwrite_stored_label(spark, output):
    store = stores.label_store(spark, output)
    for plays in (
        make_lead_swing_plays("01", 6, fetched_at=LATE),
        make_lead_swing_plays("01", 1, fetched_at=EARLY)
        + make_lead_swing_plays("02", 1),
    ):
        stores.merge_labels(store, make_feed(spark, "plays", plays))
    assert column(store.read(), LABEL) == [True, False]


def test_ingests_and_labels_landing_files(spark, tmp_path, output):
    # The truncated line is synthetic test data.
    files = {
        "2023-24/play_by_play/001.csv": 'SCORE,VISITORSCORE\n4,0\n4,"8\n4,9\n',
        "incremental/2024-03-15/play_by_play/002.csv": "SCOREMARGIN\r\nTIE\r\n-3\r\n",
        "2023-24/games_2023-24.csv": "GAME_ID\n001\n",
    }
    landing_dir = write_files(tmp_path / "landing", files)

    main(["ingest-files", "--files", landing_dir, "--output", f"{output}/lines"])
    assert read_table(spark, f"{output}/lines", ["accepted"]).count() == 4
    (rejected_row,) = (
        read_table(spark, f"{output}/lines", ["quarantine"])
        .select("path", "seq", "line")
        .collect()
    )
    assert tuple(rejected_row) == ("2023-24/play_by_play/001.csv", 2, '4,"8')

    main(
        ["label-files", "--files", landing_dir, "--output", output, "--threshold", "4"]
    )
    assert column(read_table(spark, f"{output}/labels"), LABEL) == [True, False]
    assert column(
        read_table(spark, f"{output}/labels", ["incremental"]), "game_id"
    ) == ["002"]
    assert (
        CommitLog(spark, f"{output}/statistics").latest()[1]["both_teams_led_pct"]
        == 0.5
    )


def test_daily_update_reads_feeds_imported_from_landing_files(spark, tmp_path, output):
    files = {
        "2023-24/games_2023-24.csv": "TEAM_ID,GAME_ID,GAME_DATE,MATCHUP\n1,001,2024-03-14,awy @ hom\nx,002,,\n",
        "2023-24/play_by_play/001.csv": "PERIOD,SCOREMARGIN\n1,TIE\n1,HOM 6\n2,AWY 7\n",
        "2023-24/boxscores/001_team.csv": "GAME_ID,TEAM_ID,PTS\n1,1,99\n",
        "2023-24/boxscores/001_players.csv": "TEAM_ID,PLAYER_ID,PTS\n1,7,12.0\n1,8,\n",
    }
    landing_dir = write_files(tmp_path / "landing", files)
    feeds_dir = str(tmp_path / "feeds")
    for _ in range(2):
        main(["import", "--files", landing_dir, "--output", feeds_dir])
    assert {
        row["line"]
        for row in spark.read.parquet(f"{feeds_dir}/rejected_lines.parquet").collect()
    } == {"x,002,,"}
    assert daily.run_daily_update(spark, feeds_dir, output, TODAY).games_stored == 1
    assert column(read_table(spark, f"{output}/labels"), LABEL) == [True]
    assert column(read_table(spark, f"{output}/box_players"), "pts", "player_id") == [
        12,
        None,
    ]

    main(["label-files", "--files", landing_dir, "--output", f"{output}/files"])
    assert column(read_table(spark, f"{output}/files/labels"), LABEL) == [True]


def test_import_tables_loads_requested_season_types(spark, tmp_path, output):
    # The malformed lines are synthetic test data.
    files = {
        "2023-24/games_2023-24_1.csv": "GAME_ID,SEASON_TYPE,GAME_DATE\n001,Playoffs,2024-05-01\n002,Pre Season,\n,x,\n",
        "2023-24/games_2023-24_2.csv": "MATCHUP,GAME_DATE,SEASON_TYPE,GAME_ID\n hom vs. awy,2024-05-02,Playoffs,001\n",
        "2023-24/play_by_play/001.csv": "SCOREMARGIN\nTIE\nHOM 6\nAWY 7\n",
        "incremental/2024-05-03/play_by_play/001.csv": 'SCOREMARGIN\nTIE\n"HOM\n1,2\n',
        "2023-24/boxscores/001_team.csv": "GAME_ID,PTS\n001,90\n",
        "incremental/2024-05-03/boxscores/001_team.csv": "GAME_ID,PTS\n001,91.0\n",
        "2023-24/boxscores/002_team.csv": "GAME_ID,PTS\n002,80\n",
        "2023-24/boxscores/009_players.csv": "GAME_ID,PTS\n009,8\n",
    }
    landing_dir = write_files(tmp_path / "landing", files)
    for _ in range(2):
        main(
            [
                "import-tables",
                "--files",
                landing_dir,
                "--output",
                output,
                "--season-types",
                "Playoffs",
            ]
        )

    def read_sorted_rows(table_name, *columns):
        return sorted(
            map(
                tuple,
                read_table(spark, f"{output}/{table_name}").select(*columns).collect(),
            )
        )

    assert read_sorted_rows("games", "season", "game_date", "home_abbr") == [
        ("2023-24", date(2024, 5, 2), "HOM")
    ]
    assert read_sorted_rows("labels", "game_id", LABEL, "away_max_lead") == [
        ("001", True, 7)
    ]
    assert (
        read_sorted_rows("box_teams", "game_id", "pts") == [("001", 91)]
        and read_sorted_rows("box_players", "pts") == []
    )
    assert read_sorted_rows("quarantine", "line") == [('"HOM',), (",x,",), ("1,2",)]
    assert read_sorted_rows("unlisted_files", "game_id") == [("009",)]


def test_playoff_games_can_be_archived_exported_and_updated(spark, data, output):
    write_feed_file(
        data,
        "games",
        [make_game_row("01", YESTERDAY, season_type="Playoffs", fetched_at=LATE)],
    )
    commands = {
        "archive/games": ["archive"],
        "trial/games": ["trial", "--season", "2023-24"],
        "export": ["export", "games"],
        "daily-update/labels": ["daily-update", "--as-of", "2024-03-15"],
    }
    for table, command in commands.items():
        main(
            [
                *command,
                "--data",
                str(data),
                "--output",
                f"{output}/{command[0]}",
                "--season-type",
                "Playoffs",
            ]
        )
        assert column(read_table(spark, f"{output}/{table}"), "game_id") == ["01"]
