"""Tests that streams match the full batch result regardless of arrival order, batching, failures and replays."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from seesaw.cli import main
from seesaw.defaults import LABEL
from seesaw.jobs import form_store
from seesaw.jobs.scorecard import ScorecardStore
from seesaw.sources import tables
from seesaw.sources.arrivals import read_quarantined_files
from seesaw.streaming import monitors, runner, stores
from seesaw.streaming.runner import catch_up
from seesaw.workspace import get_shared_folder
from tests.odd_feeds import write_edge_case_feeds
from tests.support import assert_same_rows, column, write_feed_file, run_sql, unreadable

STREAMS = {
    "stream_schedule_upsert": (stores.maintain_schedule, ["games"]),
    "stream_game_labels": (stores.maintain_labels, ["plays"]),
    "stream_team_form": (stores.maintain_form, ["team_games"]),
    "stream_complete_games": (
        monitors.watch_completion,
        ["plays", "box_teams", "box_players"],
    ),
    "stream_prediction_scorecard": (monitors.watch_predictions, ["prediction_log"]),
}


def stop_before_recording_progress(stream, merge, store_dir):
    def merge_then_fail(batch_df):
        merge(batch_df)
        raise OSError("power cut")

    catch_up(stream, merge_then_fail, store_dir)


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_files_match_batch_after_failure_and_replay(
    spark, tmp_path, monkeypatch, name
):
    run_stream, feeds = STREAMS[name]
    source_dir = tmp_path / "whole"
    landing_dir = tmp_path / "arrived"
    store_dir = str(tmp_path / "store")
    write_edge_case_feeds(source_dir, seed=11, games=40)
    write_feed_file(
        landing_dir,
        "game_features",
        pq.read_table(source_dir / "game_features.parquet"),
    )

    def copy_feed_files(file_slice):
        for feed in feeds:
            for file in sorted((source_dir / f"{feed}.parquet").iterdir())[file_slice]:
                write_feed_file(landing_dir, feed, pq.read_table(file))

    copy_feed_files(slice(1))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(runner, "catch_up", stop_before_recording_progress)
        run_stream(spark, str(landing_dir), store_dir)
    copy_feed_files(slice(1, None))
    scratch_paths = set(Path(get_shared_folder(spark)).iterdir())
    table = run_stream(spark, str(landing_dir), store_dir, files_per_batch=1)
    assert set(Path(get_shared_folder(spark)).iterdir()) == scratch_paths

    expected = run_sql(name, source_dir)
    assert_same_rows(table.read().select(*expected.column_names), expected)
    files = table.read().inputFiles()
    assert run_stream(spark, str(landing_dir), store_dir).read().inputFiles() == files


def make_stream_history(stream_name, game_numbers):
    """Build a stream's input rows for the given game numbers, with games spaced twenty days apart."""
    rows = []
    for number in game_numbers:
        game_key = {"game_id": f"{number:02d}"}
        timestamp = datetime(2022, 1, 1) + timedelta(20 * number)
        game_log = game_key | {
            "season": str(timestamp.year),
            "game_date": timestamp.date(),
            "fetched_at": timestamp,
            "pts": number,
        }
        rows += {
            "stream_game_labels": [
                game_key | {"seq": 1, "score_margin": "6", "fetched_at": timestamp}
            ],
            "stream_team_form": [
                game_log | {"team_id": number % 6 * 2 + side} for side in (0, 1)
            ],
            "stream_prediction_scorecard": [
                game_key
                | {
                    "model": "m",
                    "split": "test",
                    "y_pred": True,
                    "scored_at": timestamp,
                }
            ],
        }[stream_name]
    return rows


def files_unrelated_to_game_seven(files):
    """Return the files that contain neither game 7 from ``make_stream_history`` nor the totals for its date."""
    contents = {file: pq.ParquetFile(file).read().to_pydict() for file in files}
    game_keys = {"game_id": "07", "day": date(2022, 5, 21)}
    return [
        file
        for file in files
        if not any(
            value in contents[file].get(name, []) for name, value in game_keys.items()
        )
    ]


@pytest.mark.parametrize(
    ("name", "change"),
    [
        ("stream_game_labels", {"seq": 2, "score_margin": "-6"}),
        ("stream_team_form", {"pts": 99, "fetched_at": datetime(2024, 3, 1)}),
        ("stream_prediction_scorecard", {"game_id": "late"}),
    ],
)
def test_small_batch_after_backfill_reads_only_affected_partitions(
    spark, tmp_path, name, change
):
    (run_stream, (feed,)), data_dir, store_dir = (
        STREAMS[name],
        tmp_path / "data",
        tmp_path / "store",
    )
    write_feed_file(data_dir, "game_features", [{"game_id": "late", LABEL: True}])
    write_feed_file(data_dir, feed, make_stream_history(name, range(30)))
    run_stream(spark, str(data_dir), str(store_dir))

    stored_files = list(store_dir.glob("*/data-*/*/*.parquet"))
    unrelated_files = files_unrelated_to_game_seven(stored_files)
    assert len(unrelated_files) > 0.8 * len(stored_files)
    write_feed_file(data_dir, feed, [make_stream_history(name, [7])[0] | change])
    with unreadable(unrelated_files):
        table = run_stream(spark, str(data_dir), str(store_dir))
    expected = run_sql(name, data_dir)
    assert_same_rows(table.read().select(*expected.column_names), expected)


@pytest.mark.parametrize("name", STREAMS)
def test_corrupt_file_is_quarantined_and_reprocessed_after_replacement(
    spark, tmp_path, name
):
    (run_stream, feeds), data_dir, store_dir = (
        STREAMS[name],
        tmp_path / "data",
        str(tmp_path / "store"),
    )
    write_feed_file(data_dir, "game_features", [{"game_id": "1", LABEL: True}])
    game_log = {
        "team_id": 1,
        "player_id": 1,
        "season": "2023-24",
        "game_date": date(2023, 10, 30),
        "pts": 90,
    }
    row = game_log | {
        "seq": 1,
        "score_margin": "6",
        "model": "m",
        "split": "test",
        "y_pred": True,
    }
    for feed in feeds:
        for game_id in "01":
            write_feed_file(data_dir, feed, [row | {"game_id": game_id}])
    file = data_dir / f"{feeds[0]}.parquet" / "001.parquet"
    valid_table = pq.read_table(file)
    expected_with_file = run_sql(name, data_dir)
    pq.write_table(valid_table[:0], file)
    expected_without_file = run_sql(name, data_dir)

    # Simulate a corrupt Parquet file.
    file.write_bytes(b"PAR1 and no more")
    assert_same_rows(
        run_stream(spark, str(data_dir), store_dir)
        .read()
        .select(*expected_with_file.column_names),
        expected_without_file,
    )
    assert column(read_quarantined_files(spark, store_dir), "feed", "path") == feeds[:1]
    pq.write_table(valid_table, file)
    assert_same_rows(
        run_stream(spark, str(data_dir), store_dir)
        .read()
        .select(*expected_with_file.column_names),
        expected_with_file,
    )
    assert (
        expected_with_file != expected_without_file
        and read_quarantined_files(spark, store_dir).isEmpty()
    )


def test_quarantined_file_is_retried_after_corrupt_replacement_and_failed_upsert(
    spark, tmp_path, monkeypatch
):
    data_dir = tmp_path / "data"
    store_dir = str(tmp_path / "store")
    write_feed_file(data_dir, "games", [{"game_id": "01", "team_id": 1}])
    file = data_dir / "games.parquet" / "000.parquet"
    valid_bytes = file.read_bytes()
    for length in (10, 20):
        # Simulate corruption by truncating the file.
        file.write_bytes(valid_bytes[:length])
        assert (
            stores.maintain_schedule(spark, str(data_dir), store_dir).read().isEmpty()
        )
    file.write_bytes(valid_bytes)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(tables.KeyedTable, "upsert", lambda *_: 1 / 0)
        stores.maintain_schedule(spark, str(data_dir), store_dir)
    assert column(
        stores.maintain_schedule(spark, str(data_dir), store_dir).read(), "game_id"
    ) == ["01"]


def test_late_label_updates_scorecard_without_reading_totals_for_other_months(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    store_dir = tmp_path / "store"
    write_feed_file(data_dir, "game_features", [{"game_id": "06", LABEL: False}])
    write_feed_file(
        data_dir,
        "prediction_log",
        [
            row | {"y_prob": 0.7}
            for row in make_stream_history("stream_prediction_scorecard", range(12))
        ],
    )
    assert (
        sum(
            column(
                monitors.watch_predictions(spark, str(data_dir), str(store_dir)).read(),
                "judged",
                "month_start",
            )
        )
        == 1
    )

    write_feed_file(data_dir, "game_features", [{"game_id": "07", LABEL: True}])
    with unreadable(
        files_unrelated_to_game_seven(
            list(store_dir.glob("day_totals/data-*/*/*.parquet"))
        )
    ):
        monthly_table = monitors.watch_predictions(spark, str(data_dir), str(store_dir))
    assert_same_rows(
        monthly_table.read(), run_sql("stream_prediction_scorecard", data_dir)
    )
    daily_df = ScorecardStore(spark, str(store_dir)).daily()
    assert column(daily_df, "recent_accuracy", "day")[5:10] == [None, 0, 0.5, 1, None]
    assert_same_rows(daily_df, run_sql("stream_daily_scorecard", data_dir))


def test_many_micro_batches_trigger_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    for i in range(12):
        schedule_row = {
            "game_id": str(i % 5),
            "team_id": 1,
            "fetched_at": datetime(2024, 1, 1 + i * 5 % 12),
        }
        write_feed_file(tmp_path / "data", "games", [schedule_row])
    schedule = stores.maintain_schedule(
        spark, str(tmp_path / "data"), str(tmp_path / "store"), files_per_batch=1
    )
    assert len({Path(file).parent for file in schedule.read().inputFiles()}) <= 3
    assert_same_rows(
        schedule.read(), run_sql("stream_schedule_upsert", tmp_path / "data")
    )


def test_incremental_update_with_enough_buckets_preserves_most_form_files(
    spark, tmp_path
):
    def make_daily_logs(day, num_games):
        game_log = {
            "season": "2023-24",
            "game_date": datetime(2024, 3, day).date(),
            "pts": day,
        }
        return [
            game_log | {"game_id": f"{day}-{team_id // 2}", "team_id": team_id}
            for team_id in range(2 * num_games)
        ]

    data_dir = tmp_path / "data"
    store_dir = tmp_path / "store"
    write_feed_file(data_dir, "team_games", make_daily_logs(1, 400))
    main(
        [
            "stream",
            "form",
            "--data",
            str(data_dir),
            "--output",
            str(store_dir),
            "--buckets",
            "200",
        ]
    )
    files_before = set(
        form_store.FormStore(spark, f"{store_dir}/form").read().inputFiles()
    )
    write_feed_file(data_dir, "team_games", make_daily_logs(2, 50))
    form_df = stores.maintain_form(spark, str(data_dir), str(store_dir)).read()
    assert len(files_before & set(form_df.inputFiles())) > len(files_before) / 2 > 90
    expected = run_sql("stream_team_form", data_dir)
    assert_same_rows(form_df.select(*expected.column_names), expected)


def test_bucket_count_is_determined_by_initial_load_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(form_store, "ROWS_PER_BUCKET", 10)
    store = form_store.FormStore(spark, str(tmp_path))
    logs_df = spark.range(600).selectExpr("id", "id % 2 AS season")
    for batch_df in (logs_df, logs_df.limit(1)):
        store.lay_out(batch_df)
    assert logs_df.select(store.bucket_of("id")).distinct().count() == 30
