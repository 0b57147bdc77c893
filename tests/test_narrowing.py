"""Tests that jobs on a subset of games avoid scanning or shuffling the other games. All data is synthetic."""

from datetime import date

import pytest

from seesaw.jobs.feature_store import FeatureStore
from seesaw.operators import schedule
from seesaw.sources.feeds import read_feed
from tests.support import EARLY, LATE, assert_same_rows, make_feed, write_feed_file
from tests.test_physical_plans import as_if_large


def test_plays_of_other_games_are_filtered_before_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(schedule, "MAX_PUSHED_IDS", 0)
    monkeypatch.setattr(schedule, "SIEVE_WORDS", 2)
    rows = [
        {"game_id": f"{game_id:03d}", "seq": 1, "fetched_at": ts}
        for game_id in range(300)
        for ts in (EARLY, LATE)
    ]
    write_feed_file(tmp_path, "plays", rows)
    plays = read_feed(spark, str(tmp_path), "plays")
    games = make_feed(spark, "games", rows[::20])
    with as_if_large(spark):
        filtered_df = schedule.narrowed(plays, games)
        filtered_df.explain()
        assert_same_rows(filtered_df, plays.join(games, "game_id", "left_semi"))
    plan_above_scan = capsys.readouterr().out.partition("FileScan")[0]
    assert (
        "BroadcastHashJoin"
        in plan_above_scan.rpartition("Exchange hashpartitioning")[2]
    )


def test_catch_up_compares_full_feeds_with_merged_rows_without_game_filter(
    spark, tmp_path, monkeypatch
):
    data_dir = tmp_path / "data"
    store = FeatureStore(spark, str(tmp_path / "store"))
    feed_counts = {"games": 1, "team_games": 1}
    for feed in feed_counts:
        write_feed_file(
            data_dir,
            feed,
            [
                {
                    "game_id": "01",
                    "team_id": 1,
                    "season": "2023-24",
                    "game_date": date(2023, 11, 1),
                }
            ]
            * 2,
        )
    store.merge(*(read_feed(spark, str(data_dir), feed) for feed in feed_counts))
    monkeypatch.setattr(
        schedule,
        "narrowed",
        lambda *_: pytest.fail("the record was searched for every game"),
    )
    assert store.catch_up(str(data_dir)) == feed_counts
    assert store.form.read().count() == 1


def test_late_arriving_plays_are_matched_to_their_fetch_by_fetch_date(
    spark, tmp_path, monkeypatch
):
    data_dir = tmp_path / "data"
    store = FeatureStore(spark, str(tmp_path / "store"))
    fetch = {"game_id": "01", "fetched_at": EARLY.replace(hour=23, minute=59)}
    write_feed_file(data_dir, "plays", [fetch | {"seq": 1, "home_score": "6"}])
    store.catch_up_labels(str(data_dir))
    write_feed_file(data_dir, "plays", [fetch | {"seq": 2, "away_score": "13"}])
    monkeypatch.setattr(
        schedule,
        "narrowed",
        lambda *_: pytest.fail("all plays were searched for the games"),
    )
    store.catch_up_labels(str(data_dir))
    assert store.labels.read().select("home_max_lead", "away_max_lead").collect() == [
        (6, 7)
    ]
