"""Tests that running scores for a very long synthetic game are computed across multiple tasks."""

from pyspark.sql.functions import count, spark_partition_id

from seesaw import workspace
from seesaw.operators.margins import score_margins
from tests.support import LATE, column, make_feed


def test_partition_count_scales_with_play_count(spark, set_chunk_rows, monkeypatch):
    set_chunk_rows(50)
    monkeypatch.setattr(workspace, "MOST_TASK_ROWS", 200)
    long_game = [
        {
            "game_id": "01",
            "seq": seq,
            "home_score": None if seq % 300 else str(seq),
            "fetched_at": LATE,
        }
        for seq in range(4000)
    ]
    stale_plays = [
        {"game_id": game_id, "seq": 1, "away_score": "9"} for game_id in ("01", "02")
    ]
    unscored_plays = [{"game_id": "02", "seq": 1, "fetched_at": LATE}]
    margins = score_margins(
        make_feed(
            spark, "plays", long_game + long_game[:9] + stale_plays + unscored_plays
        )
    )
    assert column(margins, "margin", "seq") == [seq // 300 * 300 for seq in range(4000)]
    partition_sizes = (
        margins.groupBy(spark_partition_id()).agg(count("margin")).collect()
    )
    assert (
        len(partition_sizes) > 12
        and max(row_count for _, row_count in partition_sizes) < 1000
    )
