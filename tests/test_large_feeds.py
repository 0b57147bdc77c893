"""Tests that the labelling and scoring optimizations for large feeds preserve results."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, rand, when

from seesaw import workspace
from seesaw.models import training
from seesaw.models.settings import Forest
from seesaw.operators import labels, packed_plays
from tests.support import EARLY, LATE, assert_same_rows, make_feed


def make_dirty_plays(rng):
    """Generate synthetic plays in every layout, with nulls, deliberately corrupted scores, duplicates and refetches."""
    scores = [None, None, "junk", " 7 ", "3.5", *map(str, range(12))]
    margin_texts = [None, None, "junk", "TIE", "-4", "HOM 6", "AWY 7", "HOM 1"]
    layouts = [
        {},
        {"score_margin": margin_texts},
        {"home_score": scores, "away_score": scores},
        {"score_margin": ["TIE"]},
    ]
    layouts.append({"score_margin": margin_texts, "home_score": [None] * 30 + ["2"]})
    plays = [
        {
            "game_id": f"g{game_index}" if game_index != 2 else None,
            "seq": seq,
            "fetched_at": fetched_at,
            "home_abbr": "HOM",
        }
        | {
            name: rng.choice(values)
            for name, values in layouts[game_index % len(layouts)].items()
        }
        for game_index in range(25)
        for fetched_at in [EARLY, LATE][: 1 + game_index % 2]
        for seq in range(-2, rng.choice([-1, 5, 90]))
    ]
    return plays + rng.sample(plays, 100)


@pytest.mark.parametrize("chunk_rows", [10**6, 12], ids=["whole", "cut"])
def test_packing_preserves_labels_regardless_of_row_order(
    spark, monkeypatch, set_chunk_rows, chunk_rows
):
    rng = random.Random(chunk_rows)
    rows = make_dirty_plays(rng)
    plays_df = make_feed(
        spark, "plays", rows[:500] + rng.sample(rows[500:], len(rows) - 500)
    )
    expected = labels.latest_labels(plays_df).toArrow()
    set_chunk_rows(chunk_rows)
    monkeypatch.setattr(labels, "MANY_PLAYS", 0)
    monkeypatch.setattr(
        labels,
        "play_margins",
        lambda *_: pytest.fail("the plays were shuffled one by one"),
    )
    with workspace.session_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"
    ):
        assert_same_rows(labels.latest_labels(plays_df), expected, tolerance=1e-12)


def test_packs_consecutive_plays_of_same_game_into_one_row():
    score_columns = {
        name: pa.nulls(6, pa.float64()) for name in ("home", "away", "stated")
    }
    metadata_columns = {
        "game_id": ["a", "a", None, None, "b", "a"],
        "seq": [1, 2, 1, 2, None, 3],
        "layout": [0] * 6,
    }
    (packed_batch,) = packed_plays._pack_plays(
        ["game_id"], iter([pa.record_batch(metadata_columns | score_columns)])
    )
    assert packed_batch["game_id"].to_pylist() == ["a", None, "b", "a"]


def test_random_forest_bulk_scoring_matches_mllib_exactly(spark, monkeypatch, capsys):
    columns = {
        "game_id": col("id").cast("string"),
        "a": rand(1),
        "b": when(rand(2) < 0.9, col("id") % 7),
    }
    games_df = (
        spark.range(600, numPartitions=2)
        .withColumns(columns)
        .withColumn("split", lit("train"))
    )
    games_df = workspace.materialize(
        games_df.withColumn("y_true", rand(3) < col("a") ** 2)
    )
    model = training.TrainingSet.prepare(games_df, ["a", "b"]).fit(Forest(trees=7))
    assert_same_rows(
        model.score(games_df, in_bulk=True), model.score(games_df), tolerance=0
    )

    monkeypatch.setattr(training, "MANY_GAMES", 500)
    monkeypatch.setattr(
        training, "materialize", lambda df: df.explain() or workspace.materialize(df)
    )
    assert (
        training.evaluate_models([model], games_df)[0].metrics["train"]["games"] == 600
    )
    assert re.search("ArrowEvalPython", capsys.readouterr().out)
