"""Split labelled games chronologically into train, validation and test sets, or randomly into stratified folds."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from seesaw.defaults import FOLDS, LABEL, SEED, SPLIT_RATIOS
from seesaw.operators.sequences import Sequences, position
from seesaw.workspace import materialize

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
SHARE_TOLERANCE = 0.01

_NULL_DATE_SORT_KEY = 2**31 - 1


def deduplicate_games(df: DataFrame) -> DataFrame:
    """Deduplicate a game-level table on ``game_id``."""
    return df.dropDuplicates(["game_id"])


def validate_shares(ratios: Sequence[float]) -> None:
    """Raise ``ValueError`` unless there are exactly three non-negative ratios that sum to 1."""
    if (
        len(ratios) != 3
        or min(ratios) < 0
        or not abs(sum(ratios) - 1) < SHARE_TOLERANCE
    ):
        raise ValueError(
            f"the train, validation and test shares must sum to 1, unlike {tuple(ratios)}"
        )


def split_by_time(
    df: DataFrame,
    ratios: Sequence[float] = SPLIT_RATIOS,
    label_col: str = LABEL,
    date_col: str = "game_date",
) -> DataFrame:
    """Return the deduplicated labelled games with their label as ``y_true`` and a chronological ``split``.

    Games are ordered by date (nulls last), then by id. Train and validation sizes are rounded down, and the test split
    gets the remainder. Only the two boundary games are looked up, which avoids a global sort. The table is
    materialized once because fitting reads it several times.
    """
    validate_shares(ratios)
    labelled_df = df.filter(col(label_col).isNotNull()).withColumn(
        "y_true", col(label_col).cast("boolean")
    )
    games = materialize(deduplicate_games(labelled_df))
    day = _day(date_col).alias("day")
    boundaries = _find_split_boundaries(games.select(day, "game_id"), ratios)
    in_train, before_test = (
        lit(True) if boundary is None else struct(day, "game_id") < boundary
        for boundary in boundaries
    )
    return games.withColumn(
        "split", when(in_train, TRAIN).when(before_test, VALIDATION).otherwise(TEST)
    )


def _day(date_col: str) -> Column:
    return coalesce(unix_date(col(date_col).cast("date")), lit(_NULL_DATE_SORT_KEY))


def _find_split_boundaries(
    games: DataFrame, ratios: Sequence[float]
) -> list[Column | None]:
    """Return the day and id of the first validation game and the first test game; None if past the last game.

    Daily game counts, which are small enough to collect, locate the boundary days. Only those days' games are ranked.
    """
    counts_by_day = dict(sorted(games.groupBy("day").count().collect()))
    days = list(counts_by_day)
    offsets = [0, *accumulate(counts_by_day.values())]
    train_size, validation_size = (int(offsets[-1] * ratio) for ratio in ratios[:2])

    def locate_rank(rank: int) -> tuple[int | None, int]:
        index = bisect_right(offsets, rank) - 1
        return days[index] if index < len(days) else None, rank - offsets[index] + 1

    boundary_keys = [locate_rank(train_size), locate_rank(train_size + validation_size)]
    boundary_days, row_numbers = zip(*boundary_keys, strict=True)
    candidates_df = games.filter(col("day").isin(*boundary_days))
    day_sequences = Sequences.of(
        candidates_df,
        ["day"],
        ["game_id"],
        size=sum(counts_by_day.get(day, 0) for day in boundary_days),
    )
    ranked_df = day_sequences.accumulate(candidates_df, number=position()).filter(
        col("number").isin(*row_numbers)
    )
    boundaries = {
        (day, row_number): struct(lit(day), lit(game_id))
        for day, game_id, row_number in ranked_df.collect()
    }
    return [
        boundaries[key].cast(games.schema) if key in boundaries else None
        for key in boundary_keys
    ]


def filter_split(split: str, games: DataFrame) -> DataFrame:
    """Return the rows in the given split."""
    return games.filter(col("split") == split)


def with_position(games: DataFrame, date_col: str = "game_date") -> DataFrame:
    """Add each game's 1-based ``position`` in the sort order used by ``split_by_time``."""
    keyed_df = games.withColumn("_day", _day(date_col))
    return (
        Sequences.of(keyed_df, [], ["_day", "game_id"])
        .accumulate(keyed_df, position=position())
        .drop("_day")
    )


def summarize_splits(games: DataFrame) -> DataFrame:
    """Return the game count, date range and class counts per split, plus an ``all`` row with the totals."""
    summary_df = games.rollup("split").agg(
        count("*").alias("games"),
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
        count_if("y_true").alias("positives"),
        count_if(~col("y_true")).alias("negatives"),
    )
    return summary_df.fillna({"split": "all"})


def count_classes(games: DataFrame) -> tuple[int, int]:
    """Return the negative and positive label counts."""
    return tuple(games.agg(count_if(~col("y_true")), count_if("y_true")).first())


def class_weights(negatives: int, positives: int) -> dict[str, Column]:
    """Return two sample weight columns, each giving both classes the same total weight.

    ``balanced_weight`` sums to the row count; ``boosting_weight`` gives negative rows a weight of 1.
    """
    class_count = when(col("y_true"), positives).otherwise(negatives)
    return {
        "balanced_weight": try_divide(lit(negatives + positives), class_count * 2.0),
        "boosting_weight": try_divide(lit(negatives), class_count),
    }


def with_stratified_folds(
    games: DataFrame, num_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a 0-based ``fold``, assigned round-robin within each class in order of a seeded hash of the game id.

    Within a class, fold sizes differ by at most one game, regardless of input order or partitioning.
    """
    hashed_df = games.withColumn("_draw", xxhash64("game_id", lit(seed)))
    ranked_df = Sequences.of(hashed_df, ["y_true"], ["_draw", "game_id"]).accumulate(
        hashed_df, fold=position()
    )
    return ranked_df.withColumn(
        "fold", ((col("fold") - 1) % num_folds).cast("int")
    ).drop("_draw")
