"""Feature jobs: build the form, context and training tables from the raw feeds."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seesaw.defaults import FORM_WINDOW, LABEL, LEAD_THRESHOLD, MEAN_WINDOWS
from seesaw.operators.context import CONTEXT_FEATURES, pregame_context
from seesaw.operators.fetches import FETCH_KEY, latest_per_key
from seesaw.operators.form import GAME_ORDER, TEAM_SEASON_KEY, team_form
from seesaw.operators.labels import game_labels
from seesaw.operators.lead_history import TEAM_PAIR_KEY, meetings
from seesaw.operators.margins import SCORE_COLUMNS
from seesaw.operators.matchups import (
    PREGAME_COLUMNS,
    matchup_features,
    pregame_form,
    training_table,
)
from seesaw.operators.players import absence_impact
from seesaw.operators.schedule import narrowed
from seesaw.operators.travel import travel_distance
from seesaw.sources.feeds import read_feed
from seesaw.sources.tables import overwrite_table
from seesaw.workspace import (
    map_concurrently,
    materialize,
    scratch_scope,
    run_concurrently,
)


def write_team_form(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    mean_windows: Sequence[int] = MEAN_WINDOWS,
    form_window: int = FORM_WINDOW,
) -> DataFrame:
    """Write each team's form after each game, partitioned by season, and return the written table."""
    form = team_form(
        read_feed(spark, data_dir, "team_games"), mean_windows, form_window
    )
    return overwrite_table(form, output_dir, partition_by=col("season"))


def build_matchup_form(team_games: DataFrame) -> DataFrame:
    """Compute and materialize the form columns required by the matchup features."""
    form = team_form(team_games, windows=[FORM_WINDOW])
    return materialize(form.select(*TEAM_SEASON_KEY, *GAME_ORDER, *PREGAME_COLUMNS))


def build_pregame_form(games: DataFrame, team_games: DataFrame) -> DataFrame:
    """Compute ``pregame_form`` directly from the game list and the game logs."""
    return pregame_form(games, build_matchup_form(team_games))


@scratch_scope()
def write_context(
    spark: SparkSession, data_dir: str, output_dir: str, threshold: int = LEAD_THRESHOLD
) -> DataFrame:
    """Write the ``pregame_context`` of every game, and return the written table."""
    _, context = _build_labels_and_context(
        spark, partial(read_feed, spark, data_dir), threshold
    )
    return overwrite_table(context, output_dir)


def build_context_for_games(
    games: DataFrame, data_dir: str, threshold: int = LEAD_THRESHOLD
) -> DataFrame:
    """Compute ``pregame_context`` for a small set of scheduled games, using only the relevant feed rows.

    The feeds are filtered to the teams' games in the same season and each pair's head-to-head games in any season. Only
    those games are labelled, so the cost scales with the number of ``games`` rather than the size of the play-by-play.
    """
    spark = games.sparkSession
    load_feed = partial(read_feed, spark, data_dir)
    listings = materialize(latest_per_key(narrowed(load_feed("games"), games)))
    same_season_dfs = (
        load_feed(name).join(listings, list(TEAM_SEASON_KEY), "left_semi")
        for name in ("games", "team_games")
    )
    team_game_ids = (
        load_feed("team_games").join(listings, "team_id", "left_semi").select("game_id")
    )
    head_to_head = meetings(
        load_feed("team_games").join(team_game_ids, "game_id", "left_semi")
    )
    relevant_dfs = (
        listings,
        *same_season_dfs,
        head_to_head.join(meetings(listings), list(TEAM_PAIR_KEY), "left_semi"),
    )
    game_ids = materialize(
        reduce(
            DataFrame.union, (df.select("game_id") for df in relevant_dfs)
        ).distinct()
    )

    filter_keys = dict.fromkeys(
        ("games", "team_games", "plays", "box_players"), game_ids
    ) | {"injury_reports": listings}
    source_dfs = {name: load_feed(name) for name in filter_keys} | {
        "plays": load_feed("plays").select(*FETCH_KEY, "seq", *SCORE_COLUMNS)
    }
    filtered_dfs = map_concurrently(
        spark,
        lambda name: materialize(narrowed(source_dfs[name], filter_keys[name])),
        filter_keys,
    )
    feeds = dict(
        zip(filter_keys, filtered_dfs, strict=True), arenas=load_feed("arenas")
    )
    _, context = _build_labels_and_context(spark, feeds.get, threshold)
    return context.join(listings, "game_id", "left_semi")


@scratch_scope()
def write_training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    threshold: int = LEAD_THRESHOLD,
    with_context: bool = False,
) -> DataFrame:
    """Write each labelled game with point-in-time features from earlier days only, and return the written table.

    ``with_context`` adds the two team ids and the ``CONTEXT_FEATURES`` to the matchup features.
    """
    games, team_games, plays = (
        read_feed(spark, data_dir, feed) for feed in ("games", "team_games", "plays")
    )

    def build_from_plays() -> tuple[DataFrame, DataFrame | None]:
        if with_context:
            return _build_labels_and_context(
                spark, partial(read_feed, spark, data_dir), threshold
            )
        return materialize(game_labels(plays, threshold).select("game_id", LABEL)), None

    pregame, (labels, context) = run_concurrently(
        spark, lambda: build_pregame_form(games, team_games), build_from_plays
    )
    table = training_table(matchup_features(pregame), labels)
    if with_context:
        table = table.join(
            context.select(
                "game_id", "home_team_id", "away_team_id", *CONTEXT_FEATURES
            ),
            "game_id",
        )
    return overwrite_table(table, output_dir)


def _build_labels_and_context(
    spark: SparkSession, load_feed: Callable[[str], DataFrame], threshold: int
) -> tuple[DataFrame, DataFrame]:
    games = load_feed("games")
    team_games = load_feed("team_games")
    labels, travel, absences = run_concurrently(
        spark,
        lambda: materialize(game_labels(load_feed("plays"), threshold)),
        lambda: materialize(travel_distance(games, load_feed("arenas"))),
        lambda: materialize(
            absence_impact(
                games, team_games, load_feed("box_players"), load_feed("injury_reports")
            )
        ),
    )
    return labels, pregame_context(games, team_games, labels, travel, absences)
