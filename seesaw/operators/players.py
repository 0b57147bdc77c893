"""Aggregate player data per team-game: expected absences, actual absences and box score reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    lower,
    trim,
    try_divide,
    when,
)

from seesaw.defaults import FORM_WINDOW
from seesaw.operators.days import with_prior_day_totals
from seesaw.operators.fetches import (
    TEAM_GAME_KEY,
    current_rows,
    current_rows_in_bulk,
    fetch_lengths,
    first_per_key,
    latest_fetches,
)
from seesaw.operators.form import GAME_ORDER, TEAM_SEASON_KEY
from seesaw.operators.sequences import Sequences, TrailingWindow
from seesaw.sources.schemas import BOX_SCORE_STATS
from seesaw.workspace import materialize


def absence_impact(
    games: DataFrame,
    team_games: DataFrame,
    box_players: DataFrame,
    injury_reports: DataFrame,
) -> DataFrame:
    """Compute the scoring share of players ruled out before each team-game in ``games``, ``team_games`` or ``box_players``.

    A player is out if their latest injury report for the game before game day has status ``Out`` (case-insensitive),
    and is attributed to the team on that report. ``absent_pts`` is the total those players scored for that team on
    earlier days of the season, and ``absent_share`` is its fraction of the team's ``earlier_pts``. No data from game
    day or later is used. The share is null if there are no earlier points, as for a game without a date or season.
    """
    raw_points = box_players.select(*TEAM_GAME_KEY, "player_id", "pts", "fetched_at")
    fetch_sizes = fetch_lengths(raw_points)
    player_points = materialize(
        current_rows_in_bulk(
            raw_points, "player_id", latest_fetches(fetch_sizes), fetch_sizes
        )
    )
    box_totals = player_points.groupBy(*TEAM_GAME_KEY).agg(
        F.sum(col("pts").cast("bigint")).alias("pts")
    )
    team_points = materialize(
        _get_team_game_dates(games, team_games).join(
            box_totals, list(TEAM_GAME_KEY), "full"
        )
    )
    game_dates = team_points.drop("pts")
    dated_player_points = player_points.join(game_dates, list(TEAM_GAME_KEY))

    prior_reports = injury_reports.join(game_dates, list(TEAM_GAME_KEY)).filter(
        col("reported_at").cast("date") < col("game_date")
    )
    latest_reports = first_per_key(
        prior_reports, ["game_id", "player_id"], desc("reported_at")
    )
    absent_players = materialize(latest_reports.filter(lower(trim("status")) == "out"))
    absence_totals = (
        with_prior_day_totals(
            absent_players,
            dated_player_points,
            [*TEAM_SEASON_KEY, "player_id"],
            pts=col("pts"),
        )
        .groupBy(*TEAM_GAME_KEY)
        .agg(count("*").alias("players_out"), F.sum("pts").alias("absent_pts"))
    )
    prior_team_totals = with_prior_day_totals(
        game_dates, team_points, TEAM_SEASON_KEY, earlier_pts=col("pts")
    )
    absent_share = when(
        col("earlier_pts") > 0, col("absent_pts") / col("earlier_pts")
    ).alias("absent_share")
    joined = prior_team_totals.join(absence_totals, list(TEAM_GAME_KEY), "left").fillna(
        0, ["players_out", "absent_pts"]
    )
    return joined.select(
        *TEAM_GAME_KEY,
        "game_date",
        "players_out",
        "absent_pts",
        "earlier_pts",
        absent_share,
    )


def _get_team_game_dates(games: DataFrame, team_games: DataFrame) -> DataFrame:
    """Return each team-game's season and date from its latest row in ``games``, falling back to ``team_games``."""
    columns = [*TEAM_GAME_KEY, "season", "game_date", "fetched_at"]
    candidates = games.select(*columns, lit(True).alias("listed")).union(
        team_games.select(*columns, lit(False))
    )
    return first_per_key(
        candidates, TEAM_GAME_KEY, desc("listed"), desc("fetched_at")
    ).drop("listed", "fetched_at")


def missed_scoring(
    games: DataFrame,
    team_games: DataFrame,
    box_players: DataFrame,
    window: int = FORM_WINDOW,
) -> DataFrame:
    """For each team-game with a box score, count the absent players and their share of the team's usual scoring.

    This is only known after the game, so it can explain results but must not be used as a feature. A player is absent
    if all their statistics are null. Usual scoring is the player's mean points over their previous ``window`` box
    score rows for that team and season, ignoring absences. It is undefined for games without a date or season.
    """
    player_stats = box_players.withColumn("absent", coalesce(*BOX_SCORE_STATS).isNull())
    player_stats = current_rows(
        player_stats.select(*TEAM_GAME_KEY, "player_id", "fetched_at", "pts", "absent"),
        "player_id",
    )
    player_games = materialize(
        player_stats.join(
            _get_team_game_dates(games, team_games), list(TEAM_GAME_KEY), "left"
        )
    )
    has_season_and_date = col("season").isNotNull() & col("game_date").isNotNull()

    def average_prior_points(frame: WindowSpec) -> dict[str, Column]:
        prior_points = F.sum("pts").over(frame) - coalesce("pts", lit(0))
        return {
            "usual_pts": try_divide(
                prior_points,
                count("pts").over(frame) - col("pts").isNotNull().cast("int"),
            )
        }

    player_seasons = Sequences.of(
        player_games.filter(has_season_and_date),
        ["player_id", *TEAM_SEASON_KEY],
        GAME_ORDER,
    )
    missing_pts = coalesce(F.sum(when(col("absent"), col("usual_pts"))), lit(0.0))
    return (
        player_seasons.trailing(
            player_games.filter(has_season_and_date),
            TrailingWindow(window + 1, average_prior_points),
        )
        .unionByName(
            player_games.filter(~has_season_and_date), allowMissingColumns=True
        )
        .groupBy(*TEAM_GAME_KEY)
        .agg(
            count("*").alias("players_listed"),
            count_if("absent").alias("players_out"),
            missing_pts.alias("missing_pts"),
            try_divide(missing_pts, F.sum("usual_pts")).alias("missing_pts_share"),
        )
    )


def box_score_mismatches(box_teams: DataFrame, box_players: DataFrame) -> DataFrame:
    """Return each statistic where a team's current box score differs from the sum over its players. Nulls are skipped."""
    sums = (
        current_rows(box_players, "player_id")
        .groupBy(*TEAM_GAME_KEY)
        .agg(array(*map(F.sum, BOX_SCORE_STATS)).alias("sums"))
    )
    zipped_totals = arrays_zip(
        lit(list(BOX_SCORE_STATS)), array(*BOX_SCORE_STATS), "sums"
    )
    return (
        current_rows(box_teams, "team_id")
        .join(sums, list(TEAM_GAME_KEY))
        .select(
            *TEAM_GAME_KEY,
            inline(zipped_totals).alias("statistic", "team_total", "players_total"),
        )
        .filter(col("team_total") != col("players_total"))
    )
