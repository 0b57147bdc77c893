"""Prediction jobs that score tomorrow's games with a saved model, using the form and context features it requires."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct

from seesaw.defaults import LEAD_THRESHOLD, REGULAR_SEASON
from seesaw.jobs.feature_store import FeatureStore, run_daily_refresh
from seesaw.jobs.features import build_context_for_games, build_pregame_form
from seesaw.models.model import Model
from seesaw.operators import schedule
from seesaw.operators.context import CONTEXT_FEATURES
from seesaw.operators.fetches import latest_per_key
from seesaw.operators.form import TEAM_SEASON_KEY
from seesaw.operators.matchups import MATCHUP_FEATURES, matchup_features
from seesaw.sources.feeds import read_feed
from seesaw.sources.tables import Table
from seesaw.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

_GAME_FIELDS = (
    "game_id string, game_date date, home_team_id bigint, away_team_id bigint"
)
PREDICTION_SCHEMA = f"{_GAME_FIELDS}, y_prob double, y_pred boolean"

# Per-team context columns included in every served prediction, whether or not the model uses them.
_REPORTED_CONTEXT_FIELDS = {
    f"{venue}_{name}": data_type
    for name, data_type in (
        ("rest_days", "int"),
        ("distance_km", "double"),
        ("absent_share", "double"),
    )
    for venue in ("home", "away")
}
SERVING_SCHEMA = (
    f"{_GAME_FIELDS}, {', '.join(f'{name} {data_type}' for name, data_type in _REPORTED_CONTEXT_FIELDS.items())}, "
    "model string, features int, missing_features int, y_prob double, y_pred boolean"
)


def prediction_table(
    spark: SparkSession, path: str, schema: str = PREDICTION_SCHEMA
) -> Table:
    """Return the CSV table of predictions, partitioned by game date."""
    return Table(spark, path, schema, col("game_date"), "csv")


def load_for_serving(spark: SparkSession, model_path: str) -> Model:
    """Load a saved model, raising ``ValueError`` if it requires a feature that cannot be built from the feeds."""
    model = Model.load(spark, model_path)
    if unknown_features := set(model.preprocessor.features) - {
        *MATCHUP_FEATURES,
        *CONTEXT_FEATURES,
    }:
        raise ValueError(
            f"the model at {model_path} names features that the feeds do not give: {sorted(unknown_features)}"
        )
    return model


@scratch_scope()
def predict_tomorrow(
    spark: SparkSession,
    data_dir: str,
    model_path: str,
    output_dir: str,
    as_of: date,
    update: bool = True,
    store_dir: str | None = None,
    season_type: str = REGULAR_SEASON,
    threshold: int = LEAD_THRESHOLD,
) -> DataFrame:
    """Write and return the predictions for the day after ``as_of``. Nothing is written if no game is scheduled.

    If ``update`` is true, first run the full daily refresh, including today, on the feature store at ``store_dir``
    (default: ``store`` under ``output_dir``). Matchup features are read from that store, and are computed from the
    feeds only if it has never been populated. Context features are computed from the feeds if the model uses any.
    Raises an error if the model cannot be loaded or served.
    """
    model = load_for_serving(spark, model_path)
    store = FeatureStore(spark, store_dir or f"{output_dir}/store")
    if update:
        run_daily_refresh(
            spark, data_dir, store.folder, as_of, True, threshold, season_type
        )
    output_table = prediction_table(spark, output_dir)
    games_df = _load_matchups(spark, data_dir, store, as_of, season_type)
    if dates := _get_output_dates(output_table, games_df, as_of):
        if set(model.preprocessor.features) & set(CONTEXT_FEATURES):
            games_df = _with_context(games_df, data_dir, threshold)
        output_table.replace_partitions(model.score(games_df))
    return output_table.read(dates)


@scratch_scope()
def serve_tomorrow(
    spark: SparkSession,
    data_dir: str,
    model_path: str,
    output_dir: str,
    as_of: date,
    store_dir: str | None = None,
    season_type: str = REGULAR_SEASON,
    threshold: int = LEAD_THRESHOLD,
) -> DataFrame:
    """Like ``predict_tomorrow``, but skip the refresh and add diagnostic columns to each prediction.

    These are both teams' rest, travel and absences before imputation, the model name, its number of ``features``, and
    how many of those were missing for the game and imputed from the training data. Matchup features are computed from
    the feeds unless ``store_dir`` is given.
    """
    model = load_for_serving(spark, model_path)
    store = FeatureStore(spark, store_dir) if store_dir else None
    output_table = prediction_table(spark, output_dir, SERVING_SCHEMA)
    games_df = _load_matchups(spark, data_dir, store, as_of, season_type)
    feature_names = model.preprocessor.features
    if dates := _get_output_dates(output_table, games_df, as_of):
        diagnostic_cols = {
            "shown": struct(*_REPORTED_CONTEXT_FIELDS),
            "model": lit(model.name),
            "features": lit(len(feature_names)),
            "missing_features": sum(
                (isnull(name).cast("int") for name in feature_names), lit(0)
            ),
        }
        scored_df = model.score(
            _with_context(games_df, data_dir, threshold).withColumns(diagnostic_cols)
        )
        output_table.replace_partitions(
            scored_df.drop(*_REPORTED_CONTEXT_FIELDS).select("*", "shown.*")
        )
    return output_table.read(dates)


def tomorrows_matchups(
    games_df: DataFrame,
    team_games_df: DataFrame,
    as_of: date,
    season_type: str = REGULAR_SEASON,
) -> DataFrame:
    """Build matchup features for the next day's games, computing form only from games that those teams played."""
    nearby_games_df = schedule.games_around(
        schedule.current_schedule(games_df), as_of, season_type
    )
    tomorrow_ids_df = materialize(
        nearby_games_df.filter(col("relative_day") == "tomorrow").select("game_id")
    )
    teams_df = materialize(latest_per_key(schedule.narrowed(games_df, tomorrow_ids_df)))
    played_ids_df = materialize(
        team_games_df.join(teams_df, list(TEAM_SEASON_KEY), "left_semi")
        .select("game_id")
        .distinct()
    )
    return matchup_features(
        build_pregame_form(
            teams_df, materialize(schedule.narrowed(team_games_df, played_ids_df))
        )
    )


def _load_matchups(
    spark: SparkSession,
    data_dir: str,
    store: FeatureStore | None,
    as_of: date,
    season_type: str,
) -> DataFrame:
    if store and store.is_filled:
        return materialize(store.tomorrows_matchups(as_of, season_type))
    games_df, team_games_df = (
        read_feed(spark, data_dir, feed) for feed in ("games", "team_games")
    )
    return materialize(tomorrows_matchups(games_df, team_games_df, as_of, season_type))


def _get_output_dates(
    output_table: Table, games_df: DataFrame, as_of: date
) -> list[str]:
    dates = output_table.partitions_of(games_df)
    if not dates:
        log.info("no game is scheduled for the day after %s", as_of)
    return dates


def _with_context(games_df: DataFrame, data_dir: str, threshold: int) -> DataFrame:
    return games_df.join(
        build_context_for_games(games_df, data_dir, threshold).select(
            "game_id", *CONTEXT_FEATURES
        ),
        "game_id",
        "left",
    )
