"""Team form storage, with incremental refresh from new and corrected game logs."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, pmod, xxhash64

from seesaw.defaults import FORM_WINDOW, LIVE_MEAN_WINDOWS
from seesaw.functions.box_score import FACTORS, RATINGS
from seesaw.operators.efficiency import with_opponent
from seesaw.operators.form import TEAM_SEASON_KEY, get_latest_logs, team_form
from seesaw.operators.schedule import narrowed
from seesaw.sources.schemas import BOX_SCORE_STATS
from seesaw.sources.tables import CommitLog, Table
from seesaw.workspace import materialize

# Game log columns are persisted so that a season's form can be recomputed from the store alone.
_LOG_FIELDS = {
    **dict.fromkeys(("matchup", "wl"), "string"),
    **dict.fromkeys(("plus_minus", "minutes"), "double"),
    **dict.fromkeys(
        (*BOX_SCORE_STATS, "opp_team_id", "pts_allowed", "dreb_opp"), "bigint"
    ),
}
_FORM_FIELDS = {
    **dict.fromkeys(("is_home", "rest_days", "back_to_back"), "int"),
    **{
        f"{stat}_l{window}": "double"
        for window in LIVE_MEAN_WINDOWS
        for stat in BOX_SCORE_STATS
    },
    **{f"{rate}_l{FORM_WINDOW}": "double" for rate in (*FACTORS, *RATINGS)},
    **dict.fromkeys(
        ("std_point_diff", "cv_point_diff", "close_game_pct", "blowout_pct", "win_pct"),
        "double",
    ),
    **{"current_streak": "bigint", "std_pts_scored": "double", "pts_trend": "double"},
}
_KEY_FIELDS = {
    "game_id": "string",
    "team_id": "bigint",
    "season": "string",
    "game_date": "date",
}

# The default bucket count targets at most roughly this many rows per bucket and season.
ROWS_PER_BUCKET = 100_000
MIN_BUCKETS = 8


@dataclass(frozen=True)
class FormStore:
    """Each team's form after each game, including factors and ratings, partitioned by season and team hash bucket.

    A refresh rewrites every bucket that holds an affected team, so more ``buckets`` means less write amplification. By
    default the bucket count is derived from the size of the initial load. It is persisted then and fixed from then on.
    """

    spark: SparkSession
    path: str
    buckets: int | None = None

    @property
    def table(self) -> Table:
        schema = ", ".join(
            f"{name} {dtype}"
            for name, dtype in (_KEY_FIELDS | _FORM_FIELDS | _LOG_FIELDS).items()
        )
        partition_expr = concat_ws("_", "season", self.bucket_of("team_id"))
        return Table(self.spark, self.path, schema, partition_expr, sort_by=["team_id"])

    def bucket_of(self, column: str) -> Column:
        return pmod(
            xxhash64(column), lit(self._layout.latest()[1].get("buckets", MIN_BUCKETS))
        )

    def lay_out(self, team_games: DataFrame) -> None:
        """Persist the bucket count if it is not set yet, deriving it from ``team_games`` by default."""
        if not self._layout.latest()[0]:
            self._layout.add(
                {"buckets": self.buckets or _compute_num_buckets(team_games)}, after=0
            )

    @property
    def _layout(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/layout")

    def read(self, team_seasons: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those of ``team_seasons`` with all other partitions pruned."""
        if team_seasons is None:
            return self.table.read()
        pruned_df = self.table.read(self.table.partitions_of(team_seasons))
        return pruned_df.join(team_seasons, list(TEAM_SEASON_KEY), "left_semi")

    def rebuild(self, team_games: DataFrame) -> None:
        """Rebuild the entire store from the game logs."""
        self.lay_out(team_games)
        self.table.overwrite(_build_form_with_logs(team_games))

    def refresh(self, team_games: DataFrame, increment: DataFrame) -> DataFrame:
        """Recompute the team-seasons affected by the games in ``increment``, and return their keys.

        Only these games' rows are taken from ``team_games``, which must include the increment. A game log also affects
        the opponent's factors and ratings, and a correction may move a game to another season, so every team-season
        that appears in any fetch of these games is affected.
        """
        self.lay_out(team_games)
        changed_logs = materialize(narrowed(team_games, increment))
        affected_keys = materialize(changed_logs.select(*TEAM_SEASON_KEY).distinct())
        partitions = self.table.partitions_of(affected_keys)
        input_columns = [*_KEY_FIELDS, *_LOG_FIELDS]
        existing_df = self.table.read(partitions).join(
            affected_keys, list(TEAM_SEASON_KEY), "left_semi"
        )
        unchanged_logs = existing_df.join(changed_logs, "game_id", "left_anti").select(
            input_columns
        )
        logs = materialize(
            unchanged_logs.unionByName(
                with_opponent(get_latest_logs(changed_logs)).select(input_columns)
            )
        )
        self.table.replace_keys(affected_keys, _build_form_with_logs(logs), partitions)
        return affected_keys


def _compute_num_buckets(team_games: DataFrame) -> int:
    max_season_rows = (
        team_games.groupBy("season").count().agg(F.max("count")).first()[0] or 0
    )
    return max(math.ceil(max_season_rows / ROWS_PER_BUCKET), MIN_BUCKETS)


def _build_form_with_logs(team_games: DataFrame) -> DataFrame:
    return team_form(team_games, LIVE_MEAN_WINDOWS, keep=list(_LOG_FIELDS))
