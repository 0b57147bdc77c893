"""Per-model accuracy and betting profit, updated incrementally from new predictions and late-arriving labels."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trunc, try_divide, unix_date

from seesaw.functions.seasons import format_month
from seesaw.operators.betting import DEFAULT_WAGER
from seesaw.operators.metrics import get_ground_truth
from seesaw.operators.schedule import narrowed
from seesaw.sources.day_tables import DayPartitionedTable
from seesaw.sources.schemas import FEED_SCHEMAS
from seesaw.sources.tables import KeyedTable, Table
from seesaw.workspace import create_small_table

RECENT_DAYS = 30

_COUNT_COLUMNS = ("predictions", "judged", "correct", "bets", "wins")
_TOTALS_SCHEMA = "model string, day date, " + ", ".join(
    f"{name} bigint" for name in _COUNT_COLUMNS
)
SCORECARD_SCHEMA = (
    "model string, month_start date, predictions bigint, judged bigint, correct bigint, accuracy double, bets bigint, "
    "profit double"
)


class ScorecardStore:
    """Stores logged predictions (``seen``), per-model ``totals`` by ``scored_at`` date, and the ``monthly`` scorecard.

    Duplicates of a prediction share the same date, so each day can be aggregated independently and then rolled up by
    month. Daily totals are always recomputed rather than incremented, so every step is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.seen = DayPartitionedTable(
            spark, f"{folder}/predictions", FEED_SCHEMAS["prediction_log"], "scored_at"
        )
        self.totals = Table(
            spark, f"{folder}/day_totals", _TOTALS_SCHEMA, format_month("day")
        )
        self.monthly = KeyedTable(
            spark, f"{folder}/scorecard", SCORECARD_SCHEMA, ["model", "month_start"]
        )

    def add(self, predictions_df: DataFrame, game_features_df: DataFrame) -> None:
        """Append logged predictions and recompute the affected days against the labels in ``game_features_df``."""
        days = self.seen.rows_per_day(predictions_df)
        self.seen.append(predictions_df, days)
        self._recount(days, game_features_df)

    def judge_again(
        self, game_features_df: DataFrame, games_df: DataFrame | None = None
    ) -> None:
        """Recompute the days with predictions for ``games_df`` (default: all days) against the current labels."""
        if self.seen.is_empty():
            return
        predictions_df = (
            self.seen.read()
            if games_df is None
            else narrowed(self.seen.read(), games_df)
        )
        self._recount(self.seen.rows_per_day(predictions_df), game_features_df)

    def daily(self, recent_days: int = RECENT_DAYS) -> DataFrame:
        """Return metrics per model and day with predictions, plus rolling accuracy and profit over ``recent_days``."""
        trailing_window = (
            Window.partitionBy("model")
            .orderBy(unix_date("day"))
            .rangeBetween(1 - recent_days, 0)
        )
        rolling_sums = {
            name: F.sum(name).over(trailing_window) for name in _COUNT_COLUMNS
        }
        return self.totals.read().select(
            "model",
            "day",
            *_metric_columns(),
            try_divide(rolling_sums["correct"], rolling_sums["judged"]).alias(
                "recent_accuracy"
            ),
            _profit(rolling_sums["wins"], rolling_sums["bets"]).alias("recent_profit"),
        )

    def _recount(self, days: Collection[str], game_features_df: DataFrame) -> None:
        if not days:
            return
        dates = [date.fromisoformat(day) for day in days]
        days_df = create_small_table(self.spark, zip(dates), "day date")
        months = {f"{day:%Y-%m}" for day in dates}
        stored_df = self.seen.read(days).withColumn(
            "day", col("scored_at").cast("date")
        )
        predictions_df = stored_df.join(days_df, "day", "left_semi")
        labelled_df = predictions_df.distinct().join(
            get_ground_truth(narrowed(game_features_df, predictions_df)),
            "game_id",
            "left",
        )
        self.totals.replace_keys(days_df, _aggregate_daily_totals(labelled_df), months)

        by_month = self.totals.read(months).groupBy(
            "model", trunc("day", "month").alias("month_start")
        )
        monthly_totals_df = by_month.agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        self.monthly.upsert(
            monthly_totals_df.select("model", "month_start", *_metric_columns())
        )


def _aggregate_daily_totals(predictions_df: DataFrame) -> DataFrame:
    is_correct = col("y_pred") == col("y_true")
    return predictions_df.groupBy("model", "day").agg(
        count("*").alias("predictions"),
        count(is_correct).alias("judged"),
        count_if(is_correct).alias("correct"),
        count_if(DEFAULT_WAGER.placed & is_correct.isNotNull()).alias("bets"),
        count_if(DEFAULT_WAGER.won).alias("wins"),
    )


def _metric_columns() -> list[Column | str]:
    accuracy = try_divide("correct", "judged")
    profit = _profit(col("wins"), col("bets"))
    return [
        "predictions",
        "judged",
        "correct",
        accuracy.alias("accuracy"),
        "bets",
        profit.alias("profit"),
    ]


def _profit(wins: Column, bets: Column) -> Column:
    return DEFAULT_WAGER.profit(wins, bets - wins)
