"""Backtesting of flat-stake bets on high-confidence predictions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit

from seesaw.functions.numeric import indicator, ratio_or_zero
from seesaw.operators.metrics import MODEL_SPLIT, valid_probability


@dataclass(frozen=True)
class Wager:
    """A rule that bets ``stake`` on the predicted class when the positive-class probability exceeds ``confidence``.

    ``odds`` are in American format: -110 risks 110 to win 100, and +150 risks 100 to win 150.
    """

    confidence: float = 0.6
    odds: float = -110
    stake: float = 100.0

    def __post_init__(self) -> None:
        if self.odds == 0:
            raise ValueError("odds must be negative or positive")

    @property
    def placed(self) -> Column:
        """Whether a bet is placed on the prediction."""
        return coalesce(
            col("y_pred").isNotNull() & (valid_probability() > self.confidence),
            lit(False),
        )

    @property
    def won(self) -> Column:
        """Whether a bet is placed and the prediction is correct."""
        return self.placed & (col("y_pred") == col("y_true"))

    def profit(self, wins: Column, losses: Column) -> Column:
        """Return the net profit for the given win and loss counts. Dividing last keeps break-even at exactly 0."""
        gain, risk = (
            (100.0, float(-self.odds)) if self.odds < 0 else (float(self.odds), 100.0)
        )
        return (wins * gain - losses * risk) * self.stake / risk


DEFAULT_WAGER = Wager()


def with_bets(predictions_df: DataFrame, wager: Wager = DEFAULT_WAGER) -> DataFrame:
    """Add a ``bet`` flag and a ``profit`` column to each prediction."""
    profit = wager.profit(indicator(wager.won), indicator(wager.placed & ~wager.won))
    return predictions_df.withColumns({"bet": wager.placed, "profit": profit})


def backtest(
    predictions_df: DataFrame,
    group_cols: Sequence[str] = MODEL_SPLIT,
    wager: Wager = DEFAULT_WAGER,
) -> DataFrame:
    """Aggregate bet counts, amount wagered, profit, ROI (%) and win rate (%) per group; all 0 if it has no bets."""
    bets = count_if(wager.placed)
    wins = count_if(wager.won)
    return predictions_df.groupBy(*group_cols).agg(
        *return_metrics(bets, wins, wager.profit(wins, bets - wins), wager)
    )


def return_metrics(
    bets: Column, wins: Column, profit: Column, wager: Wager
) -> list[Column]:
    """Build the betting report columns from the ``bets``, ``wins`` and ``profit`` aggregates."""
    wagered = bets * float(wager.stake)
    return [
        bets.alias("total_bets"),
        wins.alias("wins"),
        (bets - wins).alias("losses"),
        wagered.alias("total_wagered"),
        profit.alias("total_profit"),
        ratio_or_zero(profit * 100, wagered).alias("roi"),
        ratio_or_zero(wins * 100.0, bets).alias("win_rate"),
    ]


def bankroll(
    predictions_df: DataFrame,
    group_cols: Sequence[str] = MODEL_SPLIT,
    wager: Wager = DEFAULT_WAGER,
) -> DataFrame:
    """Compute daily profit, cumulative profit and ``drawdown`` for each group and ``game_date`` with bets.

    Drawdown is the decline from the running peak balance, which starts at 0. The windows run over daily aggregates
    rather than individual bets.
    """
    running_window = Window.partitionBy(*group_cols).orderBy("game_date")
    bets = col("bets")
    wins = col("wins")
    balance = col("cumulative_profit")
    return (
        predictions_df.filter(wager.placed)
        .groupBy(*group_cols, "game_date")
        .agg(count("*").alias("bets"), count_if(wager.won).alias("wins"))
        .withColumn("profit", wager.profit(wins, bets - wins))
        .withColumn(
            "cumulative_profit",
            wager.profit(
                F.sum(wins).over(running_window),
                F.sum(bets - wins).over(running_window),
            ),
        )
        .withColumn(
            "drawdown",
            greatest(F.max(balance).over(running_window), lit(0.0)) - balance,
        )
    )
