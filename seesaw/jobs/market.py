"""Market backtest job: compute the returns the logged predictions would have earned at bookmaker odds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seesaw.operators.betting import DEFAULT_WAGER, Wager
from seesaw.operators.market import ledger_returns, settle_at_best_price
from seesaw.operators.metrics import get_ground_truth
from seesaw.sources.feeds import read_feed
from seesaw.sources.tables import overwrite_table
from seesaw.workspace import scratch_scope


@scratch_scope()
def run_market_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    confidence: float = DEFAULT_WAGER.confidence,
    stake: float = DEFAULT_WAGER.stake,
) -> DataFrame:
    """Write the ``ledger`` of bets and a JSON ``report`` of returns per model and split, and return the ledger."""
    feed_names = ("prediction_log", "game_features", "odds_quotes")
    predictions, games, quotes = (
        read_feed(spark, data_dir, feed) for feed in feed_names
    )
    wager = Wager(confidence, stake=stake)
    ledger = overwrite_table(
        settle_at_best_price(predictions, get_ground_truth(games), quotes, wager),
        f"{output_dir}/ledger",
    )
    overwrite_table(ledger_returns(ledger, wager=wager), f"{output_dir}/report", "json")
    return ledger
