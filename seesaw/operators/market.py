"""Backtest bets against the bookmaker odds that were available at prediction time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from seesaw.operators.betting import DEFAULT_WAGER, Wager, return_metrics
from seesaw.operators.metrics import MODEL_SPLIT
from seesaw.operators.sequences import Sequences, last_known
from seesaw.workspace import materialize

_BET_KEY = ["game_id", "model"]
_QUOTE_KEY = ["game_id", "bookmaker"]


def settle_at_best_price(
    prediction_log: DataFrame,
    ground_truth: DataFrame,
    odds_quotes: DataFrame,
    wager: Wager = DEFAULT_WAGER,
) -> DataFrame:
    """Build the bet ledger by settling each confident prediction of a labelled game at the best available odds.

    ``wager`` sets the confidence threshold and the stake. Ties between offers are broken by bookmaker name, ascending.
    If there is no offer, nothing is staked: ``bookmaker`` and ``odds`` are null and ``profit`` is 0.
    """
    bets = materialize(
        prediction_log.filter(wager.placed).distinct().join(ground_truth, "game_id")
    )
    best_offer = F.min(struct(-col("odds").cast("bigint"), "bookmaker", "odds")).alias(
        "best"
    )
    offers = (
        _join_latest_odds(bets, odds_quotes)
        .groupBy(*_BET_KEY)
        .agg(count("*").alias("offers"), best_offer)
    )

    won = col("y_pred") == col("y_true")
    odds = col("best.odds").cast("double")
    stake = float(wager.stake)
    winnings = when(odds > 0, stake * odds / 100).otherwise(stake * 100 / -odds)
    return bets.join(offers, _BET_KEY, "left").select(
        *_BET_KEY,
        "split",
        "y_pred",
        won.alias("won"),
        coalesce("offers", lit(0)).alias("offers"),
        "best.bookmaker",
        "best.odds",
        when(odds.isNull(), 0.0).when(won, winnings).otherwise(-stake).alias("profit"),
    )


def ledger_returns(
    ledger: DataFrame, by: Sequence[str] = MODEL_SPLIT, wager: Wager = DEFAULT_WAGER
) -> DataFrame:
    """Compute ``betting.return_metrics`` per group, counting only bets with at least one offer."""
    has_offer = col("offers") > 0
    bet_count = count_if(has_offer)
    win_count = count_if(has_offer & col("won"))
    return ledger.groupBy(*by).agg(
        *return_metrics(bet_count, win_count, F.sum("profit"), wager)
    )


def _join_latest_odds(bets: DataFrame, odds_quotes: DataFrame) -> DataFrame:
    """Join each bet to every bookmaker's latest ``odds`` as of ``scored_at``, dropping invalid odds.

    The as-of join is a union and forward fill: quotes and bets share one timeline per game and bookmaker, which is
    split into chunks for heavily quoted games. A suspended or invalid price still supersedes earlier quotes.
    """
    prices = struct("odds_yes", "odds_no").alias("prices")
    quotes = odds_quotes.select(
        *_QUOTE_KEY,
        col("quoted_at").alias("moment"),
        lit(False).alias("is_bet"),
        prices,
    )
    lookups = bets.join(odds_quotes.select(*_QUOTE_KEY).distinct(), "game_id")
    lookups = lookups.select(
        *_QUOTE_KEY,
        col("scored_at").alias("moment"),
        lit(True).alias("is_bet"),
        "model",
        "y_pred",
    )

    timelines = Sequences.of(quotes, _QUOTE_KEY, ["moment", "is_bet"])
    events = timelines.thinned(quotes).unionByName(lookups, allowMissingColumns=True)
    priced_bets = timelines.accumulate(events, prices=last_known(col("prices"))).filter(
        "is_bet"
    )
    odds = when(col("y_pred"), col("prices.odds_yes")).otherwise(col("prices.odds_no"))
    return priced_bets.select(*_BET_KEY, "bookmaker", odds.alias("odds")).filter(
        ~col("odds").between(-99, 99)
    )
