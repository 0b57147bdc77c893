"""Game labels: whether both teams led by the threshold, plus lead change and margin volatility measures."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    sqrt,
    var_pop,
    when,
)
from pyspark.sql.types import IntegralType

from seesaw.defaults import LABEL, LEAD_THRESHOLD, SEASONS
from seesaw.functions.numeric import indicator, ratio_or_zero
from seesaw.operators.cuts import CHUNK
from seesaw.operators.fetches import FETCH_KEY, latest_per_key
from seesaw.operators.margins import play_margins, play_sequences
from seesaw.operators.packed_plays import aggregate_packed_flow
from seesaw.operators.sequences import Sequences
from seesaw.workspace import estimate_shuffle_partitions

MEASURES = (
    "home_max_lead",
    "away_max_lead",
    "total_lead_changes",
    "game_volatility_score",
)
LABEL_COLUMNS = (LABEL, *MEASURES, "threshold")
HISTOGRAM_BINS = 20
MAX_THRESHOLD = 20

# Approximate play count above which the savings from packing outweigh the Python worker startup cost.
MANY_PLAYS = 10_000_000


def game_labels(
    plays: DataFrame, threshold: int = LEAD_THRESHOLD, clamp_leads: bool = False
) -> DataFrame:
    """Return one label row per game, computed from its latest fetch. See ``label_sequences`` for the columns."""
    return latest_labels(plays, threshold, clamp_leads).drop("fetched_at")


def latest_labels(
    plays: DataFrame, threshold: int = LEAD_THRESHOLD, clamp_leads: bool = False
) -> DataFrame:
    """Return ``game_labels`` with the ``fetched_at`` of each label's source fetch.

    Every fetch is labelled, then stale labels are dropped. Few games are fetched twice, so this is cheaper than
    joining all plays to the latest fetches: the plays are shuffled only once.
    """
    num_plays = plays.count()
    fetch_sequences = play_sequences(
        plays, [name for name in FETCH_KEY if name in plays.columns], num_plays
    )
    packed = num_plays > MANY_PLAYS and isinstance(
        plays.schema["seq"].dataType, IntegralType
    )
    if packed:
        fetch_sequences = replace(
            fetch_sequences,
            tasks=estimate_shuffle_partitions(plays.sparkSession, num_plays),
        )
    return latest_per_key(
        label_sequences(plays, fetch_sequences, threshold, clamp_leads, packed),
        ["game_id"],
    )


def label_sequences(
    plays: DataFrame,
    games: Sequences,
    threshold: int = LEAD_THRESHOLD,
    clamp_leads: bool = False,
    packed: bool = False,
) -> DataFrame:
    """Label each play sequence. Without any score or margin, all label columns except ``threshold`` are null.

    ``home_max_lead`` is the maximum margin and ``away_max_lead`` the absolute value of the minimum, both truncated.
    If the home team is ahead throughout the feed, the away team is therefore still credited with a lead; with
    ``clamp_leads``, a team that never led gets 0 instead. ``total_lead_changes`` counts sign changes between non-zero
    margins, and ``game_volatility_score`` is the population standard deviation of the margin over all plays.

    ``packed`` computes the same labels using ``packed_plays``, which requires an integer ``seq``.
    """
    flow_stats = (
        aggregate_packed_flow(plays, games)
        if packed
        else _aggregate_flow_per_chunk(play_margins(plays, games), games)
    )
    if games.cuts:
        flow_stats = _merge_chunks(flow_stats, games)
    max_margin = col("highest").cast("bigint")
    min_margin = col("lowest").cast("bigint")
    home_lead = greatest(max_margin, max_margin * 0) if clamp_leads else max_margin
    away_lead = (
        greatest(-min_margin, min_margin * 0) if clamp_leads else F.abs(min_margin)
    )
    return flow_stats.select(
        *games.keys,
        ((home_lead >= threshold) & (away_lead >= threshold)).alias(LABEL),
        home_lead.alias("home_max_lead"),
        away_lead.alias("away_max_lead"),
        when(max_margin.isNotNull(), col("changes")).alias("total_lead_changes"),
        sqrt("variance").alias("game_volatility_score"),
        lit(threshold).cast("bigint").alias("threshold"),
    )


def _aggregate_flow_per_chunk(margins: DataFrame, games: Sequences) -> DataFrame:
    home_leads = when(col("margin") != 0, col("margin") > 0)
    non_tied_seq = when(col("margin") != 0, col("seq"))
    prev_home_leads = last(home_leads, ignorenulls=True).over(
        games.within_chunk.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        margins.withColumn("changed", indicator(home_leads != prev_home_leads))
        .groupBy(*games.keys, CHUNK)
        .agg(
            F.max("margin").alias("highest"),
            F.min("margin").alias("lowest"),
            F.sum("changed").alias("changes"),
            var_pop("margin").alias("variance"),
            count("*").alias("plays"),
            avg("margin").alias("mean"),
            min_by(home_leads, non_tied_seq).alias("home_leads_first"),
            max_by(home_leads, non_tied_seq).alias("home_leads_last"),
        )
    )


def _merge_chunks(chunk_stats: DataFrame, games: Sequences) -> DataFrame:
    """Merge per-chunk aggregates, adding the lead changes at chunk boundaries and the between-chunk variance."""
    game_window = games.earlier_chunks.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    play_count = col("plays")
    chunk_mean = col("mean")
    prev_home_leads = last("home_leads_last", ignorenulls=True).over(
        games.earlier_chunks
    )
    # Partition by the first key only, so a downstream latest-fetch selection can reuse the partitioning.
    adjusted_stats = chunk_stats.repartition(games.keys[0]).withColumns(
        {
            "changes": col("changes")
            + indicator(col("home_leads_first") != prev_home_leads),
            "share": play_count / F.sum(play_count).over(game_window),
            "offset": chunk_mean
            - F.sum(play_count * chunk_mean).over(game_window)
            / F.sum(play_count).over(game_window),
        }
    )
    return adjusted_stats.groupBy(*games.keys).agg(
        F.max("highest").alias("highest"),
        F.min("lowest").alias("lowest"),
        F.sum("changes").alias("changes"),
        F.sum(col("share") * (col("variance") + col("offset") ** 2)).alias("variance"),
    )


def labels_for_games(
    schedule: DataFrame, labels: DataFrame, threshold: int = LEAD_THRESHOLD
) -> DataFrame:
    """Return a label row with ``game_date`` for every scheduled game, with nulls for unlabelled games."""
    joined_df = schedule.select("game_id", "game_date").join(labels, "game_id", "left")
    return joined_df.withColumn("threshold", coalesce("threshold", lit(threshold)))


def label_statistics(labels: DataFrame) -> DataFrame:
    """Return one summary row: the positive label rate over all games, and each measure's mean over labelled games."""
    return _aggregate_label_statistics(labels, by=())


def label_statistics_by_season(
    labels: DataFrame, schedule: DataFrame, seasons: Sequence[str] = SEASONS
) -> DataFrame:
    """Return ``label_statistics`` for scope ``all`` and each of ``seasons`` that has games. Scans ``labels`` twice."""
    scopes = schedule.filter(col("season").isin(*seasons)).select(
        "game_id", col("season").alias("scope")
    )
    season_stats = _aggregate_label_statistics(
        labels.join(scopes, "game_id"), by=("scope",)
    )
    return season_stats.unionByName(
        label_statistics(labels).withColumn("scope", lit("all"))
    )


def _aggregate_label_statistics(labels: DataFrame, by: Sequence[str]) -> DataFrame:
    return labels.groupBy(*by).agg(
        count("*").alias("total_games"),
        count_if(LABEL).alias("both_teams_led_count"),
        ratio_or_zero(count_if(LABEL), count("*")).alias("both_teams_led_pct"),
        avg("home_max_lead").alias("avg_home_max_lead"),
        avg("away_max_lead").alias("avg_away_max_lead"),
        avg("total_lead_changes").alias("avg_lead_changes"),
        avg("game_volatility_score").alias("avg_volatility"),
    )


def label_histograms(labels: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count games per equal-width bin of each measure, including empty bins. Scans ``labels`` twice.

    The last bin includes the maximum. A constant measure is given a range of width 1 centred on its value.
    """
    values = (
        labels.select(*(col(name).cast("double") for name in MEASURES))
        .unpivot([], list(MEASURES), "measure", "value")
        .filter(col("value").isNotNull())
    )
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = values.groupBy("measure").agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )
    low = col("low")
    span = col("high") - col("low")
    # Safe to broadcast: ``ranges`` has one row per measure, and ``counts`` at most one per measure and bin.
    counts = (
        values.join(broadcast(ranges), "measure")
        .groupBy(
            "measure",
            least(floor((col("value") - low) * bins / span), lit(bins - 1)).alias(
                "bin"
            ),
        )
        .count()
    )
    return (
        ranges.withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
        .join(broadcast(counts), ["measure", "bin"], "left")
        .select(
            "measure",
            "bin",
            (low + col("bin") * span / bins).alias("bin_start"),
            (low + (col("bin") + 1) * span / bins).alias("bin_end"),
            coalesce("count", lit(0)).alias("games"),
        )
    )


def rates_by_threshold(labels: DataFrame, highest: int = MAX_THRESHOLD) -> DataFrame:
    """Compute the fraction of labelled games in which both teams led by each threshold from 1 to ``highest``.

    Games are pre-aggregated by the smaller of their two maximum leads, so each is labelled and scanned only once.
    """
    threshold_reached = least("home_max_lead", "away_max_lead", lit(highest))
    game_count = F.sum("count")
    both_led_count = F.sum(col("count") * indicator(col("reached") >= col("threshold")))
    return (
        labels.filter(col("home_max_lead").isNotNull())
        .groupBy(threshold_reached.alias("reached"))
        .count()
        .withColumn("threshold", explode(sequence(lit(1), lit(highest))))
        .groupBy("threshold")
        .agg(
            game_count.alias("labelled_games"),
            both_led_count.alias("both_led_games"),
            (both_led_count / game_count).alias("both_led_rate"),
        )
    )
