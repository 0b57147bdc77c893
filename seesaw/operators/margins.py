"""Compute the home team's score margin at every play.

Feeds report the score in one of two layouts: both running scores, or text giving the leading team and its lead. Both
are often missing and sometimes malformed, so the last valid value is forward-filled, starting from 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    last,
    lit,
    min_by,
    posexplode,
    sort_array,
    when,
)

from seesaw.functions.feed_text import parse_score, parse_lead, parse_home_margin
from seesaw.functions.numeric import indicator
from seesaw.operators.cuts import CHUNK
from seesaw.operators.fetches import FETCH_KEY, current_rows, latest_fetches
from seesaw.operators.sequences import (
    Accumulation,
    Sequences,
    last_known,
    overall_max,
    running_sum,
)
from seesaw.workspace import materialize

# Score layouts, from least to most reliable.
LAYOUTS = ("none", "text", "scores")
NO_LAYOUT, TEXT_LAYOUT, SCORES_LAYOUT = range(len(LAYOUTS))

SCORE_COLUMNS = ("home_score", "away_score", "score_margin", "home_abbr")


def play_sequences(
    plays: DataFrame, keys: Sequence[str] = ("game_id",), row_count: int | None = None
) -> Sequences:
    """Return one sequence of plays per game, ordered by ``seq``. Pass ``row_count`` to avoid counting the rows."""
    return Sequences.of(plays, keys, ["seq"], row_count)


def play_margins(plays: DataFrame, sequences: Sequences) -> DataFrame:
    """Deduplicate plays and return each with its game's ``layout``, ``home_points``, ``away_points`` and ``margin``.

    A game's layout is the most reliable one used by any of its plays, unless the input has a ``layout`` column. Games
    without a layout get null margins. The output is partitioned and sorted by chunk, so downstream per-chunk windows
    and aggregations need no additional shuffle.
    """
    filled_plays = sequences.accumulate(
        sequences.chunked(
            sequences.thinned(extract_score_values(plays, sequences.keys))
        ),
        **score_accumulations(),
        first_copy=sequences.is_first_copy,
    )
    home, away, text_margin = (
        coalesce(name, lit(0.0)) for name in ("home", "away", "stated")
    )
    layout = col("layout")
    return filled_plays.filter("first_copy").select(
        *sequences.keys,
        CHUNK,
        "seq",
        "layout",
        home.alias("home_points"),
        away.alias("away_points"),
        when(layout == SCORES_LAYOUT, home - away)
        .when(layout == TEXT_LAYOUT, text_margin)
        .alias("margin"),
    )


def score_accumulations() -> dict[str, Accumulation]:
    """Return the accumulations for ``extract_score_values``: forward-filled scores and each game's maximum layout."""
    forward_fills = {name: last_known(col(name)) for name in ("home", "away", "stated")}
    return forward_fills | {"layout": overall_max(col("layout"))}


def extract_score_values(plays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parse plays into a few numeric columns to reduce shuffle size. Missing input columns are treated as null."""
    home, away, margin_text, home_abbr = (
        (col(name) if name in plays.columns else lit(None)).cast("string")
        for name in SCORE_COLUMNS
    )
    inferred_layout = when(coalesce(home, away).isNotNull(), SCORES_LAYOUT).when(
        margin_text.isNotNull(), TEXT_LAYOUT
    )
    return plays.select(
        *keys,
        "seq",
        (
            col("layout")
            if "layout" in plays.columns
            else inferred_layout.otherwise(NO_LAYOUT)
        ).alias("layout"),
        parse_score(home).alias("home"),
        parse_score(away).alias("away"),
        parse_home_margin(margin_text, home_abbr).alias("stated"),
    )


def score_margins(plays: DataFrame) -> DataFrame:
    """Return both running scores and the margin per play, for games whose latest fetch reports scores.

    The plays are shuffled once, by chunk, after being parsed to numbers. Chunks of the latest fetches are selected in
    the same tasks, so no join moves a long game into a single partition.
    """
    scores = plays.select(*FETCH_KEY, "seq", "home_score", "away_score")
    fetches = Sequences.in_bounded_tasks(scores, FETCH_KEY, ["seq"])
    game_window = Window.partitionBy("game_id")
    fetched_at = col("fetched_at")
    has_score = coalesce("home_score", "away_score").isNotNull()
    is_selected = (fetched_at == F.max(fetched_at).over(game_window)) & (
        fetched_at == F.max("scored_at").over(game_window)
    )
    chunks = (
        fetches.chunked(scores)
        .groupBy(*FETCH_KEY, CHUNK)
        .agg(F.max(when(has_score, fetched_at)).alias("scored_at"))
    )
    selected_chunks = fetches.dealt(
        chunks.withColumn("is_wanted", is_selected)
        .filter("is_wanted")
        .select(fetches.chunk_keys)
    )
    margins = play_margins(scores, fetches).join(
        selected_chunks.hint("shuffle_hash"), fetches.chunk_keys
    )
    margin = col("home_points") - col("away_points")
    return margins.select(
        "game_id", "seq", "home_points", "away_points", margin.alias("margin")
    )


def text_margins(plays: DataFrame) -> DataFrame:
    """Return the margin at each current play, for games that report it as text.

    ``cumulative_lead`` is the running sum of the leads that name a leading team, regardless of which team that is.
    """
    margin_text = col("score_margin")
    parsed_plays = plays.select(
        "game_id",
        "fetched_at",
        "seq",
        parse_home_margin(margin_text, col("home_abbr")).alias("stated"),
        parse_lead(margin_text).alias("lead"),
    )
    sequences = play_sequences(plays)
    filled_plays = sequences.accumulate(
        sequences.pinned(
            current_rows(
                parsed_plays,
                "seq",
                latest_fetches(plays, having=margin_text.isNotNull()),
            )
        ),
        stated=last_known(col("stated")),
        cumulative_lead=running_sum(col("lead")),
    )
    return filled_plays.select(
        "game_id", "seq", coalesce("stated", lit(0)).alias("margin"), "cumulative_lead"
    )


def lead_changes(plays: DataFrame) -> DataFrame:
    """Return the lead changes in each game's latest fetch, numbered per game. Intervening ties are ignored.

    A single sort reduces each chunk to the plays that start a run with the same leader. The leader alternates between
    runs, so each chunk's run count and first leader are enough to number the changes. The latest fetch is selected
    from the same chunk summaries.
    """
    sequences = play_sequences(plays, FETCH_KEY)
    home_leads = when(col("margin") != 0, col("margin") > 0)
    home_led = last(home_leads, ignorenulls=True).over(
        sequences.within_chunk.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_start = when(
        home_leads.isNotNull() & ~home_leads.eqNullSafe(home_led), col("seq")
    )
    chunks = materialize(
        play_margins(plays, sequences)
        .withColumn("start", run_start)
        .groupBy(*FETCH_KEY, CHUNK)
        .agg(
            sort_array(collect_list("start")).alias("starts"),
            count("start").alias("spells"),
            min_by(home_leads, "start").alias("home_first"),
        )
    )

    home_first = col("home_first")
    starts_with_change = col("opens_with_change")
    previous_leader = last(
        home_first == (col("spells") % 2 == 1), ignorenulls=True
    ).over(sequences.earlier_chunks)
    changes = greatest(col("spells") - 1, lit(0)) + starts_with_change
    offsets = (
        chunks.withColumn(
            "latest", F.max("fetched_at").over(Window.partitionBy("game_id"))
        )
        .filter(col("fetched_at") == col("latest"))
        .withColumn("opens_with_change", indicator(home_first != previous_leader))
        .select(
            *FETCH_KEY,
            CHUNK,
            starts_with_change,
            F.sum(changes).over(sequences.earlier_chunks).alias("earlier_changes"),
        )
    )
    lead_runs = chunks.join(offsets, [*FETCH_KEY, CHUNK]).select(
        "*", posexplode("starts").alias("spell", "seq")
    )
    change_no_in_chunk = col("spell") + starts_with_change
    return lead_runs.filter(change_no_in_chunk > 0).select(
        "game_id",
        "seq",
        (coalesce("earlier_changes", lit(0)) + change_no_in_chunk).alias("change_no"),
        when(home_first == (col("spell") % 2 == 0), "home")
        .otherwise("away")
        .alias("leader"),
    )


def with_summed_leads(plays: DataFrame) -> DataFrame:
    """Return the plays of games that report margin text, using ``cumulative_lead`` as the margin.

    Label the result to reproduce legacy label sets that were built by summing the reported leads.
    """
    return text_margins(plays).select(
        "game_id", "seq", col("cumulative_lead").cast("string").alias("score_margin")
    )
