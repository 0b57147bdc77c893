"""Deduplicate raw feeds and select their latest rows.

Feeds are append-only: a new fetch leaves stale rows in place, and any row may be duplicated. Every reduction here
starts map-side, so a single task never receives all the rows of a heavily duplicated key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from seesaw.operators.sequences import MAX_CHUNKS, chunk_rows
from seesaw.workspace import materialize, estimate_shuffle_partitions

TEAM_GAME_KEY = ("game_id", "team_id")
FETCH_KEY = ("game_id", "fetched_at")


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key when sorted by ``order_by``, preserving any null values in that row.

    Spark runs this as a window group limit: each task keeps one row per key before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def latest_per_key(df: DataFrame, keys: Sequence[str] = TEAM_GAME_KEY) -> DataFrame:
    """Return the most recently fetched row per key. A table without ``fetched_at`` is assumed to be current."""
    return (
        first_per_key(df, keys, desc("fetched_at"))
        if "fetched_at" in df.columns
        else df
    )


def latest_fetches(df: DataFrame, having: Column | None = None) -> DataFrame:
    """Return the key of each game's latest fetch. If ``having`` is given, at least one of its rows must match."""
    fetched_at = col("fetched_at")
    last_matched_at = F.max(fetched_at if having is None else when(having, fetched_at))
    fetches = df.groupBy("game_id").agg(
        F.max(fetched_at).alias("fetched_at"), last_matched_at.alias("last_met_at")
    )
    return fetches.filter(fetched_at == col("last_met_at")).select(*FETCH_KEY)


def filter_to_fetches(df: DataFrame, fetches: DataFrame) -> DataFrame:
    """Inner join to ``fetches``, which must be distinct, adding its extra columns. Duplicates in ``df`` are kept."""
    return df.join(fetches, list(FETCH_KEY)).select(
        *dict.fromkeys(df.columns + fetches.columns)
    )


def current_rows(
    df: DataFrame, id_col: str, fetches: DataFrame | None = None
) -> DataFrame:
    """Return each game's latest fetch, deduplicated on ``id_col``, for feeds where a fetch is a full game snapshot.

    Pass ``fetches`` to restrict the result to a subset of ``latest_fetches``.
    """
    latest_df = filter_to_fetches(
        df, latest_fetches(df) if fetches is None else fetches
    )
    return first_per_key(latest_df, ["game_id", id_col], "fetched_at")


def partial_counts(df: DataFrame, group_cols: Sequence[str], id_col: str) -> DataFrame:
    """Return partial counts of rows (``n_rows``) and distinct ids (``n_distinct``) that sum to each group's totals.

    The integer ids in ``id_col`` are packed into 64-bit bitmaps, so a range of nearby ids is shuffled as a single row.
    """
    numeric_id = col(id_col).cast("bigint")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), numeric_id.bitwiseAND(63).cast("int")
    )
    return (
        df.groupBy(*group_cols, shiftright(numeric_id, 6))
        .agg(
            count("*").alias("n_rows"), bit_count(bit_or(bit_mask)).alias("n_distinct")
        )
        .select(*group_cols, "n_rows", "n_distinct")
    )


def fetch_sizes(df: DataFrame, id_col: str) -> DataFrame:
    """Compute and materialize ``n_rows`` and ``n_distinct`` for each fetch."""
    totals = (F.sum(name).alias(name) for name in ("n_rows", "n_distinct"))
    return materialize(
        partial_counts(df, FETCH_KEY, id_col).groupBy(*FETCH_KEY).agg(*totals)
    )


def fetch_lengths(df: DataFrame) -> DataFrame:
    """Return ``fetch_sizes`` with a null ``n_distinct``, for feeds whose sparse ids are expensive to count.

    ``current_rows_in_bulk`` then pre-deduplicates every fetch that is larger than a chunk.
    """
    row_counts = df.groupBy(*FETCH_KEY).agg(count("*").alias("n_rows"))
    return materialize(row_counts).withColumn("n_distinct", lit(None).cast("bigint"))


def current_rows_in_bulk(
    df: DataFrame, id_col: str, fetches: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Compute ``current_rows`` for most of a feed and all its columns, using its ``fetch_sizes`` to handle skew.

    One shuffle serves both the join to ``fetches`` and the deduplication, with bounded partition sizes. Fetches larger
    than a chunk are salted by id range. Only those fetches are broadcast, and there are at most ``MAX_CHUNKS`` of them.
    Duplicates get the same salt, so a fetch with more than a chunk of duplicates is deduplicated first.
    """
    spark = df.sparkSession
    row_count = col("n_rows")
    duplicate_count = col("n_rows") - coalesce("n_distinct", lit(0))
    total_rows, max_duplicates = (
        value or 0
        for value in sizes.agg(F.sum(row_count), F.max(duplicate_count)).first()
    )
    rows_per_salt = max(chunk_rows(spark), total_rows // MAX_CHUNKS)
    output_cols = dict.fromkeys(df.columns + fetches.columns)
    if max_duplicates > rows_per_salt:
        duplicate_heavy_fetches = broadcast(
            sizes.filter(duplicate_count > rows_per_salt).select(*FETCH_KEY)
        )
        deduplicated_df = first_per_key(
            df.join(duplicate_heavy_fetches, list(FETCH_KEY), "left_semi"),
            [*FETCH_KEY, id_col],
            id_col,
        )
        df = df.join(duplicate_heavy_fetches, list(FETCH_KEY), "left_anti").unionByName(
            deduplicated_df
        )

    large_fetches = broadcast(
        sizes.filter(row_count > rows_per_salt).select(
            *FETCH_KEY, ceil(row_count / rows_per_salt).alias("_shares")
        )
    )
    num_salts = coalesce("_shares", lit(1))
    join_keys = [*FETCH_KEY, "_share"]
    num_partitions = estimate_shuffle_partitions(spark, total_rows)

    def salt_and_repartition(input_df: DataFrame, salt: Column) -> DataFrame:
        salted_df = input_df.join(large_fetches, list(FETCH_KEY), "left").withColumn(
            "_share", salt
        )
        return salted_df.drop("_shares").repartition(num_partitions, *join_keys)

    salted_rows = salt_and_repartition(
        df, pmod(xxhash64(shiftright(id_col, 6)), num_salts)
    )
    salted_fetches = salt_and_repartition(
        fetches, explode(sequence(lit(0), num_salts - 1))
    )
    # Game ids share a prefix, so using a hash as the leading sort key avoids most full-row comparisons.
    latest_df = salted_rows.join(
        salted_fetches.hint("shuffle_hash"), join_keys
    ).withColumn("_hash", xxhash64(*join_keys))
    id_window = Window.partitionBy("_hash", *join_keys).orderBy(id_col)
    is_first_occurrence = (F.row_number().over(id_window) == 1) | ~col(
        id_col
    ).eqNullSafe(lag(id_col).over(id_window))
    return (
        latest_df.withColumn("_is_first_copy", is_first_occurrence)
        .filter("_is_first_copy")
        .select(*output_cols)
    )
