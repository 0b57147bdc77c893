"""Read CSV files from a landing folder with the layout written by the downloader::

<season>/games_<season>.csv, or paginated as games_<season>_<page>.csv
<season>/play_by_play/<game_id>.csv
<season>/boxscores/<game_id>_team.csv and <game_id>_players.csv
incremental/<date>/play_by_play/... and incremental/<date>/boxscores/...
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    expr,
    first,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    struct,
    when,
)

from seesaw.operators.csv_files import LINES_BEFORE
from seesaw.operators.sequences import chunk_rows
from seesaw.workspace import materialize

# Files up to this size are read whole, avoiding a shuffle. The threshold affects the query plan, never the result.
MAX_WHOLE_FILE_BYTES = 8 << 20

# Maps each feed to its file name glob and a regex for the path relative to the season or date folder.
_FILE_PATTERNS = {
    "games": ("games_*.csv", "[^/]+"),
    "plays": ("*.csv", "play_by_play/[^/]+"),
    "box_teams": ("*_team.csv", "boxscores/[^/]+"),
    "box_players": ("*_players.csv", "boxscores/[^/]+"),
}
_CHUNK_KEY = ["location", "block", "run"]


def read_landing_files(
    spark: SparkSession,
    folder: str,
    feed: str,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read a feed's files into rows of ``path``, ``content`` and ``fetched_at`` (the file modification time).

    Files larger than ``whole_file_bytes`` are read by multiple tasks and returned in chunks. Each chunk starts with
    the file's header and stores its line offset in ``LINES_BEFORE``. A leading byte order mark (BOM) and a trailing
    carriage return are stripped. Files from other feeds are not opened, and Spark does not list zero-byte files.
    """
    file_glob, subpath_regex = _FILE_PATTERNS[feed]
    path_regex = rf"((?:incremental/)?[^/]+/{subpath_regex})\z"
    file_path = col("_metadata.file_path")
    is_small_file = col("_metadata.file_size") <= whole_file_bytes

    def scan(whole: bool) -> DataFrame:
        text_df = spark.read.text(
            folder,
            whole,
            lineSep="\n",
            recursiveFileLookup=True,
            pathGlobFilter=file_glob,
        )
        # Spark already strips the BOM when reading line by line.
        strip_regex = r"\A\uFEFF|\r\z" if whole else r"\r\z"
        return text_df.filter(
            file_path.rlike(path_regex) & (is_small_file == whole)
        ).select(
            regexp_extract(file_path, path_regex, 1).alias("path"),
            regexp_replace("value", strip_regex, "").alias("content"),
            col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("fetched_at"),
            file_path.alias("location"),
            col("_metadata.file_block_start").alias("block"),
        )

    files_df = (
        scan(whole=True).drop(*_CHUNK_KEY).withColumn(LINES_BEFORE, lit(0).cast("long"))
    )
    lines_df = scan(whole=False)
    return (
        files_df
        if lines_df.isEmpty()
        else files_df.union(_group_lines_into_chunks(lines_df).select(files_df.columns))
    )


def _group_lines_into_chunks(lines_df: DataFrame) -> DataFrame:
    """Group each file's lines into chunks of bounded size, ordered by block offset and then by read order."""
    non_empty_line = when(col("content") != "", struct("place", "content"))
    chunks_df = (
        lines_df.withColumn("place", monotonically_increasing_id())
        .withColumn("run", expr(f"place div {chunk_rows(lines_df.sparkSession)}"))
        .groupBy(*_CHUNK_KEY, "path", "fetched_at")
        .agg(sort_array(collect_list(non_empty_line))["content"].alias("lines"))
    )
    chunks_df = materialize(
        chunks_df.withColumns({"size": size("lines"), "opening": get("lines", 0)})
    )

    preceding_chunks_window = (
        Window.partitionBy("location")
        .orderBy("block", "run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_metadata_df = chunks_df.select(
        *_CHUNK_KEY,
        first("opening", ignorenulls=True)
        .over(preceding_chunks_window)
        .alias("header"),
        greatest(F.sum("size").over(preceding_chunks_window) - 1, lit(0)).alias(
            LINES_BEFORE
        ),
    )
    return chunks_df.join(materialize(chunk_metadata_df), _CHUNK_KEY).withColumn(
        "content", concat_ws("\r\n", "header", "lines")
    )
