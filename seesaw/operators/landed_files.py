"""Parse landed CSV files, given as rows of ``path`` and ``content``, into typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, regexp_extract, substring_index
from pyspark.sql.types import DataType, DateType, IntegralType, StructType

from seesaw.functions.feed_text import parse_home_abbreviation
from seesaw.operators.csv_files import parse_lines, with_lines
from seesaw.operators.fetches import first_per_key
from seesaw.operators.play_files import HEADERS, header_layout
from seesaw.sources.schemas import BOX_SCORE_STATS, FEED_SCHEMAS

# File name regex for each feed. The capture group is the season for game lists and the game id for all other files.
FILE_NAME_PATTERNS = {
    "games": r"games_([^/]*)\.csv",
    "plays": r"([^/]*)\.csv",
    "box_teams": r"([^/]*)_team\.csv",
    "box_players": r"([^/]*)_players\.csv",
}

# CSV headers that differ from the uppercased column name.
_HEADER_OVERRIDES = {**HEADERS, "period_no": "PERIOD", "remark": "COMMENT"}
_DERIVED_COLUMNS = {"season", "seq", "home_abbr", "fetched_at"}


def filter_feed_files(files: DataFrame, feed: str) -> DataFrame:
    """Filter to files matching the feed's name pattern, and extract the season or game id as ``file_key``."""
    path_pattern = rf"(?:\A|/){FILE_NAME_PATTERNS[feed]}\z"
    return files.filter(col("path").rlike(path_pattern)).withColumn(
        "file_key", regexp_extract("path", path_pattern, 1)
    )


def parse_feed_lines(files: DataFrame, feed: str) -> DataFrame:
    """Parse the files selected by ``filter_feed_files`` into the feed's schema, using each file's own header.

    ``season`` is the first path segment, and ``layout`` is the score layout inferred from the header. Values that
    cannot be cast to their column's type become null. See ``parse_lines`` for further details.
    """
    metadata_cols = {
        "season": substring_index("path", "/", 1),
        "layout": header_layout(),
    }
    feed_files = with_lines(filter_feed_files(files, feed)).withColumns(metadata_cols)
    fields = [
        field
        for field in StructType.fromDDL(FEED_SCHEMAS[feed])
        if field.name not in _DERIVED_COLUMNS
    ]
    lines = parse_lines(
        feed_files,
        {
            field.name: _HEADER_OVERRIDES.get(field.name, field.name.upper())
            for field in fields
        },
    )
    return lines.withColumns(
        {field.name: _cast_column(field.name, field.dataType) for field in fields}
    )


def deduplicate_game_listings(listings: DataFrame) -> DataFrame:
    """Keep each game's first line from the last page that lists it, and parse ``home_abbr`` from its matchup."""
    deduplicated_df = first_per_key(
        listings.filter(col("game_id").isNotNull()), ["game_id"], desc("path"), "seq"
    )
    return deduplicated_df.withColumn(
        "home_abbr", parse_home_abbreviation(col("matchup"))
    )


def with_home_abbr(play_files: DataFrame, games: DataFrame) -> DataFrame:
    """Join each game's ``home_abbr`` to its play-by-play files. It is needed to determine the sign of text margins."""
    keyed_files = filter_feed_files(
        play_files.drop("home_abbr"), "plays"
    ).withColumnRenamed("file_key", "game_id")
    return keyed_files.join(
        games.select("game_id", "home_abbr"), "game_id", "left"
    ).drop("game_id")


def select_longest_files(lines: DataFrame) -> DataFrame:
    """Return the ``path`` with the most lines for each ``file_key``, breaking ties by the greatest path."""
    line_counts = lines.groupBy("file_key", "path").count()
    return first_per_key(line_counts, ["file_key"], desc("count"), desc("path")).drop(
        "count"
    )


def _cast_column(name: str, data_type: DataType) -> Column:
    """Cast integer and date columns. ``12.0`` parses as 12, as integers with nulls are often exported as floats."""
    if isinstance(data_type, IntegralType):
        integer_pattern = "[0-9]{1,9}" if name in BOX_SCORE_STATS else "-?[0-9]+"
        return regexp_extract(name, rf"\A({integer_pattern})(?:\.0)?\z", 1).try_cast(
            data_type
        )
    if isinstance(data_type, DateType):
        return regexp_extract(
            name, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0
        ).try_cast(data_type)
    return col(name)
