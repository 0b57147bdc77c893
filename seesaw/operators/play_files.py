"""Parse and label plays from per-game CSV files, given as rows of ``path``, ``home_abbr`` and ``content``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    get,
    lit,
    max_by,
    regexp_replace,
    size,
    substring_index,
    when,
)

from seesaw.defaults import LEAD_THRESHOLD
from seesaw.operators.csv_files import LINES_BEFORE, parse_lines, with_lines
from seesaw.operators.labels import label_sequences
from seesaw.operators.margins import (
    LAYOUTS,
    NO_LAYOUT,
    SCORES_LAYOUT,
    TEXT_LAYOUT,
    play_sequences,
)
from seesaw.operators.sequences import Sequences, chunk_rows
from seesaw.workspace import materialize, ensure_min_parallelism

# Output column name -> CSV header name.
HEADERS = {
    "home_score": "SCORE",
    "away_score": "VISITORSCORE",
    "score_margin": "SCOREMARGIN",
    "description": "DESCRIPTION",
}


def header_layout() -> Column:
    """Infer a file's score layout from its ``header``."""
    has_column = {
        column: array_contains("header", header) for column, header in HEADERS.items()
    }
    layout = when(
        has_column["home_score"] & has_column["away_score"], SCORES_LAYOUT
    ).when(has_column["score_margin"], TEXT_LAYOUT)
    return layout.otherwise(NO_LAYOUT)


def _prepare_csv_files(files: DataFrame) -> DataFrame:
    """Filter to CSV files and add their game id, lines, header and layout."""
    game_id = regexp_replace(substring_index("path", "/", -1), r"\.csv\z", "")
    csv_files = with_lines(files.filter(col("path").endswith(".csv")))
    return csv_files.withColumns({"game_id": game_id, "layout": header_layout()})


def parse_play_files(files: DataFrame) -> DataFrame:
    """Parse the CSV lines into plays, including rejected lines; see ``csv_files.parse_lines``."""
    parsed_lines = parse_lines(
        _prepare_csv_files(ensure_min_parallelism(files)), HEADERS
    )
    return parsed_lines.select(
        "path", "seq", "game_id", *HEADERS, "rejected", "home_abbr", "layout", "line"
    )


def label_files(files: DataFrame, threshold: int = LEAD_THRESHOLD) -> DataFrame:
    """Return one label row per CSV file, from its valid lines. Files without plays or score columns get null labels."""
    # If a file is split, its last split gives the total line count and is guaranteed to have the header.
    end_line = col(LINES_BEFORE) + size("lines")
    layout = get(lit(list(LAYOUTS)), max_by("layout", end_line)).alias("layout")
    file_info = materialize(
        _prepare_csv_files(files)
        .groupBy("path", "game_id")
        .agg(layout, F.max(end_line).alias("length"))
    )
    plays = parse_play_files(files).filter(~col("rejected"))
    # Computing chunk boundaries parses the files again, so only do it if a file is too long for a single task.
    all_fit_in_chunk = file_info.filter(
        col("length") > chunk_rows(files.sparkSession)
    ).isEmpty()
    sequences = (
        Sequences(("path",), ("seq",))
        if all_fit_in_chunk
        else play_sequences(plays, ["path"])
    )
    labels = label_sequences(plays, sequences, threshold)
    return (
        file_info.drop("length")
        .join(labels, "path", "left")
        .withColumn("threshold", lit(threshold).cast("bigint"))
    )
