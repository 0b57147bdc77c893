"""Season and date expressions. A season starts on 1 October and is formatted like ``2023-24``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    format_string,
    length,
    month,
    regexp_extract,
    when,
    year,
)

SEASON_START_MONTH = 10
SEASON_END_MONTH = 4

# Date formats for requests to the statistics provider and for file names.
REQUEST_DATE_FORMAT = "MM/dd/yyyy"
FILE_DATE_FORMAT = "yyyy-MM-dd"

_SEASON_PATTERN = r"\A([0-9]{4})-([0-9]{4}|[0-9]{2})\z"


def season_for_date(date_col: Column) -> Column:
    """Return the season that a date falls in, or null for a null date."""
    start_year = year(date_col) - (month(date_col) < SEASON_START_MONTH).cast("int")
    return when(
        date_col.isNotNull(),
        format_string("%04d-%02d", start_year, (start_year + 1) % 100),
    )


def in_season(date_col: Column) -> Column:
    """Return whether a date falls in the playing months, October to April."""
    return (month(date_col) >= SEASON_START_MONTH) | (
        month(date_col) <= SEASON_END_MONTH
    )


def season_start_year(season: Column) -> Column:
    """Parse the start year from ``2023-24`` or ``2023-2024``. Return null unless the text names two consecutive years."""
    start_year = regexp_extract(season, _SEASON_PATTERN, 1).try_cast("int")
    end_year = regexp_extract(season, _SEASON_PATTERN, 2)
    expected_end_year = when(length(end_year) == 2, (start_year + 1) % 100).otherwise(
        start_year + 1
    )
    return when(end_year.try_cast("int") == expected_end_year, start_year)


def format_month(col_name: str) -> Column:
    """Format a date or timestamp column as a calendar month, like ``2024-03``."""
    return date_format(col(col_name).cast("date"), "yyyy-MM")
