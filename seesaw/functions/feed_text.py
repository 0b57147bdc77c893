"""Parsers for the feeds' matchup, score and lead text fields. Malformed input yields null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    substring_index,
    trim,
    upper,
    when,
)

_SCORE_PATTERN = r"\A *[+-]?[0-9]{1,9}(?:\.[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,9}\z"


def is_home(matchup: Column) -> Column:
    """Return whether the row is the home team's. Away rows have the form ``OWN @ OPP``; all others count as home."""
    return ~coalesce(matchup.contains("@"), lit(False))


def last_word(text: Column) -> Column:
    """Return the last space-separated word, or an empty string if there is none."""
    return substring_index(trim(text), " ", -1)


def parse_home_abbreviation(matchup: Column) -> Column:
    """Extract the uppercase home team abbreviation from ``OWN vs. OPP`` or ``OWN @ OPP``, or null for blank text."""
    abbr = when(is_home(matchup), substring_index(trim(matchup), " ", 1)).otherwise(
        last_word(matchup)
    )
    return nullif(upper(abbr), lit(""))


def parse_score(text: Column) -> Column:
    """Parse a running score such as ``12``, ``12.0`` or `` 12 `` as a double."""
    return when(text.rlike(_SCORE_PATTERN), text.try_cast("double"))


def _parse_trailing_integer(text: Column) -> Column:
    token = last_word(text)
    return when(token.rlike(_INTEGER_PATTERN), token.try_cast("bigint"))


def parse_lead(text: Column) -> Column:
    """Extract the lead from ``<team> <lead>`` text such as ``KXGNJ 5``, regardless of which team leads."""
    return when(trim(text).contains(" "), _parse_trailing_integer(text))


def parse_home_margin(text: Column, home_abbr: Column) -> Column:
    """Parse the home margin from ``TIE``, a signed number, or ``<team> <lead>``.

    If ``home_abbr`` is null, the leading team is assumed to be the home team.
    """
    trimmed = trim(text)
    away_leads = trimmed.contains(" ") & (substring_index(trimmed, " ", 1) != home_abbr)
    return when(trimmed == "TIE", 0).otherwise(
        _parse_trailing_integer(text) * when(away_leads, -1).otherwise(1)
    )
