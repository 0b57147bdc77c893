"""Strict CSV parsing for lines stored in a string column.

Spark's CSV reader applies one header to all files and silently repairs malformed quotes. Play-by-play files have
varying headers and are sometimes truncated, so their lines are validated and split here instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    when,
)

# A quoted field with doubled inner quotes, or an unquoted one. Possessive quantifiers keep matching linear on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings and drop empty lines."""
    return array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1),
    )


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a raw field. Return null if it is empty."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))
