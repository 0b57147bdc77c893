"""Parsing of CSV files stored as rows with a ``content`` column, using each file's own header."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    posexplode,
    size,
    split,
    when,
)

from seesaw.functions import csv_text

# Line offset for rows that hold one chunk of a file: the number of lines between the file's header and the chunk's lines.
LINES_BEFORE = "lines_before"


def with_lines(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with an array of its non-empty ``lines`` and a ``header`` array of column names."""
    if LINES_BEFORE not in files_df.columns:
        files_df = files_df.withColumn(LINES_BEFORE, lit(0).cast("bigint"))
    lines_df = files_df.withColumn("lines", csv_text.split_lines(col("content"))).drop(
        "content"
    )
    return lines_df.withColumn("header", split(get("lines", 0), ","))


def parse_lines(files_df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Parse the output of ``with_lines`` into one row per data line, with a string column per entry in ``headers``.

    ``seq`` gives the line order. A value is null if it is empty or missing from the header or line. Lines with too many
    fields or a stray quote are flagged as ``rejected``: they keep ``seq`` and the raw ``line``, but their values are null.
    """
    passthrough_cols = files_df.drop("lines", "header", LINES_BEFORE).columns
    field_indexes = {
        f"{column}_at": array_position("header", header).cast("int") - 1
        for column, header in headers.items()
    }
    fields_df = (
        files_df.withColumns({**field_indexes, "width": size("header")})
        .select(
            *passthrough_cols,
            LINES_BEFORE,
            "width",
            *field_indexes,
            posexplode("lines").alias("seq", "line"),
        )
        .filter(col("seq") > 0)
        .withColumn("fields", csv_text.split_raw_fields(col("line")))
        .withColumn(
            "rejected", col("fields").isNull() | (size("fields") > col("width"))
        )
        .withColumns(
            {
                column: when(~col("rejected"), get("fields", f"{column}_at"))
                for column in headers
            }
        )
    )
    value_cols = (
        csv_text.unquote_field(col(column)).alias(column) for column in headers
    )
    return fields_df.select(
        *passthrough_cols,
        (col(LINES_BEFORE) + col("seq")).alias("seq"),
        *value_cols,
        "rejected",
        "line",
    )
