"""Ingest landed play-by-play files from the ``play_files`` feed or from ``sources.landing``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring_index, when

from seesaw.defaults import LEAD_THRESHOLD
from seesaw.operators.labels import label_statistics
from seesaw.operators.play_files import label_files, parse_play_files
from seesaw.sources.tables import CommitLog, Table, overwrite_table

log = logging.getLogger(__name__)

ACCEPTED, QUARANTINE = "accepted", "quarantine"


def ingest_files(files_df: DataFrame, output_dir: str) -> Table:
    """Parse the files and write their lines in a single pass.

    The ``ACCEPTED`` partition holds the parsed plays. ``QUARANTINE`` holds the rejected lines with their raw text.
    """
    is_rejected = col("rejected")
    lines_df = (
        parse_play_files(files_df)
        .withColumn("line", when(is_rejected, col("line")))
        .drop("layout")
    )
    partition_col = when(is_rejected, QUARANTINE).otherwise(ACCEPTED)
    table = Table(
        files_df.sparkSession, output_dir, lines_df.schema, partition_col, regroup=False
    )
    table.overwrite(lines_df)
    return table


def label_and_export(
    files_df: DataFrame, output_dir: str, threshold: int = LEAD_THRESHOLD
) -> DataFrame:
    """Write each file's label as CSV, partitioned by the first path segment, and the run's label statistics as JSON."""
    labels_df = overwrite_table(
        label_files(files_df, threshold),
        f"{output_dir}/labels",
        "csv",
        substring_index("path", "/", 1),
    )
    statistics = label_statistics(labels_df).first().asDict()
    CommitLog(files_df.sparkSession, f"{output_dir}/statistics").add(statistics)
    log.info("labelled play files: %s", statistics)
    return labels_df
