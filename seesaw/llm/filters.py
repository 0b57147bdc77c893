"""Heuristic corpus filters, expressed as conditions on per-document statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from seesaw.llm.arrays import (
    EncodedTexts,
    apply_text_udf,
    to_struct_array,
    count_values_per_row,
    utf8_bytes,
)
from seesaw.llm.frames import select_as, store

# Characters typical of markup and spam.
SYMBOLS = "#$%&*|"
# Salt the join key so that the duplicates of one text don't all land in a single task.
NUM_SALTS = 1024

_TEXT_STATS_SCHEMA = (
    "words long, distinct_words long, characters long, capitals long, symbols long"
)


def standard_filters() -> dict[str, Column]:
    """Return the standard failure conditions for the output of ``compute_document_stats``.

    A document fails if it is too short (A), is too repetitive (B), has too many uppercase letters (C), contains
    symbols (D) or is a duplicate (E).
    """
    return {
        "A": col("words") < 200,
        "B": 100 * col("distinct_words") < 50 * col("words"),
        "C": 100 * col("capitals") > 3 * col("characters"),
        "D": col("symbols") > 0,
        "E": col("is_copy"),
    }


def compute_document_stats(
    docs_df: DataFrame,
    part: Column | str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's ``id``, ``part`` and filter statistics, computed in one pass over the full texts.

    ``words`` counts tokens separated by ASCII whitespace, and ``distinct_words`` is case-sensitive. ``characters``
    counts code points, ``capitals`` those from A to Z, and ``symbols`` those in ``SYMBOLS``. ``is_copy`` is true if a
    document with a smaller id, in any part, has the same text.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text are all retained and are not
    flagged as duplicates of each other. Other columns are ignored, and empty input returns an empty result.
    """
    docs_df = select_as(
        docs_df, id=id_column, part=part, text=coalesce(text_column, lit(""))
    )
    text_stats = apply_text_udf(
        docs_df.sparkSession, _compute_text_stats, "text", _TEXT_STATS_SCHEMA
    ).alias("measures")
    stats_df = store(
        docs_df.select(
            "id", "part", unhex(sha2("text", 256)).alias("digest"), text_stats
        )
    )
    stats_df = stats_df.withColumn("salt", pmod(xxhash64("id"), lit(NUM_SALTS)))

    sort_key = struct(col("id").isNull().alias("unnamed"), "id")
    min_max_aggs = F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    digests_df = stats_df.groupBy("digest").agg(
        *min_max_aggs, collect_set("salt").alias("salts")
    )
    duplicates_df = store(
        digests_df.filter("last > first").select(
            "digest", "first", explode("salts").alias("salt")
        )
    )
    is_duplicate = coalesce(sort_key > col("first"), lit(False)).alias("is_copy")
    return stats_df.join(duplicates_df, ["digest", "salt"], "left").select(
        "id", "part", "measures.*", is_duplicate
    )


def with_labels(
    stats_df: DataFrame, labels_df: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Add ``good`` and ``toxic`` flags: true if any label row marks the document as such, null if it is unlabelled."""
    flags_df = select_as(
        labels_df, id=id_column, good=col("quality") == 1, toxic=col("toxic") == 1
    )
    flags_df = flags_df.groupBy("id").agg(
        F.max("good").alias("good"), F.max("toxic").alias("toxic")
    )
    return stats_df.join(store(flags_df), "id", "left")


def _compute_text_stats(texts: pa.Array) -> pa.StructArray:
    words = EncodedTexts.split(texts)
    text_bytes = utf8_bytes(texts)
    distinct_words, _ = count_values_per_row(words.codes, max(len(words.vocabulary), 1))
    byte_values = np.arange(256)
    return to_struct_array(
        words=words.codes.lengths,
        distinct_words=distinct_words.lengths,
        characters=pc.utf8_length(texts).cast(pa.int64()),
        capitals=text_bytes.looked_up(
            (byte_values >= ord("A")) & (byte_values <= ord("Z"))
        ).sums(),
        symbols=text_bytes.looked_up(
            np.isin(byte_values, list(SYMBOLS.encode()))
        ).sums(),
    )
