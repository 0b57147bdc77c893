"""Five-stage pipeline from raw documents to packed training sequences, built on ``seesaw.llm``.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, including any extra ones. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, length, lit, when

from seesaw.llm import queries
from seesaw.llm.frames import stored, unwrap_rows, wrap_rows
from seesaw.llm.line_dedup import dedup_lines
from seesaw.llm.minhash import MinHash, drop_near_duplicates
from seesaw.llm.mixing import apply_mix_plan
from seesaw.llm.quality import fit_quality_model, filter_by_quality

# A document that retains less than this fraction of its characters after line dedup is dropped as a near-duplicate.
MIN_REMAINING_RATIO = 0.2


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are rejected by a quality classifier trained on this corpus.

    Rows are scored on their full text only, so duplicate rows get the same result and other columns may be null.
    """
    return filter_by_quality(docs, fit_quality_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate lines, then drop documents left with no words or too little of their text.

    The first occurrence by ``doc_id`` (nulls last) is kept. Rows with the same id and text count as one document and
    get the same output text. ``n_chars`` is recomputed.
    """
    deduped_df = dedup_lines(
        _wrap_without_text(docs).withColumn("length", length("text")), threshold=0.8
    )
    has_enough_text = (col("lines_kept") > 0) & (
        length("text") >= MIN_REMAINING_RATIO * col("length")
    )
    # Filter with a generator: Spark would push a predicate into the text reconstruction and re-split the text per line.
    return _unwrap_with_updated_text(
        deduped_df.withColumn("text", explode(when(has_enough_text, array("text"))))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of documents that share 80% of their five-word shingles.

    The row with the smallest id (nulls last) is kept. Exact duplicates are reduced to one row, and documents with no
    words are always kept.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample, upsample and truncate documents to meet each source's word budget. Copies keep their ``doc_id``.

    A null source gets its own budget, and documents with no words are dropped. ``n_chars`` is recomputed.
    """
    plan = queries.plan_training_mix(_wrap_without_text(docs))
    return _unwrap_with_updated_text(apply_mix_plan(plan))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return the chunks of the packed training sequences with their ids.

    Long texts are split into several chunks, null or empty texts yield only the EOS token, and duplicate rows are
    packed separately.
    """
    return queries.pack_training_documents(docs)


STAGES = [
    ("quality_filter", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""

    @stored
    def run_stage(docs: DataFrame, stage) -> DataFrame:
        return stage(spark, docs, sf_dir)

    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = run_stage(docs, stage)
    return docs


def _wrap_without_text(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest each row, text blanked, in a struct so outputs cannot overwrite extra columns."""
    wrapped_df = wrap_rows(docs, doc_id="doc_id", source="source", text="text")
    return wrapped_df.withColumn("row", col("row").withField("text", lit("")))


def _unwrap_with_updated_text(wrapped_df: DataFrame) -> DataFrame:
    return unwrap_rows(
        wrapped_df, {"text": col("text"), "n_chars": length("text").cast("long")}
    )
