"""Queries that run each corpus operator with production settings on a full table from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    octet_length,
    struct,
)

from seesaw.llm.embedding_dedup import near_duplicate_vectors
from seesaw.llm.filter_audit import audit_filters
from seesaw.llm.filters import compute_document_stats, standard_filters, with_labels
from seesaw.llm.frames import store
from seesaw.llm.language import fit_language_model, identify_languages
from seesaw.llm.licenses import scan_licenses
from seesaw.llm.line_dedup import dedup_lines
from seesaw.llm.minhash import MinHash, near_duplicate_groups
from seesaw.llm.mixing import plan_mix, round_robin_weights, word_count
from seesaw.llm.packing import pack_documents
from seesaw.llm.quality import fit_quality_model, score_quality
from seesaw.llm.sharding import NumberedRows, read_shards, write_shards
from seesaw.llm.token_counts import count_tokens
from seesaw.llm.tokenizer import tokenizer_path
from seesaw.llm.top_k import top_k
from seesaw.llm.vector_codes import compress_vectors
from seesaw.llm.vectors import quantise
from seesaw.workspace import create_scratch_folder

CONTEXT_TOKENS = 4096
NUM_SHARDS = 8


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan the production data mix: 150% of the total word count, round-robin weights of 5:2:1, at most two epochs."""
    return plan_mix(
        docs,
        round_robin_weights([5, 2, 1]),
        word_count("text"),
        scale=1.5,
        max_epochs=2,
    )


def pack_training_documents(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with production settings and return the pieces with their token ids."""
    return pack_documents(
        docs,
        tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        end_id=2,
        capacity=CONTEXT_TOKENS,
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using a model trained without the ``held_out`` third of the corpus."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 3 == 1
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "accepted"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that share at least 80% of their words with an earlier line."""
    return dedup_lines(
        read_documents(spark, data_dir).select("doc_id", "text"), threshold=0.8
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label, linking pairs with a cosine similarity of at least 0.98."""
    return near_duplicate_vectors(
        read_embeddings(spark, data_dir), threshold=0.98, within="label"
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    pieces = pack_training_documents(read_documents(spark, data_dir), tokenizer_dir)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with a Jaccard similarity of at least 0.85 on three-word shingles."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), MinHash(shingle_words=3, threshold=0.85)
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses as a comma-separated string, along with their most restrictive terms."""
    return scan_licenses(read_documents(spark, data_dir)).withColumn(
        "licenses", array_join("licenses", ",")
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for every 50th id, with embeddings quantized to steps of 1/256."""
    vectors = read_embeddings(spark, data_dir).withColumn(
        "embedding", quantise("embedding", 256)
    )
    return top_k(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a weakly supervised quality classifier trained on the same corpus."""
    docs = read_documents(spark, data_dir)
    return score_quality(docs, fit_quality_model(docs)).select(
        "doc_id", "quality_score", "kept"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed the context length."""
    counts = count_tokens(
        read_documents(spark, data_dir),
        tokenizer_path("piece_bpe_32k.model", tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the production mix takes from each document."""
    plan = plan_training_mix(read_documents(spark, data_dir))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each valid vector as four bytes, with its squared error, its label's total error and the codebook digest."""
    codes, codebooks = compress_vectors(
        read_embeddings(spark, data_dir), parts=4, rounds=4, carry=["label"]
    )
    codes = store(codes).withColumn("label", struct("label"))
    label_errors = store(
        codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    code = lower(F.hex("code")).alias("code")
    digest = lit(codebooks.sha256()).alias("codebooks_sha256")
    return codes.join(label_errors, "label").select(
        "vec_id", code, "error", "label_error", digest
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language, what the five standard filters remove at each step of all 120 filter orderings."""
    doc_stats = compute_document_stats(
        read_documents(spark, data_dir), part=coalesce("lang", lit(""))
    )
    doc_stats = with_labels(doc_stats, spark.read.parquet(f"{data_dir}/labels.parquet"))
    audit = audit_filters(
        doc_stats,
        standard_filters(),
        "part",
        kinds={"good": col("good"), "toxic": col("toxic")},
    )
    return audit.withColumn("filter_order", array_join("filter_order", "")).drop(
        "filter"
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards balanced by row count, then read back each document's shard, slot, size and checksum."""
    path = f"{create_scratch_folder(spark, 'shards')}/documents"
    write_shards(
        NumberedRows.in_file_order(spark, f"{data_dir}/documents.parquet"),
        path,
        NUM_SHARDS,
    )
    content = coalesce("text", lit("")).cast("binary")
    return read_shards(spark, path).select(
        "doc_id",
        (octet_length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )
