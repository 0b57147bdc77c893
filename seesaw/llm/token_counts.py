"""Count tokens per document from the piece counts of distinct pre-tokens, without materialising its token ids."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    floor,
    inline,
    lit,
    log2,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
)

from seesaw.llm.arrays import (
    RaggedArray,
    apply_text_udf,
    iter_text_batches,
    to_struct_array,
    count_values_per_row,
)
from seesaw.llm.frames import select_as, store, stored
from seesaw.llm.tokenizer import Tokenizer
from seesaw.workspace import ship_library

MAX_COMMON_PRE_TOKEN_BYTES = 32


@stored
def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    common_pre_tokens: int = 500_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, UTF-8 size (``n_bytes``) and token count (``n_tokens``) of each input row.

    BOS, EOS and padding tokens are not counted. Each distinct pre-token in the corpus is encoded once, and its piece
    count is joined to its frequency in each document. Up to ``common_pre_tokens`` of the most frequent pre-tokens of at
    most 32 bytes are sent to every task for a map-side join, which keeps hot keys and most rows out of the shuffle. The
    rest use a shuffle join, so this setting does not affect the result.

    Null and empty texts have zero bytes and tokens, and long texts are never truncated. Ids may be null or duplicated.
    Other columns are ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.load(tokenizer_file)
    docs = select_as(docs, id=id_column, text=text_column)
    vocabulary = store(_build_pre_token_vocabulary(docs, tokenizer))

    map_side_join = partial(
        _join_common, tokenizer, _select_most_frequent(vocabulary, common_pre_tokens)
    )
    doc_counts = select_as(
        docs,
        id="id",
        n_bytes=coalesce(octet_length("text"), lit(0)).cast("long"),
        tokens=apply_text_udf(
            spark,
            map_side_join,
            "text",
            "common long, rare array<struct<pre_token: string, uses: long>>",
        ),
    )
    doc_counts = store(doc_counts.withColumn("number", monotonically_increasing_id()))

    rare_pre_tokens = doc_counts.select("number", inline("tokens.rare")).join(
        vocabulary.drop("uses"), "pre_token"
    )
    rare_counts = rare_pre_tokens.groupBy("number").agg(
        F.sum(col("uses") * col("pieces")).alias("rare")
    )
    n_tokens = col("tokens.common") + coalesce("rare", lit(0))
    totals = select_as(
        doc_counts.join(rare_counts, "number", "left"),
        id="id",
        n_bytes="n_bytes",
        n_tokens=n_tokens,
    )
    return totals.withColumnRenamed("id", id_column)


def _build_pre_token_vocabulary(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct ``pre_token`` with its corpus frequency (``uses``) and piece count (``pieces``)."""

    def count_frequencies(batches):
        for texts in (
            chunk for batch in batches for chunk in iter_text_batches(batch["text"])
        ):
            pre_tokens = tokenizer.pre_tokens(texts)
            yield pa.record_batch(
                {
                    "pre_token": pre_tokens.vocabulary,
                    "uses": np.bincount(pre_tokens.codes.values),
                }
            )

    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(tokenizer.count_pieces(pre_tokens), pa.int32())

    ship_library(docs.sparkSession)
    partial_counts = select_as(docs, text=make_valid_utf8("text")).mapInArrow(
        count_frequencies, "pre_token string, uses long"
    )
    frequencies = partial_counts.groupBy("pre_token").agg(F.sum("uses").alias("uses"))
    return frequencies.withColumn("pieces", arrow_udf(count_pieces, "int")("pre_token"))


def _select_most_frequent(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent short pre-tokens, using a frequency histogram to avoid a sort."""
    frequency_bin = floor(log2("uses") * 8)
    short_pre_tokens = vocabulary.filter(
        octet_length("pre_token") <= MAX_COMMON_PRE_TOKEN_BYTES
    )
    selected_bins, remaining = [], limit
    for bin_id, count in sorted(
        short_pre_tokens.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        if (remaining := remaining - count) < 0:
            break
        selected_bins.append(bin_id)
    return (
        short_pre_tokens.filter(frequency_bin.isin(selected_bins))
        .select("pre_token", "pieces")
        .toArrow()
        .combine_chunks()
    )


def _join_common(
    tokenizer: Tokenizer, common: pa.Table, texts: pa.Array
) -> pa.StructArray:
    """For each text, return the token count of its common pre-tokens and the frequency of each rare pre-token."""
    pre_tokens = tokenizer.pre_tokens(texts)
    vocab_indices = (
        pc.index_in(common["pre_token"], pre_tokens.vocabulary).fill_null(-1).to_numpy()
    )
    piece_counts = np.full(len(pre_tokens.vocabulary), -1, np.int32)
    piece_counts[vocab_indices[vocab_indices >= 0]] = common["pieces"].to_numpy()[
        vocab_indices >= 0
    ]

    is_rare = pre_tokens.codes.looked_up(piece_counts < 0)
    rare_codes, counts = count_values_per_row(
        RaggedArray.of_lengths(pre_tokens.codes.values[is_rare.values], is_rare.sums()),
        len(piece_counts) + 1,
    )
    frequencies = to_struct_array(
        pre_token=pre_tokens.vocabulary.take(rare_codes.values), uses=counts
    )
    return to_struct_array(
        common=pre_tokens.codes.looked_up(np.maximum(piece_counts, 0)).sums(),
        rare=pa.ListArray.from_arrays(rare_codes.offsets.astype(np.int32), frequencies),
    )
