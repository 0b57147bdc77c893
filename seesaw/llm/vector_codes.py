"""Compress embeddings to a few bytes each with product quantisation, using exact integer arithmetic.

Each vector is split into subvectors (``parts``), and each subvector is replaced by the index of the nearest centroid in
its codebook. The codebooks are trained with k-means on all vectors. For each block of vectors, one ``BallTree`` per
subspace is built once and stored. Each k-means iteration reads the trees and shuffles only the per-task partial sums
for each centroid. Vectors are never shuffled, and the result does not depend on how rows are partitioned into blocks.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    col,
    concat,
    lit,
    size,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, StructType

from seesaw.llm.arrays import RaggedArray, to_matrix, utf8_bytes
from seesaw.llm.ball_tree import BallTree, Codebook
from seesaw.llm.frames import select_as, store, unwrap_rows
from seesaw.llm.vectors import is_finite, quantise
from seesaw.sources import files
from seesaw.workspace import ship_library

# A centroid index must fit in one byte.
MAX_ENTRIES = 256

_CODEBOOKS_FILE = "_codebooks.json"


@dataclass(frozen=True)
class Codebooks:
    """Product quantisation codebooks. ``entries[part, index]`` is a centroid in integer units of ``1 / steps``."""

    entries: np.ndarray
    steps: int

    def sha256(self) -> str:
        """Return a digest of all components as comma-separated decimals, so codes can identify their codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()


@dataclass(frozen=True)
class TreeConfig:
    """Ball tree sizes. These only affect performance: small leaves help when the vectors are tightly clustered."""

    block_rows: int = 16_384
    leaf_points: int = 64


def compress_vectors(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = MAX_ENTRIES,
    rounds: int = 4,
    steps: int = 1024,
    carry: Sequence[str] = (),
    trees: TreeConfig = TreeConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> tuple[DataFrame, Codebooks]:
    """Train codebooks on all vectors, and return each vector's ``code`` and ``error`` along with the codebooks.

    Each component x is quantised to ``floor(steps * x)``. Centroids are initialised from the vectors with the smallest
    ids. Each iteration moves a centroid to the mean of its assigned subvectors, rounded down. Centroids of empty
    clusters are unchanged, and ties are broken by the lower index. ``code`` has one byte per subvector, and ``error``
    is the squared reconstruction error in quantised units. The id and the ``carry`` columns are passed through unless
    they are named ``code`` or ``error``.

    Vectors that are null or contain a null or non-finite component are dropped. Short and empty vectors are zero-padded
    to the maximum length, rounded up to a multiple of ``parts``. Duplicate rows all count, rows with equal ids are
    ordered by vector, and null ids sort last. With fewer vectors than ``entries``, the codebooks have one centroid per
    vector, so empty input produces no codes and empty codebooks. Raises ValueError if distances could overflow 64 bits.
    """
    if parts < 1 or rounds < 0 or not 0 < entries <= MAX_ENTRIES:
        raise ValueError(
            f"parts must be positive, rounds not negative, and entries from 1 to {MAX_ENTRIES}"
        )
    quantised_df = _quantise_vectors(vectors, steps, carry, id_column, vector_column)
    subvector_dim = max(math.ceil(_max_vector_length(quantised_df) / parts), 1)
    quantised_df = _pad_vectors(quantised_df, parts * subvector_dim)
    seed_vectors = (
        quantised_df.select("id", "steps")
        .orderBy(col("id").asc_nulls_last(), "steps")
        .limit(entries)
        .toArrow()
    )
    initial_centroids = (
        RaggedArray.of_lists(seed_vectors["steps"])
        .values.reshape(-1, parts, subvector_dim)
        .swapaxes(0, 1)
    )

    blocks = store(_build_blocks(quantised_df, parts, trees))
    codebooks = Codebooks(initial_centroids, steps)
    for _ in range(rounds if seed_vectors.num_rows else 0):
        codebooks = _refine_codebooks(blocks, codebooks)
    return _codes(blocks, codebooks), codebooks


def encode_vectors(
    vectors: DataFrame,
    codebooks: Codebooks,
    carry: Sequence[str] = (),
    trees: TreeConfig = TreeConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Encode vectors with existing codebooks, producing the same columns as ``compress_vectors``.

    Raises ValueError if the codebooks are empty or a vector is longer than they support.
    """
    parts, entries, subvector_dim = codebooks.entries.shape
    quantised_df = _quantise_vectors(
        vectors, codebooks.steps, carry, id_column, vector_column
    )
    if not entries or _max_vector_length(quantised_df) > parts * subvector_dim:
        raise ValueError(
            f"the codebooks have {entries} entries for vectors of up to {parts * subvector_dim} components"
        )
    return _codes(
        _build_blocks(_pad_vectors(quantised_df, parts * subvector_dim), parts, trees),
        codebooks,
    )


def decode_vectors(
    codes: DataFrame, codebooks: Codebooks, vector_column: str = "embedding"
) -> DataFrame:
    """Add the vector reconstructed from each ``code``, using quantisation bin midpoints. Null codes decode to null."""
    parts, _, subvector_dim = codebooks.entries.shape

    def decode(batch: pa.Array) -> pa.Array:
        indices = utf8_bytes(batch.drop_null()).values.reshape(-1, parts)
        components = (
            codebooks.entries[np.arange(parts), indices].ravel() + 0.5
        ) / codebooks.steps
        decoded = RaggedArray.of_lengths(
            components,
            batch.is_valid().to_numpy(zero_copy_only=False) * parts * subvector_dim,
        )
        return pa.ListArray.from_arrays(
            decoded.offsets.astype(np.int32), components, mask=batch.is_null()
        )

    ship_library(codes.sparkSession)
    return codes.withColumn(vector_column, arrow_udf(decode, "array<double>")("code"))


def write_codes(codes: DataFrame, codebooks: Codebooks, path: str) -> None:
    """Write codes to a new directory. The codebooks file is written last and serves as the completion marker."""
    codes.write.parquet(path)
    centroid_fields = {
        "shape": codebooks.entries.shape,
        "components": codebooks.entries.ravel().tolist(),
    }
    payload = {
        "steps": codebooks.steps,
        "sha256": codebooks.sha256(),
        **centroid_fields,
    }
    files.create_text(
        codes.sparkSession, f"{path}/{_CODEBOOKS_FILE}", json.dumps(payload)
    )


def read_codes(spark: SparkSession, path: str) -> tuple[DataFrame, Codebooks]:
    """Read the output of ``write_codes`` to decode or extend it. Raises ValueError on a codebook checksum mismatch."""
    payload = json.loads(files.read_text(spark, f"{path}/{_CODEBOOKS_FILE}"))
    codebooks = Codebooks(
        np.array(payload["components"], np.int64).reshape(payload["shape"]),
        payload["steps"],
    )
    if codebooks.sha256() != payload["sha256"]:
        raise ValueError(f"the codebooks at {path} do not match their digest")
    return spark.read.parquet(path), codebooks


def _quantise_vectors(
    vectors: DataFrame,
    steps: int,
    carry: Sequence[str],
    id_column: str,
    vector_column: str,
) -> DataFrame:
    valid_df = vectors.filter(is_finite(vector_column))
    return select_as(
        valid_df,
        row=struct(id_column, *carry),
        id=id_column,
        steps=quantise(vector_column, steps),
    )


def _max_vector_length(df: DataFrame) -> int:
    """Return the maximum vector length, checking in the same pass that squared distances cannot overflow."""
    stats = df.agg(
        F.max(size("steps")), F.min(array_min("steps")), F.max(array_max("steps"))
    ).first()
    max_length, min_value, max_value = (value or 0 for value in stats)
    if max_length * (2 * max(-min_value, max_value)) ** 2 >= 2**63:
        raise ValueError(
            f"components from {min_value} to {max_value} steps are too large; choose fewer steps"
        )
    return max_length


def _pad_vectors(df: DataFrame, length: int) -> DataFrame:
    return df.withColumn(
        "steps",
        concat("steps", array_repeat(lit(0).cast("long"), length - size("steps"))),
    )


def _build_blocks(df: DataFrame, parts: int, trees: TreeConfig) -> DataFrame:
    """Return one row per block, with its pass-through columns (``rows``) and one tree per subspace (``trees``)."""

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, trees.block_rows):
                block = batch.slice(start, trees.block_rows)
                ball_trees = [
                    BallTree.build(subvectors, trees.leaf_points)
                    for subvectors in np.hsplit(to_matrix(block["steps"]), parts)
                ]
                rows = pa.ListArray.from_arrays([0, block.num_rows], block["row"])
                yield pa.record_batch(
                    {"rows": rows, "trees": [[tree.to_bytes() for tree in ball_trees]]}
                )

    ship_library(df.sparkSession)
    schema = (
        StructType()
        .add("rows", ArrayType(df.schema["row"].dataType))
        .add("trees", ArrayType(BinaryType()))
    )
    return df.select("row", "steps").mapInArrow(build_trees, schema)


def _deserialise_trees(block: pa.ListScalar) -> list[BallTree]:
    return [BallTree.from_bytes(tree_bytes) for tree_bytes in block.as_py()]


def _refine_codebooks(blocks: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one k-means iteration. Each task's shuffle output and the collected result are only codebook-sized."""
    parts, entries, subvector_dim = codebooks.entries.shape
    shape = parts, entries, subvector_dim + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sub_codebooks = [Codebook(centroids) for centroids in codebooks.entries]
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            for block in batch["trees"]:
                totals += [
                    tree.totals(codebook)
                    for tree, codebook in zip(
                        _deserialise_trees(block), sub_codebooks, strict=True
                    )
                ]
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": flat_indices, "total": totals.ravel()[flat_indices]}
        )

    partial_totals = blocks.select("trees").mapInArrow(
        aggregate_partition, "cell long, total long"
    )
    flat_indices, values = (
        column.to_numpy()
        for column in partial_totals.groupBy("cell").sum("total").toArrow().columns
    )
    totals = np.zeros(shape, np.int64)
    totals.put(flat_indices, values)
    sums, counts = totals[..., :-1], totals[..., -1:]
    return replace(
        codebooks,
        entries=np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries),
    )


def _codes(blocks: DataFrame, codebooks: Codebooks) -> DataFrame:
    def assign_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_codebooks = [Codebook(centroids) for centroids in codebooks.entries]
        for batch in batches:
            for rows, block in zip(batch["rows"], batch["trees"], strict=True):
                assignments = [
                    tree.nearest(codebook)
                    for tree, codebook in zip(
                        _deserialise_trees(block), sub_codebooks, strict=True
                    )
                ]
                indices, errors = np.transpose(assignments, (1, 2, 0))
                codes = pa.array(
                    map(bytes, indices.astype(np.uint8, order="C")), pa.binary()
                )
                yield pa.record_batch(
                    {"row": rows.values, "code": codes, "error": errors.sum(axis=1)}
                )

    schema = (
        StructType()
        .add("row", blocks.schema["rows"].dataType.elementType)
        .add("code", "binary")
    )
    encoded_df = blocks.mapInArrow(assign_codes, schema.add("error", "long"))
    return unwrap_rows(encoded_df, {"code": col("code"), "error": col("error")})
