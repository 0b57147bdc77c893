"""Mix data sources according to target weights, using only DataFrame functions.

Each document gets a hash key, and each source is read in key order, over multiple epochs if needed, until its budget is
reached. The key space is split into equal ranges. A document's offset is the total size of its source's earlier ranges
plus a cumulative sum within its own range, so even the largest source is sorted and summed in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    split,
    struct,
    when,
    xxhash64,
)

from seesaw.llm.frames import store, unwrap_rows, wrap_rows

type Weights = Callable[[Column], Column]


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weights:
    """Look up each source's weight by name, falling back to ``default``."""

    def get_weight(source: Column) -> Column:
        cases = (
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return coalesce(*cases, lit(float(default)))

    return get_weight


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Assign ``weights`` round-robin to the sources, sorted in code point order with nulls last."""

    def get_weight(source: Column) -> Column:
        source_index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return lit([float(weight) for weight in weights])[source_index % len(weights)]

    return get_weight


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    size: Column | str,
    scale: float = 1.0,
    max_epochs: int = 4,
    ranges: int = 1024,
    seed: int = 42,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and the amount sampled (``taken``).

    The total budget is ``scale`` times the sum of all sizes and is allocated to sources by weight. Each target is
    capped at ``max_epochs`` times the source size, and the excess is redistributed to the other sources by weight. The
    amount sampled from a source, including repeats, sums to exactly its rounded target, so one of its documents may be
    sampled partially. The result is deterministic for the same rows and ``seed``, regardless of the number of
    ``ranges`` per source.

    Null and negative sizes are treated as 0, and those rows are not sampled. Null is a valid source, and a source with
    a null or non-positive weight gets no budget. Long texts count in full. Rows with null or duplicate IDs are all
    included; ties on ID and size are broken by text hash if the text column exists. Input columns with the same name
    as an output column are overwritten. Empty input produces an empty result.
    """
    if scale < 0 or max_epochs < 1:
        raise ValueError(
            "scale must not be negative, and at least one epoch must be allowed"
        )
    size = greatest((col(size) if isinstance(size, str) else size).cast("long"), lit(0))
    content_hash = xxhash64(text_column) if text_column in docs.columns else lit(0)
    rows = wrap_rows(
        docs,
        id=id_column,
        source=struct(col(source_column).alias("name")),
        size=size,
        content=content_hash,
    )
    rows = rows.withColumn(
        "key", shiftrightunsigned(xxhash64("id", "size", lit(seed)), 11)
    )
    rows = rows.withColumn("range", expr(f"key div {2**53 // ranges + 1}"))

    range_totals = store(
        rows.groupBy("source", "range").agg(F.sum("size").alias("size"))
    )
    sources = range_totals.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = store(
        _allocate_source_targets(
            sources.withColumn("weight", weights(col("source.name"))), scale, max_epochs
        )
    )
    range_offset = _exclusive_cumsum(Window.partitionBy("source").orderBy("range"))
    range_offsets = range_totals.select(
        "source", "range", range_offset.alias("before_range")
    ).join(targets, "source")

    size = col("size")
    source_size = greatest("source_size", lit(1))
    doc_offset = col("before_range") + _exclusive_cumsum(
        Window.partitionBy("source", "range").orderBy("key", "id", "content")
    )
    budget = F.round("target").cast("long")
    partial_epoch_size = least(
        size, greatest(budget % source_size - doc_offset, lit(0))
    )
    sampled_size = call_function("div", budget, source_size) * size + partial_epoch_size
    outputs = {
        "size": size,
        "source_size": col("source_size"),
        "target": col("target"),
        "taken": sampled_size,
    }
    return unwrap_rows(rows.join(range_offsets, ["source", "range"]), outputs)


def apply_mix_plan(
    plan: DataFrame, text_column: str = "text", epoch_column: str = "epoch"
) -> DataFrame:
    """Expand a plan sized by ``word_count`` into one row per sampled document and epoch, with epochs starting at 0.

    The row that exhausts a source's budget is truncated after the last word that fits. Unsampled rows, such as null
    and empty texts, are dropped. An existing ``epoch_column`` is overwritten.
    """
    size = col("size")
    sampled_size = col("taken")
    text = col(text_column)
    samples = plan.filter(sampled_size > 0).withColumn(
        epoch_column, explode(sequence(lit(0), ceil(sampled_size / size) - 1))
    )
    remaining_words = sampled_size - col(epoch_column) * size
    truncated_text = array_join(
        F.slice(split(text, r"(?<=\S)(?=\s)"), 1, remaining_words.cast("int")), ""
    )
    return samples.withColumn(
        text_column, when(remaining_words < size, truncated_text).otherwise(text)
    )


def _exclusive_cumsum(window) -> Column:
    return F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col("size")


def _allocate_source_targets(
    sources: DataFrame, scale: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget across ``sources`` (one row per source) by weighted water-filling.

    As the allocation per unit of weight rises, sources reach their cap in order of cap / weight. Each source yields a
    candidate for that rate by assuming that exactly the sources before it are capped. The largest candidate is correct.
    """
    global_window = Window.partitionBy()
    weight = when(col("weight") > 0, col("weight").cast("double"))
    cap = when(weight.isNotNull(), col("source_size") * max_epochs).otherwise(0)
    sort_keys = (cap / weight, col("source"))
    prefix_window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    suffix_window = Window.orderBy(*(key.desc() for key in sort_keys)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_budget = F.sum("source_size").over(global_window) * float(scale) - (
        F.sum(cap).over(prefix_window) - cap
    )
    candidates = sources.withColumns(
        {"left": remaining_budget, "open_weight": F.sum(weight).over(suffix_window)}
    )

    best_candidate = F.max(
        struct(col("left") / col("open_weight"), "left", "open_weight")
    ).over(global_window)
    target = least(
        cap.cast("double"),
        best_candidate["left"] * weight / best_candidate["open_weight"],
    )
    return candidates.select("source", "source_size", target.alias("target"))
