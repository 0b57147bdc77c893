"""Tests that chunking preserves results and distributes large groups across tasks."""

import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, last, lit, when

from seesaw.operators import sequences
from seesaw.operators.column_stats import exact_quantiles
from seesaw.operators.cuts import CHUNK
from seesaw.operators.sequences import (
    Sequences,
    TrailingWindow,
    last_known,
    overall_max,
    position,
    running_sum,
)
from seesaw.workspace import create_small_table
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    records = [
        (rng.choice(("hot", "hot", None, f"small-{i % 40}")), i // 3, f"{i % 3}", value)
        for i in range(600)
        for value in [rng.randint(-9, 9) if rng.random() < 0.1 else None]
    ]
    return create_small_table(
        spark, records, "key string, day int, id string, value bigint"
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["grouped", "one sequence"])
@pytest.mark.parametrize("chunk_rows", [1, 16])
def test_chunked_results_match_native_window_functions(
    rows, set_chunk_rows, keys, chunk_rows
):
    set_chunk_rows(chunk_rows)
    chunked = Sequences.of(rows, keys, ["day", "id"])
    assert chunked.cuts is not None
    value = col("value")
    actual = chunked.accumulate(
        rows,
        last=last_known(value),
        sum=running_sum(value),
        no=position(),
        top=overall_max(value),
    )
    actual = chunked.trailing(
        actual, TrailingWindow(25, lambda frame: {"recent": F.sum(value).over(frame)})
    )

    window = Window.partitionBy(*keys).orderBy("day", "id")
    expected = rows.withColumns(
        {
            "last": last(value, ignorenulls=True).over(window),
            "sum": F.sum(coalesce(value, lit(0))).over(window),
            "no": count("*").over(window),
            "top": F.max(value).over(Window.partitionBy(*keys)),
            "recent": F.sum(value).over(window.rowsBetween(-24, 0)),
        }
    )
    assert_same_rows(actual, expected)


def test_hot_key_is_chunked_evenly_with_nonuniform_sort_values(spark, set_chunk_rows):
    set_chunk_rows(2_000)
    row_id = col("id")
    key = when(row_id % 3 == 0, -1).otherwise(row_id % 999)
    df = spark.range(150_000).select(key.alias("key"), (row_id**3).alias("at"))
    sizes = Sequences.of(df, ["key"], ["at"]).chunked(df).groupBy("key", CHUNK).count()
    assert sizes.agg(F.max("count")).first()[0] < 3 * 2_000


def test_chunk_count_is_bounded_for_large_tables(spark, set_chunk_rows, monkeypatch):
    set_chunk_rows(10)
    monkeypatch.setattr(sequences, "MAX_CHUNKS", 50)
    assert (
        Sequences.of(spark.range(200_000), [], ["id"]).cuts.levels[-1].count() < 2 * 50
    )


def test_single_sequence_can_be_split_into_max_chunks(spark, set_chunk_rows):
    set_chunk_rows(1)
    df = spark.range(3 * sequences.MAX_CHUNKS).withColumns(
        {"key": lit("hot"), "day": lit(1)}
    )
    chunked = Sequences.of(df, ["key"], ["day", "id"])
    assert chunked.cuts.levels[-1].count() == sequences.MAX_CHUNKS
    assert (
        chunked.accumulate(df, no=position()).filter("no = id + 1").count()
        == df.count()
    )


def test_heavily_duplicated_rows_are_deduplicated_before_sort(spark, set_chunk_rows):
    set_chunk_rows(100)
    df = spark.range(3_000).select(
        lit("game").alias("key"), greatest("id", lit(1_000)).alias("seq")
    )
    assert Sequences.of(df, ["key"], ["seq"]).thinned(df).count() == 2_000


def test_timestamp_ntz_keys_in_dst_gap_remain_distinct(spark, set_chunk_rows):
    set_chunk_rows(2)
    times = (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 3, 30))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        records = [("g", ts, seq) for ts in times for seq in range(8)]
        df = create_small_table(spark, records, "id string, at timestamp_ntz, seq int")
        numbered = (
            Sequences.of(df, ["at", "id"], ["seq"])
            .accumulate(df, no=position())
            .collect()
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted((row["at"], row["no"]) for row in numbered) == [
        (ts, seq + 1) for ts in times for seq in range(8)
    ]


@pytest.mark.parametrize("chunk_rows", [40, 10**6])
def test_quantiles_are_exact(spark, set_chunk_rows, chunk_rows):
    set_chunk_rows(chunk_rows)
    rng = np.random.default_rng(2)
    columns = {
        "smooth": rng.lognormal(size=1001),
        "mostly_zero": rng.choice([0.0, 0.0, 0.0, 5.0], size=1001),
        "gappy": np.where(
            rng.random(1001) < 0.3,
            rng.normal(size=1001),
            rng.choice([np.nan, np.inf], 1001),
        ),
        "single": np.array([4.0] + [np.nan] * 1000),
        "empty": np.full(1001, np.nan),
    }
    df = create_small_table(
        spark,
        zip(*columns.values(), strict=True),
        ", ".join(f"{name} double" for name in columns),
    )
    probabilities = [0.0, 0.25, 0.5, 0.777, 1.0]
    actual = exact_quantiles(df, list(columns), probabilities)
    assert list(actual) == ["smooth", "mostly_zero", "gappy", "single"]
    for name, quantiles in actual.items():
        assert quantiles == pytest.approx(
            np.quantile(columns[name][np.isfinite(columns[name])], probabilities),
            rel=1e-12,
        )


def test_in_memory_and_distributed_quantiles_are_identical(spark, set_chunk_rows):
    values = np.random.default_rng(3).integers(1, 40, size=(46, 8)) / 10
    names = [f"c{i}" for i in range(8)]
    df = create_small_table(
        spark, values.tolist(), ", ".join(f"{name} double" for name in names)
    )
    probabilities = [0.1, 0.25, 1 / 3, 0.75, 0.9]
    in_memory = exact_quantiles(df, names, probabilities)
    set_chunk_rows(5)
    assert exact_quantiles(df, names, probabilities) == in_memory


@pytest.mark.parametrize("size", [6, 10**9])
def test_value_on_iqr_bound_is_not_an_outlier_at_any_table_size(spark, size):
    df = create_small_table(
        spark, [(value,) for value in (0.9, 1.6, 1.7, 1.7, 1.8, 2.0)], "x double"
    )
    q1, q3 = exact_quantiles(df, ["x"], [0.25, 0.75], size)["x"]
    assert q3 + 1.5 * (q3 - q1) == 2.0
