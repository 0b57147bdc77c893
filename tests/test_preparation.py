"""Tests for profiling, splitting, cleaning and feature selection."""

from collections import Counter
from dataclasses import asdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, exp, lit, randn, when

from seesaw.defaults import LABEL
from seesaw.operators import profiling, splits
from seesaw.operators.cleaning import Fences, Imputer, Preprocessor, Scaler
from seesaw.operators.selection import Selector, feature_values
from seesaw.workspace import create_small_table
from tests.support import column, make_feed


def table(spark, **columns):
    rows = zip(*columns.values(), strict=True)
    records = [(f"{i:03d}", date(2024, 1, 1), *row) for i, row in enumerate(rows)]
    fields = ", ".join(f"`{name}` double" for name in columns)
    return create_small_table(
        spark, records, f"game_id string, game_date date, {fields}"
    )


def make_labelled_games(spark, count):
    days = [date(2024, 1, 1) + timedelta(i // 4) for i in range(count)]
    rows = [
        {"game_id": f"{i:03d}", "game_date": day, LABEL: i % 3 == 0}
        for i, day in enumerate(days)
    ]
    return make_feed(
        spark,
        "game_features",
        [*rows[::-1], *rows[:2], {"game_id": "open", "game_date": date(2024, 1, 1)}],
    )


@pytest.mark.parametrize(
    ("count", "sizes"),
    [(0, (0, 0, 0)), (1, (0, 0, 1)), (10, (7, 1, 2)), (90, (62, 13, 15))],
)
def test_split_sizes_are_rounded_down(spark, count, sizes):
    expected = [
        name
        for name, size in zip(("train", "validation", "test"), sizes, strict=True)
        for _ in range(size)
    ]
    assert (
        column(splits.split_by_time(make_labelled_games(spark, count)), "split")
        == expected
    )


def test_null_dates_sort_last_and_test_split_can_be_empty(spark):
    games = make_labelled_games(spark, 4).withColumn(
        "game_date", when(col("game_id") != "000", col("game_date"))
    )
    assert column(splits.split_by_time(games, (0.75, 0.25, 0)), "split") == [
        "validation",
        "train",
        "train",
        "train",
    ]


@pytest.mark.parametrize("shares", [(0.7, 0.2, 0.2), (0.5, 0.5), (1.2, -0.1, -0.1)])
def test_invalid_split_fractions_are_rejected(spark, shares):
    with pytest.raises(ValueError, match="sum to 1"):
        splits.split_by_time(make_labelled_games(spark, 3), shares)


def test_class_weights_handle_single_class_and_empty_input(spark):
    games = splits.split_by_time(make_labelled_games(spark, 3)).filter("not y_true")
    for df, expected in ((games, [(0.5, 1.0)] * 2), (games.limit(0), [])):
        weights = splits.class_weights(*splits.count_classes(df))
        assert list(map(tuple, df.select(*weights.values()).collect())) == expected


def test_folds_are_balanced_shuffled_and_independent_of_partitioning(
    spark, set_chunk_rows
):
    games = splits.split_by_time(make_labelled_games(spark, 103)).select(
        "game_id", "y_true"
    )
    assignments = sorted(splits.with_stratified_folds(games).collect())
    for label in (False, True):
        folds = [row["fold"] for row in assignments if row["y_true"] == label]
        sizes = Counter(folds)
        assert (
            sorted(sizes) == [0, 1, 2, 3, 4]
            and max(sizes.values()) - min(sizes.values()) <= 1
        )
        assert len(set(np.diff(folds) % 5)) == 5
    set_chunk_rows(7)
    assert (
        sorted(splits.with_stratified_folds(games.repartition(5)).collect())
        == assignments
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [1, 2, 3, 4, 40.375, 22]),
        ({"exempt": ["x"]}, [1, 2, 3, 4, 100, 22]),
        ({"missing": "median", "outliers": "none"}, [1, 2, 3, 4, 100, 3]),
        ({"missing": "ffill"}, [1, 2, 3, 4, 100, 100]),
        ({"missing": "drop"}, [1, 2, 3, 4, 7]),
        ({"outliers": "remove"}, [1, 2, 3, 4, 22]),
    ],
)
def test_preprocessing_strategies(spark, options, expected):
    df = table(spark, x=[1, 2, 3, 4, 100, None])
    restored = Preprocessor.from_dict(asdict(Preprocessor.fit(df, ["x"], **options)))
    assert column(restored.apply(df), "x") == expected


def test_unknown_strategies_are_rejected(spark):
    with pytest.raises(ValueError, match="must be one of"):
        Preprocessor.fit(table(spark, x=[1]), ["x"], missing="mode")


def test_preprocessing_handles_feature_with_all_training_values_missing(spark):
    train_df = table(spark, x=[None, np.nan])
    test_df = table(spark, x=[np.inf, 5])
    assert column(Imputer.of_means(train_df, ["x"]).apply(test_df), "x") == [None, 5]
    assert column(Imputer.of_medians(train_df, ["x"]).apply(test_df), "x") == [None, 5]
    assert column(Fences.fit(train_df, ["x"]).clip(test_df), "x") == [None, 5]
    assert column(Fences.fit_in_turn(train_df, ["x"]).keep_inside(test_df), "x") == []
    assert column(Preprocessor.fit(train_df, ["x"]).apply(test_df), "x") == [0, 0]


def test_scaler_uses_population_stddev_and_only_centres_constant_features(spark):
    scaler = Scaler.fit(
        table(spark, x=[1, 3] * 21, flat=[0.1] * 42).repartition(5), ["x", "flat"]
    )
    assert scaler.varying == ["x"]
    assert tuple(scaler.apply(table(spark, x=[5], flat=[2.1])).first())[
        2:
    ] == pytest.approx((3, 2))


def test_feature_selector_stores_and_applies_fitted_selection(spark):
    train_df = table(
        spark,
        y_true=[0, 0, 1, 1],
        signal=[0, 0.1, 0.2, 0.3],
        noise=[9, -9, 9, -9],
        flat=[1, 1, 1, 1],
    )
    features = ["signal", "noise", "flat"]
    importances = create_small_table(
        spark, [("signal", 0.05), ("flat", 0.95)], "feature string, importance double"
    )
    assert Selector("variance").fit(train_df, features).kept == ["noise"]
    assert Selector("importance").fit(train_df, features, importances).kept == ["flat"]
    assert Selector("importance").fit(train_df, features).kept == features
    assert Selector("astrology").fit(train_df, features).kept == features
    new_games = train_df.drop("y_true")
    assert Selector().fit(train_df, features).apply(new_games).columns == [
        "game_id",
        "game_date",
        "signal",
    ]
    assert feature_values(new_games, []).count() == 0
    with pytest.raises(RuntimeError, match="call fit first"):
        Selector().apply(new_games)


def test_quality_report_supports_arbitrary_schemas(spark):
    df = table(spark, **{"odd.name": [1, 2, 3, 4, 100, None]})
    report = {
        (name, metric): value
        for _, name, metric, value in profiling.quality_report(df, "t").collect()
    }
    expected = {
        "missing_pct": 100 / 6,
        "mean_value": 22,
        "std_value": 43.617657,
        "lower_bound": -1,
        "upper_bound": 7,
    }
    assert {metric: report["odd.name", metric] for metric in expected} == pytest.approx(
        expected
    )
    assert [
        report["*", metric] for metric in ("n_rows", "n_cols", "n_double", "n_boolean")
    ] == [6, 3, 1, 0]
    non_numeric_report = profiling.quality_report(df.select("game_date"), "t")
    assert column(
        non_numeric_report.filter("metric = 'n_duplicates'"), "value", "metric"
    ) == [5]


def test_approximate_quartiles_have_low_rank_error_and_outlier_counts_are_exact(spark):
    df = spark.range(0, 120_000, numPartitions=6).select(
        exp(randn(3)).alias("x"), lit(np.nan).alias("void")
    )
    values = np.sort(df.toArrow()["x"].to_numpy())
    all_nan_stats, stats = sorted(
        profiling.approximate_fences(df, ["x", "void"]).collect()
    )
    ranks = np.searchsorted(values, [stats["q1"], stats["median"], stats["q3"]]) / len(
        values
    )
    assert ranks == pytest.approx([0.25, 0.5, 0.75], abs=0.0003)
    assert stats["upper_bound"] == stats["q3"] + 1.5 * (stats["q3"] - stats["q1"])
    assert stats["n_outliers"] == np.sum(
        (values < stats["lower_bound"]) | (values > stats["upper_bound"])
    )
    assert tuple(all_nan_stats) == ("void", 0, None, None, None, None, None, 0)
