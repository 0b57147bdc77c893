"""Schema-driven data quality profiling. Profiles work on any table and only report metrics; they never reject data."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    lit,
    nanvl,
    percentile_approx,
    posexplode,
    stddev_samp,
    try_divide,
)
from pyspark.sql.types import DoubleType, FloatType, IntegralType, NumericType

from seesaw.functions.numeric import indicator, named, stable_dispersion
from seesaw.operators.cleaning import Fences, iqr_fences
from seesaw.operators.column_stats import lookup_by_column, aggregate_per_column
from seesaw.operators.fetches import partial_counts

IDENTIFIERS = ("team_id", "player_id")

# Data types that always get a column count in the report, even if it is zero.
COMMON_TYPES = ("string", "date", "boolean", "int", "bigint", "double")

# Accuracy for percentile_approx: the relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def numeric_columns(df: DataFrame, exclude: Collection[str] = IDENTIFIERS) -> list[str]:
    """Return the names of the numeric columns not in ``exclude``. Booleans are not considered numeric."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def _percent(numerator: Column, denominator: Column) -> Column:
    return try_divide(numerator * 100.0, denominator)


def _count_missing(df: DataFrame) -> DataFrame:
    """Return one row with ``n_rows``, an array of ``missing`` counts per column, and their total."""
    missing_counts = []
    for field in df.schema:
        value = named(field.name)
        can_be_nan = isinstance(field.dataType, (DoubleType, FloatType))
        missing_counts.append(
            F.count("*") - F.count(nanvl(value, lit(None)) if can_be_nan else value)
        )
    counts_df = df.agg(
        F.count("*").alias("n_rows"), array(*missing_counts).alias("missing")
    )
    return counts_df.withColumn(
        "total_missing",
        aggregate("missing", lit(0).cast("bigint"), lambda acc, x: acc + x),
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Return the missing count and percentage for each column with nulls or NaNs, along with the table-wide total."""
    counts_df = _count_missing(df).select(
        "n_rows", "total_missing", posexplode("missing").alias("column", "missing")
    )
    return counts_df.filter(col("missing") > 0).select(
        lookup_by_column(df.columns, "string").alias("column_name"),
        "missing",
        _percent(col("missing"), col("n_rows")).alias("missing_pct"),
        "total_missing",
    )


def duplicate_rows(df: DataFrame, key_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row with the total row count and the count and percentage of exact duplicates.

    Pass ``key_cols`` when rows with the same key are known to be identical, so only those columns are read and shuffled.
    """
    id_col = next(
        (
            name
            for name in key_cols
            if isinstance(df.schema[name].dataType, IntegralType)
        ),
        None,
    )
    if id_col:
        counts_df = partial_counts(
            df, [name for name in key_cols if name != id_col], id_col
        )
    else:
        keys_df = df.select(*map(named, key_cols or df.columns))
        keys_df = keys_df.toDF(*(f"_{index}" for index in range(len(keys_df.columns))))
        counts_df = keys_df.groupBy(*keys_df.columns).agg(
            F.count("*").alias("n_rows"), lit(1).alias("n_distinct")
        )
    n_rows, n_distinct = (
        coalesce(F.sum(name), lit(0)) for name in ("n_rows", "n_distinct")
    )
    n_duplicates = n_rows - n_distinct
    duplicate_pct = _percent(n_duplicates, n_rows)
    return counts_df.agg(
        n_rows.alias("n_rows"),
        n_duplicates.alias("n_duplicates"),
        duplicate_pct.alias("duplicate_pct"),
    )


def value_ranges(df: DataFrame) -> DataFrame:
    """Return the count, min, max, mean and sample standard deviation of each numeric column's finite values."""
    value = col("value")
    return aggregate_per_column(
        df,
        numeric_columns(df),
        n_values=F.count(value),
        min_value=F.min(value),
        max_value=F.max(value),
        mean_value=avg(value),
        std_value=stable_dispersion(stddev_samp, value),
    )


def _count_outside(lower: Column, upper: Column) -> Column:
    return F.sum(indicator(~col("value").between(lower, upper)))


def outliers(df: DataFrame) -> DataFrame:
    """Return the outlier count, percentage and exact IQR bounds for each numeric column that has outliers."""
    columns = numeric_columns(df)
    bounds = Fences.fit(df, columns).bounds.values()
    lower, upper = (
        lookup_by_column([pair[index] for pair in bounds]) for index in range(2)
    )
    n_outliers = _count_outside(lower, upper)
    outlier_pct = _percent(n_outliers, F.count("in_table"))
    stats_df = aggregate_per_column(
        df,
        columns,
        n_outliers=n_outliers,
        outlier_pct=outlier_pct,
        lower_bound=lower,
        upper_bound=upper,
    )
    return stats_df.filter(col("n_outliers") > 0)


def approximate_fences(
    df: DataFrame, features: Sequence[str], accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Return each feature's approximate quartiles and IQR bounds, with the exact count of values outside the bounds.

    Scans the input twice and shuffles only quantile sketches and counts.
    """
    probabilities = [0.25, 0.5, 0.75]
    quartiles_by_feature = dict(
        aggregate_per_column(
            df, features, quartiles=percentile_approx("value", probabilities, accuracy)
        ).collect()
    )
    quartiles = [
        quartiles_by_feature[name] or [None] * len(probabilities) for name in features
    ]
    q1, median, q3 = (
        lookup_by_column([values[index] for values in quartiles])
        for index in range(len(probabilities))
    )
    lower, upper = iqr_fences(q1, q3)
    return aggregate_per_column(
        df,
        features,
        key="feature",
        n_values=F.count("value"),
        q1=q1,
        median=median,
        q3=q3,
        lower_bound=lower,
        upper_bound=upper,
        n_outliers=_count_outside(lower, upper),
    )


def quality_report(df: DataFrame, dataset: str) -> DataFrame:
    """Combine all profiles into ``dataset``, ``column_name``, ``metric``, ``value`` rows. ``*`` marks table-level metrics."""
    type_counts = dict.fromkeys(COMMON_TYPES, 0) | Counter(
        dtype for _, dtype in df.dtypes
    )
    table_stats_df = _count_missing(df).select(
        "total_missing",
        lit(len(df.columns)).alias("n_cols"),
        *(lit(count).alias(f"n_{dtype}") for dtype, count in type_counts.items()),
    )
    sections = [
        *(
            section.withColumn("column_name", lit("*"))
            for section in (table_stats_df, duplicate_rows(df))
        ),
        missing_values(df).select("column_name", "missing_pct"),
        value_ranges(df).drop("n_values"),
        outliers(df),
    ]
    return reduce(DataFrame.unionByName, map(_unpivot_metrics, sections)).select(
        lit(dataset).alias("dataset"), "*"
    )


def _unpivot_metrics(section: DataFrame) -> DataFrame:
    metrics = [
        named(name).cast("double").alias(name)
        for name in section.columns
        if name != "column_name"
    ]
    return section.select("column_name", *metrics).unpivot(
        "column_name", None, "metric", "value"
    )
