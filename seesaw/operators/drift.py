"""Feature drift between a model's training data and later games."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count_if,
    floor,
    get,
    greatest,
    lit,
    log,
    size,
    transform,
    trunc,
    when,
    zip_with,
)

from seesaw.operators.column_stats import (
    unpivot_cells,
    lookup_by_column,
    order_statistics,
)

BINS = 10
# Lower bound on bin proportions, so the logarithm is defined for empty bins.
MIN_BIN_PROPORTION = 0.0001


def monthly_drift(
    baseline: DataFrame, monitored: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the population stability index (``psi``) per feature and calendar month of the ``monitored`` games.

    Bin edges are the baseline's exact deciles, with a separate bin for missing values. Identical distributions score 0;
    above about 0.25 a model usually needs retraining. Only counts per feature, month and bin are shuffled.
    """

    def get_decile_ranks(total):
        return [(decile * total + BINS - 1) / BINS - 1 for decile in range(1, BINS)]

    baseline_stats = order_statistics(
        baseline,
        features,
        lambda total: [floor(rank) for rank in get_decile_ranks(total)],
    )
    edges = {
        name: [value_by_rank[int(rank)] for rank in get_decile_ranks(total)]
        for name, (total, value_by_rank) in baseline_stats.items()
    }
    feature_edges = lookup_by_column(
        [edges.get(name, []) for name in features], "array<double>"
    )
    num_edges_below = size(F.filter(feature_edges, lambda edge: edge < col("value")))
    bin_index = when(col("value").isNull(), BINS).otherwise(num_edges_below)

    def build_histograms(df: DataFrame, output_col: str, *group_cols: str) -> DataFrame:
        counts = array(*(count_if(col("bin") == i) for i in range(BINS + 1)))
        return (
            unpivot_cells(df, features, *group_cols)
            .withColumn("bin", bin_index)
            .groupBy("column", *group_cols)
            .agg(counts.alias(output_col))
        )

    monthly_histograms = build_histograms(
        monitored.withColumn("month_start", trunc("game_date", "month")),
        "now",
        "month_start",
    )
    psi_terms = zip_with(
        _bin_proportions("now"),
        _bin_proportions("then"),
        lambda actual, expected: (actual - expected) * log(actual / expected),
    )
    # The baseline has only one histogram per feature, so it is safe to broadcast.
    return monthly_histograms.join(
        broadcast(build_histograms(baseline, "then")), "column"
    ).select(
        lookup_by_column(features, "string").alias("feature"),
        "month_start",
        _total("now").cast("bigint").alias("games"),
        get("now", BINS).alias("missing"),
        _total(psi_terms).alias("psi"),
    )


def _total(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _bin_proportions(counts_col: str) -> Column:
    return transform(
        counts_col,
        lambda count: greatest(count / _total(counts_col), lit(MIN_BIN_PROPORTION)),
    )
