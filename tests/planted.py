"""Synthetic games whose label depends on two of their four features."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from seesaw.defaults import LABEL
from seesaw.workspace import create_small_table

FEATURES = ["signal", "helper", "noise", "flat"]


def make_synthetic_table(spark: SparkSession) -> DataFrame:
    """Create 600 games on consecutive days. The first 420 fall in the train split and the last 90 in the test split."""
    rng = np.random.default_rng(5)
    feature_values = rng.integers(-4, 5, size=(600, 3)).astype(float)
    labels = feature_values @ [1.0, 0.5, 0.0] + rng.logistic(size=600) > 1
    records = [
        (
            f"{i:04d}",
            date(2023, 1, 1) + timedelta(i),
            bool(labels[i]),
            *feature_values[i],
            1.0,
        )
        for i in range(600)
    ]
    feature_ddl = ", ".join(f"{name} double" for name in FEATURES)
    return create_small_table(
        spark,
        records,
        f"game_id string, game_date date, {LABEL} boolean, {feature_ddl}",
    )
