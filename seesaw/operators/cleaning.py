"""Missing-value imputation, outlier handling and feature scaling.

All statistics are fitted on training rows only and stored as a few numbers per feature, so they can be applied to new
rows and saved with a model. Null, NaN and infinite values count as missing; output features are doubles.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, greatest, least, lit, stddev_pop

from seesaw.functions.numeric import (
    EPSILON,
    double_lit,
    finite_or_null,
    templated_expr,
    stable_dispersion,
)
from seesaw.operators.column_stats import exact_quantiles, aggregate_per_column
from seesaw.operators.sequences import Sequences, last_known

# An outlier lies more than this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5

MISSING_STRATEGIES = ("mean", "median", "ffill", "drop")
OUTLIER_STRATEGIES = ("clip", "remove", "none")


def iqr_fences[Number: (float, Column)](
    q1: Number, q3: Number
) -> tuple[Number, Number]:
    """Return the lower and upper outlier bounds (Tukey's fences) for the given quartiles."""
    return q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1)


def _bounded_mean(value: Column) -> Column:
    """Return the mean clamped to [min, max], so that rounding error cannot shift the mean of a constant column."""
    return least(greatest(avg(value), F.min(value)), F.max(value))


@dataclass(frozen=True)
class Imputer:
    """Replaces missing values with a per-feature fill value."""

    fills: dict[str, float | None]

    @classmethod
    def of_means(
        cls, train_df: DataFrame, features: Sequence[str], default: float | None = None
    ) -> Imputer:
        """Fit a mean imputer, using ``default`` for features with no training values."""
        means = dict(
            aggregate_per_column(
                train_df,
                features,
                mean=coalesce(_bounded_mean(col("value")), double_lit(default)),
            ).collect()
        )
        return cls({name: means[name] for name in features})

    @classmethod
    def of_medians(
        cls, train_df: DataFrame, features: Sequence[str], default: float | None = None
    ) -> Imputer:
        """Fit an exact-median imputer, using ``default`` for features with no training values."""
        medians = exact_quantiles(train_df, features, [0.5])
        return cls({name: medians.get(name, [default])[0] for name in features})

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute missing values."""
        template = "if({is_finite}, {x}, {fill})"
        return df.withColumns(
            {
                name: templated_expr(template, name, fill=fill)
                for name, fill in self.fills.items()
            }
        )


def forward_fill(
    df: DataFrame,
    features: Sequence[str],
    order_cols: Sequence[str] = ("game_date", "game_id"),
) -> DataFrame:
    """Forward-fill missing feature values across the whole table, using 0 where there is no earlier value."""
    timeline = Sequences.of(df, [], order_cols)
    filled_df = timeline.accumulate(
        df, **{name: last_known(finite_or_null(name)) for name in features}
    )
    return filled_df.fillna(0.0, list(features))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column, regardless of its type."""
    return df.dropna("any")


@dataclass(frozen=True)
class Fences:
    """Lower and upper IQR outlier bounds per feature; both are None for a feature with no training values."""

    bounds: dict[str, Sequence[float | None]]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], size: int | None = None
    ) -> Fences:
        """Fit the bounds of all features on the same rows."""
        quartiles = exact_quantiles(train_df, features, [0.25, 0.75], size)
        return cls(
            {
                name: (
                    iqr_fences(*quartiles[name]) if name in quartiles else (None, None)
                )
                for name in features
            }
        )

    @classmethod
    def fit_in_turn(
        cls, train_df: DataFrame, features: Sequence[str], size: int | None = None
    ) -> Fences:
        """Fit bounds sequentially, using for each feature only the rows within the bounds of all previous features."""
        fences = cls({})
        size = train_df.count() if size is None else size
        for name in features:
            fences = cls(
                fences.bounds
                | cls.fit(fences.keep_inside(train_df), [name], size).bounds
            )
        return fences

    def clip(self, df: DataFrame) -> DataFrame:
        """Clip outliers to the nearest bound. Missing values stay missing."""
        return df.withColumns(
            self._each("if({is_finite}, least(greatest({x}, {lower}), {upper}), NULL)")
        )

    def keep_inside(self, df: DataFrame) -> DataFrame:
        """Keep only the rows where every bounded feature is non-missing and within its bounds."""
        within_bounds = reduce(
            operator.and_,
            self._each("{x} >= {lower} AND {x} <= {upper}").values(),
            lit(True),
        )
        return df.filter(within_bounds).withColumns(self._each("{x}"))

    def _each(self, template: str) -> dict[str, Column]:
        return {
            name: templated_expr(template, name, lower=lower, upper=upper)
            for name, (lower, upper) in self.bounds.items()
        }


@dataclass(frozen=True)
class Preprocessor:
    """Missing-value handling followed by outlier handling. Outlier bounds are fitted on the imputed values."""

    features: Sequence[str]
    missing: str
    outliers: str
    imputer: Imputer
    fences: Fences

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        missing: str = "mean",
        outliers: str = "clip",
        exempt: Collection[str] = (),
        size: int | None = None,
    ) -> Preprocessor:
        """Fit on ``train_df``, with ``size`` as its row count if known. Features with no values are imputed with 0.

        IQR bounds make a binary flag constant if its minority value is in under 25% of rows; list these in ``exempt``.
        """
        if missing not in MISSING_STRATEGIES or outliers not in OUTLIER_STRATEGIES:
            raise ValueError(
                f"missing must be one of {MISSING_STRATEGIES} and outliers one of {OUTLIER_STRATEGIES}"
            )
        fit_imputer = {"mean": Imputer.of_means, "median": Imputer.of_medians}.get(
            missing
        )
        imputer = (
            fit_imputer(train_df, features, 0.0)
            if fit_imputer
            else Imputer(dict.fromkeys(features))
        )
        imputed_df = cls(features, missing, "none", imputer, Fences({})).apply(train_df)
        fit_fences = {"clip": Fences.fit, "remove": Fences.fit_in_turn}.get(outliers)
        bounded_features = [name for name in features if name not in exempt]
        fences = (
            fit_fences(imputed_df, bounded_features, size) if fit_fences else Fences({})
        )
        return cls(list(features), missing, outliers, imputer, fences)

    @classmethod
    def from_dict(cls, state: dict) -> Preprocessor:
        """Deserialize a preprocessor from the output of ``dataclasses.asdict``."""
        return cls(
            **{
                **state,
                "imputer": Imputer(**state["imputer"]),
                "fences": Fences(**state["fences"]),
            }
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply the fitted preprocessing to ``df``. Forward filling requires ``game_date`` and ``game_id``."""
        df = self.imputer.apply(df)
        if self.missing == "ffill":
            df = forward_fill(df, self.features)
        elif self.missing == "drop":
            df = df.dropna(subset=list(self.features))
        return (
            self.fences.keep_inside(df)
            if self.outliers == "remove"
            else self.fences.clip(df)
        )


@dataclass(frozen=True)
class Scaler:
    """Standardises each feature using its training mean and population standard deviation."""

    means: dict[str, float | None]
    deviations: dict[str, float | None]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> Scaler:
        """Fit on ``train_df``. A constant feature gets a standard deviation of exactly 0."""
        value = col("value")
        stats_df = aggregate_per_column(
            train_df,
            features,
            mean=_bounded_mean(value),
            deviation=stable_dispersion(stddev_pop, value),
        )
        stats_by_feature = {row["column_name"]: row for row in stats_df.collect()}
        return cls(
            *(
                {name: stats_by_feature[name][stat] for name in features}
                for stat in ("mean", "deviation")
            )
        )

    @property
    def varying(self) -> list[str]:
        """The features with non-zero variance in the training data."""
        return [name for name, deviation in self.deviations.items() if deviation]

    def apply(self, df: DataFrame) -> DataFrame:
        """Convert preprocessed features to z-scores. Constant features are only centred."""
        template = (
            "if(abs({x} - {mean}) <= {noise} * {unit}, 0D, ({x} - {mean}) / {unit})"
        )
        z_scores = {
            name: templated_expr(
                template,
                name,
                mean=mean,
                unit=self.deviations[name] or 1.0,
                noise=EPSILON,
            )
            for name, mean in self.means.items()
        }
        return df.withColumns(z_scores)
