"""Feature preprocessing for classifiers, implemented as persistable MLlib pipeline stages.

A trained ``Model`` is a ``PipelineModel`` of these stages and a classifier. They can also be used in a custom pipeline,
which MLlib's ``CrossValidator`` then refits within each fold::

    Pipeline(stages=[Cleaner(inputCols=features), Vectorizer(inputCols=features), ClassWeigher(), classifier])
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from seesaw.operators import splits
from seesaw.operators.cleaning import Preprocessor, Scaler

# Column metadata that lets MLlib skip a scan to infer the number of classes.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class _BaseEstimator(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for persistable estimators that are fitted on training games."""


class _BaseModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for fitted stages. Their state is a few statistics per feature, persisted as a single ``Param``."""

    statistics = Param(
        Params._dummy(), "statistics", "what was learned from the training games"
    )

    def __init__(self, statistics: dict | None = None):
        super().__init__()
        self._set(statistics=statistics)

    @property
    def _learned(self) -> dict:
        return self.getOrDefault(self.statistics)


class Cleaner(_BaseEstimator, HasInputCols):
    """Estimator that fits a ``Preprocessor`` to handle missing values and outliers in the features."""

    missing = Param(
        Params._dummy(),
        "missing",
        "mean, median, ffill or drop",
        TypeConverters.toString,
    )
    outliers = Param(
        Params._dummy(), "outliers", "clip, remove or none", TypeConverters.toString
    )
    exempt = Param(
        Params._dummy(),
        "exempt",
        "features that get no fences",
        TypeConverters.toListString,
    )

    def __init__(
        self,
        inputCols: Sequence[str] = (),
        missing: str = "mean",
        outliers: str = "clip",
        exempt: Collection[str] = (),
    ):
        super().__init__()
        self._set(
            inputCols=list(inputCols),
            missing=missing,
            outliers=outliers,
            exempt=list(exempt),
        )

    def _fit(self, dataset: DataFrame) -> CleanerModel:
        options = map(self.getOrDefault, (self.missing, self.outliers, self.exempt))
        return CleanerModel.of(Preprocessor.fit(dataset, self.getInputCols(), *options))


class CleanerModel(_BaseModel):
    """Applies the fitted ``Preprocessor``, overwriting the feature columns."""

    @classmethod
    def of(cls, preprocessor: Preprocessor) -> CleanerModel:
        return cls(asdict(preprocessor))

    @property
    def preprocessor(self) -> Preprocessor:
        return Preprocessor.from_dict(self._learned)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.preprocessor.apply(dataset)


class Vectorizer(_BaseEstimator, HasInputCols):
    """Assembles cleaned features into a vector. If ``scaled``, standardises them and excludes constant features."""

    scaled = Param(
        Params._dummy(),
        "scaled",
        "whether to standardise the features",
        TypeConverters.toBoolean,
    )

    def __init__(self, inputCols: Sequence[str] = (), scaled: bool = True):
        super().__init__()
        self._set(inputCols=list(inputCols), scaled=scaled)

    def _fit(self, dataset: DataFrame) -> VectorizerModel:
        scaler = Scaler({}, {})
        input_cols = self.getInputCols()
        if self.getOrDefault(self.scaled):
            scaler = Scaler.fit(dataset, input_cols)
            input_cols = scaler.varying
        return VectorizerModel({"scaler": asdict(scaler), "inputs": input_cols})


class VectorizerModel(_BaseModel):
    """Scales the feature columns in place and assembles those in ``inputs`` into the ``features`` vector column."""

    @property
    def scaler(self) -> Scaler:
        return Scaler(**self._learned["scaler"])

    @property
    def inputs(self) -> list[str]:
        return self._learned["inputs"]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # MLlib requires at least one feature, so fall back to a constant 0 when there are no inputs.
        return self.scaler.apply(dataset).withColumn(
            "features", array_to_vector(array(*self.inputs or [lit(0.0)]))
        )


class ClassWeigher(_BaseEstimator):
    """Estimator that counts the negative and positive labels in ``y_true`` for class weighting."""

    def _fit(self, dataset: DataFrame) -> ClassWeigherModel:
        return ClassWeigherModel.of(*splits.count_classes(dataset))


class ClassWeigherModel(_BaseModel):
    """Adds ``label``, ``balanced_weight`` and ``boosting_weight`` columns if the dataset has a ``y_true`` column."""

    @classmethod
    def of(cls, negatives: int, positives: int) -> ClassWeigherModel:
        return cls({"negatives": negatives, "positives": positives})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if "y_true" not in dataset.columns:
            return dataset
        columns = {
            "label": col("y_true").cast("double"),
            **splits.class_weights(**self._learned),
        }
        return dataset.withColumns(columns).withMetadata(
            "label", _BINARY_LABEL_METADATA
        )
