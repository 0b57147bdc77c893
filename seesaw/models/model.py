"""A trained model: the full pipeline from a game's raw features to a predicted probability."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, struct

from seesaw.models.bulk_scoring import forest_probability
from seesaw.models.settings import SETTINGS_BY_KIND, Custom, Forest, Settings
from seesaw.operators.cleaning import Preprocessor
from seesaw.sources.tables import CommitLog, new_data_folder_name
from seesaw.workspace import create_small_table

DECISION_THRESHOLD = 0.5
TOP_FEATURES = 20


def positive_probability(predictions_df: DataFrame) -> Column:
    """Return the positive-class probability from a classifier's output.

    If only a raw margin is available, apply a sigmoid, which preserves the ranking and the decision boundary.
    """
    if "probability" in predictions_df.columns:
        return vector_to_array("probability")[1]
    return 1 / (1 + exp(-vector_to_array("rawPrediction")[1]))


@dataclass(frozen=True)
class Model:
    """A named pipeline of a ``CleanerModel``, a ``VectorizerModel`` and a classifier, with its settings and metrics."""

    name: str
    settings: Settings
    pipeline: PipelineModel
    metrics: dict = field(default_factory=dict)

    @property
    def kind(self) -> str:
        """The model type: ``logistic``, ``naive_bayes``, ``random_forest``, ``boosted_trees`` or ``custom``."""
        return self.settings.kind

    @property
    def preprocessor(self) -> Preprocessor:
        """The preprocessor, which holds the raw feature names and their cleaning rules."""
        return self.pipeline.stages[0].preprocessor

    @property
    def inputs(self) -> list[str]:
        """The classifier's input features, in feature vector order."""
        return self.pipeline.stages[1].inputs

    @property
    def classifier(self) -> Transformer:
        return self.pipeline.stages[2]

    @property
    def trees(self) -> int:
        """The number of decision trees, or 0 for a non-tree model."""
        if isinstance(self.classifier, DecisionTreeClassificationModel):
            return 1
        return getattr(self.classifier, "getNumTrees", 0)

    def prepare(self, games_df: DataFrame) -> DataFrame:
        """Clean and scale the feature columns as the classifier expects."""
        cleaner, vectorizer, _ = self.pipeline.stages
        return vectorizer.scaler.apply(cleaner.transform(games_df))

    def vectors(self, games_df: DataFrame, *columns: str) -> DataFrame:
        """Return the given ``columns`` along with the assembled ``features`` vector."""
        return (
            PipelineModel(self.pipeline.stages[:2])
            .transform(games_df)
            .select(*columns, "features")
        )

    def score(self, games_df: DataFrame, in_bulk: bool = False) -> DataFrame:
        """Replace the feature columns, matched by name, with ``y_prob`` and ``y_pred``.

        ``in_bulk`` does not affect the results. For forests, it adds a few seconds of setup but is much faster per row.
        """
        features = self.preprocessor.features
        passthrough = struct(
            *(name for name in games_df.columns if name not in features)
        )
        df = games_df.select(passthrough.alias("_game"), *features)
        if in_bulk and isinstance(self.settings, Forest) and self.inputs:
            df = self.prepare(df)
            probability = forest_probability(
                games_df.sparkSession, self.classifier, self.inputs
            )
        else:
            df = self.pipeline.transform(df)
            probability = positive_probability(df)
        scored_df = df.select("_game.*", probability.alias("y_prob"))
        return scored_df.withColumn("y_pred", col("y_prob") > DECISION_THRESHOLD)

    def weights(self, top: int | None = None) -> dict[str, float]:
        """Return the ``top`` feature importances or signed coefficients, in descending order of magnitude."""
        values = (
            self.classifier.featureImportances
            if self.trees
            else self.classifier.coefficients
        )
        weights = dict.fromkeys(self.preprocessor.features, 0.0)
        weights.update(zip(self.inputs, values.toArray().tolist(), strict=False))
        return {
            name: weights[name]
            for name in sorted(weights, key=lambda name: (-abs(weights[name]), name))[
                :top
            ]
        }

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return a logistic model's coefficient per scaled feature, ranked by magnitude. Constant features get 0."""
        return self._ranked(spark, "coefficient")

    def importances(
        self, spark: SparkSession, top: int | None = TOP_FEATURES
    ) -> DataFrame:
        """Return a tree model's ``top`` features, ranked by their share of the total split gain."""
        return self._ranked(spark, "importance", top)

    def _ranked(
        self, spark: SparkSession, value_col: str, top: int | None = None
    ) -> DataFrame:
        records = [
            (name, weight, rank)
            for rank, (name, weight) in enumerate(self.weights(top).items(), 1)
        ]
        return create_small_table(
            spark, records, f"feature string, {value_col} double, position int"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save a new model version at ``path``. The previous one stays current until the commit, and is retained."""
        folder, parameters = new_data_folder_name(), dict(vars(self.settings))
        self.pipeline.save(f"{path}/{folder}/pipeline")
        if isinstance(self.settings, Custom):
            Pipeline(stages=[parameters.pop("classifier")]).save(
                f"{path}/{folder}/untrained"
            )
        metadata = {
            "name": self.name,
            "kind": self.kind,
            "features": self.preprocessor.features,
        }
        CommitLog(spark, path).add(
            metadata
            | {"parameters": parameters, "metrics": self.metrics, "folder": folder}
        )

    def save_metrics(self, spark: SparkSession, path: str) -> None:
        """Commit the current metrics for this model, which must already be saved at ``path``."""
        version, metadata = _load_metadata(spark, path)
        CommitLog(spark, path).add(metadata | {"metrics": self.metrics}, after=version)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        """Load the latest model version at ``path``, regardless of model type."""
        _, metadata = _load_metadata(spark, path)
        folder = f"{path}/{metadata['folder']}"
        parameters = metadata["parameters"]
        if metadata["kind"] == Custom.kind:
            (parameters["classifier"],) = Pipeline.load(
                f"{folder}/untrained"
            ).getStages()
        settings = SETTINGS_BY_KIND[metadata["kind"]](**parameters)
        return cls(
            metadata["name"],
            settings,
            PipelineModel.load(f"{folder}/pipeline"),
            metadata["metrics"],
        )


def _load_metadata(spark: SparkSession, path: str) -> tuple[int, dict]:
    version, metadata = CommitLog(spark, path).latest()
    if "folder" not in metadata:
        raise FileNotFoundError(f"no model pipeline has been saved at {path}")
    return version, metadata
