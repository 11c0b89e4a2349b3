"""A fitted classifier and the model card that records its training metadata."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    ProbabilisticClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col

from millwright.errors import ModelError
from millwright.models.ensembles import Ensemble
from millwright.sources.folders import Folder

VECTOR = "_features"
CLASS_SHARES = "_class_shares"
_MODEL_CARD_FILE = "card.json"
_MODEL_CLASSES = {
    "boosted": GBTClassificationModel,
    "forest": RandomForestClassificationModel,
    "logistic": LogisticRegressionModel,
}


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the features into a vector column. Its metadata saves estimators a Spark job to infer the size."""
    vector = array_to_vector(array(*(col(name).cast("double") for name in features)))
    return vector.alias(VECTOR, metadata={"ml_attr": {"num_attrs": len(features)}})


@dataclass(frozen=True)
class ModelCard:
    """Metadata needed to serve a model correctly and to retrain it."""

    family: str
    features: list[str]
    params: dict[str, Any]
    train_rows: int
    fitted_rows: int
    data_version: str
    validation_losses: list[float] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class FittedModel:
    """A common interface for scoring, saving and loading models of any family."""

    classifier: ProbabilisticClassificationModel | Ensemble
    card: ModelCard

    @property
    def features(self) -> tuple[str, ...]:
        """The names of the model's input columns."""
        return tuple(self.card.features)

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the failure probability to a batch or streaming DataFrame. Feature values must be finite."""
        if isinstance(self.classifier, Ensemble):
            return df.select(
                "*", self.classifier.probability(self.features).alias(output_col)
            )
        scored = self.classifier.transform(
            df.select("*", feature_vector(self.features))
        )
        return scored.select(
            *df.columns, vector_to_array(col(CLASS_SHARES))[1].alias(output_col)
        )

    def importances(self) -> dict[str, float | None]:
        """Return absolute coefficients or normalized tree gains. Features unused by a boosted model map to None."""
        if self.card.family == "logistic":
            values = abs(self.classifier.coefficients.toArray()).tolist()
        elif isinstance(self.classifier, Ensemble):
            values = self.classifier.importances()
        else:
            values = self.classifier.featureImportances.toArray().tolist()
        default = None if self.card.family == "boosted" else 0.0
        return {
            name: value or default for name, value in zip(self.card.features, values)
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new path. The card is written last, so a partially saved model is never loaded."""
        if isinstance(self.classifier, Ensemble):
            self.classifier.save(spark, path)
        else:
            self.classifier.save(f"{path}/classifier")
        Folder(spark, path).write_json(_MODEL_CARD_FILE, asdict(self.card))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedModel:
        """Load the model saved at ``path``."""
        if not cls.is_saved(spark, path):
            raise ModelError(f"No model is saved at {path}.")
        card = ModelCard(**Folder(spark, path).read_json(_MODEL_CARD_FILE))
        return cls(
            Ensemble.load(spark, path)
            or _MODEL_CLASSES[card.family].load(f"{path}/classifier"),
            card,
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a fully saved model exists at ``path``."""
        return Folder(spark, path).exists(_MODEL_CARD_FILE)
