"""Resolve and load the model version assigned to a registry stage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, isnull, lit, when

from millwright.errors import ModelError
from millwright.functions.risk import prediction_columns
from millwright.models.artifacts import Artifact, read_artifacts
from millwright.models.fitted import FittedModel
from millwright.operators.features import has_finite_sensors, with_serving_grade_code
from millwright.operators.history import HISTORY_FEATURES, lag_features
from millwright.operators.registry import get_current_versions
from millwright.schemas import FEATURES, PRODUCTION, READING_TYPES
from millwright.sources.store import Store


@dataclass(frozen=True)
class ServedModel:
    """A loaded version of a registered model."""

    name: str
    stage: str
    version_no: int
    model: Artifact | FittedModel

    @property
    def needs_history(self) -> bool:
        """Whether the model needs history features in addition to a reading's six base features."""
        return not set(self.model.features) <= set(FEATURES)

    def require(self, available_features: Sequence[str]) -> None:
        """Raise ``ModelError`` if the model needs a feature that is not in ``available_features``."""
        if missing := ", ".join(
            name for name in self.model.features if name not in available_features
        ):
            raise ModelError(
                f"Version {self.version_no} of {self.name!r} needs {missing}, which this scorer lacks."
            )

    def reject_reason(self, placed: bool = False) -> Column:
        """Return the reason a reading cannot be scored, or null if it is valid.

        ``machine_id`` and ``recorded_at`` are required if ``placed`` is set or the model uses history features.
        """
        missing_keys = lit(placed or self.needs_history) & (
            isnull("machine_id") | isnull("recorded_at")
        )
        return when(~has_finite_sensors(), "bad_feature").when(
            missing_keys, "no_machine_or_time"
        )

    def placed(self, readings: DataFrame) -> DataFrame:
        """Add ``machine_id`` and ``recorded_at`` as nulls if missing. Models with history features require both."""
        missing_columns = [
            name
            for name in ("machine_id", "recorded_at")
            if name not in readings.columns
        ]
        self.require(FEATURES if missing_columns else [*FEATURES, *HISTORY_FEATURES])
        return readings.withColumns(
            {name: lit(None).cast(READING_TYPES[name]) for name in missing_columns}
        )

    def inputs(
        self, readings: DataFrame, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the deduplicated scorable readings with the model's features, computed as in training.

        History features are derived from ``readings``; rows with insufficient history are dropped.
        """
        valid_df = with_serving_grade_code(
            self.placed(readings).filter(self.reject_reason().isNull())
        )
        features_df = valid_df.select(
            "udi", "machine_id", "recorded_at", *FEATURES, *extra_columns
        )
        if self.needs_history:
            return lag_features(features_df, keep=[*FEATURES, *extra_columns]).dropna(
                subset=self.model.features
            )
        return features_df.distinct()

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the prediction columns, unrounded probability and model lineage. Feature values must be finite."""
        lineage = {
            "model_name": self.name,
            "model_version": self.stage,
            "version_no": self.version_no,
        }
        metadata = {name: lit(value) for name, value in lineage.items()}
        notes = self.model.card.notes if isinstance(self.model, FittedModel) else {}
        metadata["feature_version"] = lit(notes.get("feature_version")).cast("string")
        return self.model.score(df, "exact_probability").withColumns(
            prediction_columns("exact_probability") | metadata
        )


@dataclass(frozen=True)
class Registry:
    """A model registry backed by stage events and portable artifacts."""

    events: DataFrame
    artifacts: DataFrame

    @classmethod
    def of(cls, store: Store) -> Registry:
        """Read the current registry snapshot from a store."""
        return cls(store.read("stage_events"), store.read("model_artifacts"))

    def load(self, model_name: str, stage: str = PRODUCTION) -> ServedModel:
        """Load the highest version of the model in the given stage.

        Portable artifacts take precedence over saved Spark ML models. Each lookup tries the version's
        source path first, then the same path without a trailing ``/model``.
        """
        versions = get_current_versions(
            self.events.filter(col("model_name") == model_name)
        )
        version = (
            versions.filter(col("stage") == stage).orderBy(desc("version_no")).first()
        )
        if version is None:
            raise ModelError(f"No version of {model_name!r} is in {stage}.")
        paths = list(
            dict.fromkeys(
                [version.source_path, version.source_path.removesuffix("/model")]
            )
        )
        model = self._portable(paths) or self._saved(paths)
        if model is None:
            raise ModelError(
                f"Version {version.version_no} of {model_name!r} has no usable model at {paths}."
            )
        return ServedModel(model_name, stage, version.version_no, model)

    def _portable(self, paths: list[str]) -> Artifact | None:
        matches = read_artifacts(
            self.artifacts.filter(col("artifact_path").isin(paths))
        )
        return min(
            matches, key=lambda artifact: paths.index(artifact.path), default=None
        )

    def _saved(self, paths: list[str]) -> FittedModel | None:
        spark = self.events.sparkSession
        return next(
            (
                FittedModel.load(spark, path)
                for path in paths
                if FittedModel.is_saved(spark, path)
            ),
            None,
        )
