"""Model evaluation and comparison on labelled data."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial
from itertools import product
from typing import Any, Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, posexplode_outer

from millwright.functions.risk import predicted_class
from millwright.functions.runs import METRIC_NAMES
from millwright.functions.scores import OUTCOMES
from millwright.functions.times import utc_now
from millwright.models.artifacts import Artifact
from millwright.models.examples import Examples
from millwright.models.families import Params, fit, fit_forests, fit_trial
from millwright.models.fitted import FittedModel
from millwright.models.serving import ServedModel
from millwright.operators.evaluation import compute_quality_metrics
from millwright.schemas import LABEL
from millwright.session import run_concurrently
from millwright.sources.tables import local_frame

# Stored models' scores are compared at this precision so that floating-point summation order cannot break ties.
_COMPARISON_DECIMALS = 9


@dataclass(frozen=True, eq=False)
class Run:
    """A training run with its recall, ROC AUC, F1 and accuracy on held-out data."""

    kind: Literal["trial", "final"]
    model: FittedModel
    test: Examples
    scores: dict[str, float | None]
    started_at: datetime
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def facts(self) -> dict[str, Any]:
        """Return the run metadata: hyperparameters, dataset sizes, data version, features and notes."""
        card = self.model.card
        sizes = {"train_rows": card.train_rows, "fitted_rows": card.fitted_rows}
        sizes |= {"test_rows": self.test.count, "test_failures": self.test.failures}
        dataset_info = {
            "data_version": card.data_version,
            "features": ",".join(card.features),
        }
        return {**card.params, **sizes, **dataset_info, **card.notes}

    def noting(self, **notes: Any) -> Run:
        """Return a copy of the run with notes added to its model card, to be saved and logged with it."""
        card = replace(self.model.card, notes=self.model.card.notes | notes)
        return replace(self, model=replace(self.model, card=card))


def run_trial(
    family: str, train: Examples, validation: Examples, params: Params
) -> Run:
    """Fit and evaluate one hyperparameter combination. The validation set may also be used for early stopping."""
    started_at = utc_now()
    model = fit_trial(family, train, params, validation)
    return Run("trial", model, validation, assess(model, validation.rows), started_at)


def run_forest_trials(
    train: Examples, validation: Examples, param_sets: Sequence[Params]
) -> list[Run]:
    """Jointly fit the forests of a hyperparameter search, then evaluate each one."""
    started_at = utc_now()
    models = fit_forests(train, param_sets)
    scores = run_concurrently(
        train.rows.sparkSession,
        [partial(assess, model, validation.rows) for model in models],
    )
    return [
        Run("trial", model, validation, metrics, started_at)
        for model, metrics in zip(models, scores)
    ]


def final_run(
    family: str, train: Examples, test: Examples, params: Params | None = None
) -> Run:
    """Fit the final model and evaluate it on the test set, which has no influence on training."""
    started_at = utc_now()
    model = fit(family, train, params)
    return Run("final", model, test, assess(model, test.rows), started_at)


def with_evaluation_columns(scored_df: DataFrame) -> DataFrame:
    """Add the ``actual`` and ``prediction`` columns required for evaluation to labelled, scored rows."""
    return scored_df.withColumns(
        {"actual": col(LABEL), "prediction": predicted_class()}
    )


def assess(model: FittedModel, rows: DataFrame) -> dict[str, float | None]:
    """Evaluate the model on labelled rows. AUC is None if a class is missing; all metrics are None for empty input."""
    scored_df = with_evaluation_columns(model.score(rows)).withColumn(
        "family", lit(model.card.family)
    )
    metrics = (
        compute_quality_metrics(scored_df, ["family"], few_ties=True)
        .select(*METRIC_NAMES)
        .first()
    )
    return metrics.asDict() if metrics else dict.fromkeys(METRIC_NAMES)


def compare_artifacts(artifacts: Sequence[Artifact], rows: DataFrame) -> DataFrame:
    """Compute quality metrics for every artifact in a single scan of the labelled rows."""
    model_records = [
        {"model_no": i, "artifact_path": artifact.path, "family": artifact.family}
        for i, artifact in enumerate(artifacts)
    ]
    models_df = local_frame(
        rows.sparkSession,
        model_records,
        "model_no int, artifact_path string, family string",
    )
    probabilities = array(*(artifact.probability() for artifact in artifacts)).cast(
        "array<double>"
    )
    wide_df = rows.withColumn("probabilities", probabilities)
    scored_df = wide_df.select(
        LABEL, posexplode_outer("probabilities").alias("model_no", "probability")
    )
    metrics_df = models_df.join(
        compute_quality_metrics(
            with_evaluation_columns(scored_df), ["model_no"], _COMPARISON_DECIMALS
        ),
        "model_no",
        "left",
    )
    zero_fill_cols = [*OUTCOMES, "recall", "f1"]
    return metrics_df.fillna(0, zero_fill_cols).select(
        "artifact_path", "family", *zero_fill_cols, "mean_probability", "roc_auc"
    )


def compare_predictions(
    production: ServedModel, staging: ServedModel, rows: DataFrame
) -> DataFrame:
    """Count readings and failures for each combination of production and staging predictions."""
    scored_df = staging.model.score(
        production.model.score(rows, "production"), "staging"
    )
    prediction_cols = {
        f"{stage}_prediction": predicted_class(stage)
        for stage in ("production", "staging")
    }
    counts = scored_df.withColumns(prediction_cols).groupBy(*prediction_cols)
    counts = counts.agg(
        count("*").alias("reading_count"), F.sum(LABEL).alias("failure_count")
    )
    versions = {
        "production_version": production.version_no,
        "staging_version": staging.version_no,
    }
    combinations = [
        dict(zip(prediction_cols, classes)) | versions
        for classes in product((0, 1), repeat=2)
    ]
    combinations_df = local_frame(
        rows.sparkSession,
        combinations,
        ", ".join(f"{name} int" for name in combinations[0]),
    )
    return combinations_df.join(counts, list(prediction_cols), "left").fillna(0)
