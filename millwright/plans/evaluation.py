"""Queries that score readings with stored models and evaluate predictions against actuals."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millwright.functions.numbers import is_finite
from millwright.functions.times import in_time_range
from millwright.jobs import monitoring
from millwright.jobs.actuals import Actuals
from millwright.jobs.inference import BatchScorer
from millwright.models.artifacts import read_artifacts
from millwright.models.assessment import (
    compare_artifacts,
    compare_predictions,
    with_evaluation_columns,
)
from millwright.models.explanations import explain_dangers
from millwright.operators import evaluation
from millwright.operators.actuals import with_actuals
from millwright.operators.features import (
    get_distinct_labelled_readings,
    with_reading_date,
)
from millwright.plans.plant import NOW, create_store, load_registry
from millwright.schemas import FLEET_MODEL, PRODUCTION, STAGING
from millwright.session import new_work_dir
from millwright.sources.tables import read_table

# Boundary dates between consecutive batches of inspection reports.
INSTALMENT_CUTS = (date(2024, 12, 29), date(2025, 1, 9))


def batch_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all eligible readings with the Production model and return the stored predictions."""
    scorer = BatchScorer(spark, new_work_dir(spark, "inference"))
    scorer.score(
        read_table(spark, data_dir, "sensor_readings"),
        load_registry(spark, data_dir),
        FLEET_MODEL,
        NOW,
    )
    output_columns = [
        "udi",
        "machine_id",
        "event_ts",
        "version_no",
        "prediction",
        "probability",
        "status",
    ]
    return scorer.predictions.read().select(*output_columns)


def explain_danger_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-feature risk contributions for each reading that the Production model classifies as Danger."""
    return explain_dangers(
        read_table(spark, data_dir, "sensor_readings"),
        load_registry(spark, data_dir),
        FLEET_MODEL,
    )


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved model on all labelled readings."""
    artifacts = read_artifacts(read_table(spark, data_dir, "model_artifacts"))
    return compare_artifacts(
        artifacts,
        get_distinct_labelled_readings(read_table(spark, data_dir, "sensor_readings")),
    )


def compare_production_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate Production and Staging predictions, with reading and actual failure counts per cell."""
    models = [
        load_registry(spark, data_dir).load(FLEET_MODEL, stage)
        for stage in (PRODUCTION, STAGING)
    ]
    return compare_predictions(
        *models,
        get_distinct_labelled_readings(read_table(spark, data_dir, "sensor_readings")),
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Production model's daily ROC AUC to within 0.005."""
    readings = with_reading_date(read_table(spark, data_dir, "sensor_readings"))
    scored = (
        load_registry(spark, data_dir)
        .load(FLEET_MODEL)
        .model.score(get_distinct_labelled_readings(readings, keep=["reading_date"]))
    )
    return evaluation.estimate_auc(with_evaluation_columns(scored), ["reading_date"])


def upsert_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the inspection reports in three batches and return the resulting actuals table."""
    actuals = Actuals(spark, new_work_dir(spark, "actuals"))
    for start, end in pairwise([None, *INSTALMENT_CUTS, None]):
        actuals.merge(
            read_table(spark, data_dir, "failure_reports").filter(
                in_time_range("reported_at", start, end)
            )
        )
    return actuals.read()


def join_predictions_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored prediction to the latest ground-truth label for its reading."""
    return monitoring.join_actuals(
        create_store(spark), *_read_predictions_and_reports(spark, data_dir)
    )


def performance_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stage's daily performance with its historical baseline."""
    return monitoring.track_performance(
        create_store(spark), *_read_predictions_and_reports(spark, data_dir)
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall, F1 and accuracy for each served model and stage."""
    by = ["model_name", "model_version"]
    labelled = with_actuals(
        *_read_predictions_and_reports(spark, data_dir), [*by, "prediction"]
    ).dropna(subset="actual")
    return evaluation.compute_threshold_metrics(labelled, by).drop("prediction_count")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each served model."""
    joined = with_actuals(
        *_read_predictions_and_reports(spark, data_dir), ["model_name", "prediction"]
    )
    return evaluation.compute_confusion_matrix(joined, ["model_name"])


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet-wide ROC curve for each stage."""
    return evaluation.compute_roc_points(
        _read_labelled_predictions(spark, data_dir, "model_version"), ["model_version"]
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each served model's exact ROC AUC from its probabilities and from its hard labels."""
    metrics = evaluation.compute_quality_metrics(
        _read_labelled_predictions(spark, data_dir, "model_name"), ["model_name"]
    )
    return metrics.select(
        "model_name",
        "positives",
        "negatives",
        col("roc_auc").alias("auc"),
        "hard_label_auc",
    )


def _read_predictions_and_reports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "prediction_records"), read_table(
        spark, data_dir, "failure_reports"
    )


def _read_labelled_predictions(
    spark: SparkSession, data_dir: str, by: str
) -> DataFrame:
    predictions, reports = _read_predictions_and_reports(spark, data_dir)
    joined = with_actuals(
        predictions.filter(is_finite("probability")),
        reports,
        [by, "prediction", "probability"],
    )
    return joined.dropna(subset="actual")
