"""Queries that monitor data drift and prediction drift against the training baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millwright.functions.numbers import is_finite
from millwright.functions.times import in_time_range
from millwright.jobs import monitoring
from millwright.jobs.inference import BatchScorer
from millwright.jobs.partition import split_dataset
from millwright.operators import drift, predictions
from millwright.plans import plant
from millwright.schemas import FLEET_MODEL, PRODUCTION
from millwright.session import new_work_dir
from millwright.sources.tables import read_table

_MACHINE = ["machine_id"]


def monitor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily drift monitor on yesterday's readings and return its report."""
    reference = plant.load_training_readings(spark, data_dir)
    current = plant.load_readings_between(spark, data_dir, plant.YESTERDAY, plant.NOW)
    return monitoring.monitor_drift(
        plant.create_store(spark), reference, current, plant.YESTERDAY
    )


def drift_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill drift scores for every day since training to show when drift began."""
    datasets = plant.load_training_readings(
        spark, data_dir
    ), plant.load_post_training_readings(spark, data_dir)
    return monitoring.backfill_drift(plant.create_store(spark), *datasets)


def drift_injection_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor's self-test, which must detect drift when air temperature is scaled by 1.5."""
    return drift.injection_check(
        plant.load_training_readings(spark, data_dir),
        plant.load_post_training_readings(spark, data_dir),
    )


def drift_distance_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate last week's sensor drift from a stored summary of the training readings."""
    summary_path = new_work_dir(spark, "summary")
    monitoring.store_reference_summary(
        plant.load_training_readings(spark, data_dir), summary_path
    )
    return monitoring.estimate_from_summary(
        plant.load_readings_between(spark, data_dir, plant.LAST_WEEK_START_DATE),
        summary_path,
    )


def drift_test_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the appropriate drift test for each machine and column."""
    return drift.choose_tests(*_read_machine_drift_inputs(spark, data_dir), _MACHINE)


def drift_ks_per_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kolmogorov-Smirnov test on each machine's sensor columns."""
    return drift.ks_tests(*_read_machine_drift_inputs(spark, data_dir), _MACHINE)


def drift_chi_square_per_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test on each machine's product type distribution."""
    return drift.chi_square_tests(
        *_read_machine_drift_inputs(spark, data_dir), _MACHINE, "product_type"
    )


def drift_proportion_per_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-proportion z-test on each machine's failure rates."""
    return drift.proportion_tests(
        *_read_machine_drift_inputs(spark, data_dir), _MACHINE
    )


def drift_report_per_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the appropriate drift test per machine and column, adding each machine's drift share and alarm flag."""
    return drift.full_report(*_read_machine_drift_inputs(spark, data_dir), _MACHINE)


def drift_between_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full drift report for the test set against the training set, excluding identifier columns."""
    splits = split_dataset(
        read_table(spark, data_dir, "csv_lines"), new_work_dir(spark, "partition")
    )
    return drift.full_report(
        splits.load("train"), splits.load("test"), columns=drift.MONITORED
    )


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each Production model's prediction drift between the training period and last week."""
    records = read_table(spark, data_dir, "prediction_records")
    production_records = records.filter(
        (col("model_version") == PRODUCTION) & is_finite("probability")
    )
    datasets = [
        production_records.filter(period)
        .select("prediction_id", "model_name", "probability", "prediction")
        .distinct()
        for period in (
            in_time_range("scored_at", end=plant.TRAINING_END_DATE),
            in_time_range("scored_at", plant.LAST_WEEK_START_DATE),
        )
    ]
    return drift.output_drift(*datasets, ["model_name"])


def monitor_prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the prediction drift report for each Production model and day since training."""
    records = read_table(spark, data_dir, "prediction_records")
    return monitoring.monitor_prediction_drift(
        plant.create_store(spark), records, plant.TRAINING_END_DATE
    )


def score_then_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run batch scoring, then compute daily data drift, prediction drift and recall from the stored output."""
    scorer = BatchScorer(spark, new_work_dir(spark, "inference"))
    registry = plant.load_registry(spark, data_dir)
    scorer.score(
        read_table(spark, data_dir, "sensor_readings"), registry, FLEET_MODEL, plant.NOW
    )
    reports = read_table(spark, data_dir, "failure_reports")
    return monitoring.monitor_model(
        plant.create_store(spark),
        scorer.predictions.read(),
        reports,
        plant.TRAINING_END_DATE,
    )


def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew for each model and feature."""
    records = read_table(spark, data_dir, "prediction_records")
    return predictions.compute_serving_skew(
        records, read_table(spark, data_dir, "sensor_readings")
    )


def evaluate_alarm_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each alarm rule against the published metrics, returning its state and notification flag per period."""
    rules = read_table(spark, data_dir, "alarm_rules")
    points = read_table(spark, data_dir, "metric_points")
    return monitoring.check_alarms(plant.create_store(spark), rules, points)


def _read_machine_drift_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    datasets = plant.load_training_readings(
        spark, data_dir
    ), plant.load_readings_between(spark, data_dir, plant.LAST_WEEK_START_DATE)
    return [df.filter(col("machine_id").isNotNull()) for df in datasets]
