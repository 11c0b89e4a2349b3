"""Queries for the plant operators' dashboard."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import logs, predictions
from millwright.plans.plant import NOW
from millwright.session import ensure_min_partitions, new_work_dir
from millwright.sources import archive
from millwright.sources.tables import read_table

SEARCHED_PERIOD = (datetime(2024, 12, 24, 12), datetime(2025, 1, 13, 6))


def parse_prediction_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the scorer logs into typed prediction records."""
    return logs.prediction_lines(
        ensure_min_partitions(_read_scorer_logs(spark, data_dir))
    )


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest traffic-light status and risk gauge value."""
    return logs.get_latest_status(_read_scorer_logs(spark, data_dir))


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-risk predictions from the last 24 hours, ranked newest first."""
    return logs.get_recent_alerts(_read_scorer_logs(spark, data_dir), NOW)


def risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean failure probability in one-minute and five-minute bins."""
    return logs.compute_risk_trend(
        ensure_min_partitions(_read_scorer_logs(spark, data_dir))
    )


def danger_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-risk predictions per hour."""
    return logs.count_danger_predictions(
        ensure_min_partitions(_read_scorer_logs(spark, data_dir))
    )


def telemetry_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean torque and air temperature per minute."""
    return logs.aggregate_telemetry(
        ensure_min_partitions(_read_scorer_logs(spark, data_dir))
    )


def throughput_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged predictions per minute."""
    return logs.throughput(_read_scorer_logs(spark, data_dir))


def errors_per_five_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors, exceptions and timeouts in five-minute bins."""
    return logs.count_errors(_read_scorer_logs(spark, data_dir))


def scoring_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the lag between event time and scoring time per minute."""
    return predictions.compute_scoring_lag(
        read_table(spark, data_dir, "prediction_records")
    )


def risk_creep_per_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slope of each machine's risk over time."""
    return predictions.compute_risk_slope(
        read_table(spark, data_dir, "prediction_records")
    )


def search_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the date-partitioned archive for the busiest machine's yellow and red predictions in a fixed period."""
    records = read_table(spark, data_dir, "prediction_records")
    archive_dir = new_work_dir(spark, "archive")
    archive.append_to_archive(records, archive_dir)
    machine_id = predictions.find_busiest_machine(records)
    matches = archive.search_archive(
        archive.read_archive(spark, archive_dir),
        machine_id,
        *SEARCHED_PERIOD,
        ["yellow", "red"],
    )
    return matches.limit(0) if machine_id is None else matches


def _read_scorer_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scorer_logs")
