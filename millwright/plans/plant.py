"""Reference dates and shared inputs for the predefined queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from millwright.functions.times import in_time_range
from millwright.models.serving import Registry
from millwright.session import new_work_dir
from millwright.sources.store import Store
from millwright.sources.tables import read_table

NOW = datetime(2025, 1, 15)
YESTERDAY = date(2025, 1, 14)
# Readings before this date are both the training data and the reference dataset for drift detection.
TRAINING_END_DATE = date(2025, 1, 6)
LAST_WEEK_START_DATE = date(2025, 1, 8)


def load_readings_between(
    spark: SparkSession, data_dir: str, start: date | None, end: date | None = None
) -> DataFrame:
    """Load the readings recorded from ``start`` (inclusive) to ``end`` (exclusive)."""
    return read_table(spark, data_dir, "sensor_readings").filter(
        in_time_range("recorded_at", start, end)
    )


def load_training_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings used for model training."""
    return load_readings_between(spark, data_dir, None, TRAINING_END_DATE)


def load_post_training_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings recorded on or after ``TRAINING_END_DATE``."""
    return load_readings_between(spark, data_dir, TRAINING_END_DATE)


def load_registry(spark: SparkSession, data_dir: str) -> Registry:
    """Load the plant's model registry for serving."""
    return Registry(
        read_table(spark, data_dir, "stage_events"),
        read_table(spark, data_dir, "model_artifacts"),
    )


def create_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared work directory."""
    return Store(spark, new_work_dir(spark, "store"))
