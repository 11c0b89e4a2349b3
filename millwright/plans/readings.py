"""Queries that explore, validate and prepare ``sensor_readings``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, nullif

from millwright.jobs import validation
from millwright.jobs.feature_sets import write_feature_set
from millwright.operators import history, profiling
from millwright.operators.features import (
    CODE_COLUMNS,
    with_class_weights,
    with_category_codes,
)
from millwright.operators.splits import stable_split
from millwright.operators.validation import compute_freshness
from millwright.plans.plant import NOW
from millwright.schemas import LABEL, SENSORS
from millwright.session import run_concurrently, new_work_dir
from millwright.sources.readings import load_readings, save_readings
from millwright.sources.tables import read_table, table_path


def preview_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five readings with the lowest IDs."""
    return profiling.get_first_readings(_readings(spark, data_dir).drop("ingested_at"))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and missing value counts."""
    return profiling.profile(_readings(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each product grade, label and failure cause."""
    return profiling.count_values(_readings(spark, data_dir))


def sensor_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's daily range and approximate quantiles."""
    return profiling.compute_daily_quantiles(_readings(spark, data_dir))


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per rule. The table is read with its stored schema so that the schema is validated too."""
    readings = load_readings(spark, table_path(data_dir, "sensor_readings"))
    return validation.validate_readings(readings, new_work_dir(spark, "validation"))


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data staleness and ingestion delay for each machine."""
    return compute_freshness(_readings(spark, data_dir), NOW)


def load_by_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the readings through both CSV and Parquet. CSV cannot distinguish empty strings from nulls."""
    work_dir = new_work_dir(spark, "formats")

    def round_trip(file_format: str) -> DataFrame:
        path = f"{work_dir}/readings.{file_format}"
        save_readings(_readings(spark, data_dir), path)
        return load_readings(spark, path).withColumn("source_format", lit(file_format))

    csv_df, parquet_df = run_concurrently(
        spark, [partial(round_trip, "csv"), partial(round_trip, "parquet")]
    )
    grade = nullif("product_type", lit("")).alias("product_type")
    return csv_df.unionByName(parquet_df).select(
        "source_format", "udi", "recorded_at", grade, *SENSORS, LABEL
    )


def prepare_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six features and the label for every reading with a known product grade."""
    return validation.training_features(
        _readings(spark, data_dir), new_work_dir(spark, "features")
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each reading's product grade and flags as indices into their sorted distinct values."""
    encoded = with_category_codes(
        _readings(spark, data_dir).select("udi", *CODE_COLUMNS)
    )
    return encoded.select("udi", "product_type", *CODE_COLUMNS.values()).distinct()


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class weights for each labelled reading."""
    return with_class_weights(_readings(spark, data_dir))


def split_readings_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign readings to a deterministic 70/15/15 split that stays stable as the table grows."""
    id_counts = (
        _readings(spark, data_dir).groupBy("udi").agg(count("*").alias("copies"))
    )
    return id_counts.withColumn("split_name", stable_split(["udi"]))


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each reading's lag and rolling features over its machine's previous ten readings."""
    features = history.lag_features(_readings(spark, data_dir))
    columns = [*history.LAGS, *history.rolling_aggregates()]
    return write_feature_set(
        features,
        new_work_dir(spark, "lag-features"),
        columns,
        depth=history.HISTORY_DEPTH,
    ).rows


def rolling_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's rolling features over its machine's preceding 24 hours."""
    return history.compute_rolling_day_features(_readings(spark, data_dir))


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")
