"""Queries over the delivered CSV files in ``csv_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.jobs.ingest import DataLake
from millwright.jobs.manifests import update_manifest
from millwright.jobs.partition import split_dataset
from millwright.jobs.publish import Outbox
from millwright.jobs.validation import validate_files
from millwright.operators.deliveries import describe_columns, infer_types, parse_lines
from millwright.operators.manifests import digest_lines, with_dataset_version
from millwright.operators.records import with_published_features
from millwright.schemas import CSV_NAMES, FEATURES
from millwright.session import ensure_min_partitions, new_work_dir
from millwright.sources.stored import StoredTable
from millwright.sources.tables import read_table


def read_sensor_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line into a typed reading, with a reject reason for malformed lines."""
    return parse_lines(_read_csv_lines(spark, data_dir)).select(
        "file_id", "line_no", "reject_reason", *CSV_NAMES
    )


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each file has the required columns and no malformed lines."""
    return validate_files(
        _read_csv_lines(spark, data_dir), new_work_dir(spark, "validation")
    )


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized name and role of each column in each file."""
    return describe_columns(read_table(spark, data_dir, "csv_lines"))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all values, without sampling."""
    return infer_types(_read_csv_lines(spark, data_dir))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest with each file's MD5 checksum and size, plus the dataset version."""
    manifest_table = StoredTable(spark, new_work_dir(spark, "manifest"))
    update_manifest(
        with_dataset_version(digest_lines(read_table(spark, data_dir, "csv_lines"))),
        manifest_table,
    )
    return manifest_table.read()


def partition_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the well-formed lines 70/15/15 and return each line's split assignment."""
    splits = split_dataset(
        _read_csv_lines(spark, data_dir), new_work_dir(spark, "partition")
    )
    return splits.read().select("file_id", "line_no", "udi", "torque_nm", "split_name")


def ingest_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all files and return the feature layer, which holds the latest valid record for each reading."""
    lake = DataLake(spark, new_work_dir(spark, "lake"))
    lake.load_lines(_read_csv_lines(spark, data_dir))
    return lake.features.read().drop("delivered_at")


def publish_stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish records for the scorer, then read them back and deserialize them."""
    outbox = Outbox(spark, new_work_dir(spark, "outbox"))
    outbox.publish_lines(_read_csv_lines(spark, data_dir))
    return with_published_features(outbox.records.read()).select(
        "file_id", "line_no", "record_key", *FEATURES
    )


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "csv_lines"))
