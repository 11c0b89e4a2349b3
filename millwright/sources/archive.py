"""The prediction archive: Parquet files partitioned as ``predictions/year=YYYY/month=MM/day=DD``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    format_string,
    lit,
    lpad,
    make_date,
    month,
    year,
)

from millwright.errors import InputError
from millwright.functions.risk import RISK_BANDS, risk_band
from millwright.functions.times import in_time_range
from millwright.schemas import TABLE_SCHEMAS
from millwright.sources.folders import Folder

PARTITION_COLUMNS = ("year", "month", "day")
# The built-in scorers also record the model version that produced each prediction.
VERSION_COLUMN = "version_no int"
_SCHEMA = f"{TABLE_SCHEMAS['prediction_records']}, {VERSION_COLUMN}, year string, month string, day string"


def archive_path(folder: str) -> str:
    """Return the archive's root path, which contains the year partitions."""
    return f"{folder}/predictions"


def with_date_partitions(predictions: DataFrame) -> DataFrame:
    """Add zero-padded year, month and day partition columns derived from ``scored_at``."""
    return predictions.withColumns(
        {
            "year": format_string("%04d", year("scored_at")),
            "month": lpad(month("scored_at").cast("string"), 2, "0"),
            "day": lpad(dayofmonth("scored_at").cast("string"), 2, "0"),
        }
    )


def append_to_archive(predictions: DataFrame, folder: str) -> None:
    """Append a batch to the archive. Rebalancing writes small partitions as one file and splits large ones."""
    rebalanced_df = with_date_partitions(predictions).hint(
        "rebalance", *PARTITION_COLUMNS
    )
    rebalanced_df.write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(
        archive_path(folder)
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all archived predictions, including their partition columns."""
    return spark.read.schema(_SCHEMA).parquet(
        Folder(spark, archive_path(folder)).require()
    )


def search_archive(
    archive: DataFrame,
    machine_id: int | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    severities: Sequence[str] | None = None,
) -> DataFrame:
    """Return the distinct predictions matching all given filters. Partitions outside the date range are pruned."""
    filtered_df = archive.withColumn("risk_band", risk_band()).filter(
        in_time_range("scored_at", start, end)
    )
    if start is not None:
        filtered_df = filtered_df.filter(_partition_date() >= lit(start.date()))
    if end is not None:
        filtered_df = filtered_df.filter(_partition_date() <= lit(end.date()))
    if machine_id is not None:
        filtered_df = filtered_df.filter(col("machine_id") == machine_id)
    if severities is not None:
        if not set(severities) <= set(RISK_BANDS):
            raise InputError(f"Severities must be among {', '.join(RISK_BANDS)}.")
        filtered_df = filtered_df.filter(col("risk_band").isin(list(severities)))
    output_columns = [
        "prediction_id",
        "machine_id",
        "scored_at",
        "input_id",
        "probability",
        "status",
        "risk_band",
    ]
    return filtered_df.select(*output_columns).distinct()


def archive_inventory(archive: DataFrame) -> DataFrame:
    """Summarize the record counts and time range of each daily partition."""
    partition_stats = archive.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("record_count"),
        count_distinct("prediction_id").alias("distinct_predictions"),
        count_if(col("prediction") == 1).alias("danger_count"),
        F.min("scored_at").alias("first_scored_at"),
        F.max("scored_at").alias("last_scored_at"),
    )
    return partition_stats.select(day_partition_path(), "*").drop(*PARTITION_COLUMNS)


def day_partition_path() -> Column:
    """Return an archived row's relative partition path as a ``folder`` column."""
    return format_string("year=%s/month=%s/day=%s", *PARTITION_COLUMNS).alias("folder")


def _partition_date() -> Column:
    return make_date(*(col(name).cast("int") for name in PARTITION_COLUMNS))
