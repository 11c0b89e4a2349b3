"""Streaming sources for the plant tables, backed by Parquet folders or Kafka."""

from __future__ import annotations

import re
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, shiftleft

from millwright.errors import InputError
from millwright.functions.json_text import to_base64
from millwright.functions.times import to_utc
from millwright.operators.reshape import require_columns
from millwright.schemas import TABLE_SCHEMAS
from millwright.sources.folders import Folder
from millwright.sources.tables import get_column_names, table_path

# Config key for the approximate micro-batch size when processing a backlog.
BYTES_PER_BATCH = "spark.millwright.bytesPerBatch"
_OFFSET_BITS = 48


def read_stream(
    spark: SparkSession,
    path: str,
    table: str,
    files_per_batch: int | None = None,
    optional: Sequence[str] = (),
) -> DataFrame:
    """Stream a single file, or a folder recursively, using the table's declared schema.

    Existing files must be Parquet and contain all of the table's columns. ``optional`` declares additional
    columns, such as 'version_no int', which are null for files that lack them.
    """
    _validate_existing_files(spark, Folder(spark, path).require(), table)
    reader = spark.readStream.schema(
        ", ".join([TABLE_SCHEMAS[table], *optional])
    ).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", int(spark.conf.get(BYTES_PER_BATCH, str(1 << 30)))
        )
    # Spark can only stream a single file through a glob pattern, so wrap the last path segment in braces.
    return reader.parquet(re.sub(r"[^/]+$", r"{\g<0>}", Folder(spark, path).require()))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a plant table as a stream."""
    return read_stream(spark, table_path(data_dir, name), name)


def read_kafka_records(
    spark: SparkSession, servers: str, topic: str, records_per_batch: int = 1_000_000
) -> DataFrame:
    """Stream sensor records from a topic's latest offsets. Requires Spark's Kafka connector on the classpath."""
    options = {
        "subscribe": topic,
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": records_per_batch,
    }
    return from_kafka(
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .load(**options)
    )


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert Kafka messages with JSON values to the ``stream_records`` schema."""
    return messages.select(
        (
            shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col("offset")
        ).alias("seq_no"),
        coalesce(col("key").cast("string"), lit("")).alias("record_key"),
        to_utc("timestamp").alias("arrived_at"),
        coalesce(to_base64("value"), lit("")).alias("payload"),
    )


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Write rows of ``key`` and ``value`` to a topic with at-least-once delivery."""
    messages.write.format("kafka").option("kafka.bootstrap.servers", servers).option(
        "topic", topic
    ).save()


def _validate_existing_files(spark: SparkSession, path: str, table: str) -> None:
    """Check existing files for missing columns, which an explicit schema would silently read as null."""
    try:
        existing_df = spark.read.parquet(path, recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    except Py4JJavaError as error:
        raise InputError(f"Cannot read {path} as Parquet files of {table}.") from error
    else:
        require_columns(existing_df, get_column_names(table))
