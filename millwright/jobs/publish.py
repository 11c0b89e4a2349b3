"""Publish incoming readings to the streaming scorer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, when

from millwright.functions.times import timestamp_literal, utc_now
from millwright.operators.records import encode_lines
from millwright.session import cached, run_concurrently
from millwright.sources.deliveries import read_csv_lines
from millwright.sources.stored import Request, StoredTable
from millwright.sources.streams import read_stream


class Outbox:
    """A folder holding keyed JSON ``records`` in the scorer's input format, and the ``rejected`` lines."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.records = StoredTable(spark, f"{folder}/records")
        self.rejected = StoredTable(spark, f"{folder}/rejected")

    def publish_folder(self, input_folder: str, request: Request | None = None) -> None:
        """Publish the CSV files in a folder, which must exist and contain at least one."""
        self.publish_lines(read_csv_lines(self._spark, input_folder), request)

    def publish_lines(self, lines: DataFrame, request: Request | None = None) -> None:
        """Publish a record for every line that can be encoded. Idempotent for a given ``request``."""
        last_seq_no = (
            self.records.read().agg(F.max("seq_no")).first()[0]
            if self.records.version
            else None
        )
        is_rejected = col("reject_reason").isNotNull()
        with cached(
            encode_lines(lines).withColumn(
                "line_text", when(is_rejected, col("line_text"))
            )
        ) as encoded_df:
            records = encoded_df.filter(~is_rejected).select(
                (monotonically_increasing_id() + (last_seq_no or 0) + 1).alias(
                    "seq_no"
                ),
                "record_key",
                timestamp_literal(utc_now()).alias("arrived_at"),
                "payload",
                "file_id",
                "line_no",
            )
            rejected_df = encoded_df.filter(is_rejected).select(
                *lines.columns, "reject_reason"
            )
            writes = [
                lambda: self.records.append(records, request),
                lambda: self.rejected.append(rejected_df, request),
            ]
            run_concurrently(self._spark, writes)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the published records, oldest file first. ``files_per_batch`` rate-limits a replay."""
        return read_stream(
            self._spark, self.records.path, "stream_records", files_per_batch
        )
