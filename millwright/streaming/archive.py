"""Streaming job that archives predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, raise_error
from pyspark.sql.streaming import StreamingQuery

from millwright.sources.archive import (
    PARTITION_COLUMNS,
    archive_path,
    read_archive,
    with_date_partitions,
)
from millwright.sources.tables import conform_to_schema
from millwright.streaming.job import StreamJob

LIVE_FLUSH_INTERVAL = "60 seconds"


class Archiver(StreamJob):
    """Appends each prediction to its date partition exactly once, using Spark's file sink."""

    def start(self, predictions: DataFrame) -> StreamingQuery:
        """Start archiving the stream. No shuffle is needed, since nearly all rows in a batch share one date.

        A stream missing any ``prediction_records`` column is rejected. A null id or timestamp, for example
        from a later file with a different schema, fails the micro-batch.
        """
        records = conform_to_schema("prediction_records", predictions)
        not_null_checks = {
            name: coalesce(
                name, raise_error(f"A prediction to be archived has no {name}.")
            )
            for name in ("prediction_id", "scored_at")
        }
        writer = (
            with_date_partitions(records.withColumns(not_null_checks))
            .writeStream.format("parquet")
            .partitionBy(*PARTITION_COLUMNS)
        )
        return self._start(writer.option("path", archive_path(self.folder)))

    def read(self) -> DataFrame:
        """Read all archived predictions."""
        return read_archive(self.spark, self.folder)
