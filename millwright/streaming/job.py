"""Base class for streaming jobs that store their checkpoint and tables in one directory."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millwright.session import cached, ensure_min_partitions, run_concurrently
from millwright.sources.stored import Request, StoredTable, Transform

_STREAM = "stream"


class StreamJob:
    """A streaming job with its own directory for its checkpoint and tables.

    With a trigger ``interval`` such as '60 seconds' it runs until stopped; without one it processes the
    available data and exits. Writes are tagged with the batch ID, so replays after a restart are idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._interval = interval

    def _table(
        self, name: str, merge: Transform | None = None, **options: str
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", merge, **options)

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self._interval}
            if self._interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def _for_each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, Request], None],
        parse: Transform | None = None,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch, optionally parsed and then cached, and its write request."""

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(
                parse(ensure_min_partitions(batch_df)) if parse else batch_df
            ) as cached_df:
                handler(cached_df, Request(_STREAM, batch_id))

        return self._start(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
        )

    def _keep_updated(
        self, table: StoredTable, aggregated_df: DataFrame
    ) -> StreamingQuery:
        """Upsert the groups of a streaming aggregation as they change."""

        def upsert(updates_df: DataFrame, batch_id: int) -> None:
            request = Request(_STREAM, batch_id)
            if table.has_applied(request):
                # Force evaluation: Spark only commits the aggregation state when the batch is computed.
                updates_df.write.format("noop").mode("append").save()
            table.append(updates_df, request)

        return self._start(
            aggregated_df.writeStream.outputMode("update").foreachBatch(upsert)
        )

    def _append(
        self, request: Request, writes: Mapping[StoredTable, DataFrame]
    ) -> None:
        run_concurrently(
            self.spark,
            [partial(table.append, df, request) for table, df in writes.items()],
        )
