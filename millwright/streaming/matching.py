"""Streaming deduplication and join jobs with unbounded history.

Spark's built-in deduplication and stream-stream joins either evict rows older than the watermark or keep
all rows in executor state indefinitely. These jobs store their history in Parquet instead, and each batch
reads only the days that could contain a match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from millwright.operators.actuals import MATCH_PERIOD, match_in_time, verdicts
from millwright.schemas import UNKNOWN_ID
from millwright.session import cached
from millwright.sources.stored import Request, StoredTable, get_covered_days
from millwright.streaming.job import StreamJob


class RecordDeduplicator(StreamJob):
    """Deduplicates an at-least-once stream and counts the deliveries and sends of each record."""

    @property
    def records(self) -> StoredTable:
        """One row per distinct key and payload, with the sequence number and timestamp of its first arrival."""
        return self._table("records", _deduplicate_records)

    def start(self, deliveries_df: DataFrame) -> StreamingQuery:
        """Start deduplicating the input stream."""
        return self._for_each_batch(deliveries_df, self._collapse)

    def _collapse(self, batch_df: DataFrame, request: Request) -> None:
        sends_table = self._table("sends", dated_by="arrived_at")
        join_keys = ["arrived_at", "seq_no"]
        with cached(
            sends_table.missing(
                batch_df.select(*join_keys).distinct(),
                join_keys,
                sends_table.version_before(request),
            )
        ) as new_sends_df:
            sends_df = batch_df.groupBy(*batch_df.columns).agg(
                count("*").alias("delivery_count")
            )
            counts_df = sends_df.join(
                new_sends_df.withColumn("send_count", lit(1)), join_keys, "left"
            ).fillna(0, "send_count")
            self._append(
                request,
                {
                    self.records: _deduplicate_records(counts_df),
                    sends_table: new_sends_df,
                },
            )


class ActualsMatcher(StreamJob):
    """Joins predictions to inspection verdicts reported within the next 48 hours, regardless of arrival order."""

    @property
    def matches(self) -> StoredTable:
        """One row per matched prediction-report pair."""
        return self._table("matches")

    def start(self, predictions_df: DataFrame, reports_df: DataFrame) -> StreamingQuery:
        """Start joining the prediction and report streams."""
        known_inputs_df = predictions_df.filter(col("input_id") != UNKNOWN_ID)
        scored_df = known_inputs_df.select(
            "prediction_id", "input_id", "model_name", "scored_at", "prediction"
        )
        verdicts_df = verdicts(reports_df)

        def split_and_match(batch_df: DataFrame, request: Request) -> None:
            is_report = col("report_id").isNotNull()
            batch_predictions_df = (
                batch_df.filter(~is_report).select(*scored_df.columns).distinct()
            )
            self._match(
                batch_predictions_df,
                batch_df.filter(is_report).select(*verdicts_df.columns),
                request,
            )

        return self._for_each_batch(
            scored_df.unionByName(verdicts_df, allowMissingColumns=True),
            split_and_match,
        )

    def _match(
        self,
        batch_predictions_df: DataFrame,
        new_reports_df: DataFrame,
        request: Request,
    ) -> None:
        """Emit each matched pair exactly once, in the batch where the later of its two rows arrives."""
        predictions_table = self._table("predictions", dated_by="scored_at")
        match_period = lit(MATCH_PERIOD)
        reports_table = self._table("reports", dated_by="reported_at")
        predictions_version = predictions_table.version_before(request)
        new_predictions_df = predictions_table.missing(
            batch_predictions_df, ["scored_at", "prediction_id"], predictions_version
        )

        candidate_reports_df = new_reports_df
        if reports_version := reports_table.version_before(request):
            days = get_covered_days(
                batch_predictions_df, "scored_at", col("scored_at") + match_period
            )
            candidate_reports_df = candidate_reports_df.unionByName(
                reports_table.read_days(days, reports_version)
            )
        matches_df = match_in_time(new_predictions_df, candidate_reports_df)
        if predictions_version:
            stored_predictions_df = predictions_table.read_days(
                get_covered_days(
                    new_reports_df, col("reported_at") - match_period, "reported_at"
                ),
                predictions_version,
            )
            matches_df = matches_df.unionByName(
                match_in_time(stored_predictions_df, new_reports_df)
            )
        self._append(
            request,
            {
                self.matches: matches_df,
                predictions_table: new_predictions_df,
                reports_table: new_reports_df,
            },
        )


def _deduplicate_records(rows: DataFrame) -> DataFrame:
    records_df = rows.groupBy("record_key", "payload").agg(
        F.min(struct("arrived_at", "seq_no")).alias("first"),
        F.sum("delivery_count").alias("delivery_count"),
        F.sum("send_count").alias("send_count"),
    )
    return records_df.select(
        "first.seq_no",
        "first.arrived_at",
        "record_key",
        "payload",
        "delivery_count",
        "send_count",
    )
