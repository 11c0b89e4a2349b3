"""Streaming jobs that score, decode and count sensor records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from millwright.functions.times import (
    MINUTE,
    bin_start,
    timestamp_literal,
    milliseconds_between,
    utc_now,
)
from millwright.models.serving import Registry
from millwright.operators.logs import prediction_message
from millwright.operators.records import decode_records, processing_counts
from millwright.schemas import FEATURES
from millwright.sources.archive import VERSION_COLUMN
from millwright.sources.stored import Request, StoredTable
from millwright.sources.streams import read_stream
from millwright.sources.tables import conform_to_schema
from millwright.streaming.job import StreamJob

_PREDICTION_COLUMNS = (
    "input_id",
    "prediction",
    "probability",
    "status",
    "model_version",
)


class Scorer(StreamJob):
    """Scores sensor records with the Production model. Invalid records are quarantined without failing the batch."""

    @property
    def predictions(self) -> StoredTable:
        """JSON Lines messages with a ``key`` (the input ID) and a ``value`` (the prediction, its metadata and features)."""
        return self._table("predictions", file_format="json")

    @property
    def records(self) -> StoredTable:
        """The same predictions in the ``prediction_records`` schema, used by the archiver and the monitors."""
        return self._table("records")

    @property
    def log(self) -> StoredTable:
        """One log line per prediction, in the ``scorer_logs`` schema that the dashboard reads."""
        return self._table("log")

    @property
    def quarantine(self) -> StoredTable:
        """Rejected records with their payload and rejection reason."""
        return self._table("quarantine")

    @property
    def batches(self) -> StoredTable:
        """Per-batch counts of received, processed, skipped and failed records, and the maximum lag."""
        return self._table("batches")

    def start(
        self,
        records: DataFrame,
        registry: Registry,
        model_name: str,
        forward: Callable[[DataFrame], None] | None = None,
        replay: bool = False,
    ) -> StreamingQuery:
        """Load the model once and score the stream. Model promotions take effect on restart.

        ``forward`` receives each batch's keyed JSON messages at least once, for example to send them to Kafka.
        Set ``replay`` when reprocessing historical data to use each record's arrival time as ``scored_at``.
        """
        model = registry.load(model_name)
        model.require(FEATURES)

        def predict(batch_df: DataFrame) -> DataFrame:
            # Score rejected records with zero-filled features so that a single pass feeds all output tables.
            return model.predict(
                _decode_and_prune_payload(batch_df).fillna(0, FEATURES)
            )

        def write_batch(batch_df: DataFrame, request: Request) -> None:
            now = timestamp_literal(utc_now())
            scored_df = batch_df.filter("reject_reason IS NULL").withColumn(
                "scored_at", batch_df.arrived_at if replay else now
            )
            rejected_df = batch_df.dropna(subset="reject_reason").select(
                *records.columns, "reject_reason"
            )
            value = struct(
                "seq_no",
                *_PREDICTION_COLUMNS,
                "model_name",
                "version_no",
                "arrived_at",
                "scored_at",
                *FEATURES,
            )
            messages_df = scored_df.select(
                col("input_id").alias("key"), value.alias("value")
            )
            log_df = scored_df.select(
                xxhash64(lit(request.sequence), monotonically_increasing_id()).alias(
                    "log_id"
                ),
                col("scored_at").alias("log_ts"),
                lit(f"{model_name}/{model.version_no}").alias("log_stream"),
                prediction_message().alias("message"),
            )
            metrics_df = batch_df.agg(
                lit(request.sequence).cast("bigint").alias("batch_id"),
                *processing_counts(),
                milliseconds_between(F.min("arrived_at"), now).alias("max_lag_ms"),
            )
            writes = {
                self.predictions: messages_df,
                self.records: _to_prediction_records(scored_df),
                self.log: log_df,
            }
            self._append(
                request,
                writes | {self.quarantine: rejected_df, self.batches: metrics_df},
            )
            if forward:
                forward(messages_df.withColumn("value", to_json("value")))

        return self._for_each_batch(records, write_batch, parse=predict)

    def stream(self) -> DataFrame:
        """Read the ``records`` table as a stream. The scorer must have finished its first batch."""
        return read_stream(
            self.spark,
            self.records.path,
            "prediction_records",
            optional=[VERSION_COLUMN],
        )

    def read(self) -> DataFrame:
        """Return the predictions written so far, with ``value`` flattened into columns."""
        return self.predictions.read().select("value.*")


class Decoder(StreamJob):
    """Decodes sensor records and splits them into feature rows and rejected records."""

    @property
    def features(self) -> StoredTable:
        """Feature rows decoded from valid records."""
        return self._table("features")

    @property
    def quarantine(self) -> StoredTable:
        """Rejected records with their payload, arrival time and rejection reason."""
        return self._table("quarantine")

    def start(self, records: DataFrame) -> StreamingQuery:
        """Start decoding the stream."""

        def route_records(batch_df: DataFrame, request: Request) -> None:
            self._append(
                request,
                {
                    self.features: _select_valid_records(batch_df),
                    self.quarantine: _select_rejected_records(batch_df),
                },
            )

        return self._for_each_batch(
            records, route_records, parse=_decode_and_prune_payload
        )


class RecordCounter(StreamJob):
    """Counts records by arrival minute. The query is stateless, so late records are never dropped."""

    @property
    def batches(self) -> StoredTable:
        """Partial counts per batch and minute."""
        return self._table("batches")

    def start(self, records: DataFrame) -> StreamingQuery:
        """Start counting the records in the stream."""

        def write_counts(counts_df: DataFrame, request: Request) -> None:
            self.batches.append(
                counts_df.withColumn("batch_id", lit(request.sequence).cast("bigint")),
                request,
            )

        return self._for_each_batch(records, write_counts, parse=_counts_per_minute)

    def read(self) -> DataFrame:
        """Return per-minute counts summed across all batches."""
        partial_counts_df = self.batches.read().drop("batch_id")
        return partial_counts_df.groupBy("bin_start").agg(
            *(F.sum(name).alias(name) for name in partial_counts_df.columns[1:])
        )


def _decode_and_prune_payload(records: DataFrame) -> DataFrame:
    """Decode records, keeping the payload only for rejected ones because it dominates row size."""
    return decode_records(records).withColumn(
        "payload", when(isnotnull("reject_reason"), col("payload"))
    )


def _to_prediction_records(scored_df: DataFrame) -> DataFrame:
    derived_columns = {
        "prediction_id": col("seq_no"),
        "machine_id": lit(None),
        "event_ts": col("arrived_at"),
    }
    output_columns = [
        *derived_columns,
        *_PREDICTION_COLUMNS,
        "model_name",
        "version_no",
        "scored_at",
        *FEATURES,
    ]
    return conform_to_schema(
        "prediction_records",
        scored_df.withColumns(derived_columns).select(output_columns),
    )


def _counts_per_minute(records: DataFrame) -> DataFrame:
    return (
        decode_records(records)
        .groupBy(bin_start("arrived_at", MINUTE).alias("bin_start"))
        .agg(*processing_counts())
    )


def _select_valid_records(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(isnull("reject_reason")).select(
        "seq_no", "arrived_at", "input_id", *FEATURES
    )


def _select_rejected_records(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(isnotnull("reject_reason")).drop("input_id", *FEATURES)
