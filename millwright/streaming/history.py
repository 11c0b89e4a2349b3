"""Streaming inference on sensor readings with a model that uses each machine's reading history."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, when
from pyspark.sql.streaming import StreamingQuery

from millwright.functions.times import timestamp_literal, utc_now, in_time_range
from millwright.jobs.inference import to_prediction_records
from millwright.models.serving import Registry
from millwright.operators.features import with_serving_grade_code
from millwright.operators.history import HISTORY_DEPTH, HISTORY_FEATURES, lag_features
from millwright.operators.joins import lookup_join
from millwright.schemas import FEATURES
from millwright.session import materialize
from millwright.sources.stored import (
    Request,
    StoredTable,
    get_covered_days,
    last_write_wins,
)
from millwright.streaming.job import StreamJob

_MACHINE_DAY = ["machine_id", "day"]


class HistoryScorer(StreamJob):
    """Scores a stream of readings. Late readings are merged by event time, and affected predictions are updated.

    Readings are partitioned by date, with a row count per machine and day. Each micro-batch uses the counts to
    read only the partitions containing the ten readings before and after its own, however far apart they are.
    """

    @property
    def predictions(self) -> StoredTable:
        """The current prediction for each reading, with its feature values and their version."""
        return self._table("predictions", last_write_wins("udi"))

    @property
    def quarantine(self) -> StoredTable:
        """Readings rejected for lacking a machine id, a timestamp or finite sensor values."""
        return self._table("quarantine")

    @property
    def _readings(self) -> StoredTable:
        return self._table("readings", dated_by="recorded_at")

    @property
    def _counts(self) -> StoredTable:
        return self._table(
            "counts",
            lambda df: df.groupBy(_MACHINE_DAY).agg(F.sum("count").alias("count")),
        )

    def start(
        self,
        readings: DataFrame,
        registry: Registry,
        model_name: str,
        since: date | datetime | None = None,
    ) -> StreamingQuery:
        """Load the Production model and score the stream. Readings before ``since`` are used only as history."""
        served_model = registry.load(model_name)
        served_model.require([*FEATURES, *HISTORY_FEATURES])

        def score_batch(batch: DataFrame, request: Request) -> None:
            reason = served_model.reject_reason(placed=True)
            now = timestamp_literal(utc_now())
            valid_df = with_serving_grade_code(batch.filter(reason.isNull()))
            incoming_df = valid_df.select("udi", "machine_id", "recorded_at", *FEATURES)
            history_df = materialize(self._neighbours(incoming_df, request))
            new_df = materialize(
                incoming_df.distinct().join(history_df, "udi", "left_anti")
            )
            combined_df = history_df.withColumn("is_new", lit(False)).unionByName(
                new_df.withColumn("is_new", lit(True))
            )
            affected_df = lag_features(
                combined_df, keep=FEATURES, affected_by="is_new"
            ).dropna(subset=served_model.model.features)
            writes = {
                self.predictions: to_prediction_records(
                    served_model.predict(
                        affected_df.filter(in_time_range("recorded_at", since))
                    ),
                    now,
                ),
                self.quarantine: batch.withColumn("reject_reason", reason)
                .dropna(subset="reject_reason")
                .distinct(),
                self._readings: new_df,
                self._counts: _with_day(new_df).groupBy(_MACHINE_DAY).count(),
            }
            self._append(request, writes)

        return self._for_each_batch(readings, score_batch)

    def _neighbours(self, incoming_df: DataFrame, request: Request) -> DataFrame:
        """Load each machine's stored readings for days fewer than ten readings away from a day with incoming data."""
        if not (version := self._counts.version_before(request)):
            return incoming_df.limit(0)
        batch_days = materialize(
            _with_day(incoming_df)
            .select(*_MACHINE_DAY, lit(True).alias("touched"))
            .distinct()
        )
        stored_counts = self._counts.read(version).join(
            batch_days, "machine_id", "left_semi"
        )
        window = Window.partitionBy("machine_id").orderBy("day")
        days = stored_counts.join(batch_days, _MACHINE_DAY, "full").fillna(0, "count")
        days = days.withColumn("end", F.sum("count").over(window)).withColumn(
            "start", col("end") - col("count")
        )
        previous_end = F.max(when(col("touched"), col("end"))).over(window)
        next_start = F.min(when(col("touched"), col("start"))).over(
            window.orderBy(desc("day"))
        )
        days = days.withColumn(
            "between", least(col("start") - previous_end, next_start - col("end"))
        )
        required_days = materialize(
            days.filter(col("between") < HISTORY_DEPTH).select(_MACHINE_DAY)
        )
        history_df = self._readings.read_days(
            get_covered_days(required_days, "day"),
            self._readings.version_before(request),
        )
        return lookup_join(
            _with_day(history_df), required_days, _MACHINE_DAY, "left_semi"
        ).select(incoming_df.columns)


def _with_day(readings: DataFrame) -> DataFrame:
    return readings.withColumn("day", col("recorded_at").cast("date"))
