"""Live tables with one row per machine, time bin or day, upserted on each micro-batch.

None of these jobs sets a watermark, because late data must never be dropped. State size scales with the
number of machines or time periods, not with the number of input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, when
from pyspark.sql.streaming import StreamingQuery

from millwright.functions.numbers import finite_or_null
from millwright.functions.risk import risk_band
from millwright.functions.statistics import is_distant
from millwright.operators.distances import VALUE, jensen_shannon_per, value_counts
from millwright.operators.features import with_reading_date
from millwright.operators.history import (
    get_latest_readings,
    compute_next_reading_features,
    timeline,
)
from millwright.operators.joins import filter_to_range_of
from millwright.operators.logs import aggregate_dashboard_metrics
from millwright.operators.reshape import get_latest_per_key
from millwright.schemas import LABEL, PRODUCTION
from millwright.session import materialize
from millwright.sources.stored import Request, StoredTable, last_write_wins
from millwright.streaming.job import StreamJob


class KeyedStreamJob(StreamJob):
    """A streaming job that maintains one output row per ``key``."""

    key: tuple[str, ...]

    @property
    def board(self) -> StoredTable:
        """The output table, upserted by ``key``."""
        return self._table("board", last_write_wins(*self.key))

    def read(self) -> DataFrame:
        """Read the current snapshot of the output table."""
        return self.board.read()


class StatusBoard(KeyedStreamJob):
    """Tracks each machine's latest Production prediction and the time of its last danger prediction."""

    key = ("machine_id",)

    def start(self, predictions: DataFrame) -> StreamingQuery:
        """Start consuming the prediction stream."""
        production_df = predictions.filter(
            col("machine_id").isNotNull() & (col("model_version") == PRODUCTION)
        )
        status_df = production_df.select(
            "machine_id",
            "prediction_id",
            "scored_at",
            "status",
            finite_or_null("probability").alias("probability"),
            risk_band().alias("risk_band"),
            when(col("prediction") == 1, col("scored_at")).alias("last_danger_at"),
        )
        latest_df = get_latest_per_key(
            status_df,
            self.key,
            ["scored_at", "prediction_id"],
            last_danger_at=F.max("last_danger_at"),
        )
        return self._keep_updated(self.board, latest_df)


class Dashboard(KeyedStreamJob):
    """Aggregates throughput, danger predictions, mean risk and errors over five-minute windows."""

    key = ("bin_start",)

    def start(self, logs: DataFrame) -> StreamingQuery:
        """Start consuming the scorer's log stream."""
        return self._keep_updated(self.board, aggregate_dashboard_metrics(logs))


class FeatureBoard(KeyedStreamJob):
    """Maintains the lag and rolling features for each machine's next reading.

    Each row also stores the machine's last ten readings, so late and duplicate readings can be merged in.
    """

    key = ("machine_id",)

    def start(self, readings: DataFrame) -> StreamingQuery:
        """Start consuming the stream of readings."""
        return self._for_each_batch(timeline(readings), self._update)

    def read(self) -> DataFrame:
        """Read the current features for every machine."""
        return self.board.read().drop("recent")

    def _update(self, batch: DataFrame, request: Request) -> None:
        if self.board.version:
            existing_df = self.board.read().join(
                batch.select("machine_id").distinct(), "machine_id", "left_semi"
            )
            batch = batch.unionByName(existing_df.select(inline("recent")))
        self.board.append(
            compute_next_reading_features(get_latest_readings(batch)), request
        )


class CategoryDriftBoard(KeyedStreamJob):
    """Tracks the daily Jensen-Shannon distance from a fixed reference for low-cardinality columns."""

    key = ("reading_date", "column_name")

    def start(
        self,
        reference: DataFrame,
        readings: DataFrame,
        columns: Sequence[str] = ("product_type", LABEL),
    ) -> StreamingQuery:
        """Compute the reference value counts once, then rescore the dates affected by each micro-batch."""
        reference_counts = materialize(value_counts(reference, columns))
        counts_table = self._table("counts", last_write_wins(*self.key, *VALUE))

        def update_drift(updated_counts: DataFrame, request: Request) -> None:
            counts_table.append(updated_counts, request)
            daily_counts = filter_to_range_of(
                counts_table.read(), "reading_date", updated_counts
            )
            scores = jensen_shannon_per("reading_date", reference_counts, daily_counts)
            self.board.append(
                scores.withColumn("drifted", is_distant("score")), request
            )

        dated_df = with_reading_date(readings)
        return self._for_each_batch(
            value_counts(dated_df, columns, ["reading_date"]),
            update_drift,
            output_mode="update",
        )
