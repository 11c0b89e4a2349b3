"""Scheduled batch inference on stored readings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from millwright.functions.times import timestamp_literal, utc_now
from millwright.models.serving import Registry
from millwright.operators.features import with_serving_grade_code
from millwright.schemas import FEATURES
from millwright.session import run_concurrently
from millwright.sources.stored import StoredTable
from millwright.sources.tables import conform_to_schema


class BatchScorer:
    """Scores readings incrementally, writing results to ``predictions`` and rejected readings to ``quarantine``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.predictions = StoredTable(spark, f"{path}/predictions")
        self.quarantine = StoredTable(spark, f"{path}/quarantine")

    def score(
        self,
        readings_df: DataFrame,
        registry: Registry,
        model_name: str,
        now: datetime | None = None,
        passthrough_cols: Sequence[str] = (),
    ) -> None:
        """Run the Production model on unscored readings, storing ``passthrough_cols`` with each prediction.

        As in the streaming scorer, an unknown grade defaults to L. Machine id and timestamp are optional
        unless the model uses history, in which case the earlier readings must also be passed in.
        """
        model = registry.load(model_name)
        scored_at = timestamp_literal(now or utc_now())
        inputs_df = model.inputs(readings_df, passthrough_cols)

        def write_predictions() -> None:
            version = self.predictions.version
            unscored_df = self.predictions.missing(inputs_df, ["udi"], version)
            self.predictions.append(
                to_prediction_records(model.predict(unscored_df), scored_at),
                onto=version,
            )

        def quarantine_rejected() -> None:
            audit_cols = [
                model.reject_reason().alias("reject_reason"),
                scored_at.alias("rejected_at"),
            ]
            output_cols = [
                "udi",
                "machine_id",
                col("recorded_at").alias("event_ts"),
                *FEATURES,
                *audit_cols,
            ]
            rejected_df = (
                with_serving_grade_code(model.placed(readings_df))
                .select(output_cols)
                .dropna(subset="reject_reason")
            )
            self.quarantine.append_missing(rejected_df.distinct(), ["udi"])

        run_concurrently(self._spark, [write_predictions, quarantine_rejected])


def to_prediction_records(scored_df: DataFrame, scored_at: Column) -> DataFrame:
    """Conform scored readings to the ``prediction_records`` schema used by the archiver and monitors."""
    columns = {
        "prediction_id": col("udi"),
        "input_id": col("udi"),
        "scored_at": scored_at,
    }
    return conform_to_schema(
        "prediction_records",
        scored_df.withColumns(columns).withColumnRenamed("recorded_at", "event_ts"),
    )
