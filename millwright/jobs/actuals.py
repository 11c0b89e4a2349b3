"""Incremental updates to each reading's actual outcome from inspection reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.operators.actuals import merge_actuals, summarize_verdicts, verdicts
from millwright.sources.stored import StoredTable


class Actuals:
    """Maintains the actuals table and tracks the reports already ingested."""

    def __init__(self, spark: SparkSession, path: str):
        self._reports = StoredTable(spark, f"{path}/reports")
        self._actuals = StoredTable(spark, f"{path}/actuals", merge_actuals)

    def merge(self, reports_df: DataFrame) -> None:
        """Merge a batch of reports. Batches may arrive out of order, overlap or be replayed."""
        self._reports.append_missing(verdicts(reports_df), ["report_id"])
        self._reports.feed({self._actuals: summarize_verdicts})

    def read(self) -> DataFrame:
        """Return one row per reading, based on its latest report."""
        return self._actuals.read()
