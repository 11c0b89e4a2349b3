"""Persistent state shared by the training and monitoring jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millwright.schemas import TABLE_SCHEMAS
from millwright.session import run_concurrently
from millwright.sources.folders import Folder
from millwright.sources.stored import Request, StoredTable, last_write_wins
from millwright.sources.tables import read_table

# Upsert key for each table in the store. None marks an append-only table.
TABLE_KEYS = {
    "experiments": None,
    "training_runs": None,
    "run_confusion": None,
    "run_roc_points": None,
    "run_importance": None,
    "stage_events": None,
    "model_artifacts": ("artifact_path",),
    "metric_points": ("point_id",),
    "alerts": None,
    "drift_reports": ("model_name", "reading_date", "column_name"),
    "judged_predictions": None,
    "daily_performance": ("model_version", "scored_date"),
    "prediction_drift": ("model_name", "scored_date"),
    "model_health": ("model_name", "event_date"),
    "retrain_decisions": None,
    "challengers": None,
    "loop_decisions": None,
}


class Store:
    """A folder containing the model registry, run log, saved models and monitoring results."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).qualified()
        self.models_folder = f"{self.root}/models"

    def table(self, name: str) -> StoredTable:
        """Return the named table."""
        merge = last_write_wins(*TABLE_KEYS[name]) if TABLE_KEYS[name] else None
        return StoredTable(
            self.spark, f"{self.root}/{name}", merge, TABLE_SCHEMAS.get(name)
        )

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of the named table."""
        return self.table(name).read()

    def model_path(self, run_id: str) -> str:
        """Return the path of a run's saved model."""
        return f"{self.models_folder}/{run_id}/model"

    def adopt(self, data_dir: str, *names: str) -> Store:
        """Seed the named tables from the plant tables in ``data_dir``. Each is copied only once."""

        def seed_table(name: str) -> None:
            self.table(name).append(
                read_table(self.spark, data_dir, name), Request("adopt"), onto=0
            )

        run_concurrently(self.spark, [partial(seed_table, name) for name in names])
        return self
