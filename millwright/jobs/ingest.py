"""Incremental ingestion of CSV files into the raw, processed and feature layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from millwright.functions.risk import grade_code
from millwright.operators.deliveries import check_headers, validate_training_lines
from millwright.operators.joins import lookup_join
from millwright.operators.manifests import fingerprint
from millwright.operators.reshape import get_latest_per_key
from millwright.schemas import CSV_NAMES, FEATURES, LABEL
from millwright.sources.deliveries import read_new_csv_lines
from millwright.sources.stored import StoredTable

DELIVERY_ORDER = ("delivered_at", "file_id", "line_no")


class DataLake:
    """The data lake tables under one root folder.

    Ingestion only appends to ``raw``. Every other table is updated incrementally from its upstream
    table and checkpoints its progress, so the next run completes an interrupted one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.raw = StoredTable(spark, f"{folder}/raw")
        self.files = StoredTable(spark, f"{folder}/files")
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")
        self.processed = StoredTable(spark, f"{folder}/processed", _get_latest_readings)
        self.features = StoredTable(spark, f"{folder}/features", _get_latest_readings)

    def load_folder(self, input_folder: str, files_per_batch: int = 10_000) -> None:
        """Ingest the folder's CSV files in batches. Previously loaded files are skipped without being opened."""
        self._catch_up()
        for lines in read_new_csv_lines(
            self._spark, input_folder, self._loaded_files(), files_per_batch
        ):
            self._add(lines)

    def load_lines(self, lines: DataFrame) -> None:
        """Ingest a DataFrame of CSV lines, skipping previously loaded files."""
        self._catch_up()
        loaded_files = self._loaded_files()
        self._add(
            lines
            if loaded_files is None
            else lookup_join(lines, loaded_files, ["file_id"], "left_anti")
        )

    def feature_version(self) -> str:
        """Return an ID for the current feature snapshot: the table version and a fingerprint of its rows."""
        version = self.features.version
        snapshot = self.features.read(version)
        return f"{version}-{snapshot.agg(fingerprint(snapshot.columns)).first()[0]}"

    def features_at(self, feature_version: str) -> DataFrame:
        """Read the feature layer as of ``feature_version``, ignoring later loads."""
        return self.features.read(int(feature_version.partition("-")[0]))

    def _loaded_files(self) -> DataFrame | None:
        return self.files.read().select("file_id") if self.files.version else None

    def _add(self, new_lines: DataFrame) -> None:
        if self.raw.version == 0 or not new_lines.isEmpty():
            self.raw.append(new_lines)
            self._catch_up()

    def _catch_up(self) -> None:
        self.raw.feed({self.files: check_headers})
        self.raw.feed(
            {self.quarantine: _get_rejected_lines, self.processed: _get_clean_readings},
            prepare=_validate_lines,
        )
        self.processed.feed({self.features: _features})


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    return get_latest_per_key(readings, ["udi"], DELIVERY_ORDER)


def _validate_lines(lines: DataFrame) -> DataFrame:
    rejected_text = when(isnotnull("reject_reason"), col("line_text"))
    return (
        validate_training_lines(lines)
        .drop("layout")
        .withColumn("line_text", rejected_text)
    )


def _get_rejected_lines(screened: DataFrame) -> DataFrame:
    return screened.filter(isnotnull("reject_reason")).drop(*CSV_NAMES)


def _get_clean_readings(screened: DataFrame) -> DataFrame:
    return _get_latest_readings(
        screened.filter(isnull("reject_reason")).select(*CSV_NAMES, *DELIVERY_ORDER)
    )


def _features(readings: DataFrame) -> DataFrame:
    return readings.withColumn("type_encoded", grade_code()).select(
        "udi", *DELIVERY_ORDER, *FEATURES, LABEL
    )
