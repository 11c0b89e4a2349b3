"""Data quality checks before ingestion and training. Results are stored first, so failures can be diagnosed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millwright.errors import ValidationError
from millwright.operators.deliveries import check_files
from millwright.operators.features import prepare_features
from millwright.operators.validation import check_schema, build_rule_report, violations
from millwright.sources.stored import StoredTable

_MAX_FILES_IN_ERROR = 20


def validate_files(lines: DataFrame, folder: str, fail_fast: bool = False) -> DataFrame:
    """Validate every input file and store the report in ``file_report``."""
    report = _write_and_reload(check_files(lines), f"{folder}/file_report")
    failed_files = report.filter(~col("passed"))
    if fail_fast and (count := failed_files.count()):
        names_df = (
            lines.select("file_id", "file_name")
            .distinct()
            .join(failed_files, "file_id", "left_semi")
        )
        file_names = ", ".join(
            row.file_name
            for row in names_df.orderBy("file_name").take(_MAX_FILES_IN_ERROR)
        )
        raise ValidationError(
            f"{count} files did not pass: {file_names}. The whole report is in {folder}/file_report."
        )
    return report


def validate_readings(
    readings: DataFrame, folder: str, fail_fast: bool = False
) -> DataFrame:
    """Count violations per rule and store the failing rows in ``violations``. A schema mismatch always raises."""
    check_schema(readings)
    report = build_rule_report(
        _write_and_reload(violations(readings), f"{folder}/violations"),
        readings.count(),
    )
    if fail_fast and (failed_rules := report.filter(~col("passed")).collect()):
        summary = ", ".join(
            f"{rule.rule_name} ({rule.violating_rows})" for rule in failed_rules
        )
        raise ValidationError(
            f"Readings break these rules: {summary}. The rows are in {folder}/violations."
        )
    return report


def training_features(
    readings: DataFrame, folder: str, strict: bool = False
) -> DataFrame:
    """Build the training features, quarantining readings with an unknown grade in ``set_aside``."""
    _write_and_reload(prepare_features(readings).set_aside, f"{folder}/set_aside")
    return prepare_features(readings, strict).features


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    table = StoredTable(df.sparkSession, path)
    table.replace(df)
    return table.read()
