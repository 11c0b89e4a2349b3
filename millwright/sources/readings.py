"""Load and save readings as CSV or Parquet, inferring the format from the path's extension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, count_if
from pyspark.sql.types import DataType, StructField, StructType

from millwright.errors import InputError
from millwright.functions.csv_text import STRIPPED_NAME_CHARS, format_plain_decimal
from millwright.schemas import CSV_NAMES, READING_TYPES, TIMESTAMP_FORMAT
from millwright.sources.folders import Folder

# Keeps every output file small enough for one task to read or checksum.
MAX_ROWS_PER_FILE = 1_000_000
CSV_LINE_BREAKS = "spark.millwright.csvLineBreaks"
_HAS_LINE_BREAKS = "_has_line_breaks"

_COLUMN_TYPES = {
    **READING_TYPES,
    "file_id": "bigint",
    "line_no": "bigint",
    "type_encoded": "int",
}
# Accept a column's canonical name, its standard CSV header, or that header as sanitized for model training.
_HEADER_TO_COLUMN = {name: name for name in _COLUMN_TYPES} | {
    alias: name
    for name, header in CSV_NAMES.items()
    for alias in (
        header,
        header.translate(str.maketrans(" ", "_", STRIPPED_NAME_CHARS)),
    )
}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


def infer_format(path: str) -> str:
    """Return 'csv' or 'parquet' based on the path's extension."""
    for file_format in ("csv", "parquet"):
        if str(path).rstrip("/").endswith(f".{file_format}"):
            return file_format
    raise InputError(
        f"Cannot tell the format of {path}: the path must end in .csv or .parquet."
    )


def save_readings(readings: DataFrame, path: str) -> None:
    """Write readings losslessly to a new path, in the format given by its extension."""
    options = {"maxRecordsPerFile": MAX_ROWS_PER_FILE}
    if infer_format(path) == "csv":
        double_columns = [
            name for name, data_type in readings.dtypes if data_type == "double"
        ]
        formatted_df = readings.withColumns(
            {name: format_plain_decimal(name) for name in double_columns}
        )
        formatted_df.write.options(**options, **_CSV_OPTIONS).csv(str(path))
        if _has_line_breaks(readings):
            Folder(readings.sparkSession, path).write_json(_HAS_LINE_BREAKS, True)
    else:
        readings.write.options(**options).parquet(str(path))


def load_readings(spark: SparkSession, path: str) -> DataFrame:
    """Load readings from a path, mapping standard CSV headers to canonical column names.

    CSV column types are looked up by name rather than inferred. Large CSV files are read in parallel,
    which requires fields without line breaks. ``save_readings`` adds a marker file to output with multiline
    fields; for multiline files from other sources, set ``spark.millwright.csvLineBreaks`` to true.
    """
    file_format = infer_format(path)
    path = Folder(spark, path).require()
    if file_format == "parquet":
        return _normalize_column_names(spark.read.parquet(path))
    multi_line = spark.conf.get(CSV_LINE_BREAKS, "").lower() == "true" or Folder(
        spark, path
    ).exists(_HAS_LINE_BREAKS)
    options = {
        **_CSV_OPTIONS,
        "multiLine": multi_line,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    fields = [
        StructField(
            header,
            DataType.fromDDL(
                _COLUMN_TYPES.get(_HEADER_TO_COLUMN.get(header), "string")
            ),
        )
        for header in spark.read.options(**options).csv(path).columns
    ]
    return _normalize_column_names(
        spark.read.options(**options).schema(StructType(fields)).csv(path)
    )


def _has_line_breaks(df: DataFrame) -> bool:
    row_text = concat_ws(
        "", *(df[f"`{name}`"] for name, data_type in df.dtypes if data_type == "string")
    )
    return (
        df.agg(count_if(row_text.contains("\n") | row_text.contains("\r"))).first()[0]
        > 0
    )


def _normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename headers to canonical column names. If several map to the same column, keep the first."""
    column_to_header: dict[str, str] = {}
    for header in df.columns:
        column_to_header.setdefault(_HEADER_TO_COLUMN.get(header, header), header)
    return df.select(
        *(df[f"`{header}`"].alias(name) for name, header in column_to_header.items())
    )
