"""Parse and validate the lines of incoming CSV files against each file's own header.

Headers are joined to the lines, so lines stay in their input partitions regardless of file size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullifzero,
    posexplode,
    size,
    struct,
    try_element_at,
    when,
)

from millwright.functions.costly import isolate_codegen, evaluate_once
from millwright.functions.csv_text import (
    DECIMAL_PATTERN,
    SHORT_INTEGER_PATTERN,
    clean_name,
    split_fields,
    cast_field,
)
from millwright.functions.numbers import all_of, any_of
from millwright.functions.risk import grade_code
from millwright.operators.joins import lookup_join
from millwright.schemas import CSV_NAMES, FAILURE_CAUSES, LABEL, READING_TYPES, SENSORS

REQUIRED = ("udi", "product_type", *SENSORS)
_NON_FEATURE_COLUMNS = [
    CSV_NAMES[name] for name in ("udi", "product_id", *FAILURE_CAUSES)
]
_TYPES_BY_WIDTH = ["bigint", "double", "string"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into ``reject_reason`` and the 14 standard columns, which are null for rejected lines.

    ``layout`` holds each column's position in the source file; see ``delivered``.
    """
    positions = [
        nullifzero(array_position("names", text)).cast("int").alias(name)
        for name, text in CSV_NAMES.items()
    ]
    layouts = _parse_headers(lines).select(
        "file_id", size("names").alias("width"), struct(*positions).alias("layout")
    )
    fields = {name: try_element_at("fields", col("layout")[name]) for name in CSV_NAMES}
    field_count_matches = isolate_codegen(size("fields").eqNullSafe(col("width")))
    extracted = _split_data_lines(lines, layouts).withColumns(
        {"fits": field_count_matches, **fields}
    )

    values = struct(
        *(cast_field(col(name), READING_TYPES[name]).alias(name) for name in CSV_NAMES)
    )
    cast_failed = any_of(
        col("typed")[name].isNull() & (col(name) != "") for name in CSV_NAMES
    )
    reason = when(~col("fits"), "field_count").when(cast_failed, "bad_number")
    validated = extracted.withColumn("typed", isolate_codegen(values)).withColumn(
        "reject_reason", evaluate_once(reason)
    )
    masked = validated.withColumn(
        "typed", when(col("reject_reason").isNull(), col("typed"))
    )
    return masked.select(*lines.columns, "layout", "reject_reason", "typed.*")


def delivered(name: str) -> Column:
    """Return whether a parsed line's source file contains the standard column ``name``."""
    return col("layout")[name].isNotNull()


def validate_training_lines(lines: DataFrame) -> DataFrame:
    """Parse lines with stricter validation for training: require an ID, a known grade and all five sensor values."""
    reason = (
        when(~all_of(map(delivered, REQUIRED)), "file_refused")
        .when(col("reject_reason").isNotNull(), col("reject_reason"))
        .when(any_of(col(name).isNull() for name in ("udi", *SENSORS)), "empty_field")
        .when(grade_code().isNull(), "unknown_type")
    )
    return parse_lines(lines).withColumn("reject_reason", reason)


def check_headers(lines: DataFrame) -> DataFrame:
    """Report the missing and extra columns in each file's header. A file without line 1 has no columns."""
    names = coalesce("names", array())
    missing = array_except(lit([CSV_NAMES[name] for name in REQUIRED]), names)
    files = (
        lines.select("file_id")
        .distinct()
        .join(_parse_headers(lines), "file_id", "left")
    )
    return files.select(
        "file_id",
        array_join(missing, ";").alias("missing_columns"),
        size(F.filter(names, lambda name: ~name.isin(*CSV_NAMES.values()))).alias(
            "extra_columns"
        ),
        array_contains(names, CSV_NAMES[LABEL]).alias("has_label"),
    )


def check_files(lines: DataFrame) -> DataFrame:
    """Report each file's header check, its malformed line count and whether it passes validation."""
    counts = parse_lines(lines).groupBy("file_id")
    counts = counts.agg(
        count("*").alias("data_lines"), count("reject_reason").alias("malformed_lines")
    )
    report = (
        check_headers(lines)
        .join(counts, "file_id", "left")
        .fillna(0, ["data_lines", "malformed_lines"])
    )
    return report.withColumn(
        "passed", (col("missing_columns") == "") & (col("malformed_lines") == 0)
    )


def describe_columns(lines: DataFrame) -> DataFrame:
    """Return each header field with its sanitized name, its role in training and a name collision flag."""
    columns = _explode_header_fields(lines, "raw_name").withColumn(
        "clean_name", clean_name("raw_name")
    )
    name_window = Window.partitionBy("file_id", "clean_name")
    is_first = col("column_no") == F.min("column_no").over(name_window)
    is_label = col("clean_name") == clean_name(lit(CSV_NAMES[LABEL]))
    role = (
        when(col("raw_name") == CSV_NAMES["product_type"], "encoded")
        .when(is_label & is_first, "label")
        .when(is_label | col("raw_name").isin(_NON_FEATURE_COLUMNS), "dropped")
        .otherwise("feature")
    )
    return columns.withColumns(
        {"column_role": role, "collides": count("*").over(name_window) > 1}
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file, ignoring repeated header lines."""
    headers = _parse_headers(lines).select(
        "file_id", "header_text", size("names").alias("width")
    )
    tokenized = _split_data_lines(lines, headers).withColumn(
        "fields", evaluate_once(col("fields"))
    )
    valid_lines = tokenized.filter(
        (size("fields") == col("width")) & (col("line_text") != col("header_text"))
    )
    fields = valid_lines.select("file_id", posexplode("fields").alias("index", "field"))

    field = col("field")
    type_rank = (
        when(field.rlike(SHORT_INTEGER_PATTERN), 1)
        .when(field.rlike(DECIMAL_PATTERN), 2)
        .when(field != "", 3)
    )
    column_stats = fields.groupBy("file_id", (col("index") + 1).alias("column_no")).agg(
        count_if(field != "").alias("value_count"),
        count_if(field == "").alias("empty_count"),
        try_element_at(lit(_TYPES_BY_WIDTH), F.max(type_rank)).alias("inferred_type"),
    )
    columns = _explode_header_fields(lines, "column_name").join(
        column_stats, ["file_id", "column_no"], "left"
    )
    return columns.fillna(0, ["value_count", "empty_count"])


def _parse_headers(lines: DataFrame) -> DataFrame:
    headers = lines.filter(col("line_no") == 1)
    return headers.select(
        "file_id",
        col("line_text").alias("header_text"),
        split_fields("line_text").alias("names"),
    )


def _explode_header_fields(lines: DataFrame, name: str) -> DataFrame:
    fields = _parse_headers(lines).select(
        "file_id", posexplode("names").alias("index", name)
    )
    return fields.select("file_id", (col("index") + 1).alias("column_no"), name)


def _split_data_lines(lines: DataFrame, file_metadata: DataFrame) -> DataFrame:
    data_lines = lookup_join(
        lines.filter(col("line_no") > 1), file_metadata, ["file_id"]
    )
    return data_lines.withColumn("fields", split_fields("line_text"))
