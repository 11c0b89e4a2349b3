"""Encoding and decoding of the records exchanged with the online scorer."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    from_json,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from millwright.functions.costly import isolate_codegen, evaluate_once
from millwright.functions.json_text import (
    ParsedObject,
    base64_text,
    is_empty_object,
    numbers_to_json,
    parse_object,
    to_base64,
)
from millwright.functions.numbers import any_of
from millwright.functions.risk import grade_code
from millwright.operators.deliveries import delivered, parse_lines
from millwright.schemas import FEATURE_KEYS, READING_TYPES, SENSORS, UNKNOWN_ID

# IDs assigned to lines from files that have no UDI column.
FALLBACK_IDS = range(10_000, 100_000)
_ID_KEY = "UDI"


def encode_lines(lines: DataFrame) -> DataFrame:
    """Encode each data line as a ``record_key`` and ``payload``, or set its ``reject_reason``.

    Feature columns missing from the file default to 0. An empty decimal is encoded as NaN, while an empty
    integer causes the line to be rejected. Labels are never included in the payload.
    """
    line_hash = xxhash64("file_id", "line_no")
    udi = when(delivered("udi"), col("udi")).otherwise(
        FALLBACK_IDS.start + pmod(line_hash, len(FALLBACK_IDS))
    )
    fields = {_ID_KEY: udi}
    for name in SENSORS:
        value = (
            coalesce(name, lit(math.nan))
            if READING_TYPES[name] == "double"
            else col(name)
        )
        fields[FEATURE_KEYS[name]] = when(delivered(name), value).otherwise(0)
    fields[FEATURE_KEYS["type_encoded"]] = grade_code(default=0)

    reason = coalesce(
        "reject_reason", when(any_of(map(isnull, fields.values())), "empty_integer")
    )
    return parse_lines(lines).select(
        *lines.columns,
        reason.alias("reject_reason"),
        when(reason.isNull(), udi.cast("string")).alias("record_key"),
        isolate_codegen(
            when(reason.isNull(), to_base64(numbers_to_json(fields)))
        ).alias("payload"),
    )


def with_published_features(records: DataFrame) -> DataFrame:
    """Add typed feature columns parsed from ``encode_lines`` payloads, preserving NaN values."""
    schema = ", ".join(
        f"{key} {READING_TYPES.get(name, 'int')}" for name, key in FEATURE_KEYS.items()
    )
    parsed = records.withColumn("sent", from_json(base64_text("payload"), schema))
    return parsed.select(
        *records.columns,
        *(col("sent")[key].alias(name) for name, key in FEATURE_KEYS.items()),
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Add ``reject_reason``, plus ``input_id`` and the six features for valid records. Supports streaming input.

    Missing features default to 0. Features that are present must be finite numbers.
    """
    keys = list(FEATURE_KEYS.values())
    decoded = records.withColumn("_text", evaluate_once(base64_text("payload")))
    parsed = decoded.withColumn(
        "_parsed", parse_object(col("_text"), [_ID_KEY, *keys], dict.fromkeys(keys, 0))
    )
    record = ParsedObject("_parsed")
    fields = {"input_id": coalesce(record.as_text(_ID_KEY), lit(UNKNOWN_ID))}
    fields |= {name: record.number(key) for name, key in FEATURE_KEYS.items()}
    reason = (
        when(~record.is_complete(), "undecodable")
        .when(is_empty_object(col("_text")), "empty")
        .when(any_of(map(isnull, FEATURE_KEYS)), "bad_feature")
    )
    validated = parsed.withColumns(fields).withColumn(
        "reject_reason", evaluate_once(reason)
    )
    is_valid = col("reject_reason").isNull()
    return validated.select(
        *records.columns,
        "reject_reason",
        *(when(is_valid, col(name)).alias(name) for name in fields),
    )


def processing_counts() -> list[Column]:
    """Return outcome counts for decoded records: undecodable or empty is skipped, an invalid feature is failed."""
    reason = col("reject_reason")
    return [
        count("*").alias("received_count"),
        count_if(reason.isNull()).alias("processed_count"),
        count_if(reason != "bad_feature").alias("skipped_count"),
        count_if(reason == "bad_feature").alias("failed_count"),
    ]
