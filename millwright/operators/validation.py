"""Schema, data quality and freshness checks for readings."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    floor,
    isnull,
    lit,
    when,
    zeroifnull,
)

from millwright.errors import ValidationError
from millwright.functions.numbers import any_of, finite_or_null, is_finite
from millwright.functions.times import timestamp_literal, seconds_between
from millwright.operators.features import has_known_grade
from millwright.operators.joins import lookup_join
from millwright.operators.reshape import fill_missing_labels
from millwright.schemas import FLAGS, READING_TYPES, SENSORS
from millwright.session import materialize


def check_schema(readings: DataFrame) -> None:
    """Raise ``ValidationError`` if any declared column is missing or has the wrong type."""
    actual_types = dict(readings.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in READING_TYPES.items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise ValidationError(
            f"The readings do not match the declared schema: {'; '.join(mismatches)}."
        )


def violations(readings: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with the violated rules listed in ``broken_rules``."""
    id_counts = readings.groupBy("udi").agg(count("*").alias("copies"))
    with_counts = lookup_join(
        readings, materialize(id_counts.filter(col("copies") > 1)), ["udi"]
    )
    rules = _violation_conditions()
    violated_rules = array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    return with_counts.filter(any_of(rules.values())).select(
        *readings.columns, violated_rules.alias("broken_rules")
    )


def build_rule_report(invalid_readings: DataFrame, checked_count: int) -> DataFrame:
    """Aggregate the output of ``violations`` into one row per rule, including rules that passed."""
    exploded = invalid_readings.select(
        "udi", explode("broken_rules").alias("rule_name")
    )
    counts = exploded.groupBy("rule_name").agg(
        count("*").alias("rows"), F.min("udi").alias("first_udi")
    )
    return fill_missing_labels(
        counts, [], "rule_name", list(_violation_conditions())
    ).select(
        "rule_name",
        lit(checked_count).cast("bigint").alias("checked_rows"),
        zeroifnull("rows").alias("violating_rows"),
        "first_udi",
        col("rows").isNull().alias("passed"),
    )


def compute_freshness(
    readings: DataFrame, now: datetime, max_age: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute the age of each machine's latest reading and its maximum ingestion delay, as of ``now``."""
    has_origin = col("machine_id").isNotNull() & col("recorded_at").isNotNull()
    ingested = readings.filter(
        has_origin & (col("ingested_at") <= timestamp_literal(now))
    )
    last_recorded_at = F.max("recorded_at")
    max_delay = F.max(col("ingested_at") - col("recorded_at")).cast("decimal(18,6)")
    return ingested.groupBy("machine_id").agg(
        count_distinct("udi").alias("reading_count"),
        last_recorded_at.alias("last_recorded_at"),
        floor(seconds_between(last_recorded_at, timestamp_literal(now)))
        .cast("bigint")
        .alias("age_seconds"),
        floor(max_delay).cast("bigint").alias("max_delay_seconds"),
        (last_recorded_at < timestamp_literal(now - max_age)).alias("stale"),
    )


def _violation_conditions() -> dict[str, Column]:
    """Map each rule name to a condition that is true for rows that violate it."""
    return {
        "missing_origin": col("machine_id").isNull() | col("recorded_at").isNull(),
        "missing_sensor": any_of(map(isnull, SENSORS)),
        "not_finite": any_of(
            col(name).isNotNull() & ~is_finite(name) for name in SENSORS
        ),
        "negative_sensor": any_of(finite_or_null(name) < 0 for name in SENSORS),
        "unknown_type": ~has_known_grade(),
        "not_binary": any_of(~col(name).isin(0, 1) for name in FLAGS),
        "repeated_id": col("copies") > 1,
    }
