"""Format and parse the scorer's text logs, and compute dashboard metrics from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    instr,
    lit,
    struct,
    substr,
    to_json,
    when,
)

from millwright.functions.json_text import ParsedObject, parse_object
from millwright.functions.numbers import any_of
from millwright.functions.risk import risk_band, status_colour
from millwright.functions.times import HOUR, MINUTE, bin_start, timestamp_literal
from millwright.operators.ordered import with_row_number

MARKER = "PREDICTION:"
# Substrings that identify an error line. Matching is case-sensitive.
ERROR_MARKERS = ("ERROR", "Exception", "Task timed out")

# Maps each logged prediction column to its JSON key and typed accessor.
FIELDS = {
    "input_id": ("input_id", ParsedObject.identifier),
    "prediction": ("prediction", ParsedObject.integer),
    "probability": ("probability", ParsedObject.number),
    "status": ("status", ParsedObject.string),
    "model_version": ("model_version", ParsedObject.string),
    "torque": ("Torque", ParsedObject.number),
    "temperature": ("Temp", ParsedObject.number),
}
_PREFIX = MARKER + " "


def prediction_message() -> Column:
    """Format a scored record as a log line that ``prediction_lines`` can parse."""
    source_columns = {"torque": "torque_nm", "temperature": "air_temperature_k"}
    json_fields = [
        col(source_columns.get(name, name)).alias(key)
        for name, (key, _) in FIELDS.items()
    ]
    return concat(lit(_PREFIX), to_json(struct(*json_fields)))


def with_parsed_prediction(
    logs: DataFrame, fields: Sequence[str] = tuple(FIELDS)
) -> DataFrame:
    """Add the parsed ``fields`` and ``is_prediction``, which is true if one complete JSON object follows the marker."""
    start = instr("message", _PREFIX)
    json_text = when(start > 0, substr("message", start + len(_PREFIX)))
    keys = [FIELDS[name][0] for name in fields]
    parsed = logs.withColumn("_text", json_text).withColumn(
        "_parsed", parse_object(col("_text"), keys)
    )
    payload = ParsedObject("_parsed")
    is_complete = payload.is_complete()
    values = [
        when(is_complete, read(payload, key)).alias(name)
        for name, (key, read) in FIELDS.items()
        if name in fields
    ]
    return parsed.select(*logs.columns, is_complete.alias("is_prediction"), *values)


def prediction_lines(
    logs: DataFrame, fields: Sequence[str] = tuple(FIELDS)
) -> DataFrame:
    """Parse logged predictions into typed columns. A value of the wrong type becomes null without affecting others."""
    candidates = logs.filter(col("message").contains(_PREFIX))
    return (
        with_parsed_prediction(candidates, fields)
        .filter("is_prediction")
        .select("log_id", "log_ts", *fields)
    )


def get_latest_status(logs: DataFrame) -> DataFrame:
    """Return the latest logged prediction with its status colour and risk band, or no rows if there is none."""
    latest = (
        prediction_lines(logs, ["status", "probability"])
        .orderBy(desc("log_ts"), desc("log_id"))
        .limit(1)
    )
    colour = status_colour().alias("status_colour")
    band = risk_band().alias("risk_band")
    return latest.select("log_id", "log_ts", "status", colour, "probability", band)


def get_recent_alerts(
    logs: DataFrame, now: datetime, period: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return the failure predictions in the period ending at ``now``, numbered newest first."""
    recent = logs.filter(
        (col("log_ts") > timestamp_literal(now - period))
        & (col("log_ts") <= timestamp_literal(now))
    )
    predicted_failures = prediction_lines(
        recent, ["input_id", "prediction", "probability"]
    ).filter(col("prediction") == 1)
    alerts = predicted_failures.select(
        "log_id", "log_ts", "input_id", col("probability").alias("risk_score")
    )
    return with_row_number(alerts, [desc("log_ts"), desc("log_id")], "row_no")


def compute_risk_trend(
    logs: DataFrame, bin_minutes: Sequence[int] = (1, 5)
) -> DataFrame:
    """Compute the mean probability for several time bin sizes, rolled up from a single per-minute aggregation."""
    lines = prediction_lines(logs, ["probability"]).filter(
        col("probability").isNotNull()
    )
    per_minute = lines.groupBy(_log_bin_start(MINUTE)).agg(
        count("*").alias("lines"), F.sum("probability").alias("total")
    )
    exploded = per_minute.withColumn("bin_minutes", explode(lit(list(bin_minutes))))
    bins = exploded.groupBy(
        "bin_minutes",
        bin_start("bin_start", col("bin_minutes") * MINUTE).alias("bin_start"),
    )
    return bins.agg(
        F.sum("lines").alias("line_count"),
        (F.sum("total") / F.sum("lines")).alias("mean_probability"),
    )


def count_danger_predictions(logs: DataFrame, bin_seconds: int = HOUR) -> DataFrame:
    """Count failure predictions per time bin."""
    predicted_failures = prediction_lines(logs, ["prediction"]).filter(
        col("prediction") == 1
    )
    return predicted_failures.groupBy(_log_bin_start(bin_seconds)).agg(
        count("*").alias("danger_count")
    )


def aggregate_telemetry(logs: DataFrame, bin_seconds: int = MINUTE) -> DataFrame:
    """Compute the mean torque and air temperature of logged predictions per time bin."""
    bins = prediction_lines(logs, ["torque", "temperature"]).groupBy(
        _log_bin_start(bin_seconds)
    )
    return bins.agg(
        count("*").alias("line_count"),
        avg("torque").alias("mean_torque"),
        avg("temperature").alias("mean_temperature"),
    )


def throughput(logs: DataFrame, bin_seconds: int = MINUTE) -> DataFrame:
    """Count logged predictions per time bin, including truncated lines."""
    prediction_logs = logs.filter(col("message").contains(MARKER))
    return prediction_logs.groupBy(_log_bin_start(bin_seconds)).agg(
        count("*").alias("prediction_count")
    )


def count_errors(logs: DataFrame, bin_seconds: int = 5 * MINUTE) -> DataFrame:
    """Count errors, exceptions and timeouts per time bin."""
    return (
        logs.filter(_is_error())
        .groupBy(_log_bin_start(bin_seconds))
        .agg(count("*").alias("error_count"))
    )


def aggregate_dashboard_metrics(
    logs: DataFrame, bin_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Compute throughput, failure prediction count, mean probability and error count per time bin.

    Uses a single aggregation that also works on streaming DataFrames.
    """
    bins = with_parsed_prediction(logs, ["prediction", "probability"]).groupBy(
        _log_bin_start(bin_seconds)
    )
    return bins.agg(
        count_if(col("message").contains(MARKER)).alias("throughput"),
        count_if(col("prediction") == 1).alias("danger_count"),
        avg("probability").alias("mean_probability"),
        count_if(_is_error()).alias("error_count"),
    )


def _is_error() -> Column:
    return any_of(col("message").contains(marker) for marker in ERROR_MARKERS)


def _log_bin_start(bin_seconds: int) -> Column:
    return bin_start("log_ts", bin_seconds).alias("bin_start")
