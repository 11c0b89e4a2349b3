"""Lag and rolling features per machine. The current and later readings are excluded to prevent leakage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    date_add,
    desc,
    explode,
    greatest,
    lag,
    lit,
    row_number,
    size,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from millwright.functions.numbers import finite_or_null
from millwright.operators.ordered import OrderedGroups, RunningAggregate
from millwright.operators.reshape import get_latest_per_key

HISTORY_DEPTH = 10
READING_ORDER = ("recorded_at", "udi")
LAGS = {
    "torque_lag": "torque_nm",
    "air_lag": "air_temperature_k",
    "wear_lag": "tool_wear_min",
}
HISTORY_FEATURES = (*LAGS, "torque_mean", "air_mean", "torque_std")
_READING_KEY = ("udi", "machine_id", "recorded_at")
_ASKS, _SAME_DAY, _DAY_BEFORE = _ROLES = (0, 1, 2)


def timeline(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the key, lag source and ``keep`` columns, dropping readings with a null machine ID or timestamp."""
    valid = readings.filter(
        col("machine_id").isNotNull() & col("recorded_at").isNotNull()
    )
    return valid.select(*dict.fromkeys([*_READING_KEY, *LAGS.values(), *keep]))


def rolling_aggregates() -> dict[str, Column]:
    """Return the rolling aggregates, shared by batch and streaming to avoid training-serving skew."""
    torque = finite_or_null("torque_nm")
    air_temperature = finite_or_null("air_temperature_k")
    return {
        "torque_mean": avg(torque),
        "air_mean": avg(air_temperature),
        "torque_std": stddev_samp(torque),
    }


def lag_features(
    readings: DataFrame,
    depth: int = HISTORY_DEPTH,
    keep: Sequence[str] = (),
    affected_by: str | None = None,
) -> DataFrame:
    """For each distinct reading, compute lags and rolling statistics over its machine's previous ``depth`` readings.

    If ``affected_by`` names a flag column, return only readings that are flagged or have a flagged reading
    in their lookback window.
    """
    flags = [affected_by] if affected_by else []

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        lags = {
            name: lag(finite_or_null(sensor)).over(window)
            for name, sensor in LAGS.items()
        }
        frame = window.rowsBetween(-depth, -1)
        affected = {
            "_affected": F.max(flag).over(window.rowsBetween(-depth, 0))
            for flag in flags
        }
        return (
            lags
            | affected
            | {name: value.over(frame) for name, value in rolling_aggregates().items()}
        )

    df = timeline(readings, [*keep, *flags])
    features = OrderedGroups(df, ["machine_id"], READING_ORDER).trailing(
        df.distinct(), depth, build_columns
    )
    return features.filter("_affected" if flags else "true").select(
        *_READING_KEY, *keep, *HISTORY_FEATURES
    )


def get_latest_readings(df: DataFrame, depth: int = HISTORY_DEPTH) -> DataFrame:
    """Return the latest ``depth`` distinct timeline rows per machine. Older rows are pruned before the window shuffle."""
    newest_first = Window.partitionBy("machine_id").orderBy(*map(desc, READING_ORDER))
    ranked = df.distinct().withColumn("_age", row_number().over(newest_first))
    return ranked.filter(col("_age") <= depth).drop("_age")


def compute_next_reading_features(latest_readings: DataFrame) -> DataFrame:
    """Compute lag features for each machine's next reading from the output of ``get_latest_readings``.

    The input rows are collected into the ``recent`` column.
    """
    machines = get_latest_per_key(
        latest_readings,
        ["machine_id"],
        READING_ORDER,
        recent=sort_array(collect_list(struct(*latest_readings.columns))),
        **rolling_aggregates(),
    )
    return machines.select(
        "machine_id",
        size("recent").alias("recent_count"),
        col("udi").alias("last_udi"),
        col("recorded_at").alias("last_recorded_at"),
        *(finite_or_null(sensor).alias(name) for name, sensor in LAGS.items()),
        *rolling_aggregates(),
        "recent",
    )


def compute_rolling_day_features(readings: DataFrame) -> DataFrame:
    """For each distinct reading, compute its machine's reading count, mean torque and max wear over the prior 24 hours.

    A sliding frame would be quadratic in a machine's daily readings. Instead, the window is split into two
    running aggregates over one ordering: today up to this time of day, and yesterday from this time of day on.
    Each reading is exploded into one query row and two data rows, one for each aggregate.
    """
    df = timeline(readings).drop("air_temperature_k")
    machine_days = OrderedGroups(
        _explode_window_roles(df), ["machine_id", "day"], ["time_of_day", "role", "udi"]
    )
    aggregates = {}
    for prefix, role, span in (
        ("today", _SAME_DAY, "before"),
        ("yesterday", _DAY_BEFORE, "after"),
    ):
        has_role = col("role") == role
        torque = when(has_role, finite_or_null("torque_nm"))
        aggregates[f"{prefix}_rows"] = RunningAggregate(
            "sum", has_role.cast("int"), span
        )
        aggregates[f"{prefix}_torques"] = RunningAggregate(
            "sum", torque.isNotNull().cast("int"), span
        )
        aggregates[f"{prefix}_torque"] = RunningAggregate("sum", torque, span)
        aggregates[f"{prefix}_wear"] = RunningAggregate(
            "max", when(has_role, col("tool_wear_min")), span
        )

    def sum_both_days(name: str) -> Column:
        return col(f"today_{name}") + col(f"yesterday_{name}")

    aggregated = machine_days.running(
        _explode_window_roles(df.distinct()), **aggregates
    ).filter(col("role") == _ASKS)
    return aggregated.select(
        *_READING_KEY,
        sum_both_days("rows").alias("history_count"),
        try_divide(sum_both_days("torque"), sum_both_days("torques")).alias(
            "torque_mean"
        ),
        greatest("today_wear", "yesterday_wear").alias("wear_max"),
    )


def _explode_window_roles(df: DataFrame) -> DataFrame:
    day = col("recorded_at").cast("date")
    return df.withColumn("role", explode(lit(list(_ROLES)))).withColumns(
        {
            "day": date_add(day, (col("role") == _DAY_BEFORE).cast("int")),
            "time_of_day": col("recorded_at") - day.cast("timestamp_ntz"),
        }
    )
