"""Data profiling for the readings table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    get,
    inline_outer,
    isnan,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from millwright.functions.numbers import finite_or_null
from millwright.operators.features import with_reading_date
from millwright.operators.ordered import RunningAggregate, with_running_aggregates
from millwright.operators.reshape import explode_records
from millwright.schemas import FLAGS, SENSORS

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
_PREVIEW_LOOKAHEAD = 20


def profile(df: DataFrame) -> DataFrame:
    """Return each column's data type, null count and NaN count, computed in a single pass."""
    is_nan = [
        isnan(name) if dtype in ("float", "double") else lit(False)
        for name, dtype in df.dtypes
    ]
    counts = df.agg(
        count("*").alias("total"),
        array(*map(count, df.columns)).alias("filled"),
        array(*map(count_if, is_nan)).alias("nans"),
    )
    per_column = counts.select(
        "*", posexplode(lit(df.columns)).alias("index", "column_name")
    )
    null_count = col("total") - get("filled", "index")
    nan_count = get("nans", "index")
    return per_column.select(
        "column_name",
        (col("index") + 1).alias("column_no"),
        get(lit([dtype for _, dtype in df.dtypes]), "index").alias("data_type"),
        col("total").alias("row_count"),
        null_count.alias("null_count"),
        nan_count.alias("nan_count"),
        (null_count + nan_count).alias("missing_count"),
    )


def count_values(
    df: DataFrame, columns: Sequence[str] = ("product_type", *FLAGS)
) -> DataFrame:
    """Return the count, share and rank of each non-null value per column. Rank 1 is the most frequent value."""
    records = [
        {"column_name": lit(name), "value_text": col(name).cast("string")}
        for name in columns
    ]
    values = df.select(explode_records(records)).filter(col("value_text").isNotNull())
    counts = values.groupBy("column_name", "value_text").agg(
        count("*").alias("row_count")
    )
    ranked = with_running_aggregates(
        counts.withColumn("rarity", -col("row_count")),
        ["column_name"],
        ["rarity", "value_text"],
        total=RunningAggregate("sum", "row_count", "all"),
        place=RunningAggregate("sum", lit(1), "through"),
    )
    share = col("row_count") / col("total")
    return ranked.select(
        *counts.columns,
        share.alias("value_share"),
        col("place").cast("int").alias("value_rank"),
    )


def get_first_readings(readings: DataFrame, limit: int = 5) -> DataFrame:
    """Return the deduplicated readings with the lowest IDs, numbered by ``row_no``.

    IDs are collected with top-k scans of a single column to avoid shuffling the whole table for deduplication.
    One scan is enough unless the lowest IDs are heavily duplicated.
    """
    ids: list[int] = []
    while len(ids) < limit:
        remaining = readings.filter(
            col("udi") > ids[-1] if ids else col("udi").isNotNull()
        )
        batch = remaining.select("udi").orderBy("udi").take(limit * _PREVIEW_LOOKAHEAD)
        if not batch:
            break
        ids = [*ids, *sorted({row.udi for row in batch})][:limit]
    row_no = array_position(lit(ids).cast("array<bigint>"), col("udi")).cast("int")
    return (
        readings.filter(col("udi").isin(ids))
        .dropDuplicates(["udi"])
        .select(row_no.alias("row_no"), "*")
    )


def compute_daily_quantiles(
    readings: DataFrame, relative_error: float = 0.002
) -> DataFrame:
    """Compute each sensor's daily count, min, max and approximate quantiles, using mergeable sketches."""

    def summarize_sensor(sensor: str) -> Column:
        value = finite_or_null(sensor).cast("double")
        quantiles = percentile_approx(
            value, list(QUANTILES.values()), round(1 / relative_error)
        )
        return struct(
            lit(sensor).alias("column_name"),
            count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )

    daily = (
        with_reading_date(readings)
        .groupBy("reading_date")
        .agg(array(*map(summarize_sensor, SENSORS)).alias("sensors"))
    )
    return daily.select("reading_date", inline_outer("sensors")).filter(
        col("value_count") > 0
    )
