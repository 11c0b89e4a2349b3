"""Model monitoring metrics computed from stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    regr_slope,
    try_divide,
    when,
)

from millwright.functions.numbers import is_finite, clamped_mean
from millwright.functions.risk import grade_code
from millwright.functions.times import (
    DAY,
    EPOCH,
    MINUTE,
    bin_start,
    timestamp_literal,
    milliseconds_between,
    seconds_between,
)
from millwright.operators.actuals import with_actuals
from millwright.operators.evaluation import compute_threshold_metrics
from millwright.operators.joins import salted_join
from millwright.operators.reshape import explode_records
from millwright.schemas import FEATURES

SLOW_THRESHOLD_MS = 10_000
_MIN_BINS_FOR_SLOPE = 3


def daily_performance(predictions: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute daily recall, F1 and accuracy per model stage, flagging recall below the prior cumulative recall."""
    dated = predictions.withColumn("scored_date", col("scored_at").cast("date"))
    group_cols = ["model_version", "scored_date"]
    daily_metrics = compute_threshold_metrics(
        with_actuals(dated, reports, [*group_cols, "prediction"]), group_cols
    )
    prior_days = (
        Window.partitionBy("model_version")
        .orderBy("scored_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    failures = col("tp") + col("fn")
    baseline_recall = try_divide(
        F.sum("tp").over(prior_days), F.sum(failures).over(prior_days)
    )
    return daily_metrics.select(
        *group_cols,
        "prediction_count",
        "judged_count",
        *(
            when(col("judged_count") > 0, col(name)).alias(name)
            for name in ("recall", "f1", "accuracy")
        ),
        baseline_recall.alias("earlier_recall"),
        ((failures > 0) & (col("recall") < baseline_recall))
        .eqNullSafe(True)
        .alias("decayed"),
    )


def compute_scoring_lag(
    predictions: DataFrame, slow_threshold_ms: int = SLOW_THRESHOLD_MS
) -> DataFrame:
    """Aggregate the lag between event time and scoring time per minute."""
    timings = (
        predictions.filter(col("event_ts").isNotNull())
        .select("prediction_id", "event_ts", "scored_at")
        .distinct()
    )
    lag_ms = milliseconds_between("event_ts", "scored_at")
    return timings.groupBy(bin_start("scored_at", MINUTE).alias("bin_start")).agg(
        count("*").alias("prediction_count"),
        F.max(lag_ms).alias("max_lag_ms"),
        count_if(lag_ms > slow_threshold_ms).alias("slow_count"),
        (F.max(lag_ms) > slow_threshold_ms).alias("alert"),
    )


def compute_risk_slope(
    predictions: DataFrame, bin_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Compute each machine's least-squares risk slope, fitted to bin means so bursts are not overweighted."""
    valid = predictions.filter(col("machine_id").isNotNull() & is_finite("probability"))
    deduplicated = valid.select(
        "prediction_id", "machine_id", "scored_at", "probability"
    ).distinct()
    bins = deduplicated.groupBy(
        "machine_id", bin_start("scored_at", bin_seconds).alias("bin")
    )
    bins = bins.agg(clamped_mean("probability").alias("risk"))
    slope = (
        regr_slope(
            "risk", seconds_between(timestamp_literal(EPOCH), "bin").cast("double")
        )
        * DAY
    )
    return bins.groupBy("machine_id").agg(
        count("*").alias("bin_count"),
        F.min("bin").alias("first_bin"),
        F.max("bin").alias("last_bin"),
        avg("risk").alias("mean_risk"),
        when(count("*") >= _MIN_BINS_FOR_SLOPE, slope).alias("slope_per_day"),
    )


def find_busiest_machine(predictions: DataFrame) -> int | None:
    """Return the ID of the machine with the most distinct predictions (lowest ID on ties), or None if there is none."""
    by_machine = predictions.filter(col("machine_id").isNotNull()).groupBy("machine_id")
    top = (
        by_machine.agg(count_distinct("prediction_id").alias("size"))
        .orderBy(desc("size"), "machine_id")
        .first()
    )
    return top.machine_id if top else None


def compute_serving_skew(predictions: DataFrame, readings: DataFrame) -> DataFrame:
    """Measure training-serving skew as the rate of mismatched values per model and feature."""
    udi = col("input_id").try_cast("bigint")
    serving = predictions.select(
        "prediction_id",
        "model_name",
        when(udi.cast("string") == col("input_id"), udi).alias("udi"),
        *FEATURES,
    )
    encoded = readings.withColumn("type_encoded", grade_code())
    training = encoded.select(
        "udi", *(col(name).alias(f"trained_{name}") for name in FEATURES)
    ).distinct()
    joined = salted_join(serving, training, ["udi"]).distinct()

    records = [
        {
            "feature_name": lit(name),
            "served": col(name) * 1.0,
            "trained": col(f"trained_{name}") * 1.0,
        }
        for name in FEATURES
    ]
    is_comparable = is_finite("served") & is_finite("trained")
    is_mismatch = is_comparable & (col("served") != col("trained"))
    by_feature = joined.select("model_name", explode_records(records)).groupBy(
        "model_name", "feature_name"
    )
    return by_feature.agg(
        count_if(is_comparable).alias("compared_count"),
        count_if(is_mismatch).alias("mismatch_count"),
        count_if(is_mismatch & (col("served") == 0)).alias("zeroed_count"),
        try_divide(count_if(is_mismatch), count_if(is_comparable)).alias(
            "mismatch_share"
        ),
    )
