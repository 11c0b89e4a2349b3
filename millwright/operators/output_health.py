"""Daily health metrics for served models, computed only from stored predictions and inspection reports."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    to_date,
    try_divide,
    when,
)

from millwright.functions.statistics import is_distant
from millwright.functions.times import in_time_range
from millwright.operators import distances
from millwright.operators.actuals import with_actuals
from millwright.operators.drift import ALARM_ABOVE, distances_per, tested_report
from millwright.operators.joins import lookup_join
from millwright.schemas import FEATURES, SENSORS
from millwright.session import materialize

OUTPUTS = ("probability", "prediction")
MODEL_DAY = ["model_name", "scored_date"]
# Maps each ``compute_daily_health`` alarm to its underlying metric.
ALARMS = {
    "data_alarm": "feature_drift_share",
    "prediction_alarm": "probability_score",
    "performance_alarm": "recall",
}


def compute_daily_output_drift(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Test each model's outputs for drift from its reference per ``scored_at`` date, using a test suited to each output.

    The score is a distance or a p-value, depending on the test named in the result. Only the reference's
    value counts are replicated for each day, not its rows.
    """
    dated = current.withColumn("scored_date", col("scored_at").cast("date"))
    daily_counts = materialize(distances.value_counts(dated, OUTPUTS, MODEL_DAY))
    reference_counts = materialize(
        distances.value_counts(reference, OUTPUTS, ["model_name"])
    )
    reference_counts = lookup_join(
        reference_counts,
        daily_counts.select(MODEL_DAY).distinct(),
        ["model_name"],
        "inner",
    )
    paired = distances.paired(
        distances.both_sides(reference_counts, daily_counts, daily_counts.columns),
        MODEL_DAY,
        col("rows"),
    )
    report = tested_report(distances.compare_counts(paired, MODEL_DAY), MODEL_DAY)
    fields = {
        "test": col("test_name"),
        "score": coalesce("p_value", "statistic"),
        "drifted": col("drifted"),
    }
    return report.groupBy(MODEL_DAY).agg(
        *(F.max(name).alias(name) for name in ("reference_count", "current_count")),
        *(
            _value_for_column(column, value).alias(f"{column}_{name}")
            for column in OUTPUTS
            for name, value in fields.items()
        ),
        *(F.max(name).alias(name) for name in ("drift_share", "alarm")),
    )


def with_notify_flag(daily_report: DataFrame) -> DataFrame:
    """Add ``notify``, which is true if the alarm is active but was not on the model's previous reported day."""
    previous_alarm = lag("alarm", default=False).over(
        Window.partitionBy("model_name").orderBy("scored_date")
    )
    return daily_report.withColumn("notify", col("alarm") & ~previous_alarm)


def compute_daily_health(
    predictions: DataFrame, reports: DataFrame, reference_end: date | datetime
) -> DataFrame:
    """Compute feature drift, output drift and recall per ``event_ts`` date, against the period before ``reference_end``."""
    in_reference = in_time_range("event_ts", end=reference_end)
    timestamped = predictions.dropna(subset="event_ts").select(
        "prediction_id", "input_id", "event_ts", *FEATURES, *OUTPUTS
    )
    dated = materialize(
        timestamped.distinct().withColumn(
            "event_date", when(~in_reference, to_date("event_ts"))
        )
    )
    splits = dated.filter(in_reference), dated.filter(~in_reference)
    scores = distances_per(
        "event_date", *splits, [*SENSORS, "probability"], ["type_encoded", "prediction"]
    )
    drifted_count = count_if(col("column_name").isin(*FEATURES) & is_distant("score"))
    drift = scores.groupBy("event_date").agg(
        (drifted_count / len(FEATURES)).alias("feature_drift_share"),
        *(
            _value_for_column(column, col("score")).alias(f"{column}_score")
            for column in OUTPUTS
        ),
    )

    is_failure = col("actual") == 1
    performance = with_actuals(dated, reports, ["event_date", "prediction"]).groupBy(
        "event_date"
    )
    performance = materialize(
        performance.agg(
            count("*").alias("prediction_count"),
            count("actual").alias("judged_count"),
            try_divide(
                count_if(is_failure & (col("prediction") == 1)), count_if(is_failure)
            ).alias("recall"),
        )
    )
    reference_recall = lit(
        performance.filter("event_date IS NULL").agg(F.max("recall")).first()[0]
    ).cast("double")
    return performance.join(drift, "event_date").select(
        "event_date",
        "prediction_count",
        *drift.columns[1:],
        "judged_count",
        "recall",
        reference_recall.alias("reference_recall"),
        (col("feature_drift_share") > ALARM_ABOVE).alias("data_alarm"),
        (is_distant("probability_score") | is_distant("prediction_score")).alias(
            "prediction_alarm"
        ),
        (col("recall") < reference_recall).eqNullSafe(True).alias("performance_alarm"),
    )


def _value_for_column(column: str, value: Column) -> Column:
    return F.max(when(col("column_name") == column, value))
