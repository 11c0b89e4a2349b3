"""Build training features, labels and weights from sensor readings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from millwright.errors import ValidationError
from millwright.functions.numbers import all_of, is_finite
from millwright.functions.risk import grade_code
from millwright.operators.joins import fits_broadcast, lookup_join
from millwright.operators.ordered import RunningAggregate, with_running_aggregates
from millwright.operators.reshape import (
    unpivot_columns,
    get_numeric_columns,
    require_columns,
)
from millwright.schemas import FAILURE_CAUSES, FEATURES, GRADE_CODES, LABEL, SENSORS
from millwright.session import materialize

# Weight of a failure relative to a normal reading in boosting.
BOOSTING_FAILURE_WEIGHT = 27.5
CODE_COLUMNS = {
    "product_type": "type_code",
    LABEL: "failure_code",
    **{name: f"{name}_code" for name in FAILURE_CAUSES},
}


class PreparedFeatures(NamedTuple):
    """Model input and the readings rejected for having an unknown grade."""

    features: DataFrame
    set_aside: DataFrame


def has_known_grade() -> Column:
    """Return true if the grade is exactly L, M or H. The result is never null."""
    return col("product_type").isNotNull() & col("product_type").isin(*GRADE_CODES)


def has_finite_sensors() -> Column:
    """Return true if all five sensor values are finite. The result is never null."""
    return all_of(map(is_finite, SENSORS))


def with_reading_date(readings: DataFrame) -> DataFrame:
    """Add ``reading_date`` from ``recorded_at``, dropping readings with a null timestamp."""
    return readings.filter(isnotnull("recorded_at")).withColumn(
        "reading_date", col("recorded_at").cast("date")
    )


def prepare_features(readings: DataFrame, strict: bool = False) -> PreparedFeatures:
    """Select the six features in model order, plus the label if present. IDs and failure causes are excluded.

    Unknown grades are not imputed: those readings go to ``set_aside``, or raise ``ValidationError`` if ``strict``.
    """
    require_columns(readings, ["product_type", *SENSORS])
    rejected = readings.filter(~has_known_grade())
    if strict and (example := rejected.select("product_type").first()) is not None:
        raise ValidationError(
            f"Readings hold a product type other than L, M or H, such as {example[0]!r}."
        )
    label_columns = [LABEL] if LABEL in readings.columns else []
    valid = readings.filter(has_known_grade()).withColumn("type_encoded", grade_code())
    return PreparedFeatures(valid.select(*FEATURES, *label_columns), rejected)


def filter_trainable_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a known grade, finite sensor values and a 0/1 label, and add ``type_encoded``.

    Duplicates are retained. Feature-layer rows keep their existing grade encoding.
    """
    require_columns(readings, [*SENSORS, LABEL])
    is_known_grade = col("type_encoded").isin(*GRADE_CODES.values())
    return _encode_grade(readings, None).filter(
        is_known_grade & has_finite_sensors() & col(LABEL).isin(0, 1)
    )


def with_serving_grade_code(readings: DataFrame) -> DataFrame:
    """Add ``type_encoded`` as computed at serving time, where an unknown grade defaults to L."""
    return _encode_grade(readings, GRADE_CODES["L"])


def get_distinct_labelled_readings(
    readings: DataFrame, keep: Sequence[str] = (), partitions: int | None = None
) -> DataFrame:
    """Return deduplicated trainable readings with ``udi``, the ``keep`` columns, the features and the label.

    If ``partitions`` is set, the deduplication shuffle also distributes rows by ``xxhash64`` into that many partitions.
    """
    df = filter_trainable_readings(readings).select("udi", *keep, *FEATURES, LABEL)
    if partitions is None:
        return df.distinct()
    return (
        df.withColumn("_hash", xxhash64(*df.columns))
        .repartition(partitions, "_hash")
        .distinct()
        .drop("_hash")
    )


def balanced_weight(row_count: int, failure_count: int) -> Column:
    """Return weights that sum to ``row_count``, with an equal total for each class present."""
    class_counts = {
        label: count
        for label, count in ((0, row_count - failure_count), (1, failure_count))
        if count
    }
    weights = [
        when(col(LABEL) == label, row_count / (len(class_counts) * count))
        for label, count in class_counts.items()
    ]
    return coalesce(*weights, lit(0.0))


def boosting_weight() -> Column:
    """Return the sample weight for boosting, which upweights failures by a fixed factor."""
    return when(col(LABEL) == 1, BOOSTING_FAILURE_WEIGHT).otherwise(1.0)


def with_class_weights(readings: DataFrame) -> DataFrame:
    """Return the balanced and boosting weights for each distinct pair of ``udi`` and 0/1 label."""
    labels = readings.filter(col(LABEL).isin(0, 1)).select("udi", LABEL).distinct()
    row_count, failure_count = labels.agg(
        F.count("*"), count_if(col(LABEL) == 1)
    ).first()
    weights = {
        "balanced_weight": balanced_weight(row_count, failure_count),
        "boosting_weight": boosting_weight(),
    }
    return labels.withColumns(weights)


def with_category_codes(
    df: DataFrame, columns: Mapping[str, str] = CODE_COLUMNS
) -> DataFrame:
    """Label-encode each value as its zero-based index among the column's sorted distinct values.

    ``columns`` maps input column names to output column names. Codes shift when a new value appears,
    so they are only suitable for exploration; models use ``grade_code``.
    """
    categories = unpivot_columns(df, list(columns)).distinct()
    codes = with_running_aggregates(
        categories,
        ["column_name"],
        ["number", "text"],
        code=RunningAggregate("sum", lit(1), "before"),
    )
    codes = materialize(codes)
    can_broadcast = fits_broadcast(codes)
    numeric_columns = get_numeric_columns(df)
    dtypes = dict(df.dtypes)
    for name, code_name in columns.items():
        value = (
            col("number" if name in numeric_columns else "text")
            .try_cast(dtypes[name])
            .alias(name)
        )
        lookup = codes.filter(col("column_name") == name).select(
            value, col("code").cast("int").alias(code_name)
        )
        df = lookup_join(df, lookup, [name], small=can_broadcast)
    return df


def _encode_grade(readings: DataFrame, default_code: int | None) -> DataFrame:
    if "type_encoded" in readings.columns and "product_type" not in readings.columns:
        return readings.withColumn(
            "type_encoded", coalesce("type_encoded", lit(default_code))
        )
    require_columns(readings, ["product_type"])
    return readings.withColumn("type_encoded", grade_code(default=default_code))
