"""Explain predicted failures with the exact Shapley value of each feature."""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    col,
    explode,
    getbit,
    lit,
    sequence,
    when,
)

from millwright.functions.risk import predicted_class
from millwright.models.serving import Registry
from millwright.operators.reshape import explode_records
from millwright.schemas import PRODUCTION
from millwright.session import materialize, ensure_min_partitions


def explain_dangers(
    readings: DataFrame, registry: Registry, model_name: str, stage: str = PRODUCTION
) -> DataFrame:
    """Return one row per feature, with its Shapley ``contribution``, for each distinct reading predicted to fail.

    The baseline is the mean of all scorable readings. A coalition's value is the predicted probability when its
    features take the reading's values and the rest take the baseline's, so a reading's contributions sum to its
    probability minus the baseline's. Each reading's coalitions are all scored and aggregated within one task.
    """
    served = registry.load(model_name, stage)
    features = served.model.features
    inputs = materialize(served.inputs(readings).select("udi", "machine_id", *features))
    baseline = [
        lit(mean).cast("double") for mean in inputs.agg(*map(avg, features)).first()
    ]
    predicted_failures = materialize(
        served.model.score(inputs).filter(predicted_class() == 1)
    )
    observed = {f"own_{name}": col(name).cast("double") for name in features}
    coalitions = (
        ensure_min_partitions(predicted_failures)
        .withColumns(observed)
        .select("udi", "machine_id", *observed)
    )
    coalitions = coalitions.withColumn(
        "members", explode(sequence(lit(0), lit(2 ** len(features) - 1)))
    )

    def is_member(index: int) -> Column:
        return getbit("members", lit(index)) == 1

    masked = {
        name: when(is_member(i), col(f"own_{name}")).otherwise(baseline[i])
        for i, name in enumerate(features)
    }
    # Shapley weights by coalition size: the fraction of permutations in which exactly that coalition precedes a feature.
    weights = lit(
        [
            1 / (len(features) * comb(len(features) - 1, size))
            for size in range(len(features))
        ]
    )
    size = bit_count("members")

    def shapley_value(index: int) -> Column:
        return F.sum(
            col("worth")
            * when(is_member(index), weights[size - 1]).otherwise(-weights[size])
        )

    grouped = served.model.score(coalitions.withColumns(masked), "worth").groupBy(
        "udi", "machine_id", *observed
    )
    totals = grouped.agg(
        array(*map(shapley_value, range(len(features)))).alias("contributions")
    )
    records = [
        {
            "feature_name": lit(name),
            "feature_value": f"own_{name}",
            "baseline_value": baseline[i],
            "contribution": col("contributions")[i],
        }
        for i, name in enumerate(features)
    ]
    result = totals.select(
        "udi",
        "machine_id",
        lit(served.version_no).alias("version_no"),
        explode_records(records),
    )
    return result.select(
        "udi", "feature_name", "machine_id", "version_no", *list(records[0])[1:]
    )
