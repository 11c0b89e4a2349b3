"""Compact summaries of reference data, used to estimate drift without rescanning it.

A summary is a histogram with an exact count and sum per bin. Its edges combine the reference quantiles,
each with a dedicated bin for values equal to it, and a uniform grid that keeps the tail bins narrow.
Current data is aggregated into the same bins. Both empirical CDFs are then exact at every
edge, and the area between them is exact in every bin where they do not cross.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    inline,
    least,
    lit,
    percentile_approx,
    size,
    stddev_pop,
    struct,
    try_divide,
    zeroifnull,
)

from millwright.functions.numbers import finite_or_null
from millwright.functions.statistics import in_spreads, is_distant
from millwright.operators.reshape import require_columns, explode_records
from millwright.sources.tables import local_frame

QUANTILE_STEPS = 400
_OUTLINE_SCHEMA = "column_name string, spread double, edges array<double>"


def summarize(reference: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its standard deviation (``spread``) and up to ~1,200 ``edges`` and ``bins``."""
    probs = [step / QUANTILE_STEPS for step in range(QUANTILE_STEPS + 1)]
    sketches = [
        struct(stddev_pop(name), percentile_approx(name, probs, 4 * QUANTILE_STEPS))
        for name in columns
    ]
    column_stats = [
        {
            "column_name": name,
            "spread": stddev,
            "edges": _compute_bin_edges(quantiles or [0.0]),
        }
        for name, (stddev, quantiles) in zip(
            columns, _finite_values(reference, columns).agg(*sketches).first()
        )
    ]
    bins = _compute_histograms(
        reference, {stats["column_name"]: stats["edges"] for stats in column_stats}
    )
    histograms = bins.groupBy("column_name").agg(
        collect_list(struct("bin", "rows", "total")).alias("bins")
    )
    return local_frame(reference.sparkSession, column_stats, _OUTLINE_SCHEMA).join(
        histograms, "column_name", "left"
    )


def estimate_drift(summary: DataFrame, current: DataFrame) -> DataFrame:
    """Estimate the Wasserstein and Kolmogorov-Smirnov distances of each summarised column in one pass."""
    column_stats = summary.drop("bins")
    current_bins = _compute_histograms(
        current, {row.column_name: row.edges for row in column_stats.collect()}
    )
    reference_bins = summary.select("column_name", inline("bins"))
    bins = reference_bins.withColumnsRenamed(
        {"rows": "reference_rows", "total": "reference_total"}
    )
    bins = bins.join(current_bins, ["column_name", "bin"], "full").fillna(0)

    # Edge i is the upper bound of bin i. The final bin is unbounded, so it is measured from the last edge.
    upper_edge = get("edges", least("bin", size("edges") - 1))
    with_bounds = (
        column_stats.join(bins, "column_name", "left")
        .withColumn("upper", upper_edge)
        .drop("edges")
    )

    by_column = Window.partitionBy("column_name")
    prior_bins = by_column.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bin_width = zeroifnull(col("upper") - F.max("upper").over(prior_bins))
    cdfs, areas = [], []
    for count_col, sum_col in (
        ("reference_rows", "reference_total"),
        ("rows", "total"),
    ):
        total_count = F.sum(count_col).over(by_column)
        prior_count = zeroifnull(F.sum(count_col).over(prior_bins))
        area = prior_count * bin_width + col(count_col) * col("upper") - col(sum_col)
        cdfs.append(try_divide(prior_count, total_count))
        areas.append(try_divide(area, total_count))
    cdf_diffs = with_bounds.withColumns(
        {"gap": F.abs(cdfs[0] - cdfs[1]), "area": F.abs(areas[0] - areas[1])}
    )
    estimates = cdf_diffs.groupBy("column_name").agg(
        zeroifnull(F.sum("reference_rows")).alias("reference_count"),
        zeroifnull(F.sum("rows")).alias("current_count"),
        in_spreads(F.sum("area"), F.max("spread")).alias("wasserstein_estimate"),
        F.max("gap").alias("ks_estimate"),
    )
    return estimates.withColumn("drifted", is_distant("wasserstein_estimate"))


def _finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    require_columns(df, columns)
    # Adding 0.0 casts every column to double and normalises -0.0 to 0.0.
    return df.select(*((finite_or_null(name) + 0.0).alias(name) for name in columns))


def _compute_bin_edges(quantiles: Sequence[float]) -> list[float]:
    step = quantiles[-1] / QUANTILE_STEPS - quantiles[0] / QUANTILE_STEPS
    grid = (quantiles[0] + step * index for index in range(QUANTILE_STEPS))
    next_floats = (math.nextafter(value, math.inf) for value in quantiles)
    return sorted(filter(math.isfinite, {*quantiles, *next_floats, *grid}))


def _compute_histograms(
    df: DataFrame, edges: Mapping[str, Sequence[float]]
) -> DataFrame:
    columns = list(edges)
    binned = Bucketizer(
        splitsArray=[[-math.inf, *edges[name], math.inf] for name in columns],
        inputCols=columns,
        outputCols=[f"{name}_bin" for name in columns],
        handleInvalid="keep",
    ).transform(_finite_values(df, columns))
    records = [
        {"column_name": lit(name), "bin": col(f"{name}_bin").cast("int"), "value": name}
        for name in columns
    ]
    values = binned.select(explode_records(records)).filter(col("value").isNotNull())
    return values.groupBy("column_name", "bin").agg(
        count("*").alias("rows"), F.sum("value").alias("total")
    )
