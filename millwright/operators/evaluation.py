"""Classification metrics for groups of any size, from ``actual``, ``prediction`` and ``probability`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    log,
    log1p,
    rank,
    spark_partition_id,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from millwright.functions.scores import OUTCOMES, outcome_counts, rates
from millwright.operators.joins import lookup_join
from millwright.operators.ordered import (
    OrderedGroups,
    RunningAggregate,
    with_running_aggregates,
)
from millwright.operators.reshape import explode_records
from millwright.session import cached, materialize

CLASS_NAMES = ("Normal", "Fail")
_BINS_PER_LOG_ODDS = 64


def compute_confusion_matrix(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return all four confusion matrix cells for each group. Rows with a null ``actual`` are not counted."""
    cells = [
        {
            "actual_class": lit(CLASS_NAMES[actual]),
            "predicted_class": lit(CLASS_NAMES[predicted]),
            "cell_count": name,
        }
        for name, (actual, predicted) in OUTCOMES.items()
    ]
    return (
        scored.groupBy(*by).agg(*outcome_counts()).select(*by, explode_records(cells))
    )


def compute_threshold_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute total and labelled row counts, the four outcome counts, recall, F1 and accuracy per group."""
    row_counts = [
        count("*").alias("prediction_count"),
        count("actual").alias("judged_count"),
    ]
    return scored.groupBy(*by).agg(*row_counts, *outcome_counts()).withColumns(rates())


def compute_quality_metrics(
    scored: DataFrame,
    by: Sequence[str],
    decimals: int | None = None,
    few_ties: bool = False,
) -> DataFrame:
    """Compute outcome counts and rates, mean probability and exact ROC AUC per group.

    AUC is the fraction of positive-negative pairs ranked correctly, with ties counting as half. It is derived
    from cumulative counts without enumerating pairs. If ``decimals`` is set, scores are rounded before comparison.

    By default rows are aggregated by score, which barely reduces the data when most scores are unique. With
    ``few_ties``, rows are ranked and aggregated within score ranges in a single shuffle. The result is the same.
    """
    score = (
        col("probability")
        if decimals is None
        else floor(col("probability") * 10**decimals + 0.5)
    )
    counts = (_count_by_score_range if few_ties else _count_by_score)(scored, by, score)
    cumulative = OrderedGroups(counts, by, ["step"]).running(
        counts, lower=RunningAggregate("sum", "negatives", "before")
    )
    metrics = cumulative.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in (*OUTCOMES, "positives", "negatives")),
        try_divide(F.sum("mass"), F.sum("positives") + F.sum("negatives")).alias(
            "mean_probability"
        ),
        _pair_fraction(col("lower") + col("negatives") / 2, col("lead")).alias(
            "roc_auc"
        ),
    )
    hard_label_auc = (try_divide("tp", "positives") + try_divide("tn", "negatives")) / 2
    return metrics.withColumns({**rates(), "hard_label_auc": hard_label_auc})


def estimate_auc(
    scored: DataFrame, by: Sequence[str], tolerance: float = 0.005
) -> DataFrame:
    """Estimate each group's ROC AUC to within ``tolerance`` from a log-odds histogram.

    The error is bounded because only pairs within the same bin have an unknown order. The rare groups whose
    error bound exceeds the tolerance fall back to the exact AUC. The ``by`` columns must not contain nulls.
    """
    p = col("probability")
    log_odds = when(p <= 0, -1000).when(p >= 1, 1000).otherwise(log(p) - log1p(-p))
    bins = scored.groupBy(*by, floor(log_odds * _BINS_PER_LOG_ODDS).alias("bin"))
    bins = bins.agg(
        *outcome_counts(), (F.min(p) < F.max(p)).alias("mixed")
    ).withColumns(_class_counts())
    lower_bins = (
        Window.partitionBy(*by)
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative = bins.withColumn(
        "lower", zeroifnull(F.sum("negatives").over(lower_bins))
    )
    estimates = materialize(
        cumulative.groupBy(*by).agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            _pair_fraction(col("lower") + col("negatives") / 2).alias("auc_estimate"),
            zeroifnull(_pair_fraction(when(col("mixed"), col("negatives") / 2))).alias(
                "error"
            ),
        )
    )
    precise = estimates.filter(col("error") <= tolerance)
    imprecise = estimates.filter(col("error") > tolerance)
    if imprecise.isEmpty():
        return precise.drop("error")
    exact = compute_quality_metrics(
        lookup_join(scored, imprecise.select(*by), by, "left_semi"), by
    )
    return precise.drop("error").union(
        exact.select(*by, "positives", "negatives", "roc_auc")
    )


def compute_roc_points(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's ROC curve: the origin, then one point per distinct probability in descending order."""
    counts = scored.groupBy(*by, col("probability").alias("threshold")).agg(
        count_if(col("actual") == 1).alias("positives"),
        count_if(col("actual") == 0).alias("negatives"),
    )
    cumulative = with_running_aggregates(
        counts.withColumn("descending", -col("threshold")),
        by,
        ["descending"],
        point_no=RunningAggregate("sum", lit(1), "through"),
        tp=RunningAggregate("sum", "positives", "through"),
        fp=RunningAggregate("sum", "negatives", "through"),
        all_positives=RunningAggregate("sum", "positives", "all"),
        all_negatives=RunningAggregate("sum", "negatives", "all"),
    )
    zero = lit(0).cast("bigint")
    origin = struct(
        zero.alias("point_no"),
        lit(None).alias("threshold"),
        zero.alias("tp"),
        zero.alias("fp"),
    )
    current_point = struct("point_no", "threshold", "tp", "fp")
    points = when(col("point_no") == 1, array(origin, current_point)).otherwise(
        array(current_point)
    )
    curve = cumulative.select(*by, "all_positives", "all_negatives", inline(points))
    rate_columns = {
        "tpr": try_divide("tp", "all_positives"),
        "fpr": try_divide("fp", "all_negatives"),
    }
    return curve.withColumns(rate_columns).drop("all_positives", "all_negatives")


def _count_by_score(scored: DataFrame, by: Sequence[str], score: Column) -> DataFrame:
    counts = scored.groupBy(*by, score.alias("step")).agg(
        *outcome_counts(), F.sum("probability").alias("mass")
    )
    return materialize(counts).withColumns({**_class_counts(), "lead": lit(0)})


def _count_by_score_range(
    scored: DataFrame, by: Sequence[str], score: Column
) -> DataFrame:
    """Count outcomes per score range. ``lead`` is the range's Mann-Whitney U minus half its pair count."""
    window = Window.partitionBy(*by, "step", "spread").orderBy("score")
    mid_rank = (rank().over(window) + count("*").over(window)) / 2
    needs_rank = (col("step") % 2 == 0) & col("actual").isin(0, 1).eqNullSafe(True)
    failure_rank = when(col("spread").isNull() & (col("actual") == 1), col("rank"))
    aggregates = [
        *outcome_counts(),
        F.sum("probability").alias("mass"),
        F.sum(failure_rank).alias("ranks"),
    ]
    with cached(scored.select(*by, "actual", "prediction", "probability")) as cached_df:
        df = cached_df.withColumn("score", score)
        bucketed = OrderedGroups(df, by, ["score"]).ranges(df, "step")
        # Large groups of tied scores need no ranking, so keep them distributed across tasks.
        ranked = bucketed.withColumn(
            "spread", when(~needs_rank, spark_partition_id())
        ).withColumn("rank", mid_rank)
        counts = materialize(ranked.groupBy(*by, "step").agg(*aggregates)).withColumns(
            _class_counts()
        )
    rank_sum_if_tied = col("positives") / 2 * (col("positives") + col("negatives") + 1)
    return counts.withColumn("lead", zeroifnull(col("ranks") - rank_sum_if_tied))


def _class_counts() -> dict[str, Column]:
    return {"positives": col("tp") + col("fn"), "negatives": col("fp") + col("tn")}


def _pair_fraction(
    negatives_per_positive: Column, extra_pairs: Column | int = 0
) -> Column:
    """Return a fraction of all positive-negative pairs, using doubles to avoid bigint overflow at a trillion rows."""
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return try_divide(
        F.sum(col("positives") * negatives_per_positive + extra_pairs), total_pairs
    )
