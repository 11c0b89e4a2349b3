"""Queries over tracked experiments and training runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat_ws,
    count,
    desc,
    desc_nulls_last,
    lit,
    min_by,
    row_number,
    struct,
)

from millwright.functions.runs import (
    family_rank,
    logged_metric,
    params_text,
    recall_or_zero,
)
from millwright.operators.reshape import get_latest_per_key
from millwright.schemas import ACTIVE, FAMILIES


def select_flow_champions(runs: DataFrame) -> DataFrame:
    """Select the final run with the highest recall per training flow, breaking ties by family, then lowest ID."""
    recall = col("recall")
    best_with_min_id = F.min(struct(-recall, "run_id"))
    best_with_max_id = F.max(struct(recall, "run_id"))
    by_flow = _get_champion_candidates(runs).groupBy("flow_id")
    champions = by_flow.agg(
        count("*").alias("candidate_count"),
        min_by(
            struct("run_id", "experiment_id", "family", "recall"), _candidate_sort_key()
        ).alias("champion"),
        (best_with_min_id["run_id"] != best_with_max_id["run_id"]).alias("tied"),
    )
    return champions.select("flow_id", "candidate_count", "champion.*", "tied")


def select_latest_champions(runs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Select the champion of each active experiment's latest flow, in the schema ``decide_promotions`` expects."""
    sort_key = struct(
        bitwise_not("flow_id").alias("age"), _candidate_sort_key().alias("merit")
    )
    candidate = struct(sort_key.alias("order"), "run_id", "recall")
    per_experiment = (
        _get_champion_candidates(runs)
        .groupBy("experiment_id")
        .agg(F.min(candidate).alias("best"))
    )
    joined = per_experiment.join(_filter_active(experiments), "experiment_id")
    champions = joined.groupBy("experiment_name").agg(
        F.min(struct("best", "artifact_location")).alias("winner")
    )
    run_id = col("winner.best.run_id")
    return champions.select(
        col("experiment_name").alias("model_name"),
        run_id.alias("run_id"),
        col("winner.best.recall").alias("winner_recall"),
        concat_ws("/", "winner.artifact_location", run_id, lit("model")).alias(
            "source_path"
        ),
    )


def select_best_trials(runs: DataFrame) -> DataFrame:
    """Select each hyperparameter search's best trial by ROC AUC (earliest on ties), with its parameters."""
    trials = _filter_finished(runs, "trial").withColumn(
        "roc_auc", logged_metric("roc_auc")
    )
    trials = trials.dropna(subset=["family", "roc_auc"])
    best = min_by(
        struct("run_id", "roc_auc", "params"),
        struct(-col("roc_auc"), "started_at", "run_id"),
    )
    searches = trials.groupBy("flow_id", "family").agg(
        count("*").alias("trial_count"), best.alias("best")
    )
    best_trials = searches.select("flow_id", "family", "trial_count", "best.*")
    return best_trials.withColumn("params_text", params_text()).drop("params")


def select_top_runs(
    runs: DataFrame, experiments: DataFrame, limit: int = 5
) -> DataFrame:
    """Select each active experiment's top active runs by recall. Each task applies the limit before the shuffle."""
    by_recall = Window.partitionBy("experiment_id").orderBy(
        desc_nulls_last("recall"), desc("started_at"), "run_id"
    )
    with_recall = _filter_active(runs).withColumn("recall", logged_metric("recall"))
    top_runs = with_recall.withColumn("run_rank", row_number().over(by_recall)).filter(
        col("run_rank") <= limit
    )
    joined = top_runs.join(_filter_active(experiments), "experiment_id")
    return joined.select(
        "experiment_id", "run_rank", "experiment_name", "run_id", "family", "recall"
    )


def deduplicate_experiments(experiments: DataFrame) -> DataFrame:
    """Deduplicate experiments by name, preferring active experiments and then the lowest ID."""
    order = {
        "is_active": col("lifecycle_stage") == ACTIVE,
        "seniority": bitwise_not("experiment_id"),
    }
    return get_latest_per_key(
        experiments.withColumns(order), ["experiment_name"], list(order)
    ).drop(*order)


def get_last_training_times(runs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return the start time of the latest finished final run for each model name."""
    final_runs = runs.filter(
        (col("status") == "FINISHED") & (col("run_kind") == "final")
    )
    latest_starts = final_runs.groupBy("experiment_id").agg(
        F.max("started_at").alias("started_at")
    )
    by_model = latest_starts.join(experiments, "experiment_id").groupBy(
        col("experiment_name").alias("model_name")
    )
    return by_model.agg(F.max("started_at").alias("last_trained_at"))


def _filter_active(df: DataFrame) -> DataFrame:
    return df.filter(col("lifecycle_stage") == ACTIVE)


def _filter_finished(runs: DataFrame, run_kind: str) -> DataFrame:
    flow_runs = _filter_active(runs).filter(col("flow_id").isNotNull())
    return flow_runs.filter(
        (col("run_kind") == run_kind) & (col("status") == "FINISHED")
    )


def _get_champion_candidates(runs: DataFrame) -> DataFrame:
    return (
        _filter_finished(runs, "final")
        .filter(col("family").isin(*FAMILIES))
        .withColumn("recall", recall_or_zero())
    )


def _candidate_sort_key() -> Column:
    """Return a key that sorts candidates best first: by descending recall, then family rank, then run ID."""
    return struct(
        (-col("recall")).alias("misses"), family_rank().alias("family_rank"), "run_id"
    )
