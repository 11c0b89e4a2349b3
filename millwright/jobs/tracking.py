"""Experiment tracking: log experiments, runs, models and evaluation chart data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    isnotnull,
    lit,
    monotonically_increasing_id,
    row_number,
    when,
)

from millwright.functions.runs import METRIC_NAMES
from millwright.functions.times import timestamp_literal, utc_now
from millwright.models.assessment import Run, with_evaluation_columns
from millwright.operators.evaluation import compute_confusion_matrix, compute_roc_points
from millwright.operators.runs import deduplicate_experiments
from millwright.schemas import ACTIVE, TABLE_SCHEMAS
from millwright.session import cached, run_concurrently
from millwright.sources.store import Store
from millwright.sources.stored import Request
from millwright.sources.tables import local_frame


def ensure_experiments(
    store: Store, model_names: DataFrame, now: datetime | None = None
) -> None:
    """Create an experiment for each ``model_name`` that has no active or deleted experiment."""
    table = store.table("experiments")
    version = table.version
    existing_df = table.read(version)
    names = model_names.select(col("model_name").alias("experiment_name")).distinct()
    last_id = existing_df.agg(F.max("experiment_id")).first()[0] or 0
    missing_names = names.join(existing_df, "experiment_name", "left_anti")
    new_experiments = missing_names.withColumn(
        "experiment_id", monotonically_increasing_id() + (last_id + 1)
    ).select(
        "experiment_id",
        "experiment_name",
        lit(store.models_folder).alias("artifact_location"),
        lit(ACTIVE).alias("lifecycle_stage"),
        timestamp_literal(now or utc_now()).alias("created_at"),
    )
    table.append(new_experiments, onto=version)


def experiment_id(store: Store, model_name: str) -> int:
    """Return the model's experiment ID, creating the experiment if it does not exist."""
    experiments = store.read("experiments").filter(col("experiment_name") == model_name)
    if (experiment := deduplicate_experiments(experiments).first()) is not None:
        return experiment.experiment_id
    ensure_experiments(
        store,
        local_frame(store.spark, [{"model_name": model_name}], "model_name string"),
    )
    return experiment_id(store, model_name)


def log_runs(
    store: Store,
    model_name: str,
    runs: Sequence[Run],
    flow_id: int | None = None,
    request: Request | None = None,
) -> None:
    """Save the model and feature ranking of each final run, then log all runs."""
    final_runs = [run for run in runs if run.kind == "final"]
    tasks = [
        partial(experiment_id, store, model_name),
        partial(
            store.table("run_importance").append,
            _build_feature_rankings(store.spark, final_runs),
        ),
        *(
            partial(run.model.save, store.spark, store.model_path(run.run_id))
            for run in final_runs
        ),
    ]
    common_fields = {
        "experiment_id": run_concurrently(store.spark, tasks)[0],
        "flow_id": flow_id,
    }
    runs_df = local_frame(
        store.spark,
        [common_fields | _run_to_row(run) for run in runs],
        TABLE_SCHEMAS["training_runs"],
    )
    store.table("training_runs").append(runs_df.coalesce(1), request)


def log_charts(store: Store, runs: Sequence[Run]) -> None:
    """Store each run's confusion matrix and ROC curve, computed on its test set."""
    run_dfs = [
        with_evaluation_columns(run.model.score(run.test.rows)).withColumn(
            "run_id", lit(run.run_id)
        )
        for run in runs
    ]
    combined_df = reduce(
        DataFrame.union,
        (df.select("run_id", "actual", "prediction", "probability") for df in run_dfs),
    )
    with cached(combined_df) as predictions:
        store.table("run_confusion").append(
            compute_confusion_matrix(predictions, ["run_id"])
        )
        store.table("run_roc_points").append(
            compute_roc_points(predictions, ["run_id"])
        )


def _run_to_row(run: Run) -> dict:
    return {
        "run_id": run.run_id,
        "family": run.model.card.family,
        "run_kind": run.kind,
        "status": "FINISHED",
        "lifecycle_stage": ACTIVE,
        "started_at": run.started_at,
        "params": [
            {"name": name, "value": str(value)} for name, value in run.facts().items()
        ],
        "metrics": [
            {"name": METRIC_NAMES[name], "value": value}
            for name, value in run.scores.items()
        ],
    }


def _build_feature_rankings(spark: SparkSession, runs: Sequence[Run]) -> DataFrame:
    rows = [
        {
            **vars(run.model.card),
            "run_id": run.run_id,
            "feature_name": name,
            "importance": importance,
        }
        for run in runs
        for name, importance in run.model.importances().items()
    ]
    schema = "run_id string, family string, feature_name string, train_rows bigint, importance double"
    rank = row_number().over(
        Window.partitionBy("run_id").orderBy(
            desc_nulls_last("importance"), "feature_name"
        )
    )
    return local_frame(spark, rows, schema).withColumn(
        "importance_rank", when(isnotnull("importance"), rank)
    )
