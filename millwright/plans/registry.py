"""Queries over the run log and the model registry. Queries that modify a table operate on a stored copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, zeroifnull

from millwright.jobs import tracking
from millwright.jobs.registry import promote, roll_back, transition
from millwright.operators import registry, runs
from millwright.plans.plant import NOW, create_store
from millwright.sources.stored import Request
from millwright.sources.tables import read_table, read_tables


def select_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion run of each training flow."""
    return runs.select_flow_champions(read_table(spark, data_dir, "training_runs"))


def best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial of each hyperparameter search with its logged parameters."""
    return runs.select_best_trials(read_table(spark, data_dir, "training_runs"))


def top_runs_by_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five runs of each experiment by recall."""
    return runs.select_top_runs(
        *read_tables(spark, data_dir, "training_runs", "experiments")
    )


def latest_versions_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's highest version in each stage."""
    return registry.get_latest_by_stage(read_table(spark, data_dir, "stage_events"))


def stage_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model version's stage history with validity intervals and recall."""
    return registry.build_audit_trail(
        *read_tables(spark, data_dir, "stage_events", "training_runs")
    )


def promote_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each experiment's latest champion and promote those that outperform the Production version."""
    store = create_store(spark).adopt(data_dir, "stage_events", "training_runs")
    champions = runs.select_latest_champions(
        *read_tables(spark, data_dir, "training_runs", "experiments")
    )
    return promote(store, champions, Request("promote champions", NOW.toordinal()), NOW)


def stage_newest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move each model's latest version to Staging unless it is in Production; return all stages before and after."""
    store = create_store(spark).adopt(data_dir, "stage_events")
    events = store.read("stage_events")
    transition(store, registry.build_staging_requests(events), now=NOW)
    before = registry.get_current_versions(events).select(
        *registry.VERSION_KEY, col("stage").alias("stage_before")
    )
    after = registry.get_current_versions(store.read("stage_events")).withColumnRenamed(
        "stage", "stage_after"
    )
    return before.join(after, list(registry.VERSION_KEY)).select(
        *before.columns, "stage_after", "event_count"
    )


def rollback_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll every model back by one promotion, and count its Production versions afterwards."""
    store = create_store(spark).adopt(data_dir, "stage_events")
    decisions = roll_back(store, Request("roll back", NOW.toordinal()), now=NOW)
    model_states = registry.get_model_states(store.read("stage_events"))
    return decisions.join(
        model_states.select("model_name", "production_count"), "model_name"
    )


def ensure_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create missing experiments for registered models, then list all experiments with their version counts."""
    store = create_store(spark).adopt(data_dir, "experiments")
    events = read_table(spark, data_dir, "stage_events")
    before = store.read("experiments").select(
        "experiment_id", col("experiment_id").alias("previous_id")
    )
    tracking.ensure_experiments(store, events, NOW)
    version_counts = events.groupBy(col("model_name").alias("experiment_name"))
    version_counts = version_counts.agg(count_distinct("version_no").alias("versions"))
    after = runs.deduplicate_experiments(store.read("experiments")).join(
        version_counts, "experiment_name", "left"
    )
    return after.join(before, "experiment_id", "left").select(
        "experiment_name",
        col("previous_id").isNull().alias("created"),
        "previous_id",
        "lifecycle_stage",
        zeroifnull("versions").alias("version_count"),
        "experiment_id",
    )
