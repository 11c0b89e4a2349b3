"""Event-sourced model registry: query the current state and build stage transition events.

A version's stage is set by its latest event. Events are immutable, so the log also serves as an audit trail.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from millwright.functions.runs import recall_or_zero
from millwright.functions.times import timestamp_literal
from millwright.operators.joins import salted_join
from millwright.operators.ordered import OrderedGroups, RunningAggregate
from millwright.operators.reshape import get_latest_per_key
from millwright.schemas import ARCHIVED, PRODUCTION, REGISTERED, STAGING

VERSION_KEY = ("model_name", "version_no")
EVENT_ORDER = ("event_ts", "event_id")


def get_current_versions(events: DataFrame) -> DataFrame:
    """Return the latest event and the ``event_count`` for each model version."""
    return get_latest_per_key(events, VERSION_KEY, EVENT_ORDER, event_count=count("*"))


def get_latest_by_stage(events: DataFrame) -> DataFrame:
    """Return each model's highest version currently in each stage. The Production version is the one to serve."""
    stages = get_latest_per_key(
        get_current_versions(events),
        ["model_name", "stage"],
        ["version_no"],
        version_count=count("*"),
    )
    is_newest = col("version_no") == F.max("version_no").over(
        Window.partitionBy("model_name")
    )
    output_cols = [
        "model_name",
        "stage",
        "version_count",
        "version_no",
        "run_id",
        "source_path",
    ]
    return stages.select(
        *output_cols, col("event_ts").alias("staged_at"), is_newest.alias("is_newest")
    )


def get_model_states(events: DataFrame) -> DataFrame:
    """Return each model's highest version, served version and its run ID, and number of Production versions."""
    production_version = when(col("stage") == PRODUCTION, col("version_no"))
    by_model = get_current_versions(events).groupBy("model_name")
    return by_model.agg(
        F.max("version_no").alias("highest_version"),
        F.max(production_version).alias("production_version"),
        max_by("run_id", production_version).alias("production_run_id"),
        count(production_version).alias("production_count"),
    )


def decide_promotions(
    candidates: DataFrame, events: DataFrame, runs: DataFrame
) -> DataFrame:
    """Assign each candidate the next version, promoting it to Production only if its recall exceeds the incumbent's.

    ``candidates`` has one row per ``model_name``, with ``run_id``, ``winner_recall`` and ``source_path``.
    """
    with_state = candidates.join(get_model_states(events), "model_name", "left")
    recalls = runs.select(
        col("run_id").alias("production_run_id"),
        recall_or_zero().alias("logged_recall"),
    )
    incumbent_recall = zeroifnull("logged_recall")
    should_promote = col("winner_recall") > incumbent_recall
    return salted_join(with_state, recalls, ["production_run_id"]).select(
        "model_name",
        "run_id",
        "winner_recall",
        (zeroifnull("highest_version") + 1).alias("new_version"),
        col("production_version").alias("incumbent_version"),
        incumbent_recall.alias("incumbent_recall"),
        when(should_promote, PRODUCTION).otherwise(ARCHIVED).alias("new_stage"),
        zeroifnull(when(should_promote, col("production_count"))).alias(
            "archived_count"
        ),
        "source_path",
    )


def decide_rollbacks(events: DataFrame) -> DataFrame:
    """Select each Production model's rollback target: the most recently promoted lower version, or null if none."""
    candidate_order = when(
        col("version_no") < col("from_version"), struct(*EVENT_ORDER)
    )
    target = max_by(struct("version_no", "run_id", "source_path"), candidate_order)
    return (
        _get_promotions(events)
        .groupBy("model_name", "from_version")
        .agg(
            target["version_no"].alias("to_version"),
            target["run_id"].alias("to_run_id"),
            target["source_path"].alias("to_source_path"),
            target.isNotNull().alias("rolled_back"),
        )
    )


def find_predecessors(events: DataFrame) -> DataFrame:
    """For each served ``from_version``, return the last different version promoted before it as ``to_version``.

    After a rollback the predecessor is a higher version, so it differs from the next rollback target.
    """
    order = struct(*EVENT_ORDER)
    prior = _get_promotions(events).filter(
        (col("version_no") != col("from_version")) & (order < col("served_since"))
    )
    return prior.groupBy("model_name", "from_version").agg(
        max_by("version_no", order).alias("to_version")
    )


def build_staging_requests(events: DataFrame) -> DataFrame:
    """Build requests to move each model's highest version to Staging, unless it is in Production or Staging."""
    latest = get_latest_per_key(events, ["model_name"], ["version_no", *EVENT_ORDER])
    return latest.filter(~col("stage").isin(PRODUCTION, STAGING)).select(
        *VERSION_KEY, lit(STAGING).alias("stage")
    )


def build_transition_events(
    requests: DataFrame, events: DataFrame, now: datetime, archive_existing: bool
) -> DataFrame:
    """Build events from requests with ``model_name``, ``version_no``, ``run_id``, ``source_path`` and ``stage``.

    Unknown versions are registered first. With ``archive_existing``, a transition to Production archives the
    model's other Production versions. An event's timestamp is never earlier than the version's previous event.
    """
    versions = get_current_versions(events)
    registered = versions.select(*VERSION_KEY, "event_ts")
    steps = when(col("event_ts").isNull(), array(lit(REGISTERED), "stage")).otherwise(
        array("stage")
    )
    transitions = (
        requests.join(registered, list(VERSION_KEY), "left")
        .withColumn("steps", steps)
        .drop("stage")
    )
    if archive_existing:
        promoted = requests.filter(col("stage") == PRODUCTION).select(
            "model_name", col("version_no").alias("promoted")
        )
        incumbents = salted_join(
            versions.filter(col("stage") == PRODUCTION),
            promoted,
            ["model_name"],
            "inner",
        )
        to_archive = incumbents.filter(col("version_no") != col("promoted")).withColumn(
            "steps", lit([ARCHIVED])
        )
        transitions = transitions.unionByName(to_archive.select(*transitions.columns))

    max_event_id = events.agg(F.max("event_id")).first()[0] or 0
    # Reserve two IDs per transition, since each emits at most two events.
    with_ids = transitions.withColumn(
        "first_id", monotonically_increasing_id() * 2 + (max_event_id + 1)
    )
    return with_ids.select("*", posexplode("steps").alias("step", "stage")).select(
        (col("first_id") + col("step")).alias("event_id"),
        *VERSION_KEY,
        "run_id",
        "source_path",
        "stage",
        greatest("event_ts", timestamp_literal(now)).alias("event_ts"),
    )


def build_audit_trail(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each stage event with its validity interval and the recall logged by its run."""
    is_production = col("stage") == PRODUCTION
    with_recall = salted_join(
        events, runs.select("run_id", recall_or_zero().alias("recall")), ["run_id"]
    )
    intervals = OrderedGroups(events, VERSION_KEY, EVENT_ORDER).running(
        with_recall,
        previous=RunningAggregate("max", struct(*EVENT_ORDER, "stage"), "before"),
        promotions=RunningAggregate("sum", is_production.cast("int"), "before"),
        valid_until=RunningAggregate("min", "event_ts", "after"),
    )
    is_restored = (
        is_production & (col("promotions") > 0) & (col("previous.stage") != PRODUCTION)
    )
    return intervals.select(
        "event_id",
        *VERSION_KEY,
        "stage",
        col("previous.stage").alias("previous_stage"),
        col("event_ts").alias("valid_from"),
        "valid_until",
        is_restored.alias("restored"),
        zeroifnull("recall").alias("recall"),
    )


def _get_promotions(events: DataFrame) -> DataFrame:
    """Return all transitions to Production, joined to the model's served version and the event that promoted it."""
    in_production = (
        get_current_versions(events)
        .filter(col("stage") == PRODUCTION)
        .groupBy("model_name")
    )
    served_versions = in_production.agg(
        F.max("version_no").alias("from_version"),
        max_by(struct(*EVENT_ORDER), "version_no").alias("served_since"),
    )
    return salted_join(
        events.filter(col("stage") == PRODUCTION),
        served_versions,
        ["model_name"],
        "inner",
    )
