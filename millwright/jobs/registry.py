"""Transactional updates to the model registry.

Each update is a single atomic write with optimistic concurrency control: it fails if another job
has modified the registry since the snapshot was read.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, zeroifnull

from millwright.errors import InputError
from millwright.functions.times import utc_now
from millwright.operators.registry import (
    VERSION_KEY,
    get_current_versions,
    decide_promotions,
    decide_rollbacks,
    get_model_states,
    build_transition_events,
)
from millwright.schemas import PRODUCTION, STAGES
from millwright.session import materialize
from millwright.sources.store import Store
from millwright.sources.stored import Request
from millwright.sources.tables import local_frame

_TRANSITION_SCHEMA = "model_name string, version_no int, stage string"


def promote(
    store: Store, best_runs: DataFrame, request: Request, now: datetime | None = None
) -> DataFrame:
    """Register each model's best run, and promote it if its recall beats the current Production version's.

    Returns the decisions. Retrying the same request returns them again without changing the registry.
    """
    txn = _RegistryTransaction(store, request, now)
    decisions = materialize(
        decide_promotions(best_runs, txn.events, store.read("training_runs"))
    )
    transitions = decisions.withColumnsRenamed(
        {"new_version": "version_no", "new_stage": "stage"}
    )
    txn.apply(transitions, archive_others=True)
    return decisions.drop("source_path")


def roll_back(
    store: Store,
    request: Request,
    models: DataFrame | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Roll back ``models`` (all by default) to their most recently promoted earlier version.

    Returns the decisions. Retrying the same request returns them again without rolling back further.
    """
    txn = _RegistryTransaction(store, request, now)
    decisions = decide_rollbacks(txn.events)
    decisions = materialize(
        decisions
        if models is None
        else decisions.join(models, "model_name", "left_semi")
    )
    renames = {
        "to_version": "version_no",
        "to_run_id": "run_id",
        "to_source_path": "source_path",
    }
    transitions = (
        decisions.filter("rolled_back")
        .withColumnsRenamed(renames)
        .withColumn("stage", lit(PRODUCTION))
    )
    txn.apply(transitions, archive_others=True)
    return decisions.drop("to_source_path")


def transition(
    store: Store,
    requests: DataFrame,
    archive_others: bool = False,
    now: datetime | None = None,
    request: Request | None = None,
) -> None:
    """Change the stage of registered versions. ``requests`` has ``model_name``, ``version_no`` and ``stage``.

    An unknown version or stage, or conflicting requests, fail the whole batch. A version already in
    the requested stage is skipped, unless other Production versions need to be archived.
    """
    txn = _RegistryTransaction(store, request, now)
    current_df = get_current_versions(txn.events).withColumnRenamed(
        "stage", "present_stage"
    )
    transitions = materialize(
        requests.select(*VERSION_KEY, "stage")
        .distinct()
        .join(current_df, list(VERSION_KEY), "left")
    )
    is_unknown = col("present_stage").isNull() | ~col("stage").isin(*STAGES).eqNullSafe(
        True
    )
    _raise_if_any(
        transitions.filter(is_unknown).select(*VERSION_KEY, "stage"),
        "Unknown version or stage",
    )
    _raise_if_any(
        _find_duplicate_keys(transitions, *VERSION_KEY),
        "More than one stage is requested for",
    )
    updates = transitions.filter(col("stage") != col("present_stage"))
    if archive_others:
        promotions = transitions.filter(col("stage") == PRODUCTION)
        _raise_if_any(
            _find_duplicate_keys(promotions, "model_name"),
            "More than one version is to replace all others of",
        )
        multi_prod_models = _find_duplicate_keys(
            current_df.filter(col("present_stage") == PRODUCTION), "model_name"
        )
        updates = updates.unionByName(
            promotions.filter("stage = present_stage").join(
                multi_prod_models, "model_name", "left_semi"
            )
        )
    txn.apply(updates, archive_others)


def move_version(
    store: Store,
    model_name: str,
    version_no: int,
    stage: str,
    archive_others: bool = False,
) -> None:
    """Change the stage of one registered version; see ``transition``."""
    request = {"model_name": model_name, "version_no": version_no, "stage": stage}
    transition(
        store, local_frame(store.spark, [request], _TRANSITION_SCHEMA), archive_others
    )


def register(
    store: Store, model_name: str, run_id: str, stage: str, now: datetime | None = None
) -> int:
    """Register a run's saved model in ``stage`` without comparing metrics, and return the new version number."""
    if stage not in STAGES:
        raise InputError(f"Unknown stage {stage!r}; choose from {', '.join(STAGES)}.")
    txn = _RegistryTransaction(store, Request(f"register {model_name} {run_id}"), now)
    max_version = (
        txn.events.filter(col("model_name") == model_name)
        .agg(F.max("version_no"))
        .first()[0]
        or 0
    )
    transition_df = local_frame(
        store.spark,
        [{"model_name": model_name, "version_no": max_version + 1, "stage": stage}],
        _TRANSITION_SCHEMA,
    )
    lineage_cols = {"run_id": lit(run_id), "source_path": lit(store.model_path(run_id))}
    txn.apply(transition_df.withColumns(lineage_cols), archive_others=True)
    return max_version + 1


def register_in_production(
    store: Store, best_runs: DataFrame, request: Request, now: datetime | None = None
) -> None:
    """Register each run's saved model as the next Production version of its ``model_name``, once per request."""
    txn = _RegistryTransaction(store, request, now)
    runs_with_state = best_runs.select("model_name", "run_id").join(
        get_model_states(txn.events), "model_name", "left"
    )
    transition_cols = {
        "version_no": zeroifnull("highest_version") + 1,
        "source_path": concat_ws("/", lit(store.models_folder), "run_id", lit("model")),
        "stage": lit(PRODUCTION),
    }
    txn.apply(
        materialize(runs_with_state.withColumns(transition_cols)), archive_others=True
    )


class _RegistryTransaction:
    """Reads a snapshot of the stage events and commits transitions against that table version."""

    def __init__(self, store: Store, request: Request | None, now: datetime | None):
        self._table = store.table("stage_events")
        self._request = request
        self._now = now or utc_now()
        self._version = (
            self._table.version_before(request) if request else self._table.version
        )
        self.events = self._table.read(self._version)

    def apply(self, transitions: DataFrame, archive_others: bool) -> None:
        transitions = transitions.select(*VERSION_KEY, "run_id", "source_path", "stage")
        self._table.append(
            build_transition_events(
                transitions, self.events, self._now, archive_others
            ),
            self._request,
            self._version,
        )


def _find_duplicate_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    return df.groupBy(*key_cols).count().filter(col("count") > 1).drop("count")


def _raise_if_any(invalid_df: DataFrame, message: str) -> None:
    if (example := invalid_df.first()) is not None:
        raise InputError(f"{message}: {example.asDict()}. The registry is unchanged.")
