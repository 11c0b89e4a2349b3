"""Tests for champion selection, promotions, manual stage transitions, rollbacks and lineage."""

import math
import random

import pytest

from millwright.errors import InputError
from millwright.jobs import registry
from millwright.jobs.tracking import ensure_experiments
from millwright.operators.registry import get_current_versions
from millwright.operators.runs import select_flow_champions
from millwright.sources.stored import Request
from tests.helpers import (
    START,
    at,
    make_registry_event,
    make_df,
    prediction,
    rows,
    run,
    table,
)


def populate_store(store, events, runs=()):
    store.table("stage_events").append(table(store.spark, "stage_events", events))
    store.table("training_runs").append(table(store.spark, "training_runs", runs))


def get_stages(store, model_name="line"):
    versions_df = get_current_versions(
        store.read("stage_events").filter(f"model_name = '{model_name}'")
    )
    return [stage for _, stage in rows(versions_df, "version_no", "stage")]


def moves(spark, *transitions):
    return make_df(
        spark,
        "model_name string, version_no int, stage string",
        *(("line", *transition) for transition in transitions),
    )


def test_champion_tie_break_prefers_boosted_then_forest_then_logistic(spark):
    runs = [
        *(
            run(run_id, 0.8, family=family)
            for run_id, family in zip(
                "abcd", ("logistic", "forest", "boosted", "boosted")
            )
        ),
        run("e", 0.9, status="FAILED"),
        run("f", math.nan, flow_id=2, family="boosted"),
        run("g", 0.1, flow_id=2, family="logistic"),
    ]
    champions_df = select_flow_champions(table(spark, "training_runs", runs))
    assert rows(champions_df, "flow_id", "candidate_count", "run_id", "tied") == [
        (1, 4, "c", True),
        (2, 2, "g", False),
    ]


def test_promotion_requires_strictly_higher_recall_and_is_idempotent(spark, store):
    production_versions = [("beaten", 1), ("beaten", 2), ("equal", 1)]
    events = [
        make_registry_event(i, version_no, "Production", name)
        for i, (name, version_no) in enumerate(production_versions)
    ]
    populate_store(
        store, events, [run("beaten-1", 0.9), run("beaten-2", 0.5), run("equal-1", 0.6)]
    )
    recalls = {"beaten": 0.6, "equal": 0.6, "first": 0.1, "useless": 0.0}
    candidates_df = make_df(
        spark,
        "model_name string, winner_recall double, run_id string, source_path string",
        *((name, recall, "run", "path") for name, recall in recalls.items()),
    )
    decisions = [
        rows(registry.promote(store, candidates_df, Request("week 1")))
        for _ in range(2)
    ]
    assert decisions[0] == decisions[1]
    assert decisions[0][0] == ("beaten", "run", 0.6, 3, 2, 0.5, "Production", 2)
    assert {name: get_stages(store, name) for name in recalls} == {
        "beaten": ["Archived", "Archived", "Production"],
        "equal": ["Production", "Archived"],
        "first": ["Production"],
        "useless": ["Archived"],
    }
    assert store.table("stage_events").version == 2
    assert len(set(rows(store.read("stage_events"), "event_id"))) == 3 + 2 * 4 + 2


def test_rollback_is_idempotent_per_request(store):
    history = [(1, "Production"), (1, "Archived"), (2, "Production"), (2, "Archived")]
    history += [(3, "Staging"), (4, "Production")]
    populate_store(
        store,
        [make_registry_event(i, *transition) for i, transition in enumerate(history)],
    )
    for _ in range(2):
        assert rows(registry.roll_back(store, Request("incident 1"))) == [
            ("line", 4, 2, "line-2", True)
        ]
    assert get_stages(store) == ["Archived", "Production", "Staging", "Archived"]
    registry.roll_back(store, Request("incident 2"))
    assert rows(registry.roll_back(store, Request("incident 3"))) == [
        ("line", 1, None, None, False)
    ]
    assert get_stages(store) == ["Production", "Archived", "Staging", "Archived"]


def test_manual_transition_archives_nothing_and_supersedes_future_dated_event(
    spark, store
):
    populate_store(
        store,
        [
            make_registry_event(1, 1, "Staging"),
            make_registry_event(2, 2, "None", event_ts=at(days=9_000)),
        ],
    )
    for _ in range(2):
        registry.transition(store, moves(spark, (2, "Staging")), now=START)
    assert (get_stages(store), store.read("stage_events").count()) == (
        ["Staging", "Staging"],
        3,
    )


@pytest.mark.parametrize(
    "bad",
    [(9, "Staging"), (2, "staging"), (2, None), (1, "Archived"), (2, "Production")],
)
def test_invalid_transition_rejects_entire_batch(spark, store, bad):
    populate_store(
        store, [make_registry_event(1, 1, "None"), make_registry_event(2, 2, "None")]
    )
    with pytest.raises(InputError, match="The registry is unchanged"):
        registry.transition(
            store, moves(spark, (1, "Production"), bad), archive_others=True
        )
    assert store.table("stage_events").version == 1


def test_experiments_are_created_once_with_unique_ids(spark, store):
    existing = {
        "experiment_id": 5,
        "experiment_name": "line",
        "lifecycle_stage": "deleted",
        "created_at": START,
    }
    store.table("experiments").append(table(spark, "experiments", [existing]))
    for _ in range(2):
        ensure_experiments(
            store,
            make_df(
                spark, "model_name string", ("line",), ("line ",), ("Line",), ("Line",)
            ),
        )
    existing_row, *new_rows = rows(store.read("experiments"))
    assert existing_row == (5, "line", None, "deleted", START)
    assert sorted(row[1:4] for row in new_rows) == [
        (name, store.models_folder, "active") for name in ("Line", "line ")
    ]
    assert len({row[0] for row in new_rows}) == 2
