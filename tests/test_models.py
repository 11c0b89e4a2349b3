"""Tests for portable model artifacts, the three model families and hyperparameter search."""

import math
import random

import numpy as np
import pytest

from millwright.errors import ModelError
from millwright.models.artifacts import read_artifacts
from millwright.models.assessment import final_run
from millwright.models.examples import Examples, cached_examples
from millwright.models.serving import Registry
from millwright.operators.features import get_distinct_labelled_readings
from millwright.schemas import FEATURES, LABEL
from millwright.sources.tables import read_table
from tests.helpers import (
    make_registry_event,
    make_logistic_artifact,
    make_reading,
    rows,
    settings,
    table,
)

FAST_PARAMS = {"boosted": {"rounds": 3}, "forest": {"n_estimators": 5}, "logistic": {}}
PARAM_RANGES = {
    "boosted": {
        "max_depth": (4, 20),
        "learning_rate": (math.exp(-3), 1),
        "reg_alpha": (math.exp(-5), math.exp(-1)),
        "reg_lambda": (math.exp(-6), math.exp(-1)),
        "min_child_weight": (math.exp(-1), math.exp(3)),
    },
    "forest": {
        "n_estimators": (50, 500),
        "max_depth": (5, 50),
        "min_samples_split": (2, 20),
        "min_samples_leaf": (1, 10),
    },
    "logistic": {"c_value": (math.exp(-4), math.exp(2))},
}


def make_stump(tree_no, threshold, left_value, right_value, **overrides):
    split = {
        "node_no": 0,
        "feature_no": 3,
        "threshold": threshold,
        "left_no": 5,
        "right_no": 2,
        **overrides,
    }
    nodes = [
        {"node_no": 2, "leaf_value": right_value},
        split,
        {"node_no": 5, "leaf_value": left_value},
    ]
    return [{"tree_no": tree_no, **node} for node in nodes]


def trees(path, family, nodes):
    return {
        "artifact_path": path,
        "family": family,
        "intercept": -1.0,
        "weights": [],
        "nodes": nodes,
    }


def random_tree(tree_no, depth, balanced, rng, sample):
    """Return a random tree's nodes by number. Thresholds come from the sample, so rows take both branches and some tie."""
    nodes, pending = {}, [(0, 0)]
    while pending:
        node_no, level = pending.pop()
        node = nodes[node_no] = {"tree_no": tree_no, "node_no": node_no}
        if level == depth:
            node["leaf_value"] = rng.random()
        else:
            feature_no, left = rng.randrange(6), len(nodes) + len(pending)
            threshold = min(
                row[feature_no] for row in rng.sample(sample, 1 if balanced else 40)
            )
            node.update(
                feature_no=feature_no,
                threshold=threshold - (not balanced),
                left_no=left,
                right_no=left + 1,
            )
            pending += [(left, level + 1 if balanced else depth), (left + 1, level + 1)]
    return nodes


def predict_tree(nodes, row):
    node = nodes[0]
    while "feature_no" in node:
        node = nodes[
            node[
                (
                    "left_no"
                    if row[node["feature_no"]] <= node["threshold"]
                    else "right_no"
                )
            ]
        ]
    return node["leaf_value"]


def get_root_count_and_weight(model):
    root_stats = model.classifier.trees[0]._java_obj.rootNode().impurityStats()
    return root_stats.rawCount(), root_stats.count()


@pytest.fixture(scope="module")
def examples(spark, tiny_tables):
    with cached_examples(
        get_distinct_labelled_readings(
            read_table(spark, tiny_tables, "sensor_readings")
        )
    ) as cached:
        yield cached


def test_artifacts_of_every_family_return_expected_probabilities(spark):
    nodes = [*make_stump(7, 40.0, 0.0, 1.0), *make_stump(2, math.inf, 0.5, 9.0)]
    torque_artifact = make_logistic_artifact("a", -40.0, [0, 0, 0, 1, 0, 0])
    artifact_records = [
        torque_artifact,
        trees("b", "forest", nodes),
        trees("c", "boosted", nodes),
    ]
    input_df = get_distinct_labelled_readings(
        table(
            spark, "sensor_readings", [make_reading(1), make_reading(2, torque_nm=41.0)]
        )
    )
    actual = {
        artifact.family: [
            p for _, p in rows(artifact.score(input_df), "udi", "probability")
        ]
        for artifact in read_artifacts(
            table(spark, "model_artifacts", artifact_records)
        )
    }
    assert actual == {
        "logistic": pytest.approx([0.5, 1 / (1 + math.exp(-1))]),
        "forest": [0.25, 0.75],
        "boosted": pytest.approx([1 / (1 + math.exp(0.5)), 1 / (1 + math.exp(-0.5))]),
    }


@pytest.mark.parametrize(
    "count, depth, bushy", [(100, 10, True), (1, 50, False)], ids=["wide", "deep"]
)
def test_large_forest_scores_match_python_traversal_with_bounded_plan_size(
    spark, examples, count, depth, bushy
):
    rng = random.Random(0)
    sample = rows(examples.rows, *FEATURES)
    forest = [
        random_tree(tree_no, depth, bushy, rng, sample) for tree_no in range(count)
    ]
    artifact_record = trees(
        "large", "forest", [node for nodes in forest for node in nodes.values()]
    )
    scored_df = read_artifacts(table(spark, "model_artifacts", [artifact_record]))[
        0
    ].score(examples.rows)
    actual = rows(scored_df, *FEATURES, "probability")
    assert [row[-1] for row in actual] == pytest.approx(
        [np.mean([predict_tree(t, row) for t in forest]) for row in actual]
    )
    assert len({row[-1] for row in actual}) > 10
    assert len(scored_df._jdf.queryExecution().analyzed().toString()) < 10_000


def test_malformed_artifacts_are_skipped(spark):
    malformed = [
        make_logistic_artifact("short", weights=[1.0]),
        make_logistic_artifact("null weight", weights=[None] * 6),
        make_logistic_artifact("no intercept", math.nan),
        trees("unknown family", "neural", make_stump(0, 1.0, 0.0, 1.0)),
        trees("no trees", "forest", []),
        trees("no root", "forest", make_stump(0, 1.0, 0.0, 1.0, node_no=1)),
        trees("no child", "forest", make_stump(0, 1.0, 0.0, 1.0, left_no=None)),
        trees("null node", "forest", [*make_stump(0, 1.0, 0.0, 1.0), None]),
        trees("cycle", "forest", make_stump(0, 1.0, 0.0, 1.0, left_no=0)),
        trees("seventh feature", "boosted", make_stump(0, 1.0, 0.0, 1.0, feature_no=6)),
        trees("empty leaf", "boosted", make_stump(0, 1.0, None, 1.0)),
        trees(
            "repeated nodes",
            "boosted",
            make_stump(0, 1.0, 0.0, 1.0) + make_stump(0, 2.0, 0.0, 1.0),
        ),
    ]
    assert read_artifacts(table(spark, "model_artifacts", malformed)) == []


def test_load_prefers_source_path_and_falls_back_to_parent_if_malformed(spark):
    history = [
        make_registry_event(1, 2, "Production"),
        make_registry_event(2, 1, "Production"),
        make_registry_event(3, 3, "Archived"),
    ]
    events_df = table(spark, "stage_events", history)

    def get_served_path(*artifacts):
        return (
            Registry(events_df, table(spark, "model_artifacts", artifacts))
            .load("line")
            .model.path
        )

    parent = make_logistic_artifact("line/2")
    assert (
        get_served_path(parent, make_logistic_artifact("line/2/model"))
        == "line/2/model"
    )
    assert (
        get_served_path(parent, make_logistic_artifact("line/2/model", weights=[]))
        == "line/2"
    )
    with pytest.raises(ModelError, match="Version 2 of 'line' has no usable model"):
        get_served_path(make_logistic_artifact("line/1/model"))


@pytest.mark.parametrize("family", ["boosted", "forest"])
def test_fitted_model_is_independent_of_test_set(examples, family):
    flipped = Examples.of(
        examples.rows.withColumn(LABEL, 1 - examples.rows[LABEL]).limit(300)
    )
    first, second = (
        final_run(family, examples, test_set, FAST_PARAMS[family])
        for test_set in (examples, flipped)
    )
    assert first.scores != second.scores
    assert rows(first.model.score(examples.rows)) == rows(
        second.model.score(examples.rows)
    )
