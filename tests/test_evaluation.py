"""Tests for evaluation metrics against brute-force pairwise AUC, and for the actuals and batch scoring jobs."""

import random

import numpy as np
import pytest

from millwright.errors import ModelError
from millwright.jobs.actuals import Actuals
from millwright.jobs.inference import BatchScorer
from millwright.models.serving import Registry
from millwright.operators import evaluation
from tests.helpers import (
    START,
    assert_rows_equal,
    at,
    make_registry_event,
    make_df,
    make_logistic_artifact,
    pairwise_auc,
    prediction,
    make_reading,
    make_report,
    rows,
    table,
)


def make_predictions_df(spark, **groups):
    values = [
        (name, actual, int(p > 0.5), p)
        for name, pairs in groups.items()
        for actual, p in pairs
    ]
    return make_df(
        spark, "name string, actual int, prediction int, probability double", *values
    )


def make_noisy_scores(count, transform):
    rng = random.Random(count)
    labels = [int(rng.random() < 0.3) for _ in range(count)]
    return [(label, transform(0.3 * label + 0.7 * rng.random())) for label in labels]


def test_rank_based_metrics_match_count_based_metrics(spark, at_any_size):
    pairs = make_noisy_scores(900, lambda x: 0.5 if 0.4 < x < 0.6 else round(x, 3))
    groups = {
        "mixed": pairs + [(None, 0.3), (None, 0.5)],
        "flat": [(0, 0.2), (1, 0.2)],
        "one_class": [(0, 0.2)],
    }
    predictions_df = make_predictions_df(spark, **groups).replace("flat", None)
    rank_based_df, count_based_df = (
        evaluation.compute_quality_metrics(predictions_df, ["name"], few_ties=few_ties)
        for few_ties in (True, False)
    )
    assert_rows_equal(rows(rank_based_df), rows(count_based_df))
    assert dict(rows(rank_based_df, "name", "roc_auc"))["mixed"] == pytest.approx(
        pairwise_auc(*zip(*pairs)), abs=1e-12
    )


def test_auc_gives_ties_half_credit_and_matches_roc_curve_area(spark, at_any_size):
    pairs = make_noisy_scores(600, lambda x: round(x, 2))
    predictions_df = make_predictions_df(
        spark, mixed=pairs, flat=[(0, 0.2), (1, 0.2)], one_class=[(0, 0.2), (0, 0.9)]
    )
    auc_by_group = dict(
        rows(
            evaluation.compute_quality_metrics(predictions_df, ["name"]),
            "name",
            "roc_auc",
        )
    )
    assert auc_by_group == {
        "mixed": pytest.approx(pairwise_auc(*zip(*pairs))),
        "flat": 0.5,
        "one_class": None,
    }

    roc_df = evaluation.compute_roc_points(predictions_df, ["name"]).filter(
        "name = 'mixed'"
    )
    point_numbers, fpr, tpr = zip(*rows(roc_df, "point_no", "fpr", "tpr"))
    assert point_numbers == tuple(range(len(point_numbers))) and (
        fpr[0],
        tpr[0],
        fpr[-1],
        tpr[-1],
    ) == (0, 0, 1, 1)
    assert np.trapezoid(tpr, fpr) == pytest.approx(auc_by_group["mixed"])


def test_recall_and_f1_are_zero_without_positives(spark):
    metrics_df = evaluation.compute_threshold_metrics(
        make_predictions_df(spark, quiet=[(0, 0.1), (0, 0.2)]), ["name"]
    )
    assert rows(metrics_df, "recall", "f1", "accuracy") == [(0.0, 0.0, 1.0)]


def test_auc_estimate_is_within_tolerance_for_clustered_scores(spark):
    groups = {
        "spread": make_noisy_scores(900, lambda x: x),
        "crowded": make_noisy_scores(901, lambda x: 0.3 + x * 1e-9),
        "saturated": make_noisy_scores(902, lambda x: float(round(x))),
    }
    auc_by_group = dict(
        rows(
            evaluation.estimate_auc(make_predictions_df(spark, **groups), ["name"]),
            "name",
            "auc_estimate",
        )
    )
    assert auc_by_group == pytest.approx(
        {name: pairwise_auc(*zip(*pairs)) for name, pairs in groups.items()}, abs=0.005
    )


def test_actuals_merge_handles_late_overlapping_and_duplicate_batches(spark, tmp_path):
    older = make_report(1, "7", 1, at(hours=1))
    newer = make_report(2, "7", 1, at(hours=2))
    tied = make_report(3, "7", 0, at(hours=2))
    invalid_reports = [
        make_report(4, "7", None, at(hours=3)),
        make_report(5, "Unknown", 1),
        make_report(6, None, 1),
    ]
    actuals = Actuals(spark, tmp_path)
    for batch in (
        [tied],
        [newer, *invalid_reports],
        [older, newer, make_report(9, "8", 0)],
        [tied],
    ):
        actuals.merge(table(spark, "failure_reports", batch))
    assert rows(actuals.read()) == [
        ("7", 0, 3, at(hours=2), 3, True),
        ("8", 0, 9, START, 1, False),
    ]


def test_readings_are_scored_once_by_production_model_at_scoring_time(spark, tmp_path):
    artifacts_df = table(
        spark,
        "model_artifacts",
        [make_logistic_artifact("line/1", -1.0), make_logistic_artifact("line/2", 1.0)],
    )
    events = [
        make_registry_event(1, 1, "Production"),
        make_registry_event(2, 2, "Production"),
    ]
    first_batch = [make_reading(5), make_reading(5), make_reading(6, torque_nm=None)]
    scorer = BatchScorer(spark, tmp_path)
    for readings, num_events in (
        (first_batch, 1),
        ([*first_batch, make_reading(4, product_type="X")], 2),
        (first_batch, 2),
    ):
        registry = Registry(
            table(spark, "stage_events", events[:num_events]), artifacts_df
        )
        scorer.score(
            table(spark, "sensor_readings", readings),
            registry,
            "line",
            at(days=num_events),
        )
    columns = "udi", "version_no", "probability", "status", "type_encoded", "scored_at"
    assert rows(scorer.predictions.read(), *columns) == [
        (4, 2, 0.7311, "Danger", 0, at(days=2)),
        (5, 1, 0.2689, "Normal", 0, at(days=1)),
    ]
    assert rows(scorer.quarantine.read(), "udi") == [(6,)]


def test_missing_production_model_raises_and_writes_nothing(spark, tmp_path):
    registry = Registry(
        table(spark, "stage_events", [make_registry_event(1, 1, "Staging")]),
        table(spark, "model_artifacts", []),
    )
    with pytest.raises(ModelError, match="No version of 'line' is in Production"):
        BatchScorer(spark, tmp_path).score(
            table(spark, "sensor_readings", [make_reading(1)]), registry, "line"
        )
    assert not any(tmp_path.iterdir())
