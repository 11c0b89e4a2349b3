"""Experiments for evaluating training choices. Each saves and logs the models it fits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millwright.errors import ModelError
from millwright.functions.times import utc_now, in_time_range
from millwright.jobs.feature_sets import FeatureSet, write_feature_set
from millwright.jobs.tracking import log_runs
from millwright.models.assessment import Run, assess, final_run
from millwright.models.examples import Examples, cached_examples, cached_readings
from millwright.models.families import Params, fit, stopping_rounds
from millwright.operators.features import (
    get_distinct_labelled_readings,
    filter_trainable_readings,
)
from millwright.operators.history import HISTORY_DEPTH, lag_features
from millwright.schemas import FAMILIES, FEATURES, FLEET_MODEL, LABEL
from millwright.session import cached, run_concurrently
from millwright.sources.store import Store
from millwright.sources.tables import local_frame

FEATURE_SETS = {"base": FEATURES, "history": (*FEATURES, "torque_lag", "torque_mean")}


def early_stopping_curve(
    store: Store, train_df: DataFrame, validation_df: DataFrame, params: Params
) -> DataFrame:
    """Return the validation loss after each boosting round, up to the early stopping round.

    The saved model includes every round in the curve, and its best round is recorded.
    """
    with cached_readings(train_df) as train, cached_readings(
        validation_df
    ) as validation:
        if validation.count == 0:
            raise ModelError("Early stopping needs validation rows.")
        started_at = utc_now()
        model = fit("boosted", train, params, validation)
        run = Run(
            "final", model, validation, assess(model, validation.rows), started_at
        )
    losses = model.card.validation_losses
    best_round, _ = stopping_rounds(losses)
    log_runs(store, FLEET_MODEL, [run.noting(best_round=best_round)])
    rows = [
        {
            "round_no": round_no,
            "validation_rows": validation.count,
            "validation_loss": loss,
            "is_best": round_no == best_round,
        }
        for round_no, loss in enumerate(losses, 1)
    ]
    schema = (
        "round_no int, validation_rows bigint, validation_loss double, is_best boolean"
    )
    return local_frame(store.spark, rows, schema)


def rank_features(store: Store, readings: DataFrame) -> DataFrame:
    """Fit every model family on all readings and return the logged feature importance rankings."""
    with cached_readings(readings) as examples:
        empty_test = Examples.of(examples.rows.limit(0))
        runs = run_concurrently(
            store.spark,
            [partial(final_run, family, examples, empty_test) for family in FAMILIES],
        )
    log_runs(store, FLEET_MODEL, runs)
    return (
        store.read("run_importance")
        .filter(col("run_id").isin([run.run_id for run in runs]))
        .drop("run_id")
    )


def compare_feature_sets(
    store: Store, readings: DataFrame, test_from: date | datetime
) -> DataFrame:
    """Compare the logistic model's ROC AUC with and without history features on the same readings."""
    lagged_df = _add_history_features(readings)

    def evaluate_feature_set(
        name: str, features: Sequence[str]
    ) -> tuple[Run | None, dict]:
        feature_set = _save_feature_set(store, name, lagged_df)
        run, row_counts = _fit_and_evaluate(feature_set.rows, features, test_from)
        result = {
            "feature_set": name,
            "feature_count": len(features),
            "feature_version": feature_set.version,
            **row_counts,
        }
        return run and run.noting(feature_version=feature_set.version), result | {
            "test_roc_auc": _auc(run)
        }

    with cached(lagged_df):
        runs, rows = zip(
            *run_concurrently(
                store.spark,
                [
                    partial(evaluate_feature_set, *entry)
                    for entry in FEATURE_SETS.items()
                ],
            )
        )
    log_runs(store, FLEET_MODEL, [run for run in runs if run])
    schema = """feature_set string, feature_count int, train_rows bigint, test_rows bigint, test_roc_auc double,
                feature_version string"""
    return local_frame(store.spark, rows, schema)


def fit_history_model(
    store: Store, readings: DataFrame, model_name: str = FLEET_MODEL
) -> str:
    """Fit the logistic model with history features on all readings, save it and return the run ID."""
    feature_set = _save_feature_set(store, "history", _add_history_features(readings))
    with cached_examples(feature_set.rows, feature_set.features) as train:
        run = final_run(
            "logistic", train, Examples.of(train.rows.limit(0), feature_set.features)
        )
    log_runs(store, model_name, [run.noting(feature_version=feature_set.version)])
    return run.run_id


def backtest_retraining(
    store: Store,
    readings: DataFrame,
    cutoffs: Sequence[datetime],
    horizon: timedelta = timedelta(days=7),
) -> DataFrame:
    """Retrain the logistic model at each cutoff, and evaluate it and the first model over the next ``horizon``."""
    with cached(get_distinct_labelled_readings(readings, keep=["recorded_at"])) as rows:
        fit_results = run_concurrently(
            store.spark,
            [
                partial(_fit_and_evaluate, rows, FEATURES, cutoff, cutoff + horizon)
                for cutoff in cutoffs
            ],
        )
        first_run = fit_results[0][0]

        def evaluate_first_model(cutoff: datetime) -> float | None:
            if first_run is None or cutoff == cutoffs[0]:
                return _auc(first_run)
            return assess(
                first_run.model,
                rows.filter(in_time_range("recorded_at", cutoff, cutoff + horizon)),
            )["roc_auc"]

        baseline_aucs = run_concurrently(
            store.spark, [partial(evaluate_first_model, cutoff) for cutoff in cutoffs]
        )
    log_runs(
        store,
        FLEET_MODEL,
        [
            run.noting(trained_at=cutoff.isoformat())
            for cutoff, (run, _) in zip(cutoffs, fit_results)
            if run
        ],
    )
    report_rows = [
        {
            "trained_at": cutoff,
            **row_counts,
            "roc_auc": _auc(run),
            "first_model_roc_auc": auc,
        }
        for cutoff, (run, row_counts), auc in zip(cutoffs, fit_results, baseline_aucs)
    ]
    schema = """trained_at timestamp_ntz, train_rows bigint, test_rows bigint, test_failures bigint, roc_auc double,
                first_model_roc_auc double"""
    return local_frame(store.spark, report_rows, schema)


def _add_history_features(readings: DataFrame) -> DataFrame:
    return lag_features(
        filter_trainable_readings(readings), keep=[*FEATURES, LABEL]
    ).filter(col("torque_lag").isNotNull())


def _save_feature_set(store: Store, name: str, lagged_df: DataFrame) -> FeatureSet:
    rows = lagged_df.select("udi", "recorded_at", *FEATURE_SETS[name], LABEL)
    return write_feature_set(
        rows,
        f"{store.root}/feature_sets/{name}",
        FEATURE_SETS[name],
        depth=HISTORY_DEPTH,
    )


def _fit_and_evaluate(
    rows: DataFrame,
    features: Sequence[str],
    test_from: date | datetime,
    test_until: datetime | None = None,
) -> tuple[Run | None, dict[str, int]]:
    """Fit a logistic model on the rows before the test period and evaluate it on that period.

    Returns the run (None if the training data is missing a class) and the row counts.
    """
    test = Examples.of(
        rows.filter(in_time_range("recorded_at", test_from, test_until)), features
    )
    with cached_examples(
        rows.filter(in_time_range("recorded_at", end=test_from)), features
    ) as train:
        run = final_run("logistic", train, test) if train.has_both_classes else None
    return run, {
        "train_rows": train.count,
        "test_rows": test.count,
        "test_failures": test.failures,
    }


def _auc(run: Run | None) -> float | None:
    return run.scores["roc_auc"] if run else None
