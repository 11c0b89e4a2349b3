"""Tests that validate the training queries against exact reference solutions and on held-out readings."""

import threading
from datetime import timedelta

import pandas as pd
import pytest
from millwright.jobs import studies
from millwright.models.fitted import FittedModel
from millwright.operators.features import get_distinct_labelled_readings
from millwright.operators.records import decode_records
from millwright.operators.registry import get_model_states
from millwright.plans import plant, streams
from millwright.schemas import FEATURES
from millwright.sources.tables import read_table
from tests.helpers import fit_reference_logistic, pairwise_auc, rows

TRAIN_CUTOFF = pd.Timestamp(plant.TRAINING_END_DATE)


@pytest.fixture(scope="module")
def labelled(spark, small_tables):
    readings_df = read_table(spark, small_tables, "sensor_readings")
    return (
        get_distinct_labelled_readings(readings_df, keep=["machine_id", "recorded_at"])
        .toArrow()
        .to_pandas()
    )


def load_final_model_cards(store):
    final_runs = rows(store.read("training_runs").where("run_kind = 'final'"), "run_id")
    return [
        FittedModel.load(store.spark, store.model_path(run_id)).card
        for (run_id,) in final_runs
    ]


def reference_auc(train_pdf, test_pdf, **model_params):
    return pairwise_auc(
        test_pdf.machine_failure,
        fit_reference_logistic(train_pdf, **model_params)(test_pdf),
    )


def test_backtest_auc_is_null_for_week_without_training_rows(spark, tiny_tables, store):
    retrain_times = [plant.NOW - timedelta(days=33), plant.NOW - timedelta(days=9)]
    readings_df = read_table(spark, tiny_tables, "sensor_readings")
    weekly_results = sorted(
        studies.backtest_retraining(store, readings_df, retrain_times).collect()
    )
    assert [
        (row.roc_auc is None, row.first_model_roc_auc) for row in weekly_results
    ] == [(True, None), (False, None)]


def test_newly_trained_model_streaming_scores_match_reference_model(
    spark, small_tables, labelled
):
    valid_df = decode_records(read_table(spark, small_tables, "stream_records")).where(
        "reject_reason IS NULL"
    )
    records_pdf = valid_df.select("seq_no", "input_id", *FEATURES).distinct().toPandas()
    scored_pdf = (
        streams.train_then_serve_stream(spark, small_tables)
        .toPandas()
        .merge(records_pdf)
    )
    assert len(scored_pdf) == len(records_pdf)
    assert scored_pdf.probability.to_numpy() == pytest.approx(
        fit_reference_logistic(labelled)(scored_pdf), abs=1e-4
    )
