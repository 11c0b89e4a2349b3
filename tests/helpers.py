"""Helpers for building test data and comparing results."""

import base64
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np

from millwright.schemas import CSV_NAMES, FEATURES, TABLE_SCHEMAS
from millwright.session import BROADCAST_BYTES, HOT_GROUP_ROWS
from millwright.sources.tables import local_frame, table_path

START = datetime(2025, 1, 1)
# Force the large-scale code paths on small inputs: disable broadcasts and treat small groups as skewed.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES: 0,
    HOT_GROUP_ROWS: 2,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
CSV_HEADER = ",".join(CSV_NAMES.values())


def at(**offset):
    return START + timedelta(**offset)


def table(spark, name, rows):
    """Build a DataFrame from dicts using the named table's schema. Missing columns default to null."""
    return local_frame(spark, rows, TABLE_SCHEMAS[name])


def make_df(spark, schema, *rows):
    """Build a DataFrame from tuples and a DDL schema whose types contain no commas."""
    column_names = [column.split()[0] for column in schema.split(",")]
    return local_frame(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def make_reading(udi, **overrides):
    return {
        "udi": udi,
        "machine_id": 1,
        "recorded_at": at(minutes=udi),
        "ingested_at": at(minutes=udi),
        "product_id": "L1",
        "product_type": "L",
        "air_temperature_k": 300.0,
        "process_temperature_k": 310.0,
        "rotational_speed_rpm": 1500,
        "torque_nm": 40.0,
        "tool_wear_min": 10,
        **dict.fromkeys(["machine_failure", "twf", "hdf", "pwf", "osf", "rnf"], 0),
        **overrides,
    }


def prediction(prediction_id, **overrides):
    return {
        "prediction_id": prediction_id,
        "input_id": str(prediction_id),
        "machine_id": 1,
        "model_name": "line",
        "model_version": "Production",
        "event_ts": START,
        "scored_at": START,
        "prediction": 0,
        "probability": 0.1,
        "status": "Normal",
        **overrides,
    }


def make_report(report_id, input_id, verdict, reported_at=START):
    return {
        "report_id": report_id,
        "input_id": input_id,
        "machine_failure": verdict,
        "reported_at": reported_at,
    }


def make_registry_event(event_id, version_no, stage, model_name="line", **overrides):
    return {
        "event_id": event_id,
        "model_name": model_name,
        "version_no": version_no,
        "run_id": f"{model_name}-{version_no}",
        "source_path": f"{model_name}/{version_no}/model",
        "stage": stage,
        "event_ts": at(hours=event_id),
        **overrides,
    }


def run(run_id, recall, **overrides):
    return {
        "run_id": run_id,
        "experiment_id": 1,
        "flow_id": 1,
        "family": "forest",
        "run_kind": "final",
        "status": "FINISHED",
        "lifecycle_stage": "active",
        "started_at": START,
        "params": [],
        "metrics": [{"name": "test_recall", "value": recall}],
        **overrides,
    }


def make_logistic_artifact(path, intercept=0.0, weights=(0.0,) * 6):
    return {
        "artifact_path": path,
        "family": "logistic",
        "intercept": intercept,
        "weights": list(weights),
        "nodes": [],
    }


def make_csv_file_rows(file_id, *lines, delivered_at=START, first_line_no=1):
    file_metadata = {
        "file_id": file_id,
        "file_name": f"file-{file_id}.csv",
        "delivered_at": delivered_at,
    }
    return [
        {**file_metadata, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, first_line_no)
    ]


def csv_line(udi, grade="L", torque="40.5", speed="1500"):
    return f"{udi},P{udi},{grade},300.1,310.2,{speed},{torque},10,0,0,0,0,0,0"


def make_stream_record(seq_no, text, **overrides):
    payload = base64.b64encode(
        text if isinstance(text, bytes) else text.encode()
    ).decode()
    return {
        "seq_no": seq_no,
        "record_key": str(seq_no),
        "arrived_at": START,
        "payload": payload,
        **overrides,
    }


def rows(df, *columns):
    """Collect a DataFrame as tuples, sorted deterministically by value."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sort_rows(tuples):
    def sort_key(row):
        float_keys = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
        non_float_keys = [
            (1, value) if value is not None and not isinstance(value, float) else (0, 0)
            for value in row
        ]
        return non_float_keys, float_keys

    return sorted(map(tuple, tuples), key=sort_key)


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that the rows match, ignoring order. Floats may differ by ``tolerance``, and NaN equals NaN."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_equal(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result_df, sql, data_dir, tolerance=1e-9):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        relation = connection.sql(sql)
        assert result_df.columns == relation.columns
        assert_rows_equal(rows(result_df), relation.fetchall(), tolerance)


def pairwise_auc(labels, scores):
    """Compute ROC AUC by comparing all positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean() + 1
    ) / 2


def fit_reference_logistic(train, features=FEATURES, c_value=1.0):
    """Fit class-balanced, L2-regularised logistic regression to a pandas DataFrame by Newton's method; return a scoring function."""
    feature_means = train[list(features)].to_numpy(float).mean(axis=0)

    def build_design_matrix(pdf):
        return np.column_stack(
            [pdf[list(features)].to_numpy(float) - feature_means, np.ones(len(pdf))]
        )

    x = build_design_matrix(train)
    y = train.machine_failure.to_numpy()
    sample_weight = c_value * len(y) / (2 * np.bincount(y)[y])
    penalty, beta = np.diag([1.0] * len(features) + [0.0]), np.zeros(len(features) + 1)
    for _ in range(40):
        p = (1 + np.tanh(x @ beta / 2)) / 2
        beta -= np.linalg.solve(
            x.T * (sample_weight * p * (1 - p)) @ x + penalty,
            x.T @ (sample_weight * (p - y)) + penalty @ beta,
        )
    return lambda pdf: (1 + np.tanh(build_design_matrix(pdf) @ beta / 2)) / 2


@contextmanager
def started(calls):
    """Submit calls to a thread pool and yield their futures by name. Small queries mostly wait, so they overlap well."""
    pool = ThreadPoolExecutor(5)
    try:
        yield {name: pool.submit(call) for name, call in calls.items()}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _values_equal(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, (int, float)):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=1e-9, abs_tol=tolerance
        )
    return a == b
