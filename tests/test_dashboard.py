"""Tests for the operator dashboard panels and archive search. All truncated log lines are synthetic."""

import pytest

from millwright.errors import InputError
from millwright.operators import logs
from millwright.sources import archive
from tests.helpers import START, at, prediction, rows, table


def make_scorer_logs_df(spark, *entries):
    lines = [
        {"log_id": log_id, "log_ts": timestamp, "message": message}
        for log_id, (timestamp, message) in enumerate(entries)
    ]
    return table(spark, "scorer_logs", lines)


def test_type_mismatch_nulls_only_affected_column(spark):
    message = '[INFO] PREDICTION: {"input_id": 7, "prediction": 1.0, "probability": "0.9", "status": 1, "Temp": 3}\n'
    logs_df = make_scorer_logs_df(
        spark,
        (START, message),
        (START, "PREDICTION: oops PREDICTION: {}"),
        (START, "prediction: {}"),
    )
    assert rows(logs.prediction_lines(logs_df)) == [
        (0, START, "7", None, None, None, None, None, 3.0)
    ]


@pytest.mark.parametrize("cut_off", [1, 101])
def test_latest_status_skips_any_number_of_truncated_lines(spark, cut_off):
    valid = [
        (START, 'PREDICTION: {"probability": 0.1}'),
        (START, 'PREDICTION: {"status": "Danger"}'),
    ]
    truncated = [(at(hours=1), 'PREDICTION: {"status": "Nor')] * cut_off
    assert rows(
        logs.get_latest_status(make_scorer_logs_df(spark, *valid, *truncated))
    ) == [(1, START, "Danger", "red", None, None)]
    assert (
        rows(logs.get_latest_status(make_scorer_logs_df(spark, *truncated)))
        == rows(logs.get_latest_status(make_scorer_logs_df(spark)))
        == []
    )


def test_recent_alerts_window_excludes_start_and_includes_end(spark):
    timestamps = [
        START,
        at(microseconds=1),
        at(days=1),
        at(days=1),
        at(days=1, microseconds=1),
    ]
    logs_df = make_scorer_logs_df(
        spark,
        *((timestamp, 'PREDICTION: {"prediction": 1}') for timestamp in timestamps)
    )
    assert rows(logs.get_recent_alerts(logs_df, at(days=1)), "row_no", "log_id") == [
        (1, 3),
        (2, 2),
        (3, 1),
    ]


def test_archive_search_applies_optional_filters_and_prunes_partitions(spark, tmp_path):
    records = [
        prediction(day, machine_id=day % 2, scored_at=at(days=day), probability=day / 4)
        for day in range(5)
    ]
    archive.append_to_archive(table(spark, "prediction_records", records * 2), tmp_path)

    def search_ids(**filters):
        matches_df = archive.search_archive(
            archive.read_archive(spark, tmp_path), **filters
        )
        return [prediction_id for (prediction_id,) in rows(matches_df, "prediction_id")]

    assert (
        search_ids(),
        search_ids(machine_id=0),
        search_ids(severities=["yellow"]),
    ) == ([0, 1, 2, 3, 4], [0, 2, 4], [2])
    with pytest.raises(InputError, match="Severities"):
        search_ids(severities=["orange"])
    # Add a corrupt file so that any search scanning this day's partition fails.
    (tmp_path / "predictions/year=2025/month=01/day=05/unreadable.parquet").write_text(
        "not Parquet"
    )
    assert search_ids(start=at(days=1), end=at(days=3)) == [1, 2]
