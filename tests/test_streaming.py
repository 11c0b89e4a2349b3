"""Tests that streaming results are unaffected by arrival order, batch boundaries, restarts and replays.

All malformed payloads are synthetic test data.
"""

import json
import random
from collections import Counter
from pathlib import Path
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from millwright.errors import ModelError
from millwright.functions.risk import grade_code
from millwright.functions.times import in_time_range
from millwright.jobs.inference import BatchScorer
from millwright.jobs.partition import split_dataset
from millwright.jobs.registry import register
from millwright.jobs.studies import fit_history_model
from millwright.models.serving import Registry
from millwright.operators.features import has_finite_sensors
from millwright.operators.logs import prediction_lines
from millwright.operators.records import decode_records
from millwright.plans import plant, streams_sql
from millwright.plans.streams import replay_stream_set
from millwright.schemas import FEATURES, FLEET_MODEL, SENSORS
from millwright.sources.archive import archive_inventory
from millwright.sources.stored import StoredTable
from millwright.sources.streams import BYTES_PER_BATCH, read_stream, stream_table
from millwright.sources.tables import read_table, table_path
from millwright.streaming.archive import LIVE_FLUSH_INTERVAL, Archiver
from millwright.streaming.boards import (
    CategoryDriftBoard,
    Dashboard,
    FeatureBoard,
    StatusBoard,
)
from millwright.streaming.history import HistoryScorer
from millwright.streaming.matching import ActualsMatcher, RecordDeduplicator
from millwright.streaming.scoring import Decoder, RecordCounter, Scorer
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_reading,
    make_stream_record,
    rows,
    settings,
    table,
)

NUM_PARTS = 3


@pytest.fixture
def run_roughly(spark, tiny_tables, tmp_path):
    """Return a runner that splits the input tables into shuffled parts and runs a job once per part.

    After every run but the last, the checkpoint commit marker is deleted to simulate a crash before the commit.
    """

    def run_with_restarts(job, table_names, start=None):
        for part in range(NUM_PARTS):
            for name in table_names:
                arrow_table = pq.read_table(table_path(tiny_tables, name))
                shuffled_indices = random.Random(name).sample(
                    range(len(arrow_table)), len(arrow_table)
                )
                (tmp_path / name).mkdir(exist_ok=True)
                pq.write_table(
                    arrow_table.take(shuffled_indices[part::NUM_PARTS]),
                    tmp_path / name / f"{part}.parquet",
                )
            (start or job.start)(
                *(read_stream(spark, tmp_path / name, name) for name in table_names)
            ).awaitTermination()
            if part < NUM_PARTS - 1:
                for commit_marker in Path(job.folder, "checkpoint", "commits").glob(
                    f"*{part}*"
                ):
                    commit_marker.unlink()
        return job

    return run_with_restarts


def test_decode_records_defaults_missing_features_to_zero_and_rejects_invalid_records(
    spark,
):
    cases = {
        '{"UDI": 7, "Torque_Nm": 1.5, "extra": {"Torque_Nm": null}}': (None, "7", 1.5),
        '{"UDI": null, "torque_nm": "ignored"}': (None, "Unknown", 0.0),
        '{"UDI": "bench 1", "Torque_Nm": null, "Torque_Nm": 2}': (None, "bench 1", 2.0),
        **{
            f'{{"Torque_Nm": {value}}}': ("bad_feature", None, None)
            for value in ("null", "NaN", '"1"', "true")
        },
        " { } ": ("empty", None, None),
        **dict.fromkeys(
            ["", "[{}]", '{"UDI": 7', b'{"UDI": "\xff"}'], ("undecodable", None, None)
        ),
    }
    decoded_df = decode_records(
        table(
            spark,
            "stream_records",
            [make_stream_record(i, payload) for i, payload in enumerate(cases)],
        )
    )
    actual = rows(decoded_df, "seq_no", "reject_reason", "input_id", "torque_nm")
    assert [row[1:] for row in actual] == list(cases.values())


def test_scorer(spark, tiny_tables, tmp_path, run_roughly):
    scorer = Scorer(spark, tmp_path / "job")
    forwarded = set()

    def start_query(records_df):
        registry = plant.load_registry(spark, tiny_tables)
        return scorer.start(
            records_df,
            registry,
            FLEET_MODEL,
            forward=lambda df: forwarded.update(rows(df)),
        )

    scored_df = run_roughly(scorer, ["stream_records"], start_query).read()
    score_cols = ["input_id", "prediction", "probability", "status", "model_version"]
    assert_matches_sql(
        scored_df.select("seq_no", *score_cols),
        streams_sql.STREAM_SCORE_RECORDS,
        tiny_tables,
    )
    assert rows(prediction_lines(scorer.log.read()), *score_cols, "torque") == rows(
        scored_df, *score_cols, "torque_nm"
    )
    assert {(key, json.loads(value)["seq_no"]) for key, value in forwarded} == set(
        rows(scored_df, "input_id", "seq_no")
    )

    batches_pdf = scorer.batches.read().toPandas()
    rejected_count = scorer.quarantine.read().dropna().count()
    assert sorted(batches_pdf.batch_id) == list(range(NUM_PARTS))
    assert (batches_pdf.processed_count.sum(), batches_pdf.received_count.sum()) == (
        scored_df.count(),
        scored_df.count() + rejected_count,
    )


def test_decoder(spark, tiny_tables, tmp_path, run_roughly):
    job = run_roughly(Decoder(spark, tmp_path / "job"), ["stream_records"])
    combined_df = job.features.read().unionByName(
        job.quarantine.read(), allowMissingColumns=True
    )
    decoded_df = combined_df.select("seq_no", "reject_reason", "input_id", *FEATURES)
    assert_matches_sql(decoded_df, streams_sql.STREAM_DECODE_RECORDS, tiny_tables)


@pytest.mark.parametrize(
    ("job_type", "source", "sql"),
    [
        pytest.param(
            RecordCounter,
            "stream_records",
            streams_sql.STREAM_PROCESSED_COUNTS,
            id="counts",
        ),
        pytest.param(
            StatusBoard,
            "prediction_records",
            streams_sql.STREAM_MACHINE_STATUS,
            id="status",
        ),
        pytest.param(
            Dashboard, "scorer_logs", streams_sql.STREAM_LIVE_DASHBOARD, id="dashboard"
        ),
        pytest.param(
            FeatureBoard,
            "sensor_readings",
            streams_sql.STREAM_MACHINE_FEATURES,
            id="features",
        ),
    ],
)
def test_boards(spark, tiny_tables, tmp_path, run_roughly, job_type, source, sql):
    assert_matches_sql(
        run_roughly(job_type(spark, tmp_path / "job"), [source]).read(),
        sql,
        tiny_tables,
    )


def test_category_drift(spark, tiny_tables, tmp_path, run_roughly):
    job = CategoryDriftBoard(spark, tmp_path / "job")

    def start_query(readings_df):
        current_df = readings_df.where(
            in_time_range("recorded_at", plant.TRAINING_END_DATE)
        )
        return job.start(plant.load_training_readings(spark, tiny_tables), current_df)

    run_roughly(job, ["sensor_readings"], start_query)
    assert_matches_sql(job.read(), streams_sql.STREAM_CATEGORY_DRIFT, tiny_tables)


def test_archiver(spark, tiny_tables, tmp_path, run_roughly):
    job = run_roughly(Archiver(spark, tmp_path / "job"), ["prediction_records"])
    assert_matches_sql(
        archive_inventory(job.read()),
        streams_sql.STREAM_ARCHIVE_PREDICTIONS,
        tiny_tables,
    )
    assert (tmp_path / "job/predictions/year=2025/month=01/day=05").is_dir()


def test_record_deduplicator(spark, tiny_tables, tmp_path, run_roughly):
    job = run_roughly(RecordDeduplicator(spark, tmp_path / "job"), ["stream_records"])
    assert_matches_sql(
        job.records.read().drop("payload"),
        streams_sql.STREAM_DROP_REDELIVERIES,
        tiny_tables,
    )


def test_actuals_matcher(spark, tiny_tables, tmp_path, run_roughly):
    job = run_roughly(
        ActualsMatcher(spark, tmp_path / "job"),
        ["prediction_records", "failure_reports"],
    )
    assert_matches_sql(job.matches.read(), streams_sql.STREAM_JOIN_ACTUALS, tiny_tables)


def test_replayed_stream_set_matches_direct_scoring(spark, small_tables, tmp_path):
    stream_set_df = split_dataset(
        read_table(spark, small_tables, "csv_lines"), tmp_path
    ).load("stream")
    complete_df = stream_set_df.dropna(subset=["udi", *SENSORS]).withColumn(
        "type_encoded", grade_code(default=0)
    )
    scored_df = (
        plant.load_registry(spark, small_tables).load(FLEET_MODEL).predict(complete_df)
    )
    outcomes = Counter(rows(scored_df, "machine_failure", "prediction"))
    expected = (
        outcomes.total(),
        outcomes[1, 1],
        outcomes[0, 1],
        outcomes[1, 0],
        outcomes[0, 0],
    )
    assert rows(
        replay_stream_set(spark, small_tables),
        "prediction_count",
        "tp",
        "fp",
        "fn",
        "tn",
    ) == [expected]


def test_history_model_streaming_scores_match_batch_scores(
    spark, tiny_tables, tmp_path, store, run_roughly
):
    register(
        store,
        FLEET_MODEL,
        fit_history_model(store, plant.load_training_readings(spark, tiny_tables)),
        "Production",
    )
    stream_job = HistoryScorer(spark, tmp_path / "job")
    batch_job = BatchScorer(spark, tmp_path)
    registry = Registry.of(store)
    run_roughly(
        stream_job,
        ["sensor_readings"],
        lambda stream_df: stream_job.start(stream_df, registry, FLEET_MODEL),
    )
    readings_df = read_table(spark, tiny_tables, "sensor_readings")
    batch_job.score(readings_df, registry, FLEET_MODEL)
    columns = [
        "udi",
        "torque_lag",
        "torque_mean",
        "exact_probability",
        "feature_version",
    ]
    assert_rows_equal(
        rows(stream_job.predictions.read(), *columns),
        rows(batch_job.predictions.read(), *columns),
    )
    assert (
        set(rows(stream_job.quarantine.read(), "udi"))
        == set(rows(batch_job.quarantine.read(), "udi"))
        != set()
    )

    valid_pdf = (
        readings_df.where(has_finite_sensors())
        .dropna(subset=["machine_id", "recorded_at"])
        .distinct()
        .toPandas()
    )
    torque = (
        valid_pdf.sort_values(["recorded_at", "udi"])
        .set_index("udi")
        .groupby("machine_id")
        .torque_nm
    )
    means = torque.transform(
        lambda values: values.shift().rolling(10, min_periods=1).mean()
    ).dropna()
    assert_rows_equal(
        rows(stream_job.predictions.read(), *columns[:3]),
        zip(means.index, torque.shift().dropna(), means),
    )
    records_df = stream_table(spark, tiny_tables, "stream_records")
    with pytest.raises(ModelError, match="needs torque_lag, torque_mean"):
        Scorer(spark, tmp_path / "plain").start(records_df, registry, FLEET_MODEL)


def test_late_reading_rescores_next_ten_readings_regardless_of_time_gaps(
    spark, tmp_path, store
):
    def make_nth_reading(n):
        return make_reading(
            n, recorded_at=at(days=3 * n), torque_nm=float(n**2), machine_failure=n % 2
        )

    run_id = fit_history_model(
        store, table(spark, "sensor_readings", map(make_nth_reading, range(30)))
    )
    register(store, "line", run_id, "Production")
    job = HistoryScorer(spark, tmp_path / "job")
    for udis in (set(range(30)) - {15}, {15, 29}):
        table(spark, "sensor_readings", map(make_nth_reading, udis)).write.mode(
            "append"
        ).parquet(str(tmp_path / "in"))
        stream_df = read_stream(spark, tmp_path / "in", "sensor_readings")
        job.start(stream_df, Registry.of(store), "line").awaitTermination()
    expected = [
        (udi, fmean(prev_udi**2 for prev_udi in range(udi)[-10:]))
        for udi in range(1, 30)
    ]
    assert_rows_equal(rows(job.predictions.read(), "udi", "torque_mean"), expected)
    assert rows(job.predictions.read().subtract(job.predictions.read(1)), "udi") == [
        (udi,) for udi in range(15, 26)
    ]


def test_backlog_is_rate_limited_and_files_read_per_batch_stay_bounded(
    spark, tmp_path, monkeypatch
):
    original_read_days = StoredTable.read_days
    file_counts = []

    def spy_read_days(stored_table, *args):
        df = original_read_days(stored_table, *args)
        file_counts.append(len(df.inputFiles()))
        return df

    monkeypatch.setattr(StoredTable, "read_days", spy_read_days)
    monkeypatch.setattr("millwright.sources.stored.FOLD_AFTER", 4)
    records = [
        make_stream_record(i, "{}", arrived_at=at(hours=12 * i)) for i in range(10)
    ]
    for record in [*records, records[0], {**records[0], "seq_no": 99}]:
        table(spark, "stream_records", [record]).coalesce(1).write.mode(
            "append"
        ).parquet(str(tmp_path / "in"))
    job = RecordDeduplicator(spark, tmp_path / "job")
    with settings(spark, {BYTES_PER_BATCH: 1}):
        job.start(
            read_stream(spark, tmp_path / "in", "stream_records")
        ).awaitTermination()
    assert len(file_counts) == 11 and max(file_counts) == 1
    assert rows(job.records.read(), "seq_no", "delivery_count", "send_count")[:2] == [
        (0, 3, 2),
        (1, 1, 1),
    ]


def test_live_archiver_flushes_immediately_then_every_minute(
    spark, tiny_tables, tmp_path
):
    job = Archiver(spark, tmp_path, LIVE_FLUSH_INTERVAL)
    query = job.start(stream_table(spark, tiny_tables, "prediction_records"))
    try:
        while query.lastProgress is None:
            assert not query.awaitTermination(1)
        assert query._jsq.streamingQuery().trigger().intervalMs() == 60_000
        assert (
            job.read().count()
            == read_table(spark, tiny_tables, "prediction_records").count()
        )
    finally:
        query.stop()
