"""Queries that run a streaming job until it has consumed its source tables, then return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millwright.functions.times import in_time_range
from millwright.jobs.partition import split_dataset
from millwright.jobs.publish import Outbox
from millwright.jobs.registry import move_version, register
from millwright.jobs.studies import fit_history_model
from millwright.jobs.training import fit_model
from millwright.models.serving import Registry
from millwright.operators.deliveries import parse_lines
from millwright.operators.evaluation import compute_threshold_metrics
from millwright.plans import plant
from millwright.schemas import FEATURES, FLEET_MODEL, LABEL, PRODUCTION, STAGING
from millwright.session import new_work_dir
from millwright.sources.archive import archive_inventory, day_partition_path
from millwright.sources.deliveries import read_csv_lines
from millwright.sources.streams import read_stream, stream_table
from millwright.sources.tables import read_table
from millwright.streaming.archive import Archiver
from millwright.streaming.boards import (
    CategoryDriftBoard,
    Dashboard,
    FeatureBoard,
    StatusBoard,
)
from millwright.streaming.history import HistoryScorer
from millwright.streaming.matching import ActualsMatcher, RecordDeduplicator
from millwright.streaming.scoring import Decoder, RecordCounter, Scorer


def stream_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming scorer's predictions for all valid sensor records."""
    scorer = Scorer(spark, new_work_dir(spark, "scorer"))
    scorer.start(
        _read_record_stream(spark, data_dir),
        plant.load_registry(spark, data_dir),
        FLEET_MODEL,
    ).awaitTermination()
    return scorer.read().select(
        "seq_no", "input_id", "prediction", "probability", "status", "model_version"
    )


def stream_decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor record's decoded features, or its reject reason if it was quarantined."""
    decoder = Decoder(spark, new_work_dir(spark, "decoder"))
    decoder.start(_read_record_stream(spark, data_dir)).awaitTermination()
    all_records = decoder.features.read().unionByName(
        decoder.quarantine.read(), allowMissingColumns=True
    )
    return all_records.select("seq_no", "reject_reason", "input_id", *FEATURES)


def stream_processed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed, skipped and failed records per minute."""
    counter = RecordCounter(spark, new_work_dir(spark, "counter"))
    counter.start(_read_record_stream(spark, data_dir)).awaitTermination()
    return counter.read()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sensor records that were redelivered or resent."""
    deduplicator = RecordDeduplicator(spark, new_work_dir(spark, "redeliveries"))
    deduplicator.start(_read_record_stream(spark, data_dir)).awaitTermination()
    return deduplicator.records.read().drop("payload")


def stream_archive_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the prediction stream and return a summary of each daily partition."""
    archiver = Archiver(spark, new_work_dir(spark, "archive"))
    archiver.start(
        stream_table(spark, data_dir, "prediction_records")
    ).awaitTermination()
    return archive_inventory(archiver.read())


def stream_score_and_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sensor stream, archive the output and return the archived predictions."""
    scorer = Scorer(spark, new_work_dir(spark, "scorer"))
    archiver = Archiver(spark, new_work_dir(spark, "archive"))
    registry = plant.load_registry(spark, data_dir)
    scorer.start(
        _read_record_stream(spark, data_dir), registry, FLEET_MODEL, replay=True
    ).awaitTermination()
    archiver.start(scorer.stream()).awaitTermination()
    lineage_cols = [
        "prediction_id",
        day_partition_path(),
        "scored_at",
        "model_name",
        "version_no",
        "input_id",
        "model_version",
    ]
    return archiver.read().select(
        *lineage_cols,
        "prediction",
        "probability",
        "status",
        "air_temperature_k",
        "torque_nm",
    )


def stream_machine_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prediction and risk band for each machine."""
    board = StatusBoard(spark, new_work_dir(spark, "status"))
    board.start(stream_table(spark, data_dir, "prediction_records")).awaitTermination()
    return board.read()


def stream_live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the log stream into dashboard metrics per five-minute window."""
    board = Dashboard(spark, new_work_dir(spark, "dashboard"))
    board.start(stream_table(spark, data_dir, "scorer_logs")).awaitTermination()
    return board.read()


def stream_machine_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's lag and rolling features incrementally from the reading stream."""
    board = FeatureBoard(spark, new_work_dir(spark, "features"))
    board.start(stream_table(spark, data_dir, "sensor_readings")).awaitTermination()
    return board.read()


def stream_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily drift of product grades and labels incrementally from the reading stream."""
    board = CategoryDriftBoard(spark, new_work_dir(spark, "drift"))
    current = stream_table(spark, data_dir, "sensor_readings").filter(
        in_time_range("recorded_at", plant.TRAINING_END_DATE)
    )
    board.start(
        plant.load_training_readings(spark, data_dir), current
    ).awaitTermination()
    return board.read()


def stream_join_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the prediction and failure report streams, flagging whether each matched prediction was correct."""
    matcher = ActualsMatcher(spark, new_work_dir(spark, "matches"))
    streams = [
        stream_table(spark, data_dir, name)
        for name in ("prediction_records", "failure_reports")
    ]
    matcher.start(*streams).awaitTermination()
    return matcher.matches.read()


def stream_restart_after_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score records that arrived before yesterday, promote the Staging model, then restart and score the rest."""
    store = plant.create_store(spark).adopt(data_dir, "stage_events", "model_artifacts")
    staging_model = Registry.of(store).load(FLEET_MODEL, STAGING)
    scorer = Scorer(spark, new_work_dir(spark, "scorer"))
    src_dir = new_work_dir(spark, "inbox")
    records = read_table(spark, data_dir, "stream_records")

    def append_and_score(new_records: DataFrame) -> None:
        new_records.write.mode("append").parquet(src_dir)
        scorer.start(
            read_stream(spark, src_dir, "stream_records"),
            Registry.of(store),
            FLEET_MODEL,
        ).awaitTermination()

    append_and_score(records.filter(in_time_range("arrived_at", end=plant.YESTERDAY)))
    move_version(
        store, FLEET_MODEL, staging_model.version_no, PRODUCTION, archive_others=True
    )
    append_and_score(records.filter(in_time_range("arrived_at", plant.YESTERDAY)))
    return scorer.read().select("seq_no", "version_no", "probability", "prediction")


def train_then_serve_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and register a logistic regression model, then score the sensor stream with it."""
    store = plant.create_store(spark)
    readings = read_table(spark, data_dir, "sensor_readings")
    register(
        store,
        FLEET_MODEL,
        fit_model(store, "logistic", readings, test=readings.limit(0)),
        PRODUCTION,
    )
    scorer = Scorer(spark, new_work_dir(spark, "scorer"))
    scorer.start(
        _read_record_stream(spark, data_dir), Registry.of(store), FLEET_MODEL
    ).awaitTermination()
    return (
        scorer.read()
        .select("seq_no", "input_id", "probability", "prediction")
        .distinct()
    )


def serve_history_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed readings since the training cutoff with a model that also uses each machine's torque history."""
    store = plant.create_store(spark)
    scorer = HistoryScorer(spark, new_work_dir(spark, "scorer"))
    register(
        store,
        FLEET_MODEL,
        fit_history_model(store, plant.load_training_readings(spark, data_dir)),
        PRODUCTION,
    )
    readings = stream_table(spark, data_dir, "sensor_readings")
    scorer.start(
        readings, Registry.of(store), FLEET_MODEL, since=plant.TRAINING_END_DATE
    ).awaitTermination()
    probability = col("exact_probability").alias("probability")
    return scorer.predictions.read().select(
        "udi", "machine_id", "torque_lag", "torque_mean", probability, "prediction"
    )


def replay_stream_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stream split end to end: publish its CSV, score the records and evaluate against its labels."""
    splits = split_dataset(
        read_table(spark, data_dir, "csv_lines"), new_work_dir(spark, "partition")
    )
    lines = read_csv_lines(spark, splits.path("stream"))
    outbox = Outbox(spark, new_work_dir(spark, "outbox"))
    scorer = Scorer(spark, new_work_dir(spark, "scorer"))
    outbox.publish_lines(lines)
    scorer.start(
        outbox.stream(), plant.load_registry(spark, data_dir), FLEET_MODEL
    ).awaitTermination()

    labels = parse_lines(lines).filter(col(LABEL).isin(0, 1))
    actuals = (
        outbox.records.read()
        .join(labels, ["file_id", "line_no"])
        .select("seq_no", col(LABEL).alias("actual"))
    )
    return compute_threshold_metrics(
        scorer.read().join(actuals, "seq_no", "left"), ["model_name", "version_no"]
    )


def _read_record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "stream_records")
